"""Data quality checks on loaded bars: validation rules, row counts and reconciliation with fresh downloads."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.columns import alias_columns, ticker_window
from candlemill.operators.bars import drop_unpriced_bars
from candlemill.operators.sessions import missing_sessions, filter_open_days
from candlemill.schemas import BAR_KEY

# SQL predicates that match invalid bars, by rule name. A comparison with a null price is not a violation.
QUALITY_RULES = {
    "missing_close": "close IS NULL",
    "nonpositive_price": "least(open, high, low, close) <= 0",
    "bad_range": "high < low OR greatest(open, close) > high OR least(open, close) < low",
    "bad_volume": "volume IS NULL OR volume < 0",
    "closed_day": "is_open IS NULL",
}

# Relative difference above which a downloaded close counts as a restatement.
RESTATEMENT_TOLERANCE = 0.0001


def find_invalid_bars(bars_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Return the bars that violate any of the ``QUALITY_RULES``, with the failed rules listed in ``faults``."""
    violations = F.array_compact(
        F.array(
            *[
                F.when(F.expr(predicate), rule)
                for rule, predicate in QUALITY_RULES.items()
            ]
        )
    )
    is_invalid_sql = " OR ".join(
        f"({predicate})" for predicate in QUALITY_RULES.values()
    )
    joined_df = bars_df.join(filter_open_days(calendar_df), "date", "left")
    return joined_df.filter(is_invalid_sql).select(
        *bars_df.columns, violations.alias("faults")
    )


def suspect_closes(bars_df: DataFrame, factor: float = 5) -> DataFrame:
    """Return positive closes that are at least ``factor`` times above or below both adjacent closes.

    These outliers pass the ``QUALITY_RULES``, yet a single one distorts a ticker's volatility. Stock splits
    are not flagged, because the price stays at its new level.
    """
    window = ticker_window()
    adjacent_closes = alias_columns(
        previous_close=F.lag("close").over(window),
        next_close=F.lead("close").over(window),
    )
    closes_df = (
        bars_df.filter("close > 0").select(*BAR_KEY, "close", *adjacent_closes).dropna()
    )
    close = F.col("close")
    adjacent_cols = ("previous_close", "next_close")
    return closes_df.filter(
        (close >= F.greatest(*adjacent_cols) * factor)
        | (close * factor <= F.least(*adjacent_cols))
    )


def bar_quality_report(loads_df: DataFrame, invalid_df: DataFrame) -> DataFrame:
    """Count each ticker's raw rows, distinct bars, duplicates, superseded versions and violations by rule."""
    versions_df = loads_df.groupBy(*BAR_KEY, "loaded_at").agg(
        F.count("*").alias("copies")
    )
    load_counts_df = versions_df.groupBy("ticker").agg(
        *alias_columns(
            raw_rows=F.sum("copies"),
            versions=F.count("*"),
            bars=F.count_distinct("date"),
        )
    )
    counts_by_rule = {
        rule: F.count_if(F.array_contains("faults", rule)) for rule in QUALITY_RULES
    }
    violation_counts_df = invalid_df.groupBy("ticker").agg(
        *alias_columns(counts_by_rule, bad_bars=F.count("*"))
    )
    return load_counts_df.join(violation_counts_df, "ticker", "left").selectExpr(
        "ticker",
        "raw_rows",
        "bars",
        "raw_rows - versions AS repeated_rows",
        "versions - bars AS superseded_rows",
        *[f"coalesce({name}, 0) AS {name}" for name in [*QUALITY_RULES, "bad_bars"]],
    )


def download_reconciliation(
    downloaded_df: DataFrame,
    stored_df: DataFrame,
    tolerance: float = RESTATEMENT_TOLERANCE,
) -> DataFrame:
    """Reconcile downloaded closes against stored ones, counting the new and changed bars per ticker."""
    stored_closes_df = drop_unpriced_bars(stored_df).select(
        *BAR_KEY, F.col("close").alias("stored_close")
    )
    is_changed = (
        F.abs(F.col("close") - F.col("stored_close"))
        > F.abs("stored_close") * tolerance
    )
    changed_date = F.when(is_changed, F.col("date"))
    aggregations = alias_columns(
        fresh_bars=F.count("*"),
        new_bars=F.count_if(F.isnull("stored_close")),
        changed_bars=F.count(changed_date),
        first_changed=F.min(changed_date),
        last_changed=F.max(changed_date),
        mean_ratio=F.avg(F.try_divide("close", "stored_close")),
    )
    return (
        drop_unpriced_bars(downloaded_df)
        .join(stored_closes_df, BAR_KEY, "left")
        .groupBy("ticker")
        .agg(*aggregations)
    )


def reload_requests(
    downloaded_df: DataFrame,
    stored_df: DataFrame,
    calendar_df: DataFrame,
    bridge_days: int = 30,
) -> DataFrame:
    """Return the date ranges to backfill per ticker, from ``start_date`` (inclusive) to ``end_date`` (exclusive).

    The ranges cover missing sessions and the full history up to the last restated close, since a price
    adjustment applies back to the first bar. Ranges at most ``bridge_days`` apart are merged into one request.
    """
    gaps_df = missing_sessions(stored_df, calendar_df).selectExpr(
        "ticker",
        "gap_start AS start_date",
        "gap_end + 1 AS end_date",
        "sessions",
        "false AS restated",
    )
    first_dates_df = stored_df.groupBy("ticker").agg(F.min("date").alias("start_date"))
    restated_df = (
        download_reconciliation(downloaded_df, stored_df)
        .filter("changed_bars > 0")
        .join(first_dates_df, "ticker")
    )
    ranges_df = gaps_df.unionByName(
        restated_df.selectExpr(
            "ticker",
            "start_date",
            "last_changed + 1 AS end_date",
            "0 AS sessions",
            "true AS restated",
        )
    )

    window = Window.partitionBy("ticker").orderBy("start_date", "restated")
    previous_max_end = F.max("end_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = ranges_df.withColumn(
        "is_apart", F.datediff("start_date", previous_max_end) > bridge_days
    )
    request_groups = flagged_df.withColumn(
        "request", F.count_if("is_apart").over(window)
    ).groupBy("ticker", "request")
    aggregations = alias_columns(
        start_date=F.min("start_date"),
        end_date=F.max("end_date"),
        missing_sessions=F.sum("sessions"),
        restated=F.bool_or("restated"),
    )
    return request_groups.agg(*aggregations).drop("request")


def row_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows and distinct tickers in each named stage. Empty stages report zeros."""
    aggregations = alias_columns(
        row_count=F.count("*"), ticker_count=F.count_distinct("ticker")
    )
    count_dfs = [
        df.agg(F.lit(stage).alias("stage"), *aggregations)
        for stage, df in stages.items()
    ]
    return reduce(DataFrame.unionByName, count_dfs)
