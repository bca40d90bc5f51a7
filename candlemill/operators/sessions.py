"""Trading calendar alignment, gap detection and download coverage.

The calendar has one row per date, so its size is bounded and it can be broadcast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.columns import alias_columns, ticker_window
from candlemill.functions.numeric import finite_or_null
from candlemill.operators.bars import drop_unpriced_bars
from candlemill.operators.sheets import filter_requested_rows, with_request_range
from candlemill.schemas import SHEET_SLOTS


def filter_open_days(calendar_df: DataFrame) -> DataFrame:
    """Return the days on which the exchange is open, with a broadcast hint."""
    return F.broadcast(calendar_df.filter("is_open"))


def _explode_days_until_next_bar() -> Column:
    """Generate one row per day from a bar's date until the next bar, exclusive. The last bar yields only its date."""
    return F.expr(
        "explode(sequence(source_date, coalesce(next_date - 1, source_date))) AS date"
    )


def calendar_aligned_closes(bars_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Forward-fill closes over every session from each ticker's first priced bar to its last.

    ``rebased`` is the close indexed to 100 at the first priced bar.
    """
    intervals_df = drop_unpriced_bars(bars_df).select(
        "ticker",
        "close",
        F.col("date").alias("source_date"),
        F.lead("date").over(ticker_window()).alias("next_date"),
        (F.try_divide("close", F.first("close").over(ticker_window())) * 100).alias(
            "rebased"
        ),
    )
    aligned_df = intervals_df.select("*", _explode_days_until_next_bar()).join(
        filter_open_days(calendar_df), "date", "left_semi"
    )
    return aligned_df.selectExpr(
        "ticker",
        "date",
        "close",
        "source_date",
        "source_date < date AS is_filled",
        "rebased",
    )


def missing_sessions(bars_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Return each gap of consecutive sessions without a close between a ticker's first and last priced bar."""
    joined_df = drop_unpriced_bars(bars_df).join(
        filter_open_days(calendar_df), "date", "left"
    )
    # Only a bar on an open day ends a gap, so the running count of those bars identifies the gap.
    intervals_df = joined_df.select(
        "ticker",
        F.col("date").alias("source_date"),
        F.lead("date").over(ticker_window()).alias("next_date"),
        F.count("is_open")
        .over(ticker_window().rowsBetween(Window.unboundedPreceding, 0))
        .alias("run"),
    )
    missing_days_df = intervals_df.select("*", _explode_days_until_next_bar()).filter(
        "date > source_date"
    )
    return (
        missing_days_df.join(filter_open_days(calendar_df), "date", "left_semi")
        .groupBy("ticker", "run")
        .agg(
            *alias_columns(
                gap_start=F.min("date"), gap_end=F.max("date"), sessions=F.count("*")
            )
        )
        .drop("run")
    )


def download_coverage(
    sheets_df: DataFrame, downloads_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Count the sessions expected and those received with a close, per download and requested ticker."""
    session_dates = calendar_df.filter("is_open").agg(F.collect_list("date")).scalar()
    requests_df = with_request_range(downloads_df).withColumn("sessions", session_dates)
    expected_df = requests_df.selectExpr(
        "download_id",
        "tickers",
        "bigint(size(filter(sessions, day -> day >= start_date AND day < end_date))) AS expected_days",
    )

    has_close_cols = {
        f"quoted_{slot}": finite_or_null(f"adj_close_{slot}").isNotNull()
        for slot in SHEET_SLOTS
    }
    received_df = (
        filter_requested_rows(sheets_df, downloads_df)
        .join(filter_open_days(calendar_df), "date", "left_semi")
        .select("download_id", "date", *alias_columns(has_close_cols))
        .distinct()
        .groupBy("download_id")
        .agg(F.array(*[F.count_if(name) for name in has_close_cols]).alias("by_slot"))
    )

    slots_df = expected_df.join(received_df, "download_id", "left").select(
        "*", F.posexplode("tickers")
    )
    coverage_df = slots_df.filter("col IS NOT NULL").selectExpr(
        "download_id",
        "pos + 1 AS slot",
        "col AS ticker",
        "expected_days",
        "coalesce(get(by_slot, pos), 0) AS received_days",
    )
    status = (
        F.when(F.col("received_days") == F.col("expected_days"), "complete")
        .when(F.col("received_days") == 0, "empty")
        .otherwise("partial")
    )
    return coverage_df.withColumn("status", status)
