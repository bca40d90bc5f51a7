"""Queries for the dashboard's filters, KPIs and charts.

Panels read slices of fully computed silver data, so each date's values reflect the ticker's full history. Slices
come from either a single ticker and date filter (``filter_period``) or a table of selections (``join_selections``).
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.columns import alias_columns, stack_rows
from candlemill.functions.dates import DateLike, as_date, in_period
from candlemill.functions.numeric import round_half_even
from candlemill.functions.text import (
    format_thousands,
    format_percent,
    format_price,
    format_short_percent,
)
from candlemill.operators.indicators import OVERBOUGHT, OVERSOLD, rsi_zone
from candlemill.operators.ordering import with_position
from candlemill.operators.silver import silver_prices
from candlemill.operators.skew import materialize_lookup, salted_join_requests
from candlemill.schemas import BAR_KEY, BAR_VALUES, BARS


def filter_period(
    silver: DataFrame,
    tickers: Sequence[str],
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Filter to ``tickers`` between ``start`` and ``end``, inclusive. A missing bound is open."""
    start_date, end_date = (
        F.lit(None) if bound is None else as_date(bound) for bound in (start, end)
    )
    return silver.filter(
        F.col("ticker").isin(list(tickers)) & in_period(start_date, end_date)
    )


def join_selections(silver: DataFrame, selections: DataFrame) -> DataFrame:
    """Return the rows matching each selection's ticker and date range, with ``selection_id`` as the first column."""
    joined = salted_join_requests(silver, selections, "selection_id")
    return joined.filter(in_period(F.col("start_date"), F.col("end_date"))).select(
        "selection_id", *silver.columns
    )


def compute_selection_rows(
    bars: DataFrame, selections: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the given silver columns for the selected tickers only, then apply ``join_selections``.

    The optimizer can't push a filter through the Python indicator step, so tickers are filtered first. Dates
    must be filtered afterwards, since each value depends on the preceding history.
    """
    selected = bars.join(selections.select("ticker").distinct(), "ticker", "left_semi")
    return join_selections(silver_prices(selected, [*BAR_KEY, *columns]), selections)


def _encode_date_range() -> Column:
    """Pack a selection's start and end dates into one long, 32 bits each. Open bounds map to the int32 limits."""
    start_day = F.coalesce(F.unix_date("start_date"), F.lit(-(2**31))).cast("long")
    end_day = F.coalesce(F.unix_date("end_date"), F.lit(2**31 - 1)).cast("long")
    return F.shiftleft(start_day, 32) + (end_day + 2**31)


def compute_per_distinct_selection(
    selections: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to selections deduplicated by ticker and date range, then join the results back to all.

    Intended for transforms such as ``period_kpis`` that return a few rows per selection, with ``selection_id``
    and ``ticker`` as the leading columns.
    """
    keyed = selections.withColumn("range", _encode_date_range())
    deduplicated = keyed.select(
        F.col("range").alias("selection_id"), "ticker", "start_date", "end_date"
    ).distinct()
    results = transform(deduplicated)
    lookup = materialize_lookup(results.withColumnRenamed("selection_id", "range"))
    return (
        keyed.select("selection_id", "ticker", "range")
        .join(lookup, ["ticker", "range"])
        .select(*results.columns)
    )


def _selection_id_columns(slices: DataFrame) -> list[str]:
    return ["selection_id"] if "selection_id" in slices.columns else []


def _slice_key_columns(slices: DataFrame) -> list[str]:
    return [*_selection_id_columns(slices), "ticker"]


def ticker_universe(silver: DataFrame) -> DataFrame:
    """Return the sorted distinct tickers, each with its ``position``."""
    return with_position(silver.select("ticker").distinct(), ["ticker"])


def date_bounds(silver: DataFrame) -> DataFrame:
    """Return the earliest and latest date across all tickers."""
    return silver.agg(*alias_columns(min_date=F.min("date"), max_date=F.max("date")))


def filter_options(silver: DataFrame) -> DataFrame:
    """Return ``ticker_universe`` with ``date_bounds`` on every row, scanning silver once."""
    date_ranges = silver.groupBy("ticker").agg(
        *alias_columns(first_date=F.min("date"), last_date=F.max("date"))
    )
    tickers = with_position(date_ranges, ["ticker"])
    min_date, max_date = (
        F.lit(day).cast("date")
        for day in tickers.agg(F.min("first_date"), F.max("last_date")).first()
    )
    return tickers.select(
        "ticker", "position", *alias_columns(min_date=min_date, max_date=max_date)
    )


def period_kpis(slices: DataFrame) -> DataFrame:
    """Compute the KPIs for each non-empty slice.

    The return is measured from the first close to the last. Volatility uses the stored daily returns,
    the first of which depends on a close before the slice.
    """
    return slices.groupBy(*_slice_key_columns(slices)).agg(
        F.count("*").alias("bar_count"),
        F.max_by("close", "date").alias("latest_price"),
        round_half_even(
            "try_divide(max_by(close, date) - min_by(close, date), min_by(close, date)) * 100",
            2,
        ).alias("period_return"),
        F.stddev_samp("daily_return_pct").alias("period_volatility"),
        F.avg("volume").alias("period_avg_volume"),
    )


def selection_kpis(silver: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute ``period_kpis`` for every selection. Identical selections are computed only once."""
    return compute_per_distinct_selection(
        selections,
        lambda deduplicated: period_kpis(join_selections(silver, deduplicated)),
    )


def format_kpis(kpis: DataFrame) -> DataFrame:
    """Format the four KPIs as display strings."""
    formatted_cols = alias_columns(
        price_text=format_price("latest_price"),
        return_text=format_short_percent("period_return"),
        volatility_text=format_percent("period_volatility"),
        volume_text=format_thousands("period_avg_volume"),
    )
    return kpis.select(_slice_key_columns(kpis)[0], *formatted_cols)


def period_endpoints(slices: DataFrame) -> DataFrame:
    """Return the complete 'first' and 'last' bar of each slice."""
    agg_funcs = {"first": F.min_by, "last": F.max_by}
    fields = ["date", *BAR_VALUES]
    endpoints = slices.groupBy(*_slice_key_columns(slices)).agg(
        *alias_columns(
            {
                f"{end}_{field}": agg_func(field, "date")
                for end, agg_func in agg_funcs.items()
                for field in fields
            }
        )
    )
    bars = stack_rows(
        *[
            {"endpoint": F.lit(end), **{field: f"{end}_{field}" for field in fields}}
            for end in agg_funcs
        ]
    )
    return endpoints.select(*_slice_key_columns(slices), bars).select(
        *_selection_id_columns(slices), "endpoint", *BARS.names
    )


def price_trend_series(slices: DataFrame) -> DataFrame:
    """Select the close and both moving averages for the price panel."""
    return slices.select(
        *_slice_key_columns(slices), "date", "close", "sma_20", "sma_50"
    )


def rsi_zone_series(
    slices: DataFrame, high: float = OVERBOUGHT, low: float = OVERSOLD
) -> DataFrame:
    """Select RSI and its zone for the RSI panel. The zone is 'neutral' between the thresholds, null if RSI is null."""
    zone = F.coalesce(
        rsi_zone("rsi_14", high, low), F.when(F.col("rsi_14").isNotNull(), "neutral")
    )
    return slices.select(
        *_slice_key_columns(slices), "date", "rsi_14", zone.alias("zone")
    )


def macd_series(slices: DataFrame) -> DataFrame:
    """Select the MACD line, signal and histogram for the MACD panel."""
    return slices.select(
        *_slice_key_columns(slices), "date", "macd", "macd_signal", "macd_hist"
    )


def return_vs_volatility(summary: DataFrame) -> DataFrame:
    """Select each ticker's full-history mean return and volatility for the comparison panel."""
    return summary.select("ticker", "avg_daily_return", "volatility")
