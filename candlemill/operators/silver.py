"""The silver layer: priced bars with their returns, moving averages and indicators.

"N days" always means N bars. If a ticker has fewer than N bars, the average uses those available.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.columns import ticker_window
from candlemill.functions.numeric import round_half_away_from_zero
from candlemill.operators.bars import drop_unpriced_bars
from candlemill.operators.indicators import (
    BAR_NO_COL,
    INDICATORS,
    KNOWN_LEVELS_COL,
    with_bar_number,
    with_indicator_state,
)
from candlemill.operators.rolling import SERIES_WINDOW_SPEC, with_trailing_means
from candlemill.schemas import RESUME_STATE, SILVER


class MovingAverage(NamedTuple):
    """Spec for the mean of ``column`` over the last ``bars`` bars, output as ``name`` and rounded to ``decimals``."""

    name: str
    column: str
    bars: int
    decimals: int


def sma(period: int) -> MovingAverage:
    """Return the spec for a simple moving average of the close."""
    return MovingAverage(f"sma_{period}", "close", period, 4)


def avg_volume(period: int) -> MovingAverage:
    """Return the spec for a moving average of non-null volumes."""
    return MovingAverage(f"avg_volume_{period}d", "volume", period, 2)


SILVER_AVERAGES = (avg_volume(20), sma(20), sma(50))


def moving_averages(priced_bars: DataFrame, *specs: MovingAverage) -> DataFrame:
    """Add rounded moving averages, computed in shared window passes."""
    unrounded = with_trailing_means(
        priced_bars, {spec.name: (spec.column, spec.bars) for spec in specs}
    )
    return unrounded.withColumns(
        {
            spec.name: round_half_away_from_zero(spec.name, spec.decimals)
            for spec in specs
        }
    )


def daily_return_pct(bars: DataFrame) -> DataFrame:
    """Add the percent change from the previous non-null close; null on the first bar and after a zero close."""
    with_prev_close = bars.withColumn(
        "_before", F.expr("lag(close) IGNORE NULLS").over(ticker_window())
    )
    pct_change = round_half_away_from_zero(
        "try_divide(close - _before, _before) * 100", 4
    )
    return with_prev_close.withColumn("daily_return_pct", pct_change).drop("_before")


def daily_range(bars: DataFrame) -> DataFrame:
    """Add the daily range (high minus low)."""
    return bars.withColumn("daily_range", round_half_away_from_zero("high - low", 4))


def _mark_resume_points(priced_bars: DataFrame) -> DataFrame:
    """Add ``warm_from`` to the first bar of each month, unless the previous bar had no close."""
    lookback = max(spec.bars for spec in SILVER_AVERAGES) - 1
    warm_from = f"""
        CASE WHEN lag(date) OVER ({SERIES_WINDOW_SPEC}) < trunc(date, 'month')
              AND lag({BAR_NO_COL}) OVER ({SERIES_WINDOW_SPEC}) = {BAR_NO_COL} - 1
             THEN coalesce(lag(date, {lookback}) OVER ({SERIES_WINDOW_SPEC}),
                           nth_value(date, 1) OVER ({SERIES_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)) END"""
    return priced_bars.withColumn("warm_from", F.expr(warm_from))


def compute_trend_rows(
    bars: DataFrame, columns: Sequence[str] = tuple(SILVER.names)
) -> DataFrame:
    """Return the priced bars with the requested silver ``columns``, excluding RSI and MACD.

    The result stays partitioned by ticker, so windows applied before ``select_silver_columns`` need no extra shuffle.
    """
    trend = drop_unpriced_bars(with_bar_number(bars))
    if "resume" in columns:
        trend = _mark_resume_points(trend)
    if "daily_return_pct" in columns:
        trend = daily_return_pct(trend)
    if "daily_range" in columns:
        trend = daily_range(trend)
    return moving_averages(
        trend, *[spec for spec in SILVER_AVERAGES if spec.name in columns]
    )


def select_silver_columns(trend: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` from the output of ``compute_trend_rows``, computing RSI and MACD only if needed.

    The optimizer can't prune columns through a Python step, so they are pruned explicitly here.
    """
    if not set(columns) & {*INDICATORS, "resume"}:
        return trend.select(*columns)
    required_columns = {
        "ticker",
        "close",
        "warm_from",
        BAR_NO_COL,
        KNOWN_LEVELS_COL,
        *columns,
    }
    df = with_indicator_state(
        trend.select(*[name for name in trend.columns if name in required_columns])
    )
    if "resume" in columns:
        df = df.withColumn(
            "resume", F.when(F.isnotnull("warm_from"), F.struct(*RESUME_STATE.names))
        )
    return df.select(*columns)


def silver_prices(
    bars: DataFrame, columns: Sequence[str] = tuple(SILVER.names)
) -> DataFrame:
    """Build the silver table, or a subset of its columns, with a single shuffle by ticker."""
    return select_silver_columns(compute_trend_rows(bars, columns), columns)


def rows_with_return(silver: DataFrame) -> DataFrame:
    """Drop bars with a null return, such as each ticker's first bar."""
    return silver.filter("daily_return_pct IS NOT NULL")
