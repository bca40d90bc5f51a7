"""Exponential smoothing for RSI and MACD over a batch of tickers. Window frames can't express these recurrences.

A panel has one row per bar, sorted by ticker and date. Its ``series`` column is the ticker's numeric id, and
``close`` is the closing price, or NaN if missing.
"""

from typing import NamedTuple

import pandas as pd

DECIMALS = 4


class IndicatorPeriods(NamedTuple):
    """The RSI period and the three MACD spans."""

    rsi: int = 14
    fast: int = 12
    slow: int = 26
    signal: int = 9


def span_to_alpha(span: int) -> float:
    """Return the smoothing factor that gives an EMA the same mean lag as a simple average of ``span`` values."""
    return 2 / (span + 1)


def exponential_moving_average(
    values: pd.Series, series_ids: pd.Series, alpha: float
) -> pd.Series:
    """Compute ``y = (1 - alpha) * y + alpha * x`` for each series, seeded with its first value.

    A missing value carries ``y`` forward and decays its weight relative to the next value by one more step.
    """
    return (
        values.groupby(series_ids)
        .ewm(alpha=alpha, adjust=False)
        .mean()
        .set_axis(values.index)
    )


def compute_indicator_emas(
    panel: pd.DataFrame, periods: IndicatorPeriods
) -> dict[str, pd.Series]:
    """Compute the five unrounded EMAs used to derive RSI and MACD.

    If the panel has columns named after these EMAs, a series may supply seed values on one row. Each EMA then
    resumes from its seed, ignoring the inputs up to and including that row.
    """
    series_ids = panel["series"]
    close = panel["close"]
    emas = {}

    def smooth(name: str, values: pd.Series, alpha: float) -> pd.Series:
        if name in panel:
            values = values.mask(
                panel[name].groupby(series_ids).bfill().notna(), panel[name]
            )
        emas[name] = exponential_moving_average(values, series_ids, alpha)
        return emas[name]

    price_changes = close.groupby(series_ids).diff()
    smooth("avg_gain", price_changes.mask(price_changes <= 0, 0.0), 1 / periods.rsi)
    smooth(
        "avg_loss", price_changes.abs().mask(price_changes >= 0, 0.0), 1 / periods.rsi
    )
    macd = smooth("ema_fast", close, span_to_alpha(periods.fast)) - smooth(
        "ema_slow", close, span_to_alpha(periods.slow)
    )
    # Compute the signal line from the rounded MACD, since that is the published value.
    smooth("ema_signal", macd.round(DECIMALS), span_to_alpha(periods.signal))
    return emas
