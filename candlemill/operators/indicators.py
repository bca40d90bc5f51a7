"""Exponential moving averages (EMAs), RSI and MACD.

Unlike the simple moving averages, these treat a bar without a close as a missing observation, across which the
weights decay. ``with_bar_number`` records each bar's position, so that such bars can be dropped early and
all per-ticker work shares one shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.columns import (
    ColumnOrName,
    as_column,
    alias_columns,
    ticker_window,
)
from candlemill.functions.numeric import round_half_even
from candlemill.functions.smoothing import (
    DECIMALS,
    IndicatorPeriods,
    exponential_moving_average,
    compute_indicator_emas,
    span_to_alpha,
)
from candlemill.operators.partitions import repartition_by_ticker
from candlemill.schemas import DOUBLE, SMOOTHING_STATE, build_schema

INDICATORS = ["rsi_14", "macd", "macd_signal", "macd_hist"]

# Optional input columns: each bar's position in its series and, on at most one bar, the smoothing state to resume from.
BAR_NO_COL = "bar_no"
KNOWN_LEVELS_COL = "known_levels"

# Conventional RSI thresholds.
OVERBOUGHT = 70
OVERSOLD = 30

Smoother = Callable[[pd.DataFrame], dict[str, pd.Series]]


def with_bar_number(bars: DataFrame) -> DataFrame:
    """Add ``bar_no``, each bar's 1-based position in its ticker's series."""
    return repartition_by_ticker(bars).withColumn(
        BAR_NO_COL, F.row_number().over(ticker_window())
    )


def _data_columns(bars: DataFrame) -> list[str]:
    return [name for name in bars.columns if name not in (BAR_NO_COL, KNOWN_LEVELS_COL)]


def _rebatch_by_ticker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ticker so that no ticker spans two batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_ticker_start = pc.index(combined["ticker"], combined["ticker"][-1]).as_py()
        if last_ticker_start > 0:
            yield combined.slice(0, last_ticker_start)
        pending = [combined.slice(max(0, last_ticker_start))]
    yield from pending


def _to_panel(batch: pa.RecordBatch) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the batch as a pandas panel with NaN rows for dropped bars, and each input row's index in it."""
    series_ids = (
        batch["ticker"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    )
    lengths = np.zeros(series_ids[-1] + 1, np.int32)
    np.maximum.at(lengths, series_ids, batch[BAR_NO_COL].to_numpy())
    row_indices = (
        (lengths.cumsum() - lengths)[series_ids] + batch[BAR_NO_COL].to_numpy() - 1
    )

    inputs = pa.table(
        batch.select(
            [name for name in ("close", KNOWN_LEVELS_COL) if name in batch.column_names]
        )
    )
    values = (
        inputs.flatten()
        .to_pandas()
        .rename(columns=lambda name: name.removeprefix(f"{KNOWN_LEVELS_COL}."))
    )
    panel = values.set_axis(row_indices).reindex(range(lengths.sum()))
    return panel.assign(series=np.repeat(np.arange(len(lengths)), lengths)), row_indices


def _with_smoothed(
    bars: DataFrame, output_cols: Sequence[str], smoother: Smoother
) -> DataFrame:
    """Append the columns that ``smoother`` computes from each ticker's closes.

    Uses ``mapInArrow`` because the per-ticker overhead of a grouped map exceeds the cost of smoothing a short series.
    """
    data_cols = _data_columns(bars)

    def smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_ticker(batches):
            panel, row_indices = _to_panel(batch)
            smoothed = smoother(panel)
            output_arrays = [
                pa.array(smoothed[name].take(row_indices)) for name in output_cols
            ]
            yield pa.record_batch(
                [*batch.select(data_cols).columns, *output_arrays],
                names=[*data_cols, *output_cols],
            )

    schema = build_schema(
        [bars.schema[name] for name in data_cols], **dict.fromkeys(output_cols, DOUBLE)
    ).toNullable()
    numbered = bars if BAR_NO_COL in bars.columns else with_bar_number(bars)
    # Upstream windows already partition and sort the rows this way, so Spark eliminates this shuffle and sort.
    return (
        repartition_by_ticker(numbered)
        .sortWithinPartitions("ticker")
        .mapInArrow(smooth_batches, schema)
    )


def with_indicator_state(
    bars: DataFrame, periods: IndicatorPeriods = IndicatorPeriods()
) -> DataFrame:
    """Add RSI, the three MACD columns and their unrounded ``SMOOTHING_STATE``, in one pass over each ticker."""
    rsi_sql = "CASE WHEN avg_loss > 0 THEN 100 - 100 / (1 + avg_gain / avg_loss) WHEN avg_gain > 0 THEN 100 END"
    indicator_exprs = {
        f"rsi_{periods.rsi}": rsi_sql,
        "macd": "ema_fast - ema_slow",
        "macd_signal": "ema_signal",
    }
    return (
        _with_smoothed(
            bars,
            SMOOTHING_STATE.names,
            partial(compute_indicator_emas, periods=periods),
        )
        .withColumns(
            {
                name: round_half_even(expr, DECIMALS)
                for name, expr in indicator_exprs.items()
            }
        )
        .withColumn("macd_hist", round_half_even("macd - macd_signal", DECIMALS))
    )


def with_indicators(
    bars: DataFrame, periods: IndicatorPeriods = IndicatorPeriods()
) -> DataFrame:
    """Add ``rsi_<period>``, ``macd``, ``macd_signal`` and ``macd_hist``."""
    return with_indicator_state(bars, periods).drop(*SMOOTHING_STATE.names)


def close_change(bars: DataFrame) -> DataFrame:
    """Add ``close_change``, the close minus the previous close; null if either is missing."""
    return bars.withColumn(
        "close_change", F.col("close") - F.lag("close").over(ticker_window())
    )


def gain_loss(changes: DataFrame) -> DataFrame:
    """Split ``close_change`` into non-negative ``gain`` and ``loss`` columns."""
    change = F.col("close_change")
    gain = F.when(change <= 0, 0.0).otherwise(change)
    loss = F.when(change >= 0, 0.0).otherwise(-change)
    return changes.withColumns({"gain": gain, "loss": loss})


def rsi(bars: DataFrame, period: int = IndicatorPeriods().rsi) -> DataFrame:
    """Add ``avg_gain`` and ``avg_loss``, smoothed with alpha = 1/period, and ``rsi_<period>``.

    The averages are seeded with the first change. RSI is 100 without losses, and null until the price first moves.
    """
    return with_indicator_state(bars, IndicatorPeriods(rsi=period)).select(
        *_data_columns(bars), "avg_gain", "avg_loss", f"rsi_{period}"
    )


def macd(bars: DataFrame, periods: IndicatorPeriods = IndicatorPeriods()) -> DataFrame:
    """Add the fast and slow EMAs, ``macd`` (their difference), ``macd_signal`` and ``macd_hist``."""
    ema_cols = alias_columns(
        {f"ema_{periods.fast}": "ema_fast", f"ema_{periods.slow}": "ema_slow"}
    )
    return with_indicator_state(bars, periods).select(
        *_data_columns(bars), *ema_cols, "macd", "macd_signal", "macd_hist"
    )


def ema(bars: DataFrame, spans: Sequence[int] = (12, 26)) -> DataFrame:
    """Add ``ema_<span>``, the unrounded EMA of the close, for each span."""

    def compute_emas(panel: pd.DataFrame) -> dict[str, pd.Series]:
        return {
            f"ema_{span}": exponential_moving_average(
                panel["close"], panel["series"], span_to_alpha(span)
            )
            for span in spans
        }

    return _with_smoothed(bars, [f"ema_{span}" for span in spans], compute_emas)


def rsi_zone(
    value: ColumnOrName = "rsi_14", high: float = OVERBOUGHT, low: float = OVERSOLD
) -> Column:
    """Classify RSI as 'overbought' strictly above ``high``, 'oversold' strictly below ``low``, else null."""
    return F.when(as_column(value) > high, "overbought").when(
        as_column(value) < low, "oversold"
    )
