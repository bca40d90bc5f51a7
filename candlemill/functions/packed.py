"""Lossless compression of return series, for stages that replicate a series to many tasks."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Silver rounds returns to four decimals. Series that don't fit this fixed-point scale are stored as raw doubles.
TICKS_PER_UNIT = 1e4


def pack_series(days: np.ndarray, values: np.ndarray) -> bytes:
    """Serialize the delta-encoded days and the values as integers, byte-shuffled for better compression."""
    order = np.argsort(days)
    deltas = np.diff(days[order], prepend=0)
    values = values[order]
    ticks = np.rint(
        values.clip(-(2**30) / TICKS_PER_UNIT, (2**30 - 1) / TICKS_PER_UNIT)
        * TICKS_PER_UNIT
    )
    if np.array_equal(ticks / TICKS_PER_UNIT, values):
        words = np.append(
            deltas, np.where(ticks < 0, -2 * ticks - 1, 2 * ticks)
        ).astype("<i4")
    else:
        words = np.append(deltas, values.view(np.int64)).astype("<i8")
    return bytes([words.itemsize]) + zlib.compress(
        words.view(np.uint8).reshape(-1, words.itemsize).T.tobytes(), 1
    )


def unpack_series(series: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decode a packed series into its sorted days and their values."""
    itemsize = series[0]
    byte_planes = np.frombuffer(zlib.decompress(series[1:]), np.uint8).reshape(
        itemsize, -1
    )
    deltas, words = byte_planes.T.ravel().view(f"<i{itemsize}").reshape(2, -1)
    return deltas.cumsum(dtype=np.int32), (
        ((words >> 1) ^ -(words & 1)) / TICKS_PER_UNIT
        if itemsize == 4
        else words.view("<f8")
    )


def flatten_series(
    series: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten packed series or lists of (day, value) into per-series lengths and concatenated days and values."""
    if series.type in (pa.binary(), pa.large_binary()):
        days, values = zip(
            (np.zeros(0, np.int32), np.zeros(0)),
            *map(unpack_series, series.to_pylist()),
        )
        return (
            np.array([len(series_days) for series_days in days[1:]], int),
            np.concatenate(days),
            np.concatenate(values),
        )
    days, values = (
        pc.struct_field(pc.list_flatten(series), name).to_numpy()
        for name in ("day", "value")
    )
    return pc.list_value_length(series).to_numpy(), days, values


def pack_series_column(returns: Column | str) -> Column:
    """Pack an array column of (day, value) structs into a binary column."""

    @F.arrow_udf("binary")
    def pack_batch(series: pa.Array) -> pa.Array:
        lengths, days, values = flatten_series(series)
        spans = map(slice, lengths.cumsum() - lengths, lengths.cumsum())
        return pa.array(
            [pack_series(days[span], values[span]) for span in spans], pa.binary()
        )

    return pack_batch(returns)
