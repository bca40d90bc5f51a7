"""NumPy routines for a bounded block of return series, with one row per series and NaN for missing returns."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlemill.functions.packed import flatten_series

# Matrix cells per batch when correlating individual pairs; small enough to fit in the CPU cache.
MAX_CELLS_PER_BATCH = 2**15

# Left-hand rows per matrix multiplication.
MAX_ROWS_PER_BATCH = 256

# Relative error bound of a sketch, which keeps eight significant bits per value.
SKETCH_ERROR = 1.01 * 2**-8


def to_matrix(
    series: pa.Array | pa.ChunkedArray, days: np.ndarray | None = None
) -> np.ndarray:
    """Pivot packed or unpacked series to a matrix with one column per day in ``days`` (default: all observed days)."""
    lengths, observed_days, values = flatten_series(series)
    observed_days = pa.array(observed_days)
    columns = (
        pc.unique(observed_days).sort()
        if days is None
        else pa.array(days, observed_days.type)
    )
    matrix = np.full((len(series), len(columns)), np.nan)
    matrix[
        np.repeat(np.arange(len(series)), lengths),
        pc.index_in(observed_days, columns).to_numpy(),
    ] = values
    return matrix


def pair_correlations(
    matrix: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row pair's overlapping day count and correlation over those days (NaN if either row is constant)."""
    observed = ~np.isnan(matrix)
    filled = np.where(observed, matrix, 0.0)
    day_counts = np.zeros(len(left), np.int64)
    correlation = np.full(len(left), np.nan)
    batch_size = max(1, MAX_CELLS_PER_BATCH // max(1, matrix.shape[1]))
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        overlap = observed[left[batch]] & observed[right[batch]]
        count = day_counts[batch] = np.count_nonzero(overlap, axis=1)
        # Shift by the first overlapping value to keep the sums small and make a constant series exactly 0.
        shift_idx = overlap.argmax(axis=1)
        x, y = (
            (filled[rows] - filled[rows, shift_idx, None]) * overlap
            for rows in (left[batch], right[batch])
        )
        sum_x, sum_y = x.sum(axis=1), y.sum(axis=1)
        scaled_var_product = (count * np.vecdot(x, x) - sum_x**2) * (
            count * np.vecdot(y, y) - sum_y**2
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            correlation[batch] = (count * np.vecdot(x, y) - sum_x * sum_y) / np.sqrt(
                scaled_var_product
            )
    return day_counts, np.clip(correlation, -1.0, 1.0)


def _blockwise_correlations(
    x: np.ndarray, y: np.ndarray, min_days: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each batch of ``x``, yield its row offset, its correlations with ``y`` and their condition numbers.

    Six matrix products compute the sums over each pair's overlapping days. Pairs with fewer than ``min_days`` such
    days, or with only zeros on one side, get negative infinity. The condition number measures error amplification:
    it is the ratio of a series' norm to its centred norm, summed over both series.
    """
    mask_y = (~np.isnan(y)).T.astype(float)
    y = np.nan_to_num(y).T
    squares_y = y * y
    for offset in range(0, len(x), MAX_ROWS_PER_BATCH):
        batch = x[offset : offset + MAX_ROWS_PER_BATCH]
        mask_x = (~np.isnan(batch)).astype(float)
        batch = np.nan_to_num(batch)
        count = mask_x @ mask_y
        sum_x = batch @ mask_y
        sum_y = mask_x @ y
        scaled_sum_sq_x = count * ((batch * batch) @ mask_y)
        scaled_sum_sq_y = count * (mask_x @ squares_y)
        scaled_var_x = np.maximum(scaled_sum_sq_x - sum_x**2, 1e-30 * scaled_sum_sq_x)
        scaled_var_y = np.maximum(scaled_sum_sq_y - sum_y**2, 1e-30 * scaled_sum_sq_y)
        with np.errstate(divide="ignore", invalid="ignore"):
            correlation = (count * (batch @ y) - sum_x * sum_y) / np.sqrt(
                scaled_var_x * scaled_var_y
            )
            condition_number = np.sqrt(scaled_sum_sq_x / scaled_var_x) + np.sqrt(
                scaled_sum_sq_y / scaled_var_y
            )
        eligible = (count >= min_days) & (scaled_sum_sq_x > 0) & (scaled_sum_sq_y > 0)
        yield offset, np.where(eligible, correlation.clip(-1, 1), -np.inf), np.where(
            eligible, condition_number, 0
        )


def find_correlated_pairs(
    matrix: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
    min_days: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left indices, right indices and correlations of the pairs at or above ``threshold``.

    The row indices ``left`` and ``right`` must be identical or disjoint. Pairs that are ill-conditioned or too
    close to the threshold to trust the matrix products are recomputed individually.
    """
    centred = matrix - np.nanmean(matrix, axis=1, keepdims=True)
    matches = [(left[:0], right[:0], np.zeros(0))]
    for offset, correlation, condition_number in _blockwise_correlations(
        centred[left], centred[right], min_days
    ):
        left_batch = left[offset : offset + len(correlation)]
        dedup_mask = (
            left_batch[:, None] < right if np.array_equal(left, right) else True
        )
        rows, columns = np.nonzero(
            dedup_mask
            & ((condition_number > 100) | (np.abs(correlation - threshold) < 1e-8))
        )
        if len(rows):
            correlation[rows, columns] = pair_correlations(
                matrix, left_batch[rows], right[columns]
            )[1]
        rows, columns = np.nonzero(dedup_mask & (correlation >= threshold))
        matches.append((left_batch[rows], right[columns], correlation[rows, columns]))
    return tuple(np.concatenate(parts) for parts in zip(*matches))


def to_sketch(matrix: np.ndarray) -> bytes:
    """Centre and scale each row, which preserves correlations, then quantize to bfloat16 (the top half of a float32)."""
    centred = matrix - np.nanmedian(matrix, axis=1, keepdims=True)
    scaled = centred / np.maximum(
        np.nanmax(np.abs(centred), axis=1, keepdims=True), np.finfo(float).tiny
    )
    return (
        ((scaled.astype(np.float32).view(np.uint32) + 0x8000) >> 16)
        .astype(np.uint16)
        .tobytes()
    )


def from_sketch(sketch: bytes, n_days: int) -> np.ndarray:
    """Decode a sketch into a matrix. Each value has a relative error of at most ``SKETCH_ERROR``."""
    return (
        (np.frombuffer(sketch, np.uint16).astype(np.uint32) << 16)
        .view(np.float32)
        .astype(float)
        .reshape(-1, n_days)
    )


def find_candidate_rows(
    x: np.ndarray,
    y: np.ndarray,
    threshold: float,
    min_days: int,
    relative_error: float,
    is_self_join: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices on each side whose correlation with another row may reach ``threshold``.

    Each value may be off by up to ``relative_error``. This rotates a centred series by an angle of at most twice
    the error times its condition number.
    """
    is_candidate_x = np.zeros(len(x), bool)
    is_candidate_y = np.zeros(len(y), bool)
    for offset, correlation, condition_number in _blockwise_correlations(
        x, y, min_days
    ):
        candidate_mask = (
            correlation + 2 * relative_error * condition_number >= threshold
        )
        if is_self_join:
            np.fill_diagonal(candidate_mask[:, offset:], False)
        is_candidate_x[offset : offset + len(candidate_mask)] = candidate_mask.any(
            axis=1
        )
        is_candidate_y |= candidate_mask.any(axis=0)
    return np.flatnonzero(is_candidate_x), np.flatnonzero(is_candidate_y)
