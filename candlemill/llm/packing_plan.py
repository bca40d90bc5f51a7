"""Compute sequence packing patterns and their repeat counts using only a histogram of piece lengths.

The plan's size depends on the context length, not the corpus size. See Krell et al., "Efficient Sequence Packing
without Cross-contamination" (2021).
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

# For least squares, lengths are rounded up into at most this many buckets, with up to MAX_PACKING_DEPTH per sequence.
LENGTH_BUCKETS = 256
MAX_PACKING_DEPTH = 3


class PackingPattern(NamedTuple):
    """The piece lengths in one sequence, and the number of sequences that use this pattern."""

    lengths: Counter[int]
    repeats: int


def enumerate_exact_fits(
    total: int, depth: int, min_value: int = 1
) -> Iterator[tuple[int, ...]]:
    """Yield every integer partition of ``total`` into at most ``depth`` parts, with the parts in ascending order."""
    yield (total,)
    if depth > 1:
        for first in range(min_value, total // 2 + 1):
            yield from (
                (first, *rest)
                for rest in enumerate_exact_fits(total - first, depth - 1, first)
            )


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimises ``||matrix @ x - target||``, using the Lawson-Hanson active-set method.

    The solution has no more non-zero entries than the matrix has rows, so rounding it introduces little error.
    """
    solution = np.zeros(matrix.shape[1])
    passive_set = np.zeros(0, int)
    tolerance = 1e-9 * max(1.0, np.abs(target).max())
    for _ in range(3 * matrix.shape[1]):
        neg_gradient = (
            target - matrix[:, passive_set] @ solution[passive_set]
        ) @ matrix
        neg_gradient[passive_set] = 0
        if neg_gradient.max() <= tolerance:
            break
        passive_set = np.append(passive_set, neg_gradient.argmax())
        while True:
            columns = matrix[:, passive_set]
            current = solution[passive_set]
            unconstrained = np.linalg.solve(columns.T @ columns, target @ columns)
            infeasible = unconstrained < 0
            step = (current[infeasible] / (current - unconstrained)[infeasible]).min(
                initial=1.0
            )
            updated = current + step * (unconstrained - current)
            solution[passive_set] = np.where(updated > 1e-3 * tolerance, updated, 0)
            passive_set = passive_set[solution[passive_set] > 0]
            if not infeasible.any():
                break
    return solution


def _allocate_pattern(
    remaining: Counter[int], lengths: Counter[int], max_repeats: float = math.inf
) -> PackingPattern:
    """Allocate as many repeats of a pattern as possible, up to ``max_repeats``, updating ``remaining`` in place."""
    repeats = min(
        max_repeats, *(remaining[length] // count for length, count in lengths.items())
    )
    for length, count in lengths.items():
        remaining[length] -= count * repeats
        if not remaining[length]:
            del remaining[length]
    return PackingPattern(lengths, repeats)


def _longest_per_bucket(
    remaining: Counter[int], buckets: Sequence[int], bucket_width: int
) -> Counter[int] | None:
    """Select the longest remaining piece from each bucket, or return None if any bucket is exhausted."""
    lengths: Counter[int] = Counter()
    for bucket in buckets:
        candidates = range(bucket * bucket_width, (bucket - 1) * bucket_width, -1)
        if (
            length := next(
                (
                    length
                    for length in candidates
                    if remaining[length] > lengths[length]
                ),
                None,
            )
        ) is None:
            return None
        lengths[length] += 1
    return lengths


def least_squares_patterns(
    remaining: Counter[int], window: int
) -> list[PackingPattern]:
    """Allocate the mix of depth-limited, window-filling patterns that best fits the length histogram.

    Repeat counts are rounded and capped by the pieces actually available. Updates ``remaining`` in place.
    """
    bucket_width = math.ceil(window / LENGTH_BUCKETS)
    combinations = list(enumerate_exact_fits(window // bucket_width, MAX_PACKING_DEPTH))
    packing_matrix = np.zeros(
        (math.ceil(window / bucket_width), len(combinations)), order="F"
    )
    for column, buckets in enumerate(combinations):
        np.add.at(packing_matrix[:, column], np.array(buckets) - 1, 1)
    histogram = np.bincount(
        (np.array(list(remaining), int) - 1) // bucket_width,
        list(remaining.values()),
        len(packing_matrix),
    )
    repeats = np.rint(non_negative_least_squares(packing_matrix, histogram))

    patterns = []
    for column in np.flatnonzero(repeats):
        pending_repeats = int(repeats[column])
        while pending_repeats and (
            lengths := _longest_per_bucket(
                remaining, combinations[column], bucket_width
            )
        ):
            patterns.append(_allocate_pattern(remaining, lengths, pending_repeats))
            pending_repeats -= patterns[-1].repeats
    return patterns


def greedy_patterns(
    remaining: Counter[int], window: int, max_padding: int
) -> list[PackingPattern]:
    """Greedily pack sequences with the longest pieces that fit, with no depth limit, updating ``remaining`` in place.

    A piece is left unallocated if its sequence would need more than ``max_padding`` padding tokens.
    """
    patterns = []
    for first_length in sorted(remaining, reverse=True):
        while remaining[first_length]:
            available = sorted(remaining)
            lengths = Counter([first_length])
            capacity = window - first_length
            index = len(available)
            while (index := bisect_right(available, capacity, hi=index) - 1) >= 0:
                length = available[index]
                if count := min(
                    capacity // length, remaining[length] - lengths[length]
                ):
                    lengths[length] += count
                    capacity -= count * length
            if capacity > max_padding:
                break
            patterns.append(_allocate_pattern(remaining, lengths))
    return patterns


def plan_patterns(
    histogram: Mapping[int, int], window: int, max_padding: int
) -> tuple[list[PackingPattern], Counter[int]]:
    """Return the packing patterns for a length histogram, and counts of pieces that couldn't be packed efficiently."""
    remaining = Counter(histogram)
    patterns = least_squares_patterns(remaining, window) + greedy_patterns(
        remaining, window, max_padding
    )
    return patterns, remaining
