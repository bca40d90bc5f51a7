"""Pruning of ticker pairs, with no false negatives, before their full return series are shuffled for comparison.

Tickers are sorted by date range and grouped into large blocks. Block pairs with too little date overlap are skipped.
The rest are compared as sketches quantized to two bytes per day, whose rounding error bounds the correlation error.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.matrices import (
    SKETCH_ERROR,
    from_sketch,
    find_candidate_rows,
    to_matrix,
    to_sketch,
)
from candlemill.operators.ordering import with_position
from candlemill.operators.tiles import TILE_KEY
from candlemill.sources.scratch import materialize

SCREENING_BLOCK_SIZE = 2048

SKETCH_SCHEMA = "block bigint, tickers array<string>, days array<int>, cells binary"


def _build_block_sketch(key: tuple[pa.Scalar, ...], series: pa.Table) -> pa.Table:
    days = (
        pc.unique(pc.struct_field(pc.list_flatten(series["returns"]), "day"))
        .sort()
        .to_numpy()
    )
    sketch = to_sketch(to_matrix(series["returns"], days))
    return pa.table(
        {
            "block": [key[0]],
            "tickers": [series["ticker"].to_pylist()],
            "days": [days],
            "cells": [sketch],
        }
    )


def _screen_block_pair(
    low_block: dict, high_block: dict, threshold: float, min_days: int
) -> list[dict]:
    _, *common_day_indices = np.intersect1d(
        low_block["days"], high_block["days"], return_indices=True
    )
    x, y = (
        from_sketch(block["cells"], len(block["days"]))[:, day_indices]
        for block, day_indices in zip((low_block, high_block), common_day_indices)
    )
    is_diagonal = low_block["block"] == high_block["block"]
    candidate_rows = find_candidate_rows(
        x, y, threshold, min_days, SKETCH_ERROR, is_diagonal
    )
    return [
        {
            "low_block": low_block["block"],
            "high_block": high_block["block"],
            "block": block["block"],
            "ticker": block["tickers"][i],
        }
        for block, row_indices in zip(
            [low_block] if is_diagonal else [low_block, high_block], candidate_rows
        )
        for i in row_indices
    ]


def find_tile_candidates(
    series: DataFrame, threshold: float, min_days: int, block_size: int
) -> DataFrame:
    """Per ``TILE_KEY``, return each ``ticker`` that may be in a correlated pair, with its ``block``. None are missed."""
    eligible_df = series.filter(F.size("returns") >= min_days)
    date_ranges_df = eligible_df.selectExpr(
        "ticker", "array_min(returns.day) AS first", "array_max(returns.day) AS last"
    )
    ranked_df = with_position(date_ranges_df, ["first", "last", "ticker"])
    blocks_df = ranked_df.selectExpr(
        "ticker", "first", "last", f"(position - 1) div {block_size} AS block"
    )
    block_series_df = eligible_df.join(blocks_df.select("ticker", "block"), "ticker")
    sketches_df = materialize(
        block_series_df.groupBy("block").applyInArrow(
            _build_block_sketch, SKETCH_SCHEMA
        )
    )

    block_ranges_df = blocks_df.groupBy("block").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    block_pairs_df = block_ranges_df.selectExpr(
        "block AS high_block", "first", "explode(sequence(0, block)) AS low_block"
    )
    pair_ranges_df = block_pairs_df.join(
        block_ranges_df.selectExpr("block AS low_block", "last"), "low_block"
    )
    tiles_df = materialize(
        pair_ranges_df.filter(f"last - first + 1 >= {min_days}").select(*TILE_KEY)
    )
    num_partitions = max(1, tiles_df.count())

    def join_sketches_to_tiles(side: str) -> DataFrame:
        side_sketches_df = sketches_df.select(
            F.col("block").alias(f"{side}_block"), F.struct("*").alias(side)
        )
        return tiles_df.join(
            side_sketches_df.hint("merge"), f"{side}_block"
        ).repartition(num_partitions, *TILE_KEY)

    def screen_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low_block, high_block in zip(batch["low"], batch["high"]):
                if candidates := _screen_block_pair(
                    low_block.as_py(), high_block.as_py(), threshold, min_days
                ):
                    yield pa.RecordBatch.from_pylist(candidates)

    sketch_pairs_df = join_sketches_to_tiles("low").join(
        join_sketches_to_tiles("high").hint("merge"), TILE_KEY
    )
    return sketch_pairs_df.mapInArrow(
        screen_batches,
        "low_block bigint, high_block bigint, block bigint, ticker string",
    )
