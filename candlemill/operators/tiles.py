"""Tiled pairwise comparison of return series.

Tickers are hashed into blocks of bounded size, and a tile is a pair of blocks. A task receives a tile's series
once, regardless of how many pairs it compares, which avoids shuffling a row per pair and day.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from candlemill.functions.columns import ColumnOrName
from candlemill.functions.matrices import (
    pair_correlations,
    find_correlated_pairs,
    to_matrix,
)
from candlemill.operators.silver import rows_with_return
from candlemill.operators.skew import materialize_lookup

BLOCK_SIZE = 512
TILE_KEY = ["low_block", "high_block"]

# Minimum number of dates two tickers must share for their correlation to be meaningful.
MIN_COMMON_DAYS = 60


def collect_return_series(silver: DataFrame) -> DataFrame:
    """Collect each ticker's ``returns`` into an array of (day, value), bounded in size by the number of dates."""
    returns_agg = F.expr(
        "collect_list(named_struct('day', unix_date(date), 'value', daily_return_pct)) AS returns"
    )
    return rows_with_return(silver).groupBy("ticker").agg(returns_agg)


def _block(ticker_col: str, num_blocks: ColumnOrName) -> Column:
    return F.pmod(F.xxhash64(ticker_col), num_blocks)


def _tile_key_columns(
    block_a: ColumnOrName, block_b: ColumnOrName
) -> dict[str, Column]:
    return {
        "low_block": F.least(block_a, block_b),
        "high_block": F.greatest(block_a, block_b),
    }


def group_by_tile(
    series: DataFrame, bucket_key: Sequence[str], block_size: int = BLOCK_SIZE
) -> GroupedData:
    """Group series into tiles of about two blocks, so that each pair within a bucket is compared exactly once."""
    block_counts = series.groupBy(*bucket_key).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    with_block_counts = series.join(materialize_lookup(block_counts), list(bucket_key))
    replicated = with_block_counts.withColumn(
        "block", _block("ticker", "blocks")
    ).withColumn("partner", F.expr("explode(sequence(0, blocks - 1))"))
    tile_series = replicated.withColumns(_tile_key_columns("block", "partner"))
    return tile_series.select(
        *bucket_key, *TILE_KEY, "block", "ticker", "returns"
    ).groupBy(*bucket_key, *TILE_KEY)


def tile_links(
    tile: pa.Table, threshold: float, min_days: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and correlations of a tile's pairs that meet ``threshold``, in both directions."""
    left, right = (
        np.flatnonzero(pc.equal(tile["block"], tile[side]).to_numpy())
        for side in TILE_KEY
    )
    src, dst, correlation = find_correlated_pairs(
        to_matrix(tile["returns"]), left, right, threshold, min_days
    )
    return (
        np.concatenate([src, dst]),
        np.concatenate([dst, src]),
        np.tile(correlation, 2),
    )


def _correlate_pair_batch(pairs: pa.Table, series: pa.Table) -> pa.Table:
    tickers = series["ticker"].combine_chunks()
    pairs = pairs.filter(
        pc.and_(
            pc.is_in(pairs["ticker_a"], tickers), pc.is_in(pairs["ticker_b"], tickers)
        )
    )
    left, right = (
        pc.index_in(pairs[side], tickers).to_numpy()
        for side in ("ticker_a", "ticker_b")
    )
    common_days, correlation = pair_correlations(
        to_matrix(series["returns"]), left, right
    )
    result = pairs.select(["ticker_a", "ticker_b"]).append_column(
        "common_days", pa.array(common_days)
    )
    return result.append_column("correlation", pa.array(correlation, from_pandas=True))


def correlate_pairs(pairs: DataFrame, series: DataFrame) -> DataFrame:
    """Compute ``common_days`` and ``correlation`` for distinct (``ticker_a``, ``ticker_b``) pairs.

    Pairs missing either series are dropped. The correlation is null if either side is constant. Pairs in the same
    ``batch`` are computed together, and a series is shuffled once to each batch that needs it. ``pairs`` is read twice.
    """
    batch_tickers = pairs.select(
        "batch", F.explode(F.array("ticker_a", "ticker_b"))
    ).toDF("batch", "ticker")
    batch_series = batch_tickers.distinct().join(series.hint("merge"), "ticker")
    schema = "ticker_a string, ticker_b string, common_days bigint, correlation double"
    return (
        pairs.groupBy("batch")
        .cogroup(batch_series.groupBy("batch"))
        .applyInArrow(_correlate_pair_batch, schema)
    )
