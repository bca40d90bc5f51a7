"""Ticker similarity: exact correlation groups and hash-based approximate nearest neighbours."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.matrices import pair_correlations, to_matrix
from candlemill.functions.packed import pack_series_column
from candlemill.operators.components import connected_components
from candlemill.operators.ordering import with_position
from candlemill.operators.peer_hashing import BUCKET_KEY, BUCKET_SIZE, bucket_returns
from candlemill.operators.screening import SCREENING_BLOCK_SIZE, find_tile_candidates
from candlemill.operators.tiles import (
    BLOCK_SIZE,
    MIN_COMMON_DAYS,
    TILE_KEY,
    collect_return_series,
    tile_links,
    group_by_tile,
)
from candlemill.sources.scratch import materialize

# Correlations within a hash bucket are noisy, so candidates may miss the threshold by this margin.
# Below the minimum number of days, the correlation is not meaningful.
CANDIDATE_THRESHOLD_MARGIN = 0.05
CANDIDATE_MIN_DAYS = 8

# Block size multiplier for comparing full series, relative to bucket blocks. Larger blocks reduce replication.
SERIES_BLOCK_FACTOR = 4

LINK_SUMMARY_SCHEMA = "ticker string, reaches string, links bigint"
PEERS_SCHEMA = "ticker string, peer string, common_days bigint, correlation double"


def _summarize_tile_links(tile: pa.Table, threshold: float, min_days: int) -> pa.Table:
    """Return each linked ticker's link count and the smallest ticker in its connected component within the tile."""
    tile = tile.sort_by("ticker")
    src, dst, _ = tile_links(tile, threshold, min_days)
    roots = np.arange(tile.num_rows)
    while np.any(roots[src] != roots[dst]):
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    nodes, link_counts = np.unique(src, return_counts=True)
    tickers = tile["ticker"]
    return pa.table(
        {
            "ticker": tickers.take(nodes),
            "reaches": tickers.take(roots[nodes]),
            "links": link_counts,
        }
    )


def correlation_groups(
    silver: DataFrame,
    threshold: float = 0.8,
    min_days: int = MIN_COMMON_DAYS,
    block_size: int = SCREENING_BLOCK_SIZE,
) -> DataFrame:
    """Group tickers into connected components, linking pairs with a correlation of at least ``threshold``.

    The result is exact. A series is replicated only to tiles where screening can't rule out a link for it. Pairs are
    never emitted as rows: each tile outputs one row per linked ticker, even if its tickers are fully connected.
    """
    series = materialize(collect_return_series(silver))
    tiles = (
        find_tile_candidates(series, threshold, min_days, block_size)
        .join(series, "ticker")
        .groupBy(*TILE_KEY)
    )
    summaries = materialize(
        tiles.applyInArrow(
            lambda tile: _summarize_tile_links(tile, threshold, min_days),
            LINK_SUMMARY_SCHEMA,
        )
    )
    roots = connected_components(summaries, "ticker", "reaches").withColumnRenamed(
        "node", "ticker"
    )
    link_counts = summaries.groupBy("ticker").agg(F.sum("links").alias("links"))
    non_root_counts = roots.groupBy(F.col("root").alias("group_ticker")).agg(
        F.count("*").alias("followers")
    )
    return (
        series.join(roots, "ticker", "left")
        .join(link_counts, "ticker", "left")
        .withColumn("group_ticker", F.coalesce("root", "ticker"))
        .join(non_root_counts, "group_ticker", "left")
        .selectExpr(
            "ticker",
            "group_ticker",
            "coalesce(followers, 0) + 1 AS group_size",
            "coalesce(links, 0) AS link_count",
        )
    )


def _find_top_peers(
    tile: pa.Table, threshold: float, min_days: int, max_peers: int
) -> pa.Table:
    """Return each ticker's most correlated peers within a tile, up to ``max_peers``."""
    tile = tile.sort_by("ticker")
    src, dst, correlation = tile_links(tile, threshold, min_days)
    order = np.lexsort((dst, -correlation.round(12), src))
    src, dst = src[order], dst[order]
    is_top_peer = np.arange(len(src)) - np.searchsorted(src, src) < max_peers
    src = src[is_top_peer]
    dst = dst[is_top_peer]
    tickers = tile["ticker"]
    columns = [
        tickers.take(src),
        tickers.take(dst),
        *pair_correlations(to_matrix(tile["returns"]), src, dst),
    ]
    return pa.table(columns, names=["ticker", "peer", "common_days", "correlation"])


def build_neighbourhood_tiles(neighbours: DataFrame, block_size: int) -> DataFrame:
    """For each ``TILE_KEY``, return each ``ticker`` sharing a neighbourhood with the other block, and its ``block``.

    A ticker belongs to a neighbourhood for nearly every frame and hash table, and these overlap, so the result is
    deduplicated to one row per ticker and tile. Tickers with the same minimum neighbourhood ID are blocked together.
    """
    primary_neighbourhoods = neighbours.groupBy("ticker").agg(
        F.min("reaches").alias("home")
    )
    blocks = with_position(primary_neighbourhoods, ["home", "ticker"]).selectExpr(
        "ticker", f"(position - 1) div {block_size} AS block"
    )
    members = neighbours.join(blocks, "ticker")
    partner_blocks = members.selectExpr("reaches", "block AS partner").distinct()
    tile_key_exprs = [
        "least(block, partner) AS low_block",
        "greatest(block, partner) AS high_block",
    ]
    return (
        members.join(partner_blocks, "reaches")
        .selectExpr(*tile_key_exprs, "block", "ticker")
        .distinct()
    )


def similar_tickers(
    silver: DataFrame,
    max_peers: int = 5,
    threshold: float = 0.7,
    min_days: int = MIN_COMMON_DAYS,
    bucket_size: int = BUCKET_SIZE,
    block_size: int = BLOCK_SIZE,
    seed: int = 42,
) -> DataFrame:
    """Find up to ``max_peers`` most correlated peers per ticker, with a correlation of at least ``threshold``.

    Tickers that correlate within a hash bucket form a neighbourhood, identified by its smallest ticker. Full series
    are then compared in the tiles that the neighbourhoods span, so the reported values are exact, though a few pairs
    can be missed. Candidates are neither capped nor expanded into pairs, and no two series are compared twice.
    """
    series = materialize(
        collect_return_series(silver).filter(F.size("returns") >= min_days)
    )

    def find_candidates(tile: pa.Table) -> pa.Table:
        return _summarize_tile_links(
            tile,
            threshold - CANDIDATE_THRESHOLD_MARGIN,
            min(min_days, CANDIDATE_MIN_DAYS),
        )

    buckets = group_by_tile(
        bucket_returns(series, threshold, bucket_size, seed), BUCKET_KEY, block_size
    )
    neighbours = materialize(
        buckets.applyInArrow(find_candidates, LINK_SUMMARY_SCHEMA)
        .select("ticker", "reaches")
        .distinct()
    )
    tiles = build_neighbourhood_tiles(neighbours, SERIES_BLOCK_FACTOR * block_size)
    tile_series = tiles.join(
        series.withColumn("returns", pack_series_column("returns")).hint("merge"),
        "ticker",
    )
    pairs = tile_series.groupBy(*TILE_KEY).applyInArrow(
        lambda tile: _find_top_peers(tile, threshold, min_days, max_peers), PEERS_SCHEMA
    )

    rank = F.row_number().over(
        Window.partitionBy("ticker").orderBy(F.desc("correlation"), "peer")
    )
    ranked = pairs.select(
        "ticker", "peer", rank.alias("place"), "common_days", "correlation"
    )
    return ranked.filter(F.col("place") <= max_peers)
