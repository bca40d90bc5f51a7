"""Exact top-k inner-product search using cover trees over both the queries and the data.

Both sides are hash-partitioned by id into blocks of bounded size, which avoids skew even if one vector makes up a
third of the table. Each block is indexed once. Each (query tree, data tree) pair is searched within a task, which
emits only ``k`` rows per query.
"""

import math
from collections.abc import Iterator
from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.columns import ColumnOrName
from candlemill.llm.corpus import materialize
from candlemill.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch

# Vector components per block: 32,768 vectors of 64 dimensions, or 16 MB.
BLOCK_COMPONENTS = 1 << 21

TREE_ARRAY_TYPES = {
    field.name: "double" if field.name == "radius" else "long"
    for field in fields(CoverTree)
}


def quantise_embedding(embedding: ColumnOrName, scale: float) -> Column:
    """Quantise each component ``x`` to ``floor(scale * x)``. Null if the vector or a component is null or not finite."""
    is_finite = F.forall(embedding, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        is_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def _build_tree_row(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
    """Build a block's cover tree and serialise it as one row of arrays."""
    vectors = block["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    rows = np.zeros((len(block), 1 + lengths.max()), np.int64)
    rows[:, 0] = block["vec_id"].to_numpy()
    rows[:, 1:][
        np.arange(lengths.max()) < lengths[:, None]
    ] = vectors.flatten().to_numpy()
    rows = rows[np.lexsort(rows.T[::-1])]
    ids, first_indices = np.unique(rows[:, 0], return_index=True)
    tree = CoverTree.build(ids, rows[first_indices, 1:])
    return pa.table(
        {"block": [key[0]]}
        | {name: [getattr(tree, name).ravel()] for name in TREE_ARRAY_TYPES}
    )


def _tree_from_row(row: pa.StructScalar) -> CoverTree:
    arrays = {name: row[name].values.to_numpy() for name in TREE_ARRAY_TYPES}
    return CoverTree(
        **arrays | {"vectors": arrays["vectors"].reshape(len(arrays["ids"]), -1)}
    )


def _build_block_trees(
    vectors: DataFrame, block_components: int, min_blocks: int
) -> tuple[DataFrame, int]:
    """Return a materialised DataFrame with one ``tree`` per non-empty ``block``, and the total number of blocks."""
    is_valid = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    valid_df = vectors.filter(is_valid).select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    total_components = valid_df.agg(F.sum(F.size("vector"))).first()[0] or 0
    num_blocks = max(min_blocks, math.ceil(total_components / block_components))
    partitioned_df = valid_df.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
    ).repartition(2 * num_blocks, "block")
    schema = ", ".join(
        [
            "block long",
            *(
                f"{name} array<{element_type}>"
                for name, element_type in TREE_ARRAY_TYPES.items()
            ),
        ]
    )
    trees_df = materialize(
        partitioned_df.groupBy("block").applyInArrow(_build_tree_row, schema),
        "cover-trees",
    )
    return (
        trees_df.select("block", F.struct(*TREE_ARRAY_TYPES).alias("tree")),
        num_blocks,
    )


def top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Vectors with the query's own id are excluded, and ties
    go to the smaller id. If there are fewer than ``k`` candidates, all are returned. Rows with a null id, vector or
    component are dropped. Rows are deduplicated by id, keeping the lexicographically smallest vector. Shorter
    vectors are zero-padded. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    query_trees_df, num_query_blocks = _build_block_trees(queries, block_components, 1)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    data_trees_df, num_data_blocks = _build_block_trees(
        vectors, block_components, math.ceil(parallelism / num_query_blocks)
    )

    def replicate_trees(
        trees_df: DataFrame, side: str, other_side: str, num_copies: int
    ) -> DataFrame:
        explode_expr = f"explode(sequence(0L, {num_copies - 1})) AS {other_side}_block"
        replicated_df = trees_df.selectExpr(
            f"block AS {side}_block", explode_expr, f"tree AS {side}"
        )
        return replicated_df.repartition(
            2 * num_query_blocks * num_data_blocks, "query_block", "data_block"
        )

    def search_tree_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_tree, data_tree in zip(batch["query"], batch["data"]):
                result = DualTreeSearch(
                    _tree_from_row(query_tree), _tree_from_row(data_tree), k
                ).run()
                query_idx, neighbour_idx = np.nonzero(result.scores != NO_SCORE)
                columns = [
                    result.queries.ids[query_idx],
                    result.ids[query_idx, neighbour_idx],
                    result.scores[query_idx, neighbour_idx],
                ]
                yield pa.record_batch(columns, names=["query_id", "vec_id", "score"])

    tree_pairs_df = replicate_trees(
        query_trees_df, "query", "data", num_data_blocks
    ).join(
        replicate_trees(data_trees_df, "data", "query", num_query_blocks).hint("merge"),
        ["query_block", "data_block"],
    )
    candidates_df = tree_pairs_df.select("query", "data").mapInArrow(
        search_tree_pairs, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)
