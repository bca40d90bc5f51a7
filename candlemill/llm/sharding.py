"""Weighted rendezvous hashing of records to shards, using only built-in DataFrame functions.

Each key is scored against every shard and assigned to the highest-scoring one. A score depends only on the key, the
shard id and its weight, so adding or upweighting a shard only moves records into it, and removing a shard only moves
its own records. See Thaler and Ravishankar (1998), and Schindelhauer and Schomaker (2005) for the weights.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.columns import ColumnOrName, as_column, numeric_array_literal
from candlemill.llm.corpus import uniform, unique_column_name

# Slots are numbered in about this many independent buckets across all shards, so no task holds a whole shard.
MAX_BUCKETS_PER_SHARD = 1 << 16


def shard_for_key(key: ColumnOrName, weights: Sequence[float]) -> Column:
    """Return the shard id for a key. Shard ``n`` receives a share of the keys proportional to ``weights[n]``.

    A weight of 0 disables a shard without renumbering the others. Keys are hashed as strings, so widening an integer
    column does not change assignments. Null is treated like any other key, and ties go to the higher shard id.
    """
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            "Shard weights must be finite and not negative, and at least one must be positive."
        )
    stable_key = as_column(key).cast("string")

    def score_shard(weight: Column, shard: Column) -> Column:
        return F.struct(
            (-weight / F.log(uniform(stable_key, shard))).alias("bid"),
            shard.alias("shard"),
        )

    return F.array_max(
        F.transform(numeric_array_literal(weights, "double"), score_shard)
    )["shard"]


def assign_shards(
    records: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    identity_cols: Sequence[str] = (),
) -> DataFrame:
    """Add or replace each record's ``shard`` and ``slot``, its consecutive zero-based position within the shard.

    Slots are ordered by the hash of the key and ``identity_cols``, giving each shard a deterministic random order.
    If the key is skewed, such as a source or null, pass columns that distinguish the records in ``identity_cols``
    to spread the numbering across tasks. Duplicate rows are kept, in adjacent slots. Empty input returns no rows.
    """
    bucket_col = unique_column_name(records, "lane")
    offset_col = unique_column_name(records, "before")
    sort_key = uniform(key, *identity_cols)
    buckets_per_shard = math.ceil(MAX_BUCKETS_PER_SHARD / len(weights))
    bucketed_df = records.withColumns(
        {
            "shard": shard_for_key(key, weights),
            bucket_col: F.floor(sort_key * buckets_per_shard),
        }
    )

    preceding_buckets = (
        Window.partitionBy("shard")
        .orderBy(bucket_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts_df = bucketed_df.groupBy("shard", bucket_col).count()
    offsets_df = counts_df.select(
        "shard",
        bucket_col,
        F.coalesce(F.sum("count").over(preceding_buckets), F.lit(0)).alias(offset_col),
    )

    bucket_row_number = F.row_number().over(
        Window.partitionBy("shard", bucket_col).orderBy(sort_key, key, *identity_cols)
    )
    numbered_df = bucketed_df.withColumn("slot", bucket_row_number).join(
        F.broadcast(offsets_df), ["shard", bucket_col]
    )
    return numbered_df.withColumn("slot", F.col(offset_col) + F.col("slot") - 1).drop(
        bucket_col, offset_col
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write sharded records to a new Parquet directory, partitioned by shard, with a range of slots in each file."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
