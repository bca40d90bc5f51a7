"""Tests for rendezvous sharding: weighted distribution, stability under resharding and slot assignment."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from candlemill.llm import queries
from candlemill.llm.sharding import assign_shards, shard_for_key, write_shards
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    write_table,
)


def assert_contiguous_slots(assignments: list[tuple]) -> None:
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def test_shard_sizes_follow_weights_and_resharding_minimizes_key_movement(spark):
    weight_configs = [[1, 2, 1, 4], [1, 2, 1, 4, 2], [1, 0, 1, 4], [3, 2, 1, 4]]
    rows = (
        spark.range(20_000)
        .select(*[shard_for_key("id", weights) for weights in weight_configs])
        .collect()
    )
    for i, weights in enumerate(weight_configs):
        sizes = Counter(row[i] for row in rows)
        fractions = [sizes[shard] / len(rows) for shard in range(len(weights))]
        assert fractions == pytest.approx(
            [weight / sum(weights) for weight in weights], abs=0.012
        )
    for before, after_add, after_remove, after_reweight in rows:
        assert after_add in (before, 4) and after_reweight in (before, 0)
        assert after_remove != 1 and before in (after_remove, 1)


def test_int_and_long_keys_map_to_same_shard(spark):
    long_key_shard, int_key_shard = (
        shard_for_key(F.col("id").cast(dtype), [1] * 9) for dtype in ("long", "int")
    )
    assert spark.range(200).filter(long_key_shard != int_key_shard).isEmpty()


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [1, float("nan")]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key("id", weights)


def test_assigns_slots_to_all_edge_case_rows(spark):
    documents_df = create_documents_df(spark, EDGE_CASE_ROWS).withColumns(
        {"lane": F.lit("own"), "slot": F.lit("replaced")}
    )
    sharded_df = assign_shards(documents_df, [1, 1])
    assert set(sharded_df.columns) == {*documents_df.columns, "shard"}
    rows = collect_sorted_rows(sharded_df, "doc_id", "text", "lane", "shard", "slot")
    assert [row[:3] for row in rows] == sort_rows(
        (*row, "own") for row in EDGE_CASE_ROWS
    )
    assert_contiguous_slots([row[3:] for row in rows])
    assert assign_shards(create_documents_df(spark, []), [1, 1]).isEmpty()


def test_hot_key_is_spread_across_partitions_and_written_in_slot_order(
    spark, as_if_large, tmp_path
):
    sharded_df = assign_shards(
        spark.range(900).selectExpr("id", "if(id < 600, -1, id) AS site"),
        [1] * 3,
        "site",
        ["id"],
    )
    partition_sizes = Counter(
        collect_sorted_rows(
            sharded_df.withColumn("task", F.spark_partition_id()), "task"
        )
    )
    assert max(partition_sizes.values()) < 200
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = [
            slot
            for path in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_query_reports_size_and_checksum_per_document(spark, tmp_path):
    write_table(tmp_path, "documents", doc_id=range(300), text=[None, "", "né"] * 100)
    rows = sorted(queries.document_shards(spark, str(tmp_path)).collect())
    assert [row[1:4] for row in rows[:3]] == [
        (8, 0, "key"),
        (8, 0, "key"),
        (11, zlib.crc32("né".encode()), "key"),
    ]
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {24}
    assert_contiguous_slots([(row.shard, row.slot) for row in rows])
