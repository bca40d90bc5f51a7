"""Tests for warehouse tables and scratch directories."""

import random
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from candlemill.operators.changes import apply_changes, diff_rows
from candlemill.schemas import LONG, STRING, build_schema
from candlemill.sources import table as table_module
from candlemill.sources.scratch import (
    get_checkpoint_dir,
    create_scratch_dir,
    create_small_df,
)
from tests.helpers import day, load, create_bronze_df, collect_sorted_rows

SCHEMA = build_schema(id=LONG, revision=LONG, note=STRING)


@pytest.fixture
def table(warehouse):
    return warehouse.table("notes", ["id"], SCHEMA)


@pytest.fixture
def frame(spark):
    return lambda *rows: create_small_df(spark, rows, SCHEMA).coalesce(1)


def test_missing_table_reads_as_empty_or_raises(table):
    assert table.read_or_empty().isEmpty()
    with pytest.raises(FileNotFoundError, match="notes"):
        table.read()


def test_replace_preserves_snapshot_for_existing_readers(warehouse, table, frame):
    table.replace(frame((1, 1, "old")))
    snapshot_df = table.read()
    table.replace(
        frame((2, 1, "new")).select(
            "note", "revision", F.col("id").cast("int"), F.lit("extra")
        )
    )
    assert collect_sorted_rows(table.read()) == [(2, 1, "new")]
    assert collect_sorted_rows(snapshot_df) == [(1, 1, "old")]
    assert [Path(path).name for path in warehouse.superseded_paths()] == [
        Path(snapshot_df.inputFiles()[0]).parent.name
    ]


def test_table_without_declared_schema_uses_latest_write_schema(warehouse, frame):
    table = warehouse.table("anything", ["id"])
    table.replace(frame((1, 1, "old")))
    table.replace(frame((2, 1, "new")).selectExpr("id", "id / 4 AS share"))
    assert collect_sorted_rows(table.read()) == [(2, 0.5)]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(table, frame):
    table.replace(frame((1, 1, "old")))
    with pytest.raises(PySparkException):
        table.replace(
            frame((2, 1, "new"))
            .repartition(1)
            .withColumn("note", F.raise_error("note").cast("string"))
        )
    assert collect_sorted_rows(table.read(["note"])) == [("old",)]
    table.replace(frame((2, 1, "new")))
    assert collect_sorted_rows(table.read(["note"])) == [("new",)]


def test_upsert_applies_only_new_keys_and_strictly_newer_rows(table, frame):
    table.replace(frame((1, 5, "kept"), (2, 5, "kept"), (3, 5, "old")))
    incoming_df = frame((1, 4, "stale"), (2, 5, "tied"), (3, 6, None), (4, 1, "new"))
    assert collect_sorted_rows(
        table.upsert(incoming_df, ["revision"]), "id", "change"
    ) == [(3, "updated"), (4, "inserted")]
    assert table.upsert(incoming_df, ["revision"]).isEmpty()
    assert collect_sorted_rows(table.read()) == [
        (1, 5, "kept"),
        (2, 5, "kept"),
        (3, 6, None),
        (4, 1, "new"),
    ]


def test_applying_diff_reproduces_target_table(frame):
    before_df = frame((1, None, None), (2, 1, "x"), (3, 1, "gone"))
    after_df = frame((1, None, None), (2, 1, None), (4, None, None))
    changes_df = diff_rows(before_df, after_df, ["id"], previous={"old_note": "note"})
    assert collect_sorted_rows(changes_df, "id", "note", "change", "old_note") == [
        (2, None, "updated", "x"),
        (3, "gone", "deleted", "gone"),
        (4, None, "inserted", None),
    ]
    assert collect_sorted_rows(
        apply_changes(before_df, changes_df, ["id"])
    ) == collect_sorted_rows(after_df)


def get_input_dirs(df) -> set[str]:
    return {path.removeprefix("file://").rsplit("/", 1)[0] for path in df.inputFiles()}


def test_merge_writes_only_affected_partitions(spark, warehouse, configure):
    configure({table_module.PERIOD_SETTING: "month"})
    bronze = warehouse.bronze
    bronze.replace(
        create_bronze_df(spark, [load("A", offset, 1.0, 1) for offset in (0, 40)])
    )
    january_dir, february_dir = sorted(get_input_dirs(bronze.read()))
    bronze.upsert(
        create_bronze_df(spark, [load("A", 41, 2.0, 2), load("A", 0, 9.0, 0)]),
        ["loaded_at"],
    )
    assert {january_dir, february_dir} < get_input_dirs(bronze.read())

    bronze.upsert(create_bronze_df(spark, [load("A", 40, 3.0, 3)]), ["loaded_at"])
    assert get_input_dirs(bronze.read()) & {january_dir, february_dir} == {january_dir}
    assert february_dir in warehouse.superseded_paths()
    assert not any(
        input_dir.startswith(tuple(warehouse.superseded_paths()))
        for input_dir in get_input_dirs(bronze.read())
    )
    assert collect_sorted_rows(bronze.read(), "date", "close") == [
        (day(0), 1),
        (day(40), 3),
        (day(41), 2),
    ]
    assert collect_sorted_rows(bronze.read_or_empty(day(1), day(41)), "date") == [
        (day(40),)
    ]


def test_repeated_merges_produce_correct_rows_and_compact_directories(
    spark, table, frame, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_FOLDERS_PER_PERIOD", 3)
    rng = random.Random(1)
    expected = {key: (key, 0, str(rng.random())) for key in range(10)}
    table.replace(frame(*expected.values()))
    for revision in range(1, 8):
        random_changes = [
            (key, revision, None, rng.choice(["updated", "deleted"]))
            for key in rng.sample(range(12), 4)
        ]
        changes = (
            random_changes
            if revision < 4
            else [(100 + revision, revision, None, "inserted")]
        )
        table.merge(
            create_small_df(
                spark, changes, build_schema(SCHEMA, change=STRING)
            ).coalesce(1)
        )
        for *row, change_type in changes:
            expected[row[0]] = None if change_type == "deleted" else tuple(row)

    assert collect_sorted_rows(table.read()) == sorted(filter(None, expected.values()))
    assert len(get_input_dirs(table.read())) == 2


def test_tracks_keys_changed_since_derived_table_was_built(warehouse, table, frame):
    derived_table = warehouse.table("derived", ["id"], SCHEMA)
    table.replace(frame((1, 1, "old")))
    assert table.keys_changed_since(derived_table) is None
    derived_table.replace(table.read(), table.state())
    assert table.keys_changed_since(derived_table).isEmpty()
    for key in (2, 3):
        table.insert_unseen(frame((1, 1, "seen"), (key, 1, "new")))
    assert collect_sorted_rows(table.keys_changed_since(derived_table)) == [(2,), (3,)]
    table.replace(frame((1, 1, "anew")))
    assert table.keys_changed_since(derived_table) is None


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = create_scratch_dir(spark, "trial")
    second_dir = create_scratch_dir(spark, "trial")
    assert first_dir != second_dir
    assert first_dir.startswith(spark.sparkContext.getCheckpointDir())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    session = Mock(
        **{
            "sparkContext.master": master,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.conf.get.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)

    session.conf.get.return_value = "hdfs:///shared"
    get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_table_and_change_files_store_closes_with_zstd_and_no_dictionary(
    spark, warehouse, tmp_path
):
    table = warehouse.table("closes", ["id"])
    table.replace(spark.range(0, 500, 1, 1).selectExpr("id", "id % 50 / 7 AS close"))
    table.upsert(spark.range(0, 100, 1, 1).selectExpr("id", "9D AS close"), ["close"])
    file_metadata = [
        pq.read_metadata(path) for path in tmp_path.rglob("part-*.parquet")
    ]
    close_columns = [
        metadata.row_group(0).column(1)
        for metadata in file_metadata
        if metadata.num_rows
    ]
    assert {
        (column.compression, column.has_dictionary_page) for column in close_columns
    } == {("ZSTD", False)}
