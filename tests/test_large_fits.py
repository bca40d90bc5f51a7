"""Tests for the column-wise fit used for large training sets, on synthetic data with a known signal."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from candlemill.jobs.layers import build_features, build_silver
from candlemill.models import dataset
from candlemill.models.dataset import FEATURES
from candlemill.operators import partitions
from candlemill.operators.features import LABEL
from candlemill.sources.scratch import materialize
from tests.helpers import assert_same_rows, load, create_bronze_df
from tests.traffic import measure_read_bytes


def make_rsi_signal_data(spark, size: int):
    """Generate training rows, 250 days per ticker, in which a high RSI makes a price increase likely."""
    feature_exprs = [
        f"randn({seed}) AS {name}" for seed, name in enumerate(FEATURES, 100)
    ]
    key_exprs = [
        "concat('T', id DIV 250) AS ticker",
        "date_add(DATE '2024-01-01', int(id % 250)) AS date",
    ]
    next_day_exprs = [
        "if(id % 250 < 249, date + 1, NULL) AS next_date",
        "1D AS close",
        f"0.99D + {LABEL} / 50 AS next_close",
    ]
    label_expr = f"int(rsi_14 + randn(7) > -0.3) AS {LABEL}"
    return materialize(
        spark.range(0, size, 1, 1).selectExpr(
            *key_exprs, *feature_exprs, label_expr, *next_day_exprs
        )
    )


@pytest.fixture(scope="module")
def bars(spark):
    closes = 100 + np.random.default_rng(0).normal(size=(8, 300)).cumsum(axis=1)
    return create_bronze_df(
        spark,
        [
            load(f"T{ticker_idx}", day_idx, float(close), 1)
            for (ticker_idx, day_idx), close in np.ndenumerate(closes)
        ],
    )


@pytest.fixture(scope="module")
def rows(spark):
    return make_rsi_signal_data(spark, 5000)


@pytest.fixture(scope="module")
def split(rows):
    return dataset.holdout_split(rows)


def test_labelling_large_silver_table_exceeds_default_parallelism(
    spark, bars, warehouse, monkeypatch
):
    silver_df = build_silver(warehouse, bars)
    monkeypatch.setattr(
        partitions,
        "FILE_BYTES_PER_TASK",
        50_000 // spark.sparkContext.defaultParallelism,
    )
    labelled_df = dataset.build_training_rows_from_silver(silver_df)
    assert labelled_df.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism
    assert_same_rows(labelled_df, dataset.build_training_rows_from_bars(bars))


@pytest.fixture
def reads_of_an_unused_column(spark, rows):
    """Return a function that estimates how many times a job scans a large, unused column of random arrays."""
    array_length = 400
    unused_col = F.expr(
        f"transform(sequence(1, {array_length}), n -> xxhash64(n, macd))"
    )
    wide_df = rows.withColumn("unused", unused_col)
    return lambda job: measure_read_bytes(spark, lambda: job(wide_df).collect()) / (
        8 * array_length * rows.count()
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_gold_and_silver_tables_use_shuffled_hash_join(
    spark, bars, warehouse, monkeypatch, capsys
):
    silver_df = build_silver(warehouse, bars)
    features_df = build_features(warehouse)
    monkeypatch.setattr(
        partitions,
        "FILE_BYTES_PER_TASK",
        50_000 // spark.sparkContext.defaultParallelism,
    )
    joined_df = dataset.build_training_rows(features_df, silver_df)
    joined_df.explain()
    plan = capsys.readouterr().out
    assert [
        plan.count(operator) for operator in ("ShuffledHashJoin", "Exchange", "Sort")
    ] == [1, 2, 0]
    assert_same_rows(joined_df, dataset.build_training_rows_from_bars(bars))
