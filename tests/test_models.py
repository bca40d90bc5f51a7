"""Tests for train/test splits, metrics and fitted models, on synthetic data with a known signal."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from candlemill.models import baselines, dataset, drift, portfolio
from candlemill.models.clusters import risk_return_clusters
from candlemill.models.dataset import FEATURES, ClassBalance
from candlemill.models.per_ticker import evaluate_per_ticker_models
from candlemill.operators.features import LABEL
from candlemill.sources.scratch import create_small_df
from tests.helpers import assert_same_rows, collect_columns, day, collect_sorted_rows

TICKERS, DAYS = 8, 250


@pytest.fixture(scope="module")
def planted() -> pd.DataFrame:
    """Generate training rows in which a high RSI makes a price increase likely and about 70% of labels are positive."""
    rng = np.random.default_rng(0)
    num_rows = TICKERS * DAYS
    features_pdf = pd.DataFrame(
        {name: rng.normal(0, 1, num_rows).round(4) for name in FEATURES}
    )
    return features_pdf.assign(
        ticker=[f"T{i // DAYS}" for i in range(num_rows)],
        date=[day(i % DAYS) for i in range(num_rows)],
        next_date=[day(i % DAYS) if i % DAYS else None for i in range(1, num_rows + 1)],
        close=1.0,
        above_sma50=1,
        **{
            LABEL: (features_pdf["rsi_14"] + rng.normal(0.75, 1, num_rows) > 0).astype(
                "int32"
            )
        },
    )


@pytest.fixture(scope="module")
def rows(spark, planted):
    return spark.createDataFrame(pa.Table.from_pandas(planted))


@pytest.fixture(scope="module")
def split(rows):
    return dataset.holdout_split(rows)


def test_holdout_is_last_20_percent_by_ticker_and_date(split):
    holdout_stats_df = (
        dataset.get_train_test_rows(split)[1]
        .groupBy("ticker")
        .agg(F.count("*"), F.min("date"))
    )
    assert collect_sorted_rows(holdout_stats_df) == [
        ("T6", 150, day(100)),
        ("T7", 250, day(0)),
    ]
    assert [dataset.held_out(count) for count in (0, 1, 5, 6, 35)] == [0, 1, 1, 2, 7]
    assert dataset.held_out(100, 0.07) == 7


def test_positive_class_is_weighted_by_rounded_class_ratio(spark):
    labels_df = create_small_df(spark, [(0,)] * 4 + [(1,)] * 6, f"{LABEL} int")
    assert collect_sorted_rows(dataset.add_class_weights(labels_df).distinct()) == [
        (0, 4, 6, 0.67, 1),
        (1, 4, 6, 0.67, 0.67),
    ]
    assert [
        ClassBalance(*counts).ratio for counts in [(1, 8), (3, 8), (0, 5), (5, 0)]
    ] == [0.12, 0.38, 0, None]


def test_numbered_split_matches_holdout_split(split, rows):
    assert_same_rows(dataset.numbered_holdout_split(rows).drop("position"), split)


def test_portfolio_backtest_matches_worked_example(spark):
    predictions = [
        ("A", 0, 10.0, 1),
        ("B", 0, 30.0, 1),
        ("C", 0, -10.0, 0),
        ("A", 1, -50.0, 0),
        ("A", 2, 100.0, 1),
    ]
    schema = "ticker string, date date, next_return_pct double, prediction int, prob_up double"
    scored_rows = [
        (ticker, day(day_idx), next_return, prediction, 0.4 + prediction / 5)
        for ticker, day_idx, next_return, prediction in predictions
    ]
    backtest = collect_columns(
        portfolio.backtest_daily_portfolio(create_small_df(spark, scored_rows, schema))
    )
    assert backtest["weight"] == [0.5, 0, 1, 0.5, 0]
    assert backtest["strategy_growth"][:3] == pytest.approx([1.2, 1.2, 2.4])
    assert backtest["market_growth"][:3] == pytest.approx([1.1, 0.55, 1.1])


def test_drift_is_detected_only_for_shifted_feature(rows):
    shifted_df = rows.withColumn(
        "macd", F.expr(f"macd + if(date >= '{day(213)}', 3, 0)")
    )
    august_rows = (
        drift.feature_drift(dataset.date_holdout_split(shifted_df))
        .where(F.col("month_start") == day(213))
        .collect()
    )
    assert [(row.feature, row.row_count) for row in august_rows if row.drifted] == [
        ("macd", 31 * TICKERS)
    ]
    assert [row.feature for row in august_rows if row.psi == 0] == ["above_sma50"]


def test_logistic_baseline_minimises_regularised_loss(split, planted):
    coefficients_by_name = dict(baselines.logistic_coefficients(split).collect())
    train_pdf = planted.iloc[:1600]
    design_matrix = (
        ((train_pdf[FEATURES] - train_pdf[FEATURES].mean()) / train_pdf[FEATURES].std())
        .fillna(0)
        .assign(intercept=1.0)
    )
    weights = np.where(
        train_pdf[LABEL] == 1, ClassBalance(*np.bincount(train_pdf[LABEL])).ratio, 1
    )
    coefficients = pd.Series(coefficients_by_name)[design_matrix.columns]
    errors = 1 / (1 + np.exp(-design_matrix @ coefficients)) - train_pdf[LABEL]
    gradient = design_matrix.T @ (
        weights * errors
    ) / weights.sum() + 0.01 * coefficients * (design_matrix.columns != "intercept")
    assert gradient.abs().max() < 1e-6


def test_per_ticker_models_are_trained_independently(rows, planted):
    modified_label = F.expr(
        f"CASE ticker WHEN 'T1' THEN 1 - {LABEL} WHEN 'T2' THEN 1 ELSE {LABEL} END"
    )
    modified_df = rows.withColumn(LABEL, modified_label).where(
        (F.col("ticker") != "T3") | (F.col("date") < day(124))
    )
    reports = {
        row.ticker: row for row in evaluate_per_ticker_models(modified_df).collect()
    }
    assert sorted(reports) == ["T0", "T1", "T4", "T5", "T6", "T7"]
    assert reports["T0"][1:5] == (200, 50, day(200), planted[LABEL][200:250].mean())
    assert all(
        report.accuracy > 0.55 and report.train_loss < math.log(2)
        for report in reports.values()
    )


@pytest.mark.parametrize(("levels", "clusters"), [(40, 5), (2, 4), (1, 1)])
def test_risk_return_clusters_converge(spark, levels, clusters):
    metrics = np.random.default_rng(1).integers(0, levels, (150, 2)).astype(float)
    summary_rows = [(f"T{i:03d}", *pair) for i, pair in enumerate(metrics)] + [
        ("ONE_RETURN", 1.0, None)
    ]
    summary_df = create_small_df(
        spark, summary_rows, "ticker string, avg_daily_return double, volatility double"
    )
    profiles_pdf = (
        risk_return_clusters(summary_df).toArrow().to_pandas().sort_values("ticker")
    )

    points = profiles_pdf[["return_score", "risk_score"]]
    np.testing.assert_equal(
        points.to_numpy(), (metrics[None] < metrics[:, None]).mean(axis=1)
    )
    centers = points.groupby(profiles_pdf["cluster"]).mean()
    assert list(centers.sort_values(["risk_score", "return_score"]).index) == list(
        range(1, clusters + 1)
    )
    np.testing.assert_allclose(
        profiles_pdf[["center_return", "center_risk"]],
        centers.loc[profiles_pdf["cluster"]],
    )
    distances = np.linalg.norm(points.to_numpy()[:, None] - centers.to_numpy(), axis=2)
    assert list(distances.argmin(axis=1) + 1) == list(profiles_pdf["cluster"])
