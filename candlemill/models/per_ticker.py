"""Small per-ticker direction models for identifying which tickers are predictable.

A ticker has at most a few thousand rows, so each model is fitted in a single task and training is
parallelised across tickers.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from candlemill.models.dataset import (
    FEATURES,
    TEST_FRACTION,
    TRAINING_COLUMNS,
    held_out,
)
from candlemill.operators.features import LABEL
from candlemill.schemas import DATE, DOUBLE, LONG, STRING, build_schema

REPORT_SCHEMA = build_schema(
    ticker=STRING,
    train_rows=LONG,
    test_rows=LONG,
    test_start=DATE,
    baseline_accuracy=DOUBLE,
    accuracy=DOUBLE,
    train_loss=DOUBLE,
)

L2_PENALTY = 0.01
MAX_ITERATIONS = 200
TOLERANCE = 1e-8


def _fit_logistic(
    inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularised logistic regression using Newton steps with the Hessian fixed at its upper bound.

    Each step lowers the loss (Böhning and Lindsay, 1988), even if the inputs contain outliers.
    """
    inverse_hessian = np.linalg.inv(
        (inputs.T * weights) @ inputs / 4 + L2_PENALTY * np.eye(inputs.shape[1])
    )
    coefficients = np.zeros(inputs.shape[1])
    for _ in range(MAX_ITERATIONS):
        probabilities = (1 + np.tanh(inputs @ coefficients / 2)) / 2
        step = inverse_hessian @ (
            inputs.T @ (weights * (probabilities - labels)) + L2_PENALTY * coefficients
        )
        coefficients -= step
        if np.abs(step).max() < TOLERANCE:
            break
    return coefficients


def _evaluate_ticker(
    table: pa.Table, test_fraction: float, min_train_rows: int
) -> list[dict]:
    table = table.sort_by("date")
    train_size = table.num_rows - held_out(table.num_rows, test_fraction)
    labels = table[LABEL].to_numpy()
    class_counts = np.bincount(labels[:train_size], minlength=2)
    if train_size < min_train_rows or not class_counts.all():
        return []

    features = np.column_stack([table[name].to_numpy() for name in FEATURES])
    features = features[:, np.ptp(features[:train_size], axis=0) > 0]
    standardised = (features - features[:train_size].mean(axis=0)) / features[
        :train_size
    ].std(axis=0)
    inputs = np.column_stack([np.ones(table.num_rows), standardised])
    weights = 0.5 / class_counts[labels[:train_size]]
    log_odds = inputs @ _fit_logistic(inputs[:train_size], labels[:train_size], weights)
    report = {
        "ticker": table["ticker"][0].as_py(),
        "train_rows": train_size,
        "test_rows": table.num_rows - train_size,
        "test_start": table["date"][train_size].as_py(),
        "baseline_accuracy": np.mean(labels[train_size:] == class_counts.argmax()),
        "accuracy": np.mean((log_odds[train_size:] > 0) == labels[train_size:]),
        "train_loss": weights
        @ np.logaddexp(0, (1 - 2 * labels[:train_size]) * log_odds[:train_size]),
    }
    return [report]


def evaluate_per_ticker_models(
    df: DataFrame, test_fraction: float = TEST_FRACTION, min_train_rows: int = 100
) -> DataFrame:
    """Fit a class-balanced logistic model on each ticker's earlier rows and evaluate it on the latest rows.

    ``baseline_accuracy`` is the accuracy of always predicting the training set's majority class. Tickers with
    too few training rows, or only one class among them, are omitted.
    """
    arrow_schema = to_arrow_schema(REPORT_SCHEMA)

    def evaluate_group(table: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            _evaluate_ticker(table, test_fraction, min_train_rows), arrow_schema
        )

    return (
        df.select(*TRAINING_COLUMNS)
        .groupBy("ticker")
        .applyInArrow(evaluate_group, REPORT_SCHEMA)
    )
