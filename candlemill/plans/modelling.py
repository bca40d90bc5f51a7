"""Queries for the direction model: dataset preparation, baselines, training and evaluation."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs import training
from candlemill.jobs.layers import build_features
from candlemill.models import (
    baselines,
    boosting,
    dataset,
    diagnostics,
    drift,
    per_ticker,
    portfolio,
    studies,
)
from candlemill.operators.features import LABEL
from candlemill.operators.quality import suspect_closes
from candlemill.plans import inputs
from candlemill.schemas import BAR_KEY
from candlemill.sources.warehouse import Warehouse


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.load_training_rows(spark, data_dir).select(*BAR_KEY, LABEL)


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direction model's dataset: labelled rows with no missing features."""
    return inputs.load_training_rows(spark, data_dir)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the dataset 80/20 into train and test sets by row position, ordered by ticker and date."""
    return dataset.numbered_holdout_split(_load_labels(spark, data_dir)).select(
        *BAR_KEY, "position", "split", LABEL
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training set's up/down class distribution and the weights that balance it."""
    train, _ = dataset.get_train_test_rows(
        dataset.holdout_split(_load_labels(spark, data_dir))
    )
    return dataset.add_class_weights(train.select(*BAR_KEY, LABEL))


def date_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the dataset by date so that no test-period data leaks into the training labels."""
    labelled_df = inputs.load_training_rows(spark, data_dir, "next_date")
    return dataset.date_holdout_split(labelled_df.select(*BAR_KEY, "next_date"))


def indicator_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of next-day price increases for each decile of each indicator."""
    return diagnostics.indicator_deciles(inputs.load_training_rows(spark, data_dir))


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the label."""
    return diagnostics.indicator_correlations(
        inputs.load_training_rows(spark, data_dir)
    )


def baseline_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and accuracy for the rule-based baselines on the holdout set."""
    return baselines.baseline_classification_report(
        inputs.load_holdout_split(spark, data_dir)
    )


def baseline_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report log loss and ranking quality for the baseline probabilities of a price increase."""
    return baselines.baseline_log_loss(inputs.load_holdout_split(spark, data_dir))


def logistic_direction_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression as an interpretable baseline and return its coefficients."""
    return baselines.logistic_coefficients(inputs.load_holdout_split(spark, data_dir))


def direction_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the direction model on the gold and silver tables and report its holdout metrics."""
    warehouse = inputs.create_silver_warehouse(spark, data_dir)
    build_features(warehouse)
    _, report = training.train_and_report(warehouse)
    return report


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the direction model, and publish its trees with one row per node."""
    train, _ = dataset.get_train_test_rows(inputs.load_holdout_split(spark, data_dir))
    return training.publish_model(
        Warehouse.scratch(spark), boosting.train_classifier(train)
    )


def predict_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every train and test row with the probability of a price increase and the predicted class."""
    split_df = inputs.load_holdout_split(spark, data_dir)
    train, _ = dataset.get_train_test_rows(split_df)
    predictions = boosting.predict_direction(boosting.train_classifier(train), split_df)
    return predictions.select(*BAR_KEY, "split", LABEL, "prob_up", "prediction")


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all rows with a known outcome and publish a forecast from each ticker's latest bar."""
    labelled_df = inputs.load_training_rows(spark, data_dir, "close", "next_date")
    return training.forecast_next_day(labelled_df, Warehouse.scratch(spark))


def class_weight_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of class weighting on accuracy and down-day recall."""
    return studies.class_weight_comparison(inputs.load_holdout_split(spark, data_dir))


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test loss per boosting iteration to show when more trees stop helping."""
    return studies.boosting_loss_curve(inputs.load_holdout_split(spark, data_dir))


def walk_forward_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run walk-forward validation: refit on an expanding window and test on the following period."""
    return studies.walk_forward_evaluation(
        inputs.load_training_rows(spark, data_dir, "next_date")
    )


def model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tree depth and tree count hyperparameters on a validation set."""
    return studies.model_tuning(inputs.load_holdout_split(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances for the direction model."""
    return studies.feature_importance(inputs.load_holdout_split(spark, data_dir))


def per_ticker_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one direction model per ticker and evaluate it on that ticker's latest bars."""
    return per_ticker.evaluate_per_ticker_models(
        inputs.load_training_rows(spark, data_dir)
    )


def direction_model_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a daily portfolio built from out-of-time predictions against a whole-market benchmark."""
    labelled_df = inputs.load_training_rows(
        spark, data_dir, "close", "next_close", "next_date"
    )
    return portfolio.backtest_direction_model(
        labelled_df, suspect_closes(inputs.bars(spark, data_dir))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly feature drift relative to the training period to indicate when to retrain."""
    return drift.feature_drift(
        dataset.date_holdout_split(
            inputs.load_training_rows(spark, data_dir, "next_date")
        )
    )
