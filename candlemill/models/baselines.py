"""Rule-based and linear baselines for benchmarking the boosted trees.

All functions take training rows with a ``split`` column.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.columns import stack_rows
from candlemill.functions.numeric import is_non_constant
from candlemill.models.boosting import task_count
from candlemill.models.dataset import (
    FEATURES,
    assemble_features,
    class_balance,
    class_weight,
    get_train_test_rows,
)
from candlemill.models.metrics import classification_report, log_loss, roc_auc
from candlemill.operators.features import LABEL
from candlemill.sources.scratch import materialize, create_small_df

# The SQL condition under which each rule predicts an up move.
RULES = {
    "always_up": "true",
    "momentum": "daily_return_pct > 0",
    "above_sma20": "above_sma20 = 1",
}


def predict_with_rules(df: DataFrame) -> DataFrame:
    """Expand each row to one row per ``rule``, with that rule's ``prediction``."""
    predictions = [
        {"rule": F.lit(rule), "prediction": F.expr(f"int({condition})")}
        for rule, condition in RULES.items()
    ]
    return df.select("*", stack_rows(*predictions))


def baseline_classification_report(df: DataFrame) -> DataFrame:
    """Compute each rule's classification report on the test set."""
    return classification_report(
        predict_with_rules(get_train_test_rows(df)[1]), ["rule"]
    )


def baseline_forecasts(df: DataFrame) -> DataFrame:
    """Expand each row to one row per ``forecast`` of ``prob_up``: the training base rate, RSI and inverted RSI.

    Returns no rows if the training set is empty, since there is no base rate to compare against.
    """
    balance = class_balance(get_train_test_rows(df)[0])
    forecasts = {
        "base_rate": F.lit(balance.up_rows / max(1, balance.rows)),
        "rsi_trend": F.expr("rsi_14 / 100"),
        "rsi_reversal": F.expr("1 - rsi_14 / 100"),
    }
    stacked_forecasts = stack_rows(
        *[
            {"forecast": F.lit(name), "prob_up": prob}
            for name, prob in forecasts.items()
        ]
    )
    return df.filter(F.lit(balance.rows > 0)).select("*", stacked_forecasts)


def baseline_log_loss(df: DataFrame) -> DataFrame:
    """Compute log loss and ROC AUC per baseline forecast and split."""
    scored_df = baseline_forecasts(df)
    group_cols = ["forecast", "split"]
    return log_loss(scored_df, group_cols).join(
        roc_auc(scored_df, group_cols), group_cols
    )


def logistic_coefficients(df: DataFrame, l2_penalty: float = 0.005) -> DataFrame:
    """Fit a class-weighted logistic regression on the standardised training features and return its coefficients.

    Minimises the mean log loss plus ``l2_penalty`` times the sum of squared coefficients, excluding the intercept.
    Returns no rows unless both classes have nonzero weight.
    """
    spark = df.sparkSession
    schema = "term string, coefficient double"
    train_df, _ = get_train_test_rows(df)
    balance = class_balance(train_df)
    if not balance.ratio:
        return create_small_df(spark, [], schema)

    feature_stats = train_df.agg(
        *[
            F.struct(F.avg(name), F.stddev_samp(name), is_non_constant(name))
            for name in FEATURES
        ]
    ).first()
    standardised = {
        name: (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
        for name, (mean, stddev, has_variance) in zip(
            FEATURES, feature_stats, strict=True
        )
    }
    assembled_df = assemble_features(
        train_df.repartition(task_count(balance.rows)).withColumns(standardised)
    ).select("features", LABEL, class_weight(balance.ratio).alias("weight"))
    estimator = LogisticRegression(
        labelCol=LABEL,
        weightCol="weight",
        regParam=2 * l2_penalty,
        standardization=False,
        tol=1e-7,
        maxIter=500,
    )
    model = estimator.fit(materialize(assembled_df))
    terms = [
        *zip(FEATURES, model.coefficients.toArray().tolist(), strict=True),
        ("intercept", model.intercept),
    ]
    return create_small_df(spark, terms, schema)
