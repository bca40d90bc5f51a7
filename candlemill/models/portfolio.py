"""Out-of-sample portfolio backtest of the direction model's predictions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.columns import alias_columns
from candlemill.functions.numeric import round_half_away_from_zero
from candlemill.models.boosting import Boosting, predict_direction, train_classifier
from candlemill.models.dataset import date_holdout_split, get_train_test_rows
from candlemill.schemas import BAR_KEY
from candlemill.sources.scratch import materialize


def backtest_daily_portfolio(scored_df: DataFrame) -> DataFrame:
    """Compound daily equal-weight returns of tickers predicted up, with all tickers as a benchmark. Ignores costs.

    ``scored_df`` must contain ``prob_up``, ``prediction`` and the realised ``next_return_pct``. It is read twice.
    """
    is_predicted_up = F.col("prediction") == 1
    next_return = F.col("next_return_pct")
    returns = {
        "strategy": F.zeroifnull(F.avg(F.when(is_predicted_up, next_return))),
        "market": F.avg(next_return),
    }
    daily_df = scored_df.groupBy("date").agg(
        *alias_columns(returns, calls=F.count_if(is_predicted_up))
    )
    # There is only one row per date, so the unpartitioned window and the broadcast both stay small.
    cumulative_window = Window.orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    growth_cols = {
        f"{name}_growth": F.product(1 + F.col(name) / 100).over(cumulative_window)
        for name in returns
    }
    weight = F.when(is_predicted_up, 1 / F.col("calls")).otherwise(0.0).alias("weight")
    joined_df = scored_df.join(F.broadcast(daily_df.withColumns(growth_cols)), "date")
    return joined_df.select(
        *BAR_KEY, "next_return_pct", "prob_up", weight, *growth_cols
    )


def backtest_direction_model(
    df: DataFrame, suspect_bars_df: DataFrame, params: Boosting = Boosting()
) -> DataFrame:
    """Train on the earlier dates and backtest the predictions on the held-out dates.

    ``df`` holds training rows that include ``close``, ``next_close`` and ``next_date``. Trades are excluded if
    the entry or exit bar has a non-positive close or appears in ``suspect_bars_df``.
    """
    train_df, test_df = get_train_test_rows(date_holdout_split(df))
    bad_ticks_df = materialize(suspect_bars_df.select(*BAR_KEY))
    tradable_df = (
        test_df.filter("close > 0 AND next_close > 0")
        .join(bad_ticks_df, BAR_KEY, "left_anti")
        .join(
            bad_ticks_df.withColumnRenamed("date", "label_date"),
            ["ticker", "label_date"],
            "left_anti",
        )
        .withColumn(
            "next_return_pct",
            round_half_away_from_zero("try_divide(next_close - close, close) * 100", 4),
        )
    )
    scored_df = predict_direction(train_classifier(train_df, params), tradable_df)
    return backtest_daily_portfolio(
        materialize(
            scored_df.select(*BAR_KEY, "next_return_pct", "prob_up", "prediction")
        )
    )
