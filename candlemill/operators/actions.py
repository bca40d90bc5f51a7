"""Adjustment of historical prices for splits and dividends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.schemas import BARS, PRICES


def get_latest_valid_actions(actions_df: DataFrame) -> DataFrame:
    """Return the latest record with a positive, finite amount for each split and dividend, dated by its ex-date."""
    valid_df = actions_df.filter(
        "kind IN ('split', 'dividend') AND ex_date IS NOT NULL AND amount > 0 AND amount < double('Infinity')"
    )
    by_action = valid_df.groupBy("ticker", F.col("ex_date").alias("date"), "kind")
    return by_action.agg(F.max_by("amount", "action_id").alias("amount"))


def adjust_for_actions(bars: DataFrame, actions_df: DataFrame) -> DataFrame:
    """Multiply each bar's prices by the cumulative ``factor`` of all corporate actions with a later ex-date.

    A split's factor is the reciprocal of its ratio. A dividend's factor is ``1 - amount / last_close``,
    or 1 if the previous close is missing or doesn't exceed the dividend.

    Bars and actions are unioned into one timeline per ticker, which avoids joining every bar to every action.
    """
    timeline_df = bars.select(*BARS.names).unionByName(
        get_latest_valid_actions(actions_df), allowMissingColumns=True
    )
    is_bar = F.isnull("kind")

    # An action takes effect before the bar on its ex-date.
    ticker_window = Window.partitionBy("ticker").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ascending_window = ticker_window.orderBy("date", is_bar)
    descending_window = ticker_window.orderBy(F.desc("date"), F.desc(is_bar))

    action_factor = F.expr("""CASE WHEN kind = 'split' THEN 1 / amount
                WHEN kind = 'dividend' AND last_close > amount THEN 1 - amount / last_close
                ELSE 1 END""")
    factors_df = timeline_df.withColumn(
        "last_close", F.last("close", ignorenulls=True).over(ascending_window)
    ).withColumn("factor", F.product(action_factor).over(descending_window))
    adjusted_prices = [f"{price} * factor AS {price}" for price in PRICES]
    return factors_df.filter(is_bar).selectExpr(
        "date", "ticker", *adjusted_prices, "volume", "factor"
    )
