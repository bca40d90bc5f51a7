"""Queries that run a single job step over all landed data, for tracing a value back to its source."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions import dates, numeric
from candlemill.models import baselines, dataset, metrics
from candlemill.operators import (
    bars,
    dashboard,
    features,
    indicators,
    sheets,
    silver,
    summary,
)
from candlemill.plans import inputs
from candlemill.schemas import BAR_KEY, BAR_VALUES, BARS
from candlemill.sources.landing import LandingZone
from candlemill.sources.warehouse import Warehouse


def _read_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.bars(spark, data_dir).select(*BAR_KEY, "close")


def _summarize_silver(
    spark: SparkSession, data_dir: str, measures: list[Column]
) -> DataFrame:
    return summary.summarize(
        inputs.silver(spark, data_dir, *BAR_VALUES, "daily_return_pct"), measures
    )


def _select_period_kpi(spark: SparkSession, data_dir: str, kpi_name: str) -> DataFrame:
    return dashboard.period_kpis(slice_period(spark, data_dir)).select(
        "selection_id", "ticker", kpi_name
    )


def unpivot_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide quote sheets to one unadjusted quote per download, date and slot."""
    landing = LandingZone(spark, data_dir)
    return sheets.unpivot_sheets(
        landing.read("quote_sheets"), landing.read("downloads")
    ).distinct()


def adjust_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the unpivoted quotes for splits and dividends."""
    return sheets.adjust_prices(unpivot_prices(spark, data_dir))


def conform_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform every loaded row to the bar schema, replacing NaN and infinite prices with null."""
    return bars.conform_prices(
        inputs.read_landed(spark, data_dir, "price_bars"), keep=["loaded_at"]
    )


def stamp_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current bars as one batch with this run's load timestamp."""
    return bars.add_load_timestamp(inputs.bars(spark, data_dir))


def refresh_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze table after a full refresh with the current bars."""
    return inputs.create_bronze_warehouse(spark, data_dir).bronze.read()


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily returns to a table that infers its schema from them, then read it back."""
    table = Warehouse.scratch(spark).table("daily_returns", BAR_KEY)
    table.replace(inputs.load_returns(spark, data_dir))
    return table.read()


def scan_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ticker, date and close columns from the bronze table."""
    return inputs.create_bronze_warehouse(spark, data_dir).bronze.read(
        [*BAR_KEY, "close"]
    )


def as_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load date of each current bar."""
    return inputs.bars(spark, data_dir).select(
        *BAR_KEY, dates.as_date(F.col("loaded_at")).alias("load_date")
    )


def round_away(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each close to two decimal places, with ties away from zero."""
    return inputs.bars(spark, data_dir).select(
        *BAR_KEY, numeric.round_half_away_from_zero("close", 2).alias("close")
    )


def round_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each close to two decimal places, with ties to even."""
    return inputs.bars(spark, data_dir).select(
        *BAR_KEY, numeric.round_half_even("close", 2).alias("close")
    )


def priced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current bars with a non-null close."""
    return bars.drop_unpriced_bars(inputs.bars(spark, data_dir)).select(*BARS.names)


def daily_return_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily percentage return of each priced bar."""
    return inputs.load_returns(spark, data_dir)


def daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily range (high minus low) of each priced bar."""
    return inputs.silver(spark, data_dir, "daily_range")


def avg_volume_20d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling average volume over the last 20 priced bars."""
    return inputs.silver(spark, data_dir, "avg_volume_20d")


def sma_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar simple moving average of the close."""
    return inputs.silver(spark, data_dir, "sma_20")


def sma_50(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50-bar simple moving average of the close."""
    return inputs.silver(spark, data_dir, "sma_50")


def close_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in close from the previous bar."""
    return indicators.close_change(_read_closes(spark, data_dir)).drop("close")


def gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the change in close into gain and loss columns."""
    return indicators.gain_loss(close_change(spark, data_dir)).drop("close_change")


def wilder_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average gain and loss using Wilder's smoothing."""
    return indicators.rsi(_read_closes(spark, data_dir)).select(
        *BAR_KEY, "avg_gain", "avg_loss"
    )


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RSI for each priced bar."""
    return inputs.silver(spark, data_dir, "rsi_14")


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving averages of the close with spans 12 and 26."""
    return indicators.ema(_read_closes(spark, data_dir)).drop("close")


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD line for each priced bar."""
    return inputs.silver(spark, data_dir, "macd")


def macd_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD signal line for each priced bar."""
    return inputs.silver(spark, data_dir, "macd_signal")


def macd_hist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD histogram for each priced bar."""
    return inputs.silver(spark, data_dir, "macd_hist")


def with_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RSI and MACD columns for every bar, including those with a null close."""
    return indicators.with_indicators(_read_closes(spark, data_dir))


def rows_with_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the silver rows that have a daily return, which feed the summary."""
    return silver.rows_with_return(inputs.load_returns(spark, data_dir))


def ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's first and last date with a return, and the number of such dates."""
    return _summarize_silver(spark, data_dir, summary.ticker_coverage())


def price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and average close per ticker."""
    return _summarize_silver(spark, data_dir, summary.price_stats())


def avg_daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average daily return per ticker."""
    return _summarize_silver(spark, data_dir, summary.avg_daily_return())


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation of daily returns per ticker."""
    return _summarize_silver(spark, data_dir, summary.volatility())


def avg_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average daily volume per ticker."""
    return _summarize_silver(spark, data_dir, summary.avg_daily_volume())


def rows_with_sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the silver rows that have a 50-bar SMA, which feed the gold features."""
    return features.rows_with_sma(sma_50(spark, data_dir))


def above_sma20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each close is above its 20-bar SMA."""
    return inputs.silver(spark, data_dir, "close", "sma_20").select(
        *BAR_KEY, features.above_sma(20)
    )


def above_sma50(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each close is above its 50-bar SMA."""
    return inputs.silver(spark, data_dir, "close", "sma_50").select(
        *BAR_KEY, features.above_sma(50)
    )


def dist_sma20_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage distance of each close from its 20-bar SMA."""
    return inputs.silver(spark, data_dir, "close", "sma_20").select(
        *BAR_KEY, features.dist_sma_pct(20)
    )


def dist_sma50_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage distance of each close from its 50-bar SMA."""
    return inputs.silver(spark, data_dir, "close", "sma_50").select(
        *BAR_KEY, features.dist_sma_pct(50)
    )


def target_up_tomorrow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar with whether the next close is higher."""
    labelled_df = features.target_up_tomorrow(inputs.silver(spark, data_dir, "close"))
    return labelled_df.select(*BAR_KEY, features.LABEL)


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars with a known label, which excludes each ticker's last bar."""
    labelled_df = features.target_up_tomorrow(
        inputs.silver(spark, data_dir, "close"), unknown_as_null=True
    )
    return dataset.drop_unlabelled_rows(labelled_df).select(*BAR_KEY, features.LABEL)


def join_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the gold features with the indicators from the silver table."""
    silver_df = inputs.create_silver_warehouse(spark, data_dir).silver.read()
    return dataset.join_indicators(features.gold_ml_features(silver_df), silver_df)


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined rows where all eleven features are non-null."""
    return dataset.drop_incomplete_rows(join_indicators(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the model's feature vectors and expand them into columns ``x0`` to ``x10``."""
    vectors_df = dataset.assemble_features(inputs.load_training_rows(spark, data_dir))
    feature_exprs = [f"x[{i}] AS x{i}" for i in range(len(dataset.FEATURES))]
    return vectors_df.withColumn("x", vector_to_array(F.col("features"))).selectExpr(
        *BAR_KEY, *feature_exprs
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the down and up class counts in the train split, and their ratio."""
    train_df, _ = dataset.get_train_test_rows(
        inputs.load_holdout_split(spark, data_dir)
    )
    return spark.range(1).select(*dataset.class_balance(train_df).columns())


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage accuracy of each baseline rule over all training rows."""
    return metrics.accuracy(
        baselines.predict_with_rules(inputs.load_training_rows(spark, data_dir)),
        ["rule"],
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classification report for each baseline rule over all training rows."""
    scored_df = baselines.predict_with_rules(inputs.load_training_rows(spark, data_dir))
    return metrics.classification_report(scored_df, ["rule"])


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss per ticker, using RSI / 100 as the predicted probability of an up day."""
    scored_df = inputs.load_training_rows(spark, data_dir).withColumn(
        "prob_up", F.col("rsi_14") / 100
    )
    return metrics.log_loss(scored_df, ["ticker"])


def ticker_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tickers in silver with their sort position."""
    return dashboard.ticker_universe(inputs.silver(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest date in silver."""
    return dashboard.date_bounds(inputs.silver(spark, data_dir))


def slice_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the closes, volumes and returns within each selection's date range."""
    silver_df = inputs.silver(spark, data_dir, "close", "volume", "daily_return_pct")
    return dashboard.join_selections(
        silver_df, inputs.read_landed(spark, data_dir, "selections")
    )


def latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest close in each selection."""
    return _select_period_kpi(spark, data_dir, "latest_price")


def period_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage change from the first to the last close in each selection."""
    return _select_period_kpi(spark, data_dir, "period_return")


def period_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation of daily returns in each selection."""
    return _select_period_kpi(spark, data_dir, "period_volatility")


def period_avg_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average volume in each selection."""
    return _select_period_kpi(spark, data_dir, "period_avg_volume")
