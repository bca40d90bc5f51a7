"""Queries that build, update and audit the silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs import chosen, incremental, layers, refresh
from candlemill.models import dataset
from candlemill.operators import features, indicators, quality, sheets, summary
from candlemill.operators.silver import compute_trend_rows
from candlemill.plans import inputs
from candlemill.schemas import BAR_KEY, SILVER, SILVER_MEASURES
from candlemill.sources.landing import LandingZone
from candlemill.sources.scratch import materialize
from candlemill.sources.warehouse import Warehouse


def silver_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver: bars with a non-null close, plus returns, range, moving averages, RSI and MACD."""
    return inputs.create_silver_warehouse(spark, data_dir).silver.read(SILVER.names)


def gold_ticker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold summary of each ticker's coverage, prices, return, volatility and volume."""
    return layers.build_summary(inputs.create_silver_warehouse(spark, data_dir))


def gold_ml_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold features: trend flags, distances from the moving averages and the next-day label."""
    return layers.build_features(inputs.create_silver_warehouse(spark, data_dir))


def strict_ml_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold features, dropping moving average warm-up rows and leaving each ticker's last label null."""
    return features.strict_ml_features(compute_trend_rows(inputs.bars(spark, data_dir)))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all four tables from the downloaded quote sheets and audit them per ticker."""
    warehouse = Warehouse.scratch(spark)
    refresh.full_refresh(LandingZone(spark, data_dir), warehouse)
    return refresh.audit_refresh(warehouse)


def ingest_chosen_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest selected and new tickers from files and downloads into bronze, silver and gold."""
    warehouse = Warehouse.scratch(spark)
    read = LandingZone(spark, data_dir).read
    bars_by_source = {
        "download": sheets.downloaded_bars(read("quote_sheets"), read("downloads"))
    }
    selections = read("selections")
    lines = read("quote_lines")
    existing_bars = read("price_bars")
    chosen.ingest_selected_bars(
        warehouse,
        selections,
        lines,
        bars_by_source,
        existing_bars,
        end=inputs.BACKFILL_END,
    )
    return chosen.audit_loaded_bars(warehouse)


def silver_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the silver table, recomputing only the affected tickers."""
    warehouse = inputs.create_bronze_silver_warehouse(spark, data_dir)
    updates = inputs.read_landed(spark, data_dir, "bar_updates")
    incremental.apply_updates(warehouse, updates, incremental.update_silver)
    return warehouse.silver.read(SILVER.names)


def gold_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update both gold tables and publish the changed feature rows."""
    warehouse = inputs.create_bronze_silver_warehouse(spark, data_dir)
    updates = inputs.read_landed(spark, data_dir, "bar_updates")
    layers.build_gold(warehouse)
    downstream_steps = [incremental.update_summary, incremental.update_features]
    _, feature_changes = incremental.apply_updates(
        warehouse, updates, *downstream_steps
    )
    return feature_changes


def rsi_wilder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's close change, gain, loss, Wilder-smoothed averages and RSI."""
    closes = inputs.bars(spark, data_dir).select(*BAR_KEY, "close")
    return indicators.rsi(indicators.gain_loss(indicators.close_change(closes))).drop(
        "close"
    )


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's fast and slow EMAs and its MACD line, signal and histogram."""
    return indicators.macd(inputs.bars(spark, data_dir).select(*BAR_KEY, "close")).drop(
        "close"
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct tickers at each pipeline stage, from raw loads to the train and test sets."""
    bars = inputs.bars(spark, data_dir)
    silver = materialize(
        inputs.silver(spark, data_dir, "close", "volume", *SILVER_MEASURES)
    )
    complete_rows = dataset.holdout_split(
        dataset.drop_incomplete_rows(features.with_features(silver)).select(*BAR_KEY)
    )
    train, test = dataset.get_train_test_rows(complete_rows)
    return quality.row_counts(
        {
            "raw": inputs.read_landed(spark, data_dir, "price_bars"),
            "bronze": bars,
            "silver": silver,
            "summary": summary.gold_ticker_summary(silver),
            "features": features.gold_ml_features(silver),
            "complete": complete_rows,
            "train": train,
            "test": test,
        }
    )
