"""Input loaders and warehouse setup shared by the named queries."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs.layers import build_silver, ingest_loads
from candlemill.models.dataset import holdout_split, build_training_rows_from_bars
from candlemill.operators.bars import get_latest_bars
from candlemill.operators.silver import silver_prices
from candlemill.schemas import BAR_KEY
from candlemill.sources.landing import LandingZone
from candlemill.sources.warehouse import Warehouse

# Exclusive end date of the quote file backfill; the live feed covers this date onwards.
BACKFILL_END = dt.date(2026, 1, 1)


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named dataset from the landing zone."""
    return LandingZone(spark, data_dir).read(name)


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each loaded bar."""
    return get_latest_bars(read_landed(spark, data_dir, "price_bars"))


def silver(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return ticker, date and the given silver columns, computed from the loaded bars."""
    return silver_prices(bars(spark, data_dir), [*BAR_KEY, *columns])


def load_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns by ticker and date from the loaded bars."""
    return silver(spark, data_dir, "daily_return_pct")


def load_training_rows(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Build the model dataset from the loaded bars, retaining ``extra_columns``."""
    return build_training_rows_from_bars(bars(spark, data_dir), extra_columns)


def load_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model dataset with each row's position and train/test assignment."""
    return holdout_split(load_training_rows(spark, data_dir))


def create_bronze_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with the loaded bars in its bronze table."""
    warehouse = Warehouse.scratch(spark)
    ingest_loads(read_landed(spark, data_dir, "price_bars"), warehouse)
    return warehouse


def create_bronze_silver_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with bronze and silver populated, ready for incremental updates."""
    warehouse = create_bronze_warehouse(spark, data_dir)
    build_silver(warehouse)
    return warehouse


def create_silver_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with its silver table built directly from the loaded bars."""
    warehouse = Warehouse.scratch(spark)
    build_silver(warehouse, bars(spark, data_dir))
    return warehouse
