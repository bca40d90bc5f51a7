"""Jobs that fully rebuild bronze, silver and gold. Each single-table job returns the stored table."""

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from candlemill.concurrency import side_by_side
from candlemill.operators.bars import get_latest_bars
from candlemill.operators.features import gold_ml_features
from candlemill.operators.partitions import repartition_by_ticker
from candlemill.operators.sheets import bronze_prices
from candlemill.operators.silver import silver_prices
from candlemill.operators.summary import gold_ticker_summary
from candlemill.reporting import log_metric
from candlemill.schemas import STORED_SILVER
from candlemill.sources.landing import LandingZone
from candlemill.sources.table import Table
from candlemill.sources.warehouse import Warehouse


def replace_and_report(table: Table, df: DataFrame, source: str = "") -> DataFrame:
    """Overwrite a table and log its row count, which is observed during the write."""
    observation = Observation()
    stored_df = table.replace(
        df.observe(observation, F.count("*").alias("rows")), source
    )
    log_metric(f"{table.name} holds {observation.get['rows']} rows")
    return stored_df


def ingest_downloads(
    landing: LandingZone,
    warehouse: Warehouse,
    at: dt.datetime | None = None,
    source: str = "",
) -> DataFrame:
    """Overwrite bronze with the adjusted bars from the downloaded quote sheets."""
    bars = bronze_prices(landing.read("quote_sheets"), landing.read("downloads"), at)
    return replace_and_report(warehouse.bronze, bars, source)


def ingest_loads(loads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite bronze with the latest version of each loaded bar."""
    return replace_and_report(warehouse.bronze, get_latest_bars(loads))


def build_silver(warehouse: Warehouse, bars: DataFrame | None = None) -> DataFrame:
    """Rebuild silver from the bronze table, or from ``bars`` if given, which must be unique by ticker and date."""
    source, bars = (
        (warehouse.bronze.state(), warehouse.bronze.read())
        if bars is None
        else ("", bars)
    )
    return replace_and_report(
        warehouse.silver, silver_prices(bars, STORED_SILVER.names), source
    )


def build_summary(warehouse: Warehouse) -> DataFrame:
    """Rebuild the gold summary from the silver table."""
    source = warehouse.silver.state()
    return replace_and_report(
        warehouse.summary, gold_ticker_summary(warehouse.silver.read()), source
    )


def build_features(warehouse: Warehouse) -> DataFrame:
    """Rebuild the gold features from the silver table."""
    source = warehouse.silver.state()
    return replace_and_report(
        warehouse.features,
        gold_ml_features(repartition_by_ticker(warehouse.silver.read())),
        source,
    )


def build_gold(warehouse: Warehouse) -> None:
    """Rebuild both gold tables concurrently from the silver table."""
    side_by_side(
        warehouse.spark, lambda build: build(warehouse), [build_summary, build_features]
    )
