"""Resumable full refresh of all four medallion tables from downloaded quote sheets, with an audit report."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.columns import alias_columns
from candlemill.jobs.layers import (
    build_features,
    build_silver,
    build_summary,
    ingest_downloads,
)
from candlemill.operators.features import LABEL
from candlemill.reporting import log_metric
from candlemill.sources.landing import LandingZone
from candlemill.sources.warehouse import Warehouse


def full_refresh(
    landing: LandingZone, warehouse: Warehouse, force: bool = False
) -> list[str]:
    """Refresh every layer in dependency order and return the names of the rebuilt tables.

    Each table records the state of the input it was built from and is skipped if that state is unchanged,
    so an interrupted run resumes at the first incomplete stage. ``force`` rebuilds everything.
    """
    landing_fingerprint = landing.fingerprint("downloads", "quote_sheets")
    stages = [
        (
            warehouse.bronze,
            None,
            partial(ingest_downloads, landing, source=landing_fingerprint),
        ),
        (warehouse.silver, warehouse.bronze, build_silver),
        (warehouse.summary, warehouse.silver, build_summary),
        (warehouse.features, warehouse.silver, build_features),
    ]
    rebuilt = []
    for table, upstream, build in stages:
        source_state = upstream.state() if upstream else landing_fingerprint
        version = table.version()
        if force or version is None or version.source != source_state:
            build(warehouse)
            rebuilt.append(table.name)
        else:
            log_metric(f"{table.name} is up to date with {table.read().count()} rows")
    return rebuilt


def audit_refresh(warehouse: Warehouse) -> DataFrame:
    """Return row counts and key metrics across the four medallion tables for each ticker in bronze."""
    row_count = F.count("*")
    latest_indicators = {
        f"last_{name}": F.max_by(name, "date") for name in ("rsi_14", "macd")
    }
    bronze = (
        warehouse.bronze.read()
        .groupBy("ticker")
        .agg(*alias_columns(bronze_rows=row_count))
    )
    silver = (
        warehouse.silver.read()
        .groupBy("ticker")
        .agg(*alias_columns(latest_indicators, silver_rows=row_count))
    )
    features = (
        warehouse.features.read()
        .groupBy("ticker")
        .agg(*alias_columns(feature_rows=row_count, up_days=F.sum(LABEL)))
    )
    summary = warehouse.summary.read()

    count_columns = ["bronze_rows", "silver_rows", "feature_rows", "up_days"]
    joined = (
        bronze.join(silver, "ticker", "left")
        .join(features, "ticker", "left")
        .join(summary, "ticker", "left")
    )
    audit = joined.select(
        "ticker",
        *count_columns,
        "total_days",
        "avg_daily_return",
        "volatility",
        *latest_indicators,
    )
    return audit.fillna(0, count_columns)
