"""Queries that ingest, compact, validate and reshape bars."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs import housekeeping, incremental, layers
from candlemill.operators import (
    actions,
    bars,
    changes,
    history,
    quality,
    quote_lines,
    sessions,
    sheets,
)
from candlemill.plans import inputs
from candlemill.schemas import BAR_KEY
from candlemill.sources.landing import LandingZone
from candlemill.sources.warehouse import Warehouse


def _load_downloaded_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load adjusted bars from the downloaded quote sheets."""
    landing = LandingZone(spark, data_dir)
    return sheets.downloaded_bars(
        landing.read("quote_sheets"), landing.read("downloads")
    )


def _load_validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw quote lines and tag each with its validation outcome."""
    return quote_lines.validate_lines(
        inputs.read_landed(spark, data_dir, "quote_lines"), end=inputs.BACKFILL_END
    )


def bronze_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the downloaded quote sheets to adjusted daily bars and refresh the bronze table."""
    return layers.ingest_downloads(
        LandingZone(spark, data_dir), Warehouse.scratch(spark)
    )


def load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid bars from the landed text files and quarantine the rejected lines."""
    lines = inputs.read_landed(spark, data_dir, "quote_lines")
    return housekeeping.load_quote_files(
        lines, Warehouse.scratch(spark), end=inputs.BACKFILL_END
    )


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each landed file by validation outcome."""
    return quote_lines.landed_file_audit(_load_validated_lines(spark, data_dir))


def current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the loaded bars, keeping the latest version per ticker and date."""
    return housekeeping.compact_loads(
        inputs.read_landed(spark, data_dir, "price_bars"), Warehouse.scratch(spark)
    )


def bronze_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the updates into bronze and label each bar with its change type."""
    warehouse = inputs.create_bronze_warehouse(spark, data_dir)
    merged = incremental.upsert_bronze(
        warehouse, inputs.read_landed(spark, data_dir, "bar_updates")
    )
    return changes.mark_changes(warehouse.bronze.read(), merged, BAR_KEY)


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid bars and count duplicates and validation failures per ticker."""
    landing = LandingZone(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return housekeeping.validate_bars(
        landing.read("price_bars"), landing.read("trading_days"), warehouse
    )


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of consecutive missing trading days to backfill for each ticker."""
    trading_days = inputs.read_landed(spark, data_dir, "trading_days")
    return sessions.missing_sessions(inputs.bars(spark, data_dir), trading_days)


def download_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each download covers every requested ticker and trading day."""
    read = LandingZone(spark, data_dir).read
    return sessions.download_coverage(
        read("quote_sheets"), read("downloads"), read("trading_days")
    )


def download_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile downloaded and stored closes to find tickers with restated history."""
    return quality.download_reconciliation(
        _load_downloaded_bars(spark, data_dir), inputs.bars(spark, data_dir)
    )


def suspect_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely bad ticks: closes that move by a factor of five or more and immediately revert."""
    return quality.suspect_closes(inputs.bars(spark, data_dir))


def reload_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges to download per ticker to backfill gaps and replace restated history."""
    trading_days = inputs.read_landed(spark, data_dir, "trading_days")
    return quality.reload_requests(
        _load_downloaded_bars(spark, data_dir),
        inputs.bars(spark, data_dir),
        trading_days,
    )


def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all bars sorted by ticker and date, with a global row number."""
    return housekeeping.export_panel(
        inputs.bars(spark, data_dir), Warehouse.scratch(spark)
    )


def union_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored, downloaded and file-sourced bars, with a source count per ticker and date."""
    return bars.union_panels(
        {
            "stored": inputs.bars(spark, data_dir),
            "download": _load_downloaded_bars(spark, data_dir),
            "file": quote_lines.accepted_bars(_load_validated_lines(spark, data_dir)),
        }
    )


def adjust_for_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the stored prices for splits and dividends that have not been applied yet."""
    corporate_actions = inputs.read_landed(spark, data_dir, "corporate_actions")
    return actions.adjust_for_actions(inputs.bars(spark, data_dir), corporate_actions)


def bar_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every distinct version of each bar with its validity interval (SCD Type 2)."""
    return housekeeping.record_history(
        inputs.read_landed(spark, data_dir, "price_bars"), Warehouse.scratch(spark)
    )


def point_in_time_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each daily return as of when its close was first loaded, alongside its final value."""
    return history.point_in_time_returns(
        inputs.read_landed(spark, data_dir, "price_bars")
    )


def resampled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars with period returns."""
    return bars.resample_bars(inputs.bars(spark, data_dir))


def calendar_aligned_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each ticker's closes to the trading calendar, forward-filling gaps."""
    trading_days = inputs.read_landed(spark, data_dir, "trading_days")
    return sessions.calendar_aligned_closes(inputs.bars(spark, data_dir), trading_days)
