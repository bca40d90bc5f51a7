"""Catalog of a deployment's tables and models."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from candlemill import schemas
from candlemill.schemas import BAR_KEY, LINE_KEY
from candlemill.sources.folders import HadoopPath
from candlemill.sources.scratch import create_scratch_dir
from candlemill.sources.table import Table
from candlemill.sources.versions import VersionLog


def _table_property(name: str, key: Sequence[str], schema: StructType) -> property:
    return property(
        lambda warehouse: warehouse.table(name, key, schema), doc=f"The {name} table."
    )


class Warehouse:
    """A root directory with one subdirectory per table, plus ``models`` and ``streams``."""

    bronze = _table_property("bronze_prices", BAR_KEY, schemas.BRONZE)
    silver = _table_property("silver_prices", BAR_KEY, schemas.STORED_SILVER)
    summary = _table_property("gold_ticker_summary", ["ticker"], schemas.TICKER_SUMMARY)
    features = _table_property("gold_ml_features", BAR_KEY, schemas.ML_FEATURES)

    yearly_moments = _table_property("yearly_moments", BAR_KEY, schemas.YEARLY_MOMENTS)
    bar_sources = _table_property("bar_sources", BAR_KEY, schemas.BAR_SOURCES)
    compacted_bronze = _table_property(
        "bronze_compacted", BAR_KEY, schemas.CURRENT_BARS
    )
    bar_history = _table_property(
        "bar_history", [*BAR_KEY, "version"], schemas.BAR_HISTORY
    )
    quarantined_bars = _table_property(
        "quarantined_bars", BAR_KEY, schemas.QUARANTINED_BARS
    )
    file_bars = _table_property("file_bars", BAR_KEY, schemas.FILE_BARS)
    quarantined_lines = _table_property(
        "quarantined_lines", LINE_KEY, schemas.QUARANTINED_LINES
    )
    model_trees = _table_property("model_trees", ["tree", "node"], schemas.MODEL_TREES)
    forecasts = _table_property("forecasts", ["ticker"], schemas.FORECASTS)

    next_day_labels = _table_property(
        "next_day_labels", BAR_KEY, schemas.NEXT_DAY_LABELS
    )
    live_scores = _table_property("live_scores", BAR_KEY, schemas.LIVE_SCORES)
    rsi_alerts = _table_property("rsi_alerts", BAR_KEY, schemas.RSI_ALERTS)
    restatement_alerts = _table_property(
        "restatement_alerts", [*BAR_KEY, "loaded_at"], schemas.RESTATEMENT_ALERTS
    )
    watched_bars = _table_property("watched_bars", BAR_KEY, schemas.BRONZE)
    hourly_loads = _table_property("hourly_loads", ["hour_start"], schemas.HOURLY_LOADS)

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch space for a one-off run."""
        return cls(spark, create_scratch_dir(spark, "warehouse"))

    def table(
        self, name: str, key: Sequence[str], schema: StructType | None = None
    ) -> Table:
        """Return a table by name. If ``schema`` is omitted, it is inferred from the written data."""
        return Table(self.spark, f"{self.root}/{name}", key, schema)

    def superseded_paths(self) -> list[str]:
        """List the superseded directories of all tables, for a retention policy to expire."""
        tables = [
            self.table(name, key=[])
            for name in HadoopPath(self.spark, self.root).names()
        ]
        return [path for table in tables for path in table.superseded_paths()]

    def model_versions(self, name: str) -> VersionLog:
        """Return the version log of a saved model."""
        return VersionLog(self.spark, f"{self.root}/models/{name}")

    def stream_progress(self, name: str) -> str:
        """Return a stream's checkpoint location, which must be kept together with the stream's output tables."""
        return f"{self.root}/streams/{name}"
