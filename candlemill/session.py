"""Spark session setup for the command-line jobs."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams rerun the same plans every micro-batch, and their generated classes overflow the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression takes longer than planning it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master, memory and shuffle partitions are left to ``spark-submit``."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list((DEFAULTS | (settings or {})).items()))
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()
