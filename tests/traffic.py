"""Helpers for measuring the shuffle and file I/O of a Spark computation."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def measure_shuffle_bytes(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> int:
    """Return the shuffle bytes written by a local session while building and evaluating a DataFrame."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    build_df().write.format("noop").mode("overwrite").save()
    return get_total_shuffle_bytes() - bytes_before


def measure_read_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the bytes a local session's JVM reads from files, including checkpoints, while running ``action``."""

    def get_total_read_bytes() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    bytes_before = get_total_read_bytes()
    action()
    return get_total_read_bytes() - bytes_before
