"""Shuffles whose partition count scales with input size, so that each task's sorts fit in memory."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Target on-disk bytes per task. Decompressed and sorted more than once, the data takes about 20 times as much memory.
FILE_BYTES_PER_TASK = 8 << 20

# Maximum number of files sampled to estimate the total input size.
MAX_SAMPLED_FILES = 16


def _estimate_input_bytes(df: DataFrame) -> float:
    """Estimate the total size of the DataFrame's input files; 0 if it has none."""
    if not (files := sorted(df.inputFiles())):
        return 0
    jvm = df.sparkSession._jvm
    hadoop_conf = df.sparkSession._jsparkSession.sessionState().newHadoopConf()
    as_path = jvm.org.apache.hadoop.fs.Path
    as_uri = jvm.java.net.URI
    paths = [
        as_path(as_uri(name))
        for name in files[:: math.ceil(len(files) / MAX_SAMPLED_FILES)]
    ]
    return (
        sum(
            path.getFileSystem(hadoop_conf).getFileStatus(path).getLen()
            for path in paths
        )
        * len(files)
        / len(paths)
    )


def repartition_by_ticker(df: DataFrame) -> DataFrame:
    """Repartition by ticker. Spark chooses the partition count as long as one task per core is enough."""
    num_partitions = math.ceil(_estimate_input_bytes(df) / FILE_BYTES_PER_TASK)
    if num_partitions <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition("ticker")
    return df.repartition(num_partitions, "ticker")


def left_join_by_hash(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left-join two tables with about one row per ``key``.

    Large inputs use a shuffle hash join to avoid sorting, partitioned so that each hash table fits in memory.
    """
    num_partitions = math.ceil(_estimate_input_bytes(right) / FILE_BYTES_PER_TASK)
    if num_partitions > left.sparkSession.sparkContext.defaultParallelism:
        left = left.repartition(num_partitions, *key)
        right = right.repartition(num_partitions, *key).hint("shuffle_hash")
    return left.join(right, list(key), "left")
