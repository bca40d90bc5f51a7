"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

from candlemill.sources.folders import HadoopPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's directory under the shared checkpoint directory, creating it on first use.

    ``spark.checkpoint.dir`` is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not shared_dir and sc.master.split("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="candlemill-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted when the application exits."""
    return HadoopPath(spark, get_checkpoint_dir(spark)).temporary_subfolder(prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to shared storage so that it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_columnar(df: DataFrame) -> DataFrame:
    """Materialize a wide, frequently read DataFrame as Parquet so that reads benefit from column pruning.

    Partitioning is not preserved, and the files are kept until the application exits.
    """
    path = f"{create_scratch_dir(df.sparkSession, 'columns')}/rows"
    double_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    df.write.options(
        **{f"parquet.enable.dictionary#{name}": "false" for name in double_cols}
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
