"""Shared helpers for corpus operators: row keys, folds, bounded sampling and materialization."""

import os
import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlemill.functions.columns import ColumnOrName, as_column
from candlemill.sources.scratch import create_scratch_dir, create_small_df

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20

# Maximum number of distinct class labels for a classifier.
MAX_LABELS = 256

# Common English, German, French and Spanish words that can start a sentence but aren't proper nouns.
FUNCTION_WORDS = frozenset("""
    a after all an and are as at be before but by do does each for from he her his how i if in is it its my no not of
    on or our she so that the their then there they this to was we what when where which who why with you your
    als auf das dem den der des die ein eine er es für ich im ist mit nicht sich sie und von wenn wie wir zu
    au avec ce combien dans de du elle en est et il je la le les nous par pas pour que qui si sur un une vous
    con del el ella las lo los para por se su una y yo
    """.split())


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a directory on any file system accessible to Spark."""
    return spark.read.parquet(f"{str(directory).rstrip('/')}/{name}.parquet")


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}."
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few megabytes, unless a size is already configured.

    Spark's default suits short rows. Text rows reach that limit, leaving each task with several copies of a large batch.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)


class _PickledByValue:
    """A wrapper that unpickles to the wrapped value, even where this package isn't installed."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, with its class definitions, once to each Python worker."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(as_column(text), F.lit(""))


def row_key() -> Column:
    """Build a non-null key that distinguishes documents even when ``doc_id`` is null or duplicated.

    The key depends only on the row's contents, so task retries produce the same keys.
    """
    return F.concat_ws(":", "doc_id", F.xxhash64("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def uniform(*values: ColumnOrName) -> Column:
    """Hash the values to a deterministic pseudorandom number strictly between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + 0.5) / float(1 << 52)


def sample_per_label(df: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` distinct rows per non-null label, ranked in a ``place`` column.

    Rows are downsampled by hash before the shuffle, so a skewed label costs no more than any other.
    """
    counts_df = df.groupBy(label).count()
    label_counts = counts_df.take(MAX_LABELS + 1)
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"The column {label} has more than {MAX_LABELS} labels.")
    with_counts_df = df.join(
        F.broadcast(create_small_df(df.sparkSession, label_counts, counts_df.schema)),
        label,
    )
    sample_key = uniform(*df.columns)
    sampled_df = (
        with_counts_df.filter(sample_key * F.col("count") < 1.25 * max_rows)
        .select(*df.columns)
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy(label).orderBy(sample_key))
    return sampled_df.withColumn("place", rank).filter(F.col("place") <= max_rows)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared checkpoint directory and read it back, so it survives executor loss.

    Unlike a checkpoint, the table is compressed and supports column pruning downstream.
    """
    path = f"{create_scratch_dir(df.sparkSession, purpose)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_keys(keys: DataFrame, max_broadcast_rows: int) -> DataFrame:
    """Deduplicate and materialize short keys, hinting a broadcast join up to ``max_broadcast_rows``, else sort-merge."""
    distinct_keys = materialize(keys.distinct(), "keys")
    return (
        F.broadcast(distinct_keys)
        if distinct_keys.count() <= max_broadcast_rows
        else distinct_keys.hint("merge")
    )
