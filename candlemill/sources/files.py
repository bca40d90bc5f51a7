"""Readers for bar files outside the landing zone layout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.dates import HISTORY_START, DateLike, in_load_range
from candlemill.operators.bars import conform_prices
from candlemill.operators.ordering import with_total_before
from candlemill.schemas import BARS
from candlemill.sources.scratch import materialize

FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {"mode": "FAILFAST", "header": "true", "enforceSchema": "false"},
}


def load_prices(
    spark: SparkSession,
    path: str,
    tickers: Sequence[str] | None = None,
    start: DateLike = HISTORY_START,
    end: DateLike | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Load bars for ``tickers`` (default: all) from ``start`` (inclusive) to ``end`` (exclusive, default: today).

    Both filters are pushed down to the scan. A malformed record fails the read; for untrusted text,
    use ``read_quote_lines`` and line validation instead.
    """
    bars_df = spark.read.load(
        path, format=file_format, schema=BARS, **FORMAT_OPTIONS[file_format]
    )
    if tickers is not None:
        bars_df = bars_df.filter(F.col("ticker").isin(list(tickers)))
    return conform_prices(bars_df.filter(in_load_range(start, end)))


def read_quote_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as rows of ``file_name``, ``line_no`` (1-based) and ``line_text``.

    A large file is read in multiple input splits. Lines are numbered within each split, and only the
    per-split line counts are shuffled to compute each split's line offset.
    """
    split_key = ["file_name", "split_start"]
    lines_df = materialize(
        spark.read.text(path, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("read_order"),
            F.col("value").alias("line_text"),
        )
    )
    counts_df = lines_df.groupBy(*split_key).agg(
        F.count("*").alias("lines"), F.min("read_order").alias("first_read")
    )
    offsets_df = with_total_before(
        counts_df, "lines", ["split_start"], "lines_before", by=["file_name"]
    )
    line_no = F.col("lines_before") + F.col("read_order") - F.col("first_read") + 1
    return lines_df.join(offsets_df, split_key).select(
        "file_name", line_no.alias("line_no"), "line_text"
    )
