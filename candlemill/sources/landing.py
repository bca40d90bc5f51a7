"""Batch and streaming readers for the landing zone inputs, using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from candlemill import schemas

INPUTS = {
    "price_bars": schemas.BRONZE,
    "bar_updates": schemas.BRONZE,
    "downloads": schemas.DOWNLOADS,
    "quote_sheets": schemas.QUOTE_SHEETS,
    "quote_lines": schemas.QUOTE_LINES,
    "corporate_actions": schemas.CORPORATE_ACTIONS,
    "selections": schemas.SELECTIONS,
    "watchlists": schemas.WATCHLISTS,
    "trading_days": schemas.TRADING_DAYS,
}


class LandingZone:
    """A directory that holds each input as ``<name>.parquet``, either a single file or a directory of files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def read(self, name: str) -> DataFrame:
        """Read all rows of an input as a batch DataFrame."""
        return self.spark.read.schema(INPUTS[name]).parquet(
            f"{self.root}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an input as a stream that picks up new files as they arrive."""
        reader = self.spark.readStream.schema(INPUTS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source requires a directory unless given a glob pattern, which can also match a single file.
        return reader.parquet(f"{self.root}/{{{name}.parquet}}")

    def fingerprint(self, *names: str) -> str:
        """Hash the inputs' file metadata to detect added, removed or rewritten files without opening them."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load([f"{self.root}/{name}.parquet" for name in names])
        return files_df.selectExpr(
            "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
        ).first()[0]
