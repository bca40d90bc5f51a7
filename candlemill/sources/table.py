"""Keyed Parquet tables with atomic overwrite and merge, so readers never see a partial write."""

import datetime as dt
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from candlemill.operators.changes import (
    DELETED,
    INSERTED,
    apply_changes,
    filter_newer_rows,
    filter_unseen_rows,
)
from candlemill.schemas import DATE, build_schema
from candlemill.sources.folders import HadoopPath
from candlemill.sources.scratch import create_small_df
from candlemill.sources.versions import TableVersion, VersionLog

# Spark config key for the partition granularity of a full write: year, quarter or month.
PERIOD_SETTING = "spark.candlemill.period"
DEFAULT_PERIOD = "year"

# Insert-only merges append a directory to a partition. Once it has this many, the next merge compacts them into one.
MAX_FOLDERS_PER_PERIOD = 16

COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "9"}


def _parse_period(folder: str) -> str:
    return folder.partition("/period=")[2]


def _create_writer(df: DataFrame) -> DataFrameWriter:
    """Create a zstd writer. Doubles have high cardinality, so they compress better without dictionary encoding."""
    double_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    return df.write.options(
        **COMPRESSION,
        **{f"parquet.enable.dictionary#{name}": "false" for name in double_cols},
    )


class Table:
    """A versioned table made up of the Parquet directories listed by the latest version under ``path``.

    A table with a declared schema and a ``date`` in its key is partitioned by period. A merge reads and writes only
    the affected partitions, and a read is a plain scan. Without a declared schema, the schema is inferred from the
    latest write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType | None = None,
    ):
        self.spark = spark
        self.name = path.rstrip("/").rsplit("/", 1)[-1]
        self.key = list(key)
        self.schema = schema
        self._path = path
        self._dated = schema is not None and "date" in key
        self._versions = VersionLog(spark, path)

    def version(self) -> TableVersion | None:
        """Return the latest published version, or None if the table was never written."""
        return self._versions.latest()

    def state(self) -> str:
        """Return the current snapshot identifier, which derived tables record as their ``source``."""
        return f"{self.name}@{self._finished().number}"

    def read(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally selecting ``columns``. Later writes don't affect the result."""
        df = self._scan(self._finished(), self.schema)
        return df.select(*columns) if columns else df

    def read_or_empty(
        self, start: dt.date | None = None, end: dt.date | None = None
    ) -> DataFrame:
        """Read rows dated in ``[start, end)``, or return an empty DataFrame if the table was never written."""
        version, predicate = self.version(), F.lit(True)
        if start:
            predicate &= (F.col("date") >= start) & (
                F.col("period") >= self._period(version, F.lit(start))
            )
        if end:
            predicate &= (F.col("date") < end) & (F.col("period") < end)
        return self._scan(version, self.schema, predicate)

    def read_periods_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that cover the dates in ``df``."""
        if not (version := self.version()) or not self._dated:
            return self.read_or_empty()
        periods = df.agg(F.collect_set(self._period(version, F.col("date")))).first()[0]
        return self._scan(version, self.schema, F.col("period").isin(periods))

    def replace(self, df: DataFrame, source: str = "") -> DataFrame:
        """Create or overwrite the table and return the stored rows."""
        return self._write_all(df.to(self.schema) if self.schema else df, source)

    def merge(self, changes: DataFrame, source: str = "") -> DataFrame:
        """Apply a change set atomically and return it as stored.

        ``changes`` must have one row per key, with ``change`` set to 'inserted', 'updated' or 'deleted'.
        """
        if (before := self.version()) is None:
            return self._write_all(changes.filter(F.col("change") != DELETED), source)
        reader = self.spark.read.schema(changes.schema)

        def write_version(path: str) -> dict:
            _create_writer(changes).parquet(f"{path}-changes")
            return before.facts | {
                "folders": self._apply(reader.parquet(f"{path}-changes"), before, path)
            }

        return reader.parquet(
            f"{self._versions.publish(write_version, source).path}-changes"
        )

    def upsert(self, df: DataFrame, order: Sequence[str]) -> DataFrame:
        """Upsert rows that are new or strictly greater in ``order`` than the stored row. Expects one row per key."""
        return self.merge(
            filter_newer_rows(self.read_periods_of(df), df, self.key, order)
        )

    def insert_unseen(self, df: DataFrame) -> DataFrame:
        """Insert rows whose key is not yet in the table. Expects one row per key."""
        return self.merge(filter_unseen_rows(self.read_periods_of(df), df, self.key))

    def keys_changed_since(self, derived: "Table") -> DataFrame | None:
        """Return the keys changed by merges since ``derived`` was built from this table, or None if unknown."""
        name, _, source_version = (
            version.source if (version := derived.version()) else ""
        ).rpartition("@")
        if name != self.name:
            return None
        newer_versions = range(int(source_version) + 1, self._finished().number + 1)
        paths = [
            f"{self._versions.get(number).path}-changes" for number in newer_versions
        ]
        if not all(HadoopPath(self.spark, path).names() for path in paths):
            return None
        key_schema = StructType([self.schema[name] for name in self.key])
        return (
            self.spark.read.schema(key_schema).parquet(*paths)
            if paths
            else create_small_df(self.spark, [], key_schema)
        )

    def superseded_paths(self) -> list[str]:
        """List directories that the latest version no longer references, for a retention policy to expire."""
        if (version := self.version()) is None:
            return []
        active, superseded = set(version.facts["folders"]), []
        for name in self._versions.folders_before(version):
            partitions = self._period_folders(name) or [name]
            superseded += (
                sorted(set(partitions) - active)
                if active.intersection(partitions)
                else [name]
            )
        return [f"{self._path}/{name}" for name in superseded]

    def _finished(self) -> TableVersion:
        if (version := self.version()) is None:
            raise FileNotFoundError(
                f"No finished table at {self._path}; run the job that builds it first."
            )
        return version

    @staticmethod
    def _period(version: TableVersion | None, date: Column) -> Column:
        return F.trunc(date, version.facts["period"] if version else DEFAULT_PERIOD)

    def _period_folders(self, name: str) -> list[str]:
        entries = HadoopPath(self.spark, f"{self._path}/{name}").names()
        return [f"{name}/{entry}" for entry in entries if entry.startswith("period=")]

    def _scan(
        self,
        version: TableVersion | None,
        schema: StructType | None,
        predicate: Column | str = "true",
    ) -> DataFrame:
        paths = (
            [f"{self._path}/{folder}" for folder in version.facts["folders"]]
            if version
            else []
        )
        if not paths:
            return create_small_df(self.spark, [], schema)
        if not self._dated:
            return (
                self.spark.read.schema(schema) if schema else self.spark.read
            ).parquet(*paths)
        reader = self.spark.read.schema(build_schema(schema, period=DATE)).option(
            "basePath", self._path
        )
        return reader.parquet(*paths).filter(predicate).select(*schema.names)

    def _write(self, df: DataFrame, path: str, period: str) -> list[str]:
        """Write ``df`` and return its directories. Sorting by key lets scans for a few tickers skip most row groups."""
        name = path.rsplit("/", 1)[-1]
        if not self._dated:
            _create_writer(df.sortWithinPartitions(*self.key)).parquet(path)
            return [name]
        sorted_df = df.withColumn(
            "period", F.trunc("date", period)
        ).sortWithinPartitions("period", *self.key)
        _create_writer(sorted_df).partitionBy("period").parquet(path)
        return self._period_folders(name)

    def _write_all(self, df: DataFrame, source: str) -> DataFrame:
        period = self.spark.conf.get(PERIOD_SETTING, DEFAULT_PERIOD)
        if period not in ("year", "quarter", "month"):
            raise ValueError(f"{PERIOD_SETTING} must be year, quarter or month.")

        def write_version(path: str) -> dict:
            return {"period": period, "folders": self._write(df, path, period)}

        return self._scan(self._versions.publish(write_version, source), df.schema)

    def _apply(self, changes: DataFrame, before: TableVersion, path: str) -> list[str]:
        """Apply ``changes`` to the affected partitions and return all directories of the new version."""
        period = (
            self._period(before, F.col("date")).cast("string")
            if self._dated
            else F.lit("")
        )
        change_counts = (
            changes.groupBy(period)
            .agg(F.count_if(F.col("change") != INSERTED), F.count("*"))
            .collect()
        )
        folders = before.facts["folders"]
        if not change_counts:
            return folders
        folder_counts = Counter(map(_parse_period, folders))
        rewrite_periods = {
            name
            for name, n_modified, _ in change_counts
            if n_modified or folder_counts[name] >= MAX_FOLDERS_PER_PERIOD
        }
        superseded = [
            folder for folder in folders if _parse_period(folder) in rewrite_periods
        ]
        existing_df = self._scan(
            before._replace(facts={"folders": superseded}),
            self.schema or self.read().schema,
        )
        merged_df = apply_changes(
            existing_df,
            changes,
            self.key,
            size=sum(n_rows for *_, n_rows in change_counts),
        )
        return sorted(set(folders) - set(superseded)) + self._write(
            merged_df, path, before.facts["period"]
        )
