"""A commit log of numbered versions, each visible only after its write completes.

A plain overwrite deletes the old files first, so a job that fails midway loses the table. Instead, each
write goes to a new directory and is published by a marker file. Files are never deleted or modified in place.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

from candlemill.sources.folders import HadoopPath

MARKER_DIR = "_published"
FOLDER_PREFIX = "write="


class TableVersion(NamedTuple):
    """A version written to ``path``. ``source`` records its lineage and ``facts`` holds the write's metadata."""

    number: int
    source: str
    path: str
    facts: dict


class VersionLog:
    """The version history under one path. Supports concurrent readers but only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = HadoopPath(spark, path)

    def get(self, number: int) -> TableVersion:
        """Return a published version. Version numbers are consecutive and start at 1."""
        marker = json.loads(self._folder.text(_marker_path(number)))
        return TableVersion(
            number,
            marker["source"],
            f"{self._folder.path}/{marker['folder']}",
            marker["facts"],
        )

    def latest(self) -> TableVersion | None:
        """Return the latest published version, if any. Binary search keeps the lookup fast for long histories."""
        upper_bound = 1
        while self._folder.has(_marker_path(upper_bound)):
            upper_bound *= 2
        next_number = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda n: not self._folder.has(_marker_path(n)),
        )
        return self.get(next_number - 1) if next_number > 1 else None

    def publish(
        self, write_fn: Callable[[str], dict | None], source: str = ""
    ) -> TableVersion:
        """Call ``write_fn`` with a new directory path, then publish that directory with any metadata it returns."""
        number = latest.number + 1 if (latest := self.latest()) else 1
        name = f"{FOLDER_PREFIX}{number:010d}-{uuid.uuid4().hex[:8]}"
        path = f"{self._folder.path}/{name}"
        metadata = write_fn(path) or {}
        self._folder.put(
            _marker_path(number),
            json.dumps({"folder": name, "source": source, "facts": metadata}),
        )
        return TableVersion(number, source, path, metadata)

    def folders_before(self, version: TableVersion) -> list[str]:
        """List the directory names of writes before ``version``, including unpublished ones."""
        upper_bound = f"{FOLDER_PREFIX}{version.number:010d}"
        return [
            name for name in self._folder.names() if FOLDER_PREFIX < name < upper_bound
        ]


def _marker_path(number: int) -> str:
    return f"{MARKER_DIR}/{number:010d}.json"
