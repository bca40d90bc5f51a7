"""Directory operations on any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopPath:
    """A path resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._to_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self._files.exists(self._location):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )

    def has(self, name: str) -> bool:
        """Return whether the relative path ``name`` exists."""
        return self._files.exists(self._to_path(f"{self.path}/{name}"))

    def text(self, name: str) -> str:
        """Read the small text file ``name`` into a string."""
        with closing(self._files.open(self._to_path(f"{self.path}/{name}"))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def put(self, name: str, text: str) -> None:
        """Atomically create the text file ``name``, which must not already exist."""
        temp_path = self._to_path(f"{self.path}/{name}.{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.has(name) or not self._files.rename(
            temp_path, self._to_path(f"{self.path}/{name}")
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job.")

    def temporary_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        path = f"{self.path}/{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._to_path(path))
        self._files.deleteOnExit(self._to_path(path))
        return path
