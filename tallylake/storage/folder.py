"""Helpers for managing small control files on any file system that Spark writes to."""

import json
import uuid
from collections.abc import Iterable
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `Path` and `FileSystem` for `path`."""
    sc = spark.sparkContext
    jvm_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path, jvm_path.getFileSystem(sc._jsc.hadoopConfiguration())


def total_bytes(spark: SparkSession, uris: Iterable[str]) -> int:
    """Return the total size of the files at `uris`, given in `DataFrame.inputFiles` format."""
    resolved_paths = (hadoop_path(spark, unquote(uri)) for uri in uris)
    return sum(fs.getFileStatus(jvm_path).getLen() for jvm_path, fs in resolved_paths)


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Provides no delete operations."""

    def __init__(self, spark: SparkSession, root: str):
        jvm_path, self._fs = hadoop_path(spark, root)
        self._root = self._fs.makeQualified(jvm_path)
        self.root = self._root.toString()

    def path(self, relative_path: str) -> str:
        """Return the fully qualified path, for use with Spark readers and writers."""
        return f"{self.root}/{relative_path}"

    def _locate(self, relative_path: str):
        return self._root.suffix(f"/{relative_path}")

    def exists(self, relative_path: str) -> bool:
        return self._fs.exists(self._locate(relative_path))

    def make(self, relative_path: str) -> None:
        """Create a subfolder if it does not exist."""
        self._fs.mkdirs(self._locate(relative_path))

    def names(self, relative_path: str) -> list[str]:
        """Return a subfolder's sorted, non-hidden entry names, or `[]` if it does not exist."""
        if not self.exists(relative_path):
            return []
        statuses = self._fs.listStatus(self._locate(relative_path))
        entry_names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in entry_names if not name.startswith("."))

    def claim(self, relative_path: str) -> bool:
        """Create an empty marker file. Return True if created, or False if it already exists."""
        return self._fs.createNewFile(self._locate(relative_path))

    def move(self, source: str, target: str) -> None:
        """Move a file or subfolder to `target`, which must not already exist."""
        self.make(target.rpartition("/")[0])
        if self.exists(target) or not self._fs.rename(
            self._locate(source), self._locate(target)
        ):
            raise FileExistsError(self.path(target))

    def read_json(self, relative_path: str) -> Any:
        stream = self._fs.open(self._locate(relative_path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, relative_path: str, content: Any) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        temp_path = f"{relative_path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        stream = self._fs.create(self._locate(temp_path), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.move(temp_path, relative_path)
