"""Access to small control files (manifests and locks) through the Hadoop FileSystem API."""

import json
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. `name` arguments are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names_descending(self, pattern: str) -> Iterator[str]:
        """Return the names of entries matching a glob pattern, in reverse lexicographic order."""
        statuses = self._fs.globStatus(self._child(pattern)) or []
        return (status.getPath().getName() for status in reversed(statuses))

    def modified_at(self, name: str) -> float:
        """Return the file's modification time in epoch seconds, by the file system's clock."""
        return self._fs.getFileStatus(self._child(name)).getModificationTime() / 1000

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or directory tree."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def write(self, name: str, content: bytes) -> None:
        stream = self._fs.create(self._child(name))
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_json(self, name: str, value: Any) -> None:
        """Write a JSON file atomically by renaming a temporary file."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.write(temp_name, json.dumps(value, indent=1).encode())
        if not self._fs.rename(self._child(temp_name), self._child(name)):
            raise OSError(f"Could not publish {self.path}/{name}")

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
