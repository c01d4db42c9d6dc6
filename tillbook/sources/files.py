"""Read and write small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._hadoop_path(str(path))
        self._fs = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(root_path).toString()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.uri}/{name}")

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names_in(self, name: str) -> list[str]:
        return [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._child(name))
        ]

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def new_scratch_folder(self, prefix: str) -> str:
        """Create a unique subdirectory that is deleted recursively when the application exits."""
        path = self._child(name := f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(path)
        self._fs.deleteOnExit(path)
        return f"{self.uri}/{name}"

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temp file. Never overwrites an existing file."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.uri}/{name} already exists")
