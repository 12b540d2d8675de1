"""Helpers for small files on any file system that the Spark session can access."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(str(path))
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._file_system.exists(self._path)

    def contains(self, name: str) -> bool:
        """Return whether the folder contains an entry with the given name."""
        return self._file_system.exists(self._hadoop_path(self._path, name))

    def names(self) -> list[str]:
        """List the non-hidden entries of a small folder. Return an empty list if it does not exist."""
        entries = self._file_system.listStatus(self._path) if self.exists() else []
        return [
            name
            for entry in entries
            if not (name := entry.getPath().getName()).startswith(".")
        ]

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file. Raise ``FileExistsError`` if it already exists."""
        target_path = self._hadoop_path(self._path, name)
        temp_path = self._hadoop_path(self._path, f".{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())


class ManagedFolder(Folder):
    """A folder with a generated unique name. The library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._file_system.delete(self._path, True)
