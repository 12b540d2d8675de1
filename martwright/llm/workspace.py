"""Intermediate tables in the checkpoint directory, which survive executor loss and are scoped to one operator."""

from __future__ import annotations

import itertools
import threading
import weakref
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from martwright.session import get_checkpoint_dir
from martwright.sources.filesystem import ManagedFolder

_SHUFFLE_CLEANUP_CONFIG = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_original_settings = weakref.WeakKeyDictionary()


def store(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back.

    Upstream shuffle files are deleted immediately. If left to garbage collection, shuffle
    files from several passes over a corpus would accumulate on the executors' disks.
    """
    with _enable_shuffle_cleanup(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    The setting is session-wide, so the last thread to exit restores the original value.
    """
    with _lock:
        previous_values = _original_settings.setdefault(spark, [])
        previous_values.append(spark.conf.get(_SHUFFLE_CLEANUP_CONFIG))
        spark.conf.set(_SHUFFLE_CLEANUP_CONFIG, "true")
    try:
        yield
    finally:
        with _lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONFIG, previous_values.pop())


class Workspace:
    """A temporary folder in the checkpoint directory, deleted with its tables when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._folder = ManagedFolder(spark, get_checkpoint_dir(spark), f"{prefix}-")
        self._numbers = itertools.count()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame as a Parquet table in this workspace."""
        return store(df, f"{self._folder.path}/{next(self._numbers)}")

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()
