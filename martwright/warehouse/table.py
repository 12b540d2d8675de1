"""A versioned table backed by immutable data files.

Every write goes to a new folder. Once Spark finishes, the write is committed by a small numbered
manifest listing the folders that make up the table. As a result, a load can read the table it is
overwriting, a failed load leaves the table unchanged, and earlier versions remain readable.
Only one job may write to a table at a time.
"""

from __future__ import annotations

import bisect
import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.sources.files import (
    make_file_writer,
    rebalance_for_write,
    read_csv_export,
    read_json,
)
from martwright.sources.filesystem import Folder, ManagedFolder
from martwright.sources.literals import values

Watermarks = Mapping[str, int]

# Spark's frequent-items sketch is exact as long as the number of distinct values stays within this limit.
_MAX_DAYS_PER_WRITE = 1_000_000


@dataclass(frozen=True)
class TableVersion:
    """Manifest for one version of a table.

    ``marks`` holds the watermarks recording how far the writing job had read its sources. They are
    committed atomically with the data, so the two stay consistent after a crash.
    """

    number: int
    operation: str
    rows_written: int
    file_format: str
    schema: dict
    folders: list[str]
    marks: dict[str, int]
    rows_written_by_day: dict[str, int] = field(default_factory=dict)

    def folders_by_day(self) -> dict[date, list[str]]:
        """Group the folders of a date-partitioned table by partition date."""
        by_day: dict[date, list[str]] = {}
        for folder in self.folders:
            by_day.setdefault(date.fromisoformat(folder.rpartition("=")[2]), []).append(
                folder
            )
        return by_day


class Table:
    """A versioned table stored at ``path``.

    ``day_column`` partitions the table by date and must not be null. It may hold week or month
    start dates where daily partitions would be too small. ``partition_by`` adds further partition
    columns, which filtered reads can prune on. ``lookup_column`` is written with Bloom filters so
    that point lookups can skip non-matching files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        day_column: str | None = None,
        partition_by: Sequence[str] = (),
        file_format: Literal["parquet", "csv", "json"] = "parquet",
        lookup_column: str | None = None,
        own_folders: list[ManagedFolder] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.day_column = day_column
        self.partition_by = (
            [day_column, *partition_by] if day_column else list(partition_by)
        )
        self.file_format = file_format
        self.lookup_column = lookup_column
        self._own_folders = [] if own_folders is None else own_folders
        if self.partition_by and file_format != "parquet":
            raise ValueError("only Parquet tables can be partitioned")
        self._versions = Folder(spark, f"{path}/_versions")

    def version_count(self) -> int:
        """Return the number of versions. They are contiguous from 0, so exponential search avoids a file listing."""
        upper = 1
        while self._has_version(upper - 1):
            upper *= 2
        return bisect.bisect(
            range(upper),
            False,
            upper // 2,
            upper - 1,
            key=lambda n: not self._has_version(n),
        )

    def exists(self) -> bool:
        """Return whether the table has at least one committed version."""
        return self._has_version(0)

    def is_empty(self) -> bool:
        """Return whether the table is missing or has no rows."""
        return not self.exists() or not self.version().folders

    def version(self, version_num: int | None = None) -> TableVersion:
        """Return the manifest of the given version, defaulting to the latest."""
        version_num = self.version_count() - 1 if version_num is None else version_num
        if not self._has_version(version_num):
            raise LookupError(f"{self.path} has no version {max(version_num, 0)}")
        return TableVersion(
            **json.loads(self._versions.read_text(f"{version_num}.json"))
        )

    def marks(self) -> Watermarks:
        """Return the latest version's watermarks, or an empty mapping if the table does not exist."""
        return self.version().marks if self.exists() else {}

    def mark(self, name: str) -> int | None:
        """Return the named watermark of the latest version, or None if it or the table does not exist."""
        return self.marks().get(name)

    def last_written_days(self) -> dict[date, int]:
        """Return the row count per day of the latest write."""
        return {
            date.fromisoformat(day): count
            for day, count in self.version().rows_written_by_day.items()
        }

    def days(self) -> set[date]:
        """Return the dates of all non-empty partitions."""
        return set(self.version().folders_by_day()) if self.exists() else set()

    def days_changed_since(self, version_num: int) -> set[date]:
        """Return the days that were written or cleared after the given version."""
        previous = self.version(version_num).folders_by_day()
        current = self.version().folders_by_day()
        return {
            day
            for day in previous.keys() | current.keys()
            if previous.get(day) != current.get(day)
        }

    def days_rewritten_since(self, version_num: int) -> set[date]:
        """Return the days overwritten or cleared after the given version, ignoring append-only changes."""
        current = set(self.version().folders)
        return {
            day
            for day, folders in self.version(version_num).folders_by_day().items()
            if not current.issuperset(folders)
        }

    def read(self, version_num: int | None = None) -> DataFrame:
        """Read a snapshot of the given version, defaulting to the latest. Later writes do not affect the result."""
        version = self.version(version_num)
        return self._scan(version, version.folders)

    def read_if_exists(self) -> DataFrame | None:
        """Read the latest version, or return None if the table does not exist."""
        return self.read() if self.exists() else None

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the given date partitions without listing any others."""
        version = self.version()
        by_day = version.folders_by_day()
        return self._scan(
            version, [folder for day in sorted(days) for folder in by_day.get(day, [])]
        )

    def read_written_since(self, version_num: int) -> DataFrame:
        """Read the current rows written after the given version, or all rows if ``version_num`` is negative."""
        version = self.version()
        old_folders = set(self.version(version_num).folders if version_num >= 0 else ())
        return self._scan(
            version, [folder for folder in version.folders if folder not in old_folders]
        )

    def replace(
        self,
        df: DataFrame,
        operation: str = "write",
        marks: Watermarks | None = None,
        observed: Observation | None = None,
        max_rows_per_file: int = 0,
    ) -> int:
        """Overwrite the table with ``df`` and return the number of rows written.

        Metrics that ``observed`` collects on ``df`` during the write are saved with the watermarks.
        """
        return self._write(df, [], operation, marks, observed, max_rows_per_file)

    def append(
        self,
        df: DataFrame,
        clear_days: Collection[date] = (),
        marks: Watermarks | None = None,
    ) -> int:
        """Append ``df`` and return the number of rows written. Existing rows for ``clear_days`` are dropped."""
        return self._write(
            df,
            self._folders_except(clear_days),
            "append",
            {**self.marks(), **(marks or {})},
        )

    def replace_days(
        self, df: DataFrame, days: Collection[date], marks: Watermarks | None = None
    ) -> int:
        """Overwrite the ``days`` partitions and return the number of rows written. Days not in ``df`` are cleared."""
        return self._write(
            df, self._folders_except(days), "replace_days", marks, allowed_days=days
        )

    def unused_folders(self, versions_to_keep: int) -> list[str]:
        """List existing folders that the latest versions do not reference, for a retention job to delete."""
        versions = [
            self.version(version_num) for version_num in range(self.version_count())
        ]
        referenced = {
            folder
            for version in versions[-max(versions_to_keep, 1) :]
            for folder in version.folders
        }
        written = {folder for version in versions for folder in version.folders}
        root = Folder(self.spark, self.path)
        return [
            f"{self.path}/{folder}"
            for folder in sorted(written - referenced)
            if root.contains(folder)
        ]

    def discard_own_replaced_writes(self) -> None:
        """Delete data that the current run wrote and later overwrote. The affected versions become unreadable."""
        referenced = {folder.partition("/")[0] for folder in self.version().folders}
        for folder in self._own_folders:
            if (
                folder.path == f"{self.path}/{folder.name}"
                and folder.name not in referenced
            ):
                folder.remove()

    def _has_version(self, version_num: int) -> bool:
        return self._versions.contains(f"{version_num}.json")

    def _folders_except(self, days: Collection[date]) -> list[str]:
        suffixes = tuple(f"={day}" for day in days)
        return (
            [
                folder
                for folder in self.version().folders
                if not folder.endswith(suffixes)
            ]
            if self.exists()
            else []
        )

    def _scan(self, version: TableVersion, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not folders:
            return values(self.spark, [], schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        if version.file_format != "parquet":
            return (read_csv_export if version.file_format == "csv" else read_json)(
                self.spark, paths, schema
            )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def _write(
        self,
        df: DataFrame,
        retained_folders: list[str],
        operation: str,
        marks: Watermarks | None,
        observed: Observation | None = None,
        max_rows_per_file: int = 0,
        allowed_days: Collection[date] | None = None,
    ) -> int:
        version_num = self.version_count()
        folder = ManagedFolder(self.spark, self.path, "write_id=w")
        self._own_folders.append(folder)
        observation = Observation()
        metrics = [F.count("*").alias("rows")]
        if self.day_column:
            day_str = F.col(self.day_column).cast("string")
            limit = F.lit(_MAX_DAYS_PER_WRITE)
            metrics.append(
                F.call_function("approx_top_k", day_str, limit, limit).alias("days")
            )
        observed_df = rebalance_for_write(df, self.partition_by).observe(
            observation, *metrics
        )
        writer = make_file_writer(observed_df, self.file_format, self.partition_by)
        if self.lookup_column:
            writer.option(f"parquet.bloom.filter.enabled#{self.lookup_column}", True)
            writer.option("parquet.bloom.filter.adaptive.enabled", True)
        writer.save(folder.path, maxRecordsPerFile=max_rows_per_file)

        stats = observation.get
        rows_by_day = {
            day: count for day, count in stats.get("days") or [] if day is not None
        }
        if self.day_column:
            if sum(rows_by_day.values()) != stats["rows"]:
                raise ValueError(f"{self.path}: {self.day_column} must not be null")
            if allowed_days is not None and not rows_by_day.keys() <= set(
                map(str, allowed_days)
            ):
                raise ValueError(
                    f"{self.path}: some rows lie outside the days being replaced"
                )
            new_folders = [
                f"{folder.name}/{self.day_column}={day}" for day in sorted(rows_by_day)
            ]
        else:
            new_folders = [folder.name] if stats["rows"] else []
        schema = df.schema.jsonValue()
        marks = {**(marks or {}), **(observed.get if observed else {})}
        version = TableVersion(
            version_num,
            operation,
            stats["rows"],
            self.file_format,
            schema,
            retained_folders + new_folders,
            marks,
            rows_by_day,
        )
        self._versions.create_text(f"{version_num}.json", json.dumps(asdict(version)))
        return version.rows_written
