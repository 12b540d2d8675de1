"""Tables addressed as ``layer.name`` under one root folder."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.temporal import temporal_literal
from martwright.operators.checks import Check, find_failed_rows, summarize_failures
from martwright.session import new_scratch_path, run_concurrently
from martwright.sources.catalog import (
    publish_view,
    build_parquet_query,
    register_table,
    register_view,
)
from martwright.sources.filesystem import Folder, ManagedFolder
from martwright.sources.literals import values
from martwright.warehouse.run_log import RunLog
from martwright.warehouse.table import Watermarks, Table

logger = logging.getLogger(__name__)


class Warehouse:
    """Provides access to the warehouse at ``root`` for a single run.

    If ``root`` is omitted, a new, empty warehouse is created in the session's shared folder.
    To replay a historical run, set ``clock`` to its start time in UTC.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        clock: datetime | None = None,
    ):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )
        self.log = RunLog(spark, f"{self.root}/run_log", clock)
        self.started_at = self.log.run_started_at
        self._own_folders: list[ManagedFolder] = []

    def table(
        self, name: str, day_column: str | None = None, **layout_options: Any
    ) -> Table:
        """Return a handle to the named table, which need not exist yet. See :class:`Table` for layout options."""
        path = f"{self.root}/{name.replace('.', '/')}"
        return Table(
            self.spark,
            path,
            day_column,
            own_folders=self._own_folders,
            **layout_options,
        )

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.table(name).read()

    def store(
        self, name: str, df: DataFrame, marks: Watermarks | None = None
    ) -> DataFrame:
        """Overwrite a table, log the load and return the stored rows. Reruns do not duplicate rows."""
        table = self.table(name)
        with self.log.step(f"store {name}") as step:
            step.rows_loaded = table.replace(df, marks=marks)
        return table.read()

    def store_all(
        self, layer: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Overwrite independent tables in one layer concurrently and return the stored DataFrames by name."""
        write_tasks = [
            partial(self.store, f"{layer}.{name}", df) for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, *write_tasks)))

    def full_refresh(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table like :meth:`store`, setting ``loaded_at`` to the run's start time."""
        return self.store(
            name, df.withColumn("loaded_at", temporal_literal(self.started_at))
        )

    def publish_view(self, name: str, df: DataFrame) -> DataFrame:
        """Register a DataFrame as the session-scoped view ``layer_name``."""
        return publish_view(df, name.replace(".", "_"))

    def register(self, name: str, catalog_name: str | None = None) -> DataFrame:
        """Register a Parquet table's current version as a persistent view, named after the table by default.

        The view is pinned to that version and never mixes versions, so register it again after each load.
        """
        table = self.table(name)
        catalog_name = catalog_name or name
        registrations = Folder(self.spark, f"{table.path}/_registered")
        if not registrations.contains(catalog_name):
            registrations.create_text(catalog_name, "")
        query = build_parquet_query(
            table.read().schema, table.path, table.version().folders
        )
        return register_view(self.spark, catalog_name, query)

    def renew_registrations(self, name: str) -> None:
        """Update every view created by :meth:`register` for a table to point at its current version."""
        for catalog_name in Folder(
            self.spark, f"{self.table(name).path}/_registered"
        ).names():
            self.register(name, catalog_name)

    def store_in_catalog(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table like :meth:`store` and point the same-named catalog table at the new version."""
        schema = self.store(name, df).schema
        table = self.table(name)
        (folder,) = table.version().folders or ["no_rows"]
        return register_table(self.spark, name, schema, f"{table.path}/{folder}")

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a job's report to the table ``reports.<name>``."""
        return self.store(f"reports.{name}", df)

    def report_row_counts(
        self, name: str, tables: Sequence[str], **extra_counts: int
    ) -> DataFrame:
        """Report row counts for tables that were just overwritten, using the counts recorded at write time."""
        counts = {
            **extra_counts,
            **{table: self.table(table).version().rows_written for table in tables},
        }
        logger.info("%s: %s", name, counts)
        return self.report(
            name,
            values(
                self.spark, counts.items(), "table_name string, row_count bigint"
            ).coalesce(1),
        )

    def run_checks(
        self, suite: str, checks: Sequence[Check], tables: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Run data quality checks and return ``test_name``, ``failures`` and ``status`` for each.

        The summary is written to ``reports.<suite>`` and the failing rows to
        ``reports.<suite>_failed_rows``. A failed check does not stop the other checks or the job.
        """
        failed_rows_df = self.report(
            f"{suite}_failed_rows", find_failed_rows(checks, tables)
        )
        return self.report(suite, summarize_failures(checks, failed_rows_df))
