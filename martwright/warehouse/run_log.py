"""Append-only audit log of the steps each run completed, skipped or failed."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.sources.filesystem import Folder
from martwright.sources.literals import values
from martwright.warehouse.table import Table

logger = logging.getLogger(__name__)

SCHEMA = """
    run_id string, actor string, step_name string, logical_date date, status string, rows_loaded bigint,
    message string, started_at timestamp_ntz, finished_at timestamp_ntz, run_started_at timestamp_ntz,
    feed_id bigint, attempt_no int"""


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the warehouse stores timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass
class StepMetrics:
    """Status and row counts to log for a step. Setting ``rows_by_day`` produces one log entry per day."""

    status: str = "success"
    rows_loaded: int = 0
    message: str | None = None
    rows_by_day: dict[date, int] = field(default_factory=dict)

    def skip(self, reason: str) -> None:
        """Mark the step as skipped because there was nothing to process."""
        self.status, self.message = "skipped", reason


class RunLog:
    """Audit log for pipeline runs.

    Step entries are written as JSON Lines without a Spark job, so logging still works when the cluster is failing.
    Per-feed entries are unbounded in number, so Spark writes them to a separate table next to the step log.
    """

    def __init__(
        self, spark: SparkSession, path: str, start_time: datetime | None = None
    ):
        self.spark = spark
        self.path = path
        self.run_id = str(uuid.uuid4())
        self._began = utc_now()
        self.run_started_at = start_time or self._began
        self._folder = Folder(spark, path)
        self._per_feed = Table(spark, f"{path}_per_feed")

    def now(self) -> datetime:
        """Return the run's start time plus the elapsed wall-clock time."""
        return self.run_started_at + (utc_now() - self._began)

    @contextmanager
    def step(self, name: str, days: Collection[date] = ()) -> Iterator[StepMetrics]:
        """Log the timing and status of the wrapped block, with one entry for each of ``days``.

        Exceptions are logged and re-raised.
        """
        metrics, started_at = StepMetrics(), self.now()
        try:
            yield metrics
        except BaseException as exc:
            metrics.status, metrics.message = "error", _format_exception(exc)
            raise
        finally:
            rows_by_day = (dict.fromkeys(days, 0) | metrics.rows_by_day) or {
                None: metrics.rows_loaded
            }
            base_entry = self._entry(name, started_at, metrics.status, metrics.message)
            entries = [
                {**base_entry, "logical_date": day, "rows_loaded": count}
                for day, count in rows_by_day.items()
            ]
            lines = "".join(json.dumps(entry, default=str) + "\n" for entry in entries)
            self._folder.create_text(f"{uuid.uuid4().hex}.json", lines)
            logger.info(
                "%s: %s, %d rows. %s",
                name,
                metrics.status,
                sum(rows_by_day.values()),
                metrics.message or "",
            )

    @contextmanager
    def failure_per_feed(self, name: str, feed_days_df: DataFrame) -> Iterator[None]:
        """If the wrapped block fails, log an error for each ``feed_id`` and ``logical_date``, then re-raise."""
        started_at = self.now()
        try:
            yield
        except Exception as exc:
            error_cols = {
                "status": F.lit("error"),
                "message": F.lit(_format_exception(exc)),
                "rows_loaded": F.lit(0),
            }
            self.add_per_feed(name, feed_days_df.withColumns(error_cols), started_at)
            raise

    def add_per_feed(
        self, name: str, feed_days_df: DataFrame, started_at: datetime
    ) -> None:
        """Append one log entry per input row. Input columns that match the log schema override the defaults."""
        defaults = {
            **self._entry(name, started_at, "success", None),
            "attempt_no": 1,
            "rows_loaded": 0,
        }
        exprs = {column: F.lit(value) for column, value in defaults.items()}
        exprs |= {column: F.col(column) for column in feed_days_df.columns}
        columns = [
            exprs[field.name].cast(field.dataType).alias(field.name)
            for field in StructType.fromDDL(SCHEMA)
        ]
        self._per_feed.append(feed_days_df.select(*columns))

    def read(self) -> DataFrame:
        """Return the step-level entries of all runs."""
        if not self._folder.exists():
            return values(self.spark, [], SCHEMA)
        return self.spark.read.json(self.path, schema=SCHEMA)

    def read_per_feed(self) -> DataFrame:
        """Return the per-feed, per-day entries of all runs."""
        return (
            self._per_feed.read()
            if self._per_feed.exists()
            else values(self.spark, [], SCHEMA)
        )

    def _entry(
        self, name: str, started_at: datetime, status: str, message: str | None
    ) -> dict[str, str | None]:
        return {
            "run_id": self.run_id,
            "actor": self.spark.sparkContext.sparkUser(),
            "step_name": name,
            "status": status,
            "message": message,
            "started_at": started_at.isoformat(),
            "finished_at": self.now().isoformat(),
            "run_started_at": self.run_started_at.isoformat(),
        }


def _format_exception(exc: BaseException) -> str:
    return f"{type(exc).__name__}: {exc}"
