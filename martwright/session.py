"""Spark session setup, checkpoint and scratch directories, and concurrent job execution."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from martwright.sources.filesystem import ManagedFolder

Result = TypeVar("Result")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SCRATCH_DIR_PROPERTY = "martwright.scratch"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew detection uses compressed size, and the rows of a hot key compress unusually well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Above 2,000 partitions Spark would otherwise record only average block sizes and fail to detect skew.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    # A load runs the same plans for every batch and has more stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("martwright")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, where all executors share this machine's filesystem."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for ``df`` is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="martwright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the active scratch directory, or the checkpoint directory if there is none."""
    return f"{_get_scratch_dir(spark) or get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def leaving_no_scratch(spark: SparkSession) -> Iterator[None]:
    """Write the enclosed job's intermediate results to a private scratch directory that is deleted on exit."""
    scratch_dir = ManagedFolder(spark, get_checkpoint_dir(spark), "private-")
    previous_dir = _get_scratch_dir(spark)
    spark.sparkContext.setLocalProperty(_SCRATCH_DIR_PROPERTY, scratch_dir.path)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_SCRATCH_DIR_PROPERTY, previous_dir)
        scratch_dir.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and write it to shared storage, so that the result survives executor loss."""
    if _get_scratch_dir(df.sparkSession):
        return materialize_as_parquet(df)
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_and_aggregate(
    df: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also compute ``aggregate`` in the same pass."""
    observation = Observation()
    materialized = materialize(df.observe(observation, aggregate.alias("value")))
    return materialized, observation.get["value"]


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that the optimizer has accurate size statistics.

    A checkpoint inherits the size estimate of its source plan. That can prevent a small lookup table
    from being broadcast, and in iterative joins the estimate grows without bound.
    """
    path = new_scratch_path(df.sparkSession, "spool")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Result]) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order.

    This keeps the cluster from idling while a small table is written. All tasks run to
    completion before the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


def _get_scratch_dir(spark: SparkSession) -> str | None:
    return spark.sparkContext.getLocalProperty(_SCRATCH_DIR_PROPERTY)
