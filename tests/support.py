"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.sources.raw import SCHEMAS


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def write_raw_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write dictionaries as raw Parquet tables and return their directory. Missing columns are null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(list(records), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, optionally selecting only the given columns."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def run_duckdb_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that column names, types and rows match the DuckDB result, and return the row count.

    Doubles are compared with a floating-point tolerance; all other values must match exactly.
    """
    found = df.toArrow()
    expected = run_duckdb_sql(data_dir, sql)
    assert (
        found.schema.names == expected.schema.names
    ), f"{found.schema.names} instead of {expected.schema.names}"
    assert (
        found.schema.types == expected.schema.types
    ), f"{found.schema.types} instead of {expected.schema.types}"
    assert (
        found.num_rows == expected.num_rows
    ), f"{found.num_rows} rows instead of {expected.num_rows}"
    for found_row, expected_row in zip(
        _arrow_to_sorted_rows(found), _arrow_to_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, found_row, expected_row)
        ), f"{found_row} instead of {expected_row}"
    return found.num_rows


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session config within the block and restore it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def counted_work(spark: SparkSession) -> Iterator[Counter]:
    """Count the rows ``read`` from files and ``shuffled`` within the block. The counter is populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = set()
    for job_id in tracker.getJobIdsForGroup(job_group):
        # Skipped stages run no tasks and are evicted first once Spark reaches its stage retention limit.
        stages = map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        executed_stage_ids = {
            stage.stageId
            for stage in stages
            if stage and stage.numCompletedTasks + stage.numFailedTasks
        }
        assert (
            len(executed_stage_ids) >= status_store.job(job_id).numCompletedStages()
        ), "Spark has forgotten a stage that ran"
        stage_ids |= executed_stage_ids
    for stage in map(status_store.lastStageAttempt, stage_ids):
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())


def _sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _arrow_to_sorted_rows(table: pa.Table) -> list[tuple]:
    return _sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-10, abs_tol=1e-12)
    return found == expected
