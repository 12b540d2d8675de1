"""Compaction of many small files into fewer large, sorted files."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.checks import require_row_count
from martwright.sources.literals import values
from martwright.warehouse.table import Table


def compact(
    source: Table, target: Table, order_by: Sequence[Column], rows_per_file: int
) -> DataFrame:
    """Overwrite ``target`` with ``source`` in sorted files, and return file and row counts before and after.

    Rows are range-partitioned into one partition per required file. An oversized partition
    rolls over into additional files, so the file count is at most twice the minimum.
    The source's watermarks are copied so that incremental loads resume where they left off.
    """
    source_df = source.read()
    row_count = source_df.count()
    # Break ties by source file and row index. This spreads skewed sort keys across many
    # tasks and keeps the partitioning deterministic when a task is retried.
    tiebreaker = (
        F.xxhash64("_metadata.file_path", "_metadata.row_index")
        if row_count
        else F.lit(0)
    )
    partitioned_df = source_df.withColumn("_origin", tiebreaker).repartitionByRange(
        max(1, math.ceil(row_count / rows_per_file)), *order_by, "_origin"
    )
    sorted_df = partitioned_df.drop("_origin").sortWithinPartitions(*order_by)
    rows_written = target.replace(
        sorted_df, "compact", source.marks(), max_rows_per_file=rows_per_file
    )
    require_row_count(target.path, rows_written, row_count)
    stats = [
        ("before", _count_files(source_df), row_count),
        ("after", _count_files(target.read()), rows_written),
    ]
    return values(
        source.spark, stats, "state string, file_count bigint, row_count bigint"
    ).coalesce(1)


def _count_files(df: DataFrame) -> int:
    """Count the input files on the JVM side, which already has the file listing."""
    return len(df._jdf.inputFiles())
