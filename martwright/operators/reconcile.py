"""Reconciliation of row counts, keys and contents across sources, layers and results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.checks import DataQualityError
from martwright.operators.rows import union_all


def count_table_rows(
    tables: Mapping[str, DataFrame], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_count`` per ``table_name``, optionally broken down by ``group_by``."""
    return union_all(
        df.groupBy(*group_by)
        .agg(F.count("*").alias("row_count"))
        .select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def compare_row_counts(
    left: DataFrame, right: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Return ``left_rows`` and ``right_rows`` counts per ``group_by`` key, including null keys.

    Both sides go through one pre-aggregated shuffle instead of a join.
    """
    is_left = F.col("_is_left")
    combined_df = union_all(
        [
            left.select(*group_by, F.lit(True).alias("_is_left")),
            right.select(*group_by, F.lit(False).alias("_is_left")),
        ]
    )
    return combined_df.groupBy(*group_by).agg(
        F.count_if(is_left).alias("left_rows"), F.count_if(~is_left).alias("right_rows")
    )


def compute_row_loss(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return a single row with ``rows_before``, ``rows_after`` and ``rows_lost`` between two layers."""
    counts_df = compare_row_counts(before_df, after_df, []).toDF(
        "rows_before", "rows_after"
    )
    return counts_df.withColumn("rows_lost", F.col("rows_before") - F.col("rows_after"))


def reconcile_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_label: str = "left_only",
    right_label: str = "right_only",
) -> DataFrame:
    """Classify each distinct key as matched, left-only or right-only in ``match_class``, skipping keys with nulls."""
    counts_df = compare_row_counts(left, right, keys).dropna(subset=list(keys))
    match_class = F.when(F.col("right_rows") == 0, left_label).when(
        F.col("left_rows") == 0, right_label
    )
    return counts_df.select(
        *keys, match_class.otherwise("matched").alias("match_class")
    )


def diff_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows whose occurrence counts differ between two DataFrames, with both counts."""
    return compare_row_counts(left, right, left.columns).filter(
        F.col("left_rows") != F.col("right_rows")
    )


def require_same_rows(left: DataFrame, right: DataFrame, description: str) -> None:
    """Raise :class:`DataQualityError` with a sample mismatch unless the DataFrames are equal as multisets."""
    mismatch = diff_rows(left, right).first()
    if mismatch is not None:
        raise DataQualityError(f"{description} differ, for example in {mismatch}")


def fingerprint(df: DataFrame) -> int:
    """Compute an order-independent checksum of all rows in one scan, without shuffling the rows."""
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    return int(df.agg(F.sum(row_hash.cast("decimal(20,0)"))).first()[0] or 0)
