"""Operators for schema alignment, batching, unions and deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions import ColumnOrName, as_column
from martwright.functions.temporal import temporal_literal


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, tuple[ColumnOrName, str]]
) -> DataFrame:
    """Select, rename and cast in one step. ``schema`` maps each output name to its source column and data type."""
    return df.select(
        *[
            as_column(source).cast(dtype).alias(name)
            for name, (source, dtype) in schema.items()
        ]
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls with per-column defaults, preserving each column's data type."""
    dtypes = {field.name: field.dataType for field in df.schema}
    filled_cols = {
        name: F.coalesce(name, F.lit(value).cast(dtypes[name]))
        for name, value in defaults.items()
    }
    return df.withColumns(filled_cols)


def add_missing_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add any of ``columns`` that are missing from the DataFrame. This is idempotent."""
    return df.withColumns(
        {name: value for name, value in columns.items() if name not in df.columns}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_values(
    df: DataFrame, output_col: str, values: Sequence[Column]
) -> DataFrame:
    """Repeat each row once per item in a small fixed list of ``values``, without a join or a shuffle."""
    return df.withColumn(output_col, F.explode(F.array(*values)))


def slice_batch(
    df: DataFrame, column: str, start: date | int | None, end: date | int | None
) -> DataFrame:
    """Filter to the batch from ``start`` (inclusive) to ``end`` (exclusive). None leaves that side unbounded."""

    def to_literal(value: date | int) -> Column:
        return temporal_literal(value) if isinstance(value, date) else F.lit(value)

    if start is not None:
        df = df.filter(F.col(column) >= to_literal(start))
    if end is not None:
        df = df.filter(F.col(column) < to_literal(end))
    return df


def split_into_batches(
    df: DataFrame, column: str, boundaries: Sequence[date | int]
) -> list[DataFrame]:
    """Split into consecutive batches that cover the full range of ``column``, at ascending ``boundaries``."""
    if list(boundaries) != sorted(boundaries):
        raise ValueError("batch cuts must be in ascending order")
    return [
        slice_batch(df, column, start, end)
        for start, end in zip([None, *boundaries], [*boundaries, None])
    ]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by``. Nulls sort first and null keys form a group.

    Uses an aggregation instead of a window, so each task shuffles at most one row per key.
    ``order_by`` must break all ties between non-identical rows with the same key.
    """
    return _select_one_per_key(
        df, keys, F.min_by(_non_key_struct(df, keys), F.struct(*order_by))
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the last row by ``order_by``; see :func:`first_per_key`."""
    return _select_one_per_key(
        df, keys, F.max_by(_non_key_struct(df, keys), F.struct(*order_by))
    )


def first_and_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return each key's ``first`` and ``last`` row as structs, computed in a single pass."""
    row_struct = _non_key_struct(df, keys)
    sort_key = F.struct(*order_by)
    return df.groupBy(*keys).agg(
        F.min_by(row_struct, sort_key).alias("first"),
        F.max_by(row_struct, sort_key).alias("last"),
    )


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*[name for name in df.columns if name not in keys])


def _select_one_per_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    columns = [name if name in keys else f"_row.{name}" for name in df.columns]
    return df.groupBy(*keys).agg(agg_expr.alias("_row")).select(*columns)
