"""Incremental loads that recompute only the affected date partitions or keys."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from martwright.operators.changes import find_new_rows, upsert
from martwright.operators.history import OPEN_END
from martwright.operators.joins import with_match, without_match
from martwright.operators.keys import assign_surrogate_keys
from martwright.operators.rows import union_all
from martwright.session import materialize_as_parquet
from martwright.warehouse.table import Watermarks, Table

LOAD_NO = "load_no"
CLOSING_YEAR = "closing_year"

_SOURCE_VERSION = "source_version"
_HIGHEST_KEY = "highest_key"

# Maximum number of keys to push down to Parquet Bloom filters. Larger batches scan the key column instead.
_MAX_LOOKUP_KEYS = 1000
# Compact a date partition into one folder once appends have spread it over this many folders.
_MAX_FOLDERS_PER_DAY = 16


def with_load_no(df: DataFrame, table: Table) -> DataFrame:
    """Add a ``load_no`` column holding the version of ``table`` that these rows will be written to.

    Unlike event time, it increases monotonically, so late rows cannot fall behind a watermark.
    """
    return df.withColumn(LOAD_NO, F.lit(table.version_count()))


def read_since_watermark(table: Table, watermark: int) -> DataFrame:
    """Return the rows whose ``load_no`` is greater than the table version ``watermark``."""
    return table.read().filter(F.col(LOAD_NO) > watermark)


def count_rows_per_day(df: DataFrame, day_column: str) -> dict[date, int]:
    """Return the row count per date. Only one row per date is collected to the driver."""
    counts_df = (
        df.groupBy(day_column).count().select(F.col(day_column).cast("string"), "count")
    )
    return {date.fromisoformat(day): count for day, count in counts_df.collect()}


def upsert_with_surrogate_key(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    surrogate: str,
    number_by: Sequence[str],
) -> int:
    """Upsert into a table with a ``surrogate`` key and return the table's row count.

    New surrogate keys continue from the highest ever assigned, in ``number_by`` order. The
    ``number_by`` columns keep their initial values. Only existing rows that match the source
    are merged; the rest are copied to the new version without a shuffle.
    """
    immutable_columns = [name for name in number_by if name not in keys]
    upserted_df = upsert(None, source, keys, order_by, immutable_columns)
    unchanged_dfs = []
    max_key = table.mark(_HIGHEST_KEY)
    if not table.is_empty():
        batch_df = materialize_as_parquet(upserted_df)
        existing_df = table.read()
        batch_keys_df = batch_df.select(*keys)
        matched_df = existing_df.join(batch_keys_df, list(keys), "left_semi")
        upserted_df = upsert(
            matched_df, batch_df, keys, order_by, [surrogate, *immutable_columns]
        )
        unchanged_dfs = [existing_df.join(batch_keys_df, list(keys), "left_anti")]
        max_key = (
            existing_df.agg(F.max(surrogate)).first()[0] if max_key is None else max_key
        )
    max_key = max(max_key or 0, 0)
    observation = Observation()
    result_df = union_all(
        [
            assign_surrogate_keys(upserted_df, surrogate, number_by, max_key),
            *unchanged_dfs,
        ]
    )
    new_max_key = F.greatest(F.max(surrogate), F.lit(max_key)).alias(_HIGHEST_KEY)
    return table.replace(
        result_df.observe(observation, new_max_key), "upsert", observed=observation
    )


def upsert_days(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    keep: Sequence[str] = (),
) -> dict[date, int]:
    """Upsert into a date-partitioned table and return the number of source keys per date.

    Unless the partition column is part of the key, a record can move between partitions. Its
    current partition is looked up using only the stored key columns and is rewritten too.
    """
    day_column = table.day_column
    batch_df = upsert(None, source, keys, order_by, keep)
    if table.is_empty():
        table.replace(batch_df)
        return table.last_written_days()

    batch_df = materialize_as_parquet(batch_df)
    counts_by_day = count_rows_per_day(batch_df, day_column)
    if counts_by_day:
        affected_days = set(counts_by_day)
        if day_column not in keys:
            existing_df = table.read()
            if table.lookup_column and sum(counts_by_day.values()) <= _MAX_LOOKUP_KEYS:
                lookup_keys = [
                    key for (key,) in batch_df.select(table.lookup_column).collect()
                ]
                existing_df = existing_df.filter(
                    F.col(table.lookup_column).isin(lookup_keys)
                )
            affected_days |= count_rows_per_day(
                existing_df.join(batch_df, list(keys), "left_semi"), day_column
            ).keys()
        table.replace_days(
            upsert(table.read_days(affected_days), batch_df, keys, order_by, keep),
            affected_days,
        )
    return counts_by_day


def append_new_keys(table: Table, source: DataFrame, keys: Sequence[str]) -> int:
    """Append rows with new keys to a date-partitioned table and return the number appended.

    Rows with the same key must be exact duplicates. They therefore share a partition, so only
    the source's partitions need checking, however long ago a key first arrived. Partitions with
    many folders are compacted to limit fragmentation from streaming appends.
    """
    existing_df = (
        table.read_days(count_rows_per_day(source, table.day_column))
        if table.exists()
        else None
    )
    rows_appended = table.append(find_new_rows(existing_df, source, keys))
    folders_by_day = table.version().folders_by_day()
    if fragmented_days := [
        day
        for day, folders in folders_by_day.items()
        if len(folders) >= _MAX_FOLDERS_PER_DAY
    ]:
        table.replace_days(
            table.read_days(fragmented_days), fragmented_days, table.marks()
        )
    return rows_appended


def update_history(
    table: Table, apply_changes: Callable[[DataFrame | None], DataFrame]
) -> int:
    """Update an SCD Type 2 table without reading or rewriting closed versions. Return the number of rows written.

    The table must be partitioned by ``CLOSING_YEAR``, which puts open versions in their own partition.
    ``apply_changes`` takes the open versions (None on the first load) and returns the rows that replace them.
    """
    open_partition = {date(OPEN_END.year, 1, 1)}
    open_versions_df = (
        table.read_days(open_partition).drop(CLOSING_YEAR) if table.exists() else None
    )
    versions_df = apply_changes(open_versions_df).withColumn(
        CLOSING_YEAR, F.trunc(F.to_date("valid_to"), "year")
    )
    return table.append(versions_df, clear_days=open_partition)


def find_stale_days(target: Table, source: Table) -> set[date]:
    """Return the dates whose source rows changed since the target's last :func:`refresh_stale_days`."""
    watermark = target.mark(_SOURCE_VERSION)
    return (
        source.days() | target.days()
        if watermark is None
        else source.days_changed_since(watermark)
    )


def refresh_stale_days(
    target: Table,
    source: Table,
    transform: Callable[[DataFrame], DataFrame],
    also: Collection[date] = (),
    marks: Watermarks | None = None,
) -> set[date]:
    """Rebuild the target's stale date partitions and return their dates.

    ``transform`` maps source rows to target rows with the same dates, and ``also`` lists extra
    dates to rebuild. The target stores the processed source version as a watermark, so if a run
    fails between writing the source and the target, the next run catches up.
    """
    days = find_stale_days(target, source) | set(also)
    if days or not target.exists():
        marks = {**(marks or {}), _SOURCE_VERSION: source.version().number}
        target.replace_days(transform(source.read_days(days)), days, marks)
    return days


def update_running_totals(
    target: Table,
    source: Table,
    aggregate: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
) -> int:
    """Aggregate the rows appended to ``source`` since the last call and add them to the stored totals.

    Both tables must have the same date partitioning. ``aggregate`` returns ``keys``, including the
    partition column, and additive measures. The totals and the watermark are committed atomically,
    so each row is counted exactly once. Rewritten partitions, such as compacted ones, are recomputed
    in full. Returns the number of rows written.
    """
    watermark = target.mark(_SOURCE_VERSION)
    new_watermarks = {_SOURCE_VERSION: source.version().number}
    if watermark is None:
        return target.replace(aggregate(source.read()), marks=new_watermarks)

    days = source.days_changed_since(watermark)
    existing_df = target.read_days(days - source.days_rewritten_since(watermark))
    increments_df = aggregate(source.read_written_since(watermark))
    sum_exprs = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in increments_df.dtypes
        if name not in keys
    ]
    return target.replace_days(
        existing_df.unionByName(increments_df).groupBy(*keys).agg(*sum_exprs),
        days,
        new_watermarks,
    )


def refresh_changed_keys(
    target: Table,
    sources: Mapping[str, Table],
    keys: Sequence[str],
    transform: Callable[..., DataFrame],
    full_refresh: bool = False,
) -> int | None:
    """Incrementally refresh a per-key summary. Return its row count, or None if nothing changed.

    Each source must have a ``load_no`` column. ``transform`` receives the source DataFrames as
    keyword arguments. Keys with rows past the stored watermarks are recomputed from all their
    rows, so the result always matches a full refresh. If any watermark is missing, the target
    is rebuilt in full.
    """
    new_watermarks = {name: source.version().number for name, source in sources.items()}
    source_dfs = {name: source.read() for name, source in sources.items()}
    if full_refresh or not new_watermarks.keys() <= target.marks().keys():
        return target.replace(transform(**source_dfs), marks=new_watermarks)

    changes_df = union_all(
        read_since_watermark(source, target.mark(name)).select(*keys)
        for name, source in sources.items()
    )
    changed_keys_df = materialize_as_parquet(changes_df.dropna().distinct())
    if changed_keys_df.isEmpty():
        return None
    rebuilt_df = transform(
        **{
            name: with_match(df, changed_keys_df, keys, probe=df)
            for name, df in source_dfs.items()
        }
    )
    return target.replace(
        without_match(target.read(), changed_keys_df, keys).unionByName(rebuilt_df),
        "refresh",
        new_watermarks,
    )
