"""Compute the new state of a table after an upsert, insert, merge, update or delete.

A ``target`` of None means the table does not exist yet.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.conditions import is_true
from martwright.operators.joins import enrich
from martwright.operators.rows import first_per_key, alias_columns, union_all
from martwright.session import fits_broadcast


def upsert(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Upsert the source into the target, keeping the latest row per key by ``order_by``.

    The latest row overwrites every value, even with nulls. Columns in ``keep`` retain their
    first written value and may be missing from the source. The target also stores the
    ``order_by`` columns, so a replayed or late-arriving batch cannot overwrite a newer row.
    """
    df = source.withColumn("_stored", F.lit(False))
    if target is not None:
        df = union_all([target.withColumn("_stored", F.lit(True)), df])
    columns = [name for name in df.columns if name != "_stored"]
    keep_cols = [name for name in columns if name in keep]
    update_cols = [
        name for name in columns if name not in keys and name not in keep_cols
    ]

    aggs = [
        F.max_by(F.struct(*update_cols), F.struct(*order_by, "_stored")).alias(
            "_newest"
        )
    ]
    if keep_cols:
        aggs.append(
            F.min_by(
                F.struct(*keep_cols), F.struct(~F.col("_stored"), *order_by)
            ).alias("_first")
        )
    fields = [
        (
            name
            if name in keys
            else f"_first.{name}" if name in keep_cols else f"_newest.{name}"
        )
        for name in columns
    ]
    return df.groupBy(*keys).agg(*aggs).select(*fields)


def find_new_rows(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return the earliest source row for each key missing from the target, for a first-write-wins append.

    Omit ``order_by`` if rows that share a key are always exact duplicates. For a small source,
    the target's keys are first filtered with a semi join to avoid shuffling them all.
    """
    deduped_df = (
        first_per_key(source, keys, order_by)
        if order_by
        else source.dropDuplicates(list(keys))
    )
    if target is None:
        return deduped_df
    target_keys = target.select(*keys)
    source_keys = source.select(*keys)
    if fits_broadcast(source_keys) and not fits_broadcast(target_keys):
        target_keys = target_keys.join(source_keys, list(keys), "left_semi")
    return deduped_df.join(target_keys, list(keys), "left_anti").select(*source.columns)


def merge(
    target: DataFrame | None, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update matched rows with the source's values, including nulls, and insert unmatched source rows.

    The target must have one row per key. Columns missing from the source are unchanged in
    updated rows and null in inserted rows. Duplicate source keys fail the job. A small source
    is broadcast, so the target's full rows are not shuffled.
    """
    value_cols = [name for name in source.columns if name not in keys]
    counts_df = source.groupBy(*keys).agg(
        F.count("*").alias("_rows"), *[F.first(name).alias(name) for name in value_cols]
    )
    is_unique = F.assert_true(
        F.col("_rows") == 1, "merge found several source rows for one key"
    ).isNull()
    source = counts_df.filter(is_unique).select(*source.columns)
    if target is None:
        return source

    change = F.col("_change")
    updated_df = enrich(
        target, source.select(*keys, F.struct(*value_cols).alias("_change")), keys
    ).withColumns(
        {
            name: F.when(change.isNotNull(), change[name]).otherwise(F.col(name))
            for name in value_cols
        }
    )
    inserted_df = source.join(target.select(*keys), list(keys), "left_anti")
    return union_all([updated_df.drop("_change"), inserted_df])


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply the column assignments to rows where the condition is true."""
    return df.withColumns(
        {
            name: F.when(condition, expr).otherwise(F.col(name))
            for name, expr in assignments.items()
        }
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where the condition is true. Rows where it is null are kept."""
    return df.filter(~is_true(condition))


def summarize_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return one row counting the keys ``inserted``, ``updated``, ``deleted`` and ``unchanged`` between two snapshots.

    ``extra_aggs`` are additional aggregates over each key's ``old`` and ``new`` structs, computed in the same pass.
    """
    payload = F.struct(*[name for name in after.columns if name not in keys])
    old_df = before.select(*keys, payload.alias("old"))
    new_df = after.select(*keys, payload.alias("new"))
    return old_df.join(new_df, list(keys), "full").agg(
        *alias_columns(extra_aggs), *change_counts(F.col("old"), F.col("new"))
    )


def change_counts(old: Column, new: Column) -> list[Column]:
    """Return aggregates that count each change type between two structs, where null means the row is absent."""
    return [
        F.count_if(old.isNull()).alias("inserted"),
        F.count_if(old != new).alias("updated"),
        F.count_if(new.isNull()).alias("deleted"),
        F.count_if(old == new).alias("unchanged"),
    ]
