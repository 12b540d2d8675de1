"""Percent-of-total metrics and aggregation across multiple grouping levels."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.conditions import all_of
from martwright.functions.numbers import percent
from martwright.operators.rows import alias_columns
from martwright.session import materialize

Levels = Sequence[Sequence[str]]


def add_share_of_total(df: DataFrame, measure: str, output_col: str) -> DataFrame:
    """Add each row's percentage of the measure's total, or null if the total is 0."""
    df = materialize(df)
    return df.withColumn(output_col, percent(measure, df.agg(F.sum(measure)).scalar()))


def cube_levels(attributes: Sequence[str]) -> Levels:
    """Return the grouping sets of a cube: every subset of the attributes."""
    return [
        subset
        for size in range(len(attributes) + 1)
        for subset in itertools.combinations(attributes, size)
    ]


def rollup_levels(hierarchy: Sequence[str]) -> Levels:
    """Return the grouping sets of a rollup: every prefix of the hierarchy."""
    return [hierarchy[:depth] for depth in range(len(hierarchy) + 1)]


def aggregate_by_level(
    fact_df: DataFrame,
    attributes: Sequence[str],
    levels: Levels,
    sums: Mapping[str, Column],
    distinct_counts: Mapping[str, str],
) -> DataFrame:
    """Compute sums and exact distinct id counts for each level, a grouping set of ``attributes``.

    Attributes outside a level are null, and the ``rolled_up`` bitmask has a bit set for each of
    them, with the first attribute as the most significant bit.

    Distinct counts are not additive, so Spark would normally shuffle a copy of the facts for each
    level and count. Instead, each id's first occurrence in each group of each level is flagged
    in exactly one finest-grain cell. These flags are additive, so only the small finest-grain
    aggregate is rolled up. An id's window partition has at most one row per finest-grain cell.
    All id columns must have the same type.
    """
    id_index = F.col("_counter")
    is_first_id_col = F.col("_counter") == 0
    ids = F.array(*distinct_counts.values())
    per_id_df = (
        fact_df.select(
            *attributes,
            *alias_columns(sums),
            F.posexplode(ids).alias("_counter", "_id"),
        )
        .groupBy(id_index, "_id", *attributes)
        .agg(
            *[F.sum(F.when(is_first_id_col, F.col(name))).alias(name) for name in sums]
        )
    )

    # When sorted by a level's attributes first, a row starts a new group if they differ from the previous row's.
    lag_exprs, flag_counts = {}, {}
    for level in levels:
        order_by = _sort_order(attributes, level)
        lag_col = f"_before_{'_'.join(order_by)}"
        lag_exprs[lag_col] = F.lag(F.struct(*attributes)).over(
            Window.partitionBy(id_index, "_id").orderBy(*order_by)
        )
        is_same_group = F.col(lag_col).isNotNull() & all_of(
            F.col(name).eqNullSafe(F.col(lag_col)[name]) for name in level
        )
        flag_counts[f"_mark_{_grouping_id(attributes, level)}"] = F.count_if(
            F.col("_id").isNotNull() & ~is_same_group
        )
    finest_grain_df = (
        per_id_df.withColumns(lag_exprs)
        .groupBy(id_index, *attributes)
        .agg(*[F.sum(name).alias(name) for name in sums], *alias_columns(flag_counts))
    )

    def distinct_count_expr(index: int) -> Column:
        level_counts = [
            F.when(
                F.grouping_id() == bitmask,
                F.sum(F.when(id_index == index, F.col(f"_mark_{bitmask}"))),
            )
            for bitmask in (_grouping_id(attributes, level) for level in levels)
        ]
        return F.coalesce(*level_counts)

    totals_df = finest_grain_df.groupingSets(
        [list(level) for level in levels], *attributes
    ).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *[F.sum(name).alias(name) for name in sums],
        *[
            distinct_count_expr(index).alias(name)
            for index, name in enumerate(distinct_counts)
        ],
    )
    return totals_df.select("rolled_up", *attributes, *sums, *distinct_counts)


def _grouping_id(attributes: Sequence[str], level: Sequence[str]) -> int:
    return sum(
        1 << bit
        for bit, attribute in enumerate(reversed(attributes))
        if attribute not in level
    )


def _sort_order(attributes: Sequence[str], level: Sequence[str]) -> list[str]:
    """Order the attributes with the level's own first, preferring rotations so that many levels share one sort."""
    for start in range(len(attributes)):
        rotation = [*attributes[start:], *attributes[:start]]
        if set(rotation[: len(level)]) == set(level):
            return rotation
    return [*level, *[attribute for attribute in attributes if attribute not in level]]
