"""Dimensional modeling: dimension tables, fact tables and star schema joins."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.conditions import all_present
from martwright.operators.joins import SharedProbe, enrich
from martwright.operators.keys import number_rows
from martwright.operators.rows import first_per_key, alias_columns
from martwright.session import run_concurrently, materialize_as_parquet

UNKNOWN_MEMBER_KEY = 0


@dataclass(frozen=True)
class Dimension:
    """The definition of a dimension built from a denormalized source.

    Surrogate keys are stored in ``key`` and assigned in ``key_order``, which defaults to the natural key.
    """

    key: str
    natural_key: tuple[str, ...]
    attributes: tuple[str, ...] = ()
    key_order: tuple[str, ...] = ()

    def members(self, source: DataFrame, order_col: str | None = None) -> DataFrame:
        """Return one row per non-null natural key, with attributes from the row with the lowest ``order_col``.

        A hash aggregate first reduces the source to the few distinct variants of each member,
        so only those are sorted for deduplication.
        """
        columns = [*self.natural_key, *self.attributes]
        non_null_df = source.filter(all_present(*self.natural_key))
        if not self.attributes:
            return non_null_df.select(*columns).distinct()
        variants_df = non_null_df.groupBy(*columns).agg(
            F.min(order_col).alias("_first_seen")
        )
        return first_per_key(variants_df, self.natural_key, ["_first_seen"]).select(
            *columns
        )

    def with_keys(self, members_df: DataFrame) -> DataFrame:
        """Assign consecutive surrogate keys to the members, starting at 1."""
        return number_rows(members_df, self.key_order or self.natural_key, self.key)

    def build(self, source: DataFrame, order_col: str | None = None) -> DataFrame:
        """Build the dimension table: deduplicated members with surrogate keys."""
        return self.with_keys(self.members(source, order_col))


def extract_member_variants(
    source: DataFrame,
    dimensions: Collection[Dimension],
    order_col: str,
    min_cols: Sequence[str] = (),
) -> DataFrame:
    """Pre-aggregate the source into a small table from which each of the dimensions can be built.

    This takes a single scan, which helps when every scan must read many columns to filter the
    source. The dimensions must not share any column. ``min_cols`` are aggregated to their minimum.
    """
    grouping_sets = [
        [*dimension.natural_key, *dimension.attributes] for dimension in dimensions
    ]
    columns = [name for grouping_set in grouping_sets for name in grouping_set]
    if len(set(columns)) < len(columns):
        raise ValueError("dimensions that share a column cannot share a scan")
    min_aggs = [F.min(name).alias(name) for name in (order_col, *min_cols)]
    return materialize_as_parquet(
        source.groupingSets(grouping_sets, *columns).agg(*min_aggs)
    )


def build_dimensions(
    source: DataFrame, dimensions: Sequence[Dimension], order_col: str | None = None
) -> dict[Dimension, DataFrame]:
    """Build several dimension tables concurrently from one source."""
    build_fns = [
        partial(dimension.build, source, order_col) for dimension in dimensions
    ]
    return dict(zip(dimensions, run_concurrently(source.sparkSession, *build_fns)))


def add_dimension_keys(
    df: DataFrame,
    dimensions: Mapping[Dimension, DataFrame],
    on_missing: Literal["drop", "error", "unknown", "null"] = "error",
) -> DataFrame:
    """Add each dimension's surrogate key by joining on its natural key.

    Depending on ``on_missing``, an unmatched row is dropped, fails the job, gets ``UNKNOWN_MEMBER_KEY`` or gets null.
    If any dimension is large, the key columns of ``df`` are scanned once more to detect hot keys.
    """
    probe = SharedProbe(
        df.select(
            *dict.fromkeys(name for dim in dimensions for name in dim.natural_key)
        )
    )
    for dimension, dim_df in dimensions.items():
        key_map_df = dim_df.select(dimension.key, *dimension.natural_key)
        df = enrich(
            df,
            key_map_df,
            dimension.natural_key,
            "inner" if on_missing == "drop" else "left",
            probe=probe,
        )
        if on_missing == "error":
            missing_key_error = F.raise_error(
                f"a fact has no member for {dimension.key}"
            )
            df = df.withColumn(
                dimension.key, F.coalesce(dimension.key, missing_key_error)
            )
        elif on_missing == "unknown":
            df = df.fillna({dimension.key: UNKNOWN_MEMBER_KEY})
    return df


def snowflake_dimension(
    dim_df: DataFrame, subdims: Sequence[Dimension]
) -> tuple[DataFrame, dict[Dimension, DataFrame]]:
    """Normalize a dimension by moving attributes into outrigger tables.

    Returns the dimension, with those attributes replaced by foreign keys (null for a null
    attribute), and the outrigger tables.
    """
    outriggers = build_dimensions(dim_df, subdims)
    moved_cols = [name for subdim in subdims for name in subdim.natural_key]
    return (
        add_dimension_keys(dim_df, outriggers, on_missing="null").drop(*moved_cols),
        outriggers,
    )


@dataclass(frozen=True)
class StarSchema:
    """A fact table and its dimension tables, keyed by join column.

    Callers request attributes by name, and only the dimensions that contain them are joined.
    ``derived`` lists the dimensions that are computed from a large source rather than stored.
    """

    fact: DataFrame
    dimensions: Mapping[str, DataFrame]
    derived: Collection[str] = ()

    def widen(self, attributes: Sequence[str]) -> DataFrame:
        """Denormalize the fact table by joining in the given attributes.

        Derived dimensions are materialized first, so Spark knows which are small enough to
        broadcast without first shuffling the fact table.
        """
        attrs_by_key = self._locate(attributes)

        def get_lookup(key: str) -> DataFrame:
            dim_df = self.dimensions[key].select(key, *attrs_by_key[key])
            return materialize_as_parquet(dim_df) if key in self.derived else dim_df

        df = self.fact
        for key, dim_df in zip(
            attrs_by_key,
            run_concurrently(
                df.sparkSession, *[partial(get_lookup, key) for key in attrs_by_key]
            ),
        ):
            df = enrich(df, dim_df, [key], probe=self.fact)
        return df

    def summarize(self, attributes: Sequence[str], **measures: Column) -> DataFrame:
        """Aggregate the fact table's additive measures by the given attributes.

        The fact table is pre-aggregated to one row per combination of keys, so its size and
        skew do not affect the joins.
        """
        attrs_by_key = self._locate(attributes)
        grain = dict.fromkeys(
            [*attrs_by_key, *[name for name in attributes if name in self.fact.columns]]
        )
        agg_df = self.fact.groupBy(*grain).agg(*alias_columns(measures))
        for key, dim_attrs in attrs_by_key.items():
            dim_df = self.dimensions[key].select(key, *dim_attrs)
            # With a single grouping key, the aggregate is already unique and partitioned by the join key.
            agg_df = (
                agg_df.join(dim_df, key, "left")
                if len(grain) == 1
                else enrich(agg_df, dim_df, [key])
            )
        if grain.keys() <= set(attributes):
            return agg_df.select(*attributes, *measures)
        return agg_df.groupBy(*attributes).agg(
            *[F.sum(name).alias(name) for name in measures]
        )

    def _locate(self, attributes: Sequence[str]) -> dict[str, list[str]]:
        attrs_by_key: dict[str, list[str]] = {}
        for attribute in attributes:
            if attribute in self.fact.columns:
                continue
            dim_keys = [
                key
                for key, dim_df in self.dimensions.items()
                if attribute in dim_df.columns
            ]
            if len(dim_keys) != 1:
                raise KeyError(
                    f"{attribute} is in {len(dim_keys)} dimensions of the star, not in exactly one"
                )
            attrs_by_key.setdefault(dim_keys[0], []).append(attribute)
        return attrs_by_key
