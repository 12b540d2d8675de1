"""Data quality measurement: row-level validation rules, column profiling and freshness."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.conditions import all_present, any_of, is_true
from martwright.functions.temporal import temporal_literal
from martwright.operators.joins import enrich
from martwright.operators.rows import union_all
from martwright.session import materialize, materialize_as_parquet

Rules = Mapping[str, Column]
"""Rule names mapped to their violation conditions. A row passes if the condition is false or null."""


def required_fields(*columns: str) -> dict[str, Column]:
    """Return a not-null rule named ``missing_<column>`` for each column."""
    return {f"missing_{column}": F.col(column).isNull() for column in columns}


def flag_violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``failed_rules``: the comma-separated names of the violated rules, in declaration order."""
    return df.withColumn(
        "failed_rules",
        F.concat_ws(",", *[F.when(violated, name) for name, violated in rules.items()]),
    )


def quarantine(df: DataFrame, rules: Rules) -> tuple[DataFrame, DataFrame]:
    """Split into valid and invalid rows. Invalid rows keep all their columns and gain ``failed_rules``."""
    is_invalid = any_of(rules.values())
    return df.filter(~is_true(is_invalid)), flag_violations(
        df.filter(is_invalid), rules
    )


def count_violations_per_rule(df: DataFrame, rules: Rules) -> DataFrame:
    """Count the ``violations`` of each ``rule`` in a single pass."""
    counts = [
        F.struct(F.lit(name).alias("rule"), F.count_if(violated).alias("violations"))
        for name, violated in rules.items()
    ]
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def find_duplicate_candidates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return all rows that are duplicated on ``columns``, plus rare false positives from hash collisions.

    Only the hashes are shuffled to find them. An exact comparison must follow, but on a table
    with few duplicates this prefilter saves nearly all of that work.
    """
    hashed_df = df.withColumn("_hash", F.xxhash64(*columns))
    dup_hashes_df = materialize_as_parquet(
        hashed_df.groupBy("_hash").count().filter(F.col("count") > 1).select("_hash")
    )
    return enrich(
        hashed_df, dup_hashes_df, ["_hash"], "left_semi", probe=hashed_df
    ).drop("_hash")


def find_duplicate_rows(df: DataFrame, position_col: str) -> DataFrame:
    """Return the ``position_col`` of every row that duplicates an earlier row in all other columns."""
    value_cols = [name for name in df.columns if name != position_col]
    candidates_df = materialize(find_duplicate_candidates(df, value_cols))
    originals_df = (
        candidates_df.groupBy(*value_cols)
        .agg(F.min(position_col).alias(position_col))
        .select(position_col)
    )
    return candidates_df.select(position_col).join(
        originals_df, position_col, "left_anti"
    )


def find_attribute_conflicts(
    df: DataFrame, key: str, attributes: Sequence[str], order_col: str
) -> DataFrame:
    """Return each ``natural_key`` and ``attribute`` with multiple distinct values, counting null as a value.

    ``kept_value`` comes from the row with the lowest ``order_col``; ``conflicting_lines`` counts
    the rows with any other value.
    """
    variants_df = (
        df.filter(all_present(key))
        .groupBy(key, *attributes)
        .agg(F.count("*").alias("lines"), F.min(order_col).alias("first_seen"))
    )
    value_counts_df = (
        variants_df.unpivot(
            [key, "lines", "first_seen"], list(attributes), "attribute", "value"
        )
        .groupBy(key, "attribute", "value")
        .agg(F.sum("lines").alias("lines"), F.min("first_seen").alias("first_seen"))
    )
    return (
        value_counts_df.groupBy(
            F.col(key).cast("string").alias("natural_key"), "attribute"
        )
        .agg(
            F.count("*").alias("value_count"),
            F.min_by("value", "first_seen").alias("kept_value"),
            (F.sum("lines") - F.min_by("lines", "first_seen")).alias(
                "conflicting_lines"
            ),
        )
        .filter(F.col("value_count") > 1)
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the counts, mean, sample standard deviation, min and max of numeric columns in a single pass."""

    def column_stats(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("value_count"),
            (F.count("*") - F.count(value)).alias("null_count"),
            F.avg(value).alias("mean_value"),
            F.stddev_samp(value).alias("stddev_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    return df.agg(F.array(*map(column_stats, columns)).alias("profiles")).select(
        F.inline("profiles")
    )


def compute_freshness(
    load_times: Mapping[str, DataFrame], as_of: datetime, max_age: timedelta
) -> DataFrame:
    """Compute the age of each source's latest load at ``as_of``, given its load times as a single-column DataFrame.

    Loads after ``as_of`` are ignored. A source with no loads is stale.
    """
    as_of_ts = temporal_literal(as_of)
    latest_df = union_all(
        times_df.toDF("time")
        .filter(F.col("time") <= as_of_ts)
        .agg(F.lit(name).alias("source_name"), F.max("time").alias("newest_load"))
        for name, times_df in load_times.items()
    )
    age = (as_of_ts - F.col("newest_load")).cast("bigint")
    return latest_df.withColumns(
        {"age_seconds": age, "is_stale": age.isNull() | (age > max_age.total_seconds())}
    )
