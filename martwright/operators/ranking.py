"""Top-N and ranking operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.joins import enrich
from martwright.operators.ordered import OrderedGroups, running_count, running_sum
from martwright.session import materialize


def top_k(
    df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows, ranked 1 to k. Each task emits at most ``k`` rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias(rank_col), "*")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` distinct rows of each group with their ranks; duplicate rows count once.

    ``order_by`` must break all ties between non-identical rows. Each task first selects its
    local top rows per group, which Spark does before the shuffle, so only that small set of
    candidates is deduplicated and ranked.
    """
    local_rank = F.dense_rank().over(
        Window.partitionBy(*keys, "_task").orderBy(*order_by)
    )
    locally_ranked_df = df.withColumn("_task", F.spark_partition_id()).withColumn(
        rank_col, local_rank
    )
    candidates_df = (
        locally_ranked_df.filter(F.col(rank_col) <= n).select(*df.columns).distinct()
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return candidates_df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def rank_within_group(
    df: DataFrame,
    keys: Sequence[str],
    measure_col: str,
    rank_col: str,
    dense_rank_col: str,
) -> DataFrame:
    """Rank rows within each group by descending ``measure_col``. Ties share a rank; only ``rank_col`` has gaps.

    Each distinct value is ranked once and joined back, which avoids skew from large groups
    or from many tied rows.
    """
    scored_df = materialize(df).withColumn("_falling", -F.col(measure_col))
    value_counts_df = scored_df.groupBy(*keys, "_falling").agg(
        F.count("*").alias("_tied")
    )
    running_totals = OrderedGroups.of_any_size(
        value_counts_df, keys, ["_falling"]
    ).scan(_rows=running_sum("_tied"), _values=running_count("_tied"))
    join_key = F.struct(*keys, "_falling").alias("_tie")
    ranks_df = running_totals.rows.select(
        join_key,
        (F.col("_rows") - F.col("_tied") + 1).cast("int").alias(rank_col),
        F.col("_values").cast("int").alias(dense_rank_col),
    )
    keyed_df = scored_df.select(*df.columns, join_key)
    return enrich(keyed_df, ranks_df, ["_tie"], probe=keyed_df).drop("_tie")
