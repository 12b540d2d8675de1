"""Tests for upserts, merges and history: loads must be idempotent and independent of batch boundaries."""

from __future__ import annotations

import itertools
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.operators import changes
from martwright.operators.rows import (
    add_missing_columns,
    split_into_batches,
    first_per_key,
    latest_per_key,
)
from martwright.session import materialize
from martwright.sources.literals import values
from tests.support import collect_sorted_rows

DELIVERIES_STRATEGY = st.lists(
    st.tuples(st.integers(0, 2), st.sampled_from([None, "a", "b"])),
    min_size=12,
    max_size=40,
)
SPLIT_POINT_STRATEGY = st.integers(0, 20)
END_OF_TIME = datetime(9999, 12, 31)


@given(DELIVERIES_STRATEGY, SPLIT_POINT_STRATEGY)
def test_batched_upsert_with_replay_matches_sequential_updates(
    spark, deliveries, split_point
):
    records = [(key, seq, value, value) for seq, (key, value) in enumerate(deliveries)]
    first_batch_df, second_batch_df = split_into_batches(
        values(spark, records, "key int, seq int, value string, original string"),
        "seq",
        [split_point],
    )
    target_df = None
    for batch_df in (first_batch_df, second_batch_df, first_batch_df):
        target_df = changes.upsert(
            target_df, batch_df, ["key"], ["seq"], keep=["original"]
        )

    expected = {}
    for key, seq, value, original in records:
        expected[key] = (
            key,
            seq,
            value,
            expected[key][3] if key in expected else original,
        )
    assert collect_sorted_rows(target_df) == sorted(expected.values())


def test_find_new_rows_returns_earliest_row_per_new_key(spark):
    target_df = values(spark, [(1, 5, None)], "key int, seq int, text string")
    source_df = values(
        spark,
        [(1, 1, "earlier"), (2, 7, "later"), (2, 6, None), (2, 6, None)],
        target_df.schema,
    )
    assert collect_sorted_rows(
        changes.find_new_rows(target_df, source_df, ["key"], ["seq"])
    ) == [(2, 6, None)]


def test_merge_overwrites_with_null_and_inserts_partial_rows(spark):
    target_df = values(
        spark, [(1, 5.0, "x"), (2, 6.0, "y")], "id int, fare double, zone string"
    )
    source_df = values(spark, [(1, None), (3, 7.0)], "id int, fare double")
    merged_df = changes.merge(target_df, source_df, ["id"])
    assert collect_sorted_rows(merged_df) == [
        (1, None, "x"),
        (2, 6.0, "y"),
        (3, 7.0, None),
    ]
    assert collect_sorted_rows(
        changes.merge(merged_df, source_df, ["id"])
    ) == collect_sorted_rows(merged_df)
    assert collect_sorted_rows(
        changes.summarize_changes(target_df, merged_df.filter("id <> 2"), ["id"])
    ) == [(1, 1, 1, 0)]


def test_merge_rejects_duplicate_source_keys(spark):
    target_df = values(spark, [(1, 5)], "id int, fare int")
    with pytest.raises(Exception, match="several source rows"):
        changes.merge(
            target_df, values(spark, [(1, 6), (1, 7)], target_df.schema), ["id"]
        ).collect()


def test_null_condition_neither_updates_nor_deletes(spark):
    df = values(spark, [(1,), (9,), (None,)], "fare int")
    is_low_fare = F.col("fare") < 3
    assert collect_sorted_rows(
        changes.update_where(df, is_low_fare, {"fare": F.lit(3)})
    ) == [(None,), (3,), (9,)]
    assert collect_sorted_rows(changes.delete_where(df, is_low_fare)) == [(None,), (9,)]


def test_deduplication_keeps_one_intact_row_per_key(spark):
    df = values(
        spark,
        [(None, None, "x"), (None, 1, None), (1, 1, "y")],
        "key int, seq int, text string",
    )
    assert collect_sorted_rows(first_per_key(df, ["key"], ["seq"])) == [
        (None, None, "x"),
        (1, 1, "y"),
    ]
    assert collect_sorted_rows(latest_per_key(df, ["key"], ["seq"])) == [
        (None, 1, None),
        (1, 1, "y"),
    ]


def test_add_missing_columns_preserves_existing_columns(spark):
    flagged_df = add_missing_columns(spark.range(1), {"flag": F.lit("first")})
    assert collect_sorted_rows(
        add_missing_columns(flagged_df, {"flag": F.lit("second")})
    ) == [(0, "first")]


def test_batches_contain_each_row_exactly_once(spark):
    assert [
        batch_df.count()
        for batch_df in split_into_batches(spark.range(10), "id", [3, 3, 9])
    ] == [3, 0, 6, 1]
    with pytest.raises(ValueError):
        split_into_batches(spark.range(10), "id", [9, 3])
