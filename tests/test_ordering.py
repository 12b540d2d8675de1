"""Tests for row numbering, surrogate keys, sequence codes and top-N ranking."""

from __future__ import annotations

import itertools
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from martwright.operators.keys import (
    assign_surrogate_keys,
    number_rows,
    add_sequence_codes,
)
from martwright.operators.ranking import top_k, top_n_per_group
from martwright.sources.literals import values
from tests.support import collect_sorted_rows, settings

NOON = datetime(2026, 3, 1, 12)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def generate_skewed_key(rng):
    """Return one of three hot keys (null and two that sort adjacently) or one of many low-frequency keys."""
    return rng.choice(
        [None, "hot", "hot!", f"k{rng.randrange(40)}", f"a{rng.randrange(40)}"]
    )


def test_row_numbers_are_consecutive_and_ordered_across_partitions(spark):
    names = [None, "", "B", "a", "Ｚ", "😀", *[f"n{i}" for i in range(500)]]
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = number_rows(
            values(spark, [(name,) for name in names], "name string"),
            ["name"],
            "key",
            start=10,
        )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(numbered_df) == list(
        enumerate([*sorted(names[1:]), None], 10)
    )


def test_new_surrogate_keys_start_after_max_existing_key(spark):
    dimension_df = values(
        spark, [(None, "c"), (5, "z"), (None, "a"), (2, "b")], "key bigint, name string"
    )
    assert collect_sorted_rows(
        assign_surrogate_keys(dimension_df, "key", ["name"])
    ) == [(2, "b"), (5, "z"), (6, "a"), (7, "c")]


def test_sequence_codes_are_not_truncated_to_padding_width(spark):
    codes = dict(
        collect_sorted_rows(
            add_sequence_codes(spark.range(100), ["id"], "code", "P", 2), "id", "code"
        )
    )
    assert (codes[0], codes[99]) == ("P01", "P100")


def test_top_n_per_group_deduplicates_identical_rows(spark):
    records = [("a", 9, 1)] * 20 + [("a", 9, 2), ("a", 3, 3), ("b", 1, 4)]
    df = values(spark, records, "key string, score int, id int").repartition(4)
    top_df = top_n_per_group(df, ["key"], [F.desc("score"), F.asc("id")], 2, "place")
    assert collect_sorted_rows(top_df) == [
        ("a", 9, 1, 1),
        ("a", 9, 2, 2),
        ("b", 1, 4, 1),
    ]


def test_top_k_adds_rank_column(spark):
    top_df = top_k(spark.range(50), [F.desc("id")], 3, "place")
    assert collect_sorted_rows(top_df) == list(zip(itertools.count(1), [49, 48, 47]))
