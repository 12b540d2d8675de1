"""Tests for dimensions, calendars, multi-level aggregation, record linkage and regression."""

from __future__ import annotations

import random
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.operators import calendar, metrics
from martwright.operators.dimensional import (
    Dimension,
    StarSchema,
    add_dimension_keys,
    snowflake_dimension,
)
from martwright.operators.joins import (
    lookup_first,
    lookup_normalized,
    with_match,
    without_match,
)
from martwright.operators.linkage import group_linked_records
from martwright.operators.regression import fit_robust
from martwright.sources.literals import values
from tests.support import collect_sorted_rows

PRODUCT_DIMENSION = Dimension("product_key", ("product",), ("category",))


@pytest.fixture
def lines(spark):
    records = [
        (3, "pen", "office"),
        (1, "pen", None),
        (2, "cup", "kitchen"),
        (4, None, "garden"),
    ]
    return values(spark, records, "line_no int, product string, category string")


def test_dimension_keeps_first_attributes_even_if_null(lines):
    assert collect_sorted_rows(PRODUCT_DIMENSION.build(lines, "line_no")) == [
        (1, "cup", "kitchen"),
        (2, "pen", None),
    ]


def test_add_dimension_keys_applies_unmatched_fact_policy(lines):
    def get_product_keys(policy):
        keyed_df = add_dimension_keys(
            lines.drop("category"),
            {PRODUCT_DIMENSION: PRODUCT_DIMENSION.build(lines, "line_no")},
            policy,
        )
        return [
            key for _, key in collect_sorted_rows(keyed_df, "line_no", "product_key")
        ]

    assert (
        get_product_keys("drop"),
        get_product_keys("unknown"),
        get_product_keys("null"),
    ) == ([2, 1, 2], [2, 1, 2, 0], [2, 1, 2, None])
    with pytest.raises(Exception, match="no member for product_key"):
        get_product_keys("error")


def test_snowflake_dimension_keeps_members_with_null_attribute(lines):
    category_dim = Dimension("category_key", ("category",))
    products_df, subdimensions = snowflake_dimension(
        PRODUCT_DIMENSION.build(lines, "line_no"), [category_dim]
    )
    assert (
        collect_sorted_rows(products_df),
        collect_sorted_rows(subdimensions[category_dim]),
    ) == ([(1, "cup", 1), (2, "pen", None)], [(1, "kitchen")])


def test_star_schema_raises_on_unknown_attribute(lines):
    with pytest.raises(KeyError, match="colour"):
        StarSchema(lines, {}).widen(["colour"])


def test_lookups_do_not_fan_out_on_duplicate_keys(spark):
    users_df = values(spark, [("A",), ("b",), (" ",), (None,)], "email string")
    lookup_df = values(
        spark,
        [(" a", 1), ("A", 2), ("A", 3), ("a ", 4), ("", 5), (None, 6)],
        "email string, seq int",
    )
    latest_df = lookup_normalized(users_df, lookup_df, "email", ["seq"], ["seq"])
    assert collect_sorted_rows(latest_df) == [
        (None, None),
        (" ", None),
        ("A", 4),
        ("b", None),
    ]
    assert collect_sorted_rows(
        lookup_first(users_df, lookup_df, ["email"], ["seq"]).dropna()
    ) == [("A", 2)]
    assert collect_sorted_rows(with_match(users_df, lookup_df, ["email"])) == [("A",)]
    assert collect_sorted_rows(without_match(users_df, lookup_df, ["email"])) == [
        (None,),
        (" ",),
        ("b",),
    ]


def test_date_dimension_fills_gaps_and_computes_iso_weeks(spark):
    dates_df = values(
        spark, [(date(2025, 12, 27),), (date(2025, 12, 29),), (None,)], "day date"
    )
    dim_date_df = calendar.build_date_dimension_from_data(dates_df, "day")
    assert collect_sorted_rows(
        dim_date_df, "date_key", "iso_week", "iso_weekday", "is_weekend", "is_observed"
    ) == [
        (20251227, 52, 6, True, True),
        (20251228, 52, 7, True, False),
        (20251229, 1, 1, False, True),
    ]


def test_calendar_supports_localized_day_and_month_names(spark):
    calendar_df = calendar.add_calendar_attributes(
        values(spark, [(date(2026, 3, 1),)], "full_date date"),
        "LMXJVSD",
        "EFMAMJJASOND",
    )
    assert collect_sorted_rows(calendar_df, "day_name", "month_name") == [("D", "M")]


def test_time_dimension(spark):
    hours = collect_sorted_rows(calendar.build_time_dimension(spark))
    dayparts = (
        ["night"] * 6
        + ["morning"] * 6
        + ["noon"] * 2
        + ["afternoon"] * 4
        + ["evening"] * 5
        + ["night"]
    )
    assert hours == [
        (hour + 1, hour, daypart, 8 <= hour <= 17)
        for hour, daypart in enumerate(dayparts)
    ]


def test_aggregate_by_level_matches_builtin_cube(spark):
    rng = random.Random(4)
    attributes = ["a", "b", "c", "d"]
    records = [
        [
            rng.choice([None, *range(cardinality)])
            for cardinality in (1, 2, 2, 3, 9, 90, 50)
        ]
        for _ in range(400)
    ]
    facts_df = values(
        spark, records, "a int, b int, c int, d int, buyer int, basket int, amount int"
    )
    actual_df = metrics.aggregate_by_level(
        facts_df,
        attributes,
        metrics.cube_levels(attributes),
        {"total": F.col("amount")},
        {"n": "buyer", "m": "basket"},
    )
    expected_df = facts_df.cube(*attributes).agg(
        F.grouping_id().alias("rolled_up"),
        F.sum("amount").alias("total"),
        F.count_distinct("buyer").alias("n"),
        F.count_distinct("basket").alias("m"),
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        expected_df, *actual_df.columns
    )


def test_share_is_null_when_total_is_zero(spark):
    shares_df = metrics.add_share_of_total(
        values(spark, [(5,), (-5,)], "amount int"), "amount", "share"
    )
    assert collect_sorted_rows(shares_df) == [(-5, None), (5, None)]


@settings(max_examples=4)
@given(
    st.lists(st.tuples(*[st.none() | st.integers(0, 25)] * 2), min_size=20, max_size=40)
)
def test_linked_groups_match_brute_force_connected_components(spark, link_keys):
    components = {record_id: {record_id} for record_id in range(len(link_keys))}
    for left_id, left_keys in enumerate(link_keys):
        for right_id, right_keys in enumerate(link_keys):
            if any(
                left is not None and left == right
                for left, right in zip(left_keys, right_keys)
            ):
                merged = components[left_id] | components[right_id]
                components.update(dict.fromkeys(merged, merged))
    records_df = values(
        spark,
        [(record_id, *keys) for record_id, keys in enumerate(link_keys)],
        "id bigint, email int, phone int",
    )
    expected = [
        (record_id, min(component), len(component))
        for record_id, component in components.items()
    ]
    assert (
        collect_sorted_rows(group_linked_records(records_df, "id", ["email", "phone"]))
        == expected
    )


def test_long_chain_of_linked_records_forms_single_group(spark):
    chain_df = spark.range(3000).select(
        "id", F.expr("id div 2").alias("email"), F.expr("(id + 1) div 2").alias("phone")
    )
    assert collect_sorted_rows(
        group_linked_records(chain_df, "id", ["email", "phone"])
    ) == [(record_id, 0, 3000) for record_id in range(3000)]


def test_fit_robust_is_insensitive_to_outliers(spark):
    x = (F.col("id") % 50).cast("double")
    df = spark.range(1000).select(
        x.alias("x"), F.when(F.col("id") % 23 == 0, 500).otherwise(3 + 2 * x).alias("y")
    )
    model = fit_robust(df, ["x"], "y", tolerance=1)
    assert (model.intercept, model.slopes["x"]) == (
        pytest.approx(3, abs=0.2),
        pytest.approx(2, abs=0.02),
    )


def test_fit_robust_handles_single_row_and_empty_input(spark):
    df = values(spark, [(2.0, 9.0)], "x double, y double")
    assert df.select(fit_robust(df, ["x"], "y", tolerance=1).prediction()).first()[
        0
    ] == pytest.approx(9)
    assert fit_robust(df.limit(0), ["x"], "y", tolerance=1) is None
