"""Tests that data quality checks detect injected errors and pass on clean data. All email addresses are fictitious."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from martwright.operators import checks, quality, reconcile
from martwright.operators.checks import DataQualityError
from martwright.sources.literals import values
from tests.support import collect_sorted_rows

CHECKS = [
    checks.not_null("people", "id"),
    checks.unique("people", "id"),
    checks.unique("people", "id", "team"),
    checks.satisfies("people", "id", "positive", lambda value: value > 0),
    checks.accepted_values("people", "team", ["red", "blue"]),
    checks.matches("people", "email", "%@%"),
    checks.foreign_key("people", "team", "teams"),
    checks.no_orphans("people", "team", "teams"),
]


def create_people_and_teams_tables(spark, *extra_people):
    return {
        "people": values(
            spark,
            [(1, "red", "a@x.test"), *extra_people],
            "id int, team string, email string",
        ),
        "teams": values(spark, [("red",), ("red",), (None,)], "team string"),
    }


def test_clean_data_passes(spark, warehouse):
    tables = create_people_and_teams_tables(spark)
    checks.require(CHECKS, tables)
    assert collect_sorted_rows(
        warehouse.run_checks("suite", CHECKS, tables), "failures", "status"
    ) == [(0, "PASS")] * len(CHECKS)


def test_checks_count_and_store_failed_rows(spark, warehouse):
    tables = create_people_and_teams_tables(
        spark,
        (1, "green", "plain"),
        (None, None, None),
        (None, None, None),
        (-1, "red", None),
    )
    assert dict(
        collect_sorted_rows(
            warehouse.run_checks("suite", CHECKS, tables), "test_name", "failures"
        )
    ) == {
        "people_id_not_null": 2,
        "people_id_unique": 1,
        "people_id_team_unique": 0,
        "people_id_positive": 1,
        "people_team_accepted": 1,
        "people_email_format": 1,
        "people_team_foreign_key": 1,
        "people_team_no_orphans": 3,
    }
    assert ("people_id_unique", '{"id":1,"row_count":2}') in collect_sorted_rows(
        warehouse.read("reports.suite_failed_rows")
    )
    with pytest.raises(DataQualityError, match="people_team_no_orphans: 3"):
        checks.require(CHECKS, tables)


def test_quarantine_lists_all_failed_rules_in_order(spark):
    df = values(spark, [(1, 1), (None, -1), (2, None)], "id int, amount int")
    rules = quality.required_fields("id") | {"amount_positive": F.col("amount") <= 0}
    valid_df, rejected_df = quality.quarantine(df, rules)
    assert (collect_sorted_rows(valid_df), collect_sorted_rows(rejected_df)) == (
        [(1, 1), (2, None)],
        [(None, -1, "missing_id,amount_positive")],
    )
    assert collect_sorted_rows(quality.count_violations_per_rule(df, rules)) == [
        ("amount_positive", 1),
        ("missing_id", 1),
    ]


def test_hash_collisions_are_not_reported_as_duplicates(spark):
    # Spark's hash functions skip nulls, so the first two rows collide.
    records = [(1, "a", None), (2, None, "a"), (3, None, "a"), (4, "b", "b")]
    df = values(spark, records, "line int, x string, y string")
    assert (
        collect_sorted_rows(quality.find_duplicate_candidates(df, ["x", "y"]))
        == records[:3]
    )
    assert collect_sorted_rows(quality.find_duplicate_rows(df, "line")) == [(3,)]


def test_source_is_stale_only_when_max_age_is_exceeded_by_a_full_second(spark):
    now = datetime(2026, 4, 10)
    max_age = timedelta(days=30)
    ages = {
        "just_in_time": max_age + timedelta(seconds=0.9),
        "old": max_age + timedelta(seconds=1),
        "future": -max_age,
    }
    sources = {
        name: values(spark, [(now - age,)], "time timestamp_ntz")
        for name, age in ages.items()
    }
    assert collect_sorted_rows(
        quality.compute_freshness(sources, now, max_age),
        "source_name",
        "age_seconds",
        "is_stale",
    ) == [
        ("future", None, True),
        ("just_in_time", 2_592_000, False),
        ("old", 2_592_001, True),
    ]


def test_reconciliation_reports_key_and_row_differences(spark):
    left_df, right_df = (
        values(spark, [(key,) for key in keys], "key int")
        for keys in ([1, 2, 2, None], [2, 3, None])
    )
    match_status_df = reconcile.reconcile_keys(left_df, right_df, ["key"])
    assert collect_sorted_rows(match_status_df) == [
        (1, "left_only"),
        (2, "matched"),
        (3, "right_only"),
    ]
    assert collect_sorted_rows(reconcile.diff_rows(left_df, right_df)) == [
        (1, 1, 0),
        (2, 2, 1),
        (3, 0, 1),
    ]
    assert collect_sorted_rows(reconcile.compute_row_loss(left_df, right_df)) == [
        (4, 3, 1)
    ]
    assert collect_sorted_rows(
        reconcile.count_table_rows({"left": left_df, "none": right_df.limit(0)})
    ) == [("left", 4), ("none", 0)]
    reconcile.require_same_rows(left_df, left_df, "equal tables")
    with pytest.raises(DataQualityError, match="two routes differ"):
        reconcile.require_same_rows(left_df, left_df.distinct(), "two routes")
