"""Tests for versioned tables, the run log and incremental refreshes."""

from __future__ import annotations

from datetime import date
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martwright.sources.literals import values
from martwright.warehouse import incremental
from martwright.warehouse.compaction import compact
from tests.support import counted_work, collect_sorted_rows

MON, TUE, WED = (date(2026, 3, day) for day in (2, 3, 4))


@pytest.fixture
def dated(spark):
    return lambda *rows: values(spark, rows, "id int, day date, seq int")


def test_every_version_stays_readable_with_its_own_schema(spark, warehouse):
    table = warehouse.table("silver.numbers")
    assert not table.exists() and table.is_empty() and table.version_count() == 0
    table.replace(spark.range(1))
    for version in range(1, 6):
        table.replace(
            table.read().select(
                (F.col("id") + 1).alias("id"), F.lit("new").alias("note")
            )
        )
        assert table.version_count() == version + 1
    assert (collect_sorted_rows(table.read(0)), collect_sorted_rows(table.read())) == (
        [(0,)],
        [(5, "new")],
    )
    assert len(table.unused_folders(versions_to_keep=2)) == 4
    with pytest.raises(LookupError):
        table.read(6)


def test_failed_load_is_logged_and_leaves_table_unchanged(spark, warehouse):
    warehouse.store("marts.numbers", spark.range(2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.store(
            "marts.numbers", spark.range(9).select((1 / (F.col("id") - 8)).alias("id"))
        )
    assert collect_sorted_rows(warehouse.read("marts.numbers")) == [(0,), (1,)]
    success, failure = warehouse.log.read().orderBy("started_at").collect()
    assert (success.status, success.rows_loaded, failure.status) == (
        "success",
        2,
        "error",
    )
    assert (
        "DIVIDE_BY_ZERO" in failure.message and failure.started_at < failure.finished_at
    )


def test_partition_overwrite_clears_targets_without_new_rows_and_keeps_other_partitions(
    warehouse, dated
):
    table = warehouse.table("marts.daily", "day")
    table.replace(dated((1, MON, 0), (2, TUE, 0), (3, WED, 0)))
    table.replace_days(dated((4, TUE, 1)), {TUE, WED})
    assert collect_sorted_rows(table.read()) == [(1, MON, 0), (4, TUE, 1)]
    assert table.days_changed_since(0) == {TUE, WED}


@pytest.mark.parametrize("day", [TUE, None])
def test_partition_overwrite_rejects_rows_outside_target_partitions(
    warehouse, dated, day
):
    table = warehouse.table("marts.daily", "day")
    with pytest.raises(ValueError):
        table.replace_days(dated((1, day, 0)), {MON})
    assert not table.exists()


def test_append_handles_extreme_partition_dates(warehouse, dated):
    table = warehouse.table("staging.things", "day")
    df = dated((1, date.min, 0), (2, date(1582, 10, 7), 0), (3, date.max, 0))
    assert [incremental.append_new_keys(table, df, ["id"]) for _ in range(2)] == [3, 0]
    assert table.read().count() == 3


def test_upsert_removes_moved_key_from_old_partition(warehouse, dated):
    table = warehouse.table("staging.things", "day")
    first_batch_df = dated((1, MON, 1), (2, WED, 1))
    incremental.upsert_days(table, first_batch_df, ["id"], ["seq"])
    assert incremental.upsert_days(table, dated((1, TUE, 2)), ["id"], ["seq"]) == {
        TUE: 1
    }
    assert table.days_changed_since(0) == {MON, TUE}
    incremental.upsert_days(table, first_batch_df, ["id"], ["seq"])
    assert collect_sorted_rows(table.read()) == [(1, TUE, 2), (2, WED, 1)]


def test_refresh_recomputes_all_partitions_changed_since_last_run(warehouse, dated):
    source = warehouse.table("staging.things", "day")
    target = warehouse.table("marts.counts", "day")

    def refresh():
        return incremental.refresh_stale_days(
            target, source, lambda df: df.groupBy("day").count()
        )

    source.replace(dated((1, MON, 0), (2, TUE, 0)))
    assert refresh() == {MON, TUE}
    source.replace_days(dated(), {TUE})
    source.append(dated((3, WED, 0)))
    assert refresh() == {TUE, WED}
    assert refresh() == set()
    assert collect_sorted_rows(target.read()) == [(MON, 1), (WED, 1)]


def test_running_totals_count_each_appended_row_exactly_once(warehouse, dated):
    source = warehouse.table("silver.things", "day")
    totals = warehouse.table("gold.counts", "day")

    def update_totals():
        incremental.update_running_totals(
            totals, source, lambda df: df.groupBy("day").count(), ["day"]
        )

    assert (
        incremental.append_new_keys(source, dated((1, MON, 0), (1, MON, 0)), ["id"])
        == 1
    )
    update_totals()
    assert (
        incremental.append_new_keys(source, dated((1, MON, 0), (2, MON, 0)), ["id"])
        == 1
    )
    assert incremental.append_new_keys(source, dated((3, TUE, 0)), ["id"]) == 1
    update_totals()
    update_totals()
    assert collect_sorted_rows(totals.read()) == [(MON, 2), (TUE, 1)]
    compact(source, source, [F.asc("id")], rows_per_file=10)
    update_totals()
    assert collect_sorted_rows(totals.read()) == [(MON, 2), (TUE, 1)]


def test_compaction_writes_sorted_files_within_row_limit_despite_skew(spark, warehouse):
    skewed_value = F.when(F.col("id") % 2 == 0, 7).when(
        F.col("id") % 5 > 0, F.col("id")
    )
    source = warehouse.table("landing.small")
    target = warehouse.table("bronze.large")
    source.replace(
        spark.range(0, 1000, numPartitions=25).select(skewed_value.alias("value"))
    )
    summary_df = compact(source, target, [F.asc_nulls_last("value")], rows_per_file=300)

    values_per_file = [
        pq.ParquetFile(urlparse(path).path).read()["value"].to_pylist()
        for path in target.read().inputFiles()
    ]
    assert 4 <= len(values_per_file) <= 8 and max(map(len, values_per_file)) <= 300
    assert all(
        file_values == sorted(file_values, key=lambda value: (value is None, value))
        for file_values in values_per_file
    )
    assert collect_sorted_rows(target.read()) == collect_sorted_rows(source.read())
    assert collect_sorted_rows(summary_df) == [
        ("after", len(values_per_file), 1000),
        ("before", 25, 1000),
    ]


def test_single_row_upsert_does_not_shuffle_or_checkpoint_target_table(
    spark, warehouse, monkeypatch
):
    def upsert(ids_df, seq):
        incremental.upsert_with_surrogate_key(
            table, ids_df.withColumn("seq", F.lit(seq)), ["id"], ["seq"], "key", ["id"]
        )

    def checkpoint_spy(df):
        checkpoint_row_counts.append(
            (checkpointed_df := original_checkpoint(df)).count()
        )
        return checkpointed_df

    table = warehouse.table("staging.members")
    checkpoint_row_counts = []
    original_checkpoint = type(spark.range(0)).checkpoint
    upsert(spark.range(5000), 1)
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", checkpoint_spy)
    with counted_work(spark) as metrics:
        upsert(spark.range(7, 8), 2)
        upsert(spark.range(-1, 0), 2)
    assert metrics["shuffled"] < 50 and max(checkpoint_row_counts) == 1
    assert collect_sorted_rows(table.read().filter("seq = 2"), "id", "key") == [
        (-1, 5001),
        (7, 8),
    ]


def test_small_upsert_does_not_scan_unaffected_partitions(spark, warehouse, dated):
    table = warehouse.table("staging.things", "day", lookup_column="id")
    day_col = F.date_add(F.lit(MON), (F.col("id") % 30).cast("int")).alias("day")
    table.replace(
        spark.range(30_000).select(
            F.col("id").cast("int"), day_col, F.lit(0).alias("seq")
        )
    )
    with counted_work(spark) as metrics:
        incremental.upsert_days(table, dated((15_000, TUE, 1)), ["id"], ["seq"])
    assert table.last_written_days() == {MON: 999, TUE: 1001}
    assert metrics["read"] < 6000


def test_repeated_appends_do_not_fragment_partition_and_totals_stay_correct(
    warehouse, dated, monkeypatch
):
    monkeypatch.setattr(incremental, "_MAX_FOLDERS_PER_DAY", 3)
    source = warehouse.table("silver.things", "day")
    totals = warehouse.table("gold.counts", "day")
    for row_id in range(5):
        incremental.append_new_keys(
            source, dated((row_id, TUE if row_id else MON, 0)), ["id"]
        )
        incremental.update_running_totals(
            totals, source, lambda df: df.groupBy("day").count(), ["day"]
        )
    assert len(source.version().folders) == 3
    assert collect_sorted_rows(totals.read()) == [(MON, 1), (TUE, 4)]


def test_registered_view_exposes_single_table_version(spark, warehouse, dated):
    table = warehouse.table("marts.daily", "day")
    table.replace(dated())
    assert warehouse.register("marts.daily").isEmpty()
    table.replace(dated((1, MON, 0), (2, TUE, 0), (3, WED, 0)))
    table.replace_days(dated((4, TUE, 1)), {TUE, WED})
    warehouse.register("marts.daily")
    assert collect_sorted_rows(spark.newSession().table("marts.daily")) == [
        (1, MON, 0),
        (4, TUE, 1),
    ]
