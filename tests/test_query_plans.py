"""Tests for the physical plan properties that scalability depends on."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from martwright.operators.changes import find_new_rows
from martwright.operators.joins import enrich, with_match, without_match
from martwright.operators.rows import latest_per_key, union_all
from martwright.plans.orders.duckdb_sql import ORDERS_DELETION_SYNC
from martwright.plans.retail import kpis, reports
from martwright.plans.retail.duckdb_sql import (
    RETAIL_QUARANTINE,
    SALES_DETAIL_REPORT,
    STAR_FROM_NORMALIZED,
)
from martwright.plans.retail.normalized import star_from_normalized
from martwright.plans.trips import analytics, layouts, medallion
from martwright.plans.trips.model import read_trips
from martwright.plans.users.quality import orphan_posts
from tests.support import (
    assert_matches_sql,
    counted_work,
    get_executed_plan,
    collect_sorted_rows,
    get_sample_data_dir,
    settings,
)

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture(autouse=True)
def full_plan_text(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield


@pytest.mark.parametrize("join", [enrich, with_match, without_match])
def test_aqe_skew_join_applies_even_with_aggregated_lookup(spark, join):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).alias("key")
    facts_df = spark.range(0, 60_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("payload")
    )
    lookup_df = latest_per_key(spark.range(9000).select(key, "id"), ["key"], ["id"])
    with settings(spark, LARGE_DATA_CONF):
        assert "skew=true" in get_executed_plan(join(facts_df, lookup_df, ["key"]))


@pytest.mark.parametrize("hot_key", [7, None])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salting_distributes_identical_rows_without_aqe_and_preserves_results(
    spark, how, hot_key
):
    key = (
        F.when(F.col("id") % 2 == 0, hot_key)
        .otherwise(F.col("id") % 5000)
        .cast("int")
        .alias("key")
    )
    facts_df = spark.range(0, 60_000, numPartitions=16).select(key)
    lookup_df = spark.range(2500).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    with settings(spark, {**LARGE_DATA_CONF, "spark.sql.adaptive.enabled": "false"}):
        joined_df = enrich(facts_df, lookup_df, ["key"], how, probe=facts_df)
        rows_per_partition = [
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert max(rows_per_partition) < sum(rows_per_partition) / 4
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            facts_df.join(lookup_df, "key", how)
        )


def test_salted_joins_preserve_results_predicate_pushdown_and_column_pruning(spark):
    with settings(spark, LARGE_DATA_CONF):
        report_df = reports.sales_detail_report(spark, get_sample_data_dir("sf0.01"))
        plan = get_executed_plan(report_df)
        assert_matches_sql(
            report_df, get_sample_data_dir("sf0.01"), SALES_DETAIL_REPORT
        )
    assert (
        "_salt" in plan
        and "GreaterThanOrEqual(order_date" in plan
        and "campaign_name" not in plan
    )


def test_year_filter_is_pushed_down_to_scan(spark, messy_data):
    plan = get_executed_plan(
        medallion.to_silver(
            medallion.filter_trips_by_year(read_trips(spark, messy_data), 2016)
        )
    )
    assert (
        "GreaterThanOrEqual(pickup_datetime" in plan
        and "GreaterThan(fare_amount" in plan
    )
    assert "Exchange" not in plan


def test_filtered_layout_reads_use_partition_pruning(spark, messy_data):
    plan = get_executed_plan(layouts.trips_partitioned_layout(spark, messy_data))
    partition_filters = re.findall(r"PartitionFilters: \[(.*?)\]", plan)
    assert (
        len(partition_filters) == 3
        and "pickup_month" in partition_filters[1]
        and "code_1" in partition_filters[2]
    )


def test_unused_columns_and_nested_fields_are_pruned(spark, messy_data):
    schemas = " ".join(
        re.findall(
            r"ReadSchema: (\S+)", get_executed_plan(orphan_posts(spark, messy_data))
        )
    )
    assert (
        "login:struct<uuid:string>" in schemas
        and "body" not in schemas
        and "location" not in schemas
    )


def test_report_scans_only_required_dimension(spark, messy_data):
    schemas = re.findall(
        r"ReadSchema: (\S+)",
        get_executed_plan(reports.category_sales(spark, messy_data)),
    )
    assert len(schemas) == 2 and not any(
        "customer_name" in schema or "store_city" in schema for schema in schemas
    )


def test_top_n_limit_is_applied_before_shuffle(spark, messy_data):
    assert "TakeOrderedAndProject(limit=10" in get_executed_plan(
        reports.top_products(spark, messy_data)
    )
    pre_shuffle_plan = get_executed_plan(
        analytics.top_fares_per_day(spark, messy_data)
    ).rpartition("Exchange")[2]
    assert re.search(r"WindowGroupLimit .* 3, Partial", pre_shuffle_plan)


def test_dimensions_are_broadcast_only_below_size_threshold(spark, messy_data):
    assert "SortMergeJoin" not in get_executed_plan(
        reports.sales_detail_report(spark, messy_data)
    )
    with settings(spark, LARGE_DATA_CONF):
        assert "Broadcast" not in get_executed_plan(
            reports.sales_detail_report(spark, messy_data)
        )


def test_cube_levels_share_three_window_operators(spark, messy_data):
    assert (
        get_executed_plan(kpis.sales_kpi_cube(spark, messy_data)).count("Window [") == 3
    )
    assert (
        get_executed_plan(kpis.sales_kpi_drilldown(spark, messy_data)).count("Window [")
        == 1
    )


def test_find_new_rows_does_not_shuffle_existing_keys_for_small_batch(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}), counted_work(
        spark
    ) as metrics:
        assert collect_sorted_rows(
            find_new_rows(spark.range(50_000), spark.range(49_999, 50_001), ["id"])
        ) == [(50_000,)]
    assert metrics["shuffled"] < 10


def test_shuffle_metrics_are_complete_when_skipped_stages_exceed_retention_limit(spark):
    df = union_all(
        spark.range(n, n + 1, numPartitions=1).repartition(2) for n in range(50)
    ).coalesce(1)
    with counted_work(spark) as metrics:
        for _ in range(30):
            assert len(df.collect()) == 50
    assert metrics["shuffled"] == 50
