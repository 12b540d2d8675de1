"""Tests for retail job behaviour beyond the returned rows: persisted tables, reports and rejected input."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from martwright.operators.checks import DataQualityError
from martwright.plans.retail import (
    channel_stars,
    customers,
    duckdb_sql,
    kpis,
    late_customers,
    normalized,
    products,
    reports,
)
from martwright.plans.retail.model import read_export
from martwright.plans.retail.quality import retail_quarantine
from martwright.plans.retail.star import retail_star_load
from martwright.sources.files import write_files
from martwright.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    run_duckdb_sql,
    get_sample_data_dir,
    write_raw_tables,
)

STAR_SCHEMA_REPORTS = [
    reports.category_sales,
    reports.daily_store_sales,
    reports.top_products,
    reports.payment_share,
    reports.segment_summary,
    reports.region_running_sales,
    reports.product_rank_in_category,
    reports.hourly_sales,
    reports.store_daypart_sales,
    reports.sales_detail_report,
    kpis.sales_kpi_drilldown,
    kpis.sales_kpi_cube,
]


@pytest.fixture(scope="module")
def loaded(spark, messy_data, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("star")))
    retail_star_load(spark, messy_data, warehouse.root)
    return warehouse


@pytest.mark.parametrize("report", STAR_SCHEMA_REPORTS)
def test_reports_run_from_persisted_star_schema_without_raw_tables(
    spark, loaded, messy_data, tmp_path, report
):
    report_df = report(spark, str(tmp_path / "no raw tables"), f"{loaded.root}/retail")
    assert_matches_sql(
        report_df, messy_data, getattr(duckdb_sql, report.__name__.upper())
    )


def test_star_load_reports_and_logs_row_counts(loaded):
    row_counts = dict(collect_sorted_rows(loaded.read("reports.retail_star_rows")))
    assert len(row_counts) == 6 and row_counts["retail.dim_date"] == 730
    assert row_counts == {name: loaded.read(name).count() for name in row_counts}
    log_entries = collect_sorted_rows(
        loaded.log.read(), "step_name", "status", "rows_loaded"
    )
    assert (
        "load_retail_star",
        "success",
        row_counts["retail.fact_sales"],
    ) in log_entries


def test_star_load_from_csv_produces_same_facts(spark, messy_data, tmp_path):
    write_files(read_export(spark, messy_data), str(tmp_path / "csv"), "csv")
    facts_df = retail_star_load(spark, str(tmp_path), csv_path=str(tmp_path / "csv"))
    assert_matches_sql(facts_df, messy_data, duckdb_sql.RETAIL_STAR_LOAD)


def test_missing_export_raises_and_logs_error(spark, warehouse, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        retail_star_load(spark, str(tmp_path), warehouse.root)
    assert collect_sorted_rows(warehouse.log.read(), "step_name", "status") == [
        ("load_retail_star", "error")
    ]


@pytest.mark.parametrize("channel", ["webshop", "campaign"])
def test_every_line_is_loaded_or_reported_as_rejected(
    spark, messy_data, warehouse, channel
):
    facts_df = getattr(channel_stars, f"{channel}_star_load")(
        spark, messy_data, warehouse.root
    )
    rejected_df = warehouse.read(f"reports.{channel}_refused_lines")
    assert (
        facts_df.count() + rejected_df.count() == read_export(spark, messy_data).count()
    )
    assert rejected_df.filter(~F.col("failed_rules").startswith("missing_")).isEmpty()


def test_multiple_payments_and_addresses_do_not_fan_out_facts(
    spark, messy_data, warehouse
):
    tables = normalized.normalize_orders(warehouse, read_export(spark, messy_data))
    payments_df = tables["payments"]
    addresses_df = tables["addresses"]
    instalments_df = payments_df.withColumns(
        {"payment_id": F.col("payment_id") + 10**6, "payment_method_id": F.lit(1)}
    )
    shipping_df = addresses_df.withColumns(
        {"address_type": F.lit("shipping"), "city": F.lit("Depot")}
    )
    tables |= {
        "payments": payments_df.unionByName(instalments_df),
        "addresses": addresses_df.unionByName(shipping_df),
    }
    assert_matches_sql(
        normalized.load_star_from_tables(warehouse, tables),
        messy_data,
        duckdb_sql.STAR_FROM_NORMALIZED,
    )
    assert (
        warehouse.read("retail_from_orders.dim_customer")
        .filter("customer_city = 'Depot'")
        .isEmpty()
    )


def test_report_fails_when_snowflake_and_star_results_differ(
    spark, messy_data, monkeypatch
):
    monkeypatch.setattr(
        products,
        "store_snowflake",
        lambda warehouse, denormalized_df: denormalized_df.filter(
            "category_name IS NULL"
        ),
    )
    with pytest.raises(DataQualityError):
        products.snowflake_category_weekday_sales(spark, messy_data)


def test_customer_keys_are_independent_of_batch_boundaries(spark, messy_data):
    dim_customer_df = customers.customer_keys_incremental(
        spark, messy_data, cuts=[date(2025, 1, 1), date(2025, 4, 1)]
    )
    assert_matches_sql(
        dim_customer_df, messy_data, duckdb_sql.CUSTOMER_KEYS_INCREMENTAL
    )
    with pytest.raises(ValueError):
        customers.customer_keys_incremental(spark, messy_data, cuts=[date(2025, 4, 2)])


def test_scd2_load_preserves_surrogate_keys_and_closed_versions(
    spark, messy_data, warehouse
):
    customers.customer_history_load(
        spark, messy_data, warehouse.root, cuts=[date(2026, 1, 1), date(2026, 3, 8)]
    )
    table = warehouse.table(customers.HISTORY_TABLE)
    assert set(table.version(0).folders_by_day()[date(2025, 1, 1)]) < set(
        table.version().folders
    )
    first_year_df = table.read(0)
    both_years_df = table.read()
    key_columns = ["customer_key", "customer_id", "valid_from"]
    assert set(collect_sorted_rows(first_year_df, *key_columns)) < set(
        collect_sorted_rows(both_years_df, *key_columns)
    )
    assert set(
        collect_sorted_rows(first_year_df.filter("valid_to < '2026-01-01'"))
    ) < set(collect_sorted_rows(both_years_df, *first_year_df.columns))
    assert collect_sorted_rows(both_years_df, "customer_key") == [
        (key + 1,) for key in range(both_years_df.count())
    ]


def test_quarantine_preserves_all_rows_and_columns(spark, messy_data, warehouse):
    validation_results = collect_sorted_rows(
        retail_quarantine(spark, messy_data, warehouse.root), "failed_rules"
    )
    valid_df = warehouse.read("staging.retail_clean")
    rejected_df = warehouse.read("staging.retail_quarantine")
    assert collect_sorted_rows(
        valid_df.unionByName(rejected_df.drop("failed_rules"))
    ) == collect_sorted_rows(read_export(spark, messy_data))
    violation_counts = dict(
        collect_sorted_rows(warehouse.read("reports.retail_violations"))
    )
    assert len(violation_counts) == 8 and all(violation_counts.values())
    assert violation_counts == {
        rule: sum(
            rule in failed_rules.split(",") for (failed_rules,) in validation_results
        )
        for rule in violation_counts
    }


def test_approx_customer_counts_are_within_five_percent(spark, messy_data, tmp_path):
    base_sale = {
        "order_id": 1,
        "product_name": "pen",
        "payment_type": "Cash",
        "quantity": 1,
        "total_amount": 1,
    }
    high_cardinality_sales = [
        dict(
            base_sale,
            line_no=n,
            customer_id=n % 40_009,
            store_name=str(n % 2),
            order_date=date(2025, n % 3 + 1, 9),
        )
        for n in range(60_000)
    ]
    for data_dir in (
        messy_data,
        get_sample_data_dir("sf0.01"),
        write_raw_tables(tmp_path, retail_export=high_cardinality_sales),
    ):
        approx_counts = {
            row[:3]: row[3]
            for row in collect_sorted_rows(
                kpis.approx_active_customers(spark, data_dir)
            )
        }
        exact_rows = [
            tuple(row.values())
            for row in run_duckdb_sql(
                data_dir, duckdb_sql.EXACT_ACTIVE_CUSTOMERS
            ).to_pylist()
        ]
        assert approx_counts.keys() == {row[:3] for row in exact_rows}
        assert all(
            abs(approx_counts[row[:3]] - row[3]) <= max(2, 0.05 * row[3])
            for row in exact_rows
        )


def test_reports_read_requested_export_or_star_schema_regardless_of_last_load(
    spark, loaded, messy_data
):
    normalized.star_from_normalized(spark, messy_data, loaded.root)
    star_report_df = reports.category_sales(
        spark, get_sample_data_dir("sf0.001"), f"{loaded.root}/retail"
    )
    assert_matches_sql(star_report_df, messy_data, duckdb_sql.CATEGORY_SALES)
    export_report_df = reports.hourly_sales(
        spark, get_sample_data_dir("sf0.001"), warehouse_dir=loaded.root
    )
    assert_matches_sql(
        export_report_df, get_sample_data_dir("sf0.001"), duckdb_sql.HOURLY_SALES
    )


def test_late_arriving_customer_uses_unknown_member_and_backfill_rewrites_only_pending_facts(
    spark, warehouse, tmp_path
):
    base_sale = {
        "store_name": "s",
        "product_name": "p",
        "payment_type": "Cash",
        "quantity": 1,
        "total_amount": 1,
    }
    export_rows = [
        dict(
            base_sale,
            line_no=customer_id,
            customer_id=customer_id,
            order_date=date(2025, 3, 1),
        )
        for customer_id in (7, 8, 9)
    ]
    customer_arrivals = [(8, 1, "Early"), (7, 7, "Late"), (8, 8, None)]
    feed_rows = [
        {
            "record_id": month,
            "customer_id": customer_id,
            "received_at": datetime(2025, month, 1),
            "customer_name": name,
        }
        for customer_id, month, name in customer_arrivals
    ]
    data_dir = write_raw_tables(
        tmp_path, retail_export=export_rows, customer_feed=feed_rows
    )
    cutoff = date(2025, 7, 1)
    facts_df = late_customers.late_arriving_dimension_load(
        spark, data_dir, warehouse.root, [cutoff, cutoff]
    )
    assert collect_sorted_rows(
        facts_df,
        "customer_id",
        "customer_key",
        "customer_name",
        "loaded_run",
        "repaired_run",
    ) == [
        (7, 2, "Late", 1, 2),
        (8, 1, None, 1, None),
        (9, -1, "Unknown", 1, None),
    ]
    assert collect_sorted_rows(warehouse.read(late_customers.RUNS_TABLE)) == [
        (1, 3, 0, 2),
        (2, 0, 1, 1),
    ]
    assert warehouse.table(late_customers.FACT_TABLE).days_rewritten_since(0) == {
        date.max
    }
