"""Slowly changing customer dimensions: current state (SCD Type 1) and full history (SCD Type 2)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.conditions import all_present
from martwright.functions.numbers import to_money
from martwright.operators.history import apply_observations, with_inclusive_ends
from martwright.operators.joins import join_as_of
from martwright.operators.keys import assign_surrogate_keys
from martwright.operators.rows import split_into_batches, fill_defaults, latest_per_key
from martwright.plans.retail.model import (
    CUSTOMER,
    FIRST_DAY,
    LINE_ORDER_BY,
    in_calendar,
    is_sale,
    read_export,
)
from martwright.session import materialize
from martwright.warehouse import Warehouse
from martwright.warehouse.incremental import (
    CLOSING_YEAR,
    update_history,
    upsert_with_surrogate_key,
)

CURRENT_TABLE = "marts.customers"
HISTORY_TABLE = "snapshots.customers"

# Order date boundaries between incremental runs, giving one run per year.
RUN_CUTOFFS = (date(2026, 1, 1),)


def upsert_customers(warehouse: Warehouse, lines: DataFrame) -> None:
    """Upsert any number of monthly batches. Existing customers keep their surrogate key; new ones get the next."""
    month = F.trunc("order_date", "month")
    updates = lines.filter(all_present("customer_id", "order_date")).select(
        "customer_id",
        *CUSTOMER.attributes,
        month.alias("first_month"),
        month.alias("last_month"),
        LINE_ORDER_BY,
    )
    table = warehouse.table(CURRENT_TABLE)
    with warehouse.log.step("extend_customers") as step:
        step.rows_loaded = upsert_with_surrogate_key(
            table,
            updates,
            ["customer_id"],
            order_by=["last_month", LINE_ORDER_BY],
            surrogate="customer_key",
            number_by=["first_month", "customer_id"],
        )


def customer_keys_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cuts: Sequence[date] = RUN_CUTOFFS,
) -> DataFrame:
    """Incrementally load the customer dimension in batches split at ``cuts`` and return it."""
    if any(cutoff.day != 1 for cutoff in cuts):
        raise ValueError(
            "a month is one batch, so runs can be divided only at the first of a month"
        )
    warehouse = Warehouse(spark, warehouse_dir)
    for batch in split_into_batches(read_export(spark, data_dir), "order_date", cuts):
        upsert_customers(warehouse, batch)
    return warehouse.read(CURRENT_TABLE).drop(LINE_ORDER_BY)


def build_customer_history(history: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Apply order lines to the SCD Type 2 history of city and segment, using the last line per customer and day."""
    observations = lines.filter(all_present("customer_id") & in_calendar()).select(
        "customer_id",
        "order_date",
        F.col("customer_city").alias("city"),
        F.col("customer_segment").alias("segment"),
        LINE_ORDER_BY,
    )
    daily_states = latest_per_key(
        observations, ["customer_id", "order_date"], [LINE_ORDER_BY]
    ).drop(LINE_ORDER_BY)
    return apply_observations(
        history,
        daily_states,
        ["customer_id"],
        "order_date",
        ["city", "segment"],
        FIRST_DAY,
        lines,
    )


def snapshot_customers(warehouse: Warehouse, lines: DataFrame) -> None:
    """Apply order lines to the history table, assigning the next surrogate key to each new version."""

    def apply_changes(open_versions: DataFrame | None) -> DataFrame:
        # A version is only superseded by one with a higher key, so the open versions always include the maximum key.
        return assign_surrogate_keys(
            build_customer_history(open_versions, lines),
            "customer_key",
            ["customer_id", "valid_from"],
        )

    with warehouse.log.step("snapshot_customers") as step:
        step.rows_loaded = update_history(
            warehouse.table(HISTORY_TABLE, CLOSING_YEAR), apply_changes
        )


def customer_history_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cuts: Sequence[date] = RUN_CUTOFFS,
) -> DataFrame:
    """Load a version with its own surrogate key for each city or segment change, and return all versions."""
    warehouse = Warehouse(spark, warehouse_dir)
    for batch in split_into_batches(read_export(spark, data_dir), "order_date", cuts):
        snapshot_customers(warehouse, batch)
    return with_inclusive_ends(warehouse.read(HISTORY_TABLE)).select(
        "customer_key",
        "customer_id",
        "city",
        "segment",
        "valid_from",
        "valid_to",
        "is_current",
    )


def sales_by_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count and revenue by customer version, using an as-of join on the order date."""
    export = read_export(spark, data_dir)
    versions = materialize(build_customer_history(None, export))
    version_key = ["customer_id", "valid_from"]
    daily_sales = (
        export.filter(is_sale())
        .groupBy("customer_id", "order_date")
        .agg(F.count("*").alias("line_count"), F.sum("total_amount").alias("revenue"))
    )
    totals = (
        join_as_of(
            daily_sales,
            versions.select(*version_key),
            ["customer_id"],
            "order_date",
            "valid_from",
        )
        .groupBy(*version_key)
        .agg(
            F.sum("line_count").alias("line_count"),
            to_money(F.sum("revenue")).alias("revenue"),
        )
    )
    report = with_inclusive_ends(versions).join(totals, version_key, "left")
    return fill_defaults(report, {"line_count": 0, "revenue": 0}).select(
        *version_key,
        "valid_to",
        "city",
        "segment",
        "is_current",
        "line_count",
        "revenue",
    )
