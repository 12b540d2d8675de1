"""Flatten and deduplicate polled responses into one staging row per order."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.conditions import all_present
from martwright.functions.temporal import parse_instant
from martwright.operators.quality import quarantine, required_fields
from martwright.operators.rows import split_into_batches, latest_per_key
from martwright.sources.http import is_ok
from martwright.sources.raw import read_raw
from martwright.warehouse import Table, Warehouse
from martwright.warehouse.incremental import upsert_days

# Entries are applied in arrival order; the source's update timestamp does not affect precedence.
ARRIVAL_ORDER_BY = ("loaded_at", "response_id", "position")

BUSINESS_TIMEZONE = "Europe/Tallinn"
FEED_DAY_KEY = ["feed_id", "logical_date"]

SALE_FIELDS = ("store_id", "product_id", "quantity", "unit_price_eur")
REQUIRED_FIELDS = ("order_id", *SALE_FIELDS)
ORDER_FIELDS = ("feed_id", "order_date", *SALE_FIELDS, "source_updated_at")


def read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw polls, each an attempt to fetch one day's orders from one feed."""
    return read_raw(spark, data_dir, "order_polls")


def get_orders_table(warehouse: Warehouse) -> Table:
    """Return the orders staging table, partitioned by order date."""
    return warehouse.table("staging.orders", "order_date", lookup_column="order_id")


def explode_order_entries(polls: DataFrame) -> DataFrame:
    """Explode successful responses into one row per entry, using the request's logical date as the order date."""
    entries = polls.filter(is_ok()).select(
        "*", F.posexplode("orders").alias("position", "entry")
    )
    return entries.select(
        "entry.order_id",
        "feed_id",
        F.col("logical_date").alias("order_date"),
        *[f"entry.{field}" for field in SALE_FIELDS],
        parse_instant("entry.source_updated_at").alias("source_updated_at"),
        F.col("fetched_at").alias("loaded_at"),
        "response_id",
        "position",
    )


def get_complete_entries(polls: DataFrame) -> DataFrame:
    """Return the order entries that have all required fields."""
    return explode_order_entries(polls).filter(all_present(*REQUIRED_FIELDS))


def get_latest_orders(
    polls: DataFrame, fields: Sequence[str] = ORDER_FIELDS
) -> DataFrame:
    """Return the latest complete entry per order, as staging would, with its key, ``fields`` and ordering columns."""
    return latest_per_key(
        get_complete_entries(polls).select("order_id", *fields, *ARRIVAL_ORDER_BY),
        ["order_id"],
        ARRIVAL_ORDER_BY,
    )


def stage_orders(
    warehouse: Warehouse, entries: DataFrame, days: Collection[date] = ()
) -> None:
    """Upsert entries by order ID, logging the step for their dates and for ``days``.

    An order whose date changes is removed from its previous partition.
    """
    with warehouse.log.step("load_orders", days) as step:
        step.rows_by_day = upsert_days(
            get_orders_table(warehouse), entries, ["order_id"], ARRIVAL_ORDER_BY
        )


def orders_staging_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cuts: Sequence[datetime] = (datetime(2026, 4, 2),),
) -> DataFrame:
    """Upsert polled orders in batches split at the fetch times in ``cuts`` and return the staged orders.

    Entries missing a required field are reported in ``reports.refused_order_entries``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    polls = read_polls(spark, data_dir)
    _, rejected_df = quarantine(
        explode_order_entries(polls), required_fields(*REQUIRED_FIELDS)
    )
    rejection_report = rejected_df.select(
        "response_id", "position", "order_id", "failed_rules"
    ).distinct()
    warehouse.report("refused_order_entries", rejection_report)
    for batch in split_into_batches(polls, "fetched_at", cuts):
        stage_orders(warehouse, get_complete_entries(batch))
    return (
        get_orders_table(warehouse)
        .read()
        .select("order_id", *ORDER_FIELDS, "loaded_at")
    )
