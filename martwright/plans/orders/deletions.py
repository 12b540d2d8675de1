"""Detect and soft-delete orders that the source has removed from a closed day.

The other order loads count every order ever received, so this job maintains separate tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martwright.functions.numbers import to_money
from martwright.operators.joins import enrich
from martwright.operators.rows import split_into_batches
from martwright.plans.orders.sales import aggregate_daily_sales, order_amount
from martwright.plans.orders.staging import (
    ARRIVAL_ORDER_BY,
    get_complete_entries,
    read_polls,
)
from martwright.session import run_concurrently
from martwright.sources.http import is_ok
from martwright.warehouse import Warehouse
from martwright.warehouse.incremental import refresh_stale_days, upsert_days

ORDERS_TABLE = "synced.orders"
LISTS_TABLE = "synced.final_lists"
SALES_TABLE = "synced.daily_product_sales"

_FEED_DAY = ["feed_id", "order_date"]
_LIST_ORDER_BY = ("listed_at", "list_id")


def extract_final_lists(polls_df: DataFrame) -> DataFrame:
    """Return the order IDs of each successful response that is marked final and matches its declared order count."""
    is_complete = (
        is_ok()
        & F.col("is_final")
        & (F.array_size("orders.order_id") == F.col("order_count"))
    )
    final_lists_df = polls_df.filter(is_complete).select(
        "feed_id", "logical_date", "fetched_at", "response_id", "orders.order_id"
    )
    return final_lists_df.toDF(*_FEED_DAY, *_LIST_ORDER_BY, "order_ids")


def with_withdrawn_at(orders_df: DataFrame, final_lists_df: DataFrame) -> DataFrame:
    """Add ``withdrawn_at``: the timestamp of the day's final list if it is newer than the order and omits it."""
    order_id = F.explode(F.array_distinct("order_ids")).alias("order_id")
    listed_ids_df = final_lists_df.select(
        *_FEED_DAY, order_id, F.lit(True).alias("listed")
    )
    joined_df = enrich(
        orders_df, final_lists_df.drop("order_ids"), _FEED_DAY, probe=orders_df
    )
    joined_df = enrich(joined_df, listed_ids_df, [*_FEED_DAY, "order_id"])
    is_list_newer = F.expr(
        "listed_at > loaded_at OR listed_at = loaded_at AND list_id > response_id"
    )
    withdrawn_at = F.when(is_list_newer & F.col("listed").isNull(), F.col("listed_at"))
    return joined_df.select(*orders_df.columns, withdrawn_at.alias("withdrawn_at"))


def sync_orders(warehouse: Warehouse, polls_df: DataFrame) -> None:
    """Upsert orders and final lists, then update soft deletes and rebuild sales for the affected days.

    Responses may be applied in any order.
    """
    orders_table = warehouse.table(ORDERS_TABLE, "order_date", lookup_column="order_id")
    lists_table = warehouse.table(LISTS_TABLE, "order_date")
    entries_df = get_complete_entries(polls_df).withColumn(
        "deleted_at", F.lit(None).cast("timestamp_ntz")
    )
    with warehouse.log.step("sync_orders") as step:
        order_counts_by_day, list_counts_by_day = run_concurrently(
            warehouse.spark,
            partial(
                upsert_days,
                orders_table,
                entries_df,
                ["order_id"],
                ARRIVAL_ORDER_BY,
                keep=["deleted_at"],
            ),
            partial(
                upsert_days,
                lists_table,
                extract_final_lists(polls_df),
                _FEED_DAY,
                _LIST_ORDER_BY,
            ),
        )
        step.rows_loaded, change_counts = sum(order_counts_by_day.values()), {
            "deleted": 0,
            "restored": 0,
        }
        if (
            affected_days := (order_counts_by_day.keys() | list_counts_by_day.keys())
            & orders_table.days()
        ):
            was_deleted = F.col("deleted_at").isNotNull()
            is_deleted = F.col("withdrawn_at").isNotNull()
            flagged_df = with_withdrawn_at(
                orders_table.read_days(affected_days),
                lists_table.read_days(affected_days),
            ).observe(
                observation := Observation(),
                F.count_if(is_deleted & ~was_deleted).alias("deleted"),
                F.count_if(was_deleted & ~is_deleted).alias("restored"),
            )
            orders_table.replace_days(
                flagged_df.withColumn("deleted_at", F.col("withdrawn_at")).drop(
                    "withdrawn_at"
                ),
                affected_days,
            )
            change_counts = observation.get
        step.message = "{deleted} orders deleted, {restored} restored".format(
            **change_counts
        )
        sales_table = warehouse.table(SALES_TABLE, "sales_date")
        refresh_stale_days(
            sales_table,
            orders_table,
            lambda df: aggregate_daily_sales(df.filter(F.col("deleted_at").isNull())),
        )


def orders_deletion_sync(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cuts: Sequence[datetime] = (datetime(2026, 4, 2),),
) -> DataFrame:
    """Soft-delete withdrawn orders and exclude them from sales, in batches split at ``cuts``. Return all orders."""
    warehouse = Warehouse(spark, warehouse_dir)
    for batch_df in split_into_batches(read_polls(spark, data_dir), "fetched_at", cuts):
        sync_orders(warehouse, batch_df)
    return warehouse.read(ORDERS_TABLE).select(
        "order_id",
        *_FEED_DAY,
        to_money(order_amount()).alias("amount_eur"),
        F.col("deleted_at").isNotNull().alias("is_deleted"),
        "deleted_at",
    )
