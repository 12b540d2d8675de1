"""Daily load, backfill and reconciliation of sales per day, store and product."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.numbers import to_money
from martwright.functions.temporal import local_date, is_date_in
from martwright.functions.text import normalize_key
from martwright.operators.joins import enrich
from martwright.operators.rows import fill_defaults, slice_batch
from martwright.plans.orders.masters import MASTER_FILES, refresh_masters
from martwright.plans.orders.staging import (
    BUSINESS_TIMEZONE,
    FEED_DAY_KEY,
    SALE_FIELDS,
    get_complete_entries,
    get_latest_orders,
    get_orders_table,
    read_polls,
    stage_orders,
)
from martwright.session import run_concurrently
from martwright.sources.http import is_ok
from martwright.warehouse import Warehouse
from martwright.warehouse.incremental import refresh_stale_days, find_stale_days

SALES_TABLE = "marts.daily_product_sales"

# Date range available from the feeds. The last day is still open and receiving orders.
FIRST_DAY = date(2026, 3, 20)
OPEN_DAY = date(2026, 4, 9)

SALES_KEY = ("sales_date", "store_id", "product_id")
SALES_MEASURES = ("order_count", "total_quantity", "gross_sales_eur")


def order_amount() -> Column:
    """Compute quantity times unit price, which is negative for returns."""
    return F.col("quantity") * F.col("unit_price_eur")


def gross_sales() -> Column:
    """Build an aggregate expression that sums order amounts, including returns."""
    return to_money(F.sum(order_amount())).alias("gross_sales_eur")


def sales_key_columns() -> list[Column]:
    """Return the sales key columns: the order date and the normalised store and product IDs."""
    id_columns = [
        normalize_key(master.id_column).alias(master.id_column)
        for master in MASTER_FILES
    ]
    return [F.col("order_date").alias("sales_date"), *id_columns]


def aggregate_daily_sales(orders: DataFrame) -> DataFrame:
    """Aggregate order count, quantity and gross sales by day, store and product."""
    return orders.groupBy(*sales_key_columns()).agg(
        F.count("*").alias("order_count"),
        F.sum("quantity").alias("total_quantity"),
        gross_sales(),
    )


def with_labels(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Join store and product labels to rows with the sales key. Unmatched rows are kept with default labels."""
    non_key_columns = [name for name in sales.columns if name not in SALES_KEY]
    for master in MASTER_FILES:
        sales = fill_defaults(
            enrich(sales, master.lookup(warehouse), [master.id_column]), master.labels
        )
    dimension_columns = [
        column
        for master in MASTER_FILES
        for column in (master.id_column, *master.labels)
    ]
    return sales.select("sales_date", *dimension_columns, *non_key_columns)


def refresh_sales(warehouse: Warehouse, also: Collection[date] = ()) -> None:
    """Rebuild and log the daily partitions whose staged orders changed, plus the days in ``also``.

    The sales table records the master table versions used for its store and product labels.
    Loading or reloading a master table triggers a full rebuild, so no partition keeps stale labels.
    """
    sales_table = warehouse.table(SALES_TABLE, "sales_date")
    orders_table = get_orders_table(warehouse)
    master_versions = {
        master.table: warehouse.table(master.table).version_count()
        for master in MASTER_FILES
    }
    stale_label_days = (
        set()
        if master_versions.items() <= sales_table.marks().items()
        else sales_table.days()
    )
    days = find_stale_days(sales_table, orders_table) | stale_label_days | set(also)
    with warehouse.log.step("build_analytics", days) as step:
        if refresh_stale_days(
            sales_table,
            orders_table,
            lambda orders: with_labels(warehouse, aggregate_daily_sales(orders)),
            days,
            master_versions,
        ):
            step.rows_by_day = sales_table.last_written_days()


def load_polls(
    warehouse: Warehouse, polls: DataFrame, also: Collection[date] = ()
) -> None:
    """Stage the orders from polled responses and refresh the daily sales."""
    stage_orders(warehouse, get_complete_entries(polls), also)
    refresh_sales(warehouse, also)


def log_closed_days(warehouse: Warehouse, loaded_polls: DataFrame) -> None:
    """Log a feed's day as built, and so no longer pending, if its order list was fetched after the day closed."""
    is_after_close = local_date("fetched_at", BUSINESS_TIMEZONE) > F.col("logical_date")
    grouped_responses = loaded_polls.filter(is_ok() & is_after_close).groupBy(
        *FEED_DAY_KEY
    )
    feed_day_counts = grouped_responses.agg(
        F.max(F.array_size("orders.quantity")).alias("rows_loaded")
    )
    warehouse.log.add_per_feed(
        "build_analytics", feed_day_counts.dropna(), warehouse.started_at
    )


def daily_orders_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    logical_dates: Sequence[date] = (),
) -> DataFrame:
    """Load the responses for ``logical_dates`` (all dates if empty) and return the full daily sales table."""
    warehouse = Warehouse(spark, warehouse_dir)
    polls = read_polls(spark, data_dir)
    if logical_dates:
        polls = polls.filter(is_date_in("logical_date", logical_dates))
    run_concurrently(
        spark,
        partial(refresh_masters, warehouse, data_dir),
        partial(stage_orders, warehouse, get_complete_entries(polls), logical_dates),
    )
    refresh_sales(warehouse, also=logical_dates)
    log_closed_days(warehouse, polls)
    return warehouse.read(SALES_TABLE)


def orders_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_date: date = date(2026, 3, 31),
    last_date: date = date(2026, 4, 5),
    loaded_until: datetime = datetime(2026, 4, 2),
    first_day: date = FIRST_DAY,
    open_day: date = OPEN_DAY,
) -> DataFrame:
    """Backfill sales from ``first_date`` to ``last_date`` inclusive and return the totals for all days.

    The range must lie within the dates available from the feeds. A day outside the range changes
    only if one of its orders has moved into the range. If the sales table does not exist, it is
    first loaded from the responses fetched before ``loaded_until``. Store and product labels come
    from the master tables as of their last refresh.
    """
    if not first_day <= first_date <= last_date <= open_day:
        raise ValueError(
            f"{first_date} to {last_date} is not a forward range within {first_day} to {open_day}"
        )
    warehouse = Warehouse(spark, warehouse_dir)
    polls = read_polls(spark, data_dir)
    if not warehouse.table(SALES_TABLE).exists():
        load_polls(warehouse, slice_batch(polls, "fetched_at", None, loaded_until))
    days = [
        first_date + timedelta(days=offset)
        for offset in range((last_date - first_date).days + 1)
    ]
    backfill_polls = polls.filter(F.col("logical_date").between(first_date, last_date))
    load_polls(warehouse, backfill_polls, also=days)
    log_closed_days(warehouse, backfill_polls)
    return warehouse.read(SALES_TABLE).select(*SALES_KEY, *SALES_MEASURES)


def order_detail_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the detail behind daily sales: each order's latest record with its store, product and amount."""
    warehouse = Warehouse(spark, warehouse_dir)
    refresh_masters(warehouse, data_dir)
    orders = get_latest_orders(
        read_polls(spark, data_dir), ["order_date", *SALE_FIELDS]
    )
    amount = to_money(order_amount()).alias("total_amount_eur")
    return with_labels(
        warehouse,
        orders.select(
            *sales_key_columns(), "order_id", "quantity", "unit_price_eur", amount
        ),
    )


def order_layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily row counts across the raw, staging and sales layers to show where rows are dropped."""
    polls = read_polls(spark, data_dir)
    responses = polls.select(
        "response_id",
        "logical_date",
        F.when(is_ok(), F.col("order_count")).alias("declared"),
        F.when(is_ok(), F.array_size("orders")).alias("listed"),
    ).distinct()
    raw_counts = responses.groupBy("logical_date").agg(
        F.count("*").alias("responses"),
        F.sum("declared").alias("declared_orders"),
        F.sum("listed").alias("raw_entries"),
    )
    loaded_counts = (
        get_latest_orders(polls, ["order_date", "store_id", "product_id"])
        .groupBy(*sales_key_columns())
        .count()
        .groupBy(F.col("sales_date").alias("logical_date"))
        .agg(F.sum("count").alias("staged_orders"), F.count("*").alias("sales_rows"))
    )
    layer_counts = raw_counts.join(loaded_counts, "logical_date", "left").fillna(0)
    dropped_count = (F.col("raw_entries") - F.col("staged_orders")).alias(
        "dropped_entries"
    )
    return layer_counts.select(
        *raw_counts.columns, "staged_orders", dropped_count, "sales_rows"
    )
