"""Data quality gate: publish a day's sales only if all its orders reference known stores and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.temporal import is_date_in
from martwright.operators.joins import enrich
from martwright.operators.rows import alias_columns
from martwright.plans.orders.masters import MASTER_FILES, refresh_masters
from martwright.plans.orders.sales import aggregate_daily_sales, with_labels
from martwright.plans.orders.staging import SALE_FIELDS, get_latest_orders, read_polls
from martwright.session import materialize, run_concurrently
from martwright.warehouse import Warehouse
from martwright.warehouse.incremental import count_rows_per_day

PUBLISHED_TABLE = "published.daily_product_sales"
BLOCKED_TABLE = "operations.blocked_sales_days"


def flag_unknown_ids(warehouse: Warehouse, sales_df: DataFrame) -> DataFrame:
    """Add ``unknown_store`` and ``unknown_product``: the ID if it is missing from the master data, otherwise null."""
    for master in MASTER_FILES:
        known_ids_df = master.lookup(warehouse).select(
            master.id_column, F.lit(True).alias("known")
        )
        unknown_id = F.when(F.col("known").isNull(), F.col(master.id_column))
        flagged_df = enrich(sales_df, known_ids_df, [master.id_column]).withColumn(
            f"unknown_{master.member}", unknown_id
        )
        sales_df = flagged_df.drop("known")
    return sales_df


def evaluate_daily_quality(flagged_df: DataFrame) -> DataFrame:
    """Count failing orders and unknown IDs per day, and flag whether the day can be published."""
    has_unknown_id = (
        F.col("unknown_store").isNotNull() | F.col("unknown_product").isNotNull()
    )
    failing_orders = F.sum(F.when(has_unknown_id, F.col("order_count")).otherwise(0))
    return flagged_df.groupBy("sales_date").agg(
        F.sum("order_count").alias("order_count"),
        failing_orders.alias("failing_orders"),
        F.count_distinct("unknown_product").alias("unknown_products"),
        F.count_distinct("unknown_store").alias("unknown_stores"),
        (failing_orders == 0).alias("published"),
        F.when(failing_orders == 0, F.count("*")).otherwise(0).alias("published_rows"),
    )


def find_blocking_ids(flagged_df: DataFrame) -> DataFrame:
    """Return the distinct ``dimension`` and ``unknown_id`` pairs that block each day from being published."""
    unknown_id_cols = alias_columns(
        {master.member: f"unknown_{master.member}" for master in MASTER_FILES}
    )
    return (
        flagged_df.unpivot("sales_date", unknown_id_cols, "dimension", "unknown_id")
        .dropna()
        .distinct()
    )


def orders_publish_gate(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish sales for days whose orders all have a known store and product. Return the check results per day.

    A blocked day keeps its previously published data. It is logged as an error, and
    its unknown IDs are appended to ``operations.blocked_sales_days`` with the run ID.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    refresh_masters(warehouse, data_dir)
    orders_df = get_latest_orders(
        read_polls(spark, data_dir), ["order_date", *SALE_FIELDS]
    )
    sales_df = materialize(
        flag_unknown_ids(warehouse, aggregate_daily_sales(orders_df))
    )
    blocking_ids_df = find_blocking_ids(sales_df).withColumn(
        "run_id", F.lit(warehouse.log.run_id)
    )
    quality_df, _ = run_concurrently(
        spark,
        lambda: warehouse.report("sales_gate", evaluate_daily_quality(sales_df)),
        lambda: warehouse.table(BLOCKED_TABLE).append(blocking_ids_df),
    )

    blocked_days = set(
        count_rows_per_day(quality_df.filter(~F.col("published")), "sales_date")
    )
    if blocked_days:
        with warehouse.log.step("gate_sales", blocked_days) as step:
            step.status, step.message = (
                "error",
                f"blocked by unknown ids, see this run in {BLOCKED_TABLE}",
            )
    published_table = warehouse.table(PUBLISHED_TABLE, "sales_date")
    with warehouse.log.step("publish_sales") as step:
        days_to_replace = (
            count_rows_per_day(quality_df, "sales_date").keys() | published_table.days()
        ) - blocked_days
        valid_sales_df = with_labels(
            warehouse, sales_df.filter(is_date_in("sales_date", days_to_replace))
        )
        step.rows_loaded = published_table.replace_days(valid_sales_df, days_to_replace)
    return quality_df
