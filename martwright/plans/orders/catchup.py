"""Catch-up loads: find each feed's unfinished days in the run log and load them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.temporal import local_date, temporal_literal
from martwright.operators.joins import enrich
from martwright.operators.rows import fill_defaults, union_all
from martwright.plans.operations.monitoring import read_order_log
from martwright.plans.orders.sales import (
    FIRST_DAY,
    OPEN_DAY,
    gross_sales,
    refresh_sales,
)
from martwright.plans.orders.staging import (
    BUSINESS_TIMEZONE,
    FEED_DAY_KEY,
    get_latest_orders,
    explode_order_entries,
    read_polls,
    stage_orders,
)
from martwright.session import materialize, materialize_as_parquet
from martwright.warehouse import Warehouse


def find_unfinished_days(
    run_log_df: DataFrame, polls_df: DataFrame, first_day: date, open_day: date
) -> DataFrame:
    """Return each feed's open day and incomplete closed days, with the ``reason`` they need loading.

    A day is complete only if a build succeeded after the day closed, since an earlier build may
    have missed its last orders. The run's start time is used if logged, otherwise the build's finish time.
    """
    if first_day > open_day:
        raise ValueError(
            f"the first day {first_day} lies after the open day {open_day}"
        )
    feeds_df = union_all(
        [run_log_df.select("feed_id"), polls_df.select("feed_id")]
    ).distinct()
    days_df = feeds_df.withColumn(
        "logical_date",
        F.explode(F.sequence(temporal_literal(first_day), temporal_literal(open_day))),
    )
    is_successful_build = (F.col("step_name") == "build_analytics") & (
        F.col("status") == "success"
    )
    built_at = F.when(is_successful_build, F.coalesce("run_started_at", "finished_at"))
    runs_df = run_log_df.groupBy(*FEED_DAY_KEY).agg(
        F.count("*").alias("entries"), F.max(built_at).alias("last_built_at")
    )
    reason = (
        F.when(F.col("logical_date") == temporal_literal(open_day), "open_day")
        .when(F.col("entries").isNull(), "never_run")
        .when(F.col("last_built_at").isNull(), "failed")
        .when(
            local_date("last_built_at", BUSINESS_TIMEZONE) <= F.col("logical_date"),
            "loaded_while_open",
        )
    )
    return (
        days_df.join(runs_df, FEED_DAY_KEY, "left")
        .select(*FEED_DAY_KEY, reason.alias("reason"))
        .dropna()
    )


def pending_load_dates(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    open_day: date = OPEN_DAY,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return each feed's queue of days to load, oldest first. The open day is queued once all others are complete.

    Days completed by earlier loads into ``warehouse_dir`` are also excluded.
    """
    run_log_df = read_order_log(Warehouse(spark, warehouse_dir), data_dir)
    unfinished_df = find_unfinished_days(
        run_log_df, read_polls(spark, data_dir), first_day, open_day
    )
    feed_window = Window.partitionBy("feed_id").orderBy("logical_date")
    queue_df = unfinished_df.withColumn(
        "queue_position", F.row_number().over(feed_window)
    )
    return queue_df.filter(
        (F.col("reason") != "open_day") | (F.col("queue_position") == 1)
    )


def orders_scheduled_catchup(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = FIRST_DAY,
    open_day: date = OPEN_DAY,
) -> DataFrame:
    """Load each feed's unfinished days and open day. Return the order count and gross sales per feed and day.

    All days are staged and aggregated into daily sales in one plan. The warehouse log is
    written last, so a restart skips exactly the closed days that were completed.
    Store and product names come from the master tables as of their last refresh.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    polls_df = read_polls(spark, data_dir)
    unfinished_df = find_unfinished_days(
        read_order_log(warehouse, data_dir), polls_df, first_day, open_day
    )
    pending_df = materialize_as_parquet(
        unfinished_df.select(
            *FEED_DAY_KEY, (F.col("reason") == "open_day").alias("is_open")
        )
    )

    order_days_df = pending_df.withColumnRenamed("logical_date", "order_date")
    join_keys = ["feed_id", "order_date"]
    orders_df = materialize(
        enrich(
            get_latest_orders(polls_df),
            order_days_df,
            join_keys,
            "left_semi",
            probe=explode_order_entries(polls_df),
        )
    )
    stage_orders(warehouse, orders_df)
    refresh_sales(warehouse)

    totals_df = orders_df.groupBy(
        "feed_id", F.col("order_date").alias("logical_date")
    ).agg(F.count("*").alias("order_count"), gross_sales())
    loaded_days_df = fill_defaults(
        pending_df.join(totals_df, FEED_DAY_KEY, "left"),
        {"order_count": 0, "gross_sales_eur": 0},
    )
    report_df = warehouse.report("caught_up_days", loaded_days_df)
    closed_days_df = report_df.filter(~F.col("is_open")).withColumnRenamed(
        "order_count", "rows_loaded"
    )
    warehouse.log.add_per_feed("build_analytics", closed_days_df, warehouse.started_at)
    return report_df
