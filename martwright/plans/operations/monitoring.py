"""Run log and source freshness reports."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.temporal import local_date, temporal_literal
from martwright.operators.quality import compute_freshness
from martwright.operators.rows import union_all
from martwright.plans.orders.staging import BUSINESS_TIMEZONE
from martwright.sources.http import is_ok
from martwright.sources.raw import raw_table_exists, read_raw
from martwright.warehouse import Warehouse

# Ingestion timestamp column for each monitored source.
LOAD_TIME_COLUMNS = {
    "taxi_trips": "loaded_at",
    "post_feed": "loaded_at",
    "user_payloads": "fetched_at",
    "order_polls": "fetched_at",
    "api_responses": "fetched_at",
    "order_uploads": "uploaded_at",
}


def read_order_log(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Read per-feed order load steps from the warehouse log and, if it exists, the raw ``run_log``.

    Warehouse entries use their finish time in epoch microseconds as ``log_id``, so they sort after raw entries.
    """
    log_id = F.timestamp_diff(
        "MICROSECOND", temporal_literal(datetime(1970, 1, 1)), "finished_at"
    )
    log_df = warehouse.log.read_per_feed().withColumns(
        {"log_id": log_id, "rows_loaded": F.col("rows_loaded").cast("int")}
    )
    spark = warehouse.spark
    return (
        union_all([read_raw(spark, data_dir, "run_log"), log_df])
        if raw_table_exists(spark, data_dir, "run_log")
        else log_df
    )


def recent_run_steps(
    spark: SparkSession,
    data_dir: str,
    count: int = 25,
    logical_date: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the latest run log entries, newest first, optionally filtered to one logical date."""
    log_df = read_order_log(Warehouse(spark, warehouse_dir), data_dir).drop(
        "run_started_at"
    )
    if logical_date:
        log_df = log_df.filter(F.col("logical_date") == logical_date)
    return log_df.orderBy(F.desc("log_id")).limit(count)


def run_step_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return attempt, run and error counts and the latest outcome per feed, day and step.

    Also writes the latest log entries to ``reports.recent_run_steps``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.report(
        "recent_run_steps",
        recent_run_steps(spark, data_dir, warehouse_dir=warehouse.root),
    )
    step_keys = ["feed_id", "logical_date", "step_name"]
    outcome_fields = ("run_id", "status", "rows_loaded", "message", "finished_at")
    outcome_cols = [F.col(name).alias(f"last_{name}") for name in outcome_fields]
    return (
        read_order_log(warehouse, data_dir)
        .groupBy(*step_keys)
        .agg(
            F.count("*").alias("attempts"),
            F.count_distinct("run_id").alias("runs"),
            _count_errors(),
            F.max_by(F.struct(*outcome_cols), F.struct("log_id", "attempt_no")).alias(
                "outcome"
            ),
        )
        .select(*step_keys, "attempts", "runs", "errors", "outcome.*")
    )


def run_audit_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize load activity, errors and rows loaded per actor, step and business date."""
    business_date = local_date("started_at", BUSINESS_TIMEZONE).alias("business_date")
    return (
        read_order_log(Warehouse(spark, warehouse_dir), data_dir)
        .groupBy("actor", "step_name", business_date)
        .agg(
            F.count("*").alias("actions"),
            _count_errors(),
            F.count_distinct("feed_id").alias("feeds"),
            F.sum("rows_loaded").alias("rows_loaded"),
            F.min("started_at").alias("first_started_at"),
            F.max("finished_at").alias("last_finished_at"),
        )
    )


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2026, 4, 10),
    max_age_days: int = 30,
) -> DataFrame:
    """Return the age of each source's latest load at ``as_of`` and whether it is stale, ignoring failed requests."""
    load_times = {}
    for source_name, load_time_col in LOAD_TIME_COLUMNS.items():
        df = read_raw(spark, data_dir, source_name)
        load_times[source_name] = (
            df.filter(is_ok()) if "http_status" in df.columns else df
        ).select(load_time_col)
    return compute_freshness(load_times, as_of, timedelta(days=max_age_days))


def _count_errors() -> Column:
    return F.count_if(F.col("status") == "error").alias("errors")
