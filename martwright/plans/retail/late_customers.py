"""Late-arriving customer dimension: load sales with a placeholder key and backfill it when the customer arrives."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.conditions import all_present
from martwright.functions.temporal import temporal_literal
from martwright.operators.joins import enrich
from martwright.operators.rows import slice_batch, union_all
from martwright.plans.retail.model import is_sale, read_export
from martwright.sources.literals import values
from martwright.sources.raw import read_raw
from martwright.warehouse import Warehouse
from martwright.warehouse.incremental import upsert_with_surrogate_key

DIMENSION_TABLE = "register.dim_customer"
FACT_TABLE = "register.fact_sales"
RUNS_TABLE = "reports.late_customer_runs"

PLACEHOLDER_KEY = -1
CUTOFFS = (date(2025, 7, 1), date(2026, 1, 1))

_ARRIVAL_ORDER_BY = ("received_at", "record_id")
_FACT_FIELDS = ("line_no", "order_date", "customer_id", "total_amount")
# Facts are partitioned by month. Pending facts have their own partition, so a backfill rewrites only that one.
_PARTITION_COLUMN = "folder_date"
_PENDING_PARTITION_DATE = date.max


def load_customers(warehouse: Warehouse, feed: DataFrame) -> None:
    """Upsert the records received since the last load. New customers get surrogate keys in order of first arrival."""
    table = warehouse.table(DIMENSION_TABLE)
    records = feed.filter(all_present("customer_id")).withColumn(
        "first_receipt", F.struct(*_ARRIVAL_ORDER_BY)
    )
    with warehouse.log.step("load_registered_customers") as step:
        if not table.exists():
            schema = "customer_key bigint, customer_name string, customer_city string, customer_segment string"
            placeholder = values(
                warehouse.spark,
                [(PLACEHOLDER_KEY, "Unknown", "Unknown", "Unknown")],
                schema,
            )
            table.replace(union_all([placeholder, records.limit(0)]))
        watermark = table.read().agg(F.max("received_at")).first()[0]
        batch = slice_batch(records, "received_at", watermark, None)
        step.rows_loaded = upsert_with_surrogate_key(
            table,
            batch,
            ["customer_id"],
            _ARRIVAL_ORDER_BY,
            "customer_key",
            ["first_receipt"],
        )


def load_until(
    warehouse: Warehouse, export: DataFrame, feed: DataFrame, cutoff: date | None
) -> None:
    """Run one incremental load of data before ``cutoff``: upsert customers, append new facts and backfill pending ones.

    Reusing an earlier cutoff counts as a rerun and does not increment the run number.
    """
    load_customers(warehouse, slice_batch(feed, "received_at", None, cutoff))

    fact_table = warehouse.table(FACT_TABLE, _PARTITION_COLUMN)
    cutoff_ordinal = (cutoff or date.max).toordinal()
    prev_state = {"run_no": 0, "reach": 0, **fact_table.marks()}
    run_no = prev_state["run_no"] + (
        cutoff is None or cutoff_ordinal > prev_state["reach"]
    )
    sales = slice_batch(export.filter(is_sale()), "order_date", None, cutoff)
    batch = sales.select(
        *_FACT_FIELDS,
        F.lit(run_no).alias("loaded_run"),
        F.lit(False).alias("has_waited"),
    )
    if fact_table.exists():
        pending = (
            fact_table.read_days([_PENDING_PARTITION_DATE])
            .withColumn("has_waited", F.lit(True))
            .select(*batch.columns)
        )
        batch = batch.join(
            fact_table.read().select("line_no"), "line_no", "left_anti"
        ).unionByName(pending)

    customer_keys = warehouse.read(DIMENSION_TABLE).select(
        "customer_id", "customer_key"
    )
    is_matched = F.col("customer_key").isNotNull()
    keyed_facts = enrich(batch, customer_keys, ["customer_id"], probe=sales).select(
        *_FACT_FIELDS,
        F.coalesce("customer_key", F.lit(PLACEHOLDER_KEY)).alias("customer_key"),
        "loaded_run",
        F.when(is_matched & F.col("has_waited"), run_no).alias("repaired_run"),
        F.when(is_matched, F.trunc("order_date", "month"))
        .otherwise(temporal_literal(_PENDING_PARTITION_DATE))
        .alias(_PARTITION_COLUMN),
    )
    with warehouse.log.step("load_and_repair_sales") as step:
        step.rows_loaded = fact_table.append(
            keyed_facts,
            [_PENDING_PARTITION_DATE],
            {"run_no": run_no, "reach": max(cutoff_ordinal, prev_state["reach"])},
        )

    run_metrics = fact_table.read_written_since(fact_table.version().number - 1).agg(
        F.count_if(F.col("loaded_run") == run_no).alias("facts_loaded"),
        F.count("repaired_run").alias("facts_repaired"),
        F.count_if(F.col("customer_key") == PLACEHOLDER_KEY).alias("facts_waiting"),
    )
    if run_no > prev_state["run_no"]:
        warehouse.table(RUNS_TABLE).append(
            run_metrics.select(F.lit(run_no).alias("run_no"), "*")
        )


def late_arriving_dimension_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[date] = CUTOFFS,
) -> DataFrame:
    """Load sales and customers up to each of ``cutoffs``, then load the remaining data and return the facts.

    Sales with an unknown customer reference a placeholder member until a later run loads that customer.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    for cutoff in [*cutoffs, None]:
        load_until(
            warehouse,
            read_export(spark, data_dir),
            read_raw(spark, data_dir, "customer_feed"),
            cutoff,
        )
    facts = warehouse.read(FACT_TABLE)
    customers = warehouse.read(DIMENSION_TABLE).select(
        "customer_key", "customer_name", "customer_segment"
    )
    return enrich(facts, customers, ["customer_key"], probe=facts).select(
        "line_no",
        "order_date",
        "customer_id",
        *customers.columns,
        "total_amount",
        "loaded_run",
        "repaired_run",
    )
