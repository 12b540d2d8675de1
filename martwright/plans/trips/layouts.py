"""File format conversion, partitioning and compaction of the trip data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.numbers import exact_sum
from martwright.functions.text import safe_name
from martwright.operators.rows import union_all
from martwright.plans.trips.model import read_trips
from martwright.session import run_concurrently
from martwright.warehouse import Warehouse
from martwright.warehouse.compaction import compact

MONTH_PARTITION_COLUMNS = ("pickup_year", "pickup_month")


def with_pickup_month(trips_df: DataFrame) -> DataFrame:
    """Add ``pickup_year`` and ``pickup_month``."""
    return trips_df.withColumns(
        {
            "pickup_year": F.year("pickup_datetime"),
            "pickup_month": F.month("pickup_datetime"),
        }
    )


def payment_partition_value(payment_code: Column) -> Column:
    """Return the partition value for a payment code.

    The original code stays in the data files, because partition paths cannot distinguish an empty string from null.
    """
    return safe_name(F.concat(F.lit("code_"), payment_code))


def has_payment_type(payment_code: str) -> Column:
    """Return a filter for a payment code that enables partition pruning on the payment-partitioned table."""
    return (F.col("payment_folder") == payment_partition_value(F.lit(payment_code))) & (
        F.col("payment_type") == payment_code
    )


def trips_format_conversion(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the trips as CSV, losslessly convert that export to Parquet, and return the Parquet rows.

    The CSV files have headers and are read back with their schema enforced, so a malformed value
    fails the job. A rerun overwrites both exports.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    csv_table = warehouse.table("exports.trips_csv", file_format="csv")
    csv_table.replace(
        with_pickup_month(read_trips(spark, data_dir).drop("pickup_zip", "loaded_at"))
    )
    return warehouse.store("exports.trips_parquet", csv_table.read())


def trips_partitioned_layout(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the trips partitioned by month and by payment type, and return monthly totals for three queries.

    The queries read all trips, January trips and trips with payment type 1. The last two use
    partition pruning. A rerun overwrites both tables.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    month_table = warehouse.table(
        "exports.trips_by_month", partition_by=MONTH_PARTITION_COLUMNS
    )
    payment_table = warehouse.table(
        "exports.trips_by_payment", partition_by=["payment_folder"]
    )
    trips_df = with_pickup_month(read_trips(spark, data_dir))
    payment_trips_df = trips_df.withColumn(
        "payment_folder", payment_partition_value(F.col("payment_type"))
    )
    run_concurrently(
        spark,
        partial(month_table.replace, trips_df),
        partial(payment_table.replace, payment_trips_df),
    )
    queries = {
        "all": month_table.read(),
        "january": month_table.read().filter(F.col("pickup_month") == 1),
        "payment_1": payment_table.read().filter(has_payment_type("1")),
    }
    return (
        union_all(
            df.withColumn("read_name", F.lit(name)) for name, df in queries.items()
        )
        .groupBy("read_name", *MONTH_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("trip_count"),
            exact_sum("fare_amount").alias("fare_total"),
        )
    )


def trips_compaction(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rows_per_file: int = 1_000_000,
) -> DataFrame:
    """Land the trips partitioned by load date, then compact the small files into large ones sorted by pickup time.

    Returns the compacted trips. ``reports.trips_compaction`` records the file and row counts before and after.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    trips_df = read_trips(spark, data_dir)
    landing_table = warehouse.table("landing.trips", "load_date")
    compacted_table = warehouse.table("bronze.compacted_trips")
    with warehouse.log.step("land_trips") as step:
        step.rows_loaded = landing_table.replace(
            trips_df.withColumn("load_date", F.to_date("loaded_at"))
        )
    summary_df = compact(
        landing_table,
        compacted_table,
        [F.asc_nulls_last("pickup_datetime")],
        rows_per_file,
    )
    warehouse.report("trips_compaction", summary_df)
    return compacted_table.read().select(*trips_df.columns)
