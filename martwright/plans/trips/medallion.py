"""Medallion pipeline for one year of trips: raw bronze, typed silver and daily gold aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.numbers import exact_mean, exact_sum, ratio
from martwright.functions.temporal import seconds_between
from martwright.operators.reconcile import compute_row_loss
from martwright.operators.rows import (
    add_missing_columns,
    conform_to_schema,
    slice_batch,
)
from martwright.plans.trips.model import is_completed, read_trips, trip_minutes
from martwright.session import run_concurrently
from martwright.warehouse import Warehouse

SILVER_TABLE = "silver.trips"

YEAR = 2016
AIRPORT_MILES = 10


def filter_trips_by_year(trips: DataFrame, year: int) -> DataFrame:
    """Filter trips by pickup year. A range predicate is pushed down to the Parquet scan, unlike ``year(...) = n``."""
    return slice_batch(
        trips, "pickup_datetime", datetime(year, 1, 1), datetime(year + 1, 1, 1)
    )


def to_silver(bronze: DataFrame) -> DataFrame:
    """Cast completed trips to the silver schema and add their duration. Non-numeric payment codes become null."""
    payment_code = F.trim("payment_type")
    return conform_to_schema(
        bronze.filter(is_completed()),
        {
            "trip_id": ("trip_id", "bigint"),
            "pickup_ts": ("pickup_datetime", "timestamp_ntz"),
            "dropoff_ts": ("dropoff_datetime", "timestamp_ntz"),
            "passenger_count": ("passenger_count", "int"),
            "trip_distance": ("trip_distance", "double"),
            "fare_amount": ("fare_amount", "double"),
            "total_amount": ("total_amount", "double"),
            "payment_type": (
                F.when(payment_code.rlike(r"\A\d{1,9}\z"), payment_code),
                "int",
            ),
            "trip_minutes": (trip_minutes(), "double"),
        },
    )


def to_gold(silver: DataFrame, extra_group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate trip count, revenue, duration and distance by pickup date."""
    total_seconds = F.sum(seconds_between("pickup_ts", "dropoff_ts"))
    return silver.groupBy(
        F.to_date("pickup_ts").alias("pickup_date"), *extra_group_cols
    ).agg(
        F.count("*").alias("trip_count"),
        exact_sum("total_amount").alias("total_revenue"),
        exact_mean("total_amount").alias("avg_revenue_per_trip"),
        ratio(total_seconds, F.count("*") * 60, places=1).alias("avg_trip_minutes"),
        exact_mean("trip_distance").alias("avg_trip_distance"),
    )


def trips_silver(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Overwrite the silver table with one year of cleaned trips and return it."""
    silver = to_silver(filter_trips_by_year(read_trips(spark, data_dir), year))
    return Warehouse(spark, warehouse_dir).store(SILVER_TABLE, silver, {"year": year})


def trips_medallion_gold(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Load one year of trips into bronze and silver, report the row loss, and return the daily gold table."""
    warehouse = Warehouse(spark, warehouse_dir)
    bronze = warehouse.store(
        "bronze.trips", filter_trips_by_year(read_trips(spark, data_dir), year)
    )
    silver = warehouse.store(SILVER_TABLE, to_silver(bronze), {"year": year})
    gold, _ = run_concurrently(
        spark,
        lambda: warehouse.store("gold.daily_trips", to_gold(silver)),
        lambda: warehouse.report(
            "trips_lost_in_silver", compute_row_loss(bronze, silver)
        ),
    )
    return gold


def trips_gold_airport(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Add an airport flag to the silver table and return daily gold metrics grouped by it.

    A new silver version is written unless the flag column already exists. Silver is built first
    if it is missing or holds a different year.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    silver_table = warehouse.table(SILVER_TABLE)
    silver_df = (
        silver_table.read()
        if silver_table.mark("year") == year
        else trips_silver(spark, data_dir, warehouse.root, year)
    )
    flagged_df = add_missing_columns(
        silver_df, {"is_airport_trip": F.col("trip_distance") > AIRPORT_MILES}
    )
    if flagged_df.columns != silver_df.columns:
        with warehouse.log.step("add_airport_flag") as step:
            step.rows_loaded = silver_table.replace(
                flagged_df, "add_columns", silver_table.marks()
            )
    return warehouse.store(
        "gold.daily_trips_by_airport", to_gold(silver_table.read(), ["is_airport_trip"])
    )
