"""Trip tables, updated incrementally from the stream of trip events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.conditions import all_present
from martwright.functions.numbers import exact_sum
from martwright.functions.temporal import hour_start
from martwright.operators.rows import fill_defaults
from martwright.plans.trips.model import is_completed, trip_minutes
from martwright.streaming.file_stream import FileStream
from martwright.warehouse import Warehouse
from martwright.warehouse.incremental import update_running_totals, append_new_keys

TRIPS_TABLE = "silver.streamed_trips"
PICKUPS_TABLE = "silver.zone_pickups"
HOURLY_TABLE = "gold.hourly_zone_trips"

# Late-arriving trips make each batch span several days. Partition by week to limit the files touched.
WEEK_COLUMN = "pickup_week"
HOURLY_KEY = (WEEK_COLUMN, "pickup_zip", "hour_start")

LATENESS_THRESHOLD = timedelta(hours=24)


def store_trips(warehouse: Warehouse, events: DataFrame) -> None:
    """Append a micro-batch's completed trips, skipping those already stored."""
    trips_df = events.filter(is_completed()).select(
        "trip_id",
        F.col("pickup_datetime").alias("pickup_ts"),
        F.col("dropoff_datetime").alias("dropoff_ts"),
        "pickup_zip",
        "trip_distance",
        "fare_amount",
        "total_amount",
        trip_minutes().alias("trip_minutes"),
        _pickup_week(),
    )
    with warehouse.log.step("stream_trips") as step:
        step.rows_loaded = append_new_keys(
            warehouse.table(TRIPS_TABLE, WEEK_COLUMN), trips_df, ["trip_id"]
        )


def count_zone_hours(warehouse: Warehouse, events: DataFrame) -> None:
    """Append a micro-batch's new pickups and add them to the hourly totals."""
    pickups_df = events.filter(all_present("pickup_datetime", "pickup_zip")).select(
        "trip_id",
        "pickup_zip",
        hour_start("pickup_datetime").alias("hour_start"),
        "fare_amount",
        (F.col("loaded_at") - F.col("pickup_datetime") > LATENESS_THRESHOLD).alias(
            "is_late"
        ),
        _pickup_week(),
    )
    pickups_table = warehouse.table(PICKUPS_TABLE, WEEK_COLUMN)
    with warehouse.log.step("stream_zone_hours") as step:
        step.rows_loaded = append_new_keys(pickups_table, pickups_df, ["trip_id"])
        update_running_totals(
            warehouse.table(HOURLY_TABLE, WEEK_COLUMN),
            pickups_table,
            _aggregate_hourly_totals,
            HOURLY_KEY,
        )


TRIP_STREAM = FileStream("trips", "taxi_trips", "trip_id", "loaded_at", store_trips)
ZONE_HOUR_STREAM = FileStream(
    "zone_hours", "taxi_trips", "trip_id", "loaded_at", count_zone_hours
)


def stream_trips_to_table(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Stream trips into a table that holds each completed trip exactly once, and return the table."""
    warehouse = Warehouse(spark, warehouse_dir)
    TRIP_STREAM.replay(warehouse, data_dir, deliveries)
    return warehouse.read(TRIPS_TABLE).drop(WEEK_COLUMN)


def stream_hourly_zone_trips(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Stream trips into trip counts and fare totals per zone and hour, and return them.

    Trips ingested more than 24 hours after pickup are counted separately in ``late_trips``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    ZONE_HOUR_STREAM.replay(warehouse, data_dir, deliveries)
    return warehouse.read(HOURLY_TABLE).drop(WEEK_COLUMN)


def _pickup_week() -> Column:
    return F.trunc(F.to_date("pickup_datetime"), "week").alias(WEEK_COLUMN)


def _aggregate_hourly_totals(pickups: DataFrame) -> DataFrame:
    is_late = F.col("is_late")
    totals_df = pickups.groupBy(*HOURLY_KEY).agg(
        F.count_if(~is_late).alias("trip_count"),
        exact_sum(F.when(~is_late, F.col("fare_amount"))).alias("fare_total"),
        F.count_if(is_late).alias("late_trips"),
    )
    return fill_defaults(totals_df, {"fare_total": 0})
