"""Shared constants, reader and column expressions for the trip jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.temporal import seconds_between
from martwright.sources.raw import read_raw

# The base meter fare in dollars, and the maximum plausible trip distance in miles.
MINIMUM_FARE = 2.5
MAXIMUM_MILES = 50


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trips. Rows that share a ``trip_id`` are exact duplicates."""
    return read_raw(spark, data_dir, "taxi_trips")


def is_completed() -> Column:
    """Return a predicate for trips with a positive fare, distance and duration."""
    has_fare_and_distance = (F.col("fare_amount") > 0) & (F.col("trip_distance") > 0)
    return has_fare_and_distance & (
        F.col("dropoff_datetime") > F.col("pickup_datetime")
    )


def trip_minutes() -> Column:
    """Return a raw trip's duration in minutes, from timestamps truncated to whole seconds."""
    return seconds_between("pickup_datetime", "dropoff_datetime") / 60


def pickup_date() -> Column:
    """Return a raw trip's pickup date."""
    return F.to_date("pickup_datetime").alias("pickup_date")
