"""Date and time-of-day dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import ColumnOrName
from martwright.functions.conditions import bucketize
from martwright.functions.temporal import (
    DAY_NAMES,
    MONTH_NAMES,
    date_key,
    day_name,
    iso_weekday,
    month_name,
)
from martwright.sources.literals import date_series, integer_series

# Day part end hours, day part labels, and the business hours range (inclusive).
DAY_PART_ENDS = (6, 12, 14, 18, 23)
DAY_PARTS = ("night", "morning", "noon", "afternoon", "evening", "night")
BUSINESS_HOURS = (8, 17)


def add_calendar_attributes(
    dates_df: DataFrame,
    day_names: Sequence[str] = DAY_NAMES,
    month_names: Sequence[str] = MONTH_NAMES,
) -> DataFrame:
    """Return the calendar attributes of each ``full_date``, followed by the other columns of ``dates_df``."""
    full_date = F.col("full_date")
    is_weekend = iso_weekday(full_date) >= 6
    return dates_df.select(
        date_key(full_date).alias("date_key"),
        full_date,
        F.year(full_date).alias("year_no"),
        F.quarter(full_date).alias("quarter_no"),
        F.month(full_date).alias("month_no"),
        F.dayofmonth(full_date).alias("day_of_month"),
        F.dayofyear(full_date).alias("day_of_year"),
        F.weekofyear(full_date).alias("iso_week"),
        iso_weekday(full_date).alias("iso_weekday"),
        day_name(full_date, day_names).alias("day_name"),
        month_name(full_date, month_names).alias("month_name"),
        is_weekend.alias("is_weekend"),
        (~is_weekend).alias("is_workday"),
        *[name for name in dates_df.columns if name != "full_date"],
    )


def build_date_dimension(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Build the date dimension from ``start_date`` to ``end_date``, inclusive."""
    return add_calendar_attributes(
        date_series(spark, start_date, end_date, "full_date")
    )


def build_date_dimension_from_data(df: DataFrame, column: str) -> DataFrame:
    """Build a contiguous date dimension from the earliest to the latest date in a column.

    ``is_observed`` flags the dates present in the data; filter on it to keep only those.
    """
    observed_df = df.select(F.col(column).alias("full_date")).dropna().distinct()
    range_df = observed_df.agg(
        F.sequence(F.min("full_date"), F.max("full_date")).alias("days")
    )
    dates_df = range_df.select(F.explode("days").alias("full_date"))
    flagged_df = dates_df.join(
        observed_df.withColumn("is_observed", F.lit(True)), "full_date", "left"
    )
    return add_calendar_attributes(flagged_df.fillna({"is_observed": False}))


def time_key(time: ColumnOrName) -> Column:
    """Return the time-of-day dimension key for the hour of ``time``."""
    return F.hour(time) + 1


def build_time_dimension(spark: SparkSession) -> DataFrame:
    """Build the time-of-day dimension: one row per hour, with its day part and a business-hours flag."""
    hour = F.col("hour_no").cast("int")
    return (
        integer_series(spark, 0, 23, "hour_no")
        .coalesce(1)
        .select(
            (hour + 1).alias("time_key"),
            hour.alias("hour_no"),
            bucketize(hour, DAY_PART_ENDS, DAY_PARTS).alias("day_part"),
            hour.between(*BUSINESS_HOURS).alias("is_business_hour"),
        )
    )
