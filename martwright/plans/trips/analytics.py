"""Analytics on the raw taxi trips."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.conditions import all_present, bucketize
from martwright.functions.numbers import (
    exact_mean,
    exact_sum,
    from_hundredths,
    hundredths,
    ratio,
)
from martwright.functions.temporal import day_name
from martwright.operators import checks
from martwright.operators.ordered import (
    OrderedGroups,
    following,
    previous,
    running_count,
    running_sum,
)
from martwright.operators.quality import profile_columns
from martwright.operators.ranking import top_k, top_n_per_group
from martwright.operators.rows import first_and_last_per_key, alias_columns
from martwright.plans.trips.model import (
    MINIMUM_FARE,
    pickup_date,
    read_trips,
    trip_minutes,
)
from martwright.sources.literals import values
from martwright.warehouse import Warehouse

# Conversion factors for the kilometre and euro columns of the zone summary.
KILOMETRES_PER_MILE = Decimal("1.60934")
EUROS_PER_DOLLAR = Decimal("0.92")

# The United States federal holidays of early 2016.
HOLIDAYS = {
    date(2016, 1, 1): "New Year's Day",
    date(2016, 1, 18): "Martin Luther King Jr. Day",
    date(2016, 2, 15): "Presidents' Day",
}

LONG_TRIP_MILES = 5
FARE_QUANTILES = {"fare_p50": 0.5, "fare_p90": 0.9, "fare_p99": 0.99}

BAND_CHECKS = [
    checks.satisfies("summary", "trip_count", "positive", lambda count: count > 0),
    checks.not_null("summary", "avg_trip_distance"),
    checks.not_null("summary", "avg_fare_amount"),
    checks.unique("summary", "pickup_zip", "distance_band"),
]


def trip_band_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite, validate and return the table of average distance and fare per pickup zone and distance band."""
    is_paid = (F.col("trip_distance") > 0) & (F.col("fare_amount") > 0)
    distance_band = bucketize(
        "trip_distance", [2, 5], ["0-2 mi", "2-5 mi", "5+ mi"]
    ).alias("distance_band")
    summary_df = (
        read_trips(spark, data_dir)
        .filter(all_present("pickup_zip") & is_paid)
        .groupBy("pickup_zip", distance_band)
        .agg(
            F.count("*").alias("trip_count"),
            exact_mean("trip_distance").alias("avg_trip_distance"),
            exact_mean("fare_amount").alias("avg_fare_amount"),
            exact_mean("trip_distance", KILOMETRES_PER_MILE).alias(
                "avg_trip_distance_km"
            ),
            exact_mean("fare_amount", EUROS_PER_DOLLAR).alias("avg_fare_amount_eur"),
        )
    )
    stored_df = Warehouse(spark, warehouse_dir).store("gold.trip_bands", summary_df)
    checks.require(BAND_CHECKS, {"summary": stored_df})
    return stored_df


def trip_features(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute duration, distance class and, for long trips, fare per mile for each valid trip.

    Trip counts per class are written to ``reports.trips_per_class``.
    """
    distance = F.col("trip_distance")
    fare = F.col("fare_amount")
    valid_df = read_trips(spark, data_dir).filter(
        (fare >= MINIMUM_FARE) & (trip_minutes() > 0)
    )
    features_df = valid_df.select(
        "trip_id",
        distance,
        fare,
        trip_minutes().alias("trip_minutes"),
        bucketize(distance, [1, LONG_TRIP_MILES], ["short", "medium", "long"]).alias(
            "trip_class"
        ),
        F.when(distance > LONG_TRIP_MILES, fare / distance).alias("fare_per_mile"),
    )
    class_counts_df = features_df.groupBy("trip_class").agg(
        F.count("*").alias("trip_count")
    )
    Warehouse(spark, warehouse_dir).report("trips_per_class", class_counts_df)
    return features_df


def daily_trip_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    top_days: int = 5,
) -> DataFrame:
    """Return trip count, fares and average distance per day, ranking the top days by average fare.

    The daily metrics are also published as the SQL view ``gold_daily_trip_summary``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    metrics_df = (
        read_trips(spark, data_dir)
        .groupBy(pickup_date())
        .agg(
            F.count("*").alias("trip_count"),
            exact_mean("fare_amount").alias("avg_fare"),
            exact_sum("fare_amount").alias("total_fare"),
            exact_mean("trip_distance").alias("avg_distance"),
        )
    )
    daily_df = warehouse.publish_view(
        "gold.daily_trip_summary",
        warehouse.store("gold.daily_trip_summary", metrics_df),
    )
    candidates_df = daily_df.select("pickup_date", "avg_fare").dropna()
    top_days_df = top_k(
        candidates_df,
        [F.desc("avg_fare"), F.asc("pickup_date")],
        top_days,
        "top_day_rank",
    )
    return daily_df.join(top_days_df.drop("avg_fare"), "pickup_date", "left")


def holiday_trip_effect(
    spark: SparkSession, data_dir: str, holidays: Mapping[date, str] = HOLIDAYS
) -> DataFrame:
    """Return trip count and average fare for holidays and non-holidays, by day of week with an ``All`` rollup."""
    daily_df = _aggregate_daily_fares(spark, data_dir).join(
        _build_holiday_table(spark, holidays), "pickup_date", "left"
    )
    day_labels = F.array_compact(F.array(F.lit("All"), day_name("pickup_date")))
    return (
        daily_df.withColumn("day_name", F.explode(day_labels))
        .groupBy(F.col("holiday_name").isNotNull().alias("is_holiday"), "day_name")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            ratio(F.sum("total"), F.sum("fares")).alias("avg_fare"),
        )
    )


def trips_per_holiday(
    spark: SparkSession, data_dir: str, holidays: Mapping[date, str] = HOLIDAYS
) -> DataFrame:
    """Return trip count and average fare for each holiday that has trips."""
    daily_df = _aggregate_daily_fares(spark, data_dir).join(
        _build_holiday_table(spark, holidays), "pickup_date"
    )
    return daily_df.select(
        "pickup_date",
        "holiday_name",
        "trip_count",
        ratio("total", "fares").alias("avg_fare"),
    )


def top_fares_per_day(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return each day's top ``count`` trips by fare, breaking ties by ascending trip ID."""
    trips_df = _read_dated_fares(spark, data_dir).filter(all_present("fare_amount"))
    top_trips_df = top_n_per_group(
        trips_df,
        ["pickup_date"],
        [F.desc("fare_amount"), F.asc("trip_id")],
        count,
        "fare_rank",
    )
    return top_trips_df.select(
        "pickup_date", "fare_rank", "trip_id", "pickup_datetime", "fare_amount"
    )


def trip_fare_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's fare with the previous, next and running average fare within its day."""
    trips_df = (
        _read_dated_fares(spark, data_dir)
        .withColumn("cents", hundredths("fare_amount"))
        .drop("fare_amount")
    )
    trips_by_day = OrderedGroups.of_any_size(
        trips_df, ["pickup_date"], ["pickup_datetime", "trip_id"]
    )
    scan_result = trips_by_day.scan_distinct(
        before=previous("cents"),
        after=following("cents"),
        total=running_sum("cents"),
        fares=running_count("cents"),
    )
    return scan_result.rows.select(
        "trip_id",
        "pickup_date",
        from_hundredths("cents").alias("fare_amount"),
        from_hundredths("before").alias("prev_fare"),
        from_hundredths("after").alias("next_fare"),
        from_hundredths(F.col("cents") - F.col("before")).alias("fare_delta"),
        ratio("total", F.col("fares") * 100).alias("running_avg_fare"),
    )


def first_last_trip_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, pickup time and fare of each day's first and last trip."""
    first_last_df = first_and_last_per_key(
        _read_dated_fares(spark, data_dir),
        ["pickup_date"],
        ["pickup_datetime", "trip_id"],
    )
    fields_by_suffix = {
        "trip_id": "trip_id",
        "pickup": "pickup_datetime",
        "fare": "fare_amount",
    }
    return first_last_df.select(
        "pickup_date",
        *[
            F.col(position)[field].alias(f"{position}_{suffix}")
            for position in ("first", "last")
            for suffix, field in fields_by_suffix.items()
        ],
    )


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric trip columns: value and null counts, mean, standard deviation, min and max."""
    return profile_columns(
        read_trips(spark, data_dir),
        ["passenger_count", "trip_distance", "fare_amount", "total_amount"],
    )


def approx_fare_percentiles(
    spark: SparkSession, data_dir: str, accuracy: int = 2_000
) -> DataFrame:
    """Return approximate p50, p90 and p99 fares per pickup zone, using mergeable quantile sketches.

    Each value is an actual fare from the zone, with a rank error of at most about ``trip_count / accuracy``.
    """
    quantiles = F.percentile_approx(
        "fare_amount", list(FARE_QUANTILES.values()), accuracy
    )
    return (
        read_trips(spark, data_dir)
        .filter(all_present("fare_amount"))
        .groupBy("pickup_zip")
        .agg(
            F.count("*").alias("trip_count"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(FARE_QUANTILES)
            ],
        )
    )


def _read_dated_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    trips_df = read_trips(spark, data_dir).filter(all_present("pickup_datetime"))
    return trips_df.select(pickup_date(), "trip_id", "pickup_datetime", "fare_amount")


def _aggregate_daily_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    aggregations = {
        "trip_count": F.count("*"),
        "fares": F.count("fare_amount"),
        "total": exact_sum("fare_amount"),
    }
    return (
        read_trips(spark, data_dir)
        .groupBy(pickup_date())
        .agg(*alias_columns(aggregations))
    )


def _build_holiday_table(
    spark: SparkSession, holidays: Mapping[date, str]
) -> DataFrame:
    return values(spark, holidays.items(), "pickup_date date, holiday_name string")
