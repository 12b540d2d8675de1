"""Fare outlier detection using a regression on trip distance and duration."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.regression import fit_robust
from martwright.operators.rows import split_into_batches
from martwright.plans.trips.model import (
    MAXIMUM_MILES,
    MINIMUM_FARE,
    is_completed,
    read_trips,
    trip_minutes,
)
from martwright.session import materialize
from martwright.sources.literals import values
from martwright.warehouse import Warehouse

MAXIMUM_FARE = 200
MAXIMUM_DURATION = timedelta(minutes=180)
# In dollars: the typical deviation from the metered fare formula, and the threshold for flagging an outlier.
TYPICAL_RESIDUAL = 1.0
OUTLIER_RESIDUAL = 10

FEATURES = ("trip_distance", "trip_minutes")


def fare_model_check(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    train_before: datetime = datetime(2016, 3, 1),
) -> DataFrame:
    """Fit a robust regression on trips before ``train_before``, and return later trips with their predicted fare.

    ``reports.fare_model_errors`` compares the model's mean absolute error on the test set with a baseline
    that always predicts the mean training fare. Returns an empty DataFrame if the training set is empty.
    """
    fare = F.col("fare_amount")
    predicted_fare = F.col("predicted_fare")
    is_valid = (
        is_completed()
        & fare.between(MINIMUM_FARE, MAXIMUM_FARE)
        & (F.col("trip_distance") <= MAXIMUM_MILES)
        & (F.col("dropoff_datetime") - F.col("pickup_datetime") <= MAXIMUM_DURATION)
    )
    trips_df = (
        read_trips(spark, data_dir)
        .filter(is_valid)
        .withColumn("trip_minutes", trip_minutes())
    )
    train_df, test_df = (
        split_df.select("trip_id", fare, *FEATURES).distinct()
        for split_df in split_into_batches(trips_df, "pickup_datetime", [train_before])
    )
    model = fit_robust(
        materialize(train_df.drop("trip_id")), FEATURES, "fare_amount", TYPICAL_RESIDUAL
    )
    if model is None:
        return values(
            spark,
            [],
            "trip_id bigint, fare_amount double, predicted_fare double, is_suspect boolean",
        )

    warehouse = Warehouse(spark, warehouse_dir)
    absolute_error = F.abs(fare - predicted_fare)
    scored_df = test_df.select(
        "trip_id", fare, model.prediction().alias("predicted_fare")
    )
    stored_df = warehouse.store(
        "gold.fare_checks",
        scored_df.withColumn("is_suspect", absolute_error > OUTLIER_RESIDUAL),
    )
    errors_df = stored_df.agg(
        F.avg(absolute_error).alias("model_error"),
        F.avg(F.abs(fare - model.baseline)).alias("baseline_error"),
    )
    warehouse.report("fare_model_errors", errors_df)
    return stored_df
