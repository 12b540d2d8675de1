"""Read the raw API responses that all weather jobs use as their source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.sources.http import is_ok
from martwright.sources.raw import read_raw

# Sort columns that define the order in which records are applied across all responses.
ARRIVAL_ORDER_BY = ("loaded_at", "response_id", "position")


def read_responses(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    """Read the successful responses for an endpoint, renaming ``fetched_at`` to ``loaded_at``."""
    responses = read_raw(spark, data_dir, "api_responses").filter(
        (F.col("endpoint") == endpoint) & is_ok()
    )
    return responses.withColumnRenamed("fetched_at", "loaded_at")
