"""Daily health metrics for each order feed, computed from the stream of poll responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.sources.http import is_ok
from martwright.streaming.file_stream import FileStream
from martwright.warehouse import Warehouse
from martwright.warehouse.incremental import append_new_keys, refresh_stale_days

POLLS_TABLE = "operations.seen_polls"
HEALTH_TABLE = "operations.poll_health"


def daily_health(polls: DataFrame) -> DataFrame:
    """Aggregate poll metrics per feed and UTC date. A poll counts as failed unless it returned an order list."""
    received_count = F.col("received")
    return polls.groupBy("feed_id", "poll_date").agg(
        F.max("fetched_at").alias("last_poll_at"),
        F.max(F.when(received_count.isNotNull(), F.col("fetched_at"))).alias(
            "last_delivery_at"
        ),
        F.max(received_count).alias("largest_delivery"),
        F.max("attempt_no").alias("most_attempts"),
        F.count("*").alias("polls"),
        F.count_if(received_count.isNull()).alias("failed_polls"),
    )


def track_health(warehouse: Warehouse, answers: DataFrame) -> None:
    """Append a micro-batch's new polls, including late arrivals, and recompute the affected dates."""
    polls_df = answers.select(
        "response_id",
        "feed_id",
        "fetched_at",
        "attempt_no",
        F.when(is_ok(), F.array_size("orders")).alias("received"),
        F.to_date("fetched_at").alias("poll_date"),
    )
    polls_table = warehouse.table(POLLS_TABLE, "poll_date")
    with warehouse.log.step("stream_poll_health") as step:
        step.rows_loaded = append_new_keys(polls_table, polls_df, ["response_id"])
        refresh_stale_days(
            warehouse.table(HEALTH_TABLE, "poll_date"), polls_table, daily_health
        )


HEALTH_STREAM = FileStream(
    "poll_health", "order_polls", "response_id", "fetched_at", track_health
)


def stream_poll_health(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Stream polls into a health table that shows failing or inactive feeds, and return the table."""
    warehouse = Warehouse(spark, warehouse_dir)
    HEALTH_STREAM.replay(warehouse, data_dir, deliveries)
    return warehouse.read(HEALTH_TABLE)
