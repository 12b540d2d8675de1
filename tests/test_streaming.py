"""Tests that streaming results match batch results regardless of arrival order, batch size or failures."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from martwright.operators.rows import split_into_batches
from martwright.plans.orders.duckdb_sql import DAILY_PRODUCT_SALES
from martwright.plans.orders.masters import refresh_masters
from martwright.plans.orders.sales import SALES_TABLE
from martwright.sources.files import write_files
from martwright.sources.raw import read_raw
from martwright.streaming import duckdb_sql, polls, trips
from martwright.streaming.sales import SALES_STREAM
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    settings,
    write_raw_tables,
)

STREAMS = [
    pytest.param(
        trips.TRIP_STREAM, trips.TRIPS_TABLE, duckdb_sql.STREAMED_TRIPS, id="trips"
    ),
    pytest.param(
        trips.ZONE_HOUR_STREAM,
        trips.HOURLY_TABLE,
        duckdb_sql.HOURLY_ZONE_TRIPS,
        id="zone_hours",
    ),
    pytest.param(SALES_STREAM, SALES_TABLE, DAILY_PRODUCT_SALES, id="daily_sales"),
    pytest.param(
        polls.HEALTH_STREAM,
        polls.HEALTH_TABLE,
        duckdb_sql.POLL_HEALTH,
        id="poll_health",
    ),
]


def with_failure_after_write(stream):
    def load_then_fail(warehouse, batch_df):
        stream.load(warehouse, batch_df)
        raise OSError("stopped before the batch was acknowledged")

    return replace(stream, load=load_then_fail)


@pytest.mark.parametrize(("stream", "table", "sql"), STREAMS)
def test_stream_matches_batch_despite_out_of_order_input_duplicates_and_restart(
    spark, messy_data, warehouse, stream, table, sql
):
    refresh_masters(warehouse, messy_data)
    stream = replace(stream, max_batch_bytes=1)
    events_df = read_raw(spark, messy_data, stream.table)
    for bucket in (2, 0, 2, 1):
        write_files(
            events_df.filter(F.pmod(F.hash(events_df.columns[0]), 3) == bucket),
            stream.inbox(warehouse),
            mode="append",
        )

    with pytest.raises(StreamingQueryException):
        with_failure_after_write(stream).start(warehouse).awaitTermination()
    resumed_query = stream.start(warehouse)
    resumed_query.awaitTermination()
    assert resumed_query.lastProgress.batchId == 3
    assert_matches_sql(warehouse.read(table).drop(trips.WEEK_COLUMN), messy_data, sql)


def test_running_stream_picks_up_new_files(spark, messy_data, warehouse):
    stream = trips.TRIP_STREAM
    first_batch_df, second_batch_df = split_into_batches(
        read_raw(spark, messy_data, stream.table),
        stream.arrival,
        [datetime(2016, 2, 1)],
    )
    write_files(first_batch_df, stream.inbox(warehouse))
    query = stream.start(warehouse, every="100 milliseconds")
    try:
        query.processAllAvailable()
        write_files(second_batch_df, stream.inbox(warehouse), mode="append")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        warehouse.read(trips.TRIPS_TABLE).drop(trips.WEEK_COLUMN),
        messy_data,
        duckdb_sql.STREAMED_TRIPS,
    )


def test_poll_health_counts_late_events_even_after_far_future_timestamp(
    spark, warehouse, tmp_path
):
    def ingest_responses(*responses):
        rows = [
            dict(
                zip(
                    ("response_id", "feed_id", "fetched_at", "http_status", "orders"),
                    response,
                )
            )
            for response in responses
        ]
        data_dir = write_raw_tables(tmp_path / str(len(responses)), order_polls=rows)
        return polls.stream_poll_health(spark, data_dir, warehouse.root, deliveries=1)

    ingest_responses(
        (1, 1, datetime(2026, 3, 30), 200, []), (2, 1, datetime(2036, 1, 1), 200, [])
    )
    late_event_time = datetime(2026, 2, 28)
    health_df = ingest_responses(
        (3, 2, late_event_time, 500),
        (4, 2, late_event_time, 200),
        (5, 1, datetime(2026, 3, 30)),
    )
    assert collect_sorted_rows(
        health_df, "feed_id", "poll_date", "polls", "failed_polls"
    ) == [
        (1, date(2026, 3, 30), 2, 1),
        (1, date(2036, 1, 1), 1, 0),
        (2, date(2026, 2, 28), 2, 2),
    ]
    assert warehouse.table(polls.HEALTH_TABLE).days_changed_since(0) == {
        date(2026, 2, 28),
        date(2026, 3, 30),
    }


def test_stream_writes_one_file_per_directory_and_rerun_is_idempotent(
    spark, messy_data, warehouse
):
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, many_partitions_conf):
        for _ in range(2):
            trips_df = trips.stream_trips_to_table(
                spark, messy_data, warehouse.root, deliveries=2
            )
    assert len(trips_df.inputFiles()) == len(
        warehouse.table(trips.TRIPS_TABLE).version().folders
    )
    landing_df = spark.read.parquet(trips.TRIP_STREAM.inbox(warehouse))
    assert landing_df.count() == read_raw(spark, messy_data, "taxi_trips").count()
