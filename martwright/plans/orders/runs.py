"""Scheduled orders pipeline: find pending days in the run log, extract their orders and build daily sales."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.temporal import local_date, temporal_literal
from martwright.operators.joins import enrich
from martwright.operators.rows import first_per_key, latest_per_key
from martwright.plans.operations.monitoring import read_order_log
from martwright.plans.orders.catchup import find_unfinished_days
from martwright.plans.orders.extract import make_live_source
from martwright.plans.orders.masters import refresh_masters
from martwright.plans.orders.sales import (
    FIRST_DAY,
    SALES_MEASURES,
    SALES_TABLE,
    refresh_sales,
)
from martwright.plans.orders.staging import (
    BUSINESS_TIMEZONE,
    FEED_DAY_KEY,
    get_complete_entries,
    read_polls,
    stage_orders,
)
from martwright.session import run_concurrently, materialize_as_parquet
from martwright.sources.http import (
    Source,
    fetch_with_retries,
    no_pause,
    with_response_metadata,
)
from martwright.warehouse import Warehouse

RESPONSES_TABLE = "landing.order_answers"

RUN_TIMESTAMPS = (
    datetime(2026, 3, 30, 18),
    datetime(2026, 4, 4, 18),
    datetime(2026, 4, 9, 18),
)

_FETCH_ORDER_BY = ("fetched_at", "response_id")
_RESPONSE_COLUMNS = (*FEED_DAY_KEY, *_FETCH_ORDER_BY, "http_status", "orders")


def make_latest_run_source(polls: DataFrame) -> Source:
    """Create a source that replays each attempt of the latest recorded run per feed and day."""
    latest_runs = polls.groupBy(*FEED_DAY_KEY).agg(
        F.max_by("run_id", F.struct(*_FETCH_ORDER_BY)).alias("run_id")
    )
    attempts = enrich(
        polls, latest_runs, [*FEED_DAY_KEY, "run_id"], "left_semi", probe=polls
    ).select(*_RESPONSE_COLUMNS, "attempt_no")
    responses = materialize_as_parquet(
        first_per_key(attempts, [*FEED_DAY_KEY, "attempt_no"], ["response_id"])
    )

    def fetch(requests: DataFrame, attempt_no: int) -> DataFrame:
        return requests.join(
            responses.filter(F.col("attempt_no") == attempt_no).drop("attempt_no"),
            FEED_DAY_KEY,
            "left",
        )

    return fetch


def make_as_of_source(polls: DataFrame, clock: datetime) -> Source:
    """Create a source that returns the latest response recorded as of ``clock`` on every attempt."""
    polls_as_of = polls.filter(F.col("fetched_at") <= temporal_literal(clock)).select(
        *_RESPONSE_COLUMNS
    )
    responses = materialize_as_parquet(
        latest_per_key(polls_as_of, FEED_DAY_KEY, _FETCH_ORDER_BY)
    )
    return lambda requests, attempt_no: requests.join(responses, FEED_DAY_KEY, "left")


def run_orders_pipeline(
    warehouse: Warehouse,
    data_dir: str,
    run_log: DataFrame,
    feeds: DataFrame,
    source: Source,
    first_day: date = FIRST_DAY,
    sleep: Callable[[float], None] = time.sleep,
) -> None:
    """Fetch each feed's unfinished days and the open day, and load the responses into daily sales.

    The open day is the business date of the run's start time. Every attempt and step is logged
    per feed and day under the warehouse's run ID. A day is marked as built only after the final
    step, so the next run retries it if its request failed or the run was interrupted.
    """
    log = warehouse.log
    landing_table = warehouse.table(RESPONSES_TABLE)
    open_day = (
        warehouse.started_at.replace(tzinfo=UTC)
        .astimezone(ZoneInfo(BUSINESS_TIMEZONE))
        .date()
    )
    requests = find_unfinished_days(run_log, feeds, first_day, open_day).select(
        *FEED_DAY_KEY
    )
    is_success = F.col("outcome") == "success"
    order_count = F.array_size("orders.quantity")

    def extract() -> None:
        started_at = log.now()
        with log.failure_per_feed("extract_orders", requests):
            attempts = fetch_with_retries(
                requests, source, F.col("orders").isNotNull(), sleep=sleep
            )
            landing_table.append(
                attempts.filter(is_success).select(
                    *_RESPONSE_COLUMNS, F.lit(log.run_id).alias("run_id")
                )
            )
        log_columns = {
            "status": F.when(is_success, "success").otherwise("error"),
            "rows_loaded": F.when(is_success, order_count).otherwise(0),
            "message": F.when(
                ~is_success, F.concat_ws(" after status ", "outcome", "http_status")
            ),
        }
        log.add_per_feed(
            "extract_orders", attempts.withColumns(log_columns), started_at
        )

    with log.step("order_run", [open_day]) as run:
        run_concurrently(
            warehouse.spark, partial(refresh_masters, warehouse, data_dir), extract
        )
        new_responses = landing_table.read_written_since(
            landing_table.version().number - 1
        )
        feed_day_counts = new_responses.select(
            *FEED_DAY_KEY, order_count.alias("rows_loaded")
        )
        steps = {
            "load_orders": partial(
                stage_orders, warehouse, get_complete_entries(new_responses)
            ),
            "build_analytics": partial(refresh_sales, warehouse),
        }
        for name, step in steps.items():
            started_at = log.now()
            with log.failure_per_feed(name, feed_day_counts):
                step()
            log.add_per_feed(name, feed_day_counts, started_at)
        run.rows_by_day = {open_day: landing_table.version().rows_written}


def summarize_feed_day_states(per_feed_log: DataFrame) -> DataFrame:
    """Return the ``state`` and the run, attempt and order counts for each requested feed and day."""
    is_attempt = F.col("step_name") == "extract_orders"
    is_success = F.col("status") == "success"
    build_run_started_at = F.when(
        (F.col("step_name") == "build_analytics") & is_success, F.col("run_started_at")
    )
    state = (
        F.when(
            local_date(F.max(build_run_started_at), BUSINESS_TIMEZONE)
            > F.col("logical_date"),
            "done",
        )
        .when(F.max(build_run_started_at).isNotNull(), "loaded_while_open")
        .otherwise("failed")
    )
    summary = per_feed_log.groupBy(*FEED_DAY_KEY).agg(
        state.alias("state"),
        F.count_if(is_attempt & (F.col("attempt_no") == 1)).cast("int").alias("runs"),
        F.count_if(is_attempt).cast("int").alias("attempts"),
        F.count_if(is_attempt & ~is_success).cast("int").alias("failed_attempts"),
        F.max_by("rows_loaded", build_run_started_at)
        .cast("int")
        .alias("orders_received"),
    )
    return summary.filter(F.col("runs") > 0)


def orders_extract_to_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clock: datetime = RUN_TIMESTAMPS[-1],
    first_day: date = FIRST_DAY,
    url: str | None = None,
    connections: int = 8,
) -> DataFrame:
    """Run the orders pipeline once at the UTC time ``clock`` and return the daily sales.

    Completed days are read from both the raw run log and the warehouse's log. Recorded polls are
    replayed without retry delays unless ``url`` points to a live source.
    """
    warehouse = Warehouse(spark, warehouse_dir, clock)
    polls = read_polls(spark, data_dir)
    source = (
        with_response_metadata(make_live_source(url, connections=connections))
        if url
        else make_latest_run_source(polls)
    )
    sleep = time.sleep if url else no_pause
    run_orders_pipeline(
        warehouse,
        data_dir,
        read_order_log(warehouse, data_dir),
        polls,
        source,
        first_day,
        sleep,
    )
    dimension_columns = (
        "sales_date",
        "store_id",
        "store_name",
        "product_id",
        "product_name",
    )
    return warehouse.read(SALES_TABLE).select(*dimension_columns, *SALES_MEASURES)


def orders_recovery_from_log(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clocks: Sequence[datetime] = RUN_TIMESTAMPS,
    first_day: date = FIRST_DAY,
) -> DataFrame:
    """Run the orders pipeline at each UTC time in ``clocks`` and return the logged state per feed and day.

    Each run finds pending days using only the warehouse's log, and reads the polls recorded as of
    its start time. Timestamps that already have a successful run are skipped.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    polls = read_polls(spark, data_dir)
    successful_runs = warehouse.log.read().filter(
        "step_name = 'order_run' AND status = 'success'"
    )
    for run_timestamp in clocks:
        if successful_runs.filter(
            F.col("run_started_at") == temporal_literal(run_timestamp)
        ).isEmpty():
            run_warehouse = Warehouse(spark, warehouse.root, run_timestamp)
            source = make_as_of_source(polls, run_timestamp)
            run_orders_pipeline(
                run_warehouse,
                data_dir,
                run_warehouse.log.read_per_feed(),
                polls,
                source,
                first_day,
                no_pause,
            )
    return summarize_feed_day_states(warehouse.log.read_per_feed())
