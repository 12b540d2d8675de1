"""Extract each feed's daily orders, with retries."""

from __future__ import annotations

import time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.functions.payloads import parse_json
from martwright.operators.changes import find_new_rows
from martwright.operators.rows import first_per_key
from martwright.plans.orders.staging import read_polls
from martwright.session import run_concurrently
from martwright.sources.http import (
    Source,
    Transport,
    fetch_with_retries,
    fetch,
    render_url,
    http_get,
    no_pause,
)
from martwright.sources.raw import SCHEMAS
from martwright.warehouse import Warehouse

PAYLOAD_TABLE = "landing.order_payloads"
ATTEMPT_LOG_TABLE = "operations.extract_attempts"

REQUEST_KEY = ["feed_id", "run_id", "logical_date"]


def make_replay_source(polls_df: DataFrame) -> Source:
    """Create a source that replays recorded attempts. Unrecorded attempts get a null response."""

    def replay_responses(requests_df: DataFrame, attempt_no: int) -> DataFrame:
        attempts_df = polls_df.filter(F.col("attempt_no") == attempt_no)
        responses_df = attempts_df.select(
            *REQUEST_KEY, "response_id", "http_status", "orders"
        )
        return requests_df.join(
            first_per_key(responses_df, REQUEST_KEY, ["response_id"]).drop(
                "response_id"
            ),
            REQUEST_KEY,
            "left",
        )

    return replay_responses


def make_live_source(
    url: str, transport: Transport = http_get, connections: int = 8
) -> Source:
    """Create a source that calls the ``url`` template, substituting each request's ``{feed_id}`` and ``{logical_date}``."""

    def fetch_responses(requests_df: DataFrame, attempt_no: int) -> DataFrame:
        body_schema = StructType(
            [StructType.fromDDL(SCHEMAS["order_polls"])["orders"]]
        ).simpleString()
        responses_df = fetch(
            requests_df, render_url(url, requests_df.columns), transport, connections
        )
        return responses_df.select(
            *requests_df.columns,
            "http_status",
            parse_json("body", body_schema)["orders"].alias("orders"),
        )

    return fetch_responses


def land_attempts(warehouse: Warehouse, attempts_df: DataFrame) -> DataFrame:
    """Append new successful payloads to the landing table, log every attempt and return each request's outcome."""
    is_success = F.col("outcome") == "success"
    orders_received = F.when(is_success, F.array_size("orders")).otherwise(0)
    log_df = attempts_df.withColumn("orders_received", orders_received).drop("orders")
    payload_table = warehouse.table(PAYLOAD_TABLE)
    attempt_log_table = warehouse.table(ATTEMPT_LOG_TABLE)
    with warehouse.log.step("extract_orders") as step:
        new_payloads_df = attempts_df.filter(is_success).select(*REQUEST_KEY, "orders")
        if payload_table.exists():
            new_payloads_df = find_new_rows(
                payload_table.read(), new_payloads_df, REQUEST_KEY
            )
        step.rows_loaded, _ = run_concurrently(
            warehouse.spark,
            partial(payload_table.append, new_payloads_df),
            partial(
                attempt_log_table.append,
                log_df.withColumn("extract_run_id", F.lit(warehouse.log.run_id)),
            ),
        )
    return log_df.filter(F.col("outcome") != "retry").select(
        *REQUEST_KEY,
        "outcome",
        F.col("attempt_no").alias("attempts"),
        F.col("http_status").alias("last_status"),
        "orders_received",
        "wait_seconds",
    )


def order_extract_retries(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    url: str | None = None,
    connections: int = 8,
) -> DataFrame:
    """Send each order request with up to three attempts and return its final outcome.

    By default, recorded polls are replayed without backoff delays. If ``url`` is set, the live
    source is called with at most ``connections`` concurrent connections.
    """
    polls_df = read_polls(spark, data_dir)
    source = (
        make_live_source(url, connections=connections)
        if url
        else make_replay_source(polls_df)
    )
    sleep = time.sleep if url else no_pause
    attempts_df = fetch_with_retries(
        polls_df.select(*REQUEST_KEY).distinct(),
        source,
        F.col("orders").isNotNull(),
        sleep=sleep,
    )
    return land_attempts(Warehouse(spark, warehouse_dir), attempts_df)
