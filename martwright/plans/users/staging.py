"""Load user payloads and the post feed into staging tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.conditions import all_present
from martwright.functions.temporal import parse_instant
from martwright.functions.text import concat_with_space
from martwright.operators.changes import find_new_rows
from martwright.operators.rows import (
    split_into_batches,
    first_per_key,
    latest_per_key,
    slice_batch,
)
from martwright.plans.users.erased import apply_stored_erasures
from martwright.sources.raw import read_raw
from martwright.warehouse import Warehouse
from martwright.warehouse.incremental import with_load_no, upsert_with_surrogate_key

USERS_TABLE = "staging.users"
POSTS_TABLE = "staging.posts"

# Sort columns that define the order in which user and post records are applied.
ARRIVAL_ORDER_BY = ("loaded_at", "delivery_id")

USER_FIELDS = (
    "uuid",
    "first_name",
    "last_name",
    "email",
    "city",
    "state",
    "country",
    "street",
    "postcode",
    "registered_at",
)
POST_FIELDS = ("user_id", "title", "body")


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw user API payloads, one row per delivery."""
    return read_raw(spark, data_dir, "user_payloads")


def read_post_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw post feed, one row per delivery."""
    return read_raw(spark, data_dir, "post_feed")


def flatten_users(payloads: DataFrame) -> DataFrame:
    """Flatten each payload that has a uuid into one row. String values are not normalized."""
    return payloads.filter(all_present("login.uuid")).select(
        "user_id",
        "login.uuid",
        F.col("name.first").alias("first_name"),
        F.col("name.last").alias("last_name"),
        "email",
        "location.city",
        "location.state",
        "location.country",
        concat_with_space("location.street.number", "location.street.name").alias(
            "street"
        ),
        "location.postcode",
        parse_instant("registered.date").alias("registered_at"),
        F.col("fetched_at").alias("loaded_at"),
        "delivery_id",
    )


def get_latest_users(
    payloads: DataFrame, fields: Sequence[str] = USER_FIELDS
) -> DataFrame:
    """Return the latest record for each user, as staging would, reading only the requested fields."""
    return latest_per_key(
        flatten_users(payloads).select("user_id", *fields, *ARRIVAL_ORDER_BY),
        ["user_id"],
        ARRIVAL_ORDER_BY,
    )


def prepare_posts(feed: DataFrame) -> DataFrame:
    """Drop records without a post id and add ``body_length``, the length of the trimmed body.

    The length is computed once here so that downstream aggregations need not read or shuffle the text.
    """
    return feed.filter(all_present("post_id")).withColumn(
        "body_length", F.length(F.trim("body"))
    )


def get_earliest_posts(feed: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the earliest record for each post, as staging would, reading only the requested fields."""
    return first_per_key(
        prepare_posts(feed).select("post_id", *fields, *ARRIVAL_ORDER_BY),
        ["post_id"],
        ARRIVAL_ORDER_BY,
    )


def stage_users(warehouse: Warehouse, payloads: DataFrame) -> None:
    """Upsert the latest record for each user, assigning the ``staging_id`` surrogate key in order of first arrival."""
    table = warehouse.table(USERS_TABLE)
    with warehouse.log.step("stage_users") as step:
        updates = with_load_no(
            apply_stored_erasures(warehouse, flatten_users(payloads)), table
        )
        updates = updates.withColumn("first_arrival", F.struct(*ARRIVAL_ORDER_BY))
        step.rows_loaded = upsert_with_surrogate_key(
            table,
            updates,
            ["user_id"],
            ARRIVAL_ORDER_BY,
            "staging_id",
            ["first_arrival"],
        )


def stage_posts(warehouse: Warehouse, feed: DataFrame) -> None:
    """Append posts that are not yet in staging. Each post keeps its first version and load time."""
    table = warehouse.table(POSTS_TABLE)
    with warehouse.log.step("stage_posts") as step:
        new_posts = find_new_rows(
            table.read_if_exists(), prepare_posts(feed), ["post_id"], ARRIVAL_ORDER_BY
        )
        step.rows_loaded = table.append(
            with_load_no(apply_stored_erasures(warehouse, new_posts), table)
        )


def users_staging_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cuts: Sequence[datetime] = (datetime(2026, 3, 1),),
) -> DataFrame:
    """Upsert user payloads into staging, in batches split at the fetch times in ``cuts``. Returns all staged users."""
    warehouse = Warehouse(spark, warehouse_dir)
    for batch in split_into_batches(read_payloads(spark, data_dir), "fetched_at", cuts):
        stage_users(warehouse, batch)
    return warehouse.read(USERS_TABLE).select(
        "staging_id", "user_id", *USER_FIELDS, "loaded_at"
    )


def posts_insert_new(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    cuts: Sequence[datetime] = (datetime(2026, 3, 1, 12),),
) -> DataFrame:
    """Append new posts loaded from ``start`` up to ``end``, in batches split at ``cuts``.

    Returns all staged posts.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    for batch in split_into_batches(
        slice_batch(read_post_feed(spark, data_dir), "loaded_at", start, end),
        "loaded_at",
        cuts,
    ):
        stage_posts(warehouse, batch)
    return warehouse.read(POSTS_TABLE).select("post_id", *POST_FIELDS, "loaded_at")
