"""Declarative data quality checks for the user warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators import checks
from martwright.operators.joins import without_match
from martwright.plans.users.erased import apply_stored_erasures
from martwright.plans.users.staging import (
    get_earliest_posts,
    flatten_users,
    get_latest_users,
    read_post_feed,
    read_payloads,
)
from martwright.session import materialize, run_concurrently
from martwright.warehouse import Warehouse

SOURCE_CHECKS = [
    checks.not_null("user_payloads", "uuid").called("raw_uuid_not_null"),
    checks.not_null("post_feed", "post_id").called("raw_post_id_not_null"),
    checks.unique("post_feed", "post_id").called("raw_post_id_unique"),
]
MODEL_CHECKS = [
    checks.unique("users", "user_key").called("user_key_unique"),
    checks.not_null("users", "email").called("user_email_not_null"),
    checks.matches("users", "email", "%@%").called("user_email_valid"),
    checks.not_null("posts", "user_id").called("post_user_not_null"),
    checks.foreign_key("posts", "user_id", "users").called("post_user_relationship"),
    checks.no_orphans("posts", "user_id", "users").called("post_no_orphans"),
    checks.not_null("posts", "body_length").called("post_body_not_null"),
]
DIMENSION_CHECKS = [
    checks.unique("dim_users", "user_key"),
    checks.not_null("dim_users", "user_key"),
    checks.unique("dim_users", "user_id"),
    checks.not_null("dim_users", "user_id"),
]
FACT_CHECKS = [
    checks.unique("fct_posts", "post_id"),
    checks.not_null("fct_posts", "post_id"),
    checks.not_null("fct_posts", "user_key"),
    checks.foreign_key("fct_posts", "user_key", "dim_users"),
]


def mart_test_suite(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate the raw and modelled users and posts, and return each check's failure count and status.

    Failing rows are stored in ``reports.user_mart_tests_failed_rows``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    payloads = read_payloads(spark, data_dir)
    feed = read_post_feed(spark, data_dir)
    users, posts = run_concurrently(
        spark,
        lambda: materialize(
            get_latest_users(payloads, ["uuid", "email"]).withColumnRenamed(
                "uuid", "user_key"
            )
        ),
        lambda: materialize(get_earliest_posts(feed, ["user_id", "body_length"])),
    )
    tables = {
        "user_payloads": payloads.select("delivery_id", "user_id", "login.uuid"),
        "post_feed": feed.select("delivery_id", "post_id"),
        "users": users,
        "posts": posts,
    }
    tables |= {
        name: apply_stored_erasures(warehouse, df)
        for name, df in tables.items()
        if "user_id" in df.columns
    }
    return warehouse.run_checks("user_mart_tests", SOURCE_CHECKS + MODEL_CHECKS, tables)


def orphan_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts whose ``user_id`` is null or matches no user. An empty result means the check passes."""
    feed = read_post_feed(spark, data_dir)
    users = flatten_users(read_payloads(spark, data_dir))
    orphans = without_match(
        get_earliest_posts(feed, ["user_id"]), users, ["user_id"], probe=feed
    )
    reason = F.when(F.col("user_id").isNull(), "null_user").otherwise("unknown_user")
    return orphans.select("post_id", "user_id", "loaded_at", reason.alias("reason"))
