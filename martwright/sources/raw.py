"""Schemas and readers for the raw input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.files import read_csv, read_json, read_parquet
from martwright.sources.filesystem import Folder

_READERS = {"parquet": read_parquet, "csv": read_csv, "json": read_json}

# Timestamps are in UTC, except in the two trip tables, which use the city's local time.
SCHEMAS = {
    "taxi_trips": """
        trip_id bigint, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz,
        passenger_count int, trip_distance double, fare_amount double, total_amount double,
        payment_type string, pickup_zip int, loaded_at timestamp_ntz""",
    "fare_corrections": "correction_id bigint, trip_id bigint, fare_amount double, issued_at timestamp_ntz",
    "retail_export": """
        line_no bigint, order_id bigint, order_date date, sold_at timestamp_ntz,
        customer_id bigint, customer_name string, customer_city string, customer_segment string,
        store_name string, store_city string, store_region string,
        product_code string, product_name string, product_category string, product_brand string,
        campaign_name string, campaign_type string, traffic_source string, payment_type string,
        quantity int, unit_price decimal(10,2), total_amount decimal(10,2)""",
    "order_polls": """
        response_id bigint, feed_id bigint, run_id string, logical_date date, attempt_no int,
        fetched_at timestamp_ntz, http_status int, is_final boolean, order_count int,
        orders array<struct<order_id: string, order_date: string, store_id: string, product_id: string,
                            quantity: int, unit_price_eur: decimal(10,2), source_updated_at: string>>""",
    "shop_products": """
        row_no bigint, product_id string, product_name string, category string, base_price_eur decimal(10,2)""",
    "shop_stores": "row_no bigint, store_id string, store_name string, city string, region string",
    "run_log": """
        log_id bigint, run_id string, feed_id bigint, actor string, step_name string, logical_date date,
        attempt_no int, status string, rows_loaded int, message string,
        started_at timestamp_ntz, finished_at timestamp_ntz""",
    "user_payloads": """
        delivery_id bigint, user_id bigint, fetched_at timestamp_ntz,
        login struct<uuid: string, username: string>, name struct<first: string, last: string>,
        email string, phone string,
        location struct<street: struct<number: int, name: string>,
                        city: string, state: string, country: string, postcode: string>,
        company struct<name: string>, registered struct<date: string>""",
    "account_extracts": """
        record_id bigint, kind string, email string, account_status string, source_system string,
        newsletter_opt_in boolean, preferred_channel string, loyalty_tier string, risk_level string,
        updated_at date""",
    "post_feed": """
        delivery_id bigint, post_id bigint, user_id bigint, title string, body string, loaded_at timestamp_ntz""",
    "api_responses": """
        response_id bigint, endpoint string, fetched_at timestamp_ntz, region string, city_name string,
        country_code string, latitude decimal(8,4), longitude decimal(8,4), http_status int, body string""",
    "order_uploads": """
        upload_id bigint, file_name string, uploaded_at timestamp_ntz, charset string, field_sep string,
        content binary""",
    "customer_feed": """
        record_id bigint, customer_id bigint, received_at timestamp_ntz,
        customer_name string, customer_city string, customer_segment string""",
    "erasure_requests": "request_id bigint, user_id bigint, action string, requested_at timestamp_ntz",
    "stock_levels": """
        level_id bigint, store_no bigint, product_id string, stock_date date, quantity int,
        reported_at timestamp_ntz""",
}


def raw_table_exists(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether ``data_dir`` contains the table in any supported format."""
    folder = Folder(spark, data_dir)
    return any(folder.contains(f"{table}.{suffix}") for suffix in _READERS)


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table using its declared schema.

    Uses the first file or folder found in ``data_dir``, in this order: ``<table>.parquet``,
    ``<table>.csv``, ``<table>.json`` (JSON Lines).
    """
    folder = Folder(spark, data_dir)
    suffix = next(
        (suffix for suffix in _READERS if folder.contains(f"{table}.{suffix}")),
        "parquet",
    )
    return _READERS[suffix](spark, f"{data_dir}/{table}.{suffix}", SCHEMAS[table])
