"""Daily weather per city: staging, the denormalized mart and its data quality checks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.conditions import all_present
from martwright.functions.payloads import parse_json_records
from martwright.functions.temporal import parse_date
from martwright.functions.text import title_case
from martwright.operators import checks
from martwright.operators.joins import enrich
from martwright.operators.rows import (
    split_into_batches,
    fill_defaults,
    latest_per_key,
    slice_batch,
)
from martwright.plans.weather import countries
from martwright.plans.weather.answers import ARRIVAL_ORDER_BY, read_responses
from martwright.session import run_concurrently
from martwright.warehouse import Warehouse
from martwright.warehouse.incremental import upsert_days

STAGING_TABLE = "staging.weather"
READING_KEY = ("country_code", "city_name", "observation_date")

# Staging column -> (source array field in the API response, data type).
MEASURES = {
    "temp_max_c": ("temperature_2m_max", "decimal(5,1)"),
    "temp_min_c": ("temperature_2m_min", "decimal(5,1)"),
    "precipitation_mm": ("precipitation_sum", "decimal(7,1)"),
    "wind_speed_max_kmh": ("wind_speed_10m_max", "decimal(5,1)"),
}

MART_CHECKS = [
    *[
        checks.not_null("daily_weather", column)
        for column in (*READING_KEY, "temp_max_c", "temp_min_c")
    ],
    checks.foreign_key("daily_weather", "country_code", "countries"),
    checks.unique("countries", "country_code"),
]

_MEASURE_ARRAY_FIELDS = ", ".join(
    f"{source}: array<double>" for source, _ in MEASURES.values()
)
_REPORT_SCHEMA = f"struct<daily: struct<time: array<string>, {_MEASURE_ARRAY_FIELDS}>>"


def flatten_readings(answers: DataFrame) -> DataFrame:
    """Explode the responses' parallel arrays into one row per valid date. Shorter arrays are padded with nulls."""
    array_fields = ["time", *[source for source, _ in MEASURES.values()]]
    days_per_report = F.transform(
        parse_json_records("body", _REPORT_SCHEMA),
        lambda report: F.arrays_zip(
            *[
                F.coalesce(report["daily"][name], F.array()).alias(name)
                for name in array_fields
            ]
        ),
    )
    exploded = answers.filter(all_present("country_code", "city_name")).select(
        "*", F.posexplode(F.flatten(days_per_report)).alias("position", "day")
    )
    readings = exploded.select(
        "country_code",
        "city_name",
        parse_date("day.time").alias("observation_date"),
        "latitude",
        "longitude",
        *[
            F.col("day")[source].try_cast(data_type).alias(name)
            for name, (source, data_type) in MEASURES.items()
        ],
        *ARRIVAL_ORDER_BY,
    )
    return readings.filter(all_present("observation_date"))


def reading_count() -> Column:
    """Count the valid dates in a response's ``body``, including duplicates."""
    reports = parse_json_records("body", "struct<daily: struct<time: array<string>>>")
    times = F.flatten(
        F.array_compact(F.transform(reports, lambda report: report["daily"]["time"]))
    )
    return F.array_size(F.filter(times, lambda time: parse_date(time).isNotNull()))


def stage_weather(
    warehouse: Warehouse, answers: DataFrame, name: str = STAGING_TABLE
) -> None:
    """Upsert readings into the affected date partitions, updating measures but keeping the original coordinates."""
    table = warehouse.table(name, "observation_date")
    with warehouse.log.step("stage_weather") as step:
        readings = flatten_readings(answers)
        step.rows_by_day = upsert_days(
            table,
            readings,
            READING_KEY,
            ARRIVAL_ORDER_BY,
            keep=["latitude", "longitude"],
        )


def weather_staging_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cuts: Sequence[datetime] = (datetime(2025, 5, 1),),
) -> DataFrame:
    """Upsert weather responses in batches split at the fetch times in ``cuts``, and return the staged readings."""
    warehouse = Warehouse(spark, warehouse_dir)
    for batch in split_into_batches(
        read_responses(spark, data_dir, "daily"), "loaded_at", cuts
    ):
        stage_weather(warehouse, batch)
    return warehouse.read(STAGING_TABLE).select(
        *READING_KEY, "latitude", "longitude", *MEASURES, "loaded_at"
    )


def enrich_weather_readings(
    readings: DataFrame, staged_countries: DataFrame
) -> DataFrame:
    """Drop readings without a maximum temperature and enrich the rest with normalized country attributes."""
    country_lookup = staged_countries.select(
        "country_code",
        title_case(F.trim("country_name")).alias("country_name"),
        title_case(F.trim("capital")).alias("capital"),
        "population",
        F.upper(F.trim("currency_code")).alias("currency_code"),
    )
    cleaned = fill_defaults(
        readings.filter(all_present("temp_max_c")),
        {"precipitation_mm": 0, "wind_speed_max_kmh": 0},
    )
    return enrich(cleaned, country_lookup, ["country_code"], probe=readings).select(
        "observation_date",
        "city_name",
        *country_lookup.columns,
        "temp_max_c",
        "temp_min_c",
        ((F.col("temp_max_c") + F.col("temp_min_c")) / 2)
        .cast("decimal(5,1)")
        .alias("temp_avg_c"),
        "precipitation_mm",
        "wind_speed_max_kmh",
    )


def daily_weather_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Stage new weather readings, then overwrite, validate and return the daily weather mart.

    Loads responses fetched from ``first_date`` through ``last_date``, which defaults to ``first_date``.
    With neither date, all responses are loaded. Countries are staged only if their table is empty.
    """
    last_date = last_date or first_date
    if first_date and first_date > last_date:
        raise ValueError(f"the range {first_date} to {last_date} is reversed")
    warehouse = Warehouse(spark, warehouse_dir)
    end_exclusive = last_date + timedelta(days=1) if last_date else None
    responses = slice_batch(
        read_responses(spark, data_dir, "daily"), "loaded_at", first_date, end_exclusive
    )
    load_tasks = [partial(stage_weather, warehouse, responses)]
    if warehouse.table(countries.STAGING_TABLE).is_empty():
        load_tasks.append(
            partial(
                countries.stage_countries,
                warehouse,
                read_responses(spark, data_dir, "countries"),
            )
        )
    run_concurrently(spark, *load_tasks)

    staged_countries = warehouse.read(countries.STAGING_TABLE)
    mart = warehouse.store(
        "marts.daily_weather",
        enrich_weather_readings(warehouse.read(STAGING_TABLE), staged_countries),
    )
    warehouse.run_checks(
        "daily_weather_tests",
        MART_CHECKS,
        {"daily_weather": mart, "countries": staged_countries},
    )
    return mart


def weather_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row quality summary of all deduplicated readings. A null maximum temperature is a WARNING."""
    readings = flatten_readings(read_responses(spark, data_dir, "daily"))
    latest = latest_per_key(
        readings.select(*READING_KEY, "temp_max_c", "temp_min_c", *ARRIVAL_ORDER_BY),
        READING_KEY,
        ARRIVAL_ORDER_BY,
    )
    country_counts = latest.groupBy("country_code").agg(
        F.count("*").alias("readings"),
        F.count_if(F.col("temp_max_c").isNull()).alias("without_max"),
        F.count_if(F.col("temp_min_c").isNull()).alias("without_min"),
    )
    country_records = countries.flatten_countries(
        read_responses(spark, data_dir, "countries")
    )
    known_codes = country_records.select(
        "country_code", F.lit(1).alias("known")
    ).distinct()
    counts = country_counts.join(known_codes, "country_code", "full").agg(
        F.sum("readings").alias("weather_rows"),
        F.count("known").alias("countries_rows"),
        F.sum("without_max").alias("null_temperatures"),
        F.sum("without_min").alias("null_min_temperatures"),
        F.sum(F.when(F.col("known").isNull(), F.col("readings"))).alias(
            "unknown_country_rows"
        ),
    )
    return counts.fillna(0).withColumn(
        "status", F.when(F.col("null_temperatures") == 0, "OK").otherwise("WARNING")
    )
