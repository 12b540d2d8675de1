"""Country mart, population density ranking and country staging table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.conditions import all_present
from martwright.functions.numbers import to_money, ratio
from martwright.functions.payloads import first_entry, parse_json
from martwright.functions.text import capitalize
from martwright.operators.changes import upsert
from martwright.operators.ranking import top_k
from martwright.operators.rows import fill_defaults, latest_per_key
from martwright.plans.weather.answers import ARRIVAL_ORDER_BY, read_responses
from martwright.warehouse import Warehouse

STAGING_TABLE = "staging.countries"
POPULOUS_THRESHOLD = 5_000_000

_COUNTRY_LIST_SCHEMA = """array<struct<
    cca3: string, name: struct<common: string>, capital: array<string>, latlng: array<double>,
    population: bigint, area: double, currencies: map<string, struct<name: string>>>>"""


def _parse_country_list() -> Column:
    return parse_json("body", _COUNTRY_LIST_SCHEMA)


def get_current_countries(answers: DataFrame) -> DataFrame:
    """Return the countries in each region's latest parseable response, with defaults and population density."""
    parsed = answers.filter(all_present("region")).select(
        "region", "loaded_at", "response_id", _parse_country_list().alias("countries")
    )
    latest = latest_per_key(
        parsed, ["region"], [all_present("countries"), "loaded_at", "response_id"]
    )
    exploded = latest.select("region", F.explode("countries").alias("country")).select(
        F.col("country.name.common").alias("country_name"),
        F.get("country.capital", 0).alias("capital"),
        "country.population",
        F.col("country.area").try_cast("bigint").alias("area_km2"),
        capitalize("region").alias("continent"),
    )
    countries = fill_defaults(
        exploded, {"country_name": "Unknown", "population": 0, "area_km2": 0}
    )
    density = F.when(F.col("area_km2") > 0, ratio("population", "area_km2")).otherwise(
        0
    )
    return countries.withColumn("density", to_money(density))


def continent_totals(countries: DataFrame) -> DataFrame:
    """Return the country count, populous country count and total population per continent."""
    return countries.groupBy("continent").agg(
        F.count("*").alias("country_count"),
        F.count_if(F.col("population") > POPULOUS_THRESHOLD).alias("populous_count"),
        F.sum("population").alias("population"),
    )


def countries_full_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the country table, publishing a populous countries view and a continent totals report."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.log.step("refresh_countries") as step:
        responses = read_responses(spark, data_dir, "countries")
        countries = warehouse.full_refresh(
            "marts.countries", get_current_countries(responses)
        )
        step.rows_loaded = warehouse.table("marts.countries").version().rows_written
        warehouse.publish_view(
            "marts.populous_countries",
            countries.filter(F.col("population") > POPULOUS_THRESHOLD),
        )
        warehouse.report("continent_totals", continent_totals(countries))
    return countries.drop("loaded_at")


def continent_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continent's country count, count of countries over five million people and total population."""
    return continent_totals(
        get_current_countries(read_responses(spark, data_dir, "countries"))
    )


def country_density_ranking(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    count: int = 20,
) -> DataFrame:
    """Overwrite and return the ranking of the ``count`` most densely populated countries across all regions."""
    tiebreakers = ["country_name", "continent", "population", "area_km2", "capital"]
    order_by = [F.desc("density"), *map(F.asc_nulls_last, tiebreakers)]
    ranking = top_k(
        get_current_countries(read_responses(spark, data_dir, "countries")),
        order_by,
        count,
        "density_rank",
    )
    return Warehouse(spark, warehouse_dir).store(
        "marts.country_density_ranking", ranking
    )


def flatten_countries(answers: DataFrame) -> DataFrame:
    """Flatten responses to one row per country entry with a code and name, taking its first capital and currency."""
    currency = first_entry("country.currencies")
    exploded = answers.select(
        "loaded_at",
        "response_id",
        F.posexplode(_parse_country_list()).alias("position", "country"),
    )
    flattened = exploded.select(
        F.col("country.cca3").alias("country_code"),
        F.col("country.name.common").alias("country_name"),
        F.get("country.capital", 0).alias("capital"),
        F.get("country.latlng", 0).try_cast("decimal(7,4)").alias("latitude"),
        F.get("country.latlng", 1).try_cast("decimal(7,4)").alias("longitude"),
        "country.population",
        F.col("country.area").try_cast("decimal(12,2)").alias("area_km2"),
        currency["key"].alias("currency_code"),
        currency["value"]["name"].alias("currency_name"),
        *ARRIVAL_ORDER_BY,
    )
    valid_countries = flattened.filter(all_present("country_code", "country_name"))
    return fill_defaults(valid_countries, {"currency_code": "", "currency_name": ""})


def stage_countries(
    warehouse: Warehouse, answers: DataFrame, name: str = STAGING_TABLE
) -> None:
    """Upsert countries by country code. Countries missing from later responses are retained."""
    table = warehouse.table(name)
    with warehouse.log.step("stage_countries") as step:
        countries = upsert(
            table.read_if_exists(),
            flatten_countries(answers),
            ["country_code"],
            ARRIVAL_ORDER_BY,
        )
        step.rows_loaded = table.replace(countries, "upsert")


def country_staging_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert all country responses into staging and return the staged countries."""
    warehouse = Warehouse(spark, warehouse_dir)
    stage_countries(warehouse, read_responses(spark, data_dir, "countries"))
    return warehouse.read(STAGING_TABLE).drop(*ARRIVAL_ORDER_BY)
