"""Call the country and weather APIs, land the responses as JSON files, and load staging tables from those files."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.conditions import all_present
from martwright.functions.payloads import is_json
from martwright.operators.rows import union_all
from martwright.plans.weather.countries import stage_countries
from martwright.plans.weather.daily import reading_count, stage_weather
from martwright.session import run_concurrently, materialize_as_parquet
from martwright.sources.http import (
    Source,
    fetch_with_retries,
    fetch,
    render_url,
    no_pause,
    with_response_metadata,
)
from martwright.sources.raw import read_raw
from martwright.warehouse import Warehouse

ANSWERS_TABLE = "landing.api_answers"
OUTCOMES_TABLE = "operations.api_requests"
# Only one response per request and day is landed, so these tables are separate from those that load every response.
COUNTRIES_TABLE = "extracted.countries"
WEATHER_TABLE = "extracted.weather"

PARAMETERS = {"countries": ("region",), "daily": ("country_code", "city_name")}
CITY_ATTEMPTS = 4

_COORDINATES = ("latitude", "longitude")
_ANSWER = ("response_id", "fetched_at", *_COORDINATES, "body")


def get_recorded_attempts(responses: DataFrame) -> DataFrame:
    """Return the first recorded responses per ``request`` (endpoint, date and parameters), numbered by ``turn``."""
    endpoint = F.col("endpoint")
    param_cols = [
        F.when(endpoint == name, F.col(param)).alias(param)
        for name, params in PARAMETERS.items()
        for param in params
    ]
    request = F.struct(
        endpoint, F.to_date("fetched_at").alias("request_date"), *param_cols
    ).alias("request")
    has_required_params = F.coalesce(
        *[
            F.when(endpoint == name, all_present(*params))
            for name, params in PARAMETERS.items()
        ]
    )
    attempt_no = F.row_number().over(
        Window.partitionBy("request").orderBy("fetched_at", "response_id")
    )
    attempts = responses.filter(has_required_params).select(
        request, "http_status", *_ANSWER
    )
    return attempts.withColumn("turn", attempt_no).filter(
        F.col("turn") <= CITY_ATTEMPTS
    )


def make_replay_source(attempts: DataFrame) -> Source:
    """Build a source that replays the recorded response for each attempt number, or nulls if there is none."""
    return lambda requests, attempt_no: requests.join(
        attempts.filter(F.col("turn") == attempt_no).drop("turn"), "request", "left"
    )


def make_live_source(urls: Mapping[str, str], connections: int = 8) -> Source:
    """Build a source that calls each endpoint's URL template, substituting ``{request_date}`` and its parameters."""

    def send_requests(requests: DataFrame, attempt_no: int) -> DataFrame:
        flattened = requests.select("request", "request.*")
        rendered_urls = {
            name: render_url(template, ["request_date", *PARAMETERS[name]])
            for name, template in urls.items()
        }
        url = F.coalesce(
            *[
                F.when(F.col("endpoint") == name, endpoint_url)
                for name, endpoint_url in rendered_urls.items()
            ]
        )
        responses = fetch(flattened, url, connections=connections).select(
            "request", "http_status", "body"
        )
        return responses.withColumns(
            dict.fromkeys(_COORDINATES, F.lit(None).cast("decimal(8,4)"))
        )

    return with_response_metadata(send_requests)


def extract_and_stage(
    warehouse: Warehouse,
    requests: DataFrame,
    source: Source,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Send requests with no landed response yet, then stage the responses and return the outcomes of all requests.

    A response is valid only if its body is exactly one JSON value. Region requests are not retried;
    city requests are retried until they succeed or reach ``CITY_ATTEMPTS`` attempts.
    """
    landing_table = warehouse.table(ANSWERS_TABLE, file_format="json")
    is_region = F.col("request.endpoint") == "countries"
    is_success = F.col("outcome") == "success"
    with warehouse.log.step("extract_answers") as step:
        pending = (
            requests.join(landing_table.read(), "request", "left_anti")
            if landing_table.exists()
            else requests
        )
        attempts = fetch_with_retries(
            pending, source, is_json("body"), CITY_ATTEMPTS, sleep, is_final=is_region
        )
        final_attempts = attempts.filter(F.col("outcome") != "retry").withColumnRenamed(
            "attempt_no", "attempts"
        )
        step.rows_loaded = landing_table.append(
            final_attempts.filter(is_success).select("request", "attempts", *_ANSWER)
        )

    landed = materialize_as_parquet(
        landing_table.read().join(requests, "request", "left_semi")
    )
    responses = landed.select("request", "request.*", *_ANSWER).withColumnRenamed(
        "fetched_at", "loaded_at"
    )
    record_count = F.when(
        is_region, F.coalesce(F.json_array_length("body"), F.lit(0))
    ).otherwise(reading_count())
    outcomes = union_all(
        [
            landed.withColumns(
                {
                    "outcome": F.lit("landed"),
                    "record_count": record_count.cast("bigint"),
                }
            ),
            final_attempts.filter(~is_success).select(
                "request", F.lit("failed").alias("outcome"), "attempts"
            ),
        ]
    ).select("request.*", "outcome", "attempts", "response_id", "record_count")
    outcomes_table = warehouse.table(OUTCOMES_TABLE)
    run_concurrently(
        warehouse.spark,
        partial(
            stage_countries, warehouse, responses.filter(is_region), COUNTRIES_TABLE
        ),
        partial(stage_weather, warehouse, responses.filter(~is_region), WEATHER_TABLE),
        partial(
            outcomes_table.append,
            outcomes.withColumn("run_id", F.lit(warehouse.log.run_id)),
        ),
    )
    return outcomes_table.read_written_since(outcomes_table.version().number - 1).drop(
        "run_id"
    )


def api_extract_landing(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    countries_url: str | None = None,
    weather_url: str | None = None,
    connections: int = 8,
) -> DataFrame:
    """Request countries per region and weather per city, land and stage the responses, and return each outcome.

    Calls the live APIs if both URLs are given. With neither, replays recorded responses without retry delays.
    """
    if bool(countries_url) != bool(weather_url):
        raise ValueError("a live source needs both URLs")
    attempts = materialize_as_parquet(
        get_recorded_attempts(read_raw(spark, data_dir, "api_responses"))
    )
    source = make_replay_source(attempts)
    sleep = no_pause
    if countries_url:
        source = make_live_source(
            {"countries": countries_url, "daily": weather_url}, connections
        )
        sleep = time.sleep
    requests = attempts.filter(F.col("turn") == 1).select("request")
    return extract_and_stage(Warehouse(spark, warehouse_dir), requests, source, sleep)
