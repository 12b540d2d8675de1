"""Satellite positions enriched with the weather at their coordinates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.numbers import parse_number
from martwright.functions.payloads import parse_json
from martwright.functions.temporal import from_epoch_seconds
from martwright.operators.joins import join_as_of
from martwright.operators.rows import first_per_key, latest_per_key, slice_batch
from martwright.plans.weather.answers import read_responses
from martwright.sources.http import render_url, lookup_enrich
from martwright.warehouse import Warehouse
from martwright.warehouse.incremental import LOAD_NO, with_load_no, upsert_days

READINGS_TABLE = "staging.position_readings"
COORDINATES = ("latitude", "longitude")

_POSITION_SCHEMA = "struct<iss_position: struct<latitude: string, longitude: string>, timestamp: bigint>"
_READING_SCHEMA = "struct<current: struct<temperature_2m: double, wind_speed_10m: double, weather_code: int>>"
_PARTITION_COLUMN = "observation_date"
_FETCH_ORDER_BY = ("loaded_at", "response_id")


def get_latest_positions(responses: DataFrame) -> DataFrame:
    """Return the latest parseable position for each observation time."""

    def parse_coordinate(name: str) -> Column:
        return parse_number(f"position.iss_position.{name}", "decimal(8,4)").alias(name)

    parsed = responses.select(
        *_FETCH_ORDER_BY,
        F.explode(F.array(parse_json("body", _POSITION_SCHEMA))).alias("position"),
    )
    positions = parsed.select(
        from_epoch_seconds("position.timestamp").alias("observation_time"),
        *map(parse_coordinate, COORDINATES),
        *_FETCH_ORDER_BY,
    )
    return latest_per_key(positions.dropna(), ["observation_time"], _FETCH_ORDER_BY)


def with_landed_readings(positions: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``reading``: the first weather response for a position's coordinates loaded at or after that position."""
    readings = responses.select(
        *COORDINATES,
        F.col("loaded_at").alias("answered_at"),
        "response_id",
        parse_json("body", _READING_SCHEMA).alias("reading"),
    )
    deduplicated = first_per_key(
        readings, [*COORDINATES, "answered_at"], ["response_id"]
    ).drop("response_id")
    return join_as_of(
        positions, deduplicated, COORDINATES, "loaded_at", "answered_at", forward=True
    ).drop("answered_at")


def position_readings_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    weather_url: str | None = None,
    fetched_since: datetime | None = None,
) -> DataFrame:
    """Enrich positions with weather, upsert them by observation time, and return the table.

    Weather comes from landed responses, or from ``weather_url``, a template with ``{latitude}`` and
    ``{longitude}`` placeholders. Positions without weather are kept. With ``fetched_since``, only
    positions fetched since then are loaded, and only their date partitions are rewritten.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(READINGS_TABLE, _PARTITION_COLUMN)
    with warehouse.log.step("load_position_readings") as step:
        responses = read_responses(spark, data_dir, "position")
        positions = get_latest_positions(
            slice_batch(responses, "loaded_at", fetched_since, None)
        )
        if weather_url:
            enriched = lookup_enrich(
                positions,
                render_url(weather_url, COORDINATES),
                "reading",
                _READING_SCHEMA,
            )
        else:
            enriched = with_landed_readings(
                positions, read_responses(spark, data_dir, "current")
            )
        updates = enriched.select(
            *positions.columns,
            F.col("reading.current.temperature_2m")
            .try_cast("decimal(5,1)")
            .alias("temp_c"),
            F.col("reading.current.wind_speed_10m")
            .try_cast("decimal(5,1)")
            .alias("wind_speed_kmh"),
            "reading.current.weather_code",
            F.to_date("observation_time").alias(_PARTITION_COLUMN),
        )
        # Break ties in favor of the later load, because the position's weather may have landed in the meantime.
        order_by = [*_FETCH_ORDER_BY, LOAD_NO]
        step.rows_by_day = upsert_days(
            table,
            with_load_no(updates, table),
            [_PARTITION_COLUMN, "observation_time"],
            order_by,
        )
    return table.read().drop(*order_by, _PARTITION_COLUMN)
