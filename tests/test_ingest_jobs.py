"""Tests for ingesting uploads, countries, weather and positions. Malformed files and responses are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from martwright.plans.uploads.csv_orders import csv_orders_load, csv_schema_inference
from martwright.plans.weather import countries, daily, positions
from tests.support import collect_sorted_rows, write_raw_tables

CSV_HEADER = "a,b,c,d,e,f,g,h,i,j\n"
CSV_RECORD = '1, 2025-01-31 , pad ,"",K1,"12"" nail, steel",Tööriist,+2,1.005,open'


def make_upload(upload_id, text, encoding="utf-8", **fields):
    return {"upload_id": upload_id, "content": text.encode(encoding), **fields}


def answer(response_id, endpoint, payload, **fields):
    metadata = {
        "response_id": response_id,
        "endpoint": endpoint,
        "fetched_at": datetime(2025, 4, response_id, 23),
    }
    return {**metadata, "http_status": 200, "body": json.dumps(payload), **fields}


def make_country(name, population=1):
    return {"cca3": "XAA", "name": {"common": name}, "population": population}


def make_weather_response(response_id, days, max_temp, latitude=1):
    daily_series = {
        "time": [f"2025-04-0{day}" for day in days],
        "temperature_2m_max": [max_temp] * len(days),
    }
    return answer(
        response_id,
        "daily",
        {"daily": daily_series},
        city_name="Alby",
        country_code="XAA",
        latitude=latitude,
    )


def test_upload_is_fully_loaded_or_rejected_with_reason(spark, warehouse, tmp_path):
    uploads = [
        make_upload(1, CSV_HEADER + CSV_RECORD, "windows-1257", charset="windows-1257"),
        make_upload(2, CSV_HEADER + CSV_RECORD, "windows-1257", charset="UTF-8"),
        make_upload(
            3, f"{CSV_HEADER}{CSV_RECORD}\n{CSV_RECORD.replace('+2', 'two')}\n"
        ),
        make_upload(4, f"{CSV_HEADER}{CSV_RECORD},extra"),
        make_upload(5, CSV_HEADER),
    ]
    orders_df = csv_orders_load(
        spark, write_raw_tables(tmp_path, order_uploads=uploads), warehouse.root
    )
    expected_fields = (
        1,
        date(2025, 1, 31),
        " pad ",
        None,
        "K1",
        '12" nail, steel',
        "Tööriist",
        2,
        Decimal("1.01"),
        "open",
    )
    assert collect_sorted_rows(orders_df) == [(1, 1, *expected_fields)]
    assert collect_sorted_rows(
        warehouse.read("reports.refused_uploads"),
        "upload_id",
        "first_bad_record",
        "reason",
    ) == [
        (2, 0, "the file is empty or not in its declared charset"),
        (3, 2, "quantity is no int: two"),
        (4, 1, "11 fields instead of 10"),
    ]


def test_schema_inference_includes_last_record_of_large_file(spark, tmp_path):
    csv_text = (
        "id,day,note\n"
        + "1,2025-01-31, \n" * 20_000
        + "too,short\n"
        + "1.5,2025-02-28,"
    )
    inferred_schema_df = csv_schema_inference(
        spark, write_raw_tables(tmp_path, order_uploads=[make_upload(1, csv_text)])
    )
    assert collect_sorted_rows(inferred_schema_df) == [
        (1, 1, "id", "double", 20_001),
        (1, 2, "day", "date", 20_001),
        (1, 3, "note", "string", 0),
    ]


def test_country_refresh_publishes_view_report_and_log_entry(
    spark, warehouse, tmp_path
):
    valid_response = answer(
        1,
        "countries",
        [make_country("Small", 5_000_000), make_country("Large", 5_000_001)],
        region="north",
    )
    invalid_response = answer(2, "countries", {"message": "slow down"}, region="north")
    countries.countries_full_refresh(
        spark,
        write_raw_tables(tmp_path, api_responses=[valid_response, invalid_response]),
        warehouse.root,
    )
    assert collect_sorted_rows(
        spark.table("marts_populous_countries"), "country_name"
    ) == [("Large",)]
    assert collect_sorted_rows(warehouse.read("reports.continent_totals")) == [
        ("North", 2, 1, 10_000_001)
    ]
    assert ("refresh_countries", "success", 2) in collect_sorted_rows(
        warehouse.log.read(), "step_name", "status", "rows_loaded"
    )


def test_daily_runs_update_measures_but_not_coordinates_or_countries(
    spark, warehouse, tmp_path
):
    responses = [
        answer(1, "countries", [make_country("old name")]),
        make_weather_response(2, [1, 2], 5),
        make_weather_response(3, [2, 3], 6, latitude=9),
    ]
    first_data_dir = write_raw_tables(tmp_path / "first", api_responses=responses)
    second_data_dir = write_raw_tables(
        tmp_path / "second",
        api_responses=[*responses, answer(4, "countries", [make_country("new name")])],
    )
    assert (
        daily.daily_weather_mart(
            spark, first_data_dir, warehouse.root, date(2025, 4, 2)
        ).count()
        == 2
    )
    mart_df = daily.daily_weather_mart(
        spark, second_data_dir, warehouse.root, date(2025, 4, 3), date(2025, 4, 4)
    )

    assert collect_sorted_rows(mart_df, "country_name", "temp_max_c") == [
        ("Old Name", 5),
        ("Old Name", 6),
        ("Old Name", 6),
    ]
    staging_table = warehouse.table(daily.STAGING_TABLE)
    assert collect_sorted_rows(staging_table.read(), "latitude") == [(1,), (1,), (9,)]
    assert staging_table.days_changed_since(0) == {date(2025, 4, 2), date(2025, 4, 3)}
    failed_tests_df = warehouse.read("reports.daily_weather_tests").filter(
        "status = 'FAIL'"
    )
    assert collect_sorted_rows(failed_tests_df, "test_name", "failures") == [
        ("daily_weather_temp_min_c_not_null", 3)
    ]
    with pytest.raises(ValueError):
        daily.daily_weather_mart(
            spark, first_data_dir, None, date(2025, 4, 3), date(2025, 4, 2)
        )


POSITION_RESPONSE = answer(
    2,
    "position",
    {"iss_position": {"latitude": "1.5", "longitude": "-2"}, "timestamp": 0},
)


def test_late_arriving_weather_backfills_existing_position(spark, warehouse, tmp_path):
    coordinates = {"latitude": Decimal("1.5"), "longitude": -2}
    weather_responses = [
        answer(day, "current", {"current": {"temperature_2m": day}}, **coordinates)
        for day in (1, 3, 4)
    ]
    for subdir, landed_responses, expected_temp in (
        ("first", weather_responses[:1], None),
        ("second", weather_responses, 3),
    ):
        data_dir = write_raw_tables(
            tmp_path / subdir, api_responses=[POSITION_RESPONSE, *landed_responses]
        )
        readings_df = positions.position_readings_load(spark, data_dir, warehouse.root)
        assert collect_sorted_rows(readings_df, "observation_time", "temp_c") == [
            (datetime(1970, 1, 1), expected_temp)
        ]


def test_live_weather_request_uses_position_coordinates(spark, tmp_path):
    (tmp_path / "1.5000_-2.0000").write_text('{"current": {"weather_code": 61}}')
    url_template = f"{tmp_path.as_uri()}/{{latitude}}_{{longitude}}"
    readings_df = positions.position_readings_load(
        spark,
        write_raw_tables(tmp_path, api_responses=[POSITION_RESPONSE]),
        weather_url=url_template,
    )
    assert collect_sorted_rows(readings_df, "weather_code") == [(61,)]
