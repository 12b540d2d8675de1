"""Tests for loading account files and API responses. All records and malformed files are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from unittest.mock import Mock

import pytest
from martwright.plans.weather import extraction, positions
from tests.support import collect_sorted_rows, write_raw_tables

TWO_VALID_DAYS_JSON = json.dumps(
    {"daily": {"time": ["2025-04-01", "2025-02-30", None, "2025-04-02"]}}
)


def make_api_responses(*bodies, **request_fields):
    return [
        {
            "fetched_at": datetime(2025, 4, 3),
            "http_status": 200,
            "body": body,
            **request_fields,
        }
        for body in bodies
    ]


def write_api_responses(data_dir, *response_groups):
    rows = [
        {"response_id": response_id, **row}
        for response_id, row in enumerate(
            row for group in response_groups for row in group
        )
    ]
    return write_raw_tables(data_dir, api_responses=rows)


def test_landing_loads_only_valid_json_responses_without_duplicates(
    spark, warehouse, tmp_path
):
    weather_request = {"endpoint": "daily", "country_code": "EST"}
    data_dir = write_api_responses(
        tmp_path,
        make_api_responses(
            TWO_VALID_DAYS_JSON[:-1],
            f"{TWO_VALID_DAYS_JSON} x",
            None,
            TWO_VALID_DAYS_JSON,
            city_name="fourth",
            **weather_request,
        ),
        make_api_responses(
            *["<html>"] * 4, TWO_VALID_DAYS_JSON, city_name="fifth", **weather_request
        ),
        make_api_responses(
            f"[{TWO_VALID_DAYS_JSON},\n{TWO_VALID_DAYS_JSON}]",
            city_name="array",
            **weather_request,
        ),
        make_api_responses(
            "null", TWO_VALID_DAYS_JSON, city_name="null", **weather_request
        ),
        make_api_responses(
            '[{"cca3": "EST", "name": {"common": "Estonia"}}, null]',
            endpoint="countries",
            region="north",
        ),
        make_api_responses("[", "[]", endpoint="countries", region="south"),
    )
    for _ in range(2):
        outcomes_df = extraction.api_extract_landing(spark, data_dir, warehouse.root)
        assert collect_sorted_rows(
            outcomes_df, "region", "city_name", "outcome", "attempts", "record_count"
        ) == [
            (None, "array", "landed", 1, 4),
            (None, "fifth", "failed", 4, None),
            (None, "fourth", "landed", 4, 2),
            (None, "null", "landed", 1, 0),
            ("north", None, "landed", 1, 2),
            ("south", None, "failed", 1, None),
        ]
    table_names = (
        extraction.ANSWERS_TABLE,
        extraction.WEATHER_TABLE,
        extraction.COUNTRIES_TABLE,
        extraction.OUTCOMES_TABLE,
    )
    assert [warehouse.read(name).count() for name in table_names] == [4, 4, 1, 12]


def test_live_source_overrides_recorded_responses(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(extraction, "time", Mock())
    (tmp_path / "Alby-2025-04-03").write_text(TWO_VALID_DAYS_JSON)
    requests = make_api_responses(
        None, endpoint="daily", country_code="EST", city_name="Alby"
    )
    data_dir = write_api_responses(
        tmp_path,
        requests,
        make_api_responses("[]", endpoint="countries", region="north"),
    )
    url_templates = [
        f"{tmp_path.as_uri()}/{name}"
        for name in ("{region}", "{city_name}-{request_date}")
    ]
    outcomes_df = extraction.api_extract_landing(spark, data_dir, None, *url_templates)
    assert collect_sorted_rows(outcomes_df, "city_name", "outcome", "record_count") == [
        (None, "failed", None),
        ("Alby", "landed", 2),
    ]


def test_new_positions_rewrite_only_their_date_partition(spark, warehouse, tmp_path):
    def make_position_responses(day):
        body = {
            "iss_position": {"latitude": "1.5", "longitude": "2"},
            "timestamp": 86_400 * day,
        }
        return make_api_responses(
            json.dumps(body), endpoint="position", fetched_at=datetime(2025, 4, day)
        )

    positions.position_readings_load(
        spark,
        write_api_responses(tmp_path / "first", make_position_responses(1)),
        warehouse.root,
    )
    later_data_dir = write_api_responses(
        tmp_path / "later", make_position_responses(1), make_position_responses(2)
    )
    readings_df = positions.position_readings_load(
        spark, later_data_dir, warehouse.root, fetched_since=datetime(2025, 4, 2)
    )
    assert collect_sorted_rows(readings_df, "observation_time") == [
        (datetime(1970, 1, 2),),
        (datetime(1970, 1, 3),),
    ]
    assert warehouse.table(positions.READINGS_TABLE).days_changed_since(0) == {
        date(1970, 1, 3)
    }
