"""Tests against hand-computed results for small datasets. All people, emails and API responses are synthetic."""

from __future__ import annotations

import csv
import hashlib
import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from martwright.jobs import JOBS
from tests.support import collect_sorted_rows, write_raw_tables

MON, TUE = date(2025, 3, 31), date(2025, 4, 1)

NORTH_STORE = {"store_name": "North", "store_city": "Alby", "store_region": "N"}
SOUTH_STORE = {"store_name": "South", "store_city": "Bree", "store_region": None}
PEN_PRODUCT = {
    "product_code": "P",
    "product_name": "pen",
    "product_category": "Office",
    "product_brand": "Acme",
}
INK_PRODUCT = {
    "product_code": "I",
    "product_name": "ink",
    "product_category": "Office",
    "product_brand": None,
}
TEA_PRODUCT = {
    "product_code": "T",
    "product_name": "tea",
    "product_category": "Food",
    "product_brand": "Leaf",
}
ANN_CUSTOMER = {
    "customer_id": 1,
    "customer_name": "Ann May Lee",
    "customer_city": "Alby",
    "customer_segment": "Home",
}
BO_CUSTOMER = {
    "customer_id": 2,
    "customer_name": "Bo",
    "customer_city": "Bree",
    "customer_segment": "Firm",
}
EMAIL_CAMPAIGN = {
    "campaign_name": "Spring",
    "campaign_type": "Email",
    "traffic_source": "list",
}
ADS_CAMPAIGN = {
    "campaign_name": "Spring",
    "campaign_type": "Ads",
    "traffic_source": "search",
}


def make_export_line(
    line_no,
    order_id,
    day,
    hour,
    payment_type,
    quantity,
    amount,
    *dimensions,
    **overrides,
):
    sold_at = None if hour is None else datetime(day.year, day.month, day.day, hour, 59)
    fields = {
        "line_no": line_no,
        "order_id": order_id,
        "order_date": day,
        "sold_at": sold_at,
    }
    measures = {
        "quantity": quantity,
        "unit_price": abs(Decimal(amount) / quantity),
        "total_amount": Decimal(amount),
    }
    return {
        **fields,
        **measures,
        "payment_type": payment_type,
        **dimensions[0],
        **dimensions[1],
        **dimensions[2],
        **overrides,
    }


# Lines 1 and 2 are duplicates, 3 conflicts with its order header, 5 is a return, and 6 predates the calendar range.
EXPORT_LINES = [
    make_export_line(
        1,
        10,
        MON,
        8,
        "Card",
        2,
        "10.00",
        NORTH_STORE,
        PEN_PRODUCT,
        ANN_CUSTOMER,
        **EMAIL_CAMPAIGN,
    ),
    make_export_line(
        2,
        10,
        MON,
        8,
        "Card",
        2,
        "10.00",
        NORTH_STORE,
        PEN_PRODUCT,
        ANN_CUSTOMER,
        **EMAIL_CAMPAIGN,
    ),
    make_export_line(
        3,
        10,
        TUE,
        17,
        "Cash",
        1,
        "15.00",
        NORTH_STORE,
        INK_PRODUCT,
        ANN_CUSTOMER,
        **EMAIL_CAMPAIGN,
        customer_city="Cork",
    ),
    make_export_line(
        4,
        1234567,
        TUE,
        18,
        "Cash",
        1,
        "5.01",
        SOUTH_STORE,
        TEA_PRODUCT,
        BO_CUSTOMER,
        **ADS_CAMPAIGN,
    ),
    make_export_line(
        5,
        30,
        TUE,
        None,
        "Cash",
        -1,
        "-5.00",
        SOUTH_STORE,
        PEN_PRODUCT,
        BO_CUSTOMER,
        **ADS_CAMPAIGN,
        product_category="Gifts",
    ),
    make_export_line(
        6,
        40,
        date(2024, 12, 31),
        9,
        "Cash",
        1,
        "4.00",
        SOUTH_STORE,
        TEA_PRODUCT,
        BO_CUSTOMER,
        **EMAIL_CAMPAIGN,
    ),
]


def make_trip(trip_id, day, hour, miles, fare, zone=1):
    pickup = None if day is None else datetime(2016, 1, day, hour)
    timestamps = {
        "pickup_datetime": pickup,
        "dropoff_datetime": pickup and pickup.replace(minute=10),
    }
    measures = {"trip_distance": miles, "fare_amount": fare, "total_amount": fare}
    return {
        "trip_id": trip_id,
        **timestamps,
        **measures,
        "pickup_zip": zone,
        "loaded_at": datetime(2016, 1, 9),
    }


TRIPS = [
    make_trip(1, 1, 9, 1.99, 2.49) | {"payment_type": "1"},
    make_trip(2, 1, 9, 2.0, 10.0) | {"payment_type": "01"},
    make_trip(3, 1, 8, 50.01, 10.0),
    make_trip(4, 1, 7, 4.0, 1.0),
    make_trip(5, 8, 7, 50.0, None),
    make_trip(6, None, 0, 1.0, -3.0) | {"payment_type": "1"},
]
FARE_CORRECTIONS = [
    {
        "correction_id": correction_id,
        "trip_id": trip_id,
        "fare_amount": fare,
        "issued_at": datetime(2016, 2, 1),
    }
    for correction_id, (trip_id, fare) in enumerate(
        [(2, 7.0), (2, 1.0), (3, 9.0), (5, None)]
    )
]


def make_user_payload(user_id, day, first_name, email, city, phone=None):
    return {
        "delivery_id": 10 * day + user_id,
        "user_id": user_id,
        "fetched_at": datetime(2026, 2, day),
        "login": {"uuid": f"u{user_id}"},
        "name": {"first": first_name, "last": "o'neil"},
        "email": email,
        "phone": phone,
        "location": {"city": city, "country": "EE"},
    }


def make_post(day, post_id, user_id, body):
    load_metadata = {"delivery_id": day, "loaded_at": datetime(2026, 2, day)}
    return {**load_metadata, "post_id": post_id, "user_id": user_id, "body": body}


USER_PAYLOADS = [
    make_user_payload(1, 1, "ann", "a@x.test", "Alby"),
    make_user_payload(1, 2, "ann", "a@x.test", "Alby"),
    make_user_payload(1, 20, " ANN-li ", " A@x.test", "Bree", "12-345-678"),
    make_user_payload(2, 2, None, "b@x.test", None, "12345678"),
]
POSTS = [
    make_post(19, 1, 1, " ab "),
    make_post(20, 2, 1, "abc"),
    make_post(21, 1, 2, "x"),
    make_post(22, 3, 9, ""),
    make_post(23, 4, None, ""),
]
ACCOUNTS = [
    {
        "record_id": 1,
        "kind": "status",
        "email": "a@X.test ",
        "account_status": "active",
        "updated_at": MON,
    },
    {"record_id": 2, "kind": "status", "email": "a@x.test", "account_status": "closed"},
    {
        "record_id": 3,
        "kind": "preferences",
        "email": "\tb@x.test",
        "preferred_channel": "sms",
    },
    {
        "record_id": 4,
        "kind": "loyalty",
        "email": "b@x.test",
        "loyalty_tier": "gold",
        "updated_at": MON,
    },
    {
        "record_id": 5,
        "kind": "loyalty",
        "email": "B@x.test",
        "risk_level": "low",
        "updated_at": MON,
    },
]


def make_country(name, population, area):
    return {
        "cca3": name,
        "name": {"common": name},
        "population": population,
        "area": area,
    }


def make_daily_weather(days, max_temps, min_temps=None):
    return {
        "daily": {
            "time": list(map(str, days)),
            "temperature_2m_max": max_temps,
            "temperature_2m_min": min_temps,
        }
    }


NESTED_COUNTRY_FIELDS = {
    "capital": ["Alby", "Bree"],
    "latlng": [-1.00005, 2],
    "currencies": {"ZZZ": {"name": "Zed"}, "AAA": {}},
}
COUNTRY_RESPONSES = [
    {
        "response_id": day,
        "endpoint": "countries",
        "region": "nORTH",
        "fetched_at": datetime(2025, 4, day),
    }
    | {"http_status": 200, "body": body}
    for day, body in [
        (1, json.dumps([make_country("Old", 9, 1)])),
        (
            2,
            json.dumps(
                [
                    make_country("B", 1, 8.9),
                    make_country("A", 2, 16) | NESTED_COUNTRY_FIELDS,
                    make_country("Speck", 5_000_001, 0.9),
                    {},
                ]
            ),
        ),
        (3, json.dumps([make_country("Bad", 9, 1)]) + ',"next":1'),
    ]
]
# The second response updates one day from the first. The first also contains an invalid date.
WEATHER_RESPONSES = [
    {
        "response_id": day,
        "endpoint": "daily",
        "fetched_at": datetime(2025, 4, day),
        "http_status": 200,
    }
    | {
        "country_code": country_code,
        "city_name": city,
        "latitude": Decimal(day),
        "body": json.dumps(body),
    }
    for day, country_code, city, body in [
        (
            4,
            "A",
            "Alby",
            make_daily_weather([MON, TUE, "2025-02-30"], [1.25, 2.0, 9.0], [-0.25]),
        ),
        (5, "A", "Alby", [make_daily_weather([TUE], [None], [1.0])]),
        (6, "a", "Bree", make_daily_weather([TUE], [3.0])),
        (7, "A", "Alby", None),
    ]
]


def make_order_entry(order_id, store_id="S1", quantity=2):
    return {
        "order_id": order_id,
        "store_id": store_id,
        "product_id": "P1",
        "quantity": quantity,
        "unit_price_eur": 3,
    }


POLL_RESPONSES = [
    {
        "response_id": response_id,
        "feed_id": 1,
        "run_id": "r",
        "logical_date": day,
        "attempt_no": 1,
    }
    | {
        "fetched_at": datetime(2025, 4, 2, response_id),
        "http_status": status,
        "order_count": 5,
        "orders": orders,
    }
    for response_id, day, status, orders in [
        *[
            (
                1,
                MON,
                200,
                [
                    make_order_entry("a"),
                    make_order_entry("b", " s1", -1),
                    make_order_entry("moves"),
                    make_order_entry("incomplete", None),
                ],
            )
        ]
        * 2,
        (2, TUE, 200, [make_order_entry("moves", "S9")]),
        (3, TUE, 500, [make_order_entry("refused")]),
    ]
]
RUN_LOG_ENTRIES = [
    {
        "log_id": log_id,
        "run_id": run_id,
        "feed_id": 1,
        "step_name": "load_orders",
        "status": status,
    }
    | {"rows_loaded": log_id, "started_at": started_at, "finished_at": started_at}
    for log_id, run_id, status, started_at in [
        (3, "a", "success", datetime(2026, 3, 29, 20, 59)),
        (1, "a", "error", datetime(2026, 3, 29, 21)),
        (2, "b", "error", datetime(2026, 3, 30, 1)),
    ]
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    stock_counts = [
        (1, date(2026, 5, 31), 9),
        (1, date(2026, 5, 31), 4),
        (1, date(2026, 5, 1), 7),
    ]
    stock_counts += [
        (1, date(2026, 6, 5), None),
        (2, date(2026, 6, 30), -1),
        (2, date(2026, 7, 1), 50),
    ]
    stock_levels = [
        {
            "level_id": level_id,
            "store_no": store_no,
            "product_id": "P1",
            "stock_date": day,
            "quantity": quantity,
        }
        for level_id, (store_no, day, quantity) in enumerate(stock_counts)
    ]
    # Relative to the as-of time, one upload is exactly 30 days old and the other is in the future.
    uploads = [
        {"upload_id": month, "uploaded_at": datetime(2026, month, 11)}
        for month in (3, 4)
    ]
    return write_raw_tables(
        tmp_path_factory.mktemp("examples"),
        retail_export=EXPORT_LINES,
        taxi_trips=TRIPS,
        fare_corrections=FARE_CORRECTIONS,
        user_payloads=USER_PAYLOADS,
        post_feed=POSTS,
        account_extracts=ACCOUNTS,
        api_responses=COUNTRY_RESPONSES + WEATHER_RESPONSES,
        order_uploads=uploads,
        order_polls=POLL_RESPONSES,
        run_log=RUN_LOG_ENTRIES,
        shop_stores=[
            {"row_no": 1, "store_id": "S1"},
            {"row_no": 2, "store_id": "s1 ", "store_name": "Renamed"},
        ],
        shop_products=[{"row_no": 1, "product_id": "P1"}],
        stock_levels=stock_levels,
    )


def test_date_dimension_has_no_gaps_and_handles_iso_weeks_across_year_boundary(
    spark, data_dir
):
    columns = [
        "date_key",
        "quarter_no",
        "day_of_year",
        "iso_week",
        "day_name",
        "is_weekend",
        "is_observed",
    ]
    date_rows = collect_sorted_rows(JOBS["date_dimension"](spark, data_dir), *columns)
    assert len(date_rows) == 1 + 31 + 28 + 31 + 1
    assert [date_rows[0], date_rows[5], date_rows[6], date_rows[-1]] == [
        (20241231, 4, 366, 1, "Tuesday", False, True),
        (20250105, 1, 5, 1, "Sunday", True, False),
        (20250106, 1, 6, 2, "Monday", False, False),
        (20250401, 2, 91, 14, "Tuesday", False, True),
    ]


def test_recent_run_steps_are_ordered_by_log_id_not_timestamp(spark, data_dir):
    assert [
        row.log_id
        for row in JOBS["recent_run_steps"](spark, data_dir, count=2).collect()
    ] == [3, 2]


def test_every_data_quality_check_detects_its_injected_violation(spark, tmp_path):
    users = [
        make_user_payload(1, 1, "ann", "a@x.test", "Alby"),
        make_user_payload(2, 1, "bo", None, "Bree") | {"login": {"uuid": "u1"}},
        make_user_payload(3, 1, "cy", "c.x.test", "Cork"),
        make_user_payload(4, 1, "di", None, "Dale") | {"login": None},
    ]
    duplicate_id_posts = [
        make_post(1, 1, 1, None),
        make_post(2, 1, 9, "later"),
        make_post(3, 1, 9, "last"),
    ]
    posts = [
        *duplicate_id_posts,
        make_post(4, None, 9, "no id"),
        make_post(5, 2, 4, "no user"),
        make_post(6, 3, None, "no author"),
    ]
    report_df = JOBS["mart_test_suite"](
        spark, write_raw_tables(tmp_path, user_payloads=users, post_feed=posts)
    )
    assert dict(
        collect_sorted_rows(
            report_df.filter("status = 'FAIL'"), "test_name", "failures"
        )
    ) == {
        "raw_uuid_not_null": 1,
        "raw_post_id_not_null": 1,
        "raw_post_id_unique": 1,
        "user_key_unique": 1,
        "user_email_not_null": 1,
        "user_email_valid": 1,
        "post_user_not_null": 1,
        "post_user_relationship": 1,
        "post_no_orphans": 2,
        "post_body_not_null": 1,
    }
