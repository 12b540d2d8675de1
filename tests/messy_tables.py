"""Generate small raw tables of edge cases: nulls, ties, duplicates, whitespace padding and boundary values.

All names, emails, phone numbers and malformed payloads are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

MICROSECOND = timedelta(microseconds=1)

NAMES = [
    "ann",
    " Bo  Ek ",
    "zef-o'kul",
    "JÜRI\N{NO-BREAK SPACE}õun",
    "\tжук",
    "r2d2 x_y",
    "",
    " ",
    "😀a b c",
    None,
]
LINE_BREAKS = ["\n", "\r", "a\r\nb"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " a ",
    "a,b",
    '"',
    'a"b',
    *LINE_BREAKS,
    "\\",
    '\\"',
    "\\N",
    "#x",
    "\N{BOM}",
    "😀",
]
PLACES = ["Alby", "alby", " Alby ", "Bree", "", None]
EMAILS = [
    "a@x.test",
    " A@X.TEST ",
    "\ta@x.test",
    "Ä@x.test",
    "ä@x.test",
    "b@c@x.test",
    "@",
    "plain",
    "",
    "  ",
    None,
]
PHONES = [None, "n/a", "12", "+9 (00) 123-45 x", "90012345"]
REGISTRATION_TIMESTAMPS = [
    "2020-03-08T02:30:00.123Z",
    "2020-01-01T00:30:00-09:30",
    "2020-01-01",
]
LOAD_TIMES = [datetime(2026, 2, 15), datetime(2026, 3, 1), datetime(2026, 3, 1, 12)]
PAYMENT_CODES = [
    "1",
    "1",
    " 1",
    "01",
    "_1",
    "",
    "1\n",
    "+1",
    "1234567890",
    'a,"b"\r\nc',
    "../x",
    "\\N",
]
PRICES = [
    Decimal(text) for text in ("0.01", "2.50", "-2.50", "19.99", "0.00", "99999999.99")
]


class RandomValueGenerator(random.Random):
    """Seeded random generator with helpers for building test data."""

    def pick(self, *choices):
        return self.choice(choices)

    def mostly(self, *choices):
        """Return a random choice, or None with 4% probability."""
        return None if self.random() < 0.04 else self.choice(choices)

    def around(self, *timestamps: datetime) -> datetime:
        """Return one of the timestamps, optionally shifted either way by a microsecond, an hour or two days."""
        offset = self.pick(
            timedelta(0),
            timedelta(0),
            MICROSECOND,
            timedelta(hours=1),
            timedelta(days=2),
        )
        return self.choice(timestamps) + offset * self.pick(1, -1)

    def numbered(self, id_column: str, rows: list[dict]) -> list[dict]:
        """Return the rows with unique IDs assigned in random order."""
        return [
            {id_column: row_id, **row}
            for row_id, row in zip(self.sample(range(-9, 9000), len(rows)), rows)
        ]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 5)

    def sparse(self, **fields) -> dict:
        """Return a JSON object with some fields randomly omitted."""
        return {name: value for name, value in fields.items() if self.random() > 0.08}


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every raw table, keyed by table name."""
    draw = RandomValueGenerator(seed)
    table_specs = {
        "taxi_trips": ("trip_id", 300, _generate_trip),
        "retail_export": ("line_no", 400, _generate_export_line),
        "order_polls": ("response_id", 150, _generate_poll_response),
        "shop_products": ("row_no", 10, _generate_product),
        "shop_stores": ("row_no", 10, _generate_store),
        "run_log": ("log_id", 200, _generate_log_entry),
        "user_payloads": ("delivery_id", 200, _generate_user_payload),
        "account_extracts": ("record_id", 60, _generate_account_record),
        "post_feed": ("delivery_id", 200, _generate_post),
        "api_responses": ("response_id", 240, _generate_api_response),
        "order_uploads": ("upload_id", 60, _generate_upload),
    }
    rows = {
        name: [generate_row(draw) for _ in range(count)]
        for name, (_, count, generate_row) in table_specs.items()
    }
    rows["retail_export"] = draw.with_copies(rows["retail_export"])
    tables = {
        name: draw.numbered(id_column, rows[name])
        for name, (id_column, _, _) in table_specs.items()
    }
    for name in ("taxi_trips", "order_polls", "post_feed"):
        tables[name] = draw.with_copies(tables[name])
    trip_ids = [trip["trip_id"] for trip in tables["taxi_trips"][:30]] + [
        10_000,
        10_001,
    ]
    tables["fare_corrections"] = draw.numbered(
        "correction_id", [_generate_fare_correction(draw, trip_ids) for _ in range(60)]
    )
    tables["customer_feed"] = draw.numbered(
        "record_id", [_generate_registration(draw) for _ in range(20)]
    )
    tables["stock_levels"] = draw.numbered(
        "level_id", [_generate_stock_level(draw) for _ in range(150)]
    )
    user_actions = [
        (1, "anonymise"),
        (2, "anonymise"),
        (2, "delete"),
        (3, "access"),
        (4, "Delete"),
        (None, "delete"),
    ]
    user_actions += [(5, "delete"), (5, "delete"), (6, None), (999, "anonymise")]
    requests = [
        {"user_id": user_id, "action": action, "requested_at": LOAD_TIMES[0]}
        for user_id, action in user_actions
    ]
    tables["erasure_requests"] = draw.numbered("request_id", requests)
    return tables


def _generate_registration(draw: RandomValueGenerator) -> dict:
    return {
        "customer_id": draw.mostly(*range(12)),
        "received_at": draw.around(
            datetime(2025, 7, 1), datetime(2026, 1, 1), datetime(2026, 6, 1)
        ),
        "customer_name": draw.choice(NAMES),
        "customer_city": draw.choice(PLACES),
        "customer_segment": draw.pick("Retail", "Unknown", None),
    }


def _generate_stock_level(draw: RandomValueGenerator) -> dict:
    stock_dates = [
        date(2016, 1, 1),
        date(2026, 1, 31),
        date(2026, 2, 1),
        date(2026, 4, 1),
    ]
    stock_dates += [date(2026, 6, 30), date(2026, 7, 1)]
    return {
        "store_no": draw.mostly(*range(5)),
        "product_id": draw.mostly("P1", "p1", " P1", "", "P2", "P3"),
        "stock_date": draw.mostly(*stock_dates),
        "quantity": draw.mostly(0, -3, 7, 2**31 - 1),
        "reported_at": draw.around(datetime(2026, 8, 1)),
    }


def _generate_trip(draw: RandomValueGenerator) -> dict:
    # The third timestamp falls in New York's daylight saving time (DST) gap.
    pickup = draw.around(
        datetime(2016, 1, 1),
        datetime(2016, 1, 18),
        datetime(2016, 3, 13, 2, 30),
        datetime(2017, 1, 1),
        datetime(1970, 1, 1),
    )
    duration = draw.pick(
        timedelta(0),
        MICROSECOND,
        timedelta(seconds=-5),
        timedelta(seconds=603.7),
        timedelta(hours=3),
    )
    return {
        "pickup_datetime": draw.mostly(pickup),
        "dropoff_datetime": draw.mostly(pickup + duration),
        "passenger_count": draw.mostly(0, 1, 6),
        "trip_distance": draw.mostly(
            0.0, 0.99, 1.0, 2.0, 5.0, 5.01, 10.0, 10.01, 50.0, 50.01
        ),
        "fare_amount": draw.mostly(
            -7.35, 0.0, 0.29, 2.49, 2.5, 8.45, 8.45, 200.0, 123456789012.34
        ),
        "total_amount": draw.mostly(-0.01, 1.15, 9.95),
        "payment_type": draw.mostly(*PAYMENT_CODES),
        "pickup_zip": draw.mostly(1, 2, 417),
        "loaded_at": pickup
        + draw.pick(
            timedelta(hours=1), timedelta(hours=24), timedelta(hours=24) + MICROSECOND
        ),
    }


def _generate_fare_correction(draw: RandomValueGenerator, trip_ids: list[int]) -> dict:
    fare = draw.pick(None, 0.0, 2.5, 8.45)
    return {
        "trip_id": draw.choice(trip_ids),
        "fare_amount": fare,
        "issued_at": draw.around(datetime(2016, 5, 1)),
    }


def _generate_export_line(draw: RandomValueGenerator) -> dict:
    base_date = draw.pick(
        date(2025, 1, 1),
        date(2025, 3, 31),
        date(2025, 12, 31),
        date(2026, 3, 8),
        date(2026, 12, 31),
    )
    return {
        "order_id": draw.pick(1, 12_345_678, draw.randrange(90)),
        "order_date": draw.mostly(base_date + timedelta(days=draw.randint(-2, 2))),
        "sold_at": draw.mostly(datetime(2026, 3, 8, draw.randrange(24), 59, 59)),
        "customer_id": draw.mostly(1, draw.randrange(-2, 25)),
        "customer_name": draw.mostly(*NAMES[:-1]),
        "customer_city": draw.mostly("Alby", "Alby", "alby"),
        "customer_segment": draw.mostly("Trade", "Trade", "Trade ", ""),
        "store_name": draw.mostly("North", "north", "", "Ｚ", "😀"),
        "store_city": draw.choice(PLACES),
        "store_region": draw.choice(PLACES),
        "product_code": draw.mostly("A1", "a1", "B2", ""),
        "product_name": draw.mostly("😀" * 100, "x" * 101, "", *"abcdefghijkÄ"),
        "product_category": draw.pick("Toys", "Toys", "toys", "Garden", "", None),
        "product_brand": draw.pick("Acme", "Acme", "Öko", "Öko", "Zed", None),
        "campaign_name": draw.mostly("Spring", "None"),
        "campaign_type": draw.mostly("none", "sale"),
        "traffic_source": draw.mostly("web", "walk-in"),
        "payment_type": draw.mostly("Card", "card", "Gift card", "Cash", ""),
        "quantity": draw.mostly(-1, 0, 1, 1, 3),
        "unit_price": draw.mostly(*PRICES),
        "total_amount": draw.mostly(*PRICES),
    }


def _generate_poll_response(draw: RandomValueGenerator) -> dict:
    def generate_order() -> dict:
        timestamps = [
            "2026-03-29T03:30:00+03:00",
            "2026-03-08T02:30:00.25Z",
            "2026-02-30T00:00:00Z",
            "2026-03-29T03:30:00",
        ]
        return {
            "order_id": draw.mostly(
                "hot", "HOT", f"o{draw.randrange(60)}", f"o{draw.randrange(60)}"
            ),
            "order_date": "2020-01-01",
            "store_id": draw.mostly(*["S1", " s1 ", "S2"] * 9, "\tS1"),
            "product_id": draw.mostly(*["P1", "p1 ", "P2"] * 9, ""),
            "quantity": draw.mostly(-1, 0, 2, 1_000_000),
            "unit_price_eur": draw.mostly(*PRICES),
            "source_updated_at": draw.mostly(*timestamps, "soon"),
        }

    return {
        "feed_id": draw.pick(1, 1, 2, 3),
        "run_id": draw.pick("r1", "r2"),
        "logical_date": date(2026, 3, 20)
        + timedelta(days=draw.pick(-1, 0, 10, 11, 16, 17, 19, 20)),
        "attempt_no": draw.pick(0, 1, 1, 2, 3, 4),
        "fetched_at": draw.around(datetime(2026, 4, 2), datetime(2026, 4, 10)),
        "http_status": draw.mostly(*[200] * 8, 201, 400, 429, 499, 500),
        "is_final": draw.mostly(True, False),
        "order_count": draw.mostly(0, 3),
        "orders": draw.mostly(
            [draw.mostly(generate_order()) for _ in range(draw.randrange(5))]
        ),
    }


def _generate_product(draw: RandomValueGenerator) -> dict:
    return {
        "product_id": draw.pick("P1", "p1", " P2", "P2", None),
        "product_name": draw.choice(NAMES),
        "category": draw.choice(PLACES),
        "base_price_eur": draw.mostly(*PRICES),
    }


def _generate_store(draw: RandomValueGenerator) -> dict:
    location = {"city": draw.choice(PLACES), "region": draw.choice(PLACES)}
    return {
        "store_id": draw.pick("S1", "s1 ", "S2", "s2", None),
        "store_name": draw.choice(NAMES),
        **location,
    }


def _generate_log_entry(draw: RandomValueGenerator) -> dict:
    day = date(2026, 3, 20) + timedelta(days=draw.randint(-1, 21))
    # Midnight in Tallinn is 22:00 UTC in winter and 21:00 UTC in summer.
    finished_at = draw.around(
        datetime(day.year, day.month, day.day, 21),
        datetime(day.year, day.month, day.day, 22),
    )
    return {
        "run_id": draw.pick("r1", "r2", "r3"),
        "feed_id": draw.pick(1, 1, 2, 4),
        "actor": draw.pick("scheduler", "Scheduler", None),
        "step_name": draw.pick(
            "build_analytics", "build_analytics", "load_orders", "BUILD_ANALYTICS"
        ),
        "logical_date": draw.mostly(day),
        "attempt_no": 1,
        "status": draw.pick("success", "success", "error", "skipped", "Error"),
        "rows_loaded": draw.pick(0, 2**31 - 1),
        "message": draw.pick(None, "two\nlines"),
        "started_at": finished_at - draw.pick(timedelta(0), MICROSECOND),
        "finished_at": finished_at,
    }


def _generate_user_payload(draw: RandomValueGenerator) -> dict:
    location = {
        "street": draw.mostly(
            {"number": draw.mostly(7), "name": draw.mostly("Elm Lane")}
        ),
        "city": draw.mostly("Alby", "Alby", " Alby"),
        "state": draw.mostly("West"),
        "country": draw.mostly(" Xland "),
        "postcode": draw.mostly("00100", "00100", "100"),
    }
    return {
        "user_id": draw.pick(1, draw.randrange(40), draw.randrange(40)),
        "fetched_at": draw.around(*LOAD_TIMES, datetime(2026, 3, 15)),
        "login": draw.mostly(
            {
                "uuid": draw.mostly(f" u{draw.randrange(40)}"),
                "username": draw.choice(NAMES),
            }
        ),
        "name": draw.mostly({"first": draw.choice(NAMES), "last": draw.choice(NAMES)}),
        "email": draw.pick(draw.choice(EMAILS), f"m{draw.randrange(30)}@x.test"),
        "phone": draw.pick(*PHONES, f"5{draw.randrange(9)}", f"6{draw.randrange(99)}"),
        "location": draw.mostly(location),
        "company": draw.mostly({"name": draw.choice(NAMES)}),
        "registered": draw.mostly({"date": draw.mostly(*REGISTRATION_TIMESTAMPS)}),
    }


def _generate_account_record(draw: RandomValueGenerator) -> dict:
    kind = draw.pick("status", "preferences", "loyalty")
    fields_by_kind = {
        "status": {
            "account_status": draw.pick("open", "Open", None),
            "source_system": draw.pick("crm", None),
        },
        "preferences": {
            "newsletter_opt_in": draw.pick(True, False, None),
            "preferred_channel": draw.pick("sms", None),
        },
        "loyalty": {
            "loyalty_tier": draw.pick("gold", None),
            "risk_level": draw.pick("low", None),
        },
    }
    updated_at = draw.pick(None, date(2026, 1, 1), date(2026, 1, 2))
    return {
        "kind": kind,
        "email": draw.choice(EMAILS),
        "updated_at": updated_at,
        **fields_by_kind[kind],
    }


def _generate_post(draw: RandomValueGenerator) -> dict:
    return {
        "post_id": draw.mostly(draw.randrange(130)),
        "user_id": draw.mostly(1, draw.randrange(50)),
        "title": draw.choice(NAMES),
        "body": draw.pick(*NAMES, " two\nlines\n"),
        "loaded_at": draw.around(*LOAD_TIMES, datetime(2026, 3, 11)),
    }


def _generate_api_response(draw: RandomValueGenerator) -> dict:
    def generate_country() -> dict:
        return draw.sparse(
            cca3=draw.mostly("XAA", "XBB", "xbb"),
            name=draw.mostly({"common": draw.choice(NAMES)}),
            capital=draw.mostly([], [None, "Second"], [" port-royal "]),
            latlng=draw.mostly([], [1.00005], [-12.34565, 179.5]),
            population=draw.mostly(0, 1, 5_000_000, 5_000_001),
            area=draw.mostly(0.44, 8, 200.995, -3.5),
            currencies=draw.mostly(
                {}, {" zzz": {"name": "mark"}, "AAA": {"name": "crown"}}, {"BBB": None}
            ),
        )

    def generate_daily_weather() -> dict:
        dates = [
            "2025-04-01",
            "2025-04-02",
            "2025-04-03",
            "2025-02-30",
            "2025-4-1",
            None,
        ]
        measure_names = [
            "temperature_2m_max",
            "temperature_2m_min",
            "precipitation_sum",
            "wind_speed_10m_max",
        ]
        readings = [-0.05, 1.15, 2, -7.26, None]
        measures = {
            name: draw.mostly(draw.choices(readings, k=draw.randint(1, 4)))
            for name in measure_names
        }
        return {
            "daily": draw.mostly(draw.sparse(time=draw.choices(dates, k=3), **measures))
        }

    coordinates = {
        "latitude": draw.mostly("1.5", "1.50000", "n/a", "12345.0"),
        "longitude": draw.mostly("-2", "+3.25"),
    }
    current_weather = draw.sparse(
        temperature_2m=draw.randrange(99) / 4, wind_speed_10m=0.05, weather_code=3
    )
    endpoint, payload = draw.pick(
        (
            "countries",
            [draw.mostly(generate_country()) for _ in range(draw.randrange(12))],
        ),
        (
            "daily",
            draw.pick(
                generate_daily_weather(),
                [generate_daily_weather(), None, generate_daily_weather()],
            ),
        ),
        (
            "position",
            draw.sparse(
                iss_position=coordinates,
                timestamp=draw.mostly(1_741_487_400 + draw.randrange(25)),
            ),
        ),
        ("current", {"current": current_weather}),
    )
    body = json.dumps(payload)
    return {
        "endpoint": endpoint,
        "fetched_at": draw.around(datetime(2025, 5, 1)),
        "region": draw.mostly("north isles", "NORTH ISLES", "öst", ""),
        "city_name": draw.mostly("Alby", "alby ", "Bree"),
        "country_code": draw.mostly("XAA", "xaa", "XBB"),
        "latitude": draw.mostly(Decimal("1.5"), Decimal("1.5"), Decimal("7")),
        "longitude": draw.mostly(Decimal("-2"), Decimal("3.25")),
        "http_status": draw.mostly(*[200] * 9, 503),
        "body": draw.mostly(
            *[body] * 20,
            f" \n{body}\n",
            body[:-1],
            body + " x",
            "null",
            "{}",
            "",
            "7",
            "<html>",
        ),
    }


def _generate_upload(draw: RandomValueGenerator) -> dict:
    separator = draw.pick(",", ";", None, "|")
    charset = draw.pick("UTF-8", "windows-1257", "Windows-1257", None)

    def generate_field(valid_values: list[str], invalid_values: list[str]) -> str:
        return draw.choice(invalid_values if draw.random() < 0.04 else valid_values)

    def generate_record() -> list[str]:
        fields = [
            generate_field(
                ["1", " +7 ", '"12"', "", "9223372036854775807"],
                ["9223372036854775808", "1.0", "1e3"],
            ),
            generate_field(
                ["2025-01-31", " 2024-02-29", '""'], ["2025-02-29", "2025-1-5"]
            ),
            *draw.choices(
                ["plain", " padded ", '"a,b;c"', '"12"" nail"', '""""', "", "Šõž"], k=5
            ),
            generate_field(["-3", "0", ""], ["2147483648", "two"]),
            generate_field(
                ["1.005", "-1.005", "7", "99999999.99"], ["99999999.995", '"1,5"']
            ),
            draw.pick("open", ""),
        ]
        return draw.pick(*[fields] * 30, fields[:-1], [*fields, "extra"], [""])

    header = ["id", " date", '"e,mail;"', "", *"efghij"]
    records = [generate_record() for _ in range(draw.randrange(4))]
    lines = [
        (";" if separator == ";" else ",").join(line) for line in [header, *records]
    ]
    line_ending = draw.pick("\n", "\r\n")
    declared_encoding = "windows-1257" if charset == "windows-1257" else "utf-8"
    actual_encoding = draw.pick(*[declared_encoding] * 8, "utf-8", "windows-1257")
    content = (line_ending.join(lines) + draw.pick("", line_ending)).encode(
        actual_encoding
    )
    return {
        "file_name": "orders.csv",
        "uploaded_at": draw.around(datetime(2026, 3, 9)),
        "charset": charset,
        "field_sep": separator,
        "content": draw.pick(*[content] * 15, b"", content + b"\x81"),
    }
