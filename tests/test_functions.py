"""Tests for column expressions. All names, emails and malformed strings are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.functions import (
    conditions,
    delimited,
    masking,
    numbers,
    payloads,
    temporal,
    text,
)
from martwright.sources.literals import values


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each input to its expected output."""

    def assert_outputs(expression, cases, data_type="string"):
        input_df = values(
            spark, enumerate(cases), f"place int, value {data_type}"
        ).repartition(1)
        results = dict(input_df.select("place", expression(F.col("value"))).collect())
        assert {value: results[index] for index, value in enumerate(cases)} == cases

    return assert_outputs


def test_title_case_treats_non_alphanumerics_as_word_boundaries(check):
    cases = {
        "zef-o'kul": "Zef-O'Kul",
        "ÕUN\xa0жУК": "Õun\xa0Жук",
        "R2D2 3RD a_b": "R2d2 3rd A_B",
        "": "",
        None: None,
    }
    check(text.title_case, cases)


def test_match_key_trims_spaces_but_not_tabs(check):
    check(text.match_key, {" Ä@X ": "ä@x", "\ta": "\ta", "  ": None, None: None})


def test_squish_normalizes_unicode_whitespace(check):
    check(text.squish, {"\xa0a \t\n b ": "a b", " ": ""})


def test_split_name_splits_on_first_space(check):
    cases = {
        "A B C": ["A", "B C"],
        "Solo": ["Solo", ""],
        " Lead": ["", "Lead"],
        None: [None, None],
    }
    check(lambda name: F.array(*text.split_name(name)), cases)


def test_codes_are_zero_padded_without_truncation(check):
    check(
        lambda number: text.format_padded_code("SKU-", number, 4),
        {7: "SKU-0007", 123456: "SKU-123456"},
        "bigint",
    )


def test_short_digest_digits_only_and_safe_name(check):
    check(text.short_digest, {"abc": "90015098"})
    check(text.digits_only, {"+1 (23) ٤": "123", "n/a": None})
    check(text.safe_name, {"../a b_ö": "___a_b__"})


def test_bucketize_assigns_boundaries_to_upper_bucket_and_null_to_last(check):
    check(
        lambda value: conditions.bucketize(value, [2, 5], "abc"),
        {1.99: "a", 2.0: "b", 5.0: "c", None: "c"},
        "double",
    )
    with pytest.raises(ValueError):
        conditions.bucketize("value", [1], ["only"])


def test_ratio_rounds_half_away_from_zero_without_double_rounding(check):
    just_below_half = 5 * 10**14 - 1
    cases = {
        5 * 10**14: Decimal("0.01"),
        -(5 * 10**14): Decimal("-0.01"),
        just_below_half: Decimal("0.00"),
        None: None,
    }
    check(lambda numerator: numbers.ratio(numerator, F.lit(10**17)), cases, "bigint")
    check(
        lambda denominator: numbers.percent(F.lit(1), denominator),
        {0: None, -16: Decimal("-6.3")},
        "int",
    )


@given(
    st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(1, 10**13)), min_size=20
    )
)
def test_ratio_matches_exact_arithmetic(spark, pairs):
    amounts = [(Decimal(cents).scaleb(-2), count) for cents, count in pairs]
    result_df = values(spark, amounts, "amount decimal(18,2), count bigint").select(
        "*", numbers.ratio("amount", "count")
    )
    for amount, count, actual in result_df.collect():
        assert actual == Context(prec=60).divide(amount, count).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )


def test_hundredths_are_exact_for_small_and_large_amounts(check):
    cases = {
        0.29: 29,
        -8.45: -845,
        999999999999.99: 99999999999999,
        1234567890123456.0: 123456789012345600,
    }
    check(numbers.hundredths, cases, "double")


def test_numbers_are_parsed_strictly(check):
    check(
        lambda value: numbers.parse_number(value, "int"),
        {"+7": 7, "7.0": None, "7\n": None, "2147483648": None},
    )
    cases = {
        "1.005": Decimal("1.01"),
        "-.5": Decimal("-0.50"),
        "1e2": None,
        "1,5": None,
        "99.995": None,
    }
    check(lambda value: numbers.parse_number(value, "decimal(4,2)"), cases)


def test_dates_are_parsed_strictly(check):
    invalid_dates = ["2025-02-29", "2025-1-5", "2025", "2025-01-05T00:00", "0000-01-01"]
    check(
        temporal.parse_date,
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_dates)},
    )


def test_parse_instant_requires_time_zone_and_converts_to_utc(check):
    cases = {
        "2026-03-08T04:30:00+02:00": datetime(2026, 3, 8, 2, 30),
        "2026-03-08T02:30:00.25Z": datetime(2026, 3, 8, 2, 30, 0, 250_000),
        "2026-03-08T23:30-0130": datetime(2026, 3, 9, 1),
        **dict.fromkeys(
            ["2026-03-08T02:30:00", "2026-03-08", "2026-13-08T02:30:00Z", "now"]
        ),
    }
    check(temporal.parse_instant, cases)


def test_seconds_between_truncates_both_timestamps_to_seconds(check):
    start = temporal.temporal_literal(datetime(1969, 12, 31, 23, 59, 58, 900_000))
    cases = {
        datetime(1969, 12, 31, 23, 59, 59, 1): 1,
        datetime(1970, 1, 1, 0, 0, 0, 999_999): 2,
    }
    check(lambda end: temporal.seconds_between(start, end), cases, "timestamp_ntz")


def test_ntz_timestamps_ignore_session_time_zone_dst(check):
    check(
        temporal.hour_start,
        {datetime(2016, 3, 13, 2, 59): datetime(2016, 3, 13, 2)},
        "timestamp_ntz",
    )
    check(
        temporal.from_epoch_seconds,
        {1457836200: datetime(2016, 3, 13, 2, 30), 10**18: None},
        "bigint",
    )


def test_local_date_accounts_for_dst(check):
    cases = {
        datetime(2026, 3, 28, 21, 30): date(2026, 3, 28),
        datetime(2026, 3, 29, 21, 30): date(2026, 3, 30),
    }
    check(
        lambda timestamp: temporal.local_date(timestamp, "Europe/Tallinn"),
        cases,
        "timestamp_ntz",
    )


def test_day_and_month_names_propagate_null(check):
    check(temporal.day_name, {date(2026, 3, 1): "Sunday", None: None}, "date")
    check(temporal.month_name, {date(2026, 3, 1): "March", None: None}, "date")


def test_parse_json_returns_null_for_invalid_documents(check):
    invalid_bodies = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        "{'a': 1}",
        '[{"a": 1}]',
        "null",
        "",
        None,
    ]
    cases = {' {"b": [], "a": 1}\n': 1, **dict.fromkeys(invalid_bodies)}
    check(lambda body: payloads.parse_json(body, "struct<a: int>")["a"], cases)


def test_json_allows_only_whitespace_after_value(check):
    trailing_content_bodies = [
        '[1],"next":1',
        '[1],"complete":true} x',
        "[1],[2]",
        "[1]] x",
        "null x",
    ]
    valid_cases = dict.fromkeys(['{"a": 1}', " [1]\r\n", "null", '"text"', "1.5"], True)
    check(
        payloads.is_json,
        valid_cases
        | dict.fromkeys(
            [*trailing_content_bodies, '{"a"', "", " ", "NaN", None], False
        ),
    )
    check(
        lambda body: payloads.parse_json(body, "array<int>"),
        dict.fromkeys(trailing_content_bodies),
    )


def test_parse_json_records_accepts_object_or_array(check):
    cases = {
        '{"a": 1}': [1],
        ' [{"a": 1}, {"a": 2}]': [1, 2],
        "null": [],
        '[{"a": 1}': [],
        None: [],
    }
    check(lambda body: payloads.parse_json_records(body, "struct<a: int>")["a"], cases)


def test_first_entry_follows_document_order(check):
    cases = {'{"z": 1, "a": 2}': "z", "{}": None}
    check(
        lambda body: payloads.first_entry(
            payloads.parse_json(body, "map<string, int>")
        )["key"],
        cases,
    )


def test_masking_preserves_format(check):
    check(masking.mask_after_initial, {"😀ab": "😀**", "a": "a", "": "", None: None})
    check(
        masking.mask_email,
        {"ab@c@x.test": "a***@x.test", "plain": "p****", "@x": "@x", None: None},
    )
    check(
        masking.mask_digits,
        {"+12 (34) 5-67": "+** (*4) 5-67", "123": "123", None: None},
    )


def test_every_byte_decodes_according_to_code_page(check):
    cases = {
        bytes([byte]): bytes([byte]).decode("windows-1257", errors="ignore") or None
        for byte in range(256)
    }
    check(
        lambda content: delimited.decode_single_byte(content, "windows-1257"),
        cases,
        "binary",
    )
    check(delimited.decode_utf8, {"õ".encode(): "õ", b"\xf5": None}, "binary")


def test_split_lines_ignores_only_one_trailing_newline(check):
    check(
        delimited.split_lines,
        {"a\r\nb\n": ["a", "b"], "a\n\n": ["a", ""], "a\rb": ["a\rb"], "": None},
    )


def test_split_fields_follows_csv_quoting_rules(check):
    long_field = 'x";' * 50_000
    cases = {
        'a;"b;c";"""";"";': ["a", "b;c", '"', "", ""],
        '12" nail;a,b': ['12" nail', "a,b"],
        '"' + long_field.replace('"', '""') + '"': [long_field],
    }
    check(lambda line: delimited.split_fields(line, F.lit(";"), ",;"), cases)
