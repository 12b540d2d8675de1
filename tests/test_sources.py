"""Tests for file, literal, catalog and HTTP sources. All URLs and malformed files are synthetic."""

from __future__ import annotations

import threading
import time
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from martwright.sources import catalog, files, http
from martwright.sources.filesystem import Folder
from martwright.sources.literals import date_series, integer_series, values
from martwright.sources.raw import read_raw
from tests.messy_tables import EDGE_CASE_TEXTS
from tests.support import collect_sorted_rows, settings


def test_read_csv_preserves_whitespace_and_parses_quoted_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'id;name\r\n1; padded \r\n2;"a;""b"""\r\n3;\r\n')
    df = files.read_csv(spark, str(tmp_path), "id int, name string", separator=";")
    assert collect_sorted_rows(df) == [(1, " padded "), (2, 'a;"b"'), (3, None)]


@pytest.mark.parametrize(
    "content", ["id,name\ntwo,b\n", "name,id\n1,2\n"], ids=["bad value", "wrong header"]
)
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        files.read_csv(spark, str(tmp_path), "id int, name string").collect()


def test_read_csv_supports_windows_1257_encoding(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("name\nŠõž\n".encode("windows-1257"))
    with settings(spark, {"spark.sql.legacy.javaCharsets": "true"}):
        assert collect_sorted_rows(
            files.read_csv(spark, str(tmp_path), "name string", encoding="windows-1257")
        ) == [("Šõž",)]


def test_read_csv_infers_types_without_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,price,day\n1,2.5,2025-01-31\n")
    assert files.read_csv(spark, str(tmp_path)).dtypes == [
        ("id", "int"),
        ("price", "double"),
        ("day", "date"),
    ]


def test_csv_export_round_trip_is_lossless(spark, tmp_path):
    records = [
        (text, 0.1 + 0.2, datetime(2016, 3, 13, 2, 30, 0, 1), text)
        for text in EDGE_CASE_TEXTS
    ]
    df = values(
        spark,
        records * 2,
        "head string, number double, time timestamp_ntz, tail string",
    )
    files.write_files(df, str(tmp_path / "csv"), "csv")
    assert collect_sorted_rows(
        files.read_csv_export(spark, str(tmp_path / "csv"), df.schema)
    ) == collect_sorted_rows(df)


def test_write_files_overwrites_only_in_overwrite_mode(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        files.write_files(spark.range(1), str(tmp_path))
    for num_rows in (3, 2):
        files.write_files(
            spark.range(num_rows), str(tmp_path / "numbers"), mode="overwrite"
        )
    assert files.read_parquet(spark, str(tmp_path / "numbers")).count() == 2


def test_read_json_returns_one_row_per_array_element(spark, tmp_path):
    (tmp_path / "a.json").write_text('[\n{"id": 1},\n{"id": 2}\n]')
    assert collect_sorted_rows(
        files.read_json(spark, str(tmp_path), "id int", whole_files=True)
    ) == [(1,), (2,)]


@pytest.mark.parametrize("table", ["shop_stores", "order_polls", "user_payloads"])
def test_json_lines_round_trip_is_lossless(spark, messy_data, tmp_path, table):
    source_df = read_raw(spark, messy_data, table)
    files.write_files(source_df, str(tmp_path / f"{table}.json"), "json")
    reloaded_df = read_raw(spark, str(tmp_path), table)
    assert (
        reloaded_df.count() == source_df.count()
        and reloaded_df.exceptAll(source_df).isEmpty()
    )


@pytest.mark.parametrize("whole_files", [False, True])
@pytest.mark.parametrize(
    "content",
    ['[{"id": 1}, {"id"', '{"id": 1} {"id": 2}', '[{"id": 1}] x', '{"id": "one"}'],
)
def test_read_json_fails_on_truncation_trailing_content_or_type_mismatch(
    spark, tmp_path, content, whole_files
):
    (tmp_path / "a.json").write_text(content)
    with pytest.raises(Exception, match="not exactly one JSON value|MALFORMED_RECORD"):
        files.read_json(spark, str(tmp_path), "id int", whole_files).collect()


def test_read_raw_supports_csv_and_json(spark, tmp_path):
    (tmp_path / "shop_stores.csv").write_text(
        "row_no,store_id,store_name,city,region\n1,S1,Depot,,\n"
    )
    (tmp_path / "user_payloads.json").write_text(
        '[{"user_id": 1, "location": {"city": "Alby"}}]'
    )
    assert collect_sorted_rows(read_raw(spark, str(tmp_path), "shop_stores")) == [
        (1, "S1", "Depot", None, None)
    ]
    assert collect_sorted_rows(
        read_raw(spark, str(tmp_path), "user_payloads"), "user_id", "location.city"
    ) == [(1, "Alby")]


def test_read_landed_json_parses_objects_and_arrays_and_skips_null_or_malformed_files(
    spark, tmp_path
):
    for i, content in enumerate(
        ['{"id": 1}', '[{"id": 2}, {"id": 3}]', "null", '{"id"', '{"id": 4} x']
    ):
        (tmp_path / f"{i}.json").write_text(content)
    paths = [str(path) for path in tmp_path.iterdir()]
    assert collect_sorted_rows(
        files.read_landed_json(spark, paths, "id int", key="id")
    ) == [(1,), (2,), (3,)]


def test_filtered_parquet_read_does_not_open_pruned_partitions(spark, tmp_path):
    df = spark.range(4).withColumn("part", F.col("id") % 2)
    files.write_files(df, str(tmp_path / "table"), partition_by=["part"])
    (tmp_path / "table/part=0/broken.parquet").write_text("not Parquet")
    odd_ids_df = files.read_parquet(
        spark, str(tmp_path / "table"), df.schema, ["id"], where=F.col("part") == 1
    )
    assert collect_sorted_rows(odd_ids_df) == [(1,), (3,)]


def test_series_are_inclusive_and_empty_for_reversed_bounds(spark):
    start_date = date(2024, 2, 28)
    end_date = date(2024, 3, 1)
    assert collect_sorted_rows(date_series(spark, start_date, end_date, "day")) == [
        (start_date,),
        (date(2024, 2, 29),),
        (end_date,),
    ]
    assert collect_sorted_rows(integer_series(spark, 3, 4, "n")) == [(3,), (4,)]
    assert (
        date_series(spark, end_date, start_date, "day").isEmpty()
        and integer_series(spark, 4, 2, "n").isEmpty()
    )


def test_republishing_replaces_views_but_requires_overwrite_mode_for_tables(spark):
    for num_rows in (3, 2):
        catalog.publish_table(
            spark.range(num_rows), "analytics.numbers", mode="overwrite"
        )
        catalog.publish_view(spark.range(num_rows), "numbers_view")
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        catalog.publish_table(spark.range(1), "analytics.numbers")
    assert (
        spark.table("analytics.numbers").count()
        == spark.table("numbers_view").count()
        == 2
    )


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("note", "õne")
    with pytest.raises(FileExistsError):
        folder.create_text("note", "two")
    assert folder.read_text("note") == "õne"


def test_fetch_returns_error_row_for_failed_request_and_continues(spark, tmp_path):
    (tmp_path / "1.json").write_text('{"a": 1}')
    requests_df = values(spark, [(1,), (2,), (None,)], "id int")
    responses_df = http.fetch(
        requests_df,
        http.render_url(f"{tmp_path.as_uri()}/{{id}}.json", ["id"]),
        connections=2,
    )
    outcomes_df = responses_df.select(
        "id", "http_status", "body", F.col("error").isNotNull()
    )
    assert collect_sorted_rows(outcomes_df) == [
        (None, None, None, True),
        (1, 200, '{"a": 1}', False),
        (2, None, None, True),
    ]


def test_fetch_runs_concurrently_and_matches_responses_to_requests(spark):
    def transport(url):
        time.sleep(0.02)
        return 200, f"{url} {threading.get_ident()}"

    responses = collect_sorted_rows(
        http.fetch(
            spark.range(100), F.col("id").cast("string"), transport, connections=4
        ),
        "id",
        "body",
    )
    assert [(request_id, body.split()[0]) for request_id, body in responses] == [
        (request_id, str(request_id)) for request_id in range(100)
    ]
    assert len({body.split()[1] for _, body in responses}) == 4


def test_retries_stop_on_success_non_retryable_status_or_max_attempts(spark):
    statuses = {
        "ok": [200],
        "missing": [404],
        "busy": [429, 200],
        "down": [503, None, 500],
    }
    requests_df = values(spark, statuses.items(), "name string, statuses array<int>")
    backoff_delays = []
    attempts_df = http.fetch_with_retries(
        requests_df,
        lambda pending_df, attempt_no: pending_df.withColumn(
            "http_status", F.col("statuses")[attempt_no - 1]
        ),
        has_payload=F.lit(True),
        sleep=backoff_delays.append,
    )
    assert backoff_delays == [1, 2]
    assert collect_sorted_rows(
        attempts_df, "name", "attempt_no", "outcome", "wait_seconds"
    ) == [
        ("busy", 1, "retry", 0),
        ("busy", 2, "success", 1),
        ("down", 1, "retry", 0),
        ("down", 2, "retry", 1),
        ("down", 3, "exhausted", 3),
        ("missing", 1, "rejected", 0),
        ("ok", 1, "success", 0),
    ]


def test_lookup_enrich_requests_each_distinct_url_once(spark, tmp_path):
    request_log_path = tmp_path / "calls"

    def transport(url):
        with request_log_path.open("a") as log:
            log.write(f"{url}\n")
        return (200, '{"size": 7}') if url.endswith("a+b") else (500, '{"size": 0}')

    df = values(spark, [("a b",), ("a b",), ("c",), (None,)], "name string")
    url = http.render_url("api?name={name}", ["name"])
    enriched_df = http.lookup_enrich(
        df, url, "answer", "struct<size: int>", transport, connections=1
    )
    assert collect_sorted_rows(enriched_df, "name", "answer.size") == [
        (None, None),
        ("a b", 7),
        ("a b", 7),
        ("c", None),
    ]
    assert enriched_df.count() == 4
    assert sorted(request_log_path.read_text().split()) == [
        "api?name=a+b",
        "api?name=c",
    ]
