"""Tests for incremental user loads, the warehouse build and privacy. All personal data is synthetic."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from martwright.plans.users import privacy, staging
from tests.support import collect_sorted_rows, settings, write_raw_tables


def make_user(user_id, uuid, day, **fields):
    id_fields = {
        "delivery_id": day * 100 + user_id,
        "user_id": user_id,
        "login": {"uuid": uuid},
    }
    return {**id_fields, "fetched_at": datetime(2026, 3, day), **fields}


def make_post(post_id, user_id, body, day, hour=0):
    id_fields = {"delivery_id": post_id, "post_id": post_id, "user_id": user_id}
    return {**id_fields, "body": body, "loaded_at": datetime(2026, 3, day, hour)}


def test_post_batch_has_inclusive_start_and_exclusive_end(spark, tmp_path):
    data_dir = write_raw_tables(
        tmp_path, post_feed=[make_post(day, 1, "a", day) for day in (1, 2, 3)]
    )
    staged_df = staging.posts_insert_new(
        spark, data_dir, start=datetime(2026, 3, 2), end=datetime(2026, 3, 3), cuts=[]
    )
    assert collect_sorted_rows(staged_df, "post_id") == [(2,)]


def test_email_tokens_match_for_equal_normalized_emails_and_depend_on_secret(
    spark, tmp_path
):
    emails = ["ann@x.test", " ANN@x.test ", "\tann@x.test", "", None]
    data_dir = write_raw_tables(
        tmp_path,
        user_payloads=[
            make_user(user_id, "u", 1, email=email)
            for user_id, email in enumerate(emails)
        ],
    )

    def get_tokens(fake_secret):
        with settings(spark, {privacy.TOKEN_SECRET_SETTING: fake_secret}):
            privacy.masked_user_view(spark, data_dir)
        return [
            token
            for _, token in collect_sorted_rows(
                spark.table("masked_users"), "user_id", "email_token"
            )
        ]

    plain, padded, tabbed, empty, missing = get_tokens("one")
    assert (
        plain == padded
        and len({plain, tabbed, empty}) == 3
        and empty
        and missing is None
    )
    assert get_tokens("one")[0] == plain != get_tokens("two")[0]


def test_persistent_views_require_secret_and_do_not_leak_it_in_query_plans(
    spark, messy_data, warehouse
):
    with pytest.raises(ValueError):
        privacy.masked_user_view(spark, messy_data, warehouse.root, "shared")
    with settings(spark, {privacy.TOKEN_SECRET_SETTING: "made-up-secret"}):
        masked_df = privacy.masked_user_view(
            spark, messy_data, warehouse.root, "shared"
        )
    privacy.role_based_views(
        spark, messy_data, warehouse_dir=warehouse.root, namespace="shared"
    )
    persistent_view_df = spark.newSession().table("shared.masked_users")
    assert collect_sorted_rows(persistent_view_df) == collect_sorted_rows(masked_df)
    assert all(
        "made-up-secret" not in df._jdf.queryExecution().toString()
        for df in (persistent_view_df, masked_df)
    )
    assert spark.newSession().table("shared.users_for_analyst").columns == [
        "user_id",
        "city",
        "country",
    ]


def test_token_is_independent_of_email_without_secret(spark, tmp_path):
    def get_token(email):
        data_dir = write_raw_tables(
            tmp_path / email, user_payloads=[make_user(1, "u", 1, email=email)]
        )
        return privacy.masked_user_view(spark, data_dir).first().email_token

    assert get_token("ann@x.test") == get_token("bo@x.test")


@pytest.fixture
def people(tmp_path_factory):
    """Return a function that writes raw tables for three users and the given erasure requests.

    Each user's PII values contain their name, so they can be searched for in output files.
    """

    def write_tables(*requests):
        names_by_id = dict(enumerate(["deleted", "anonymous", "kept"], start=1))
        payloads = [
            make_user(
                user_id,
                f"u{user_id}",
                day,
                name={"first": name},
                email=f"{name}{day}@x.test",
            )
            | {"location": {"city": name * day, "country": "EE"}}
            for user_id, name in names_by_id.items()
            for day in (1, 2)
        ]
        accounts = [
            {"record_id": user_id, "kind": "status", "email": f" {name}1@X.test"}
            for user_id, name in names_by_id.items()
        ]
        request_rows = [
            {"request_id": request_id, "user_id": user_id, "action": action}
            for request_id, (user_id, action) in enumerate(requests)
        ]
        return write_raw_tables(
            tmp_path_factory.mktemp("people"),
            user_payloads=payloads,
            post_feed=[
                make_post(user_id, user_id, name, 3)
                for user_id, name in names_by_id.items()
            ],
            account_extracts=accounts,
            erasure_requests=request_rows,
        )

    return write_tables


def find_names_in_files(root_dir, exclude_prefixes=()):
    paths = [
        path
        for path in Path(root_dir).rglob("*.parquet")
        if not str(path).startswith(exclude_prefixes)
    ]
    content = " ".join(
        str(list(pq.ParquetFile(path).read().to_pydict().values())) for path in paths
    ).lower()
    return {name for name in ("deleted", "anonymous", "kept") if name in content}
