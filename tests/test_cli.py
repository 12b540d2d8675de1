"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date

import pytest

from martwright import cli
from martwright.jobs import JOBS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_options_are_parsed_as_job_parameter_types():
    parse_args = cli.build_parser().parse_args
    options = parse_args(
        [
            "daily_orders_load",
            "--data-dir",
            "raw",
            "--logical-dates",
            "2026-03-23",
            "2026-03-24",
        ]
    )
    assert (options.logical_dates, options.warehouse_dir) == (
        [date(2026, 3, 23), date(2026, 3, 24)],
        None,
    )
    assert (
        parse_args(["shop_dimensions_refresh", "--data-dir", "raw", "--force"]).force
        is True
    )


def test_result_is_written_published_or_previewed(spark, messy_data, tmp_path, capsys):
    cli.main(
        [
            "top_products",
            "--data-dir",
            messy_data,
            "--count",
            "4",
            "--output",
            str(tmp_path / "top"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 4
    cli.main(
        [
            "top_products",
            "--data-dir",
            messy_data,
            "--publish",
            "analytics.top_products",
        ]
    )
    assert spark.table("analytics.top_products").count() == 10
    cli.main(["top_products", "--data-dir", messy_data, "--preview-rows", "2"])
    assert "only showing top 2 rows" in capsys.readouterr().out


def test_job_tables_are_registered_in_catalog(spark, messy_data, warehouse):
    path_args = ["--data-dir", messy_data, "--warehouse-dir", warehouse.root]
    cli.main(
        ["shop_dimensions_refresh", *path_args, "--register", "staging.shop_stores"]
    )
    assert (
        spark.table("staging.shop_stores").count()
        == warehouse.read("staging.shop_stores").count()
        > 0
    )
