"""Tests for trip medallion layers, table versioning, storage layouts, analytics and the fare model."""

from __future__ import annotations

import bisect
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path
from statistics import mean
from unittest.mock import Mock

import pytest

from martwright.plans.trips import (
    analytics,
    duckdb_sql,
    layouts,
    maintenance,
    medallion,
    publication,
)
from martwright.plans.trips.fare_model import fare_model_check
from martwright.plans.trips.model import read_trips
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    collect_sorted_rows,
    get_sample_data_dir,
    write_raw_tables,
)


def test_bronze_matches_source_and_rows_dropped_in_silver_are_reported(
    spark, messy_data, warehouse
):
    medallion.trips_medallion_gold(spark, messy_data, warehouse.root, year=2017)
    bronze_df = warehouse.read("bronze.trips")
    silver_df = warehouse.read(medallion.SILVER_TABLE)
    assert collect_sorted_rows(bronze_df) == collect_sorted_rows(
        read_trips(spark, messy_data).filter("year(pickup_datetime) = 2017")
    )
    bronze_count = bronze_df.count()
    silver_count = silver_df.count()
    assert collect_sorted_rows(warehouse.read("reports.trips_lost_in_silver")) == [
        (bronze_count, silver_count, bronze_count - silver_count)
    ]


def test_adding_airport_flag_is_idempotent_and_old_schema_stays_readable(
    spark, messy_data, warehouse
):
    for _ in range(2):
        medallion.trips_gold_airport(spark, messy_data, warehouse.root)
    silver_table = warehouse.table(medallion.SILVER_TABLE)
    assert silver_table.version_count() == 2
    assert silver_table.read().columns == [
        *silver_table.read(0).columns,
        "is_airport_trip",
    ]
    assert collect_sorted_rows(
        silver_table.read().drop("is_airport_trip")
    ) == collect_sorted_rows(silver_table.read(0))


def test_failed_merge_does_not_commit_new_version(spark, messy_data, warehouse):
    trips_df = read_trips(spark, messy_data)
    failing_corrections_df = spark.sql(
        "SELECT id AS correction_id, id AS trip_id, 1 / id AS fare_amount, 0 AS issued_at FROM range(2)"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        maintenance.maintain_trips(warehouse, trips_df, failing_corrections_df)
    history_df = maintenance.get_fare_history(
        warehouse.table(maintenance.MAINTAINED_TABLE)
    )
    assert collect_sorted_rows(history_df, "version_no", "operation") == [
        (0, "write"),
        (1, "update"),
        (2, "delete"),
    ]


def test_csv_export_has_headers_and_read_fails_on_malformed_record(
    spark, messy_data, warehouse
):
    columns = layouts.trips_format_conversion(spark, messy_data, warehouse.root).columns
    export_table = warehouse.table("exports.trips_csv")
    export_dir = Path(export_table.path, *export_table.version().folders)
    assert {
        path.read_text().partition("\n")[0] for path in export_dir.glob("*.csv")
    } == {",".join(columns)}
    # Inject a synthetic malformed record.
    (export_dir / "damaged.csv").write_text(
        ",".join(columns) + "\nseven" + "," * (len(columns) - 1)
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        export_table.read().collect()


def test_compaction_reports_fewer_files_and_same_row_count(
    spark, messy_data, warehouse
):
    trip_count = layouts.trips_compaction(spark, messy_data, warehouse.root).count()
    partition_count = len(warehouse.table("landing.trips").days())
    assert partition_count > 1
    report_rows = collect_sorted_rows(warehouse.read("reports.trips_compaction"))
    assert report_rows == [
        ("after", 1, trip_count),
        ("before", partition_count, trip_count),
    ]


def test_daily_summary_view_matches_returned_dataframe(spark, messy_data):
    summary_df = analytics.daily_trip_summary(spark, messy_data)
    assert collect_sorted_rows(
        spark.sql("SELECT * FROM gold_daily_trip_summary")
    ) == collect_sorted_rows(summary_df.drop("top_day_rank"))


def test_trips_per_class_are_reported(spark, messy_data, warehouse):
    features_df = analytics.trip_features(spark, messy_data, warehouse.root)
    assert collect_sorted_rows(
        warehouse.read("reports.trips_per_class")
    ) == collect_sorted_rows(features_df.groupBy("trip_class").count())


def test_approx_percentiles_are_observed_fares_within_rank_tolerance(spark, messy_data):
    for data_dir in (messy_data, get_sample_data_dir("sf0.1")):
        fares_by_zone = defaultdict(list)
        trips_with_fare_df = read_trips(spark, data_dir).dropna(subset="fare_amount")
        for zone, fare in collect_sorted_rows(
            trips_with_fare_df, "pickup_zip", "fare_amount"
        ):
            fares_by_zone[zone].append(fare)
        estimates = collect_sorted_rows(
            analytics.approx_fare_percentiles(spark, data_dir)
        )
        assert [row[:2] for row in estimates] == [
            (zone, len(fares)) for zone, fares in fares_by_zone.items()
        ]
        for zone, count, *percentiles in estimates:
            assert percentiles == sorted(percentiles)
            for quantile, fare in zip((0.5, 0.9, 0.99), percentiles):
                min_rank = bisect.bisect_left(fares_by_zone[zone], fare) + 1
                max_rank = bisect.bisect_right(fares_by_zone[zone], fare)
                tolerance = 0.005 * count + 1
                assert (
                    min_rank <= max_rank
                    and min_rank - tolerance <= quantile * count <= max_rank + tolerance
                )


def make_metered_trip(trip_id, month, **overrides):
    miles = trip_id % 17 + 1
    minutes = trip_id % 29 + 1
    pickup = datetime(2016, month, 1)
    timestamps = {
        "pickup_datetime": pickup,
        "dropoff_datetime": pickup + timedelta(minutes=minutes),
    }
    fare = 3 + 2 * miles + minutes / 2
    return {
        "trip_id": trip_id,
        "trip_distance": miles,
        "fare_amount": fare,
        **timestamps,
        **overrides,
    }


def test_fare_model_flags_overcharge_without_training_on_it(spark, tmp_path):
    training_trips = [make_metered_trip(trip_id, 2) for trip_id in range(200)] + [
        make_metered_trip(200, 2, fare_amount=200)
    ]
    late_dropoff = datetime(2016, 3, 1, 3, 0, 0, 1)
    holdout_trips = [make_metered_trip(300, 3)] * 2 + [
        make_metered_trip(302, 3, fare_amount=None),
        make_metered_trip(303, 3, dropoff_datetime=late_dropoff),
    ]

    def score_with_fare(fare):
        trips = [
            *training_trips,
            *holdout_trips,
            make_metered_trip(301, 3, fare_amount=fare),
        ]
        return fare_model_check(
            spark, write_raw_tables(tmp_path / str(fare), taxi_trips=trips)
        )

    overcharged_df = score_with_fare(199)
    metered_df = score_with_fare(make_metered_trip(301, 3)["fare_amount"])
    assert collect_sorted_rows(overcharged_df, "trip_id", "is_suspect") == [
        (300, False),
        (301, True),
    ]
    assert collect_sorted_rows(
        overcharged_df, "trip_id", "predicted_fare"
    ) == collect_sorted_rows(metered_df, "trip_id", "predicted_fare")
    assert all(
        abs(fare - predicted) < 0.1
        for fare, predicted in collect_sorted_rows(
            metered_df, "fare_amount", "predicted_fare"
        )
    )


def test_fare_model_returns_no_rows_without_training_trips(spark, tmp_path):
    assert fare_model_check(
        spark, write_raw_tables(tmp_path, taxi_trips=[make_metered_trip(1, 3)])
    ).isEmpty()


def test_fare_model_halves_baseline_error_on_holdout_trips(spark, warehouse):
    scored_rows = collect_sorted_rows(
        fare_model_check(spark, get_sample_data_dir("sf0.01"), warehouse.root),
        "fare_amount",
        "predicted_fare",
    )
    model_error, baseline_error = warehouse.read("reports.fare_model_errors").first()
    assert model_error == pytest.approx(
        mean(abs(fare - predicted) for fare, predicted in scored_rows)
    )
    assert model_error <= baseline_error / 2


def test_airport_metrics_use_requested_year_regardless_of_existing_silver_data(
    spark, messy_data, warehouse
):
    medallion.trips_silver(spark, messy_data, warehouse.root, year=2015)
    gold_df = medallion.trips_gold_airport(spark, messy_data, warehouse.root)
    assert_matches_sql(gold_df, messy_data, duckdb_sql.TRIPS_GOLD_AIRPORT)


def test_maintenance_resumes_after_failure_without_repeating_committed_steps(
    spark, messy_data, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            maintenance, "delete_where", Mock(side_effect=OSError("cluster lost"))
        )
        maintenance.trips_update_delete_merge(spark, messy_data, warehouse.root)
    for _ in range(2):
        maintenance.trips_update_delete_merge(spark, messy_data, warehouse.root)
    history_df = maintenance.trips_version_history(spark, messy_data, warehouse.root)
    assert_matches_sql(history_df, messy_data, duckdb_sql.TRIPS_VERSION_HISTORY)
    assert "Join" not in get_executed_plan(history_df)

    new_corrections_df = spark.sql(
        "SELECT 1L AS correction_id, -99L AS trip_id, 5D AS fare_amount, 0 AS issued_at"
    )
    table = maintenance.maintain_trips(
        warehouse, read_trips(spark, messy_data), new_corrections_df
    )
    versions = collect_sorted_rows(
        maintenance.get_fare_history(table),
        "version_no",
        "operation",
        "inserted",
        "updated",
    )
    assert versions[4:] == [(4, "merge", 1, 0)]


def test_published_layers_are_queryable_by_name_in_new_session(
    spark, messy_data, warehouse
):
    publication.catalog_publish_readback(
        spark, messy_data, warehouse.root, "raw", "clean", "served"
    )
    new_session = spark.newSession()
    table_types = [
        new_session.catalog.getTable(name).tableType
        for name in ("raw.published_trips", "clean.completed_trips")
    ]
    assert table_types == ["EXTERNAL", "VIEW"]
    assert collect_sorted_rows(
        new_session.table("raw.published_trips")
    ) == collect_sorted_rows(read_trips(spark, messy_data))
    served_trip_count = new_session.sql(
        "SELECT sum(trip_count) FROM served.daily_revenue"
    ).first()[0]
    assert served_trip_count == new_session.table("clean.completed_trips").count()
