"""Update, delete and merge operations on a versioned trip table, with earlier versions kept for time travel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martwright.functions.numbers import from_hundredths, hundredths
from martwright.operators.changes import (
    change_counts,
    delete_where,
    merge,
    update_where,
)
from martwright.operators.reconcile import fingerprint
from martwright.operators.rows import latest_per_key
from martwright.plans.trips.model import MAXIMUM_MILES, MINIMUM_FARE, read_trips
from martwright.sources.literals import values
from martwright.sources.raw import read_raw
from martwright.warehouse import Table, Warehouse
from martwright.warehouse.table import Watermarks

MAINTAINED_TABLE = "silver.maintained_trips"
COLUMNS = (
    "trip_id",
    "pickup_datetime",
    "dropoff_datetime",
    "trip_distance",
    "fare_amount",
    "pickup_zip",
)

_HISTORY = """
    version_no int, operation string, row_count bigint, fare_total bigint,
    inserted bigint, updated bigint, deleted bigint, unchanged bigint"""


def maintain_trips(
    warehouse: Warehouse, trips: DataFrame, corrections: DataFrame
) -> Table:
    """Write four versions: load trips, apply the minimum fare, delete trips over the distance limit, upsert corrections.

    Each version records fingerprints of its inputs as watermarks. If the trips are unchanged, a rerun resumes at
    the first incomplete step, and repeats the merge only if the corrections have changed.
    """
    table, trips = warehouse.table(MAINTAINED_TABLE), trips.select(*COLUMNS)
    fare_struct = F.struct("fare_amount")
    is_below_minimum = F.col("fare_amount") < MINIMUM_FARE

    def read_current_version() -> DataFrame:
        return table.read().withColumn("old", fare_struct)

    def write_version(operation: str, df: DataFrame, watermarks: Watermarks) -> None:
        observation = Observation()
        total_cents = F.coalesce(F.sum(hundredths("fare_amount")), F.lit(0)).alias(
            "fare_cents"
        )
        with warehouse.log.step(f"{operation}_trips") as step:
            observed_df = df.observe(
                observation, total_cents, *change_counts(F.col("old"), fare_struct)
            )
            step.rows_loaded = table.replace(
                observed_df.drop("old"), operation, watermarks, observation
            )

    steps = {
        "write": lambda: trips.distinct().withColumn(
            "old", F.when(F.lit(False), fare_struct)
        ),
        "update": lambda: update_where(
            read_current_version(),
            is_below_minimum,
            {"fare_amount": F.lit(MINIMUM_FARE)},
        ),
        "delete": lambda: delete_where(
            read_current_version(), F.col("trip_distance") > MAXIMUM_MILES
        ),
    }
    watermarks = {"trips": fingerprint(trips)}
    completed_steps = (
        table.mark("steps") if table.mark("trips") == watermarks["trips"] else 0
    )
    for step_number, (operation, build_next_version) in enumerate(
        steps.items(), start=1
    ):
        if step_number > completed_steps:
            write_version(
                operation, build_next_version(), {**watermarks, "steps": step_number}
            )

    watermarks |= {"steps": len(steps), "corrections": fingerprint(corrections)}
    if table.mark("corrections") != watermarks["corrections"]:
        latest_corrections_df = latest_per_key(
            corrections, ["trip_id"], ["issued_at", "correction_id"]
        )
        write_version(
            "merge",
            merge(
                read_current_version(),
                latest_corrections_df.select("trip_id", "fare_amount"),
                ["trip_id"],
            ),
            watermarks,
        )
    return table


def get_fare_history(table: Table) -> DataFrame:
    """Return each version's row count, fare total and change counts, using the metrics recorded at write time."""
    history, previous_row_count = [], 0
    for version in map(table.version, range(table.version_count())):
        metrics = version.marks
        row_count = version.rows_written
        inserted, updated = (
            (0, 0)
            if version.operation == "compact"
            else (metrics["inserted"], metrics["updated"])
        )
        changes = (
            inserted,
            updated,
            previous_row_count + inserted - row_count,
            row_count - inserted - updated,
        )
        history.append(
            (
                version.number,
                version.operation,
                row_count,
                metrics["fare_cents"],
                *changes,
            )
        )
        previous_row_count = row_count
    return values(table.spark, history, _HISTORY).withColumn(
        "fare_total", from_hundredths("fare_total")
    )


def trips_update_delete_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the trips, apply the minimum fare, the distance limit and the corrections, and return the result."""
    corrections_df = read_raw(spark, data_dir, "fare_corrections")
    return maintain_trips(
        Warehouse(spark, warehouse_dir), read_trips(spark, data_dir), corrections_df
    ).read()


def trips_version_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Bring the maintained trip table up to date and return its version history."""
    corrections_df = read_raw(spark, data_dir, "fare_corrections")
    return get_fare_history(
        maintain_trips(
            Warehouse(spark, warehouse_dir), read_trips(spark, data_dir), corrections_df
        )
    )
