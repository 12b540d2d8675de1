"""Publish the trip layers as persistent tables and views in the Spark catalog."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.rows import slice_batch, union_all
from martwright.plans.trips.medallion import YEAR
from martwright.plans.trips.model import read_trips
from martwright.session import materialize
from martwright.sources.catalog import quoted, register_view
from martwright.warehouse import Warehouse

_COMPLETED_IN_YEAR_SQL = """
    SELECT * FROM {bronze}
    WHERE pickup_datetime >= TIMESTAMP_NTZ '{year:04d}-01-01'
      AND pickup_datetime < TIMESTAMP_NTZ '{next_year:04d}-01-01'
      AND fare_amount > 0 AND trip_distance > 0 AND dropoff_datetime > pickup_datetime"""
_DAILY_TOTALS_SQL = """
    SELECT to_date(pickup_datetime) AS pickup_date, count(*) AS trip_count,
           CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_revenue
    FROM {trips} GROUP BY 1"""


def publish_layers(
    warehouse: Warehouse,
    trips: DataFrame,
    table_names: Mapping[str, str],
    year: int = YEAR,
) -> None:
    """Create or replace the ``bronze`` table, the ``silver`` view over it and the ``gold`` aggregate of that view."""
    spark = warehouse.spark
    warehouse.store_in_catalog(table_names["bronze"], trips)
    silver_sql = _COMPLETED_IN_YEAR_SQL.format(
        bronze=quoted(table_names["bronze"]), year=year, next_year=year + 1
    )
    register_view(spark, table_names["silver"], silver_sql)
    warehouse.store_in_catalog(
        table_names["gold"],
        spark.sql(_DAILY_TOTALS_SQL.format(trips=quoted(table_names["silver"]))),
    )


def read_layers(spark: SparkSession, table_names: Mapping[str, str]) -> DataFrame:
    """Query each ``layer`` by its catalog name and return its daily trip count and revenue."""
    queries = {
        layer: _DAILY_TOTALS_SQL.format(trips=quoted(table_names[layer]))
        for layer in ("bronze", "silver")
    }
    queries["gold"] = f"SELECT * FROM {quoted(table_names['gold'])}"
    return union_all(
        spark.sql(query).select(F.lit(layer).alias("layer"), "*")
        for layer, query in queries.items()
    )


def catalog_publish_readback(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    bronze: str = "bronze",
    silver: str = "silver",
    gold: str = "gold",
    cuts: Sequence[datetime] = (datetime(2016, 3, 1),),
) -> DataFrame:
    """Publish the trips loaded before each cutoff in ``cuts``, then all trips.

    Returns the daily totals read back through SQL after each publication.
    ``bronze``, ``silver`` and ``gold`` are the layers' namespaces.
    """
    table_names = {
        "bronze": f"{bronze}.published_trips",
        "silver": f"{silver}.completed_trips",
        "gold": f"{gold}.daily_revenue",
    }
    warehouse = Warehouse(spark, warehouse_dir)
    trips = read_trips(spark, data_dir)
    snapshots = []
    for publication_no, cutoff in enumerate([*cuts, None], start=1):
        publish_layers(
            warehouse, slice_batch(trips, "loaded_at", None, cutoff), table_names
        )
        snapshots.append(
            materialize(
                read_layers(spark, table_names).select(
                    F.lit(publication_no).alias("publication_no"), "*"
                )
            )
        )
    return union_all(snapshots)
