"""Daily sales, updated incrementally from the stream of poll responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.orders.masters import refresh_masters
from martwright.plans.orders.sales import SALES_TABLE, load_polls
from martwright.streaming.file_stream import FileStream
from martwright.warehouse import Warehouse

SALES_STREAM = FileStream(
    "daily_sales", "order_polls", "response_id", "fetched_at", load_polls
)


def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Stream poll responses into sales aggregates per day, store and product, and return them.

    Each micro-batch runs the same load as the daily job, so an updated order is removed from
    its previous group and a late-arriving response cannot overwrite a newer one.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    refresh_masters(warehouse, data_dir)
    SALES_STREAM.replay(warehouse, data_dir, deliveries)
    return warehouse.read(SALES_TABLE)
