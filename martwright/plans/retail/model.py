"""The retail star schema: fact filters and dimension definitions based on the export."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.conditions import all_present
from martwright.functions.temporal import temporal_literal
from martwright.functions.text import split_name
from martwright.operators.calendar import (
    build_date_dimension,
    build_time_dimension,
    time_key,
)
from martwright.operators.dimensional import Dimension, StarSchema
from martwright.sources.raw import read_raw
from martwright.warehouse import Warehouse

# Range of the date dimension. Lines dated outside it are excluded from the fact table.
FIRST_DAY = date(2025, 1, 1)
LAST_DAY = date(2026, 12, 31)

# If lines have conflicting attributes for a dimension member, the first line in the export takes precedence.
LINE_ORDER_BY = "line_no"

STORE = Dimension("store_key", ("store_name",), ("store_city", "store_region"))
PRODUCT = Dimension(
    "product_key",
    ("product_name",),
    ("product_category", "product_brand"),
    key_order=("product_category", "product_name"),
)
CUSTOMER = Dimension(
    "customer_key",
    ("customer_id",),
    ("customer_name", "customer_segment", "customer_city"),
)
PAYMENT = Dimension("payment_key", ("payment_type",))

# Warehouse layers for the star schemas loaded from the export and from normalised orders, respectively.
DIRECT_STAR = "retail"
NORMALIZED_STAR = "retail_from_orders"

FACT_TABLE = "fact_sales"
CALENDAR_TABLE = "dim_date"
DIMENSION_TABLES = {
    CUSTOMER: "dim_customer",
    PRODUCT: "dim_product",
    STORE: "dim_store",
    PAYMENT: "dim_payment",
}


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the denormalised retail export, which has one row per order line."""
    return read_raw(spark, data_dir, "retail_export")


def in_calendar() -> Column:
    """Return a predicate that checks whether ``order_date`` is within the date dimension's range."""
    return F.col("order_date").between(
        temporal_literal(FIRST_DAY), temporal_literal(LAST_DAY)
    )


def is_sale() -> Column:
    """Return a predicate for fact rows: in the date range, with non-null keys and measures. Includes product returns."""
    required_columns = (
        "store_name",
        "product_name",
        "customer_id",
        "payment_type",
        "quantity",
        "total_amount",
    )
    return in_calendar() & all_present(*required_columns)


def with_name_parts(customers: DataFrame) -> DataFrame:
    """Add ``first_name`` and ``last_name`` from ``customer_name``."""
    first_name, last_name = split_name("customer_name")
    return customers.withColumns({"first_name": first_name, "last_name": last_name})


def build_star_from_export(export: DataFrame) -> StarSchema:
    """Build the star schema as a view of the export, joined on natural keys. No prior load is required."""
    spark = export.sparkSession
    dimension_specs = {
        "customer_id": CUSTOMER,
        "product_name": PRODUCT,
        "store_name": STORE,
    }
    members = {
        key: dimension.members(export, LINE_ORDER_BY)
        for key, dimension in dimension_specs.items()
    }
    fact = export.filter(is_sale()).select(
        "line_no",
        "order_id",
        F.col("order_date").alias("full_date"),
        time_key("sold_at").alias("time_key"),
        *members,
        "payment_type",
        "quantity",
        "unit_price",
        "total_amount",
    )
    time_dimensions = {
        "full_date": build_date_dimension(spark, FIRST_DAY, LAST_DAY),
        "time_key": build_time_dimension(spark),
    }
    return StarSchema(fact, members | time_dimensions, derived=members.keys())


def read_stored_star(warehouse: Warehouse, layer: str) -> StarSchema:
    """Read the star schema stored in a warehouse layer, joined on surrogate keys."""
    table_names = {
        dimension.key: name for dimension, name in DIMENSION_TABLES.items()
    } | {"date_key": CALENDAR_TABLE}
    dimensions = {
        key: warehouse.read(f"{layer}.{name}") for key, name in table_names.items()
    }
    return StarSchema(
        warehouse.read(f"{layer}.{FACT_TABLE}"),
        {**dimensions, "time_key": build_time_dimension(warehouse.spark)},
    )


def open_star(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> StarSchema:
    """Return the star schema stored in ``star_dir`` (e.g. ``<warehouse>/retail``), or a view of the export by default.

    Stored star schemas must be requested explicitly because they may be stale, and the one
    loaded from normalised orders excludes product returns.
    """
    if star_dir is None:
        return build_star_from_export(read_export(spark, data_dir))
    root, _, layer = star_dir.rstrip("/").rpartition("/")
    return read_stored_star(Warehouse(spark, root or "."), layer)
