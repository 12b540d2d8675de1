"""Jobs that load the retail star schema or build its dimensions individually."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.temporal import date_key
from martwright.operators.calendar import (
    build_date_dimension,
    build_date_dimension_from_data,
    time_key,
)
from martwright.operators.dimensional import Dimension, add_dimension_keys
from martwright.plans.retail.model import (
    CALENDAR_TABLE,
    CUSTOMER,
    DIMENSION_TABLES,
    DIRECT_STAR,
    FACT_TABLE,
    FIRST_DAY,
    LAST_DAY,
    LINE_ORDER_BY,
    is_sale,
    read_export,
    with_name_parts,
)
from martwright.session import run_concurrently
from martwright.sources.files import read_csv
from martwright.sources.raw import SCHEMAS
from martwright.warehouse import Warehouse

FACT_COLUMNS = (
    "line_no",
    "date_key",
    "store_key",
    "product_key",
    "customer_key",
    "payment_key",
    "quantity",
    "unit_price",
    "total_amount",
)


def write_dimensions(
    warehouse: Warehouse,
    layer: str,
    members_by_dimension: Mapping[Dimension, DataFrame],
) -> dict[Dimension, DataFrame]:
    """Overwrite the date dimension and the four other dimensions, and return those four as stored.

    Facts are joined to the stored tables so that Spark has accurate size statistics when deciding
    which to broadcast.
    """

    def write_dimension(dimension: Dimension) -> DataFrame:
        dimension_df = dimension.with_keys(members_by_dimension[dimension])
        dimension_df = (
            with_name_parts(dimension_df) if dimension is CUSTOMER else dimension_df
        )
        return warehouse.store(f"{layer}.{DIMENSION_TABLES[dimension]}", dimension_df)

    _, *dimension_dfs = run_concurrently(
        warehouse.spark,
        partial(
            warehouse.store,
            f"{layer}.{CALENDAR_TABLE}",
            build_date_dimension(warehouse.spark, FIRST_DAY, LAST_DAY),
        ),
        *[partial(write_dimension, dimension) for dimension in members_by_dimension],
    )
    return dict(zip(members_by_dimension, dimension_dfs))


def write_facts(
    warehouse: Warehouse, layer: str, keyed_sales_df: DataFrame
) -> DataFrame:
    """Overwrite the fact table, report the row counts of all six tables and return the stored facts.

    The table also includes ``order_id`` and ``time_key`` for reports that count orders or aggregate by hour.
    """
    facts_df = keyed_sales_df.withColumns(
        {"date_key": date_key("order_date"), "time_key": time_key("sold_at")}
    )
    stored_df = warehouse.store(
        f"{layer}.{FACT_TABLE}", facts_df.select(*FACT_COLUMNS, "order_id", "time_key")
    )
    table_names = [
        f"{layer}.{name}"
        for name in (CALENDAR_TABLE, *DIMENSION_TABLES.values(), FACT_TABLE)
    ]
    warehouse.report_row_counts(f"{layer}_star_rows", table_names)
    return stored_df.select(*FACT_COLUMNS)


def retail_star_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Load the export into a star schema at order line grain, and return the fact table.

    If ``csv_path`` is set, the export is read from CSV files with a header instead of ``data_dir``.
    Surrogate keys follow the sort order of the dimension members, so the load is idempotent.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.log.step("load_retail_star") as step:
        if csv_path:
            # Staging the whole file parses it only once, and also validates the columns that no dimension reads.
            export_df = warehouse.store(
                "staging.retail_export",
                read_csv(spark, csv_path, SCHEMAS["retail_export"]),
            )
        else:
            export_df = read_export(spark, data_dir)
        members_by_dimension = {
            dimension: dimension.members(export_df, LINE_ORDER_BY)
            for dimension in DIMENSION_TABLES
        }
        dimensions = write_dimensions(warehouse, DIRECT_STAR, members_by_dimension)
        facts_df = write_facts(
            warehouse,
            DIRECT_STAR,
            add_dimension_keys(export_df.filter(is_sale()), dimensions),
        )
        step.rows_loaded = (
            warehouse.table(f"{DIRECT_STAR}.{FACT_TABLE}").version().rows_written
        )
    return facts_df


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer as first exported, with first and last name and a surrogate key ordered by customer ID."""
    return with_name_parts(
        CUSTOMER.build(read_export(spark, data_dir), LINE_ORDER_BY)
    ).select(
        "customer_key",
        "customer_id",
        "first_name",
        "last_name",
        F.col("customer_segment").alias("segment"),
        F.col("customer_city").alias("city"),
    )


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous date dimension over the export's date range, flagging the days that have order lines."""
    return build_date_dimension_from_data(read_export(spark, data_dir), "order_date")
