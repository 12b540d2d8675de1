"""Additional star schemas built from the retail export: a small one for the web shop and a wide one for campaigns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.conditions import all_present
from martwright.functions.numbers import to_money
from martwright.functions.temporal import date_key, day_name, iso_weekday
from martwright.operators.calendar import build_date_dimension_from_data
from martwright.operators.dimensional import (
    Dimension,
    StarSchema,
    add_dimension_keys,
    extract_member_variants,
)
from martwright.operators.keys import number_rows
from martwright.operators.quality import quarantine, required_fields
from martwright.plans.retail.model import CUSTOMER, LINE_ORDER_BY, PAYMENT, read_export
from martwright.session import run_concurrently
from martwright.warehouse import Warehouse

WEBSHOP_CUSTOMER = Dimension(
    "customer_key", ("customer_id",), ("customer_name", "customer_segment")
)
WEBSHOP_PRODUCT = Dimension(
    "product_key", ("product_code",), ("product_name", "product_category")
)
WEBSHOP_DIMENSIONS = {
    WEBSHOP_CUSTOMER: "webshop.dim_customer",
    WEBSHOP_PRODUCT: "webshop.dim_product",
}
WEBSHOP_MEASURES = ("quantity", "unit_price")

BRANDED_PRODUCT = Dimension(
    "product_key", ("product_name", "product_brand"), ("product_category",)
)
CAMPAIGN = Dimension(
    "campaign_key", ("campaign_name", "campaign_type", "traffic_source")
)
CAMPAIGN_DIMENSIONS = {
    CUSTOMER: "campaigns.dim_customer",
    BRANDED_PRODUCT: "campaigns.dim_product",
    CAMPAIGN: "campaigns.dim_campaign",
    PAYMENT: "campaigns.dim_payment",
}
CAMPAIGN_MEASURES = ("quantity", "unit_price", "total_amount")


def _get_required_columns(
    dimensions: Mapping[Dimension, str], measures: Sequence[str]
) -> list[str]:
    """Return the columns a valid line must have: order date, natural keys, dimension attributes and measures."""
    dimension_columns = [
        name
        for dimension in dimensions
        for name in (*dimension.natural_key, *dimension.attributes)
    ]
    return ["order_date", *dimension_columns, *measures]


WEBSHOP_REQUIRED = _get_required_columns(WEBSHOP_DIMENSIONS, WEBSHOP_MEASURES)
CAMPAIGN_REQUIRED = _get_required_columns(CAMPAIGN_DIMENSIONS, CAMPAIGN_MEASURES)


def webshop_star_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the web shop star schema, keying products by product code and deriving amounts from quantity and price.

    Returns the fact rows, numbered in order of sale, with customer segment and product category.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    export = read_export(spark, data_dir)
    valid_df = export.filter(all_present(*WEBSHOP_REQUIRED))
    sort_columns = ["order_date", "order_id", "product_code", "line_no"]
    amount = to_money(F.col("quantity") * F.col("unit_price")).alias("amount")
    lines = valid_df.select(*sort_columns, "customer_id", "quantity", amount)
    dimensions, sales, source_row_count, _ = run_concurrently(
        spark,
        partial(_write_dimensions, warehouse, valid_df, WEBSHOP_DIMENSIONS),
        partial(number_rows, lines, sort_columns, "sale_key"),
        export.count,
        partial(
            _report_rejected_lines,
            warehouse,
            "webshop_refused_lines",
            export,
            WEBSHOP_REQUIRED,
        ),
    )
    key_columns = ["sale_key", "order_date", "order_id", "customer_key", "product_key"]
    sales_with_keys = add_dimension_keys(sales, dimensions).select(
        *key_columns, "quantity", "amount"
    )
    facts = warehouse.store("webshop.fact_sales", sales_with_keys)
    tables = [*WEBSHOP_DIMENSIONS.values(), "webshop.fact_sales"]
    warehouse.report_row_counts(
        "webshop_star_rows", tables, retail_export=source_row_count
    )

    attributes = ["customer_segment", "product_category"]
    star = StarSchema(
        facts,
        {dimension.key: dimension_df for dimension, dimension_df in dimensions.items()},
    )
    return star.widen(attributes).select(
        *key_columns, *attributes, "quantity", "amount"
    )


def campaign_star_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the campaign star schema, with composite natural keys and a date dimension derived from the data.

    Returns the fact table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    export = read_export(spark, data_dir)
    valid_df = export.filter(all_present(*CAMPAIGN_REQUIRED))
    variants = extract_member_variants(
        valid_df,
        [*CAMPAIGN_DIMENSIONS, Dimension("date_key", ("order_date",))],
        LINE_ORDER_BY,
    )
    dimensions, *_ = run_concurrently(
        spark,
        partial(_write_dimensions, warehouse, variants, CAMPAIGN_DIMENSIONS),
        partial(
            warehouse.store,
            "campaigns.dim_date",
            build_date_dimension_from_data(variants, "order_date"),
        ),
        partial(
            _report_rejected_lines,
            warehouse,
            "campaign_refused_lines",
            export,
            CAMPAIGN_REQUIRED,
        ),
    )
    key_columns = [dimension.key for dimension in CAMPAIGN_DIMENSIONS]
    facts = add_dimension_keys(valid_df, dimensions).select(
        "line_no",
        date_key("order_date").alias("date_key"),
        "order_id",
        *key_columns,
        "quantity",
        "total_amount",
    )
    stored_facts = warehouse.store("campaigns.fact_sales", facts)
    tables = [
        "campaigns.dim_date",
        *CAMPAIGN_DIMENSIONS.values(),
        "campaigns.fact_sales",
    ]
    warehouse.report_row_counts("campaign_star_rows", tables)
    return stored_facts


def weekday_campaign_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count and revenue for campaign facts by weekday and campaign type."""
    facts = read_export(spark, data_dir).filter(all_present(*CAMPAIGN_REQUIRED))
    weekday_columns = [
        iso_weekday("order_date").alias("iso_weekday"),
        day_name("order_date").alias("day_name"),
    ]
    return facts.groupBy(*weekday_columns, "campaign_type").agg(
        F.count("*").alias("line_count"),
        to_money(F.sum("total_amount")).alias("revenue"),
    )


def segment_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count and revenue for campaign facts by customer segment and product category."""
    valid_df = read_export(spark, data_dir).filter(all_present(*CAMPAIGN_REQUIRED))
    product_join_key = F.struct(*BRANDED_PRODUCT.natural_key).alias("product")
    variants = extract_member_variants(
        valid_df, [CUSTOMER, BRANDED_PRODUCT], LINE_ORDER_BY
    )
    star = StarSchema(
        valid_df.select("customer_id", product_join_key, "total_amount"),
        {
            "customer_id": CUSTOMER.members(variants, LINE_ORDER_BY),
            "product": BRANDED_PRODUCT.members(variants, LINE_ORDER_BY).select(
                product_join_key, "product_category"
            ),
        },
    )
    totals = star.summarize(
        ["customer_segment", "product_category"],
        line_count=F.count("*"),
        revenue=F.sum("total_amount"),
    )
    return totals.withColumn("revenue", to_money("revenue"))


def webshop_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quantity and revenue (quantity times unit price) for web shop facts by product code."""
    valid_df = read_export(spark, data_dir).filter(all_present(*WEBSHOP_REQUIRED))
    products = WEBSHOP_PRODUCT.members(valid_df, LINE_ORDER_BY)
    star = StarSchema(
        valid_df.select("product_code", *WEBSHOP_MEASURES), {"product_code": products}
    )
    totals = star.summarize(
        ["product_code", *WEBSHOP_PRODUCT.attributes],
        total_quantity=F.sum("quantity"),
        revenue=F.sum(F.col("quantity") * F.col("unit_price")),
    )
    return totals.withColumn("revenue", to_money("revenue"))


def _write_dimensions(
    warehouse: Warehouse, source: DataFrame, tables: Mapping[Dimension, str]
) -> dict[Dimension, DataFrame]:
    def write_dimension(dimension: Dimension) -> DataFrame:
        return warehouse.store(
            tables[dimension], dimension.build(source, LINE_ORDER_BY)
        )

    return dict(
        zip(
            tables,
            run_concurrently(
                warehouse.spark,
                *[partial(write_dimension, dimension) for dimension in tables],
            ),
        )
    )


def _report_rejected_lines(
    warehouse: Warehouse, name: str, export: DataFrame, required: Sequence[str]
) -> None:
    _, rejected_df = quarantine(export, required_fields(*required))
    warehouse.report(name, rejected_df.select("line_no", "failed_rules"))
