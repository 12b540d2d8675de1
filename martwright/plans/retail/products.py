"""The snowflaked product dimension and the product catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.conditions import all_present
from martwright.functions.numbers import to_money
from martwright.operators.dimensional import (
    Dimension,
    StarSchema,
    add_dimension_keys,
    snowflake_dimension,
)
from martwright.operators.joins import enrich
from martwright.operators.keys import add_sequence_codes
from martwright.operators.reconcile import require_same_rows
from martwright.plans.retail.model import (
    LINE_ORDER_BY,
    PRODUCT,
    read_export,
    build_star_from_export,
)
from martwright.session import materialize, run_concurrently
from martwright.warehouse import Warehouse

CATEGORY = Dimension("category_key", ("category_name",))
BRAND = Dimension("brand_key", ("brand_name",))
CATALOG_CATEGORY = Dimension("category_id", ("product_category",))

SKU_PREFIX, SKU_DIGITS = "SKU-", 4


def build_flat_product_dimension(export: DataFrame) -> DataFrame:
    """Build the denormalised product dimension, with attributes renamed to match the snowflake schema."""
    column_mapping = {
        "product_category": "category_name",
        "product_brand": "brand_name",
    }
    return PRODUCT.build(export, LINE_ORDER_BY).withColumnsRenamed(column_mapping)


def store_snowflake(warehouse: Warehouse, products: DataFrame) -> DataFrame:
    """Write the product, category and brand tables, and return products joined to their category and brand."""
    normalized_products, subdimensions = snowflake_dimension(
        products, [CATEGORY, BRAND]
    )
    tables = {
        "dim_product": normalized_products,
        "dim_category": subdimensions[CATEGORY],
        "dim_brand": subdimensions[BRAND],
    }
    stored_tables = warehouse.store_all("snowflake", tables)
    with_categories = enrich(
        stored_tables["dim_product"], stored_tables["dim_category"], [CATEGORY.key]
    )
    return enrich(with_categories, stored_tables["dim_brand"], [BRAND.key])


def product_snowflake(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Normalise categories and brands into subdimensions with surrogate keys, and return each product with both."""
    products = store_snowflake(
        Warehouse(spark, warehouse_dir),
        build_flat_product_dimension(read_export(spark, data_dir)),
    )
    return products.select(
        "product_key",
        "product_name",
        "category_key",
        "category_name",
        "brand_key",
        "brand_name",
    )


def snowflake_category_weekday_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return line count and revenue per category and weekday from the snowflake schema.

    The job fails if the result differs from the same aggregation over the star schema.
    """
    export = read_export(spark, data_dir)
    product_sales = build_star_from_export(export).summarize(
        ["product_name", "day_name"],
        line_count=F.count("*"),
        revenue=F.sum("total_amount"),
    )
    products, sales = run_concurrently(
        spark,
        lambda: build_flat_product_dimension(export),
        lambda: materialize(product_sales),
    )

    def aggregate_sales(product_dimension: DataFrame) -> DataFrame:
        totals = StarSchema(sales, {"product_name": product_dimension}).summarize(
            ["category_name", "day_name"],
            line_count=F.sum("line_count"),
            revenue=F.sum("revenue"),
        )
        return totals.withColumn("revenue", to_money("revenue"))

    snowflake_sales = materialize(
        aggregate_sales(store_snowflake(Warehouse(spark, warehouse_dir), products))
    )
    require_same_rows(
        snowflake_sales,
        aggregate_sales(products),
        "the snowflake's and the star's sales",
    )
    return snowflake_sales


def product_sku_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each priced combination of product name, category and brand, with its minimum price and a SKU."""
    natural_key = ["product_name", "product_category", "product_brand"]
    priced_lines = read_export(spark, data_dir).filter(
        all_present("product_name", "product_category", "unit_price")
    )
    products = materialize(
        priced_lines.groupBy(*natural_key).agg(F.min("unit_price").alias("base_price"))
    )
    products_with_sku, categories = run_concurrently(
        spark,
        lambda: add_sequence_codes(
            products, natural_key, "sku", SKU_PREFIX, SKU_DIGITS
        ),
        lambda: CATALOG_CATEGORY.build(products),
    )
    return add_dimension_keys(products_with_sku, {CATALOG_CATEGORY: categories}).select(
        "sku",
        "product_name",
        "product_category",
        "category_id",
        "product_brand",
        "base_price",
    )
