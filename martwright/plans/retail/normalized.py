"""Normalise the export into third normal form and load the retail star schema from the resulting tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.conditions import all_present
from martwright.functions.numbers import to_money
from martwright.functions.text import format_padded_code, short_digest
from martwright.operators import checks
from martwright.operators.dimensional import (
    Dimension,
    add_dimension_keys,
    extract_member_variants,
    snowflake_dimension,
)
from martwright.operators.joins import enrich, lookup_first
from martwright.operators.keys import number_rows
from martwright.operators.quality import quarantine, required_fields
from martwright.operators.reconcile import diff_rows
from martwright.plans.retail.model import (
    CUSTOMER,
    LINE_ORDER_BY,
    NORMALIZED_STAR,
    PAYMENT,
    PRODUCT,
    STORE,
    in_calendar,
    is_sale,
    read_export,
    with_name_parts,
)
from martwright.plans.retail.products import CATALOG_CATEGORY, SKU_DIGITS, SKU_PREFIX
from martwright.plans.retail.star import write_dimensions, write_facts
from martwright.session import materialize, run_concurrently, materialize_as_parquet
from martwright.warehouse import Warehouse

LAYER = "normalized"

HEADER_FIELDS = ("order_date", "customer_id", "store_name", "payment_type")
REQUIRED_FIELDS = (
    *HEADER_FIELDS,
    "product_name",
    "quantity",
    "unit_price",
    "total_amount",
)
# Payment types that have an authorisation code.
AUTHORIZED_PAYMENTS = ("Card", "Gift card")

STORES = Dimension("store_id", STORE.natural_key, STORE.attributes)
PRODUCTS = Dimension("product_id", PRODUCT.natural_key, PRODUCT.attributes)
PAYMENT_METHODS = Dimension("payment_method_id", PAYMENT.natural_key)

PRIMARY_KEYS = {
    "categories": "category_id",
    "products": "product_id",
    "stores": "store_id",
    "payment_methods": "payment_method_id",
    "customers": "customer_id",
    "addresses": "address_id",
    "order_headers": "order_key",
    "order_lines": "line_no",
    "payments": "payment_id",
}
PARENT_TABLES = {
    "products": ["categories"],
    "addresses": ["customers"],
    "order_headers": ["customers", "stores"],
    "order_lines": ["order_headers", "products"],
    "payments": ["order_headers", "payment_methods"],
}
CONSTRAINTS = [
    *[checks.unique(table, key) for table, key in PRIMARY_KEYS.items()],
    *[
        checks.foreign_key(table, PRIMARY_KEYS[parent], parent)
        for table, parents in PARENT_TABLES.items()
        for parent in parents
    ],
]


def filter_valid_lines(export: DataFrame) -> DataFrame:
    """Return the order lines that have all required fields and a positive quantity."""
    return export.filter(all_present(*REQUIRED_FIELDS) & (F.col("quantity") > 0))


def aggregate_orders(lines: DataFrame) -> DataFrame:
    """Return one row per order with its line count, total amount and the header fields from its first line."""
    return (
        lines.groupBy("order_id")
        .agg(
            F.min_by(F.struct(*HEADER_FIELDS), LINE_ORDER_BY).alias("header"),
            F.count("*").alias("line_count"),
            to_money(F.sum("total_amount")).alias("payment_amount"),
        )
        .select("order_id", "header.*", "line_count", "payment_amount")
    )


def normalize_orders(warehouse: Warehouse, export: DataFrame) -> dict[str, DataFrame]:
    """Overwrite the nine normalised tables and return the stored tables by name."""
    lines = filter_valid_lines(export)
    orders, master_tables = run_concurrently(
        warehouse.spark,
        partial(number_rows, aggregate_orders(lines), ["order_id"], "order_key"),
        partial(_write_master_tables, warehouse, export),
    )
    return master_tables | warehouse.store_all(
        LAYER, _build_order_tables(orders, lines, master_tables)
    )


def retail_normalize_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split the export into normalised tables and return the order headers joined to their payments.

    The job fails on duplicate primary keys or foreign key violations.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    export = read_export(spark, data_dir)
    tables = normalize_orders(warehouse, export)
    _, rejected = quarantine(
        export,
        required_fields(*REQUIRED_FIELDS)
        | {"quantity_positive": F.col("quantity") <= 0},
    )
    run_concurrently(
        spark,
        partial(checks.require, CONSTRAINTS, tables),
        partial(
            warehouse.report,
            "normalized_refused_lines",
            rejected.select("line_no", "failed_rules"),
        ),
        partial(
            warehouse.report_row_counts,
            "normalized_rows",
            [f"{LAYER}.{name}" for name in tables],
        ),
    )
    payments = enrich(
        tables["payments"], tables["payment_methods"], ["payment_method_id"]
    )
    return (
        tables["order_headers"]
        .join(payments, "order_key")
        .select(
            "order_key",
            "order_number",
            "order_date",
            "status",
            "customer_id",
            "store_id",
            "payment_type",
            "line_count",
            "payment_amount",
            "authorization_code",
        )
    )


def load_star_from_tables(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Load a separate retail star schema using only the normalised tables, and return the fact table.

    The source may have multiple payments per order and multiple addresses per customer.
    Only the first payment and the first primary billing address are used, to avoid join fan-out.
    """
    billing_addresses = tables["addresses"].filter(
        F.col("is_primary") & (F.col("address_type") == "billing")
    )
    cities = billing_addresses.select(
        "customer_id", "address_id", F.col("city").alias("customer_city")
    )
    sources = {
        CUSTOMER: lookup_first(
            tables["customers"], cities, ["customer_id"], ["address_id"]
        ),
        PRODUCT: enrich(tables["products"], tables["categories"], ["category_id"]),
        STORE: tables["stores"],
        PAYMENT: tables["payment_methods"],
    }
    members = {
        dimension: df.select(*dimension.natural_key, *dimension.attributes)
        for dimension, df in sources.items()
    }
    dimensions = write_dimensions(warehouse, NORMALIZED_STAR, members)

    def add_surrogate_key(
        df: DataFrame, dimension: Dimension, source_key: str
    ) -> DataFrame:
        key_map = add_dimension_keys(
            sources[dimension], {dimension: dimensions[dimension]}
        )
        return enrich(
            df,
            materialize_as_parquet(key_map.select(source_key, dimension.key)),
            [source_key],
            probe=df,
        )

    # Resolve each surrogate key on the table that holds its source key, so order lines need only two joins.
    payments = add_surrogate_key(tables["payments"], PAYMENT, "payment_method_id")
    first_payments = payments.groupBy("order_key").agg(
        F.min_by(PAYMENT.key, "payment_id").alias(PAYMENT.key)
    )
    headers = add_surrogate_key(
        tables["order_headers"].filter(in_calendar()), STORE, "store_id"
    )
    orders = add_dimension_keys(headers, {CUSTOMER: dimensions[CUSTOMER]}).join(
        first_payments, "order_key"
    )
    lines = add_surrogate_key(tables["order_lines"], PRODUCT, "product_id")
    sales = enrich(lines, orders, ["order_key"], "inner", probe=tables["order_lines"])
    return write_facts(warehouse, NORMALIZED_STAR, sales)


def star_from_normalized(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Normalise the export, load the retail star schema from those tables and return the fact table."""
    warehouse = Warehouse(spark, warehouse_dir)
    return load_star_from_tables(
        warehouse, normalize_orders(warehouse, read_export(spark, data_dir))
    )


def load_route_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts whose row counts differ between the direct load and the load from normalised orders.

    Mismatches occur where normalisation rejects a product return or replaces a line's header
    fields with those of its order.
    """
    export = read_export(spark, data_dir)
    compare_columns = [
        "order_id",
        *HEADER_FIELDS[:3],
        "product_name",
        "payment_type",
        "quantity",
        "total_amount",
    ]
    lines = filter_valid_lines(export)
    headers = aggregate_orders(lines).filter(in_calendar())
    normalized_facts = enrich(
        lines.drop(*HEADER_FIELDS), headers, ["order_id"], "inner", probe=lines
    )
    mismatches = diff_rows(
        export.filter(is_sale()).select(*compare_columns),
        normalized_facts.select(*compare_columns),
    )
    return mismatches.withColumnsRenamed(
        {"left_rows": "direct_rows", "right_rows": "normalized_rows"}
    )


def _write_master_tables(
    warehouse: Warehouse, export: DataFrame
) -> dict[str, DataFrame]:
    """Write all six master data tables from a single scan of the export."""
    variants = extract_member_variants(
        export,
        [PRODUCTS, CUSTOMER, STORES, PAYMENT_METHODS],
        LINE_ORDER_BY,
        ["unit_price"],
    )
    table_groups = run_concurrently(
        warehouse.spark,
        lambda: warehouse.store_all(LAYER, _build_product_tables(variants)),
        lambda: warehouse.store_all(LAYER, _build_customer_tables(variants)),
        lambda: warehouse.store_all(
            LAYER, {"stores": STORES.build(variants, LINE_ORDER_BY)}
        ),
        lambda: warehouse.store_all(
            LAYER, {"payment_methods": PAYMENT_METHODS.build(variants)}
        ),
    )
    return {name: table for tables in table_groups for name, table in tables.items()}


def _build_product_tables(export: DataFrame) -> dict[str, DataFrame]:
    prices = export.groupBy("product_name").agg(F.min("unit_price").alias("base_price"))
    products = PRODUCTS.with_keys(
        PRODUCTS.members(export, LINE_ORDER_BY).join(prices, "product_name")
    )
    products, subdimensions = snowflake_dimension(products, [CATALOG_CATEGORY])
    return {
        "categories": subdimensions[CATALOG_CATEGORY],
        "products": products.withColumn(
            "sku", format_padded_code(SKU_PREFIX, "product_id", SKU_DIGITS)
        ),
    }


def _build_customer_tables(export: DataFrame) -> dict[str, DataFrame]:
    customers = materialize(CUSTOMER.members(export, LINE_ORDER_BY))
    # The export provides one address per customer, so customer_id is reused as the address key.
    addresses = customers.select(
        F.col("customer_id").alias("address_id"),
        "customer_id",
        F.lit("billing").alias("address_type"),
        F.col("customer_city").alias("city"),
        F.lit(True).alias("is_primary"),
    )
    return {
        "customers": with_name_parts(customers).drop("customer_city"),
        "addresses": addresses,
    }


def _build_order_tables(
    orders: DataFrame, lines: DataFrame, master_tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    headers = add_dimension_keys(orders, {STORES: master_tables["stores"]}).select(
        "order_key",
        "order_id",
        format_padded_code("ORD-", "order_id", 6).alias("order_number"),
        "order_date",
        F.lit("completed").alias("status"),
        "customer_id",
        "store_id",
        "line_count",
    )
    authorization_code = short_digest(
        F.concat(F.col("order_key").cast("string"), "payment_type")
    )
    payments = add_dimension_keys(
        orders, {PAYMENT_METHODS: master_tables["payment_methods"]}
    ).select(
        F.col("order_key").alias("payment_id"),
        "order_key",
        "payment_method_id",
        "payment_amount",
        F.when(
            F.col("payment_type").isin(*AUTHORIZED_PAYMENTS), authorization_code
        ).alias("authorization_code"),
    )
    keyed_lines = add_dimension_keys(lines, {PRODUCTS: master_tables["products"]})
    order_lines = enrich(
        keyed_lines, orders.select("order_id", "order_key"), ["order_id"], probe=lines
    ).select(
        "line_no",
        "order_key",
        "product_id",
        "sold_at",
        "quantity",
        "unit_price",
        "total_amount",
    )
    return {"order_headers": headers, "order_lines": order_lines, "payments": payments}
