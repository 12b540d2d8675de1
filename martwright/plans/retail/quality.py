"""Data quality checks on the retail export, run before dimensional modelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.conditions import all_present
from martwright.operators.quality import (
    find_attribute_conflicts,
    find_duplicate_candidates,
    quarantine,
    find_duplicate_rows,
    count_violations_per_rule,
)
from martwright.operators.rows import union_all
from martwright.plans.retail.model import (
    CUSTOMER,
    LINE_ORDER_BY,
    PRODUCT,
    STORE,
    in_calendar,
    read_export,
)
from martwright.session import fits_broadcast, materialize
from martwright.warehouse import Warehouse

GRAIN = ("order_id", "product_name")
ACCEPTED_PAYMENTS = ("Card", "Cash", "Gift card", "Transfer", "Invoice")
MAX_PRODUCT_NAME_LENGTH = 100


def get_line_validation_rules() -> dict[str, Column]:
    """Return the validation rules for an export line, mapping each name to its violation condition."""
    return {
        "missing_key": ~all_present(
            "order_date", "customer_id", "store_name", "product_name", "payment_type"
        ),
        "missing_measure": ~all_present("quantity", "unit_price", "total_amount"),
        "date_range": ~in_calendar(),
        "quantity_positive": F.col("quantity") <= 0,
        "payment_accepted": ~F.col("payment_type").isin(*ACCEPTED_PAYMENTS),
        "name_length": F.length("product_name") > MAX_PRODUCT_NAME_LENGTH,
        "amount_mismatch": F.col("total_amount")
        != F.col("quantity") * F.col("unit_price"),
        "duplicate_line": F.col("is_repeat"),
    }


def retail_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write valid and quarantined lines to separate tables, and return each line's validation result."""
    warehouse = Warehouse(spark, warehouse_dir)
    export_df = read_export(spark, data_dir)
    rules = get_line_validation_rules()
    duplicates_df = warehouse.report(
        "retail_repeated_lines", find_duplicate_rows(export_df, LINE_ORDER_BY)
    )
    flagged_df = export_df.join(
        duplicates_df.withColumn("is_repeat", F.lit(True)), LINE_ORDER_BY, "left"
    )
    # Two tables are written from this join, so materialize it if it requires a shuffle.
    valid_df, quarantined_df = quarantine(
        flagged_df if fits_broadcast(duplicates_df) else materialize(flagged_df), rules
    )
    stored_tables = warehouse.store_all(
        "staging",
        {
            "retail_clean": valid_df.drop("is_repeat"),
            "retail_quarantine": quarantined_df.drop("is_repeat"),
        },
    )
    valid_df, quarantined_df = stored_tables.values()

    violation_conditions = {
        name: F.find_in_set(F.lit(name), "failed_rules") > 0 for name in rules
    }
    warehouse.report(
        "retail_violations",
        count_violations_per_rule(quarantined_df, violation_conditions),
    )
    results_df = valid_df.withColumn("failed_rules", F.lit("")).unionByName(
        quarantined_df
    )
    return results_df.select(
        "line_no", (F.col("failed_rules") == "").alias("is_clean"), "failed_rules"
    )


def retail_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order and product pairs with multiple lines. ``distinct_lines`` is 1 for exact duplicates."""
    candidates_df = find_duplicate_candidates(
        read_export(spark, data_dir).filter(all_present("product_name")), GRAIN
    )
    distinct_lines_df = candidates_df.groupBy(
        *[name for name in candidates_df.columns if name != LINE_ORDER_BY]
    ).agg(
        F.count("*").alias("copies"),
        F.min(LINE_ORDER_BY).alias("first_line_no"),
        F.max(LINE_ORDER_BY).alias("last_line_no"),
    )
    return (
        distinct_lines_df.groupBy(*GRAIN)
        .agg(
            F.sum("copies").alias("line_count"),
            F.count("*").alias("distinct_lines"),
            F.min("first_line_no").alias("first_line_no"),
            F.max("last_line_no").alias("last_line_no"),
        )
        .filter(F.col("line_count") > 1)
    )


def dimension_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers, stores and products with conflicting attribute values, and the value the star schema keeps."""
    export_df = read_export(spark, data_dir)
    return union_all(
        find_attribute_conflicts(
            export_df, *dimension.natural_key, dimension.attributes, LINE_ORDER_BY
        ).select(F.lit(name).alias("dimension"), "*")
        for name, dimension in {
            "customer": CUSTOMER,
            "store": STORE,
            "product": PRODUCT,
        }.items()
    )
