"""Sales KPI rollups and cubes for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.numbers import to_money, ratio
from martwright.functions.temporal import temporal_literal
from martwright.operators.metrics import cube_levels, aggregate_by_level, rollup_levels
from martwright.plans.retail.model import FIRST_DAY, open_star
from martwright.plans.retail.reports import REPORT_NAMES

DISTINCT_COUNTS = {"order_count": "order_id", "customer_count": "customer_id"}
CALENDAR_GRAINS = ("year", "quarter", "month", "day")

# 2**14 registers give a standard error of 0.8%, so a 5% error is about six standard deviations.
SKETCH_PRECISION = 14


def sales_kpi_drilldown(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Roll up revenue, exact order and customer counts and average order value by day, month, quarter, year and total."""
    date_col = F.col("full_date")
    periods = {
        grain: date_col if grain == "day" else F.trunc(date_col, grain)
        for grain in CALENDAR_GRAINS
    }
    sales = (
        open_star(spark, data_dir, star_dir)
        .widen(["full_date", "customer_id"])
        .withColumns(periods)
    )
    totals = aggregate_by_level(
        sales,
        CALENDAR_GRAINS,
        rollup_levels(CALENDAR_GRAINS),
        {"revenue": F.col("total_amount")},
        DISTINCT_COUNTS,
    )
    finest_first = CALENDAR_GRAINS[::-1]
    return totals.select(
        F.coalesce(
            *[F.when(F.col(grain).isNotNull(), grain) for grain in finest_first],
            F.lit("total"),
        ).alias("grain"),
        F.coalesce(*finest_first, temporal_literal(FIRST_DAY)).alias("period_start"),
        to_money("revenue").alias("revenue"),
        *DISTINCT_COUNTS,
        ratio(to_money("revenue"), "order_count").alias("avg_order_value"),
    )


def sales_kpi_cube(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Return a cube of quantity, revenue and exact order and customer counts by region, segment and category.

    ``rolled_up`` is the grouping ID, which distinguishes a rolled-up attribute from a null value.
    Its bits are 4 for region, 2 for segment and 1 for category.
    """
    attributes = ["store_region", "customer_segment", "product_category"]
    sales = open_star(spark, data_dir, star_dir).widen([*attributes, "customer_id"])
    sums = {"total_quantity": F.col("quantity"), "revenue": F.col("total_amount")}
    cube = aggregate_by_level(
        sales, attributes, cube_levels(attributes), sums, DISTINCT_COUNTS
    )
    return cube.withColumn("revenue", to_money("revenue")).withColumnsRenamed(
        REPORT_NAMES
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Estimate distinct customers per store and month, per store, per month and overall.

    Sales are scanned once to build a HyperLogLog sketch per store and month. Coarser grains
    are computed by merging those sketches.
    """
    sales = open_star(spark, data_dir, star_dir).widen(
        ["store_name", "full_date", "customer_id"]
    )
    sketches = sales.groupBy(
        "store_name", F.trunc("full_date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("line_count"),
        F.hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("buyers"),
    )
    return sketches.cube("store_name", "month_start").agg(
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers"),
    )
