"""Sales reports on the retail star schema.

Each report is computed directly from the export, unless ``star_dir`` points to a persisted star schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.numbers import to_money, percent, ratio
from martwright.operators.calendar import build_time_dimension
from martwright.operators.dimensional import StarSchema
from martwright.operators.metrics import add_share_of_total
from martwright.operators.ordered import running_total
from martwright.operators.ranking import rank_within_group, top_k
from martwright.plans.retail.model import open_star
from martwright.warehouse import Warehouse

# Maps dimension attributes to their column names in reports.
REPORT_NAMES = {
    "full_date": "order_date",
    "store_region": "region",
    "customer_segment": "segment",
    "product_category": "category",
    "product_brand": "brand",
}


def aggregate_sales_by(star: StarSchema, attributes: Sequence[str]) -> DataFrame:
    """Aggregate ``line_count``, ``total_quantity`` and ``revenue`` by the given dimension attributes."""
    totals_df = star.summarize(
        attributes,
        line_count=F.count("*"),
        total_quantity=F.sum("quantity"),
        revenue=F.sum("total_amount"),
    )
    return totals_df.withColumn("revenue", to_money("revenue")).withColumnsRenamed(
        REPORT_NAMES
    )


def category_sales(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Return line count, quantity, revenue and average line amount per product category."""
    totals_df = aggregate_sales_by(
        open_star(spark, data_dir, star_dir), ["product_category"]
    )
    return totals_df.withColumn("avg_line_amount", ratio("revenue", "line_count"))


def daily_store_sales(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Return line count, quantity and revenue per day and store."""
    return aggregate_sales_by(
        open_star(spark, data_dir, star_dir),
        ["full_date", "day_name", "store_name", "store_city"],
    )


def top_products(
    spark: SparkSession, data_dir: str, star_dir: str | None = None, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products by revenue, breaking ties by ascending product name."""
    totals_df = aggregate_sales_by(
        open_star(spark, data_dir, star_dir),
        ["product_name", "product_category", "product_brand"],
    )
    return top_k(
        totals_df.drop("line_count"),
        [F.desc("revenue"), F.asc("product_name")],
        count,
        "product_rank",
    )


def payment_share(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Return line count, revenue and percentage of total revenue per payment type."""
    totals_df = aggregate_sales_by(
        open_star(spark, data_dir, star_dir), ["payment_type"]
    )
    return add_share_of_total(totals_df.drop("total_quantity"), "revenue", "share_pct")


def segment_summary(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Return customer count, line count and revenue per segment, with revenue per line and per customer."""
    customer_totals_df = aggregate_sales_by(
        open_star(spark, data_dir, star_dir), ["customer_id", "customer_segment"]
    )
    segment_totals_df = customer_totals_df.groupBy("segment").agg(
        F.count("*").alias("customer_count"),
        F.sum("line_count").alias("line_count"),
        to_money(F.sum("revenue")).alias("revenue"),
    )
    return segment_totals_df.withColumns(
        {
            "avg_line_amount": ratio("revenue", "line_count"),
            "revenue_per_customer": ratio("revenue", "customer_count"),
        }
    )


def region_running_sales(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Return daily revenue and its running total per store region."""
    totals_df = aggregate_sales_by(
        open_star(spark, data_dir, star_dir), ["store_region", "full_date"]
    )
    daily_df = totals_df.select(
        "region", "order_date", F.col("revenue").alias("daily_revenue")
    )
    running_totals_df = running_total(
        daily_df, ["region"], "order_date", "daily_revenue", "running_revenue"
    )
    return running_totals_df.withColumn("running_revenue", to_money("running_revenue"))


def product_rank_in_category(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Return each product's quantity, revenue and revenue rank within its category."""
    totals_df = aggregate_sales_by(
        open_star(spark, data_dir, star_dir), ["product_category", "product_name"]
    )
    return rank_within_group(
        totals_df.drop("line_count"),
        ["category"],
        "revenue",
        "revenue_rank",
        "revenue_dense_rank",
    )


def hourly_sales(
    spark: SparkSession,
    data_dir: str,
    star_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write the time-of-day dimension and use it to aggregate sales by hour.

    ``period_share_pct`` is the share of total revenue made during, or outside, business hours.
    Sales without a transaction time are excluded from the output but included in that total.
    """
    star = open_star(spark, data_dir, star_dir)
    time_dim_df = Warehouse(spark, warehouse_dir).store(
        "retail.dim_time", build_time_dimension(spark)
    )
    totals_df = aggregate_sales_by(
        StarSchema(star.fact, {"time_key": time_dim_df}), time_dim_df.columns
    ).drop("total_quantity")
    # These windows process at most 25 rows.
    period_revenue = F.sum("revenue").over(Window.partitionBy("is_business_hour"))
    total_revenue = F.sum("revenue").over(Window.partitionBy())
    return totals_df.withColumn(
        "period_share_pct", percent(period_revenue, total_revenue)
    ).filter(F.col("time_key").isNotNull())


def store_daypart_sales(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Return line count and revenue per store and daypart, excluding sales without a transaction time."""
    totals_df = aggregate_sales_by(
        open_star(spark, data_dir, star_dir), ["store_name", "day_part"]
    )
    return totals_df.filter(F.col("day_part").isNotNull()).drop("total_quantity")


def sales_detail_report(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Return a denormalized table of every sale with attributes from all its dimensions."""
    attributes = [
        "full_date",
        "day_name",
        "store_name",
        "store_city",
        "store_region",
        "product_name",
        "product_category",
        "product_brand",
        "customer_name",
        "customer_segment",
        "payment_type",
    ]
    sales_df = open_star(spark, data_dir, star_dir).widen(attributes)
    return sales_df.select(
        "line_no", *attributes, "quantity", "total_amount"
    ).withColumnRenamed("full_date", "order_date")
