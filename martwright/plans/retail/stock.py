"""Closing stock, a semi-additive measure that can be summed across products and stores but not over time."""

from __future__ import annotations

import itertools
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.conditions import all_present
from martwright.functions.temporal import temporal_literal
from martwright.operators.rows import slice_batch
from martwright.sources.raw import read_raw

MONTHS_PER_PERIOD = {"month": 1, "quarter": 3}


def list_periods_between(
    first_month: date, last_month: date
) -> list[tuple[str, date, date]]:
    """Return the grain, start date and exclusive end date of each month and full quarter in a range of months."""
    first_index, last_index = (
        12 * day.year + day.month - 1 for day in (first_month, last_month)
    )
    if first_index > last_index:
        raise ValueError(f"the range {first_month} to {last_month} is reversed")
    periods = []
    for grain, months in MONTHS_PER_PERIOD.items():
        boundaries = [
            date(index // 12, index % 12 + 1, 1)
            for index in range(first_index, last_index + 2)
            if index % months == 0
        ]
        periods += [
            (grain, start, end) for start, end in itertools.pairwise(boundaries)
        ]
    return periods


def stock_balance_by_month(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2026, 1, 1),
    last_month: date = date(2026, 6, 1),
) -> DataFrame:
    """Return closing stock per store and across all stores, for each month and quarter.

    An item's latest stock level is carried forward indefinitely; ``carried_items`` counts items
    with no snapshot in the period. All periods are computed in one aggregation per item, so each task
    shuffles one row per item, regardless of how many snapshots the item has.
    """
    periods = list_periods_between(first_month, last_month)
    period_ends = sorted({end for _, _, end in periods})
    levels_df = slice_batch(
        read_raw(spark, data_dir, "stock_levels"), "stock_date", None, period_ends[-1]
    )
    snapshot = F.struct("stock_date", "reported_at", "level_id", "quantity")
    levels_by_item = levels_df.filter(
        all_present("store_no", "product_id", "quantity")
    ).groupBy("store_no", "product_id")
    latest_df = levels_by_item.agg(
        *[
            F.max(F.when(F.col("stock_date") < temporal_literal(end), snapshot)).alias(
                f"{end:%Y%m}"
            )
            for end in period_ends
        ]
    )

    closing_structs = [
        F.struct(
            F.lit(grain).alias("grain"),
            temporal_literal(start).alias("period_start"),
            latest_df[f"{end:%Y%m}"].alias("level"),
        )
        for grain, start, end in periods
    ]
    closing_df = latest_df.select(
        "store_no", F.inline(F.array(*closing_structs))
    ).filter(F.col("level").isNotNull())
    period_columns = ["grain", "period_start"]
    return closing_df.groupingSets(
        [[*period_columns, "store_no"], period_columns], *period_columns, "store_no"
    ).agg(
        F.sum("level.quantity").alias("closing_quantity"),
        F.count("*").alias("item_count"),
        F.count_if(F.col("level.stock_date") < closing_df["period_start"]).alias(
            "carried_items"
        ),
    )
