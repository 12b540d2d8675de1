"""Load the shop's product and store dimensions from manually maintained master files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.conditions import all_present
from martwright.functions.text import normalize_key
from martwright.operators.changes import upsert
from martwright.operators.rows import latest_per_key, union_all
from martwright.session import run_concurrently
from martwright.sources.literals import values
from martwright.sources.raw import SCHEMAS, read_raw
from martwright.warehouse import Warehouse
from martwright.warehouse.incremental import LOAD_NO, with_load_no

# Deduplication order: the latest load takes precedence, then the last row within that file.
_FILE_ORDER_BY = (LOAD_NO, "row_no")


@dataclass(frozen=True)
class MasterFile:
    """A master data file. ``labels`` maps each column joined to sales to its default for unknown members."""

    member: str
    labels: Mapping[str, str]

    @property
    def id_column(self) -> str:
        """The name of the member ID column."""
        return f"{self.member}_id"

    @property
    def file(self) -> str:
        """The name of the raw source table."""
        return f"shop_{self.member}s"

    @property
    def table(self) -> str:
        """The name of the staging table."""
        return f"staging.{self.file}"

    def load(self, warehouse: Warehouse, data_dir: str) -> None:
        """Upsert the file into staging by raw, unnormalised ID. Members missing from the file are retained."""
        table = warehouse.table(self.table)
        with warehouse.log.step(f"load_{self.member}s") as step:
            source_df = read_raw(warehouse.spark, data_dir, self.file).filter(
                all_present(self.id_column)
            )
            members = upsert(
                table.read_if_exists(),
                with_load_no(source_df, table),
                [self.id_column],
                _FILE_ORDER_BY,
            )
            step.rows_loaded = table.replace(members, "upsert")

    def lookup(self, warehouse: Warehouse) -> DataFrame:
        """Return the latest labels per normalised ID, or an empty DataFrame before the first load."""
        table = warehouse.table(self.table)
        if not table.exists():
            return values(warehouse.spark, [], SCHEMAS[self.file]).select(
                self.id_column, *self.labels
            )
        members = table.read().select(
            normalize_key(self.id_column).alias(self.id_column),
            *self.labels,
            *_FILE_ORDER_BY,
        )
        return latest_per_key(members, [self.id_column], _FILE_ORDER_BY).drop(
            *_FILE_ORDER_BY
        )


STORES = MasterFile(
    "store", {"store_name": "Unknown store", "region": "Unknown region"}
)
PRODUCTS = MasterFile(
    "product", {"product_name": "Unknown product", "category": "Unassigned"}
)
MASTER_FILES = (STORES, PRODUCTS)


def refresh_masters(warehouse: Warehouse, data_dir: str, force: bool = False) -> None:
    """Load both master files if either table is empty or ``force`` is set; otherwise log the step as skipped."""
    if force or any(
        warehouse.table(master.table).is_empty() for master in MASTER_FILES
    ):
        run_concurrently(
            warehouse.spark,
            *[partial(master.load, warehouse, data_dir) for master in MASTER_FILES],
        )
    else:
        with warehouse.log.step("refresh_masters") as step:
            step.skip("products and stores are already loaded")


def shop_dimensions_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Refresh products and stores and return their union. If both are populated, reload only with ``force``."""
    warehouse = Warehouse(spark, warehouse_dir)
    refresh_masters(warehouse, data_dir, force)
    members = union_all(
        warehouse.read(master.table)
        .withColumnsRenamed(
            {master.id_column: "member_id", f"{master.member}_name": "member_name"}
        )
        .withColumn("dimension", F.lit(master.member))
        for master in MASTER_FILES
    )
    return members.select(
        "dimension",
        "member_id",
        "member_name",
        "category",
        "base_price_eur",
        "city",
        "region",
    )
