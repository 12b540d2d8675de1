"""Storage for job output: layered Parquet tables and a run log under one root folder."""

from martwright.warehouse.layers import Warehouse
from martwright.warehouse.run_log import RunLog
from martwright.warehouse.table import Table

__all__ = ["RunLog", "Table", "Warehouse"]
