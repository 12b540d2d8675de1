"""DataFrames built from literals: inline lookup tables and series."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.functions.temporal import temporal_literal


def values(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small inline DataFrame. The data is embedded in the query plan, so Spark knows its size."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def integer_series(
    spark: SparkSession, start: int, end: int, column_name: str
) -> DataFrame:
    """Return the integers from ``start`` to ``end`` inclusive, or no rows if ``start > end``."""
    return spark.range(start, end + 1).toDF(column_name)


def date_series(
    spark: SparkSession, start: date, end: date, column_name: str
) -> DataFrame:
    """Return the dates from ``start`` to ``end`` inclusive, or no rows if ``start > end``."""
    offsets_df = spark.range(0, (end - start).days + 1, numPartitions=1)
    return offsets_df.select(
        F.date_add(temporal_literal(start), F.col("id").cast("int")).alias(column_name)
    )
