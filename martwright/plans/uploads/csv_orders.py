"""Load uploaded order files and infer their schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.delimited import (
    decode_single_byte,
    decode_utf8,
    split_fields,
    split_lines,
)
from martwright.functions.numbers import parse_number
from martwright.functions.temporal import parse_date
from martwright.operators.checks import require_row_count
from martwright.operators.joins import without_match
from martwright.operators.rows import alias_columns
from martwright.sources.raw import read_raw
from martwright.warehouse import Warehouse

BALTIC_CHARSET = "windows-1257"
SEPARATORS = (",", ";")

# Field names and types of an order record, in file order.
ORDER_FIELDS = {
    "order_id": "bigint",
    "order_date": "date",
    "customer_email": "string",
    "country": "string",
    "product_sku": "string",
    "product_name": "string",
    "category": "string",
    "quantity": "int",
    "unit_price_eur": "decimal(10,2)",
    "status": "string",
}


def split_uploads(uploads: DataFrame) -> DataFrame:
    """Return one row per line: ``upload_id``, ``record_no`` (0 for the header), ``fields`` and ``header_width``.

    An empty or undecodable file yields one row with a null ``record_no``. Lines are rebalanced
    across partitions before being split into fields, so one very large file does not skew a single task.
    """
    is_baltic = F.col("charset") == BALTIC_CHARSET
    text = F.when(is_baltic, decode_single_byte("content", BALTIC_CHARSET)).otherwise(
        decode_utf8("content")
    )
    separator = F.when(
        F.col("field_sep").isin(*SEPARATORS), F.col("field_sep")
    ).otherwise(SEPARATORS[0])
    files = uploads.select(
        "upload_id", separator.alias("separator"), split_lines(text).alias("lines")
    )
    files_with_width = files.withColumn(
        "header_width", F.size(split_fields(F.get("lines", 0), "separator", SEPARATORS))
    )
    numbered_lines = F.posexplode_outer("lines").alias("record_no", "line")
    lines = files_with_width.select(
        "upload_id", "separator", "header_width", numbered_lines
    )
    return lines.hint("rebalance", "upload_id", "record_no").select(
        "upload_id",
        "record_no",
        "header_width",
        split_fields("line", "separator", SEPARATORS).alias("fields"),
    )


def parse_orders(uploads: DataFrame) -> DataFrame:
    """Parse uploads into typed records, with each record's first validation error in ``problem``.

    An unreadable file yields a single error row.
    """
    fields = F.col("fields")
    field_count = F.size("fields")
    raw_values = {
        name: F.nullif(F.get(fields, index), F.lit(""))
        for index, name in enumerate(ORDER_FIELDS)
    }
    records = split_uploads(uploads).filter(~F.col("record_no").eqNullSafe(0))
    typed_records = records.select(
        "*",
        *alias_columns(
            {
                name: _cast_field(raw_values[name], data_type)
                for name, data_type in ORDER_FIELDS.items()
            }
        ),
    )
    first_error = F.coalesce(
        F.when(
            F.col("record_no").isNull(),
            "the file is empty or not in its declared charset",
        ),
        F.when(
            field_count != len(ORDER_FIELDS),
            F.format_string(f"%d fields instead of {len(ORDER_FIELDS)}", field_count),
        ),
        *[
            F.when(
                F.col(name).isNull(),
                F.concat(F.lit(f"{name} is no {data_type}: "), raw_values[name]),
            )
            for name, data_type in ORDER_FIELDS.items()
        ],
    )
    return typed_records.select(
        "upload_id", "record_no", *ORDER_FIELDS, first_error.alias("problem")
    )


def csv_orders_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the web orders table with the records of all valid files and return it.

    One invalid record rejects its whole file. ``reports.refused_uploads`` lists each rejected
    file's first invalid record and its validation error.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    records = warehouse.store(
        "staging.upload_records",
        parse_orders(read_raw(spark, data_dir, "order_uploads")),
    )
    bad_record_no = F.when(
        F.col("problem").isNotNull(), F.coalesce("record_no", F.lit(0))
    )
    file_stats = records.groupBy("upload_id").agg(
        F.count("*").alias("records"),
        F.min(bad_record_no).alias("first_bad_record"),
        F.min_by("problem", bad_record_no).alias("reason"),
    )
    rejected_files = warehouse.report(
        "refused_uploads", file_stats.filter(F.col("reason").isNotNull())
    )
    accepted_records = without_match(
        records, rejected_files, ["upload_id"], probe=records
    )
    orders = warehouse.store("marts.web_orders", accepted_records.drop("problem"))

    rejected_count = rejected_files.agg(F.sum("records")).first()[0] or 0
    parsed_count = warehouse.table("staging.upload_records").version().rows_written
    require_row_count("marts.web_orders", orders.count(), parsed_count - rejected_count)
    return orders


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file, to expose schema drift.

    Records whose field count differs from the header's are ignored.
    """
    lines = split_uploads(read_raw(spark, data_dir, "order_uploads"))
    aligned_fields = F.when(F.size("fields") == F.col("header_width"), F.col("fields"))
    cells = lines.select(
        "upload_id", "record_no", F.posexplode(aligned_fields).alias("index", "text")
    )

    is_header = F.col("record_no") == 0
    value = F.when(~is_header, F.nullif(F.trim("text"), F.lit("")))
    type_checks = {
        "bigint": value.rlike(r"\A[+-]?\d{1,18}\z"),
        "double": value.rlike(r"\A[+-]?\d+(\.\d+)?\z"),
        "date": parse_date(value).isNotNull(),
    }
    value_count = F.count(value)
    candidate_types = [
        F.when((value_count > 0) & (F.count_if(check) == value_count), data_type)
        for data_type, check in type_checks.items()
    ]
    return cells.groupBy("upload_id", (F.col("index") + 1).alias("column_no")).agg(
        F.max(F.when(is_header, F.col("text"))).alias("column_name"),
        F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
        value_count.alias("value_count"),
    )


def _cast_field(raw_value: Column, data_type: str) -> Column:
    """Cast a field to ``data_type``, or to null if it is empty or invalid. Only strings are left untrimmed."""
    if data_type == "string":
        return raw_value
    return (
        parse_date(F.trim(raw_value))
        if data_type == "date"
        else parse_number(F.trim(raw_value), data_type)
    )
