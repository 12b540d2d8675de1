"""Readers and writers for CSV, JSON and Parquet files."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from martwright.functions import ColumnOrName
from martwright.functions.payloads import is_json, parse_json_records

# Use RFC 4180 quoting, and preserve surrounding whitespace and microsecond precision.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# An unquoted empty field is null and a quoted one is an empty string. Spark distinguishes them
# only if nullValue is a sentinel that never occurs in the data.
_CSV_READ_OPTIONS = {**_CSV_DIALECT, "nullValue": uuid.uuid4().hex, "mode": "FAILFAST"}
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_WRITE_OPTIONS = {
    "csv": {**_CSV_DIALECT, **_TIMESTAMP_FORMAT_OPTIONS, "lineSep": "\n"},
    "json": _TIMESTAMP_FORMAT_OPTIONS,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    separator: str = ",",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read CSV files with a header line and one record per line.

    With a schema, the read fails on a header or type mismatch; without one, types are inferred.
    Leading and trailing whitespace is preserved. Code pages such as
    ``windows-1257`` require ``spark.sql.legacy.javaCharsets=true``.
    """
    reader = spark.read.options(**_CSV_READ_OPTIONS, sep=separator, encoding=encoding)
    if schema is None:
        return reader.csv(path, inferSchema=True)
    return reader.csv(path, schema=schema, enforceSchema=False)


def read_csv_export(
    spark: SparkSession, path: str | list[str], schema: str | StructType
) -> DataFrame:
    """Losslessly read CSV files written by this module, failing on malformed values.

    Strings may contain line breaks, so files are not splittable: each is read by one task, as it was written.
    """
    reader = spark.read.options(**_CSV_READ_OPTIONS)
    return reader.csv(
        path, schema=schema, enforceSchema=False, lineSep="\n", multiLine=True
    )


def read_json(
    spark: SparkSession,
    path: str | list[str],
    schema: str | StructType,
    whole_files: bool = False,
) -> DataFrame:
    """Read JSON Lines as one row per object, failing on truncated JSON, trailing text or a type mismatch.

    With ``whole_files``, each file is a single, possibly multiline, array or object. Such a file is
    read by one task and must fit in its memory, whereas JSON Lines files are splittable.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    text = F.ltrim("value", F.lit("\N{BOM}"))
    parse_error = F.raise_error(
        F.concat(F.lit("not exactly one JSON value in "), "_metadata.file_path")
    )
    records = F.from_json(
        F.when(is_json(text), text).otherwise(parse_error),
        ArrayType(schema),
        {"mode": "FAILFAST"},
    )
    return (
        spark.read.text(path, wholetext=whole_files)
        .filter(text.rlike(r"\S"))
        .select(F.inline(records))
    )


def read_landed_json(
    spark: SparkSession, paths: Sequence[str], schema: str | StructType, key: str
) -> DataFrame:
    """Read landed API responses, where each file contains a JSON object, an array or ``null``.

    Records with a missing or null ``key`` and files that are not exactly one JSON value are skipped.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = F.inline(parse_json_records("value", schema.simpleString()))
    return (
        spark.read.text(list(paths), wholetext=True)
        .select(records)
        .filter(F.col(key).isNotNull())
    )


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    columns: Sequence[ColumnOrName] = ("*",),
    where: Column | None = None,
) -> DataFrame:
    """Read Parquet files, using ``columns`` for column pruning and ``where`` for filtering and partition pruning."""
    df = (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    return (df if where is None else df.filter(where)).select(*columns)


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance so that a small partition gets one file instead of one per task, and a large one spans many tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def make_file_writer(
    df: DataFrame, file_format: str, partition_by: Sequence[str]
) -> DataFrameWriter:
    """Return a ``DataFrameWriter`` configured for lossless output in ``file_format``."""
    return (
        df.write.format(file_format)
        .options(**_WRITE_OPTIONS.get(file_format, {}))
        .partitionBy(*partition_by)
    )


def write_files(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` to ``path``, with Hive-style ``column=value`` partition directories for ``partition_by``."""
    make_file_writer(
        rebalance_for_write(df, partition_by), file_format, partition_by
    ).save(path, mode=mode)


def write_json_arrays(
    df: DataFrame, path: str, key: str, rows_per_file: int = 50_000
) -> None:
    """Write each file as one JSON array with an object per line, hash-partitioning rows by the unique ``key``."""
    file_no = F.pmod(F.xxhash64(key), F.lit(df.count() // rows_per_file + 1))
    json_objects = F.array_join(
        F.collect_list(F.to_json(F.struct(*df.columns), _TIMESTAMP_FORMAT_OPTIONS)),
        ",\n",
    )
    documents = df.groupBy(file_no).agg(
        F.concat(F.lit("[\n"), json_objects, F.lit("\n]")).alias("document")
    )
    documents.select("document").write.option("maxRecordsPerFile", 1).text(path)
