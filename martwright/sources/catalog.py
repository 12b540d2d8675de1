"""Publish results to the Spark catalog as tables and views that SQL users can query by name."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a session-scoped temporary view of ``df``, and return ``df``."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(df: DataFrame, name: str, mode: str = "errorifexists") -> DataFrame:
    """Save ``df`` as the catalog table ``namespace.table`` using the given save mode, and return the table."""
    _create_namespace(df.sparkSession, name)
    df.write.saveAsTable(name, format="parquet", mode=mode)
    return df.sparkSession.table(name)


def register_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or replace the persistent view ``namespace.view``."""
    _create_namespace(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(name)} AS {query}")
    return spark.table(quoted(name))


def register_table(
    spark: SparkSession, name: str, schema: StructType, path: str
) -> DataFrame:
    """Point the external table ``namespace.table`` at a Parquet directory, leaving any previous files in place."""
    _create_namespace(spark, name)
    table = quoted(name)
    location = "'{}'".format(path.replace("\\", "\\\\").replace("'", "\\'"))
    if not spark.catalog.tableExists(table):
        spark.sql(
            f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet LOCATION {location}"
        )
    elif (
        spark.catalog.getTable(table).tableType == "EXTERNAL"
        and spark.table(table).schema == schema.toNullable()
    ):
        spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
    else:
        raise ValueError(f"{name} is already the name of another kind of table")
    return spark.table(table)


def build_parquet_query(schema: StructType, path: str, subdirs: Sequence[str]) -> str:
    """Build SQL that reads Parquet subdirectories of ``path``. Each may end in one ``/column=date`` partition."""
    predicates_by_dir = defaultdict(list)
    for subdir in subdirs:
        parent, _, partition = subdir.partition("/")
        column, _, partition_date = partition.partition("=")
        predicates_by_dir[parent].append(
            f"{_quote_identifier(column)} = DATE '{partition_date}'"
            if partition
            else "true"
        )

    def build_select(value_expr: str | None) -> str:
        names = [_quote_identifier(field.name) for field in schema]
        dtypes = [field.dataType.simpleString() for field in schema]
        return "SELECT " + ", ".join(
            f"CAST({value_expr or name} AS {dtype}) AS {name}"
            for name, dtype in zip(names, dtypes)
        )

    queries = [
        f"{build_select(None)} FROM parquet.{_quote_identifier(f'{path}/{parent}')} WHERE {' OR '.join(predicates)}"
        for parent, predicates in predicates_by_dir.items()
    ]
    return " UNION ALL ".join(queries) or f"{build_select('NULL')} WHERE false"


def quoted(name: str) -> str:
    """Backtick-quote each part of a qualified name for safe use in SQL."""
    return ".".join(map(_quote_identifier, name.split(".")))


def _quote_identifier(part: str) -> str:
    return "`{}`".format(part.replace("`", "``"))


def _create_namespace(spark: SparkSession, name: str) -> None:
    if namespace := name.rpartition(".")[0]:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quoted(namespace)}")
