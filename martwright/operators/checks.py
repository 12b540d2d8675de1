"""Declarative data quality checks. A check selects failing rows and passes if there are none."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.conditions import all_present
from martwright.operators.joins import without_match
from martwright.operators.rows import union_all
from martwright.sources.literals import values

Tables = Mapping[str, DataFrame]


class DataQualityError(Exception):
    """Raised when data fails a blocking quality check."""


@dataclass(frozen=True)
class Check:
    """A named data quality check. ``offenders`` takes all tables by name and returns the failing rows."""

    name: str
    offenders: Callable[[Tables], DataFrame]

    def called(self, name: str) -> Check:
        """Return a copy of this check with a different name."""
        return replace(self, name=name)


def not_null(table: str, column: str) -> Check:
    """Check that a column contains no nulls."""
    return Check(
        f"{table}_{column}_not_null",
        lambda tables: tables[table].filter(F.col(column).isNull()),
    )


def unique(table: str, *columns: str) -> Check:
    """Check that a key is unique, reporting duplicates with their ``row_count``. Keys containing nulls pass."""

    def find_duplicate_keys(tables: Tables) -> DataFrame:
        counts_df = (
            tables[table]
            .filter(all_present(*columns))
            .groupBy(*columns)
            .agg(F.count("*").alias("row_count"))
        )
        return counts_df.filter(F.col("row_count") > 1)

    return Check(f"{table}_{'_'.join(columns)}_unique", find_duplicate_keys)


def satisfies(
    table: str, column: str, rule_name: str, predicate: Callable[[Column], Column]
) -> Check:
    """Check that every value satisfies a predicate, such as a range or length constraint. Nulls pass."""
    return Check(
        f"{table}_{column}_{rule_name}",
        lambda tables: tables[table].filter(~predicate(F.col(column))),
    )


def accepted_values(table: str, column: str, accepted: Sequence[object]) -> Check:
    """Check that every value is in ``accepted``. Nulls pass."""
    return satisfies(table, column, "accepted", lambda value: value.isin(*accepted))


def matches(table: str, column: str, pattern: str) -> Check:
    """Check that every value matches a SQL ``LIKE`` pattern. Nulls pass."""
    return satisfies(table, column, "format", lambda value: value.like(pattern))


def no_orphans(table: str, column: str, parent_table: str) -> Check:
    """Check that every key exists in the parent table's column of the same name. Null keys fail."""

    def find_orphans(tables: Tables) -> DataFrame:
        return without_match(
            tables[table], tables[parent_table], [column], probe=tables[table]
        )

    return Check(f"{table}_{column}_no_orphans", find_orphans)


def foreign_key(table: str, column: str, parent_table: str) -> Check:
    """Check referential integrity like :func:`no_orphans`, but allow null keys."""
    find_orphans = no_orphans(table, column, parent_table).offenders
    return Check(
        f"{table}_{column}_foreign_key",
        lambda tables: find_orphans(tables).filter(all_present(column)),
    )


def find_failed_rows(checks: Sequence[Check], tables: Tables) -> DataFrame:
    """Return the failing rows of all checks, with the ``test_name`` and the row as JSON in ``offender``."""
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("offender")
    return union_all(
        check.offenders(tables).select(F.lit(check.name).alias("test_name"), row_json)
        for check in checks
    )


def summarize_failures(checks: Sequence[Check], failed_df: DataFrame) -> DataFrame:
    """Return one row per check with its number of ``failures`` and a ``status`` of PASS or FAIL."""
    checks_df = values(
        failed_df.sparkSession,
        [(check.name, 0) for check in checks],
        "test_name string, failures int",
    )
    combined_df = checks_df.unionByName(
        failed_df.select("test_name", F.lit(1).alias("failures"))
    )
    counts_df = combined_df.groupBy("test_name").agg(
        F.sum("failures").alias("failures")
    )
    return counts_df.withColumn(
        "status", F.when(F.col("failures") == 0, "PASS").otherwise("FAIL")
    )


def require(checks: Sequence[Check], tables: Tables) -> None:
    """Run the checks and, if any fail, raise :class:`DataQualityError` listing them."""
    failures = dict(
        find_failed_rows(checks, tables).groupBy("test_name").count().collect()
    )
    if failures:
        raise DataQualityError(
            ", ".join(
                f"{name}: {count} offenders" for name, count in sorted(failures.items())
            )
        )


def require_row_count(table: str, actual: int, expected: int) -> None:
    """Raise :class:`DataQualityError` unless a table has the expected row count."""
    if actual != expected:
        raise DataQualityError(f"{table} holds {actual} rows instead of {expected}")
