"""Enforce erasure requests on every load so that erased users' data is not reingested."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import match_key
from martwright.operators.joins import enrich, with_match, without_match
from martwright.sources.raw import read_raw
from martwright.warehouse import Warehouse

# One row per erased ``user_id``, with the action to apply in ``erasure``.
ERASED_TABLE = "privacy.erased_users"

DELETE = "delete"
ANONYMISE = "anonymise"

# PII columns that anonymisation sets to null in any table: names, contact details, addresses, post text,
# and the copy of a row that failed a data quality check.
PERSONAL_COLUMNS = frozenset(
    """first_name last_name full_name author_name username company_name email email_token phone
    street city state postcode current_city previous_city title body offender""".split()
)


def get_personal_columns(df: DataFrame) -> list[str]:
    """Return the columns of ``df`` that anonymisation sets to null."""
    return [name for name in df.columns if name in PERSONAL_COLUMNS]


def apply_erasures(df: DataFrame) -> DataFrame:
    """Delete or anonymise each row according to its ``erasure`` column. Rows where it is null are unchanged."""
    erasure = F.col("erasure")
    anonymised_cols = {
        name: F.when(erasure.isNull(), F.col(name)) for name in get_personal_columns(df)
    }
    return (
        df.filter(~erasure.eqNullSafe(DELETE))
        .withColumns(anonymised_cols)
        .drop("erasure")
    )


def apply_stored_erasures(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Apply the erasures recorded in the warehouse to ``df``, joining on ``user_id``."""
    erased_table = warehouse.table(ERASED_TABLE)
    return (
        df
        if erased_table.is_empty()
        else apply_erasures(enrich(df, erased_table.read(), ["user_id"], probe=df))
    )


def get_erased_emails(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Return every current and past email of the erased users as ``erased_email``.

    The emails are looked up in the raw payloads and never stored.
    """
    payloads = read_raw(warehouse.spark, data_dir, "user_payloads")
    erased_payloads = with_match(
        payloads, warehouse.read(ERASED_TABLE), ["user_id"], probe=payloads
    )
    return (
        erased_payloads.select(match_key("email").alias("erased_email"))
        .dropna()
        .distinct()
    )


def exclude_erased_emails(
    warehouse: Warehouse, df: DataFrame, data_dir: str, email_col: str = "email"
) -> DataFrame:
    """Drop erased users' rows from a DataFrame that identifies users only by email."""
    if warehouse.table(ERASED_TABLE).is_empty():
        return df
    keyed_df = df.withColumn("erased_email", match_key(email_col))
    return without_match(
        keyed_df, get_erased_emails(warehouse, data_dir), ["erased_email"], keyed_df
    ).drop("erased_email")
