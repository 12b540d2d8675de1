"""Exact monetary arithmetic. All rounding is half away from zero, as is standard in accounting."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions import ColumnOrName, as_column

MONEY_TYPE = "decimal(18,2)"

# Below this magnitude, a double with two decimal places times 100 is within 0.1 of the exact integer.
_DOUBLE_EXACT_LIMIT = 1e12


def parse_number(text: ColumnOrName, data_type: str) -> Column:
    """Parse optionally signed digits, allowing a point for decimal types. Returns null if invalid or out of range."""
    text = as_column(text)
    digits_regex = r"(\d+(\.\d*)?|\.\d+)" if data_type.startswith("decimal") else r"\d+"
    return F.when(text.rlike(rf"\A[+-]?{digits_regex}\z"), text.try_cast(data_type))


def to_money(amount: ColumnOrName) -> Column:
    """Cast the amount to ``MONEY_TYPE``, the type used for all reported totals."""
    return as_column(amount).cast(MONEY_TYPE)


def hundredths(value: ColumnOrName) -> Column:
    """Convert a double with two decimal places to an integer number of hundredths.

    Integer sums are exact, independent of row order and much cheaper than decimal sums.
    """
    value = as_column(value)
    decimal_fallback = (to_money(value) * 100).cast("bigint")
    return F.when(
        F.abs(value) < _DOUBLE_EXACT_LIMIT, F.rint(value * 100).cast("bigint")
    ).otherwise(decimal_fallback)


def from_hundredths(value: ColumnOrName) -> Column:
    """Convert an integer number of hundredths to a decimal with scale 2."""
    return to_money(as_column(value) * F.lit(Decimal("0.01")))


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 2
) -> Column:
    """Divide two integers or decimals, rounding only once. Returns null if the denominator is 0.

    Decimal division already rounds, so rounding its result would cause double rounding. Truncating
    the quotient one digit past ``places`` keeps exactly the precision the final rounding needs.
    """
    scaled = as_column(numerator) * F.lit(Decimal(10 ** (places + 1)))
    truncated = F.call_function("div", scaled, F.nullifzero(denominator))
    return (truncated * F.lit(Decimal(1).scaleb(-places - 1))).cast(
        f"decimal(18,{places})"
    )


def percent(part: ColumnOrName, total: ColumnOrName, places: int = 1) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return ratio(as_column(part) * 100, total, places)


def exact_sum(value: ColumnOrName) -> Column:
    """Aggregate function: sum doubles with two decimal places exactly. Returns null if there are no values."""
    return from_hundredths(F.sum(hundredths(value)))


def exact_mean(value: ColumnOrName, factor: Decimal = Decimal(1)) -> Column:
    """Aggregate function: average doubles with two decimal places, multiply by ``factor`` and round once to scale 2."""
    return ratio(exact_sum(value) * F.lit(factor), F.count(value))
