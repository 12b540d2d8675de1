"""Date and time expressions. Timestamps are ``timestamp_ntz``, and no result depends on the session time zone."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions import ColumnOrName, as_column

# English day and month names, in ISO order.
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_EPOCH = datetime(1970, 1, 1)
_VALID_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)
_ISO_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_ISO_INSTANT = _ISO_DATE + r"T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)"


def temporal_literal(value: date | datetime) -> Column:
    """Create a date or ``timestamp_ntz`` literal without any time zone conversion."""
    return F.lit(value.isoformat()).cast(
        "timestamp_ntz" if isinstance(value, datetime) else "date"
    )


def is_date_in(day: ColumnOrName, dates: Collection[date]) -> Column:
    """Check whether a date is in ``dates``."""
    return as_column(day).isin([temporal_literal(value) for value in sorted(dates)])


def parse_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` date. Returns null for invalid input."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or an offset and convert it to UTC. Returns null for invalid input."""
    text = as_column(text)
    has_seconds = F.substring(text, 17, 1) == ":"
    with_seconds = F.when(has_seconds, text).otherwise(
        F.overlay(text, F.lit(":00"), 17, 0)
    )
    return F.when(
        text.rlike(rf"\A{_ISO_INSTANT}\z"),
        to_utc_ntz(with_seconds.try_cast("timestamp_ltz")),
    )


def to_utc_ntz(instant: ColumnOrName) -> Column:
    """Convert a ``timestamp_ltz`` to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), temporal_literal(_EPOCH)
    )


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC timestamp. Returns null outside the years 1 to 9999."""
    seconds = as_column(seconds)
    in_range = seconds.between(*_VALID_EPOCH_SECONDS_RANGE)
    return F.when(
        in_range, F.timestamp_add("SECOND", seconds, temporal_literal(_EPOCH))
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end`` after truncating both to whole seconds."""
    return _epoch_seconds(as_column(end)) - _epoch_seconds(as_column(start))


def _epoch_seconds(time: Column) -> Column:
    elapsed = time - temporal_literal(_EPOCH)
    # The direct cast is cheaper but truncates towards zero, so pre-epoch timestamps need an explicit floor.
    return F.when(time >= temporal_literal(_EPOCH), elapsed.cast("bigint")).otherwise(
        F.floor(elapsed.cast("decimal(20,6)")).cast("bigint")
    )


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = as_column(time).cast("date").cast("timestamp_ntz")
    return F.timestamp_add("HOUR", F.hour(time), midnight)


def local_date(utc_timestamp: ColumnOrName, time_zone: str) -> Column:
    """Convert a UTC timestamp to the local date in ``time_zone``, accounting for daylight saving time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_timestamp).cast(
        "date"
    )


def date_key(day: ColumnOrName) -> Column:
    """Return the date as an integer key in ``yyyyMMdd`` format."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def iso_weekday(day: ColumnOrName) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def day_name(day: ColumnOrName, names: Sequence[str] = DAY_NAMES) -> Column:
    """Return the weekday name. ``names`` must list the seven days starting with Monday."""
    return F.get(F.lit(list(names)), F.weekday(day))


def month_name(day: ColumnOrName, names: Sequence[str] = MONTH_NAMES) -> Column:
    """Return the month name. ``names`` must list the twelve months starting with January."""
    return F.get(F.lit(list(names)), F.month(day) - 1)
