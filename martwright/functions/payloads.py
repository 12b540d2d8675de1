"""Strict parsing of JSON string columns, and accessors for the nested result."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json(text: ColumnOrName, data_type: str) -> Column:
    """Parse the text as ``data_type``. Returns null unless it is one complete JSON document with that schema."""
    return _parse_with_envelope(as_column(text), f"document:{data_type},")["document"]


def is_json(text: ColumnOrName) -> Column:
    """Check that the text is exactly one JSON value of any type, ignoring surrounding whitespace."""
    return _parse_with_envelope(as_column(text), "").isNotNull()


def parse_json_records(text: ColumnOrName, record_type: str) -> Column:
    """Parse a JSON object or array of objects into an array of records. Other input yields an empty array."""
    is_array = as_column(text).rlike(r"\A\s*\[")
    records = F.when(is_array, parse_json(text, f"array<{record_type}>"))
    return F.array_compact(F.coalesce(records, F.array(parse_json(text, record_type))))


def first_entry(mapping: ColumnOrName) -> Column:
    """Return the first ``key`` and ``value`` of a parsed JSON object in document order, or null if it is empty."""
    return F.get(F.map_entries(mapping), 0)


def _parse_with_envelope(text: Column, document_field: str) -> Column:
    """Parse JSON inside an envelope object to reject truncated documents and trailing content.

    ``from_json`` ignores anything after the first value and may return a partial result for a
    truncated document. The envelope ends with a sentinel field that is reached only if the
    document is complete. The text must also parse as a single-element array, because only
    whitespace can validly follow a value in both an object and an array.
    """
    envelope = F.concat(F.lit('{"document":'), text, F.lit(',"complete":true}'))
    parsed = F.from_json(
        envelope,
        f"array<struct<{document_field}complete:boolean>>",
        _STRICT_JSON_OPTIONS,
    )
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.get(F.filter(parsed, lambda entry: entry["complete"] & is_single_value), 0)
