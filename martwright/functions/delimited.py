"""Expressions for decoding and splitting delimited files stored in a binary column.

Spark's CSV reader applies a single charset and separator to every file in a read. Each upload
declares its own, so these expressions allow both to vary by row.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions import ColumnOrName, as_column

_UNASSIGNED = "\N{REPLACEMENT CHARACTER}"
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'


def decode_utf8(content: ColumnOrName) -> Column:
    """Decode bytes as UTF-8. Returns null for invalid input."""
    return F.try_validate_utf8(as_column(content).cast("string"))


def decode_single_byte(content: ColumnOrName, charset: str) -> Column:
    """Decode bytes with a single-byte charset. Returns null if any byte is unassigned in it.

    Spark supports these charsets only with a legacy setting enabled. Decoding as Latin-1 and
    translating bytes 128-255 gives the same result regardless of session config.
    """
    high_bytes = bytes(range(128, 256))
    latin1_chars = high_bytes.decode("latin-1")
    charset_chars = high_bytes.decode(charset, errors="replace")
    unassigned = "".join(
        byte for byte, char in zip(latin1_chars, charset_chars) if char == _UNASSIGNED
    )
    text = F.decode(content, "ISO-8859-1")
    return F.when(
        ~text.rlike(f"[{unassigned}{_UNASSIGNED}]"),
        F.translate(text, latin1_chars, charset_chars),
    )


def split_lines(text: ColumnOrName) -> Column:
    """Split text on LF or CRLF, ignoring one trailing newline. Returns null for empty text."""
    return F.split(
        F.regexp_replace(F.nullif(text, F.lit("")), r"\r?\n\z", ""), r"\r?\n"
    )


def split_fields(
    line: ColumnOrName, separator: ColumnOrName, known_separators: Sequence[str]
) -> Column:
    """Split a line into fields using a per-row separator, which must be in ``known_separators``.

    Fields may be enclosed in double quotes, and a quote inside such a field is escaped by
    doubling it. Quotes that do not enclose a whole field are treated as literal characters.
    """
    line, separator = as_column(line), as_column(separator)
    return F.coalesce(
        *[
            F.when(separator == sep, _split_on_separator(line, sep))
            for sep in known_separators
        ]
    )


def _split_on_separator(line: Column, separator: str) -> Column:
    sep_regex = re.escape(separator)
    field_regex = rf"{sep_regex}({_QUOTED_FIELD}(?={sep_regex}|\z)|[^{sep_regex}]*+)"
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(separator), line), F.lit(field_regex), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, sep_regex)
    )


def _unquote(field: Column) -> Column:
    content = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.rlike(rf"\A{_QUOTED_FIELD}\z"),
        F.replace(content, F.lit('""'), F.lit('"')),
    ).otherwise(field)
