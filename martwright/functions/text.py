"""String cleaning and normalization for names, keys and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions import ColumnOrName, as_column

_WORD_OR_DELIMITER_PATTERN = r"\p{javaLetterOrDigit}+|\P{javaLetterOrDigit}+"


def normalize_key(text: ColumnOrName) -> Column:
    """Lowercase the text and trim surrounding spaces. Tabs and other whitespace are preserved."""
    return F.lower(F.trim(text))


def match_key(text: ColumnOrName) -> Column:
    """Build a normalized join key. Blank text becomes null so that it never matches."""
    return F.nullif(normalize_key(text), F.lit(""))


def squish(text: ColumnOrName) -> Column:
    """Collapse each run of Unicode whitespace into a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def capitalize(text: ColumnOrName) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def title_case(text: ColumnOrName) -> Column:
    """Capitalize every run of letters and digits: ``ann-o'hara`` becomes ``Ann-O'Hara``.

    Spark's ``initcap`` treats only spaces as word boundaries, which is wrong for such names.
    """
    tokens = F.regexp_extract_all(text, F.lit(_WORD_OR_DELIMITER_PATTERN), 0)
    return F.array_join(F.transform(tokens, capitalize), "")


def concat_with_space(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Concatenate two values with a space. Returns null if either is null."""
    return F.concat(
        as_column(first).cast("string"), F.lit(" "), as_column(second).cast("string")
    )


def split_name(full_name: ColumnOrName) -> tuple[Column, Column]:
    """Split a full name at the first space. The second part is empty if there is no space."""
    first_name = F.substring_index(full_name, " ", 1)
    return first_name, F.substr(full_name, F.length(first_name) + 2)


def format_padded_code(prefix: str, number: ColumnOrName, width: int) -> Column:
    """Format a zero-padded code such as ``SKU-0042``. Numbers wider than ``width`` are not truncated."""
    digits = as_column(number).cast("string")
    return F.concat(
        F.lit(prefix), F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")
    )


def short_digest(text: ColumnOrName, length: int = 8) -> Column:
    """Return the first ``length`` hex digits of the text's MD5 hash, in uppercase."""
    return F.upper(F.substring(F.md5(text), 1, length))


def digits_only(text: ColumnOrName) -> Column:
    """Remove all characters except the digits 0-9. Returns null if there are no digits."""
    return F.nullif(F.regexp_replace(text, r"\D+", ""), F.lit(""))


def safe_name(text: ColumnOrName, max_length: int = 64) -> Column:
    """Sanitize text for a table or directory name, replacing all but ASCII letters and digits with ``_``."""
    return F.substring(F.regexp_replace(text, r"\W", "_"), 1, max_length)
