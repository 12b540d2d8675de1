"""Format-preserving masking and pseudonymization of PII. Null input returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions import ColumnOrName, as_column


def mask_after_initial(text: ColumnOrName) -> Column:
    """Replace every character except the first with ``*``."""
    return F.rpad(F.substring(text, 1, 1), F.length(text), "*")


def mask_email(email: ColumnOrName) -> Column:
    """Mask the part before the last ``@`` and keep the domain. Without an ``@``, mask the whole value."""
    email = as_column(email)
    domain = F.when(
        email.contains("@"), F.concat(F.lit("@"), F.substring_index(email, "@", -1))
    ).otherwise("")
    return F.concat(
        mask_after_initial(F.left(email, F.length(email) - F.length(domain))), domain
    )


def mask_digits(text: ColumnOrName, keep_last: int = 4) -> Column:
    """Replace all but the last ``keep_last`` digits with ``*``, leaving other characters unchanged."""
    return F.regexp_replace(text, rf"\d(?=(?:\D*+\d){{{keep_last}}})", "*")


def pseudonymize(text: ColumnOrName, secret: str) -> Column:
    """Return a deterministic keyed hash, so that tokens match only when their inputs match.

    Without the secret, an attacker cannot check a guessed value against a token.
    """
    inner_hash = F.sha2(F.concat(F.lit(secret), as_column(text)), 256)
    return F.sha2(F.concat(F.lit(secret), inner_hash), 256)
