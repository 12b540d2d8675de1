"""DuckDB SQL expressions shared by the jobs' queries."""

from __future__ import annotations


def ratio(numerator: str, denominator: str, places: int = 2) -> str:
    """Divide and round half away from zero. Uses integer math because DuckDB divides decimals as doubles."""
    dividend, divisor = (
        f"(({value})::DECIMAL(30,7) * 10000000)::HUGEINT"
        for value in (numerator, denominator)
    )
    magnitude = f"(2 * abs({dividend}) * {10**places} + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    unscaled_value = f"sign({dividend}) * sign({divisor}) * ({magnitude})"
    return f"(({unscaled_value})::DECIMAL(30,0) * {10**-places:.{places}f})::DECIMAL(18,{places})"


def title_case(text: str) -> str:
    """Lowercase characters that follow a letter or digit, and uppercase all others."""
    char = f"({text})[i]"
    continues_word = rf"i > 1 AND regexp_matches(({text})[i - 1], '[\pL\p{{Nd}}]')"
    cased_char = f"CASE WHEN {continues_word} THEN lower({char}) ELSE upper({char}) END"
    joined = f"array_to_string(list_transform(range(1, length({text}) + 1), lambda i: {cased_char}), '')"
    return f"CASE WHEN {text} = '' THEN '' ELSE {joined} END"


def parse_date(text: str) -> str:
    """Parse a ``yyyy-MM-dd`` date. Invalid input yields null."""
    is_well_formed = (
        rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001'"
    )
    return f"CASE WHEN {is_well_formed} THEN try_cast({text} AS DATE) END"


def parse_utc_timestamp(text: str) -> str:
    """Parse an ISO 8601 timestamp with ``Z`` or an offset and convert it to UTC. Invalid input yields null."""
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
    utc_timestamp = f"make_timestamp(epoch_us(try_cast({text} AS TIMESTAMPTZ)))"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {utc_timestamp} END"


def business_date(utc_timestamp: str) -> str:
    """Convert a UTC timestamp to the local date in Europe/Tallinn."""
    return f"timezone('Europe/Tallinn', timezone('UTC', {utc_timestamp}))::DATE"
