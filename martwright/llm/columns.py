"""Column expressions for text processing, and helpers that preserve input columns across an operator."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches tokens delimited by ASCII whitespace.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Non-alphanumeric ASCII characters, and the tokens they delimit. The characters are enumerated because
# Java's regex engine uses a lookup table for individual characters but a chain of calls for ranges.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
PLAIN_WORD_PATTERN = f"[^{SEPARATORS}]+"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit("")).alias(column)


def row_key() -> Column:
    """Build a non-null key from ``doc_id`` and a text hash, to distinguish rows with null or duplicate IDs."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "row_key"
    )


def find_words(text: Column, pattern: str) -> Column:
    """Extract all matches of a word pattern, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def count_words(text: Column, pattern: str) -> Column:
    """Count the matches of a word pattern."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_plain_words(text: Column) -> Column:
    """Tokenize the text, dropping ASCII punctuation and lowercasing ASCII letters."""
    return find_words(lower_ascii(text), PLAIN_WORD_PATTERN)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would re-evaluate it per element in an array function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_or_empty(array: Column | str) -> Column:
    """Return the array column with nulls replaced by empty arrays."""
    return F.coalesce(array, F.array())


def explode_word_windows(df: DataFrame, lengths: Iterable[int]) -> DataFrame:
    """Explode ``words`` into one row per sliding window, with its 0-based ``position``, ``length`` and ``window_hash``.

    The hash equals ``xxhash64`` of the window as an array. Spark's generated code does not copy
    ``words`` per window, so use it in the same stage and drop it before any shuffle.

    Each input row produces exactly one row with ``is_first`` set. Its hash is null if no window fits.
    """
    position = F.col("position")
    lengths = sorted(set(lengths))

    def build_window(length: int) -> Column:
        words = [F.get("words", position + offset) for offset in range(length)]
        return F.struct(
            F.lit(length).alias("length"), F.xxhash64(*words).alias("window_hash")
        )

    # A non-outer explode makes Spark add a filter for empty arrays, which would tokenize every text twice.
    exploded = df.select(
        "*", F.posexplode_outer("words").alias("position", "word")
    ).drop("word")
    windows = exploded.select("*", F.inline_outer(F.array(*map(build_window, lengths))))
    in_bounds = position + F.col("length") <= F.array_size("words")
    is_first = (F.coalesce(position, F.lit(0)) == 0) & (F.col("length") == lengths[0])
    output_columns = {
        "window_hash": F.when(in_bounds, F.col("window_hash")),
        "is_first": is_first,
    }
    return windows.filter(in_bounds | is_first).withColumns(output_columns)


def window_words() -> Column:
    """Return the words in the window for a row produced by :func:`explode_word_windows`."""
    return F.slice("words", F.col("position") + 1, F.col("length"))


def prefilter_windows(
    docs: DataFrame, lengths: Iterable[int], targets: DataFrame, join_key: Column
) -> DataFrame:
    """Tokenize each text once to count its words and find candidate windows that may match ``targets``.

    ``join_key`` is derived from ``window_hash``, and its distinct values in ``targets`` are broadcast.
    Each matching window produces a row with its ``row_key``, ``position`` and words (as ``window``).
    Exactly one row per input row has a non-null ``n_words``; its ``window`` may be null.
    """
    # The count is the size of the same array of matches, so Spark evaluates the regex only once.
    n_words = count_words(lower_ascii(text_or_empty()), PLAIN_WORD_PATTERN)
    tokenized = docs.select(
        row_key(),
        extract_plain_words(text_or_empty()).alias("words"),
        n_words.alias("n_words"),
    )
    hash_set = F.broadcast(targets.select(join_key.alias("member")).distinct())
    windows = explode_word_windows(tokenized, lengths).join(
        hash_set, join_key == F.col("member"), "left"
    )
    is_first = F.col("is_first")
    is_candidate = F.col("member").isNotNull()
    return windows.filter(is_first | is_candidate).select(
        "row_key",
        F.when(is_first, F.col("n_words")).alias("n_words"),
        "position",
        F.when(is_candidate, window_words()).alias("window"),
    )


def select_word_counts(prefiltered: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``row_key`` and ``n_words`` for each input row of :func:`prefilter_windows`."""
    return prefiltered.filter(F.col("n_words").isNotNull()).select(
        "row_key.doc_id", "row_key", "n_words"
    )


def stash_columns(docs: DataFrame, **working_columns: Column) -> DataFrame:
    """Append ``working_columns`` and give the input columns positional names to avoid name collisions."""
    stashed_names = [f"input_{index}" for index in range(len(docs.columns))]
    return docs.select("*", *working_columns.values()).toDF(
        *stashed_names, *working_columns
    )


def restore_columns(df: DataFrame, docs: DataFrame, **results: Column) -> DataFrame:
    """Restore the ``docs`` columns renamed by :func:`stash_columns`, replacing or appending those in ``results``."""
    names = {name.lower() for name in docs.columns}
    cols = [
        results.get(name.lower(), F.col(f"input_{index}")).alias(name)
        for index, name in enumerate(docs.columns)
    ]
    return df.select(
        *cols,
        *[column.alias(name) for name, column in results.items() if name not in names],
    )
