"""Per-document text statistics for quality rules. They use only built-in Spark functions and need no shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.llm.columns import WHITESPACE_WORD_PATTERN, count_words, find_words, let

# Characters common in markup, tables and spam.
_SYMBOL_PATTERN = r"[#*$%&|<>]"


def text_statistics(text: Column, ngram_size: int = 8) -> Column:
    """Return a struct of text statistics, all 0 for an empty text.

    ``n_words`` and ``word_chars`` count the words and their code points, ``n_symbols`` the markup
    characters, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words covered by any n-gram of ``ngram_size`` words that occurs more than once.
    """

    def build_statistics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_words(text, _SYMBOL_PATTERN),
            "n_dup_lines": let(
                F.filter(
                    F.split(text, "\n"),
                    lambda line: line.rlike(WHITESPACE_WORD_PATTERN),
                ),
                _count_duplicates,
            ),
            "n_repeat_words": _count_repeated_words(words, ngram_size),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    return let(find_words(text, WHITESPACE_WORD_PATTERN), build_statistics)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by repeated windows of ``width`` words.

    Windows are sorted by hash to make duplicates adjacent. Most texts have no duplicates and skip the sort.
    """
    starts = F.sequence(F.lit(1), F.size(words) - width + 1)
    hashes = let(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda word_hashes: F.transform(
            starts, lambda start: F.xxhash64(F.slice(word_hashes, start, width))
        ),
    )

    def count_covered(hashes: Column) -> Column:
        windows = F.transform(
            hashes,
            lambda value, start: F.struct(value.alias("hash"), start.alias("start")),
        )
        duplicate_starts = let(F.sort_array(windows), _duplicate_window_starts)
        return F.when(
            _count_duplicates(hashes) > 0,
            let(duplicate_starts, lambda offsets: _count_covered_words(offsets, width)),
        ).otherwise(0)

    return F.when(F.size(words) > width, let(hashes, count_covered)).otherwise(0)


def _duplicate_window_starts(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        return window["hash"].isin(
            F.get(windows, index - 1)["hash"], F.get(windows, index + 1)["hash"]
        )

    return F.sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column, width: int) -> Column:
    non_overlapping_lengths = F.transform(
        starts,
        lambda start, index: F.least(F.get(starts, index + 1) - start, F.lit(width)),
    )
    return F.aggregate(
        non_overlapping_lengths, F.lit(0), lambda total, count: total + count
    )
