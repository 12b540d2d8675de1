"""Benchmark decontamination of training texts, using only built-in Spark functions."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.columns import (
    PLAIN_WORD_PATTERN,
    SEPARATORS,
    restore_columns,
    find_words,
    let,
    array_or_empty,
    extract_plain_words,
    row_key,
    prefilter_windows,
    stash_columns,
    text_or_empty,
    window_words,
    select_word_counts,
)
from martwright.operators.joins import enrich
from martwright.session import materialize_as_parquet

WINDOW_WORDS = 10
MAX_HASHES = 1 << 23


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    max_hashes: int = MAX_HASHES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, matched word positions (``hit_words``) and matching ``item_ids``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Any ``window_size`` consecutive words of an
    item, or all words of a shorter item, match anywhere in a document. Matching ignores ASCII case and
    punctuation. The window hashes are broadcast as a prefilter, and only candidates that pass it are
    compared with the benchmark text. With more than ``max_hashes`` windows, the hashes are bucketed
    modulo ``max_hashes``, which admits more false positives but does not change the result.

    Documents and items without words never match. An item with a null ID matches words but is omitted
    from ``item_ids``. Duplicate items count once, and duplicate rows each get the same result.
    """
    windows = materialize_as_parquet(_benchmark_windows(benchmark, window_size))
    filtered = materialize_as_parquet(
        _prefilter_docs(docs, windows, window_size, max_hashes)
    )
    return enrich(
        select_word_counts(filtered),
        _match_candidates(_select_candidates(filtered), windows),
        ["row_key"],
    ).select(
        "doc_id",
        "n_words",
        array_or_empty("hit_words").alias("hit_words"),
        array_or_empty("item_ids").alias("item_ids"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    window_size: int = WINDOW_WORDS,
    max_hashes: int = MAX_HASHES,
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, or keep all rows and remove the matched spans.

    Each matched word is removed along with its trailing punctuation and whitespace. Everything
    else, including null text, is left unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove either documents or spans, not {remove!r}")
    windows = materialize_as_parquet(_benchmark_windows(benchmark, window_size))
    candidates = materialize_as_parquet(
        _select_candidates(_prefilter_docs(docs, windows, window_size, max_hashes))
    )
    hits = materialize_as_parquet(
        _match_candidates(candidates, windows).select("row_key", "hit_words")
    )
    keyed_docs = stash_columns(docs, row_key=row_key(), text=F.col("text"))
    if remove == "documents":
        return restore_columns(
            enrich(keyed_docs, hits.select("row_key"), ["row_key"], "left_anti"), docs
        )
    text = F.col("text")
    hit_words = F.col("hit_words")
    cleaned_text = F.when(hit_words.isNull(), text).otherwise(
        _remove_words(text, hit_words)
    )
    return restore_columns(
        enrich(keyed_docs, hits, ["row_key"]), docs, text=cleaned_text
    )


def _prefilter_docs(
    docs: DataFrame, windows: DataFrame, window_size: int, max_hashes: int
) -> DataFrame:
    """Return each document's word count and the text (``wording``) of each window that passes the hash prefilter."""
    window_count, lengths = windows.agg(F.count("*"), F.collect_set("length")).first()
    join_key = (
        F.col("window_hash")
        if window_count <= max_hashes
        else F.pmod("window_hash", F.lit(max_hashes))
    )
    prefiltered = prefilter_windows(docs, lengths or [window_size], windows, join_key)
    return prefiltered.select(
        "row_key", "n_words", "position", F.array_join("window", " ").alias("wording")
    )


def _select_candidates(prefiltered: DataFrame) -> DataFrame:
    return prefiltered.filter(F.col("wording").isNotNull()).drop("n_words")


def _match_candidates(candidates: DataFrame, windows: DataFrame) -> DataFrame:
    """Return ``hit_words`` and ``item_ids`` for each ``row_key`` with an exact benchmark match."""
    verified = enrich(
        candidates, windows.drop("window_hash"), ["wording"], "inner", probe=candidates
    )

    def collect_union(arrays: Column) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))

    positions = F.sequence("position", F.col("position") + F.col("length") - 1)
    return verified.groupBy("row_key").agg(
        collect_union(positions).alias("hit_words"),
        collect_union(F.col("item_ids")).alias("item_ids"),
    )


def _benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    items = benchmark.select(
        "item_id", extract_plain_words(text_or_empty()).alias("words")
    ).filter(F.size("words") > 0)
    items = items.withColumn("length", F.least(F.size("words"), F.lit(window_size)))
    exploded = items.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length")))
    )
    keys = [
        F.array_join(window_words(), " ").alias("wording"),
        F.xxhash64(window_words()).alias("window_hash"),
    ]
    return exploded.groupBy(*keys, "length").agg(
        F.collect_set("item_id").alias("item_ids")
    )


def _remove_words(text: Column, positions: Column) -> Column:
    def join_remaining(words: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(words) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: words[position]), ""
        )

    prefix = F.regexp_extract(text, f"^[{SEPARATORS}]*", 0)
    return F.concat(
        prefix,
        let(find_words(text, f"{PLAIN_WORD_PATTERN}[{SEPARATORS}]*"), join_remaining),
    )
