"""License detection by n-gram diagonal voting, using only built-in Spark functions."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.columns import (
    PLAIN_WORD_PATTERN,
    count_words,
    array_or_empty,
    extract_plain_words,
    row_key,
    text_or_empty,
    window_words,
    explode_word_windows,
)
from martwright.llm.license_templates import KEY_PHRASES, NOTICES, Template
from martwright.operators.joins import enrich
from martwright.sources.literals import values

# Template n-grams are broadcast. Even the full texts of all common licenses fit within this limit.
MAX_TEMPLATE_WORDS = 1_000_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = KEY_PHRASES + NOTICES,
    ngram_size: int = 3,
    max_drift: int = 4,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and the ``spans`` that match a license template.

    Each text n-gram that matches a template n-gram votes for a diagonal: its position in the text
    minus its position in the template. A verbatim copy puts all its votes on one diagonal, and each
    inserted or deleted word shifts the subsequent votes. Diagonals up to ``max_drift`` apart are
    therefore merged, except for exact-match templates. A span is kept if its n-grams, verified word
    by word, reach the template's minimum coverage.

    Each span has zero-based ``first_word`` and ``last_word`` indices, a ``label`` and a ``coverage``.
    Spans are sorted and may overlap. Matching ignores case and ASCII punctuation. A null or empty
    text has no words and no spans, and duplicate rows each get the same result.
    """
    template_sizes = [
        len(re.findall(PLAIN_WORD_PATTERN, template.text)) for template in templates
    ]
    if (
        not template_sizes
        or not all(template_sizes)
        or sum(template_sizes) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"give templates of at least one word each and at most {MAX_TEMPLATE_WORDS} in all"
        )
    ngram_sizes = {min(size, ngram_size) for size in template_sizes}

    texts = docs.select(row_key(), extract_plain_words(text_or_empty()).alias("words"))
    template_ngrams = _template_grams(docs, templates, ngram_sizes, max_drift)
    votes = (
        explode_word_windows(texts, ngram_sizes)
        .join(F.broadcast(template_ngrams), "window_hash")
        .select(
            "row_key",
            "template",
            (F.col("position") - F.col("offset")).alias("diagonal"),
            F.when(window_words() == F.col("gram"), F.col("offset")).alias(
                "verified_offset"
            ),
        )
    )
    diagonals = votes.groupBy("row_key", "template", "diagonal").agg(
        F.collect_set("verified_offset").alias("offsets")
    )
    spans = _verify_spans(
        _merge_adjacent_diagonals(diagonals.filter(F.size("offsets") > 0))
    )

    doc_spans = spans.groupBy("row_key").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )
    word_counts = docs.select(
        "doc_id",
        row_key(),
        count_words(text_or_empty(), PLAIN_WORD_PATTERN).alias("n_words"),
    )
    return enrich(word_counts, doc_spans, ["row_key"]).select(
        "doc_id", "n_words", array_or_empty("spans").alias("spans")
    )


def _template_grams(
    docs: DataFrame,
    templates: Sequence[Template],
    ngram_sizes: set[int],
    max_drift: int,
) -> DataFrame:
    records = [
        (template_id, *template) for template_id, template in enumerate(templates)
    ]
    templates_df = values(
        docs.sparkSession,
        records,
        "number int, label string, text string, min_coverage double",
    )
    size = F.size("words")
    # Cap the drift well below the template size so that two consecutive mentions are not merged.
    template_drift = F.when(
        F.col("min_coverage") < 1, F.least(F.lit(max_drift), F.floor(size / 3))
    ).otherwise(0)
    template = F.struct(
        "number",
        "label",
        "min_coverage",
        "length",
        size.alias("size"),
        template_drift.alias("drift"),
    )
    ngrams = explode_word_windows(
        templates_df.withColumn("words", extract_plain_words(F.col("text"))),
        ngram_sizes,
    )
    return ngrams.filter(
        F.col("length") == F.least(size, F.lit(max(ngram_sizes)))
    ).select(
        "window_hash",
        template.alias("template"),
        F.col("position").alias("offset"),
        window_words().alias("gram"),
    )


def _merge_adjacent_diagonals(diagonals: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("row_key", "template").orderBy("diagonal")
    diagonal = F.col("diagonal")
    is_new_band = diagonal - F.lag("diagonal").over(window_spec) > F.col(
        "template.drift"
    )
    banded = diagonals.withColumn("is_apart", is_new_band).withColumn(
        "band", F.count_if("is_apart").over(window_spec)
    )
    return banded.groupBy("row_key", "template", "band").agg(
        F.min(diagonal + F.array_min("offsets")).alias("first_gram"),
        F.max(diagonal + F.array_max("offsets")).alias("last_gram"),
        F.flatten(F.collect_list("offsets")).alias("offsets"),
    )


def _verify_spans(bands: DataFrame) -> DataFrame:
    end_offset = F.col("template.length") - 1
    covered = F.array_distinct(
        F.flatten(
            F.transform("offsets", lambda start: F.sequence(start, start + end_offset))
        )
    )
    span = F.struct(
        F.col("first_gram").cast("long").alias("first_word"),
        (F.col("last_gram") + end_offset).cast("long").alias("last_word"),
        F.col("template.label").alias("label"),
        (F.size(covered) / F.col("template.size")).alias("coverage"),
    )
    spans = bands.select("row_key", "template", span.alias("span"))
    return spans.filter(F.col("span.coverage") >= F.col("template.min_coverage"))
