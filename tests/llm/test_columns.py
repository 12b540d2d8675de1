"""Tests for word and n-gram column expressions. All texts are synthetic."""

from __future__ import annotations

import re

from martwright.llm.columns import (
    PLAIN_WORD_PATTERN,
    count_words,
    extract_plain_words,
    text_or_empty,
)
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df
from tests.support import get_executed_plan, collect_sorted_rows


def test_splits_words_on_all_separators_without_regex_character_ranges(spark):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *[f"{char}A{char}{char}b{char}" for char in map(chr, range(300))],
            ]
        )
    )
    docs_df = create_documents_df(spark, texts).repartition(2)
    words_df = docs_df.select(
        "doc_id",
        extract_plain_words(text_or_empty()),
        count_words(text_or_empty(), PLAIN_WORD_PATTERN),
    )
    expected = {
        doc_id: brute_force.split_alphanumeric_words(text)
        for doc_id, text in texts.items()
    }
    assert collect_sorted_rows(words_df) == [
        (doc_id, words, len(words)) for doc_id, words in expected.items()
    ]
    char_classes = re.findall(r"\[\^.*?]", get_executed_plan(words_df))
    assert char_classes and not any("-" in char_class for char_class in char_classes)
