"""Tests for exact and fuzzy license text matching. The surrounding texts are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from martwright.llm.license_templates import KEY_PHRASES, Template
from martwright.llm.licenses import scan_licenses
from martwright.llm.tables import read_table
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, write_corpus
from tests.support import get_executed_plan, collect_sorted_rows


def test_finds_all_occurrences_of_exact_phrases(spark):
    rng = random.Random(1)
    fragments = "CC cc- by BY, all Rights rights_ reserved. General public license licenses é\n".split(
        " "
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "cc by"),
        (20, "cc by"),
        (20, "by cc"),
        (None, "All rights\nreserved"),
    ]
    rows += [
        (size, " ".join(rng.choices(fragments, k=size)))
        for size in [*range(100, 140), 50_000]
    ]

    def compute_expected_matches(text):
        words = brute_force.split_alphanumeric_words(text)
        spans = [
            (start, start + len(window) - 1, phrase.label, 1.0)
            for phrase in KEY_PHRASES
            for start, window in enumerate(
                brute_force.ngrams(words, len(phrase.text.split()))
            )
            if " ".join(window) == phrase.text
        ]
        return len(words), sorted(spans)

    actual = collect_sorted_rows(
        scan_licenses(create_documents_df(spark, rows), KEY_PHRASES)
    )
    expected = [(doc_id, *compute_expected_matches(text)) for doc_id, text in rows]
    assert actual == sorted(expected, key=lambda row: (row[0] is not None, row))


def test_tokenizes_edge_case_and_duplicate_rows_without_regex_character_ranges(
    spark, tmp_path
):
    rows = [
        (None, None),
        (None, "CC\x00BY"),
        (1, ""),
        (2, "cc"),
        (3, "x cc~by"),
        (3, "x cc~by"),
        (3, "cc\x80by"),
    ]
    result_df = scan_licenses(
        read_table(spark, write_corpus(tmp_path, documents=rows), "documents")
    )
    assert collect_sorted_rows(result_df) == [
        (None, 0, []),
        (None, 2, [(0, 1, "cc-by", 1.0)]),
        (1, 0, []),
        (2, 1, []),
        (3, 1, []),
        *[(3, 3, [(1, 2, "cc-by", 1.0)])] * 2,
    ]
    char_classes = re.findall(r"\[\^.*?]", get_executed_plan(result_df))
    assert char_classes and not any("-" in char_class for char_class in char_classes)


def test_small_insertions_and_deletions_do_not_split_span(spark):
    words = [f"w{i}" for i in range(20)]
    words_by_doc_id = {
        1: ["x", *words],
        2: [*words[:8], "x", "y", *words[8:14], *words[15:]],
        3: words * 2,
        4: [*words[:10], *["x"] * 30, *words[10:]],
        5: words[::-1],
        6: words[:15],
    }
    docs = create_documents_df(
        spark,
        {doc_id: " ".join(doc_words) for doc_id, doc_words in words_by_doc_id.items()},
    )
    assert dict(
        collect_sorted_rows(
            scan_licenses(docs, [Template("own", " ".join(words), 0.8)]),
            "doc_id",
            "spans",
        )
    ) == {
        1: [(1, 20, "own", 1.0)],
        2: [(0, 20, "own", 0.95)],
        3: [(0, 19, "own", 1.0), (20, 39, "own", 1.0)],
        4: [],
        5: [],
        6: [],
    }


def test_labels_reworded_standard_notice(spark):
    notice = """# Permission is hereby granted, free of charge, to ANY person or company obtaining a copy of this
        # software and associated files (the "Software"), to deal in the Software without restriction"""
    assert collect_sorted_rows(
        scan_licenses(create_documents_df(spark, {1: notice})), "spans.label"
    ) == [(["mit"],)]


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError):
        scan_licenses(create_documents_df(spark, {}), [Template("none", "...")])
