"""Tests for benchmark decontamination, checked against a brute-force n-gram scan."""

from __future__ import annotations

import random

import pytest

from martwright.llm.decontamination import MAX_HASHES, decontaminate, find_contamination
from martwright.llm.tables import read_table
from martwright.sources.literals import values
from tests.llm import brute_force
from tests.llm.corpora import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows, settings


def create_benchmark_df(spark, items):
    return with_clashing_columns(values(spark, items, "item_id bigint, text string"))


@pytest.mark.parametrize(
    "max_hashes", [MAX_HASHES, 16], ids=["whole hashes", "folded hashes"]
)
def test_find_contamination_matches_brute_force(spark, max_hashes):
    rng = random.Random(1)
    passages = [generate_text(rng, size) for size in (3, 9, 10, 11, 40)]
    items = [*enumerate(passages), (4, passages[4]), (10, passages[4])]
    items += [(None, "one"), (11, None), (12, "?!"), (13, "la la")]
    texts = [*EDGE_CASE_TEXTS, *passages, f"{generate_text(rng, 30_000)} {passages[4]}"]
    for passage in passages * 8:
        words = passage.split()
        excerpt = words[rng.randrange(2) : len(words) - rng.randrange(2)]
        texts.append(
            f"{generate_text(rng, 5)} {rng.choice([' ', ', ', '-']).join(excerpt).title()} {generate_text(rng, 5)}"
        )
    texts = dict(enumerate(texts))

    with settings(spark, NO_BROADCAST_CONF):
        actual = collect_sorted_rows(
            find_contamination(
                create_documents_df(spark, texts),
                create_benchmark_df(spark, items),
                max_hashes=max_hashes,
            )
        )
    matches = brute_force.find_benchmark_matches(texts, items)
    assert actual == [
        (doc_id, len(brute_force.split_alphanumeric_words(text)), *matches[doc_id])
        for doc_id, text in texts.items()
    ]


def test_handles_edge_case_and_duplicate_rows_without_rescanning_input(spark, tmp_path):
    rows = [
        (None, None),
        (None, "a b c"),
        (1, ""),
        (2, "a"),
        (3, "x a b"),
        (3, "x a b"),
        (3, "x y"),
        (4, "?"),
    ]
    docs_df = read_table(spark, write_corpus(tmp_path, documents=rows), "documents")
    result_df = find_contamination(
        docs_df, create_benchmark_df(spark, [(7, "a b"), (8, "a b c")])
    )
    assert collect_sorted_rows(result_df) == [
        (None, 0, [], []),
        (None, 3, [0, 1, 2], [7, 8]),
        (1, 0, [], []),
        (2, 1, [], []),
        (3, 2, [], []),
        *[(3, 3, [1, 2], [7])] * 2,
        (4, 0, [], []),
    ]
    assert not set(result_df.inputFiles()) & set(docs_df.inputFiles())


def test_decontaminate_removes_documents_or_matched_spans(spark):
    rows = [(None, "- Keep É: the SECRET answer! And this."), (1, None)]
    rows += [(2, "clean"), (2, "clean"), (2, "secret-answer")]
    docs_df = create_documents_df(spark, rows)
    benchmark_df = create_benchmark_df(spark, [(1, "secret answer")])
    assert (
        collect_sorted_rows(decontaminate(docs_df, benchmark_df))
        == collect_sorted_rows(docs_df)[1:4]
    )
    cleaned_df = decontaminate(docs_df, benchmark_df, remove="spans")
    assert cleaned_df.columns == docs_df.columns
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (None, "- Keep É: the And this."),
        (1, None),
        (2, ""),
        *rows[2:4],
    ]
    assert collect_sorted_rows(
        decontaminate(docs_df, create_benchmark_df(spark, []))
    ) == collect_sorted_rows(docs_df)
