"""Tests for text statistics and per-host removal of frequent lines."""

from __future__ import annotations

import random

from martwright.llm.columns import text_or_empty
from martwright.llm.line_frequency import LineLimits, remove_frequent_lines
from martwright.llm.text_statistics import text_statistics
from martwright.sources.literals import values
from tests.llm import brute_force
from tests.llm.corpora import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows, settings


def create_documents_with_sources(spark, rows):
    return with_clashing_columns(
        values(spark, rows, "doc_id bigint, text string, source string")
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *["x " * size for size in (7, 8, 9)],
        generate_text(rng, 25_000) * 2,
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n", "\n"], k=size))
        for size in range(10, 90)
    ]
    stats_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", text_statistics(text_or_empty())
    )
    assert collect_sorted_rows(stats_df) == [
        (doc_id, brute_force.compute_text_stats(text))
        for doc_id, text in enumerate(texts)
    ]


def test_line_frequency_counts_distinct_texts_per_host(spark):
    rows = [
        (1, "Page 1 of 3\n\nabcdefghijklmnopqrstuvwx", None),
        (2, "abcdefgh\n page 22  OF 30\r", None),
        (3, "page 3 of 3\nab\npage 3 of 3", None),
        (4, "page 1 of 3", "other"),
        *[(doc_id, "a much copied text", "other") for doc_id in (5, 5, 6, None)],
        (7, "again\nagain\nagain\nagain", "other"),
        (8, None, "other"),
        (9, " \n", None),
    ]
    docs = create_documents_with_sources(spark, rows)
    with settings(spark, NO_BROADCAST_CONF):
        cleaned_df = remove_frequent_lines(docs, limits=LineLimits(min_documents=2))
        assert collect_sorted_rows(cleaned_df, *docs.columns) == collect_sorted_rows(
            docs
        )
        assert collect_sorted_rows(
            cleaned_df,
            "doc_id",
            "clean_text",
            "n_removed_lines",
            "remaining_share",
            "depleted",
        ) == [
            (None, "a much copied text", 0, 1.0, False),
            (1, "\nabcdefghijklmnopqrstuvwx", 1, 0.75, False),
            (2, "abcdefgh", 1, 0.5, False),
            (3, "ab", 2, 1 / 9, True),
            (4, "page 1 of 3", 0, 1.0, False),
            *[(doc_id, "a much copied text", 0, 1.0, False) for doc_id in (5, 5, 6)],
            (7, "again\nagain\nagain\nagain", 0, 1.0, False),
            (8, "", 0, 0.0, True),
            (9, " \n", 0, 0.0, True),
        ]


def test_default_limit_is_independent_of_host_size(spark):
    rng = random.Random(1)
    rows = [
        (
            None,
            generate_text(rng, 9) + "\nin five" * (i < 5) + "\nin six" * (i < 6),
            host,
        )
        for host, n_docs in [("small", 10), ("large", 5000)]
        for i in range(n_docs)
    ]
    removed_counts_df = (
        remove_frequent_lines(create_documents_with_sources(spark, rows))
        .groupBy("source")
        .sum("n_removed_lines")
    )
    assert collect_sorted_rows(removed_counts_df) == [("large", 6), ("small", 6)]


def test_limit_scales_with_host_size_up_to_max_documents(spark):
    rng = random.Random(1)

    def generate_host_rows(host, n_docs, n_with_shared_line):
        return [
            (None, generate_text(rng, 9) + "\nshared" * (i < n_with_shared_line), host)
            for i in range(n_docs)
        ]

    docs = create_documents_with_sources(
        spark,
        generate_host_rows("at limit", 40, 4)
        + generate_host_rows("over limit", 40, 5)
        + generate_host_rows("over ceiling", 200, 9),
    )
    cleaned_df = remove_frequent_lines(
        docs, limits=LineLimits(host_share=0.1, min_documents=1, max_documents=8)
    )
    removed_counts_df = cleaned_df.groupBy("source").sum("n_removed_lines")
    assert collect_sorted_rows(removed_counts_df) == [
        ("at limit", 0),
        ("over ceiling", 9),
        ("over limit", 5),
    ]
