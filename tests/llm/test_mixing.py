"""Tests for water-filling budget allocation across sources and the resulting document copy counts."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martwright.llm.mixing import mix, named_weights, plan_mix, cyclic_weights
from martwright.sources.literals import values
from tests.llm.corpora import NO_BROADCAST_CONF, with_clashing_columns
from tests.support import collect_sorted_rows, settings


def create_documents_with_sizes(spark, sizes_by_source):
    sizes = [
        (source, size)
        for source, doc_sizes in sizes_by_source.items()
        for size in doc_sizes
    ]
    rows = [
        (doc_id, "w " * size, source) for doc_id, (source, size) in enumerate(sizes)
    ]
    return with_clashing_columns(
        values(spark, rows, "doc_id bigint, text string, source string")
    )


def summarize_by_source(plan_df):
    sampled_size = F.sum(F.col("size") * F.col("copies"))
    return collect_sorted_rows(
        plan_df.groupBy("source", "source_size", "target").agg(
            sampled_size, F.min("copies"), F.max("copies")
        )
    )


def test_redistributed_excess_can_push_another_source_over_its_cap(spark):
    docs = create_documents_with_sizes(
        spark, {"B": [1] * 690, "a": [1] * 100, "é": [1] * 10, None: [1] * 200}
    )
    # With a 1000-word budget and weights 1, 2, 3, 1, "é" is capped at 30 words.
    # Redistributing the excess would allocate 485 to "a", which is in turn capped at 300.
    assert summarize_by_source(plan_mix(docs, cyclic_weights([1, 2, 3]))) == [
        (None, 200, 335, 335, 1, 2),
        ("B", 690, 335, 335, 0, 1),
        ("a", 100, 300, 300, 3, 3),
        ("é", 10, 30, 30, 3, 3),
    ]


def test_oversized_budget_respects_caps_and_excludes_unweighted_sources(spark):
    docs = create_documents_with_sizes(
        spark, {"a": [4, 50_000], "blank": [0], "unnamed": [9]}
    )
    plan_df = plan_mix(
        docs, named_weights({"a": 1, "blank": 5}), budget_share=10, max_epochs=2
    )
    assert summarize_by_source(plan_df) == [
        ("a", 50_004, 100_008, 100_008, 2, 2),
        ("blank", 0, 0, 0, 0, 0),
        ("unnamed", 9, 0, 0, 0, 0),
    ]


def test_targets_are_met_within_half_a_document_regardless_of_partitioning(spark):
    rng = random.Random(1)
    docs = create_documents_with_sizes(
        spark, {"a": rng.choices(range(40), k=900), "b": rng.choices(range(40), k=400)}
    )
    weights = named_weights({"a": 1, "b": 2.5})
    plan_df = plan_mix(docs, weights)
    for _, _, target, sampled_size, min_copies, max_copies in summarize_by_source(
        plan_df
    ):
        assert abs(sampled_size - target) <= 20 and max_copies == min_copies + 1
    with settings(spark, NO_BROADCAST_CONF):
        assert collect_sorted_rows(
            plan_mix(docs.repartition(5), weights)
        ) == collect_sorted_rows(plan_df)
    assert collect_sorted_rows(plan_mix(docs, weights, seed=1)) != collect_sorted_rows(
        plan_df
    )


def test_short_documents_offset_rounding_error_from_long_documents(spark):
    docs = create_documents_with_sizes(
        spark, {"a": [1] * 600 + [150, 250], "b": [1] * 1000}
    )
    (_, _, target, sampled_size, _, _), _ = summarize_by_source(
        plan_mix(docs, named_weights({"a": 1, "b": 3}))
    )
    assert sampled_size == target == 500


def test_mix_replicates_entire_rows(spark):
    rows = [
        (None, "a b", "x"),
        (1, "c", "x"),
        (1, "c", "x"),
        (2, None, "x"),
        (3, "d e f g", None),
    ]
    docs = with_clashing_columns(
        values(spark, rows, "doc_id bigint, text string, source string")
    )
    mixed_df = mix(docs, named_weights({"x": 1}))
    assert mixed_df.columns == docs.columns
    assert Counter(collect_sorted_rows(mixed_df)) == Counter(
        collect_sorted_rows(docs.filter("source = 'x'")) * 2
    )


def test_rejects_negative_budget(spark):
    with pytest.raises(ValueError):
        plan_mix(
            create_documents_with_sizes(spark, {"a": [1]}),
            cyclic_weights([1]),
            budget_share=-1,
        )
