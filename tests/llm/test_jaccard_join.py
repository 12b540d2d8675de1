"""Tests for the adaptive prefix-filtering Jaccard join, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest

from martwright.llm.jaccard_join import JaccardJoin
from martwright.llm.shingle_index import choose_required_matches
from tests.llm import brute_force
from tests.llm.corpora import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
)
from tests.support import counted_work, collect_sorted_rows, settings


def generate_near_duplicates(seed: int) -> dict[int, str | None]:
    """Generate texts by applying small edits to a few originals, so that many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE"]
    shared_prefix = generate_text(rng, 25)
    for num_words, num_variants in [(3, 6), (12, 15), (40, 25), (90, 70), (300, 8)]:
        variants = [generate_text(rng, num_words).split()]
        for _ in range(num_variants):
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(3)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randrange(2)] = generate_text(
                    rng, rng.randrange(2)
                ).split()
            variants.append(words)
        texts += [" ".join(words) for words in variants]
    texts += [
        f"{shared_prefix} {generate_text(rng, num_words)}" for num_words in range(30)
    ]
    return dict(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize(
    "join", [JaccardJoin(), JaccardJoin(2, 0.9, shard_entries=900, crowd=2, tile=5)]
)
def test_groups_match_brute_force(spark, join):
    texts = generate_near_duplicates(join.shingle_words)
    groups = brute_force.connected_components(
        texts,
        brute_force.find_similar_pairs(texts, join.shingle_words, str(join.threshold)),
    )
    sizes = {
        doc_id: len(brute_force.shingles(text, join.shingle_words))
        for doc_id, text in texts.items()
    }
    expected = [(doc_id, sizes[doc_id], groups[doc_id]) for doc_id in sorted(texts)]
    assert (
        collect_sorted_rows(join.groups(create_documents_df(spark, texts))) == expected
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = generate_near_duplicates(3)
    with settings(spark, NO_BROADCAST_CONF):
        pairs_df, members_df = JaccardJoin(shard_entries=2000, tile=7).pairs(
            create_documents_df(spark, texts)
        )
    set_ids = dict(collect_sorted_rows(members_df))
    expected = brute_force.find_similar_pairs(texts)
    assert all(
        (set_ids[left] == set_ids[right]) == (similarity == 1)
        for (left, right), similarity in expected.items()
    )
    canonical_ids = set(set_ids.values())
    assert collect_sorted_rows(pairs_df) == [
        (*pair, similarity)
        for pair, similarity in expected.items()
        if canonical_ids.issuperset(pair)
    ]


def test_deduplicate_keeps_one_row_per_group_with_all_columns(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    long_text = generate_text(random.Random(1), 100_000)
    at_threshold = [(1, make_text("a", 100)), (2, make_text("a", 75))]
    below_threshold = [(3, make_text("b", 100)), (4, make_text("b", 74))]
    edge_cases = [
        (5, None),
        (6, None),
        (7, "again"),
        (7, "again"),
        (7, "other"),
        (None, "no id"),
        (8, "No id"),
    ]
    docs_df = create_documents_df(
        spark,
        [
            *at_threshold,
            *below_threshold,
            *edge_cases,
            (9, long_text),
            (10, f"{long_text} end"),
        ],
    )
    deduped_df = JaccardJoin().deduplicate(docs_df)
    assert deduped_df.columns == docs_df.columns and set(
        collect_sorted_rows(deduped_df)
    ) <= set(collect_sorted_rows(docs_df))
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduped_df, "doc_id")] == [
        None,
        1,
        3,
        4,
        5,
        6,
        7,
        7,
        9,
    ]


def test_deduplicate_does_not_shuffle_text_when_duplicates_are_few(spark):
    texts = {
        doc_id: generate_text(random.Random(doc_id % 45), 30) for doc_id in range(50)
    }
    deduped_df = JaccardJoin().deduplicate(create_documents_df(spark, texts))
    with counted_work(spark) as metrics:
        assert (
            collect_sorted_rows(deduped_df, "doc_id", "text")
            == list(texts.items())[:45]
        )
    assert metrics["shuffled"] == 0


def test_deduplicate_handles_many_duplicate_rows_with_broadcast_disabled(spark):
    rows = [(None, None), (1, "same words"), (2, "Same words")] * 400 + [
        (3, "alone"),
        (4, ""),
    ]
    with settings(spark, NO_BROADCAST_CONF):
        deduped_rows = collect_sorted_rows(
            JaccardJoin().deduplicate(create_documents_df(spark, rows)),
            "doc_id",
            "text",
        )
    assert deduped_rows == [(None, None), (1, "same words"), (3, "alone"), (4, "")]


def test_comparison_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    words = generate_text(random.Random(1), 200).split()
    candidate_counts = []
    original_verify = JaccardJoin._verify
    texts = {
        i: " ".join([*words[: i % 200], f"x{i}", *words[i % 200 :]]) for i in range(600)
    }

    def counting_verify(join, candidates_df, shingle_sets):
        candidate_counts.append(candidates_df.count())
        return original_verify(join, candidates_df, shingle_sets)

    monkeypatch.setattr(JaccardJoin, "_verify", counting_verify)
    assert set(
        collect_sorted_rows(
            JaccardJoin().groups(create_documents_df(spark, texts)), "component_id"
        )
    ) == {(0,)}
    assert sum(candidate_counts) < 3 * len(texts)


def test_prefix_extends_only_while_next_tokens_are_low_cost():
    def get_required_matches(*tokens):
        doc_freqs, weights = np.array(tokens).T
        return choose_required_matches(doc_freqs, weights, base_prefix=9, size=200)

    assert get_required_matches((3, 3), (3, 3), (3, 3), (9000, 50)) == 1
    assert get_required_matches((3, 3), (3, 3), (3, 3), (4, 50)) == 4
    assert get_required_matches((3, 3), (3, 1), (3, 1), (3, 4), (4, 1)) == 2
    assert get_required_matches((3, 150)) == 1


def test_rejects_zero_threshold():
    with pytest.raises(ValueError):
        JaccardJoin(threshold=0)
