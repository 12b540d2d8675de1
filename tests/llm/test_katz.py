"""Tests for the sharded Katz backoff model against a recursive reference implementation."""

from __future__ import annotations

import random

import numpy as np
import pytest

from martwright.llm.good_turing import Discounts
from martwright.llm.katz import KatzModel
from tests.llm import brute_force
from tests.llm.corpora import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
)
from tests.support import collect_sorted_rows, settings


def test_good_turing_total_discount_equals_singleton_count():
    count_frequencies = [1000, 300, 140, 80, 50, 35]
    counts = np.arange(1, 7)
    assert np.dot(
        count_frequencies, counts - Discounts.estimate(count_frequencies).apply(counts)
    ) == pytest.approx(1000)
    assert Discounts.estimate([0, 9, 0, 0, 0, 4]).apply(counts) == pytest.approx(
        [0.5, 1.5, 2.5, 3.5, 4.5, 6]
    )


def test_scores_match_reference_across_many_shards_and_lanes(spark, tmp_path):
    rng = random.Random(1)
    training_texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(rng, 40) for _ in range(150)],
        "very common " * 9000,
        "twice",
        "twice",
    ]
    texts_to_score = dict(
        enumerate(
            [
                *training_texts,
                *[generate_text(rng, 40) + " unheard of" for _ in range(30)],
            ]
        )
    )
    with settings(spark, NO_BROADCAST_CONF):
        KatzModel.train(
            create_documents_df(spark, enumerate(training_texts)),
            str(tmp_path),
            max_common_words=300,
            shard_entries=2000,
        )
        actual = collect_sorted_rows(
            KatzModel.open(spark, str(tmp_path)).score(
                create_documents_df(spark, texts_to_score)
            )
        )
    reference_model = brute_force.KatzBackoffModel(training_texts)
    assert actual == [
        pytest.approx((doc_id, *reference_model.figures(text)))
        for doc_id, text in texts_to_score.items()
    ]


def test_probabilities_sum_to_one_for_each_context():
    model = brute_force.KatzBackoffModel(
        [generate_text(random.Random(seed), 50, syllables=2) for seed in range(20)]
        + ["x y"] * 9
    )
    for history in [(), (None,), ("ba",), ("x",), ("unheard",)]:
        assert sum(
            model.probability(history, word) for word in [*model.words, "unheard"]
        ) == pytest.approx(1)


def test_scores_are_summed_per_doc_id_and_match_hand_computed_values(spark, tmp_path):
    model = KatzModel.train(create_documents_df(spark, {1: "a"}), str(tmp_path))
    actual = collect_sorted_rows(
        model.score(create_documents_df(spark, [(None, "A"), (None, "a"), (2, None)])),
        "doc_id",
        "n_tokens",
        "score",
    )
    # Each observed bigram has discounted probability 1/2. The end token's unigram probability is 1/4,
    # and the start token's backoff weight is (1/2) / (3/4).
    assert actual == [
        (None, 4, pytest.approx(np.log10(1 / 16))),
        (2, 1, pytest.approx(np.log10(1 / 6))),
    ]


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark, tmp_path):
    model = KatzModel.train(create_documents_df(spark, {}), str(tmp_path))
    assert collect_sorted_rows(model.score(create_documents_df(spark, {1: "a b"}))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
