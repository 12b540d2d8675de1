"""Tests for the string kernel and the toxicity model. The insults used here are synthetic."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import string_kernel
from martwright.llm.toxicity import ToxicityModel
from martwright.llm.word_windows import WordWindows
from martwright.sources.literals import values
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import collect_sorted_rows

TOXIC_WORDS = ["snorkwit", "blatherchump", "dolthy"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    clean_rows = [(generate_text(rng, 12), 0) for _ in range(300)]
    toxic_rows = [
        (
            f"{generate_text(rng, 5)} {rng.choice(TOXIC_WORDS)}, {generate_text(rng, 5)}",
            1,
        )
        for _ in range(40)
    ]
    edge_case_rows = [(None, 1), ("", 0), ("unlabelled", None), toxic_rows[0]]
    return ToxicityModel.from_sentences(
        values(
            spark, clean_rows + toxic_rows + edge_case_rows, "text string, toxic int"
        )
    )


def test_kernel_sums_over_all_gapped_subsequences():
    def extract_features(word):
        padded, weights = f" {word} ".ljust(4), Counter()
        for indices in itertools.combinations(range(len(padded)), 4):
            if (skips := indices[-1] - indices[0] - 3) <= 2:
                weights["".join(padded[i] for i in indices)] += 0.5**skips
        return {
            subsequence: weight / math.hypot(*weights.values())
            for subsequence, weight in weights.items()
        }

    words = ["banana", "bandana", "a", "", "ananas", "zé😀zé"]
    vectors = list(map(extract_features, words))
    expected = [
        [sum(left.get(key, 0) * right[key] for key in right) for right in vectors]
        for left in vectors
    ]
    np.testing.assert_allclose(string_kernel.kernel(words, words), expected, atol=1e-6)


def test_detects_insults_obfuscated_with_separators_and_inserted_characters(
    spark, model
):
    obfuscated_insults = [
        "Snorkwit!",
        "snorkxwit",
        "blatther7chump",
        "s.n.o.r.k.w.i.t",
        "d o l t h y",
        "dol-thy",
        "you,dolthy",
    ]
    rng = random.Random(2)
    toxic_texts = [
        f"{generate_text(rng, 9)} {insult} {generate_text(rng, 9)}"
        for insult in obfuscated_insults
    ]
    toxic_texts += [f"{generate_text(rng, 100_000)} snorkwit"]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 100_000),
        generate_text(rng, 5000).replace(" ", ""),
        "unlabelled",
    ]
    scores = [
        score
        for _, score in collect_sorted_rows(
            model.score(
                create_documents_df(spark, enumerate(toxic_texts + clean_texts))
            )
        )
    ]
    assert [score >= 0.7 for score in scores] == [True] * len(toxic_texts) + [
        False
    ] * len(clean_texts)
    assert scores[len(toxic_texts) :][:3] == [0, 0, 0] and max(scores) <= 1


@pytest.mark.parametrize("labelled", ["sentences", "documents"])
def test_learns_and_detects_toxic_phrases_made_of_benign_words(spark, labelled):
    # These phrases are synthetic, and each of their words is common in the clean texts.
    phrases = ["go boil your hat", "soup brain"]
    rng = random.Random(3)
    words = " ".join(phrases).split()

    def pad_with_text(fragment):
        return f"{generate_text(rng, 5)} {fragment} {generate_text(rng, 5)}"

    rows = [(pad_with_text(word), 0) for word in words * 50] + [
        (pad_with_text(fragment), 1) for fragment in [*phrases, "dolthy"] * 15
    ]
    training_df = values(
        spark,
        [(index, *row) for index, row in enumerate(rows)],
        "doc_id bigint, text string, toxic int",
    )
    if labelled == "sentences":
        model = ToxicityModel.from_sentences(training_df)
    else:
        model = ToxicityModel.from_documents(training_df, training_df)

    toxic_texts = [
        *map(pad_with_text, [*phrases, "Go, boil\nyour HAT!", "dolthy"]),
        f"{generate_text(rng, 50_000)} soup brain",
    ]
    clean_texts = [
        *map(pad_with_text, [*words, "brain soup", "hat your boil go"]),
        "soup",
        "brain",
        generate_text(rng, 5000),
        *EDGE_CASE_TEXTS,
    ]
    scores = [
        score
        for _, score in collect_sorted_rows(
            model.score(
                create_documents_df(spark, enumerate(toxic_texts + clean_texts))
            )
        )
    ]
    assert [score >= 0.7 for score in scores] == [True] * len(toxic_texts) + [
        False
    ] * len(clean_texts)


def test_highest_scoring_window_matches_brute_force_search():
    rng = random.Random(4)
    words = ["a", "aaaa", "ban", "banana", "nab", "zé😀"]
    examples = ["ban banana", "a a a", "nab zé😀", "aaaa ban"]
    classifier = string_kernel.KernelMachine.fit(
        examples, np.array([1.0, 1, -1, -1]), np.full(4, 10), examples
    )
    texts = [rng.choices(words, k=rng.randrange(12)) for _ in range(200)]
    windows_per_text = [
        [
            " ".join(text[start : start + n])
            for n in (2, 3, 4)
            for start in range(len(text) - n + 1)
        ]
        for text in texts
    ]
    margins, top_windows = WordWindows(pa.array(texts), 4, 32).worst(classifier)
    np.testing.assert_allclose(
        margins,
        [
            classifier.margins(windows).max(initial=-np.inf)
            for windows in windows_per_text
        ],
    )
    np.testing.assert_allclose(
        classifier.margins(top_windows.drop_null().to_pylist()),
        margins[np.isfinite(margins)],
    )
    assert WordWindows(pa.array([[""]]), 4, 32).worst(classifier)[0] == [-np.inf]


def test_drop_toxic_preserves_clean_rows(spark, model):
    docs = create_documents_df(
        spark, [(1, "dolthy"), (1, "bade"), (2, None), (None, "figo"), (None, "figo")]
    )
    assert collect_sorted_rows(model.drop_toxic(docs, 0.7)) == [
        row for row in collect_sorted_rows(docs) if row[1] != "dolthy"
    ]


def test_model_trained_without_toxic_examples_drops_no_rows(spark):
    docs = create_documents_df(spark, {1: "bade figo", 2: "dolthy"})
    labels_df = values(
        spark, [(1, 0), (1, 0), (2, None), (None, 1)], "doc_id bigint, toxic int"
    )
    assert (
        ToxicityModel.from_documents(docs, labels_df).drop_toxic(docs, 0.1).count() == 2
    )
