"""Tests for the token-counting transducer against the reference tokenizer library."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.token_counts import count_tokens_per_text, count_tokens
from martwright.llm.token_ids import resolve_tokenizer_path
from martwright.llm.transducer import CountingTransducer
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import collect_sorted_rows

TOKENIZER = "word_bpe_49k.json"
TEXT_FRAGMENTS = [
    *"'srevltmd !.1\n\xa0ßİΣ́日😀",
    "'ll",
    "the",
    "international",
    "ization",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.text(max_size=30) | st.lists(
    st.sampled_from(TEXT_FRAGMENTS), max_size=20
).map("".join)


@pytest.fixture(scope="module")
def transducer():
    return CountingTransducer(Path(resolve_tokenizer_path(TOKENIZER)).read_bytes())


def get_reference_token_counts(texts):
    return list(map(len, brute_force.encode_with_reference_tokenizer(TOKENIZER, texts)))


@settings(max_examples=200)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4), st.sampled_from([1, 3, 16]))
def test_counts_match_reference_regardless_of_chunk_boundaries(
    transducer, texts, chunk_length
):
    assert count_tokens_per_text(
        transducer, texts, chunk_length
    ).tolist() == get_reference_token_counts(texts)


def test_counts_match_reference_for_words_spanning_many_chunks(transducer):
    texts = [
        "x" + "a" * 3001,
        "ha" * 999,
        "=" * 2000,
        generate_text(random.Random(1), 900).replace(" ", ""),
    ]
    assert count_tokens_per_text(
        transducer, texts, 32
    ).tolist() == get_reference_token_counts(texts)


def test_counts_every_row_when_transducer_is_recompiled(spark):
    rows = [(None, "no id"), *enumerate(EDGE_CASE_TEXTS), (50, "twice"), (50, "twice")]
    rows += [(60, generate_text(random.Random(1), 200_000))]
    counts_df = count_tokens(
        create_documents_df(spark, rows),
        resolve_tokenizer_path(TOKENIZER),
        max_transitions=10,
    )
    expected = zip(rows, get_reference_token_counts(text for _, text in rows))
    assert collect_sorted_rows(counts_df) == [
        (doc_id, len((text or "").encode()), count)
        for (doc_id, text), count in expected
    ]


def test_rejects_unsupported_tokenizer_type(spark):
    with pytest.raises(ValueError):
        count_tokens(
            create_documents_df(spark, {1: "a"}),
            resolve_tokenizer_path("byte_bpe_50k.json"),
        )
