"""Tests for token shards and their perfect hash index."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.llm import perfect_hash
from martwright.llm.token_ids import Encoder, resolve_tokenizer_path
from martwright.llm.token_store import TokenStore
from martwright.sources.literals import values
from tests import support
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import collect_sorted_rows

TOKENIZER = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　",
    "  ",
    "\n\n",
    "a",
    "É",
    "'s",
    "'",
    "1",
    "!",
    "<",
    "…",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[TOKENIZER, "word_bpe_49k.json"])
def encoder(request):
    with open(resolve_tokenizer_path(request.param), "rb") as tokenizer_file:
        return request.param, Encoder(tokenizer_file.read())


@settings(max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=4
    )
)
def test_piecewise_encoding_matches_reference_token_ids(encoder, texts):
    tokenizer_name, encoder = encoder
    ids, token_counts = encoder.encode(pa.array(texts, pa.string()))
    expected = brute_force.encode_with_reference_tokenizer(tokenizer_name, texts)
    assert (ids.tolist(), token_counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@pytest.mark.parametrize("size", [1, 2, 3, 7, 20_000])
def test_hash_function_is_perfect_and_minimal(size):
    keys = np.unique(np.random.default_rng(size).integers(-(2**63), 2**63 - 1, size))
    slots = perfect_hash.lookup_slots(keys, perfect_hash.find_pilots(keys), size)
    assert sorted(slots) == list(range(size))
    with pytest.raises(ValueError):
        perfect_hash.find_pilots(np.append(keys, keys[0]))


def test_shards_store_raw_token_ids_in_order_and_support_lookup_by_key(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (None, "no id"),
        (-5, "a"),
        (-5, "a"),
        (-5, "b"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_text(rng, 60_000)),
    ]
    rows += [(doc_id, generate_text(rng, 20)) for doc_id in range(100, 400, 3)]
    path = tmp_path / "a store"
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        shuffled_df = create_documents_df(spark, rng.sample(rows, len(rows)))
        TokenStore.write(
            shuffled_df,
            str(path),
            resolve_tokenizer_path(TOKENIZER),
            end_id=2,
            keys_per_index_file=3,
        )

    shards = sorted(path.glob("shard-*.bin"))
    expected = [
        ids + [2]
        for ids in brute_force.encode_with_reference_tokenizer(
            TOKENIZER, [text for _, text in rows]
        )
    ]
    assert len(shards) > 1
    assert np.concatenate(
        [np.fromfile(shard, "<u2") for shard in shards]
    ).tolist() == sum(expected, [])

    store = TokenStore.open(spark, str(path))
    spans_df = store.lookup(store.keys(spark)).select(
        "doc_id", "start", "n_tokens", F.crc32("ids")
    )
    assert collect_sorted_rows(spans_df) == brute_force.compute_token_spans(rows)

    lookup_keys_df = values(
        spark,
        [(3,), (3,), (-5,), *[(missing_id,) for missing_id in range(1000, 1200)]],
        "doc_id int",
    )
    lookup_results = sorted(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist())
        for row in store.lookup(lookup_keys_df).collect()
    )
    assert lookup_results == [(-5, expected[1]), (3, expected[7]), (3, expected[7])]
    with pytest.raises(FileExistsError):
        TokenStore.write(
            shuffled_df, str(path), resolve_tokenizer_path(TOKENIZER), end_id=2
        )


def test_supports_string_keys_and_token_ids_exceeding_uint16(spark, tmp_path):
    docs = values(spark, [("b", "one"), ("a", "")], "doc_id string, text string")
    store = TokenStore.write(
        docs, str(tmp_path / "wide"), resolve_tokenizer_path(TOKENIZER), end_id=70_000
    )
    row = store.lookup(docs.filter("doc_id = 'b'")).first()
    assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (1, [505, 70_000])
