"""Tests for hashing, block packing, sharding and connected components."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import arrays, blocks
from martwright.llm.components import label_components
from martwright.llm.tasks import map_batches, split_text_batches
from martwright.llm.workspace import Workspace
from martwright.session import get_checkpoint_dir
from martwright.sources.literals import values
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import collect_sorted_rows


def test_split_words_matches_regex_reference():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    words, row_indices = arrays.split_words(pa.array(["skipped", *texts])[1:])
    expected = [
        (index, word)
        for index, text in enumerate(texts)
        for word in brute_force.split_lowercase_words(text)
    ]
    assert list(zip(row_indices.tolist(), words.to_pylist())) == expected


def test_string_hash_depends_on_every_byte_and_not_on_array_position():
    strings = sorted(
        {
            "a" * before + char + "a" * after
            for before in range(45)
            for after in range(9)
            for char in "b\0"
        }
    )
    hashes = arrays.hash_strings(pa.array(strings))
    assert len(set(hashes)) == len(strings)
    assert (
        arrays.hash_strings(pa.array(strings[::-1])[1:]).tolist()
        == hashes[::-1][1:].tolist()
    )


def test_string_cache_reuses_results_and_recomputes_after_eviction():
    computed = []

    def compute_lengths(strings):
        computed.extend(strings.to_pylist())
        return pc.utf8_length(strings)

    cache = arrays.StringCache(compute_lengths, capacity=4)
    for strings in (
        ["a", "bb", "a"],
        ["bb", "a", "ccc"],
        ["a", "d", "ee", "f" * 99],
        ["a", "ccc"],
    ):
        assert cache(pa.array(strings)).to_pylist() == list(map(len, strings))
    assert computed == ["a", "bb", "ccc", "d", "ee", "f" * 99, "ccc"]


def test_split_text_batches_yields_each_row_exactly_once():
    batch = pa.record_batch({"text": ["", "abc", "x" * 50, "", "de", "fg"]})
    slices = list(split_text_batches([batch, batch[:0]], max_bytes=4))
    assert len(slices) > 1 and pa.concat_batches(slices) == batch


@settings(max_examples=50)
@given(
    st.lists(
        st.sampled_from([0, 1, -1, 2**63 - 1, -(2**63)]) | st.integers(-999, 2**40),
        max_size=30,
    )
)
def test_pack_and_unpack_round_trip(numbers):
    column = np.array(numbers, np.int64)
    first, second = blocks.unpack_blocks(
        [blocks.pack_block([column, column[::-1]])] * 2
    )
    assert (first.tolist(), second.tolist()) == (numbers * 2, numbers[::-1] * 2)


def test_highly_compressed_blocks_unpack_in_bounded_chunks():
    block = blocks.pack_block([np.zeros(blocks.SHARD_ENTRIES // 4, np.int64)])
    sizes = [len(column) for (column,) in blocks.unpack_in_chunks([block] * 9)]
    assert (
        len(block) < 100
        and max(sizes) <= blocks.SHARD_ENTRIES
        and sum(sizes) == 9 * blocks.SHARD_ENTRIES // 4
    )


def test_multilevel_sharding_routes_entries_to_correct_shard(spark):
    sharding = blocks.Sharding(count=20, fan_out=3)

    def assign_shards(batches):
        return (
            sharding.deal(batch["id"].to_numpy() % 20, batch["id"].to_numpy())
            for batch in batches
        )

    def sum_shard(shard, numbers):
        return pa.record_batch({"shard": [shard], "total": [numbers.sum()]})

    totals_df = sharding.apply(
        map_batches(spark.range(1000), assign_shards, blocks.BLOCK_SCHEMA),
        sum_shard,
        "shard long, total long",
    )
    assert collect_sorted_rows(totals_df) == [
        (shard, sum(range(shard, 1000, 20))) for shard in range(20)
    ]


def test_labels_components_that_span_multiple_tasks(spark):
    nodes = random.Random(1).sample(range(10**9), 150)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *[(nodes[70], leaf) for leaf in nodes[71:]],
        (nodes[65], nodes[66]),
    ]
    random.Random(2).shuffle(edges)
    with Workspace(spark, "components-test") as workspace:
        stored_edges = workspace.store(values(spark, edges, "node long, other long"))
        labels = dict(
            collect_sorted_rows(
                label_components(stored_edges, workspace, task_edges=25)
            )
        )
    assert labels == brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert not list(
        Path(get_checkpoint_dir(spark).removeprefix("file:")).glob("components-test-*")
    )
