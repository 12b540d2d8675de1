"""Index a corpus's shingle sets for adaptive prefix filtering, ordered by ascending document frequency.

Shingles that occur in exactly the same sets always match together, so they are merged into one token
weighted by the number of shingles. The overlap of two near-duplicates then reduces to a few tokens.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    segment_positions,
    hash_strings,
    to_list_array,
    splitmix64,
    find_runs,
    split_words,
)
from martwright.llm.blocks import BLOCK_SCHEMA, Sharding
from martwright.llm.columns import row_key, text_or_empty
from martwright.llm.tasks import Batches, map_batches, schema_ddl, split_text_batches
from martwright.llm.workspace import Workspace

# Shingles in at least this many texts of a batch are pre-counted, and salted if they exceed this fraction of a shard.
_HOT_SHINGLE_THRESHOLD = 3
_SALTED_SHARE = 0.001
_MAX_SALTED_SHINGLES = 1 << 16
# 48 bits are enough to distinguish shingles within a shard, and tokens within a pair of sets.
_SHORT_HASH_MASK = (1 << 48) - 1

_MAX_MATCHES = 8
# Cost of verifying one shingle, relative to pairing two sets that share a prefix token.
_VERIFY_COST = 0.05

_SETS_SCHEMA = """
    node long, size long, matches long, prefix array<struct<token: long, weight: long, room: long>>,
    tokens map<long, long>"""


@dataclass(frozen=True)
class ShingleIndex:
    """The index's two materialized tables. Texts with identical shingle sets share one ``node``.

    ``members`` holds each row's ``row_key``, set ``size`` and ``node`` (null for an empty set).
    ``sets`` holds the nodes with enough shared shingles to reach the threshold: ``node``, ``size``,
    the weights of their shared ``tokens``, their ``prefix``, and the number of prefix ``matches``
    required of a candidate. Each prefix token has its ``weight`` within the prefix and ``room``, an
    upper bound on the overlap with any set for which it contains one of the first common shingles.
    """

    members: DataFrame
    sets: DataFrame


def build_index(
    docs: DataFrame,
    width: int,
    threshold: Fraction,
    entries_per_shard: int,
    workspace: Workspace,
) -> ShingleIndex:
    """Compute each shingle's document frequency and sort every set by it."""
    spark = docs.sparkSession
    texts = docs.select(row_key(), text_or_empty())
    schema = f"{schema_ddl(texts, 'row_key')}, node long, size long, crowded array<struct<shingle: long, texts: long>>"
    summaries = workspace.store(
        map_batches(texts, partial(_summarize_texts, width), schema)
    )

    entry_count = summaries.agg(F.sum("size")).first()[0] or 0
    sharding = Sharding.for_entries(spark, entry_count, entries_per_shard)
    hot_shingles = (
        summaries.select(F.inline("crowded"))
        .groupBy("shingle")
        .agg(F.sum("texts").alias("texts"))
    )
    skewed_shingles = hot_shingles.where(
        F.col("texts") > _SALTED_SHARE * entry_count / sharding.count
    )
    top_shingles = (
        skewed_shingles.orderBy(F.desc("texts"), "shingle")
        .limit(_MAX_SALTED_SHINGLES)
        .toArrow()
    )
    salted = spark.sparkContext.broadcast(
        pd.Series(top_shingles["texts"].to_numpy(), top_shingles["shingle"].to_numpy())
    )

    # Row IDs encode far more compactly than node hashes. Sorting keeps them deterministic across task retries.
    numbered_texts = texts.sortWithinPartitions("text").select(
        F.monotonically_increasing_id().alias("row"), "text"
    )
    by_shingle = map_batches(
        numbered_texts, partial(_shard_shingles, width, salted, sharding), BLOCK_SCHEMA
    )
    by_row = sharding.apply(
        by_shingle, partial(_count_document_frequencies, salted, sharding), BLOCK_SCHEMA
    )
    sets = sharding.apply(
        by_row, partial(_sort_sets_by_frequency, threshold), _SETS_SCHEMA
    )
    return ShingleIndex(summaries.drop("crowded"), workspace.store(sets))


def choose_required_matches(
    doc_freqs: np.ndarray, weights: np.ndarray, base_prefix: int, size: int
) -> int:
    """Choose how many prefix shingles a candidate must match (Wang, Li and Feng, "Can we beat the prefix filtering?").

    Requiring m matches extends the prefix by m - 1 shingles, and the set must be paired with every other
    set containing them. In return, fewer candidates need verification. These are estimated as the larger of
    two groups: sets sharing a token of weight at least m, and sets containing all of the last m shingles.
    """
    pair_counts = np.repeat(doc_freqs - 1, weights)[: base_prefix + _MAX_MATCHES - 1]
    matches = np.arange(1, len(pair_counts) - base_prefix + 2)
    in_base_prefix = np.cumsum(weights) - weights < base_prefix
    single_token_candidates = (weights >= matches[:, None]) @ (
        (doc_freqs - 1) * in_base_prefix
    )
    candidates = np.maximum(single_token_candidates, pair_counts[base_prefix - 1])
    return int(
        matches[
            np.argmin(
                np.cumsum(pair_counts)[base_prefix - 1 :]
                + candidates * 2 * size * _VERIFY_COST
            )
        ]
    )


def _build_shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as one flat array, plus each text's set size and node."""
    words, text_indices = split_words(texts)
    word_counts = np.bincount(text_indices, minlength=len(texts))
    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    padded_hashes = np.zeros(len(words) + (len(texts) + 1) * width, np.int64)
    padded_hashes[np.arange(len(words)) + text_indices * width] = hash_strings(words)
    window_hashes = padded_hashes[:-width]
    for offset in range(1, width):
        window_hashes = (
            splitmix64(window_hashes) ^ padded_hashes[offset : offset - width]
        )

    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    text_starts = np.cumsum(word_counts + width) - word_counts - width
    shingles = splitmix64(
        window_hashes[
            np.repeat(text_starts, shingle_counts) + segment_positions(shingle_counts)
        ]
    )
    for text_shingles in np.split(shingles, np.cumsum(shingle_counts)[:-1]):
        text_shingles.sort()
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    distinct, _ = find_runs(text_indices, shingles)
    shingles = shingles[distinct]
    sizes = np.bincount(text_indices[distinct], minlength=len(texts))
    prefix_sums = np.concatenate([[0], np.cumsum(shingles)])[np.cumsum(sizes)]
    return shingles, sizes, splitmix64(np.diff(prefix_sums, prepend=0))


def _summarize_texts(width: int, batches: Batches) -> Batches:
    """Yield each text's node and set size. A batch's hot shingles are attached to its first row."""
    for batch in split_text_batches(batches):
        shingles, sizes, nodes = _build_shingle_sets(batch["text"], width)
        shingles.sort()
        run_starts, doc_freqs = find_runs(shingles)
        is_hot = doc_freqs >= _HOT_SHINGLE_THRESHOLD
        hot_shingles = pa.StructArray.from_arrays(
            [shingles[run_starts[is_hot]], doc_freqs[is_hot]], ["shingle", "texts"]
        )
        columns = {
            "row_key": batch["row_key"],
            "node": pa.array(nodes, mask=sizes == 0),
            "size": sizes,
            "crowded": to_list_array(
                hot_shingles, np.where(np.arange(len(batch)), 0, len(hot_shingles))
            ),
        }
        yield pa.record_batch(columns)


def _shard_shingles(
    width: int, salted: Broadcast[pd.Series], sharding: Sharding, batches: Batches
) -> Batches:
    """Emit (key, row, size) entries, partitioned by shingle.

    Shingle entries have size 0. Salted shingles get a negative key and are partitioned by their row's node instead.
    Each row also emits one header entry containing its set size, keyed by its node.
    """
    for batch in split_text_batches(batches):
        shingles, sizes, nodes = _build_shingle_sets(batch["text"], width)
        is_first = ~pd.Index(nodes).duplicated() & (sizes > 0)
        shingles = shingles[np.repeat(is_first, sizes)]
        rows = batch["row"].to_numpy()[is_first]
        sizes = sizes[is_first]
        nodes = nodes[is_first]

        shingle_rows = np.repeat(rows, sizes)
        salted_ranks = salted.value.index.get_indexer(shingles)
        partition_keys = np.where(salted_ranks < 0, shingles, np.repeat(nodes, sizes))
        keys = np.where(
            salted_ranks < 0, shingles >> 16 & _SHORT_HASH_MASK, -1 - salted_ranks
        )
        entries = zip(
            (partition_keys, keys, shingle_rows, np.zeros_like(keys)),
            (nodes, nodes, rows, sizes),
        )
        partition_keys, *columns = map(np.concatenate, entries)
        yield sharding.deal(partition_keys % sharding.count, *columns)


def _count_document_frequencies(
    salted: Broadcast[pd.Series],
    sharding: Sharding,
    shard: int,
    keys: np.ndarray,
    rows: np.ndarray,
    sizes: np.ndarray,
) -> pa.RecordBatch:
    """Emit a (row, document frequency, token, weight) entry for each token that a row shares with other rows.

    The header entry of each node's first row is also forwarded, as a token with document frequency 0.
    """
    header_indices = np.flatnonzero(sizes)
    header_indices = header_indices[
        np.lexsort((rows[header_indices], keys[header_indices]))
    ]
    first_per_node = header_indices[find_runs(keys[header_indices])[0]]
    headers = (
        rows[first_per_node],
        np.zeros_like(first_per_node),
        keys[first_per_node],
        sizes[first_per_node],
    )

    keys, rows = keys[sizes == 0], rows[sizes == 0]
    order = np.argsort(keys)
    run_starts, run_lengths = find_runs(keys[order])
    order = order[
        np.repeat((run_lengths > 1) | (keys[order[run_starts]] < 0), run_lengths)
    ]
    keys, rows = keys[order], rows[order]

    run_starts, run_lengths = find_runs(keys)
    tokens = np.repeat(
        np.add.reduceat(splitmix64(rows), run_starts) & _SHORT_HASH_MASK, run_lengths
    )
    doc_freqs = np.repeat(run_lengths, run_lengths)
    is_salted = keys < 0
    tokens[is_salted], doc_freqs[is_salted] = (
        keys[is_salted],
        salted.value.to_numpy()[-1 - keys[is_salted]],
    )

    order = np.lexsort((tokens, rows))
    run_starts, weights = find_runs(rows[order], tokens[order])
    shared_entries = (
        *(column[order[run_starts]] for column in (rows, doc_freqs, tokens)),
        weights,
    )
    rows, *columns = map(np.concatenate, zip(shared_entries, headers))
    return sharding.deal(splitmix64(rows) % sharding.count, rows, *columns)


def _tokens_by_node(
    rows: np.ndarray, doc_freqs: np.ndarray, tokens: np.ndarray, weights: np.ndarray
) -> list[np.ndarray]:
    """Return node, size, document frequency, token and total weight for rows with a header, rarest token first."""
    order = np.lexsort((tokens, doc_freqs, rows))
    distinct, _ = find_runs(rows[order], tokens[order])
    weights = np.add.reduceat(weights[order], distinct)
    rows, doc_freqs, tokens = (
        column[order[distinct]] for column in (rows, doc_freqs, tokens)
    )
    row_starts = np.repeat(*find_runs(rows))
    keep_mask = (doc_freqs[row_starts] == 0) & (doc_freqs > 0)
    return [
        column[keep_mask]
        for column in (
            tokens[row_starts],
            weights[row_starts],
            doc_freqs,
            tokens,
            weights,
        )
    ]


def _sort_sets_by_frequency(
    threshold: Fraction, shard: int, *entries: np.ndarray
) -> pa.RecordBatch:
    """Sort each set by document frequency and compute its prefix.

    Shingles unique to one text would sort first and never match, so they only count toward the prefix length.
    """
    nodes, sizes, doc_freqs, tokens, weights = _tokens_by_node(*entries)
    set_starts, token_counts = find_runs(nodes)
    shared_counts = np.add.reduceat(weights, set_starts)
    min_overlaps = -(-sizes[set_starts] * threshold.numerator // threshold.denominator)
    base_prefixes = shared_counts - min_overlaps + 1
    can_match = base_prefixes > 0
    matches = np.ones(len(set_starts), np.int64)
    for index in np.flatnonzero(can_match):
        span = slice(set_starts[index], set_starts[index] + token_counts[index])
        matches[index] = choose_required_matches(
            doc_freqs[span], weights[span], base_prefixes[index], sizes[span.start]
        )

    set_indices = np.repeat(np.arange(len(set_starts)), token_counts)
    positions = (
        np.cumsum(weights)
        - weights
        - (np.cumsum(shared_counts) - shared_counts)[set_indices]
    )
    prefix_weights = np.minimum(
        weights, (base_prefixes + matches - 1)[set_indices] - positions
    )
    overlap_bounds = shared_counts[set_indices] - np.maximum(
        positions - matches[set_indices] + 1, 0
    )
    prefixes = pa.StructArray.from_arrays(
        [tokens, prefix_weights, overlap_bounds], ["token", "weight", "room"]
    ).filter(prefix_weights > 0)
    columns = {
        "node": nodes[set_starts],
        "size": sizes[set_starts],
        "matches": matches,
        "prefix": to_list_array(
            prefixes,
            np.bincount(set_indices[prefix_weights > 0], minlength=len(set_starts)),
        ),
        "tokens": pa.MapArray.from_arrays(
            np.append(set_starts, len(tokens)).astype(np.int32), tokens, weights
        ),
    }
    return pa.record_batch(columns).filter(can_match)
