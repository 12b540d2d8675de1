"""Executor-side functions of the Katz model, which process batches of texts or shards of its tables."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    segment_positions,
    hash_strings,
    splitmix64,
    find_runs,
    split_words,
)
from martwright.llm.blocks import (
    Sharding,
    pack_block,
    unpack_blocks,
    unpack_by_shard,
    unpack_in_chunks,
)
from martwright.llm.good_turing import MAX_DISCOUNTED_COUNT, Discounts
from martwright.llm.tasks import Batches, split_text_batches

MIN_LONG = -(1 << 63)
_END_TOKEN = -1
# Logarithms are summed as fixed-point multiples of this unit, so scores do not depend on summation order.
LOG_UNIT = 2.0**-32
PAIRS, CONTEXTS, QUESTIONS = range(3)
SUM_COLUMNS = ("tokens", "known", "log_counts", "log_probability")


@dataclass(frozen=True)
class Vocabulary:
    """Unigram distribution parameters and common word counts, broadcast to every task.

    A common word is encoded as its frequency rank. Any other word is encoded as its hash, which is negative.
    """

    common: pd.Series
    tokens: int
    distinct: int
    discounts: Discounts
    total: float
    unknown_probability: float
    shards: int

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to word codes."""
        ranks = self.common.index.get_indexer(hashes)
        return np.where(ranks < 0, hashes, ranks)

    def common_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Return the unigram probabilities of the given common words."""
        return self.discounts.apply(self.common.to_numpy()[codes]) / self.total

    def probability(self, count: Column) -> Column:
        """Return the unigram probability of a word with this count, or of the unknown word if it is null."""
        return F.coalesce(
            self.discounts.column(count) / self.total, F.lit(self.unknown_probability)
        )

    def spread(self, contexts: np.ndarray) -> np.ndarray:
        """Return how many shards each context is salted across, so that it fills at most a quarter of a shard."""
        frequencies = self.common.to_numpy()[: 4 * self.shards] / max(self.tokens, 1)
        shard_counts = np.minimum(
            np.ceil(4 * self.shards * frequencies).astype(np.int64), self.shards
        )
        return np.append(shard_counts, 1)[
            np.where((contexts >= 0) & (contexts < len(shard_counts)), contexts, -1)
        ]

    def shard(self, contexts: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Select one of each context's shards using a salt, which can be a word code or any other integer."""
        return (
            splitmix64(contexts) % self.shards + salts % self.spread(contexts)
        ) % self.shards


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the (negative) token hashes of all texts, and the token count of each text."""
    words, text_indices = split_words(texts)
    tokens = np.full(len(words) + len(texts), _END_TOKEN)
    tokens[np.arange(len(words)) + text_indices] = hash_strings(words) | MIN_LONG
    return tokens, np.bincount(text_indices, minlength=len(texts)) + 1


def _argsort_pairs(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the indices that sort by context, then by word."""
    context_ranks, word_ranks = (
        pd.factorize(codes, sort=True)[0] for codes in (contexts, words)
    )
    return np.argsort(context_ranks << 32 | word_ranks)


def _sum_by_key(
    keys: Sequence[np.ndarray], order: np.ndarray, *values: np.ndarray
) -> list[np.ndarray]:
    """Return the distinct keys followed by the per-key sums. ``order`` must make equal keys adjacent."""
    keys = [column[order] for column in keys]
    starts, _ = find_runs(*keys)
    return [
        *(column[starts] for column in keys),
        *(np.add.reduceat(column[order], starts) for column in values),
    ]


def count_words(batches: Batches) -> Batches:
    """Yield the word counts of each batch."""
    for batch in split_text_batches(batches):
        tokens = np.sort(_hash_tokens(batch["text"])[0])
        starts, counts = find_runs(tokens)
        yield pa.record_batch({"word": tokens[starts], "count": counts})


def count_pairs(vocabulary: Broadcast[Vocabulary], batches: Batches) -> Batches:
    """Yield the bigram counts of each batch, partitioned by shard."""
    vocab = vocabulary.value
    for batch in split_text_batches(batches):
        words = vocab.codes(_hash_tokens(batch["text"])[0])
        bigrams = np.roll(words, 1), words
        contexts, words, counts = _sum_by_key(
            bigrams, _argsort_pairs(*bigrams), np.ones_like(words)
        )
        yield Sharding(vocab.shards).deal(
            vocab.shard(contexts, words), contexts, words, counts
        )


def merge_pairs(
    shard: int, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Merge a shard's bigram counts into one row of the pairs table, with the count-of-counts in ``seen``."""
    contexts, words, counts = _sum_by_key(
        (contexts, words), _argsort_pairs(contexts, words), counts
    )
    count_of_counts = np.bincount(
        counts[counts <= MAX_DISCOUNTED_COUNT] - 1, minlength=MAX_DISCOUNTED_COUNT
    )
    block = pack_block([contexts, words, counts])
    return pa.record_batch(
        {
            "shard": [shard],
            "block": [block],
            "tokens": [counts.sum()],
            "seen": [count_of_counts],
        }
    )


def sum_successors(
    vocabulary: Broadcast[Vocabulary], discounts: Discounts, batches: Batches
) -> Batches:
    """Yield each context's count, the mass freed by discounting, and its common successors' unigram probability.

    Each rare successor is emitted as a separate row so that its probability can be looked up later.
    """
    for block in (block.as_py() for batch in batches for block in batch["block"]):
        contexts, words, counts = unpack_blocks([block])
        is_rare = words < 0
        unigram_probs = np.zeros(len(words))
        unigram_probs[~is_rare] = vocabulary.value.common_probabilities(words[~is_rare])
        starts, _ = find_runs(contexts)
        measures = {
            "count": counts,
            "freed": counts - discounts.apply(counts),
            "covered": unigram_probs,
        }
        sums = {
            name: np.add.reduceat(values, starts) for name, values in measures.items()
        }
        yield pa.record_batch(
            {
                "context": contexts[starts],
                "word": pa.nulls(len(starts), pa.int64()),
                **sums,
            }
        )
        zeros = {
            name: np.zeros(is_rare.sum(), values.dtype)
            for name, values in measures.items()
        }
        yield pa.record_batch(
            {"context": contexts[is_rare], "word": words[is_rare], **zeros}
        )


def deal_contexts(vocabulary: Broadcast[Vocabulary], batches: Batches) -> Batches:
    """Replicate each context's count, total and backoff weight to every shard that holds its bigrams."""
    vocab = vocabulary.value
    for chunk in itertools.batched(batches, 50):
        contexts, counts, totals, backoffs = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        shard_counts = vocab.spread(contexts)
        replicated = [
            np.repeat(column, shard_counts)
            for column in (contexts, counts, totals, _to_log_units(backoffs))
        ]
        yield Sharding(vocab.shards).deal(
            vocab.shard(replicated[0], segment_positions(shard_counts)), *replicated
        )


def deal_questions(
    vocabulary: Broadcast[Vocabulary],
    lanes: dict[int, int],
    sharding: Sharding,
    batches: Batches,
) -> Batches:
    """Route each token, with its document id and context, to a replica of its bigram's shard.

    ``lanes`` maps each replicated shard to its number of replicas.
    """
    vocab = vocabulary.value
    replica_counts = np.ones(vocab.shards, np.int64)
    replica_counts[list(lanes)] = list(lanes.values())
    for batch in split_text_batches(batches):
        tokens, lengths = _hash_tokens(batch["text"])
        words = vocab.codes(tokens)
        contexts = np.roll(words, 1)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), lengths)
        shards = vocab.shard(contexts, words)
        yield sharding.deal(
            shards + vocab.shards * (splitmix64(doc_ids) % replica_counts[shards]),
            doc_ids,
            contexts,
            words,
        )


def _to_log_units(values: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(values) / LOG_UNIT).astype(np.int64)


def answer_questions(
    vocabulary: Broadcast[Vocabulary],
    discounts: Discounts,
    by_document: Sharding,
    batches: Batches,
) -> Batches:
    """Run each shard's queries and partition the results by document. A shard's tables must precede its queries."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, shard_rows in itertools.groupby(rows, lambda row: row["shard"]):
        tables = {
            PAIRS: [np.empty(0, np.int64)] * 3,
            CONTEXTS: [np.empty(0, np.int64)] * 4,
        }
        for kind, kind_rows in itertools.groupby(shard_rows, lambda row: row["kind"]):
            blocks = (row["block"] for row in kind_rows)
            if kind != QUESTIONS:
                tables[kind] = unpack_blocks(blocks)
                continue
            shard = _Shard(
                vocabulary.value, discounts, tables.pop(PAIRS), tables.pop(CONTEXTS)
            )
            for queries in unpack_in_chunks(blocks):
                doc_ids, *results = shard.answer(*queries)
                yield by_document.deal(
                    splitmix64(doc_ids) % by_document.count, doc_ids, *results
                )


def add_up_answers(batches: Batches) -> Batches:
    """Aggregate results into per-document sums (null ``word``) and token counts per unresolved rare word."""
    for doc_ids, words, *measures in unpack_by_shard(batches):
        doc_ids, words, *sums = _sum_by_key(
            (doc_ids, words), _argsort_pairs(doc_ids, words), *measures
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "word": pa.array(words, mask=words == 0),
                **dict(zip(SUM_COLUMNS, sums)),
            }
        )


class _Shard:
    """In-memory lookup tables for one shard. The last element of each array is the default for missing keys."""

    def __init__(
        self,
        vocab: Vocabulary,
        discounts: Discounts,
        bigrams: Sequence[np.ndarray],
        contexts: Sequence[np.ndarray],
    ):
        self._known = vocab
        self._pairs = pd.Index(splitmix64(bigrams[0]) ^ bigrams[1])
        self._discounted = np.append(discounts.apply(bigrams[2]), 0)
        self._contexts = pd.Index(contexts[0])
        self._counts, self._totals, self._log_backoffs = map(
            np.append, contexts[1:], (0, 1, 0)
        )

    def answer(
        self, doc_ids: np.ndarray, contexts: np.ndarray, words: np.ndarray
    ) -> list[np.ndarray]:
        """Score the bigrams and return the document id, word and sum columns.

        Per-document rows with word 0 come first, then one row per token that backs off to a rare word.
        Every token of a text is also the context of one token, so context counts double as unigram counts.
        """
        context_idx = self._contexts.get_indexer(contexts)
        probs = (
            self._discounted[self._pairs.get_indexer(splitmix64(contexts) ^ words)]
            / self._totals[context_idx]
        )
        needs_backoff = probs == 0
        is_common_backoff = needs_backoff & (words >= 0)
        is_rare_backoff = needs_backoff & (words < 0)
        probs[is_common_backoff] = self._known.common_probabilities(
            words[is_common_backoff]
        )
        probs[is_rare_backoff] = 1

        log_probs = (
            _to_log_units(probs) + needs_backoff * self._log_backoffs[context_idx]
        )
        measures = (
            np.sign(self._counts[context_idx]),
            _to_log_units(self._counts[context_idx] + 1),
            log_probs,
        )
        starts, token_counts = find_runs(doc_ids)
        resolved = [
            doc_ids[starts],
            np.zeros_like(starts),
            token_counts,
            *np.add.reduceat(measures, starts, axis=1),
        ]
        unresolved = np.broadcast_arrays(
            doc_ids[is_rare_backoff], words[is_rare_backoff], 1, 0, 0, 0
        )
        return [np.concatenate(parts) for parts in zip(resolved, unresolved)]
