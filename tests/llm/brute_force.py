"""Brute-force reference implementations of the corpus operators in plain Python."""

from __future__ import annotations

import functools
import itertools
import math
import re
import string
import struct
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from fractions import Fraction

from tokenizers import Tokenizer

from martwright.llm.token_ids import resolve_tokenizer_path

TextsById = Mapping[int, str | None]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_on_whitespace((text or "").translate(_ASCII_LOWERCASE_TABLE))


def split_alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


@functools.cache
def _load_tokenizer(tokenizer: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(tokenizer))


def encode_with_reference_tokenizer(
    tokenizer: str, texts: Iterable[str | None]
) -> list[list[int]]:
    return [
        _load_tokenizer(tokenizer).encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


def compute_token_spans(rows: list[tuple[int, str | None]]) -> list[tuple]:
    """Return (doc_id, start, n_tokens, checksum) for each row. Rows must be in storage order."""
    spans, start = [], 0
    for (doc_id, _), ids in zip(
        rows,
        encode_with_reference_tokenizer(
            "byte_bpe_50k.json", [text for _, text in rows]
        ),
    ):
        spans.append(
            (
                doc_id,
                start,
                len(ids) + 1,
                zlib.crc32(struct.pack(f"<{len(ids) + 1}I", *ids, 2)),
            )
        )
        start += len(ids) + 1
    return spans


def find_benchmark_matches(
    texts: TextsById, items: Iterable[tuple], ngram_size: int = 10
) -> dict[int, tuple[list[int], list]]:
    """Return the matched word positions and benchmark item IDs for each document."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := split_alphanumeric_words(text):
            for ngram in ngrams(words, min(ngram_size, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    matches = {}
    for doc_id, text in texts.items():
        words = split_alphanumeric_words(text)
        positions = set()
        item_ids = set()
        for length in lengths:
            for start, ngram in enumerate(ngrams(words, length)):
                if ngram in item_ids_by_ngram:
                    positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[ngram]
        matches[doc_id] = sorted(positions), sorted(item_ids - {None})
    return matches


def compute_text_stats(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 8-grams."""
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(ngrams(words, 8))
    starts = [
        start for start, ngram in enumerate(ngrams(words, 8)) if ngram_counts[ngram] > 1
    ]
    repeated_positions = {start + offset for start in starts for offset in range(8)}
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def shingles(text: str | None, shingle_size: int = 5) -> frozenset:
    words = split_lowercase_words(text)
    return frozenset(ngrams(words, min(shingle_size, len(words))) if words else [])


def find_similar_pairs(
    texts: TextsById, shingle_size: int = 5, threshold: str = "0.75"
) -> dict[tuple[int, int], float]:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    pairs = {}
    for left, right in itertools.combinations(sorted(shingle_sets), 2):
        if overlap := len(shingle_sets[left] & shingle_sets[right]):
            similarity = Fraction(
                overlap, len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
            )
            if similarity >= Fraction(threshold):
                pairs[left, right] = float(similarity)
    return pairs


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


class KatzBackoffModel:
    """Textbook recursive implementation of a Katz backoff bigram model. None is the end-of-text token."""

    def __init__(self, texts: Iterable[str | None]):
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                self.followers[(context,)][word] += 1
                self.followers[()][word] += 1
        self.seen = [Counter(), Counter()]
        for history, counts in self.followers.items():
            self.seen[len(history)].update(counts.values())
        self.words = self.followers[()]
        self._smoothed_total = self.words.total() + len(self.words) + 1
        self._normalized = {}

    @staticmethod
    def events(text: str | None) -> list[tuple]:
        return list(itertools.pairwise([None, *split_lowercase_words(text), None]))

    def discounted(self, order: int, count: int) -> float:
        count_freqs = self.seen[order]
        if count > 5:
            return count
        if count_freqs[1] > 6 * count_freqs[6]:
            correction = 6 * count_freqs[6] / count_freqs[1]
            factor = (
                (count + 1) * count_freqs[count + 1] / (count_freqs[count] * count)
                - correction
            ) / (1 - correction)
            if 0 < factor < 1:
                return factor * count
        return count - 0.5

    def probability(self, history: tuple, word: str | None) -> float:
        counts = self.followers.get(history, {})
        if history not in self._normalized:
            discounted_total = sum(
                self.discounted(len(history), count) for count in counts.values()
            )
            total = sum(counts.values())
            total += discounted_total == total
            lower_order_mass = (
                sum(self.probability((), next_word) for next_word in counts)
                if history
                else 0
            )
            self._normalized[history] = total, (1 - discounted_total / total) / (
                1 - lower_order_mass
            )
        total, backoff = self._normalized[history]
        if word in counts:
            return self.discounted(len(history), counts[word]) / total
        return backoff * self.probability((), word) if history else backoff

    def figures(self, text: str | None) -> tuple[int, int, float, float]:
        """Return the token count, in-vocabulary count, and add-one unigram and Katz log10 probabilities."""
        bigrams = self.events(text)
        return (
            len(bigrams),
            sum(word in self.words for _, word in bigrams),
            sum(
                math.log10((self.words[word] + 1) / self._smoothed_total)
                for _, word in bigrams
            ),
            sum(
                math.log10(self.probability((context,), word))
                for context, word in bigrams
            ),
        )
