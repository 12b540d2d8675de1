"""Token counting with a deterministic transducer compiled from a BPE tokenizer with end-of-word suffixes.

A state consists of the current word's kind and its pending bytes, whose tokenization may still change
with later input. A transition consumes one code point and outputs the number of tokens it finalizes.
The state space is too large to precompute, so transitions are compiled lazily on first use.
"""

from __future__ import annotations

import enum
import functools
import itertools
import json
import math
import re
import unicodedata

import numpy as np
from tokenizers import Tokenizer, normalizers

# Only tokenizers with these normalizers and this word pattern can be compiled.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CLITICS = frozenset(word for word in _WORD_PATTERN.split("|") if word.startswith("'"))

START_STATE = 0
_SYMBOL_BITS = 21
_CACHE_BITS = 21
_CACHE_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _StateKind(enum.IntEnum):
    SPACE = enum.auto()
    LETTERS = enum.auto()
    NUMBER = enum.auto()
    SIGNS = enum.auto()
    CLITIC = enum.auto()


_State = tuple[_StateKind, str]
_BETWEEN_WORDS: _State = (_StateKind.SPACE, "")


class CountingTransducer:
    """Counts tokens in text from :meth:`prepare`, starting at ``START_STATE``. A trailing space flushes the last word."""

    def __init__(self, definition: bytes):
        config = json.loads(definition)
        check_compilable(config)
        model = config["model"]
        tokenizer = Tokenizer.from_buffer(definition)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._word_end = model["end_of_word_suffix"] or ""
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        stripped_tokens = (
            token.removesuffix(self._word_end) for token in model["vocab"]
        )
        self._token_beginnings = {
            token[:end] for token in stripped_tokens for end in range(len(token) + 1)
        }
        self._characters = functools.cache(self._classify)
        self._inner_boundaries = functools.lru_cache(maxsize=1 << 16)(self._boundaries)
        self.forget()

    def forget(self) -> None:
        """Clear the compiled transitions. This invalidates all previously returned state ids."""
        self._states: list[_State] = [_BETWEEN_WORDS]
        self._numbers = {_BETWEEN_WORDS: START_STATE}
        self._transitions: dict[int, int] = {}
        self._cache = np.full((1 << _CACHE_BITS, 2), -1, np.int64)

    def __len__(self) -> int:
        return len(self._transitions)

    def prepare(self, text: str) -> tuple[str, int]:
        """Return the NFC-normalized text with special tokens replaced by spaces, and the special token count."""
        parts = self._specials.split(text)
        text = " ".join(parts)
        return (
            text
            if unicodedata.is_normalized("NFC", text)
            else normalizers.NFC().normalize_str(text)
        ), len(parts) - 1

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all rows of code points in lockstep, each from its own state. Return the final states and token counts."""
        counts = np.zeros(len(states), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            keys = states << _SYMBOL_BITS | symbols
            cached = self._cache.take(_cache_slots(keys), axis=0)
            transitions = cached[:, 1]
            cache_misses = np.flatnonzero(cached[:, 0] != keys)
            if len(cache_misses):
                unique_keys, inverse = np.unique(
                    keys[cache_misses], return_inverse=True
                )
                resolved = np.array(
                    [self._transition(key) for key in unique_keys.tolist()]
                )
                slots, first_indices = np.unique(
                    _cache_slots(unique_keys), return_index=True
                )
                self._cache[slots] = np.column_stack([unique_keys, resolved])[
                    first_indices
                ]
                transitions[cache_misses] = resolved[inverse]
            states = transitions >> 32
            counts += transitions & 0xFFFFFFFF
        return states, counts

    def _transition(self, key: int) -> int:
        """Map a bit-packed (state id, code point) key to a bit-packed (next state id, token count) value."""
        if key not in self._transitions:
            state_id, symbol = divmod(key, 1 << _SYMBOL_BITS)
            state, total = self._states[state_id], 0
            for kind, char_bytes in self._characters(symbol):
                state, count = self._advance(state, kind, char_bytes)
                total += count
            if state not in self._numbers:
                self._numbers[state] = len(self._states)
                self._states.append(state)
            self._transitions[key] = self._numbers[state] << 32 | total
        return self._transitions[key]

    def _classify(self, symbol: int) -> list[_State]:
        """Lowercase a code point and return each resulting character's kind and bytes, using the tokenizer's Unicode tables."""

        def pre_tokenize(text: str) -> list[str]:
            return [word for word, _ in self._splitter.pre_tokenize_str(text)]

        def classify_character(character: str) -> _State:
            if not pre_tokenize(character):
                return _BETWEEN_WORDS
            if len(pre_tokenize(f"a{character}")) == 1:
                return _StateKind.LETTERS, pre_tokenize(character)[0]
            return (
                _StateKind.SIGNS
                if len(pre_tokenize(f"!{character}")) == 1
                else _StateKind.NUMBER
            ), pre_tokenize(character)[0]

        return [
            classify_character(character)
            for character in self._normalizer.normalize_str(chr(symbol))
        ]

    def _advance(
        self, state: _State, kind: _StateKind, char_bytes: str
    ) -> tuple[_State, int]:
        current_kind, pending = state
        count = 0
        if current_kind is _StateKind.CLITIC:
            word = pending + char_bytes
            if word in _CLITICS:
                return _BETWEEN_WORDS, self._count_word(word)
            if kind is _StateKind.LETTERS and any(
                clitic.startswith(word) for clitic in _CLITICS
            ):
                return (_StateKind.CLITIC, word), 0
            if pending == "'":
                current_kind = _StateKind.SIGNS
            else:
                current_kind = _StateKind.LETTERS
                pending = pending[1:]
                count = self._count_word("'")

        if kind is not current_kind:
            pending, count = "", count + self._count_word(pending)
        if kind in (_StateKind.SPACE, _StateKind.NUMBER):
            return _BETWEEN_WORDS, count + self._count_word(char_bytes)
        if not pending and char_bytes == "'":
            return (_StateKind.CLITIC, char_bytes), count
        pending, finalized_count = self._settle(pending + char_bytes)
        return (kind, pending), count + finalized_count

    def _settle(self, pending: str) -> tuple[str, int]:
        """Finalize the tokens common to every continuation of the word. Return the remaining bytes and the token count.

        For any continuation, some token starts at a position where the rest of ``pending`` is a token
        prefix, and the text before that position is encoded independently. A boundary common to all
        of those encodings is final.
        """
        split_points = (
            end
            for end in range(len(pending) + 1)
            if pending[end:] in self._token_beginnings
        )
        common_boundaries = self._inner_boundaries(pending[: next(split_points)])
        for end in split_points:
            if not common_boundaries:
                break
            boundaries = self._inner_boundaries(pending[:end])
            common_boundaries = [
                boundary for boundary in common_boundaries if boundary in boundaries
            ]
        return (
            (pending[common_boundaries[-1] :], len(common_boundaries))
            if common_boundaries
            else (pending, 0)
        )

    def _count_word(self, word: str) -> int:
        return len(self._merge([*word[:-1], word[-1] + self._word_end])) if word else 0

    def _boundaries(self, prefix: str) -> tuple[int, ...]:
        return tuple(itertools.accumulate(map(len, self._merge(list(prefix)))))

    def _merge(self, tokens: list[str]) -> list[str]:
        while len(tokens) > 1:
            ranks = [
                self._ranks.get(pair, math.inf) for pair in itertools.pairwise(tokens)
            ]
            if (min_rank := min(ranks)) == math.inf:
                break
            index = ranks.index(min_rank)
            tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
        return tokens


def check_compilable(config: dict) -> None:
    """Raise ``ValueError`` if the tokenizer's normalization, pre-tokenization or merging differs from the transducer's."""
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    expected_steps = [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    ]
    unsupported_token_options = ("normalized", "single_word")
    if not (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and len(steps) == len(expected_steps)
        and all(
            expected.items() <= step.items()
            for expected, step in zip(expected_steps, steps)
        )
        and model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(
            "only lower-casing byte-pair tokenizers that drop white space can be compiled"
        )


def _cache_slots(keys: np.ndarray) -> np.ndarray:
    return (
        keys.view(np.uint64) * _CACHE_HASH_MULTIPLIER >> np.uint64(64 - _CACHE_BITS)
    ).view(np.int64)
