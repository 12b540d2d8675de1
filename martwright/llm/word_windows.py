"""Overlapping sliding windows of words (word n-grams) over a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.arrays import segment_positions, flatten_words, to_list_array
from martwright.llm.string_kernel import KernelMachine


class WordWindows:
    """All n-grams of 2 to ``max_words`` words per text. Words longer than ``max_piece_length`` are split into several."""

    def __init__(self, texts: pa.ListArray, max_words: int, max_piece_length: int):
        words, text_indices = flatten_words(texts)
        piece_counts = -(-pc.utf8_length(words).to_numpy() // max_piece_length)
        word_indices = np.repeat(np.arange(len(words)), piece_counts)
        long_words = words.filter(piece_counts > 1).to_pylist()
        pieces = pa.array(
            [
                word[i : i + max_piece_length]
                for word in long_words
                for i in range(0, len(word), max_piece_length)
            ],
            pa.string(),
        )
        self._words, text_indices = (
            pc.replace_with_mask(
                words.take(word_indices), piece_counts[word_indices] > 1, pieces
            ),
            text_indices[word_indices],
        )

        sizes = range(2, max_words + 1)
        starts_by_size = [
            np.flatnonzero(text_indices[: 1 - size] == text_indices[size - 1 :])
            for size in sizes
        ]
        self._firsts = np.concatenate(starts_by_size)
        self._sizes = np.repeat(sizes, list(map(len, starts_by_size)))
        self._owners = text_indices[self._firsts]
        self._texts = len(texts)

    def distinct(self) -> tuple[pa.Array, pa.Array]:
        """Return the windows, deduplicated within each text, and the text index of each window."""
        windows = pa.table({"window": self._spell(slice(None)), "owner": self._owners})
        windows = windows.group_by(["window", "owner"], use_threads=False).aggregate([])
        return windows["window"].combine_chunks(), windows["owner"].combine_chunks()

    def worst(self, machine: KernelMachine) -> tuple[np.ndarray, pa.Array]:
        """Return each text's maximum margin and the corresponding window, or ``-inf`` and null if it has no windows.

        The windows with a text's highest upper bound are scored first. The rest are pruned unless their
        bound exceeds the resulting margin.
        """
        word_offsets = np.concatenate(
            [[0], np.cumsum(pc.utf8_length(self._words).to_numpy() + 1)]
        )
        joined = pc.binary_join(
            to_list_array(self._words, np.array([len(self._words)])), " "
        )[0].as_py()
        starts = word_offsets[self._firsts]
        upper_bounds = machine.margin_bounds(
            f" {joined} ", starts, word_offsets[self._firsts + self._sizes] + 1 - starts
        )

        margins = np.full(len(upper_bounds), -np.inf)
        has_max_bound = upper_bounds == self._highest(upper_bounds)[self._owners]
        margins[has_max_bound] = self._margins(machine, has_max_bound)
        needs_scoring = ~has_max_bound & (
            upper_bounds > self._highest(margins)[self._owners]
        )
        margins[needs_scoring] = self._margins(machine, needs_scoring)

        max_margins = self._highest(margins)
        argmax_indices = np.flatnonzero(margins == max_margins[self._owners])
        first_match_per_text = pc.index_in(
            np.arange(self._texts), pa.array(self._owners[argmax_indices], pa.int64())
        )
        return max_margins, self._spell(argmax_indices).take(first_match_per_text)

    def _spell(self, selection: np.ndarray | slice) -> pa.Array:
        sizes = self._sizes[selection]
        window_words = self._words.take(
            np.repeat(self._firsts[selection], sizes) + segment_positions(sizes)
        )
        return pc.binary_join(to_list_array(window_words, sizes), " ")

    def _margins(self, machine: KernelMachine, mask: np.ndarray) -> np.ndarray:
        encoded = self._spell(mask).dictionary_encode()
        return machine.margins(encoded.dictionary.to_pylist())[
            encoded.indices.to_numpy()
        ]

    def _highest(self, values: np.ndarray) -> np.ndarray:
        max_per_text = np.full(self._texts, -np.inf)
        np.maximum.at(max_per_text, self._owners, values)
        return max_per_text
