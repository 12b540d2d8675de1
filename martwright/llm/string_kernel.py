"""A support vector machine over words, using a Nystroem approximation of a string subsequence kernel.

The kernel follows Lodhi et al., "Text classification using string kernels" (2002): the similarity of
two words depends on their common subsequences, and each skipped character halves a subsequence's
weight. A word with an inserted character therefore remains similar to the original word.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from martwright.llm.arrays import segment_positions, splitmix64, find_runs

SUBSEQUENCE_LENGTH = 4
MAX_SKIPS = 2
DECAY = 0.5

_WORD_BATCH_SIZE = 2048
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class KernelMachine:
    """A fitted kernel SVM, with its landmark coefficients expanded into one weight per subsequence."""

    weights: pd.Series
    bias: float

    @classmethod
    def fit(
        cls,
        words: Sequence[str],
        labels: np.ndarray,
        sample_weights: np.ndarray,
        landmarks: Sequence[str],
    ) -> KernelMachine:
        """Fit a classifier to words labeled 1 or -1, minimizing squared hinge loss weighted by ``sample_weights``."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            kernel(landmarks, landmarks).astype(np.float64)
        )
        is_significant = eigenvalues > 1e-4
        whitening = (
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
        ).astype(np.float32)
        solution = _minimize_squared_hinge(
            kernel(words, landmarks) @ whitening, labels, sample_weights
        )

        landmark_indices, subsequences, feature_values = _compute_features(landmarks)
        contributions = (whitening @ solution[:-1])[landmark_indices] * feature_values
        return cls(
            pd.Series(contributions).groupby(subsequences).sum(), float(solution[-1])
        )

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's decision value: roughly >= 1 for the positive class and <= -1 for the negative class."""
        margins = np.full(len(words), self.bias)
        weights = np.append(self.weights.to_numpy(), 0)
        for word_indices, subsequences, feature_values in _iter_features(words):
            run_starts, _ = find_runs(word_indices)
            contributions = (
                weights[self.weights.index.get_indexer(subsequences)] * feature_values
            )
            margins[word_indices[run_starts]] += np.add.reduceat(
                contributions, run_starts
            )
        return margins

    def margin_bounds(
        self, text: str, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute upper bounds on the margins of many text spans in one pass. Spans include their surrounding spaces.

        The weighted sums are exact. The norms assume no repeated subsequences, since repeats can only increase them.
        """
        max_span = SUBSEQUENCE_LENGTH + MAX_SKIPS
        char_hashes = splitmix64(
            np.frombuffer((text + " " * max_span).encode("utf-32-le"), "<u4")
        )
        positional_hashes = [
            splitmix64(char_hashes + position) for position in range(SUBSEQUENCE_LENGTH)
        ]
        weights = np.append(self.weights.to_numpy(), 0)
        weighted_sums, squared_norms = np.zeros((2, len(starts)))
        for last_offset in range(SUBSEQUENCE_LENGTH - 1, max_span):
            contributions = np.zeros(len(text) + 1)
            for inner_offsets in itertools.combinations(
                range(1, last_offset), SUBSEQUENCE_LENGTH - 2
            ):
                hashes = sum(
                    positional_hashes[position][offset : offset + len(text)]
                    for position, offset in enumerate((0, *inner_offsets, last_offset))
                )
                contributions[1:] += weights[self.weights.index.get_indexer(hashes)]
            prefix_sums = np.cumsum(contributions)
            counts = np.maximum(lengths - last_offset, 0)
            decay = DECAY ** (last_offset + 1 - SUBSEQUENCE_LENGTH)
            weighted_sums += decay * (
                prefix_sums[starts + counts] - prefix_sums[starts]
            )
            squared_norms += decay**2 * counts
        return self.bias + np.maximum(weighted_sums, 0) / np.sqrt(squared_norms)


def kernel(words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
    """Compute the normalized kernel matrix between words and landmarks."""
    landmark_indices, landmark_subsequences, landmark_values = _compute_features(
        landmarks
    )
    order = np.argsort(landmark_subsequences)
    run_starts, run_lengths = find_runs(landmark_subsequences[order])
    lookup = pd.Index(landmark_subsequences[order[run_starts]])

    matrix = np.zeros((len(words), len(landmarks)), np.float32)
    for word_indices, subsequences, feature_values in _iter_features(words):
        run_indices = lookup.get_indexer(subsequences)
        match_counts = np.where(run_indices < 0, 0, run_lengths[run_indices])
        matches = order[
            np.repeat(run_starts[run_indices], match_counts)
            + segment_positions(match_counts)
        ]
        products = (
            np.repeat(feature_values, match_counts) * landmark_values[matches]
        ).astype(np.float32)
        np.add.at(
            matrix.reshape(-1),
            np.repeat(word_indices, match_counts) * len(landmarks)
            + landmark_indices[matches],
            products,
        )
    return matrix


@functools.cache
def _subsequence_patterns(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the character positions and decay weight of every subsequence in a string of the given length."""
    max_span = SUBSEQUENCE_LENGTH + MAX_SKIPS
    positions = np.array(
        [
            (first, *rest)
            for first in range(length)
            for rest in itertools.combinations(
                range(first + 1, min(first + max_span, length)), SUBSEQUENCE_LENGTH - 1
            )
        ]
    )
    return positions, DECAY ** (
        positions[:, -1] - positions[:, 0] + 1 - SUBSEQUENCE_LENGTH
    )


def _iter_features(
    words: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of sparse features as (word index, subsequence hash, L2-normalized value) arrays."""
    padded_words = [f" {word} ".ljust(SUBSEQUENCE_LENGTH) for word in words]
    lengths = np.fromiter(map(len, padded_words), np.int64, len(padded_words))
    char_hashes = splitmix64(
        np.frombuffer("".join(padded_words).encode("utf-32-le"), "<u4")
    )
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths).tolist():
        positions, weights = _subsequence_patterns(length)
        same_length = np.flatnonzero(lengths == length)
        for batch_start in range(0, len(same_length), _WORD_BATCH_SIZE):
            batch_indices = same_length[batch_start : batch_start + _WORD_BATCH_SIZE]
            batch_chars = char_hashes[starts[batch_indices, None] + np.arange(length)]
            hashes = sum(
                splitmix64(batch_chars + position)[:, column]
                for position, column in enumerate(positions.T)
            )
            order = np.argsort(hashes, axis=1)
            hashes = np.take_along_axis(hashes, order, axis=1).ravel()
            word_indices = np.repeat(batch_indices, len(weights))
            distinct, _ = find_runs(word_indices, hashes)
            word_indices = word_indices[distinct]
            feature_values = np.add.reduceat(weights[order].ravel(), distinct)
            run_starts, run_lengths = find_runs(word_indices)
            norms = np.sqrt(np.add.reduceat(feature_values**2, run_starts))
            yield word_indices, hashes[distinct], feature_values / np.repeat(
                norms, run_lengths
            )


def _compute_features(words: Sequence[str]) -> list[np.ndarray]:
    return [np.concatenate(parts) for parts in zip(*_iter_features(words))]


def _minimize_squared_hinge(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Solve the primal SVM with Newton's method (Chapelle, 2007) and return the weights followed by the bias."""
    features = np.column_stack([features, np.ones(len(features), np.float32)])
    penalty = np.diag([*np.ones(features.shape[1] - 1), 1e-3])
    active = np.ones(len(features), bool)
    for _ in range(_NEWTON_STEPS):
        sqrt_weights = np.sqrt(sample_weights[active]).astype(np.float32)
        scaled = features[active] * sqrt_weights[:, None]
        solution = np.linalg.solve(
            scaled.T @ scaled + penalty,
            scaled.T @ (sqrt_weights * labels[active].astype(np.float32)),
        )
        previous_active = active
        active = labels * (features @ solution.astype(np.float32)) < 1
        if np.array_equal(previous_active, active):
            break
    return solution
