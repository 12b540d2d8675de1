"""Vectorized NumPy and Arrow helpers for processing a batch of texts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64).view(
    np.int64
)
_SHORT_STRING_BYTES = 32


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.int64, copy=False).view(np.uint64) + np.uint64(
        0x9E3779B97F4A7C15
    )
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given the segment lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split the values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def to_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings, and their start offsets followed by the end offset."""
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int32)
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from its buffers. Inverse of :func:`to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def flatten_words(word_lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten the lists and return the non-empty strings with the parent list index of each."""
    words = word_lists.flatten().cast(pa.string())
    is_non_empty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_non_empty),
        word_lists.value_parent_indices().filter(is_non_empty).to_numpy(),
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return the words with the source text index of each."""
    return flatten_words(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string. Short strings use a vectorized path, eight bytes at a time."""
    data, offsets = to_byte_buffers(strings)
    int64_windows = np.ndarray(
        len(data) + 1,
        "<i8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    sizes = np.diff(offsets)
    hashes = splitmix64(
        splitmix64(sizes)
        ^ (int64_windows[offsets[:-1]] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    )
    pending = np.flatnonzero(sizes > 8)
    for bytes_hashed in range(8, _SHORT_STRING_BYTES, 8):
        remaining = sizes[pending] - bytes_hashed
        next_chunk = (
            int64_windows[offsets[pending] + bytes_hashed]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = splitmix64(hashes[pending] ^ next_chunk)
        pending = pending[remaining > 8]
    digests = [
        xxhash.xxh3_64_intdigest(data[offsets[index] : offsets[index + 1]])
        for index in pending
    ]
    hashes[pending] = np.array(digests, np.uint64).view(np.int64)
    return hashes


class StringCache:
    """Memoizes an expensive function per distinct string, caching up to ``capacity`` frequently used results."""

    def __init__(self, func: Callable[[pa.Array], pa.Array], capacity: int = 600_000):
        self._function, self._capacity = func, capacity
        self._keys = pa.array([], pa.string())
        self._values = func(self._keys)
        self._uses = np.zeros(0, np.int64)

    def __call__(self, strings: pa.Array) -> pa.Array:
        num_cached = len(self._keys)
        encoded = pa.concat_arrays([self._keys, strings]).dictionary_encode()
        self._keys = encoded.dictionary
        self._values = pa.concat_arrays(
            [self._values, self._function(self._keys[num_cached:])]
        )
        indices = encoded.indices[num_cached:]
        results = self._values.take(indices)

        counts = np.bincount(indices.to_numpy(), minlength=len(self._keys))
        counts[:num_cached] += self._uses
        self._uses = counts
        if (
            len(counts) > self._capacity
            or self._keys.nbytes > _SHORT_STRING_BYTES * self._capacity
        ):
            short_indices = np.flatnonzero(
                pc.binary_length(self._keys).to_numpy() <= _SHORT_STRING_BYTES
            )
            top_k = short_indices[
                np.argsort(-counts[short_indices], kind="stable")[: self._capacity // 2]
            ]
            self._keys, self._values, self._uses = (
                self._keys.take(top_k),
                self._values.take(top_k),
                counts[top_k] - 1,
            )
        return results
