"""Minimal perfect hashing using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are hashed into buckets of two keys on average, and each bucket stores one integer, its pilot.
A positive pilot seeds a hash that maps the bucket's keys to collision-free slots. A negative pilot
directly encodes the slot of a singleton bucket's key. The n keys map to exactly n slots.
"""

from __future__ import annotations

import itertools

import numpy as np

from martwright.llm.arrays import splitmix64, find_runs


def pilot_count(key_count: int) -> int:
    """Return the number of pilots needed for ``key_count`` keys."""
    return key_count // 2 + 1


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Compute the pilots for distinct 64-bit keys. Large buckets are placed first, while most slots are free."""
    if len(np.unique(keys)) < len(keys):
        raise ValueError("a perfect hash function needs distinct keys")
    pilots = np.zeros(pilot_count(len(keys)), np.int32)
    buckets = splitmix64(keys) % len(pilots)
    order = np.argsort(buckets)
    keys, buckets = keys[order], buckets[order]
    bucket_starts, bucket_sizes = find_runs(buckets)
    occupied = np.zeros(len(keys), bool)

    for size in range(bucket_sizes.max(initial=0), 1, -1):
        pending = bucket_starts[bucket_sizes == size]
        for pilot in itertools.count(1):
            if not len(pending):
                break
            slots = _displace(
                keys[pending[:, None] + np.arange(size)], np.array([pilot]), len(keys)
            )
            _, inverse, slot_counts = np.unique(
                slots, return_inverse=True, return_counts=True
            )
            collision_free = (
                ~occupied[slots] & (slot_counts[inverse].reshape(slots.shape) == 1)
            ).all(axis=1)
            occupied[slots[collision_free]] = True
            pilots[buckets[pending[collision_free]]] = pilot
            pending = pending[~collision_free]
    pilots[buckets[bucket_starts[bucket_sizes == 1]]] = -1 - np.flatnonzero(~occupied)
    return pilots


def lookup_slots(keys: np.ndarray, pilots: np.ndarray, key_count: int) -> np.ndarray:
    """Look up each key's slot in constant time. A key outside the original key set maps to another key's slot."""
    key_pilots = pilots[splitmix64(keys) % len(pilots)]
    return np.where(
        key_pilots < 0, -1 - key_pilots, _displace(keys, key_pilots, key_count)
    )


def _displace(keys: np.ndarray, pilots: np.ndarray, key_count: int) -> np.ndarray:
    return splitmix64(keys ^ splitmix64(pilots)) % key_count
