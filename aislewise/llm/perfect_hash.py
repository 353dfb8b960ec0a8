"""Minimal perfect hashing using the hash-and-displace algorithm (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are 128-bit hashes, passed as two uint64 columns, and are assigned to buckets of about two keys. Each bucket stores
a pilot (displacement value) that maps its keys to free slots, so that n keys fill exactly n slots. A lookup reads a
single pilot, regardless of the number of keys.
"""

import numpy as np

from aislewise.llm.arrays import scatter

PILOT_TYPE = np.dtype("<i4")

_KEYS_PER_BUCKET = 2


def bucket_count(num_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for `num_keys` keys."""
    return num_keys // _KEYS_PER_BUCKET + 1


def compute_buckets(keys: np.ndarray, num_keys: int) -> np.ndarray:
    """Return the bucket index of each key in a table of `num_keys` keys."""
    return (scatter(keys[:, 0]) % np.uint64(bucket_count(num_keys))).astype(np.int64)


def compute_slots(keys: np.ndarray, pilots: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each key's slot, given its pilot. A negative pilot directly encodes the slot of a single-key bucket."""
    hashed_slots = scatter(
        scatter(keys[:, 0] + pilots.astype(np.uint64)) ^ keys[:, 1]
    ) % np.uint64(num_keys)
    return np.where(pilots < 0, -1 - pilots, hashed_slots.astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots that map n distinct keys to slots 0 to n - 1, placing the largest buckets first."""
    num_keys = len(keys)
    if len(np.unique(keys, axis=0)) < num_keys:
        raise ValueError("A perfect hash needs distinct keys.")
    buckets = compute_buckets(keys, num_keys)
    keys_by_bucket = keys[np.argsort(buckets, kind="stable")]
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(num_keys))
    bucket_offsets = np.cumsum(bucket_sizes) - bucket_sizes
    pilots = np.zeros(len(bucket_sizes), PILOT_TYPE)
    occupied = np.zeros(num_keys, bool)
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending_buckets = np.flatnonzero(bucket_sizes == bucket_size)
        while len(pending_buckets):
            pending_keys = keys_by_bucket[
                (bucket_offsets[pending_buckets, None] + np.arange(bucket_size)).ravel()
            ]
            candidate_slots = compute_slots(
                pending_keys, np.repeat(pilots[pending_buckets], bucket_size), num_keys
            )
            is_first_occurrence = np.zeros(len(candidate_slots), bool)
            is_first_occurrence[np.unique(candidate_slots, return_index=True)[1]] = True
            placed = (
                (is_first_occurrence & ~occupied[candidate_slots])
                .reshape(-1, bucket_size)
                .all(axis=1)
            )
            occupied[candidate_slots.reshape(-1, bucket_size)[placed]] = True
            pending_buckets = pending_buckets[~placed]
            pilots[pending_buckets] += 1
    pilots[bucket_sizes == 1] = -1 - np.flatnonzero(~occupied)
    return pilots
