"""NumPy hashing and indexing helpers for use on executors."""

import numpy as np

# Standard Fibonacci hashing multiplier: the odd integer nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def scatter(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash mix to uint64 values, so that each output bit depends on every input bit."""
    mixed = (values ^ (values >> 32)) * _HASH_MULTIPLIER
    mixed = (mixed ^ (mixed >> 29)) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> 32)


def hash_ngrams(values: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of `ngram_size` values."""
    hashes = np.zeros(max(len(values) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        hashes = (hashes + values[offset : offset + len(hashes)]) * _HASH_MULTIPLIER
    return scatter(hashes)


def find_ngram_starts(group_ids: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the start indices of n-grams that lie within a single group. Each group must be contiguous."""
    end_group_ids = group_ids[ngram_size - 1 :]
    return np.flatnonzero(group_ids[: len(end_group_ids)] == end_group_ids)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def find_sorted(sorted_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in `sorted_keys`, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(query_keys), -1)
    positions = np.minimum(
        np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1
    )
    return np.where(sorted_keys[positions] == query_keys, positions, -1)
