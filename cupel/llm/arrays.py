"""NumPy helpers for hashing and for ragged arrays, which are stored as flat values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Number of values per block, sized to fit in the CPU cache.
_BLOCK_SIZE = 1 << 14


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit ``values``."""
    mixed = values + _INCREMENT
    for start in range(0, len(mixed), _BLOCK_SIZE):
        block = mixed[start : start + _BLOCK_SIZE]
        block ^= block >> 30
        block *= _MULTIPLIERS[0]
        block ^= block >> 27
        block *= _MULTIPLIERS[1]
        block ^= block >> 31
    return mixed


def hash_rows(columns: Iterable[np.ndarray], num_rows: int) -> np.ndarray:
    """Compute one 64-bit hash per row of the unsigned ``columns``. All hashes are zero if there are no columns."""
    hashes = np.zeros(num_rows, np.uint64)
    for values in columns:
        hashes = mix64(hashes ^ values)
    return hashes


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map ``hashes`` uniformly onto ``range(num_buckets)`` using their low 32 bits."""
    return (((hashes & 0xFFFFFFFF) * np.uint64(num_buckets)) >> 32).view(np.int64)


class HashLookup:
    """Index of distinct ``hashes`` for lookups that mostly miss. A small low-bit prefilter rejects most keys."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = hashes.view(np.uint64)
        self._index = pd.Index(self.hashes)
        self._occupied = np.zeros(1 << min(len(hashes).bit_length() + 7, 23), bool)
        self._occupied[self._slots(self.hashes)] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def positions(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key in ``hashes``, or -1 if it is missing."""
        positions = np.full(len(keys), -1)
        candidates = np.flatnonzero(self._occupied.take(self._slots(keys)))
        positions[candidates] = self._index.get_indexer(keys[candidates])
        return positions

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & (len(self._occupied) - 1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row ``lengths`` to offsets: the start of each row, followed by the end of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal ``values``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct ``values`` in ascending order. For hashes, sorting is much faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_offsets(sorted_values)[:-1]]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and row ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of an Arrow list array. Null lists are treated as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )
