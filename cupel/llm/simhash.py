"""Sliding-window SimHash fingerprints (Charikar 2002) and Hamming radius search."""

from __future__ import annotations

import numpy as np

from cupel.llm.arrays import lengths_to_offsets, concat_ranges

# Each per-bit count must fit in one byte.
MAX_WINDOW = 255

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16


class RollingSimHash:
    """Per-bit prefix sums over a sequence of word ``hashes``, giving any window's fingerprint in constant time.

    Eight counters are packed into each 64-bit integer. Overflow between them cancels out when the sums are subtracted.
    """

    def __init__(self, hashes: np.ndarray) -> None:
        self._running = np.zeros((len(hashes) + 1, 8), np.uint64)
        np.cumsum(
            np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8),
            axis=0,
            out=self._running[1:],
        )

    def fingerprints(self, window_size: int) -> np.ndarray:
        """Return the fingerprint of every window of ``window_size`` words: the bitwise majority of its word hashes."""
        bit_counts = (self._running[window_size:] - self._running[:-window_size]).view(
            np.uint8
        )
        return np.packbits(bit_counts > window_size // 2).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet 2012) of 64-bit ``fingerprints``.

    Two fingerprints within ``radius`` differ by at most ``radius // 4`` bits in at least one of their four blocks. Each
    block's table indexes a fingerprint under every value within that distance, so four lookups find every neighbour.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        block_values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = block_values[np.bitwise_count(block_values) <= radius // _BLOCKS]
        self._tables = []
        for block in fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T:
            bucket_keys = (block[:, None] ^ flip_masks).ravel()
            bucket_sizes = np.bincount(bucket_keys, minlength=_BLOCK_VALUES)
            entries = np.argsort(bucket_keys, kind="stable") // len(flip_masks)
            self._tables.append(
                (
                    bucket_sizes > 0,
                    lengths_to_offsets(bucket_sizes).astype(np.int32),
                    entries.astype(np.int32),
                )
            )

    def neighbours(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all pairs within the radius. Pairs are not deduplicated."""
        matches = []
        for block, (occupied, offsets, entries) in zip(
            queries.view(np.uint16).reshape(-1, _BLOCKS).T, self._tables
        ):
            block = block.astype(np.intp)
            query_indices = np.flatnonzero(occupied.take(block))
            starts = offsets.take(block[query_indices])
            bucket_sizes = offsets.take(block[query_indices] + 1) - starts
            candidates = np.repeat(query_indices, bucket_sizes), entries.take(
                concat_ranges(starts, bucket_sizes)
            )
            within_radius = (
                np.bitwise_count(
                    queries.take(candidates[0]) ^ self._fingerprints.take(candidates[1])
                )
                <= self._radius
            )
            matches.append([indices[within_radius] for indices in candidates])
        return tuple(np.concatenate(indices) for indices in zip(*matches))
