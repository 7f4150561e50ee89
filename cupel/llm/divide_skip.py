"""T-occurrence search over the posting lists of one segment, using DivideSkip (Li, Lu and Lu 2008).

A set that shares T tokens with a query appears in T of the query's posting lists. The L longest lists are set aside.
The short lists are merged with a heap, skipping sets that cannot reach T - L occurrences. Only the sets that do reach
that count are looked up in the long lists, using binary search.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import islice, pairwise

import numpy as np

from cupel.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
)

# The paper's coefficient for choosing L, which trades off the cost of a binary search against a merge step.
_PROBE_COST = 0.0085
_LISTS_PER_PROBE = 64
_MAX_CANDIDATES_PER_PROBE = 512


def required_overlap(
    size: np.ndarray | int, other_size: np.ndarray | int, threshold: Fraction
) -> np.ndarray:
    """Return the minimum overlap for sets of these sizes to reach a Jaccard similarity of ``threshold``."""
    return -(
        -threshold.numerator
        * (size + other_size)
        // (threshold.numerator + threshold.denominator)
    )


def merge_skip(
    lists: Sequence[Sequence[int]], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield each value found in at least ``min_count`` of the sorted ``lists``, with its count, in ascending order."""
    heap = [
        (values[0], list_index, 0)
        for list_index, values in enumerate(lists)
        if len(values)
    ]
    heapq.heapify(heap)
    while len(heap) >= min_count:
        value, popped = heap[0][0], []
        while heap and heap[0][0] == value:
            popped.append(heapq.heappop(heap))
        if len(popped) >= min_count:
            yield value, len(popped)
            target = value + 1
        else:
            # The min_count - 1 lists with the smallest heads cannot reach min_count alone, so skip to the next head.
            popped += [heapq.heappop(heap) for _ in range(min_count - 1 - len(popped))]
            target = heap[0][0]
        for _, list_index, position in popped:
            values = lists[list_index]
            position = bisect_left(values, target, position)
            if position < len(values):
                heapq.heappush(heap, (values[position], list_index, position))


class InvertedIndex:
    """Inverted index of sets, built from their ``tokens`` and ``sizes``. Sizes also count tokens unique to one set."""

    def __init__(
        self, tokens: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> None:
        self._sizes, self._threshold = sizes, threshold
        self._token_counts = np.array([len(set_tokens) for set_tokens in tokens])
        flat_tokens = np.concatenate(tokens)
        order = np.argsort(flat_tokens, kind="stable")
        self._bounds = find_run_offsets(flat_tokens[order])
        self._tokens = flat_tokens[order[self._bounds[:-1]]]
        self._postings = offsets_to_row_indices(lengths_to_offsets(self._token_counts))[
            order
        ]
        # Encode all posting lists as one sorted array, so that a single call can search many lists.
        self._entries = (
            offsets_to_row_indices(self._bounds) * len(sizes) + self._postings
        )

    def search(
        self, tokens: np.ndarray, size: int, candidate_mask: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the ids of all sets in ``candidate_mask`` that are similar to the query, in ascending batches."""
        positions = np.minimum(
            np.searchsorted(self._tokens, tokens), len(self._tokens) - 1
        )
        list_ids = positions[self._tokens[positions] == tokens]
        required = required_overlap(size, self._sizes, self._threshold)
        candidate_mask = candidate_mask & (
            required <= np.minimum(self._token_counts, len(list_ids))
        )
        if not candidate_mask.any():
            return

        lengths = self._bounds[list_ids + 1] - self._bounds[list_ids]
        min_overlap = int(required[candidate_mask].min())
        num_long_lists = min(
            min_overlap - 1,
            int(min_overlap / (_PROBE_COST * math.log(lengths.max()) + 1)),
        )
        short_list_ids, long_list_ids = np.split(
            list_ids[np.argsort(lengths)], [len(list_ids) - num_long_lists]
        )
        candidates = merge_skip(
            self._restricted(short_list_ids, candidate_mask),
            min_overlap - num_long_lists,
        )
        batch_size = 1
        while batch := list(islice(candidates, batch_size)):
            matches = self._probe(*np.array(batch).T, long_list_ids, required)
            if len(matches):
                yield matches
            batch_size = min(8 * batch_size, _MAX_CANDIDATES_PER_PROBE)

    def _restricted(
        self, list_ids: np.ndarray, candidate_mask: np.ndarray
    ) -> list[memoryview]:
        lengths = self._bounds[list_ids + 1] - self._bounds[list_ids]
        postings = self._postings[concat_ranges(self._bounds[list_ids], lengths)]
        is_candidate = candidate_mask[postings]
        filtered_postings = postings[is_candidate].data
        return [
            filtered_postings[start:end]
            for start, end in pairwise(
                lengths_to_offsets(is_candidate)[lengths_to_offsets(lengths)].tolist()
            )
        ]

    def _probe(
        self,
        set_ids: np.ndarray,
        overlaps: np.ndarray,
        list_ids: np.ndarray,
        required: np.ndarray,
    ) -> np.ndarray:
        """Probe ``list_ids`` and return the sets that reach their required overlap, pruning early those that cannot."""
        while True:
            is_viable = overlaps + len(list_ids) >= required[set_ids]
            set_ids = set_ids[is_viable]
            overlaps = overlaps[is_viable]
            if not len(set_ids) or not len(list_ids):
                return set_ids
            entries = list_ids[:_LISTS_PER_PROBE, None] * len(self._sizes) + set_ids
            positions = np.minimum(
                np.searchsorted(self._entries, entries), len(self._entries) - 1
            )
            overlaps = overlaps + (self._entries[positions] == entries).sum(axis=0)
            list_ids = list_ids[_LISTS_PER_PROBE:]
