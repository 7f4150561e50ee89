"""Executor-side structures for one order of a Katz model: the level's broadcast state and one shard of its table.

N-grams are partitioned by context, so each shard can aggregate its contexts locally. A hot context, such as "the" or
the empty context, would skew its shard. Its n-grams are partitioned by their own hash instead, and its sums are
broadcast along with the probabilities of its most frequent n-grams.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from cupel.llm.arrays import (
    HashLookup,
    hash_to_bucket,
    hash_rows,
    mix64,
    offsets_to_row_indices,
    find_run_offsets,
)
from cupel.llm.parcels import ShuffleRoute, unpack

NGrams = Sequence[np.ndarray]

# Logarithms are rounded to multiples of this step so that their sums are exact regardless of summation order.
_LOG_STEP = 2.0**-34


def rounded_log10(values: np.ndarray) -> np.ndarray:
    """Return the log10 of ``values``, rounded to within 3e-11."""
    return np.rint(np.log10(values) / _LOG_STEP) * _LOG_STEP


def compute_good_turing_discounts(count_of_counts: Sequence[int]) -> np.ndarray:
    """Return the Katz discount for each count from 0 to k + 1, given the number of n-grams with each count.

    Counts above k are not discounted, nor is any count whose estimated discount falls outside (0, 1).
    """
    discounts = np.ones(len(count_of_counts))
    limit = len(count_of_counts) - 1
    correction = (
        limit * count_of_counts[limit] / count_of_counts[1] if count_of_counts[1] else 1
    )
    for count in range(1, limit):
        if count_of_counts[count] and correction < 1:
            discount = (
                (count + 1)
                * count_of_counts[count + 1]
                / (count * count_of_counts[count])
                - correction
            ) / (1 - correction)
            discounts[count] = discount if 0 < discount < 1 else 1
    return discounts


class ContextSums(NamedTuple):
    """Per-context aggregates: the ``total`` n-gram count and the count mass ``freed`` by discounting."""

    total: np.ndarray
    freed: np.ndarray

    @property
    def divisor(self) -> np.ndarray:
        """The denominator that normalizes discounted counts. Adds one count for unseen words if no mass was freed."""
        return self.total + (self.freed == 0)

    def log_backoff(self, lower_order_mass: np.ndarray) -> np.ndarray:
        """Return the log10 backoff weight that normalizes each context's probabilities to sum to 1.

        ``lower_order_mass`` is the probability that the next lower order assigns to the words seen after the context.
        """
        leftover_mass = np.where(self.freed == 0, 1, self.freed) / self.divisor
        return rounded_log10(
            leftover_mass / np.maximum(1 - lower_order_mass, np.finfo(float).eps)
        )


class ShardAssignment(NamedTuple):
    """N-gram hashes, context hashes, hot-context indices (-1 if not hot) and shard ids for a batch of n-grams."""

    keys: np.ndarray
    contexts: np.ndarray
    hot: np.ndarray
    shards: np.ndarray


@dataclass(frozen=True)
class NGramLevel:
    """Broadcast state for the n-grams of one ``order``. The optional fields are populated during training."""

    order: int
    shards: int
    route: ShuffleRoute
    hot_contexts: HashLookup
    discounts: np.ndarray | None = None
    hot_divisors: np.ndarray | None = None
    hot_log_backoffs: np.ndarray | None = None
    frequent: HashLookup | None = None
    frequent_probabilities: np.ndarray | None = None

    def place(self, ngrams: NGrams) -> ShardAssignment:
        """Assign ``ngrams``, given as columns of word codes, to shards."""
        contexts = hash_rows(ngrams[:-1], len(ngrams[-1]))
        keys = mix64(contexts ^ ngrams[-1])
        hot_indices = self.hot_contexts.positions(contexts)
        return ShardAssignment(
            keys,
            contexts,
            hot_indices,
            hash_to_bucket(np.where(hot_indices < 0, contexts, keys), self.shards),
        )

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        """Apply the Good-Turing discounts to ``counts``."""
        return counts * self.discounts[np.minimum(counts, len(self.discounts) - 1)]

    def broadcast_probabilities(self, keys: np.ndarray) -> np.ndarray:
        """Return the broadcast probability of each frequent n-gram, or 0 for n-grams that need a shard lookup."""
        probabilities = np.zeros(len(keys))
        positions = self.frequent.positions(keys)
        found = np.flatnonzero(positions >= 0)
        probabilities[found] = self.frequent_probabilities[positions[found]]
        return probabilities


class NGramShard:
    """The stored ``ngrams`` and counts for one shard of a ``level``. N-grams with the same context are contiguous."""

    def __init__(self, level: NGramLevel, ngrams: pa.ChunkedArray) -> None:
        *self.grams, counts = unpack(ngrams, level.order + 1)
        self._level = level
        self._counts = counts.view(np.int64)
        self._context_hashes = hash_rows(self.grams[:-1], len(counts))
        self._bounds = find_run_offsets(self._context_hashes)
        self.contexts, self.context_of = self._context_hashes[
            self._bounds[:-1]
        ], offsets_to_row_indices(self._bounds)

    @cached_property
    def hot(self) -> np.ndarray:
        """The index of each context in the hot-context lookup, or -1 if it is not hot."""
        return self._level.hot_contexts.positions(self.contexts)

    @cached_property
    def sums(self) -> ContextSums:
        """The per-context sums within this shard."""
        return ContextSums(
            *(
                np.bincount(self.context_of, weights)
                for weights in (self._counts, self._counts - self._kept)
            )
        )

    @cached_property
    def _kept(self) -> np.ndarray:
        return self._level.discounted(self._counts)

    def probabilities(self, keys: np.ndarray) -> np.ndarray:
        """Return the discounted probability for each n-gram hash in ``keys``, or 0 for unseen n-grams."""
        divisors = np.where(
            self.hot < 0, self.sums.divisor, self._level.hot_divisors[self.hot]
        )
        stored_keys = mix64(self._context_hashes ^ self.grams[-1])
        return _lookup_or_zero(
            stored_keys, self._kept / divisors[self.context_of], keys
        )

    def log_backoffs(
        self, backoffs: pa.ChunkedArray, contexts: np.ndarray
    ) -> np.ndarray:
        """Look up the log10 backoff weights of ``contexts`` in the stored ``backoffs``; unseen contexts get 0."""
        stored_weights = unpack(backoffs, 2)[1].view(float)
        log_weights = _lookup_or_zero(self.contexts, stored_weights, contexts)
        hot_indices = self._level.hot_contexts.positions(contexts)
        return np.where(
            hot_indices < 0, log_weights, self._level.hot_log_backoffs[hot_indices]
        )


def _lookup_or_zero(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    return np.append(values, 0)[pd.Index(keys).get_indexer(query_keys)]
