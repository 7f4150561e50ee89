"""Detection of benchmark items in training documents, including lightly edited or rewrapped copies.

A window of roughly each item's size slides over every document, one word at a time. Windows whose SimHash is within a
Hamming radius of the item's are candidates, which are then verified by exact weighted shingle similarity.

Window sizes grow geometrically by 25%, so a few sizes cover items of all lengths. Each item uses the largest size that
fits and is fingerprinted at its start and at its end; candidates are verified at the item's full length. The corpus is
only scanned, never shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    collect_list,
    concat,
    count,
    explode,
    lit,
    log,
    pmod,
    split,
    struct,
    transform,
    xxhash64,
)

from cupel.errors import ConfigError
from cupel.llm.arrays import (
    lengths_to_offsets,
    distinct,
    flatten_list_array,
    hash_rows,
    to_list_array,
    mix64,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
)
from cupel.llm.simhash import MAX_WINDOW, HammingIndex, RollingSimHash
from cupel.llm.text import PUNCTUATION_TRANSLATION, Words, split_words, iter_text_chunks
from cupel.llm.workers import Batches, apply_model, map_batches
from cupel.operators.skew import salted_left_join
from cupel.sources.workspace import Workspace, materialize, scratch_space

# Number of words fingerprinted per chunk, sized to keep the SimHash counters in the CPU cache.
_WORDS_PER_CHUNK = 1 << 14
_SHINGLES_PER_CHUNK = 1 << 21
# Approximate index size per benchmark word.
_INDEX_BYTES_PER_WORD = 256


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a window to a benchmark item.

    Text is split into words on ASCII whitespace and punctuation, with A-Z lowercased. A window matches if the
    fingerprints differ in at most ``radius`` bits and it contains at least ``min_similarity`` of the total weight of
    the item's distinct shingles. A shingle shared by n items has weight 1 / (1 + ln n), which down-weights prompt
    templates. Items with fewer than ``min_words`` words are ignored because they would match by chance.
    """

    radius: int = 11
    shingle_words: int = 5
    min_similarity: float = 0.75
    min_words: int = 8

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words <= MAX_WINDOW:
            raise ConfigError(
                f"min_words must lie between shingle_words and {MAX_WINDOW}"
            )

    def window_sizes(self, lengths: np.ndarray) -> np.ndarray:
        """Return the largest window size that fits each of the item ``lengths``."""
        sizes = [self.min_words]
        while sizes[-1] < MAX_WINDOW:
            sizes.append(min(math.ceil(sizes[-1] * 1.25), MAX_WINDOW))
        return np.array(sizes)[np.searchsorted(sizes, lengths, side="right") - 1]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    max_index_bytes: int = 64 << 20,
) -> DataFrame:
    """Add a ``matches`` column with the ``item_id``, ``similarity`` and ``first_word`` of each item found, best first.

    ``benchmark`` must have an integer ``item_id`` and a ``text``. Items with identical text are reported under their
    smallest id, and ties between windows go to the earliest. Null or empty texts never match, as documents or as
    items. Such documents get an empty list, as do all documents if the benchmark is empty. Each row is evaluated
    independently on its full text. Other columns are preserved, and an existing ``matches`` column is replaced.

    The item index is broadcast. If its estimated size exceeds ``max_index_bytes``, it is sharded, and the documents
    are read and written once per shard.
    """
    spark = docs.sparkSession
    result_type = "array<struct<item_id: long, similarity: double, first_word: long>>"
    docs = docs.withColumn("matches", array().cast(result_type))
    with scratch_space(spark, "benchmark") as scratch:
        items = _build_weighted_items(benchmark, config, scratch)
        total_words = items.agg(F.sum(F.size("words"))).first()[0] or 0
        num_shards = math.ceil(total_words * _INDEX_BYTES_PER_WORD / max_index_bytes)
        for shard in range(num_shards):
            if shard:
                docs = (
                    materialize(docs) if shard == num_shards - 1 else scratch.keep(docs)
                )
            index = ItemIndex(
                items.where(pmod("item", lit(num_shards)) == shard).toArrow(), config
            )
            shard_matches = apply_model(spark, index, ItemIndex.matches, result_type)
            docs = docs.withColumn("matches", concat("matches", shard_matches))
    sortable_matches = transform(
        "matches", lambda match: struct(-match["similarity"], match.alias("match"))
    )
    return docs.withColumn("matches", array_sort(sortable_matches)["match"])


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which :func:`find_contamination` finds no match."""
    wrapped = docs.select(struct("*").alias("row"), "text")
    return (
        find_contamination(wrapped, benchmark, config)
        .where(F.size("matches") == 0)
        .select("row.*")
    )


def add_unique_line_items(benchmark: DataFrame) -> DataFrame:
    """Extend ``benchmark`` with an item for each line that occurs in only one item, excluding shared template lines.

    Use this for documents that have been through line deduplication, which leaves only part of a widely copied item.
    """
    items = benchmark.select("item_id", "text")
    lines = items.withColumn("item", xxhash64("text")).withColumn(
        "text", explode(split("text", "\n"))
    )
    is_unique = (F.min("item") == F.max("item")).alias("is_own")
    unique_lines = (
        lines.groupBy("text")
        .agg(F.min("item_id").alias("item_id"), is_unique)
        .where("is_own")
    )
    return items.unionByName(unique_lines.drop("is_own"))


class ItemIndex:
    """Index of the SimHash fingerprints and weighted shingles of benchmark ``items``."""

    def __init__(self, items: pa.Table, config: MatchConfig) -> None:
        self._matching = config
        self._ids = items["item_id"].combine_chunks()
        (words, word_offsets), (shingles, shingle_offsets) = flatten_list_array(
            items["words"]
        ), flatten_list_array(items["shingles"])
        self._lengths = np.diff(word_offsets)
        item_indices = offsets_to_row_indices(shingle_offsets)
        self._shingles = pd.Index(
            _hash_item_shingles(shingles.view(np.uint64), item_indices)
        )
        self._any_shingle = pd.Index(distinct(shingles.view(np.uint64)))
        weights = flatten_list_array(items["weights"])[0]
        self._shares = weights / np.bincount(item_indices, weights)[item_indices]

        self._windows, sizes = {}, config.window_sizes(self._lengths)
        for size in np.unique(sizes).tolist():
            items_of_size = np.flatnonzero(sizes == size)
            window_counts = -(-self._lengths[items_of_size] // size)
            item_indices = np.repeat(items_of_size, window_counts)
            window_offsets = np.minimum(
                concat_ranges(0, window_counts) * size,
                self._lengths[item_indices] - size,
            )
            fingerprints = RollingSimHash(
                words[
                    concat_ranges(
                        word_offsets[item_indices] + window_offsets, sizes[item_indices]
                    )
                ]
            ).fingerprints(size)[::size]
            self._windows[size] = (
                HammingIndex(fingerprints.copy(), config.radius),
                item_indices,
                window_offsets,
            )

    def matches(self, texts: pa.Array) -> pa.ListArray:
        """For each text, return the best-matching window of every item it contains."""
        words = split_words(texts, PUNCTUATION_TRANSLATION)
        shingle_size = self._matching.shingle_words
        num_shingles = max(len(words.hashes) - shingle_size + 1, 0)
        shingles = hash_rows(
            (words.hashes[offset:][:num_shingles] for offset in range(shingle_size)),
            num_shingles,
        )
        rows, items, starts = np.hstack(
            [np.zeros((3, 0), int), *self._candidates(words)]
        )
        ends = np.maximum(
            np.minimum(starts + self._lengths[items], words.bounds[rows + 1])
            - shingle_size
            + 1,
            starts,
        )
        # Most candidates only share common words with their item. Prune those with no indexed shingle, as they score 0.
        indexed_positions = np.flatnonzero(self._any_shingle.get_indexer(shingles) >= 0)
        has_indexed_shingle = np.searchsorted(
            indexed_positions, starts
        ) < np.searchsorted(indexed_positions, ends)
        rows, items, starts, ends = np.unique(
            np.array([rows, items, starts, ends])[:, has_indexed_shingle], axis=1
        )

        similarities = np.zeros(len(rows))
        batch_offsets = find_run_offsets(
            lengths_to_offsets(ends - starts)[:-1] // _SHINGLES_PER_CHUNK
        )
        for batch in map(slice, batch_offsets[:-1], batch_offsets[1:]):
            similarities[batch] = self._verified(
                shingles, items[batch], starts[batch], ends[batch]
            )

        order = np.lexsort((-similarities, items, rows))
        best = order[find_run_offsets((rows * len(self._ids) + items)[order])[:-1]]
        best = best[similarities[best] >= self._matching.min_similarity]
        fields = [
            self._ids.take(items[best]),
            similarities[best],
            starts[best] - words.bounds[rows[best]],
        ]
        match_structs = pa.StructArray.from_arrays(
            fields, ["item_id", "similarity", "first_word"]
        )
        return to_list_array(
            match_structs, np.searchsorted(rows[best], np.arange(len(texts) + 1))
        )

    def _candidates(self, words: Words) -> list[np.ndarray]:
        """Return the text index, item index and implied item start of each window within the Hamming radius."""
        candidates, lengths = [], np.diff(words.bounds)

        def add_candidates(
            size: int, fingerprints: np.ndarray, positions: np.ndarray, width: int
        ) -> None:
            index, item_indices, window_offsets = self._windows[size]
            hits, entries = index.neighbours(fingerprints)
            rows = np.searchsorted(words.bounds, positions[hits], side="right") - 1
            items = item_indices[entries]
            max_starts = words.bounds[rows + 1] - self._lengths[items]
            starts = np.maximum(
                np.minimum(positions[hits] - window_offsets[entries], max_starts),
                words.bounds[rows],
            )
            candidates.append(
                np.array([rows, items, starts])[
                    :, positions[hits] + width <= words.bounds[rows + 1]
                ]
            )

        for chunk_start in range(0, len(words.hashes), _WORDS_PER_CHUNK):
            simhash = RollingSimHash(
                words.hashes[chunk_start : chunk_start + _WORDS_PER_CHUNK + MAX_WINDOW]
            )
            positions = np.arange(chunk_start, chunk_start + _WORDS_PER_CHUNK)
            for size in self._windows:
                add_candidates(
                    size, simhash.fingerprints(size)[:_WORDS_PER_CHUNK], positions, size
                )
        # Treat a text slightly shorter than the window size as a single window.
        for size in self._windows:
            for length in np.unique(
                lengths[
                    (lengths < size) & (lengths >= self._matching.min_similarity * size)
                ]
            ):
                starts = words.bounds[:-1][lengths == length]
                simhash = RollingSimHash(
                    words.hashes[(starts[:, None] + np.arange(length)).ravel()]
                )
                add_candidates(
                    size, simhash.fingerprints(length)[::length].copy(), starts, length
                )
        return candidates

    def _verified(
        self,
        shingles: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return the fraction of each item's shingle weight contained in its candidate range of ``shingles``."""
        window_indices = offsets_to_row_indices(lengths_to_offsets(ends - starts))
        positions = self._shingles.get_indexer(
            _hash_item_shingles(
                shingles[concat_ranges(starts, ends - starts)], items[window_indices]
            )
        )
        matched_pairs = distinct(
            (window_indices * len(self._shingles) + positions)[positions >= 0]
        )
        window_indices, positions = np.divmod(matched_pairs, len(self._shingles))
        return np.bincount(window_indices, self._shares[positions], len(items)).round(
            12
        )


def _hash_item_shingles(shingles: np.ndarray, items: np.ndarray) -> np.ndarray:
    return shingles ^ mix64(items.astype(np.uint64))


def _build_weighted_items(
    benchmark: DataFrame, config: MatchConfig, scratch: Workspace
) -> DataFrame:
    """Return the id, ``words``, distinct ``shingles`` and ``weights`` of each distinct ``item`` that is long enough."""

    def hash_batches(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            words = split_words(chunk["text"], PUNCTUATION_TRANSLATION)
            shingles, offsets = words.shingles(config.shingle_words)
            list_arrays = [
                to_list_array(words.hashes.view(np.int64), words.bounds),
                to_list_array(shingles.view(np.int64), offsets),
            ]
            yield pa.record_batch(
                [chunk["item"], chunk["item_id"], *list_arrays],
                ["item", "item_id", "words", "shingles"],
            )

    texts = benchmark.groupBy("text").agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    schema = "item long, item_id long, words array<long>, shingles array<long>"
    items = map_batches(
        texts.withColumn("item", xxhash64("text")), hash_batches, schema
    )
    items = scratch.keep(items.where(F.size("words") >= config.min_words))
    item_shingles = items.select(
        "item", explode(array_distinct("shingles")).alias("shingle")
    )
    weights = item_shingles.groupBy("shingle").agg(
        (1 / (1 + log(count("*")))).alias("weight")
    )
    weighted_shingles = collect_list(struct("shingle", "weight"))
    agg_cols = [
        weighted_shingles["shingle"].alias("shingles"),
        weighted_shingles["weight"].alias("weights"),
    ]
    item_weights = (
        salted_left_join(item_shingles, weights, ["shingle"])
        .groupBy("item")
        .agg(*agg_cols)
    )
    return scratch.keep(items.drop("shingles").join(item_weights, "item"))
