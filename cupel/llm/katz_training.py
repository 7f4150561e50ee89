"""Build the tables of a Katz backoff model, from unigrams up to the highest order.

Each order has a counts table and a backoff weights table, both bucketed by shard so that later steps avoid a shuffle.
Completed tables are not rebuilt, so interrupted training can resume and a later session can load the model.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, posexplode

from cupel.llm.arrays import HashLookup, lengths_to_offsets, hash_rows, concat_ranges
from cupel.llm.corpus import select_most_frequent
from cupel.llm.katz_levels import (
    ContextSums,
    NGrams,
    NGramLevel,
    NGramShard,
    compute_good_turing_discounts,
)
from cupel.llm.parcels import (
    PAYLOAD_SCHEMA,
    ShuffleRoute,
    pack_one,
    batches_to_table,
    unpack,
)
from cupel.llm.text import Words, split_words, iter_text_chunks
from cupel.llm.workers import Batches, map_batches
from cupel.session import session_settings
from cupel.sources.buckets import load_bucketed, save_bucketed
from cupel.sources.folders import exists, write_text_file
from cupel.sources.literals import create_literal_df
from cupel.sources.workspace import SHUFFLE_CLEANUP_CONF, Workspace

# Hash and code of the end-of-text token. It also pads the contexts at the start of a text.
BOUNDARY_TOKEN = 0
# Maximum number of words, or of n-grams per order, to broadcast.
MAX_BROADCAST_ENTRIES = 1 << 20
# Read texts in larger chunks than usual to produce fewer, larger shuffle payloads.
PAYLOAD_CHUNK_BYTES = 4 << 20

_COUNTS_SCHEMA = "shard long, ngrams binary, spectrum array<long>, frequent array<struct<key: long, hot: long, count: long>>"
_BACKOFFS_SCHEMA = "shard long, backoffs binary, sums array<struct<hot: long, total: double, freed: double, covered: double>>"
# A context is a hot key if it would fill at least this fraction of a shard.
_HOT_KEY_FRACTION = 1 / 16
_TOKENS_PER_AGGREGATION = 1 << 22


@dataclass(frozen=True)
class CommonWords:
    """The ``hashes`` and ``counts`` of the boundary token, followed by the most frequent words by descending count.

    These words are encoded as their index, which compresses well. Any other word is encoded as its hash.
    """

    hashes: pd.Index
    counts: np.ndarray

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        positions = self.hashes.get_indexer(hashes)
        return np.where(positions < 0, hashes, positions.view(np.uint64))

    def ngrams(self, words: Words, order: int) -> NGrams:
        """Return the encoded n-gram ending at each token of each text, including the end-of-text token."""
        lengths = np.diff(words.bounds)
        offsets = lengths_to_offsets(lengths + order)
        padded = np.full(offsets[-1], BOUNDARY_TOKEN, np.uint64)
        padded[concat_ranges(offsets[:-1] + order - 1, lengths)] = self.codes(
            words.hashes
        )
        starts = concat_ranges(offsets[:-1], lengths + 1)
        return [padded[shift:].take(starts) for shift in range(order)]


@dataclass(frozen=True)
class StoredLevel:
    """A broadcast ``level`` and its counts and backoffs tables, each with one row per shard."""

    level: Broadcast[NGramLevel]
    counts: DataFrame
    backoffs: DataFrame

    def shards(self) -> DataFrame:
        backoffs = self.backoffs.select("shard", "backoffs").hint("merge")
        return self.counts.select("shard", "ngrams").join(backoffs, "shard")


@dataclass(frozen=True)
class KatzTrainer:
    """Builds model levels in ``workspace`` from ``texts`` and their ``vocabulary``. ``tokens`` is the total token count."""

    workspace: Workspace
    texts: DataFrame
    vocabulary: DataFrame
    common: Broadcast[CommonWords]
    tokens: int
    max_discounted: int
    shards: int
    buckets: int
    waves: int

    def level(self, lower: StoredLevel | None) -> StoredLevel:
        """Build the level one order above ``lower``, or the unigram level if ``lower`` is None."""
        broadcast = self.workspace.spark.sparkContext.broadcast
        order = lower.level.value.order + 1 if lower else 1
        # Every text starts with the same context. Any other context is about as frequent as its lower-order n-gram.
        hot_keys = hash_rows([np.full(1, BOUNDARY_TOKEN, np.uint64)] * (order - 1), 1)
        if lower:
            hot_keys = np.union1d(
                hot_keys, self._frequent(lower.counts, self._hot_count)[0]
            )
        level = NGramLevel(
            order,
            self.shards if lower else self.buckets,
            ShuffleRoute.to(self.shards),
            HashLookup(hot_keys),
        )

        counts = self._table(f"counts_{order}", partial(self._counts, broadcast(level)))
        spectrum = dict(
            counts.select(posexplode("spectrum")).groupBy("pos").sum("col").collect()
        )
        discounts = compute_good_turing_discounts(
            [spectrum.get(count, 0) for count in range(self.max_discounted + 2)]
        )
        level = replace(level, discounts=discounts)

        build_backoffs = partial(self._backoffs, broadcast(level), counts, lower)
        # Only the highest orders have shuffles large enough to be worth splitting into waves.
        num_waves = self.waves if order > 2 else 1
        builders = [
            partial(build_backoffs, col("shard") % num_waves == wave)
            for wave in range(num_waves)
        ]
        backoffs = self._table(f"backoffs_{order}", *builders)
        return StoredLevel(
            broadcast(self._completed(level, counts, backoffs)), counts, backoffs
        )

    @property
    def _hot_count(self) -> float:
        return _HOT_KEY_FRACTION * self.tokens / self.shards

    def _table(
        self,
        name: str,
        first_builder: Callable[[], DataFrame],
        *other_builders: Callable[[], DataFrame],
    ) -> DataFrame:
        """Load the table ``name``, first writing each builder's output in turn unless the table is already complete."""
        spark = self.workspace.spark
        table = self.workspace.table(name)
        path = self.workspace.path(name)
        if not exists(spark, f"{path}/_COMPLETE"):
            with session_settings(spark, SHUFFLE_CLEANUP_CONF):
                save_bucketed(
                    first_builder(), table, path, ["shard"], self.buckets, in_place=True
                )
                for builder in other_builders:
                    builder().write.insertInto(table)
            write_text_file(spark, f"{path}/_COMPLETE")
        return load_bucketed(spark, table, path, ["shard"], self.buckets)

    def _counts(self, level_bc: Broadcast[NGramLevel]) -> DataFrame:
        common_bc = self.common
        order = level_bc.value.order
        route = level_bc.value.route

        def pack_unigrams(batches: Batches) -> Batches:
            for batch in batches:
                codes = common_bc.value.codes(batch["word"].to_numpy().view(np.uint64))
                yield route.send(
                    level_bc.value.place([codes]).shards,
                    [batch["count"].to_numpy(), codes],
                )

        def pack_ngrams(batches: Batches) -> Batches:
            for chunk in iter_text_chunks(batches, PAYLOAD_CHUNK_BYTES):
                yield _pack_ngram_occurrences(
                    level_bc.value,
                    common_bc.value.ngrams(split_words(chunk["text"]), order),
                )

        min_frequent_count = (
            self._hot_count
            if order > 1
            else min(self._hot_count, common_bc.value.counts[-1])
        )
        spectrum_size = self.max_discounted + 2

        def count_shard(payloads: pa.Table) -> pa.Table:
            return _count_shard_ngrams(
                level_bc.value, payloads, spectrum_size, min_frequent_count
            )

        source = (
            (self.texts, pack_ngrams) if order > 1 else (self.vocabulary, pack_unigrams)
        )
        payloads_df = route.deliver(map_batches(*source, PAYLOAD_SCHEMA)).repartition(
            self.buckets, "shard"
        )
        return payloads_df.groupBy("shard").applyInArrow(count_shard, _COUNTS_SCHEMA)

    def _backoffs(
        self,
        level_bc: Broadcast[NGramLevel],
        counts: DataFrame,
        lower: StoredLevel | None,
        wave_filter: Column,
    ) -> DataFrame:
        """Compute backoff weights by looking up each n-gram's lower-order probability and summing per context."""
        ngrams = counts.where(wave_filter).select("shard", "ngrams")
        lower_bc = lower and lower.level
        route = level_bc.value.route

        def build_requests(batches: Batches) -> Batches:
            for batch in batches:
                for row, shard in enumerate(batch["shard"].to_pylist()):
                    yield _build_lookup_requests(
                        NGramShard(level_bc.value, batch["ngrams"][row : row + 1]),
                        shard,
                        lower_bc.value,
                    )

        def build_responses(shard_table: pa.Table, payloads: pa.Table) -> pa.Table:
            return _build_lookup_responses(lower_bc.value, shard_table, payloads)

        def compute_weights(shard_table: pa.Table, payloads: pa.Table) -> pa.Table:
            return _compute_backoff_weights(
                level_bc.value, lower_bc and lower_bc.value, shard_table, payloads
            )

        responses = create_literal_df(self.workspace.spark, [], PAYLOAD_SCHEMA)
        if lower:
            lower_shards = lower.counts.select("shard", "ngrams").groupBy("shard")
            requests = route.deliver(
                map_batches(ngrams, build_requests, PAYLOAD_SCHEMA)
            ).groupBy("shard")
            responses = route.deliver(
                lower_shards.cogroup(requests).applyInArrow(
                    build_responses, PAYLOAD_SCHEMA
                )
            )
        return (
            ngrams.groupBy("shard")
            .cogroup(responses.groupBy("shard"))
            .applyInArrow(compute_weights, _BACKOFFS_SCHEMA)
        )

    def _completed(
        self, level: NGramLevel, counts: DataFrame, backoffs: DataFrame
    ) -> NGramLevel:
        """Return ``level`` with its frequent n-grams and its hot context statistics aggregated across all shards."""
        aggregated = (
            backoffs.select(inline("sums"))
            .groupBy("hot")
            .sum("total", "freed", "covered")
            .toArrow()
        )
        total, freed, covered = sums = np.zeros((3, len(level.hot_contexts)))
        sums[:, aggregated["hot"].to_numpy()] = [
            values.to_numpy() for values in aggregated.columns[1:]
        ]
        hot_sums = ContextSums(total, freed)
        keys, hot_ids, frequencies = self._frequent(counts, 0)
        return replace(
            level,
            hot_divisors=hot_sums.divisor,
            hot_log_backoffs=hot_sums.log_backoff(covered),
            frequent=HashLookup(keys),
            frequent_probabilities=level.discounted(frequencies)
            / hot_sums.divisor[hot_ids],
        )

    def _frequent(
        self, counts: DataFrame, min_count: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Collect the hashes, hot context ids and counts of the top n-grams that occur at least ``min_count`` times."""
        frequent = counts.select(inline("frequent")).where(col("count") >= min_count)
        keys, hot_ids, frequencies = (
            values.to_numpy()
            for values in select_most_frequent(
                frequent, MAX_BROADCAST_ENTRIES
            ).toArrow()
        )
        return keys.view(np.uint64), hot_ids, frequencies


def count_words(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each hashed ``word`` in ``texts``, including the end-of-text token."""

    def aggregate_tokens(tokens: list[np.ndarray]) -> pa.RecordBatch:
        words, counts = np.unique(np.concatenate(tokens), return_counts=True)
        return pa.record_batch({"word": words.view(np.int64), "count": counts})

    def count_partition(batches: Batches) -> Batches:
        tokens = []
        for chunk in iter_text_chunks(batches):
            if sum(map(len, tokens)) >= _TOKENS_PER_AGGREGATION:
                yield aggregate_tokens(tokens)
                tokens = []
            tokens += [
                split_words(chunk["text"]).hashes,
                np.full(len(chunk), BOUNDARY_TOKEN, np.uint64),
            ]
        if tokens:
            yield aggregate_tokens(tokens)

    return (
        map_batches(texts, count_partition, "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def collect_common_words(vocabulary: DataFrame) -> CommonWords:
    """Collect the most frequent words in ``vocabulary`` for broadcasting."""
    is_boundary = col("word") == BOUNDARY_TOKEN
    words = select_most_frequent(
        vocabulary.where(~is_boundary), MAX_BROADCAST_ENTRIES - 1
    ).toArrow()
    words = words.sort_by([("count", "descending"), ("word", "ascending")])
    num_texts = sum(count for _, count in vocabulary.where(is_boundary).collect())
    hashes = np.append(BOUNDARY_TOKEN, words["word"].to_numpy()).view(np.uint64)
    return CommonWords(
        pd.Index(hashes), np.append(num_texts, words["count"].to_numpy())
    )


def _pack_ngram_occurrences(level: NGramLevel, ngrams: NGrams) -> pa.RecordBatch:
    """Pack ``ngrams`` for the counting shuffle. N-grams with hot contexts repeat often, so they are pre-aggregated."""
    placement = level.place(ngrams)
    counts = np.ones(len(placement.keys), np.int64)
    hot_rows = np.flatnonzero(placement.hot >= 0)
    group_ids, unique_rows = _factorize_keys(placement.keys[hot_rows])
    counts[hot_rows] = 0
    counts[hot_rows[unique_rows]] = np.bincount(group_ids)
    output_rows = np.flatnonzero(counts > 0)
    return level.route.send(
        placement.shards.take(output_rows),
        [values.take(output_rows) for values in (counts, *ngrams)],
    )


def _count_shard_ngrams(
    level: NGramLevel, payloads: pa.Table, spectrum_size: int, min_frequent_count: float
) -> pa.Table:
    occurrences, *ngrams = unpack(payloads["parcel"], level.order + 1)
    placement = level.place(ngrams)
    group_ids, unique_rows = _factorize_keys(placement.keys)
    # Sort by first word, which compresses well, and then by context.
    context_ids = _factorize_keys(placement.contexts.take(unique_rows))[0]
    order = np.argsort(
        np.minimum(ngrams[0].take(unique_rows), MAX_BROADCAST_ENTRIES).view(np.int64)
        << 32
        | context_ids
    )
    unique_rows, counts = unique_rows.take(order), np.bincount(
        group_ids, occurrences.view(np.int64)
    ).astype(int).take(order)
    frequent = np.flatnonzero(counts >= min_frequent_count)
    frequent = frequent[placement.hot[unique_rows[frequent]] >= 0]
    keys, hot_ids = (
        values[unique_rows[frequent]].view(np.int64)
        for values in (placement.keys, placement.hot)
    )
    return _to_single_row_table(
        shard=payloads["shard"][0].as_py(),
        ngrams=pack_one([*(codes.take(unique_rows) for codes in ngrams), counts]),
        spectrum=np.bincount(counts[counts < spectrum_size], minlength=spectrum_size),
        frequent=_to_struct_array(key=keys, hot=hot_ids, count=counts[frequent]),
    )


def _build_lookup_requests(
    shard: NGramShard, shard_id: int, lower: NGramLevel
) -> pa.RecordBatch:
    """Build the probability lookups ``shard`` needs from ``lower``. A requester id packs ``shard_id`` and a context index."""
    requester_ids = shard.context_of + (shard_id << 32)
    suffixes = shard.grams[1:]
    placement = lower.place(suffixes)
    misses = np.flatnonzero(lower.broadcast_probabilities(placement.keys) == 0)
    return lower.route.send(
        placement.shards.take(misses),
        [values.take(misses) for values in (requester_ids, *suffixes)],
    )


def _build_lookup_responses(
    lower: NGramLevel, shard_table: pa.Table, requests: pa.Table
) -> pa.Table:
    if not len(requests):
        return batches_to_table()
    requester_ids, *suffixes = unpack(requests["parcel"], lower.order + 1)
    probabilities = NGramShard(lower, shard_table["ngrams"]).probabilities(
        lower.place(suffixes).keys
    )
    group_ids, unique_rows = _factorize_keys(requester_ids)
    requester_ids = requester_ids[unique_rows].view(np.int64)
    return batches_to_table(
        lower.route.send(
            requester_ids >> 32, [requester_ids, np.bincount(group_ids, probabilities)]
        )
    )


def _compute_backoff_weights(
    level: NGramLevel,
    lower: NGramLevel | None,
    shard_table: pa.Table,
    responses: pa.Table,
) -> pa.Table:
    shard = NGramShard(level, shard_table["ngrams"])
    requester_ids, probabilities = unpack(responses["parcel"], 2)
    covered = np.bincount(
        (requester_ids & 0xFFFFFFFF).view(np.int64),
        probabilities.view(float),
        len(shard.contexts),
    )
    if lower:
        broadcast_probs = lower.broadcast_probabilities(
            lower.place(shard.grams[1:]).keys
        )
        covered = covered + np.bincount(shard.context_of, broadcast_probs)
    hot = np.flatnonzero(shard.hot >= 0)
    total, freed = shard.sums
    return _to_single_row_table(
        shard=shard_table["shard"][0].as_py(),
        backoffs=pack_one([np.arange(len(covered)), shard.sums.log_backoff(covered)]),
        sums=_to_struct_array(
            hot=shard.hot[hot],
            total=total[hot],
            freed=freed[hot],
            covered=covered[hot].astype(float),
        ),
    )


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the group id of each key, and the index of one occurrence of each distinct key."""
    group_ids, unique_keys = pd.factorize(keys, size_hint=len(keys))
    unique_rows = np.empty(len(unique_keys), np.int64)
    unique_rows[group_ids] = np.arange(len(keys))
    return group_ids, unique_rows


def _to_struct_array(**fields: np.ndarray) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def _to_single_row_table(**values: object) -> pa.Table:
    def to_column(value: object) -> pa.Array:
        is_list = isinstance(value, np.ndarray | pa.Array)
        return (
            pa.ListArray.from_arrays([0, len(value)], value)
            if is_list
            else pa.array([value])
        )

    return pa.table({name: to_column(value) for name, value in values.items()})
