"""Katz backoff scoring, implemented as one shuffle per n-gram order.

Each token is routed to its n-gram's shard, where either the log probability or the log backoff weight is added to its
document's score. In the latter case the token is forwarded to the next lower order. Tokens with frequent n-grams are
resolved map-side from the broadcast, which avoids shard skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, xxhash64

from cupel.llm.arrays import (
    HashLookup,
    flatten_list_array,
    hash_to_bucket,
    to_list_array,
    mix64,
)
from cupel.llm.corpus import select_most_frequent
from cupel.llm.katz_levels import NGrams, NGramLevel, NGramShard, rounded_log10
from cupel.llm.katz_training import (
    MAX_BROADCAST_ENTRIES,
    PAYLOAD_CHUNK_BYTES,
    CommonWords,
    StoredLevel,
)
from cupel.llm.parcels import (
    PAYLOAD_SCHEMA,
    split_by_resolved,
    batches_to_table,
    unpack,
)
from cupel.llm.text import split_words, iter_text_chunks
from cupel.llm.workers import Batches, map_batches
from cupel.sources.workspace import Workspace

# Parallel arrays of document keys and the log10 terms to add to their scores.
ScoreTerms = tuple[np.ndarray, np.ndarray]
TokenReader = Callable[[Batches], Iterator[tuple[np.ndarray, NGrams]]]

# A document's partial sum is a much smaller record than a token, so sums are aggregated in fewer shards.
_SHARDS_PER_SUM_SHARD = 4
# Sample one in this many documents to detect n-grams that are hot only in the texts being scored.
_DRAW = 1_024


def compute_log_probabilities(
    texts: DataFrame,
    common_words_bc: Broadcast[CommonWords],
    levels: Sequence[StoredLevel],
) -> DataFrame:
    """Return the log10 probability (``score``) of each ``doc`` in ``texts``."""
    order = len(levels)

    def read_tokens(batches: Batches) -> Iterator[tuple[np.ndarray, NGrams]]:
        for chunk in iter_text_chunks(batches, PAYLOAD_CHUNK_BYTES):
            words = split_words(chunk["text"])
            yield np.repeat(
                chunk["doc"].to_numpy(), np.diff(words.bounds) + 1
            ), common_words_bc.value.ngrams(words, order)

    return _score_with_backoff(texts, read_tokens, levels)


def add_hot_ngrams(
    texts: DataFrame,
    common_words_bc: Broadcast[CommonWords],
    levels: Sequence[StoredLevel],
    min_count: int,
    scratch: Workspace,
) -> list[StoredLevel]:
    """Return ``levels`` with their broadcasts extended by n-grams that are hot in ``texts`` but were not in training.

    An n-gram is hot if its count, estimated from a sample, is at least ``min_count``. Each one is scored once, as its
    own document. Sampling does not affect the scores.
    """
    level_bcs, levels = [stored.level for stored in levels], list(levels)

    def count_ngrams(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            ngrams = common_words_bc.value.ngrams(
                split_words(chunk["text"]), len(level_bcs)
            )
            yield from (
                _count_unresolved_ngrams(
                    level_bc.value, ngrams[-level_bc.value.order :]
                )
                for level_bc in level_bcs
            )

    def read_tokens(batches: Batches) -> Iterator[tuple[np.ndarray, NGrams]]:
        for batch in batches:
            codes = flatten_list_array(batch["codes"])[0].view(np.uint64)
            yield batch["key"].to_numpy(), list(codes.reshape(len(batch), -1).T.copy())

    sampled = map_batches(
        texts.where(xxhash64("doc") % _DRAW == 0),
        count_ngrams,
        "key long, codes array<long>, count long",
    )
    counts = sampled.groupBy("key", "codes").agg(F.sum("count").alias("count"))
    hot_ngrams = select_most_frequent(
        scratch.keep(counts.where(col("count") * _DRAW >= min_count)),
        MAX_BROADCAST_ENTRIES,
    )
    for (order,) in sorted(hot_ngrams.select(size("codes")).distinct().collect()):
        scored = _score_with_backoff(
            hot_ngrams.where(size("codes") == order), read_tokens, levels[:order]
        ).toArrow()
        level = levels[order - 1].level.value
        level = replace(
            level,
            frequent=HashLookup(
                np.append(
                    level.frequent.hashes, scored["doc"].to_numpy().view(np.uint64)
                )
            ),
            frequent_probabilities=np.append(
                level.frequent_probabilities, 10 ** scored["score"].to_numpy()
            ),
        )
        levels[order - 1] = replace(
            levels[order - 1], level=texts.sparkSession.sparkContext.broadcast(level)
        )
    return levels


def _score_with_backoff(
    source: DataFrame, tokens: TokenReader, levels: Sequence[StoredLevel]
) -> DataFrame:
    """Score the ``tokens`` of ``source``, backing off from the highest order, and sum the terms by document."""
    top_level_bc = levels[-1].level
    route = top_level_bc.value.route
    sum_shards = math.ceil(top_level_bc.value.shards / _SHARDS_PER_SUM_SHARD)

    def emit_initial_payloads(batches: Batches) -> Batches:
        for docs, ngrams in tokens(batches):
            unresolved, terms = _route_tokens(
                top_level_bc.value, docs.view(np.uint64), ngrams
            )
            yield from (
                unresolved,
                _pack_resolved_terms([terms], top_level_bc.value, sum_shards),
            )

    def aggregate_scores(parcels: pa.Table) -> pa.Table:
        docs, sums = _sum_by_document([unpack(parcels["parcel"], 2)])
        return pa.table({"doc": docs.view(np.int64), "score": sums})

    payloads = route.deliver(map_batches(source, emit_initial_payloads, PAYLOAD_SCHEMA))
    for stored, lower in reversed(list(zip(levels, [None, *levels]))):
        backoff_step = partial(
            _back_off_shard, stored.level, lower and lower.level, sum_shards
        )
        cogrouped = stored.shards().groupBy("shard").cogroup(payloads.groupBy("shard"))
        payloads = route.deliver(cogrouped.applyInArrow(backoff_step, PAYLOAD_SCHEMA))
    return payloads.groupBy("shard").applyInArrow(
        aggregate_scores, "doc long, score double"
    )


def _count_unresolved_ngrams(level: NGramLevel, ngrams: NGrams) -> pa.RecordBatch:
    """Return the distinct ``ngrams`` that have no broadcast probability, with their counts."""
    keys = level.place(ngrams).keys
    unresolved = np.flatnonzero(level.broadcast_probabilities(keys) == 0)
    keys, first_indices, counts = np.unique(
        keys[unresolved], return_index=True, return_counts=True
    )
    codes = (
        np.stack([column[unresolved[first_indices]] for column in ngrams], axis=1)
        .view(np.int64)
        .ravel()
    )
    code_lists = to_list_array(codes, np.arange(len(keys) + 1) * level.order)
    return pa.record_batch(
        {"key": keys.view(np.int64), "codes": code_lists, "count": counts}
    )


def _back_off_shard(
    shared: Broadcast[NGramLevel],
    lower: Broadcast[NGramLevel] | None,
    sum_shards: int,
    stored: pa.Table,
    parcels: pa.Table,
) -> pa.Table:
    """Run one backoff step for the tokens routed to a single shard."""
    level, (unresolved, resolved) = shared.value, split_by_resolved(parcels)
    terms, forwarded = [unpack(resolved, 2)], []
    if len(unresolved):
        docs, *ngrams = unpack(unresolved, level.order + 1)
        shard = NGramShard(level, stored["ngrams"])
        assignment = level.place(ngrams)
        probabilities = shard.probabilities(assignment.keys)
        unseen = np.flatnonzero(probabilities == 0)
        probabilities[unseen] = 1
        log_terms = rounded_log10(probabilities)
        log_terms[unseen] = shard.log_backoffs(
            stored["backoffs"], assignment.contexts[unseen]
        )
        terms.append((docs, log_terms))
        if lower:
            tokens, broadcast_terms = _route_tokens(
                lower.value, docs[unseen], [codes[unseen] for codes in ngrams[1:]]
            )
            forwarded.append(tokens)
            terms.append(broadcast_terms)
    return batches_to_table(*forwarded, _pack_resolved_terms(terms, level, sum_shards))


def _route_tokens(
    level: NGramLevel, docs: np.ndarray, ngrams: NGrams
) -> tuple[pa.RecordBatch, ScoreTerms]:
    """Return the tokens to shuffle to the shards of ``level``, and score terms for those resolved by the broadcast."""
    assignment = level.place(ngrams)
    probabilities = level.broadcast_probabilities(assignment.keys)
    unresolved = np.flatnonzero(probabilities == 0)
    resolved = np.flatnonzero(probabilities > 0)
    tokens = level.route.send(
        assignment.shards.take(unresolved),
        [values.take(unresolved) for values in (docs, *ngrams)],
    )
    return tokens, (docs[resolved], rounded_log10(probabilities[resolved]))


def _sum_by_document(terms: list[ScoreTerms]) -> ScoreTerms:
    group_ids, docs = pd.factorize(np.concatenate([docs for docs, _ in terms]))
    return docs, np.bincount(
        group_ids, np.concatenate([log_terms.view(float) for _, log_terms in terms])
    )


def _pack_resolved_terms(
    terms: list[ScoreTerms], level: NGramLevel, shards: int
) -> pa.RecordBatch:
    docs, sums = _sum_by_document(terms)
    return level.route.send(
        hash_to_bucket(mix64(docs), shards), [docs, sums], settled=True
    )
