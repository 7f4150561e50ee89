"""Build each document's shingle set, ordered rarest first and excluding shingles unique to that document.

Each shingle's posting list is collected in one shard, which sends its document frequency back to the documents that
contain it. The shingle is then encoded as a token: its hash, prefixed by four bits that hold the document frequency as
a power of 4. Sorting tokens in ascending order thus gives the same rare-to-common ordering in every document.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from cupel.llm.arrays import (
    lengths_to_offsets,
    hash_to_bucket,
    to_list_array,
    mix64,
    offsets_to_row_indices,
    find_run_offsets,
)
from cupel.llm.corpus import select_most_frequent
from cupel.llm.parcels import (
    PAYLOAD_SCHEMA,
    ShuffleRoute,
    compute_shard_count,
    split_by_resolved,
    batches_to_table,
    unpack,
)
from cupel.llm.text import split_words, iter_text_chunks
from cupel.llm.workers import Batches, map_batches
from cupel.sources.workspace import Workspace

SETS_SCHEMA = "doc long, size long, tokens array<long>, anchor long, centrality double"

_HASH_BITS = 59
_CHUNK_BYTES = 4 << 20
_BYTES_PER_WORD = 6
# Sample one in this many documents to detect very common shingles, whose posting lists are never collected.
_DRAW = 256
_MIN_SAMPLE_DOC_FREQUENCY = 4
_MAX_COMMON_SHINGLES = 1 << 20


def compute_prefix_lengths(
    sizes: np.ndarray, token_counts: np.ndarray, share: Fraction
) -> np.ndarray:
    """Return each set's prefix filter length: any overlap of at least ``share`` of its size includes a prefix token."""
    return np.maximum(
        token_counts + (-sizes * share.numerator // share.denominator) + 1, 0
    )


def build_shingle_sets(
    texts: DataFrame, width: int, threshold: Fraction, scratch: Workspace
) -> DataFrame:
    """Return each ``doc``'s shingle set ``size``, and its ``tokens`` if it shares enough to reach ``threshold``.

    These candidate sets also have an ``anchor``, a prefix token that their near duplicates are likely to select too,
    and a ``centrality``, which increases with the document frequency of their shingles.
    """
    spark = texts.sparkSession
    num_shards = compute_shard_count(
        spark,
        (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) // _BYTES_PER_WORD,
    )
    route = ShuffleRoute.to(num_shards)
    common_broadcast = spark.sparkContext.broadcast(
        _find_common_shingles(texts, width, scratch)
    )

    def send_to_docs(doc_ids: np.ndarray, tokens: np.ndarray) -> pa.RecordBatch:
        return route.send(
            hash_to_bucket(mix64(doc_ids), num_shards), [doc_ids, tokens], settled=True
        )

    def emit_postings(batches: Batches) -> Batches:
        common_shingles, common_tokens = common_broadcast.value
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            shingles, sizes = _extract_distinct_shingles(chunk["text"], width)
            doc_ids = chunk["doc"].to_numpy().view(np.uint64)
            posting_docs = np.repeat(doc_ids, sizes)
            common_indices = common_shingles.get_indexer(shingles)
            rare = np.flatnonzero(common_indices < 0)
            frequent = np.flatnonzero(common_indices >= 0)
            yield route.send(
                hash_to_bucket(shingles[rare], num_shards),
                [posting_docs[rare], shingles[rare]],
            )
            # The set size is sent in the token column, where it sorts before all tokens.
            resolved_values = np.concatenate(
                [sizes.view(np.uint64), common_tokens[common_indices[frequent]]]
            )
            yield send_to_docs(
                np.concatenate([doc_ids, posting_docs[frequent]]), resolved_values
            )

    def resolve_tokens(payloads: pa.Table) -> pa.Table:
        postings, resolved = split_by_resolved(payloads)
        posting_docs, shingles = unpack(postings, 2)
        shingle_codes = pd.factorize(shingles, size_hint=len(shingles))[0]
        doc_frequencies = np.bincount(shingle_codes)[shingle_codes]
        shared = np.flatnonzero(doc_frequencies > 1)
        tokens = _tokens(shingles[shared], doc_frequencies[shared])
        return batches_to_table(
            send_to_docs(posting_docs[shared], tokens),
            send_to_docs(*unpack(resolved, 2)),
        )

    def assemble_shard(payloads: pa.Table) -> pa.Table:
        return _assemble_sets(
            *(values.view(np.int64) for values in unpack(payloads["parcel"], 2)),
            threshold,
        )

    token_payloads = (
        route.deliver(map_batches(texts, emit_postings, PAYLOAD_SCHEMA))
        .groupBy("shard")
        .applyInArrow(resolve_tokens, PAYLOAD_SCHEMA)
    )
    return scratch.keep(
        route.deliver(token_payloads)
        .groupBy("shard")
        .applyInArrow(assemble_shard, SETS_SCHEMA)
    )


def _extract_distinct_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles, concatenated into one array, and the count per text."""
    shingles, offsets = split_words(texts).shingles(width)
    shingles >>= 64 - _HASH_BITS
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], np.diff(lengths_to_offsets(is_first)[offsets])


def _tokens(shingles: np.ndarray, doc_frequencies: np.ndarray) -> np.ndarray:
    freq_buckets = np.minimum((np.frexp(doc_frequencies)[1] + 1) // 2, 15)
    return freq_buckets.astype(np.uint64) << _HASH_BITS | shingles


def _find_common_shingles(
    texts: DataFrame, width: int, scratch: Workspace
) -> tuple[pd.Index, np.ndarray]:
    """Return shingles common enough to overload a shard, and their tokens. Sampling affects only the token order."""

    def count_shingles(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            shingles, counts = np.unique(
                _extract_distinct_shingles(chunk["text"], width)[0], return_counts=True
            )
            yield pa.record_batch({"shingle": shingles.view(np.int64), "count": counts})

    partial_counts = map_batches(
        texts.where(xxhash64("doc") % _DRAW == 0),
        count_shingles,
        "shingle long, count long",
    )
    counts = (
        partial_counts.groupBy("shingle")
        .agg(F.sum("count").alias("count"))
        .where(col("count") >= _MIN_SAMPLE_DOC_FREQUENCY)
    )
    common = select_most_frequent(scratch.keep(counts), _MAX_COMMON_SHINGLES).toArrow()
    shingles = common["shingle"].to_numpy().view(np.uint64)
    return pd.Index(shingles), _tokens(shingles, common["count"].to_numpy() * _DRAW)


def _assemble_sets(
    doc_ids: np.ndarray, values: np.ndarray, threshold: Fraction
) -> pa.Table:
    order = np.argsort(doc_ids)
    offsets = find_run_offsets(doc_ids[order])
    values = values[order]
    for doc_values in np.split(values, offsets[1:-1]):
        doc_values.sort()
    starts = offsets[:-1]
    rows = offsets_to_row_indices(offsets)
    sizes = values[starts]
    token_counts = np.diff(offsets) - 1
    freq_buckets = values >> _HASH_BITS
    prefix_lengths = compute_prefix_lengths(sizes, token_counts, threshold) * (
        sizes > 0
    )

    # The anchor is the smallest token in the same frequency bucket as the last prefix token.
    anchors = values[
        np.searchsorted(
            rows << 4 | freq_buckets,
            rows[starts] << 4 | freq_buckets[starts + prefix_lengths],
        )
    ]
    return pa.table(
        {
            "doc": doc_ids[order[starts]],
            "size": sizes,
            "tokens": to_list_array(
                values[(freq_buckets > 0) & (prefix_lengths > 0)[rows]],
                lengths_to_offsets(token_counts * (prefix_lengths > 0)),
            ),
            "anchor": pa.array(anchors, mask=prefix_lengths == 0),
            "centrality": np.bincount(rows, freq_buckets) / np.maximum(sizes, 1),
        }
    )
