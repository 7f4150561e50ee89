"""Toxicity classification with positive-unlabelled (PU) learning, which needs no labelled clean text.

Unlabelled text is a mixture of clean text and a known fraction of toxic text, the class prior. The loss on clean text
can therefore be estimated as the loss on unlabelled text minus the prior times the loss on toxic text. A flexible model
overfits and drives that estimate negative, which the non-negative risk estimator prevents (Kiryo et al. 2017).

The model is linear in the counts of word and word-prefix features (``cues``). Spark counts them over the samples and
selects those that are much more frequent in toxic text. The model is then fitted on the resulting small matrix in NumPy.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    desc,
    lit,
    xxhash64,
)

from cupel.errors import ConfigError
from cupel.llm.arrays import (
    flatten_list_array,
    to_list_array,
    mix64,
    offsets_to_row_indices,
)
from cupel.llm.corpus import deterministic_uniform
from cupel.llm.text import (
    PUNCTUATION_TRANSLATION,
    BYTE_MASKS,
    split_words,
    iter_text_chunks,
)
from cupel.llm.workers import Batches, apply_model, map_batches
from cupel.sources.workspace import scratch_space

_PREFIX_BYTES = range(3, 9)
# Minimum document frequency of a candidate feature in toxic texts, and how many of the most frequent to consider.
_MIN_HOLDERS, _MAX_CANDIDATES = 3, 200_000
# Minimum estimated precision and minimum log-likelihood ratio against chance for a candidate to be selected.
_MIN_PRECISION, _MIN_SURPRISE = 0.5, 3
_LONG_TEXT_WORDS = 1_000
_STEPS, _LEARNING_RATE = 400, 0.1


class SparseCounts(NamedTuple):
    """COO matrix where text ``rows[i]`` has feature ``cues[i]`` ``counts[i]`` times, plus text ``lengths`` in words."""

    rows: np.ndarray
    cues: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


def extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and 3- to 8-byte word prefix, and each text's word count."""
    words = split_words(texts, PUNCTUATION_TRANSLATION)
    rows = [offsets_to_row_indices(words.bounds)]
    hashes = [words.hashes]
    for prefix_length in _PREFIX_BYTES:
        longer_words = np.flatnonzero(words.lengths > prefix_length)
        rows.append(rows[0][longer_words])
        hashes.append(mix64(words.heads[longer_words] & BYTE_MASKS[prefix_length]))
    return np.concatenate(rows), np.concatenate(hashes), np.diff(words.bounds)


def count_features(cues: pd.Index, texts: pa.Array) -> SparseCounts:
    """Count the occurrences of the feature hashes in ``cues`` in each of ``texts``."""
    rows, hashes, lengths = extract_features(texts)
    feature_indices = cues.get_indexer(hashes)
    matched = np.flatnonzero(feature_indices >= 0)
    packed_coords, counts = np.unique(
        rows[matched] << 32 | feature_indices[matched], return_counts=True
    )
    return SparseCounts(
        packed_coords >> 32, packed_coords & 0xFFFFFFFF, counts, lengths
    )


@dataclass(frozen=True)
class ToxicityClassifier:
    """Linear classifier over the feature hashes in ``cues``, with ``weights`` for each feature, text length and bias."""

    cues: pd.Index
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column from 0 to 1, replacing any existing one. Only ``text`` is read.

        Each row is scored independently on its full text. Null or empty text has no features, so it scores low.
        """
        return docs.withColumn("score", self._score(docs.sparkSession))

    def reject(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
        return docs.where(self._score(docs.sparkSession) < threshold)

    def _score(self, spark: SparkSession) -> Column:
        def score_batch(model: ToxicityClassifier, texts: pa.Array) -> pa.Array:
            return pa.array(
                DesignMatrix(count_features(model.cues, texts)).scores(model.weights)
            )

        return apply_model(spark, self, score_batch, "double")


def fit_toxicity_classifier(
    toxic_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    *,
    max_toxic: int = 10_000,
    max_unlabelled: int = 50_000,
    max_features: int = 2_048,
    l1_strength: float = 0.05,
) -> ToxicityClassifier:
    """Fit a classifier on the ``text`` of confirmed toxic rows and of unlabelled rows, of which ``prior`` are toxic.

    Training uses about ``max_toxic`` and ``max_unlabelled`` full texts, deduplicated and sampled by text hash.
    ``l1_strength`` is the penalty per unit of feature weight, measured in misclassified toxic texts. If either sample
    is empty, the classifier scores every text 0.
    """
    if not 0 <= prior <= 1:
        raise ConfigError("the class prior is a share, from 0 to 1")
    with scratch_space(toxic_df.sparkSession, "toxicity") as scratch:
        samples = [
            scratch.keep(_sample_texts(toxic_df, max_toxic)),
            scratch.keep(_sample_texts(unlabelled_df, max_unlabelled)),
        ]
        sample_sizes = [sample_df.count() for sample_df in samples]
        if not all(sample_sizes) or not prior:
            return ToxicityClassifier(pd.Index([], np.uint64), np.array([0, -np.inf]))
        features = _select_features(
            *samples, sample_sizes[0] / (sample_sizes[1] + 1), prior, max_features
        )
        matrices = [
            DesignMatrix(_collect_feature_counts(sample_df, features))
            for sample_df in samples
        ]
    weights = minimise_risk(
        *matrices, prior, len(features), l1_strength * prior / sample_sizes[0]
    )
    is_active = weights[:-2] > 0
    return ToxicityClassifier(
        features[is_active], weights[np.append(is_active, [True, True])]
    )


class DesignMatrix:
    """Feature matrix for a batch of texts: log-scaled feature counts, log-scaled text length and a bias term."""

    def __init__(self, counts: SparseCounts) -> None:
        self._rows = counts.rows
        self._cues = counts.cues
        self._values = np.log2(1 + counts.counts)
        self._lengths = np.log1p(counts.lengths / _LONG_TEXT_WORDS)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the sigmoid of each text's weighted sum, which is also its loss if the text is clean."""
        feature_sums = np.bincount(
            self._rows, weights[self._cues] * self._values, len(self._lengths)
        )
        return 0.5 + 0.5 * np.tanh(
            (feature_sums + weights[-2] * self._lengths + weights[-1]) / 2
        )

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score and its gradient with respect to ``weights``."""
        scores = self.scores(weights)
        logit_grads = scores * (1 - scores) / len(scores)
        feature_grads = np.bincount(
            self._cues, logit_grads[self._rows] * self._values, len(weights) - 2
        )
        return scores.mean(), np.append(
            feature_grads, [logit_grads @ self._lengths, logit_grads.sum()]
        )


def minimise_risk(
    toxic: DesignMatrix,
    unlabelled: DesignMatrix,
    prior: float,
    cues: int,
    penalty: float,
) -> np.ndarray:
    """Return the weights that minimise the non-negative PU risk under the sigmoid loss, using full-batch Adam.

    Feature weights are constrained to be non-negative and the length weight to be non-positive, since a long clean
    text contains some features by chance.
    """
    weights, momentum, variance = np.zeros((3, cues + 2))
    for step in range(1, _STEPS + 1):
        (toxic_mean, toxic_grad), (unlabelled_mean, unlabelled_grad) = toxic.mean_score(
            weights
        ), unlabelled.mean_score(weights)
        clean_risk = unlabelled_mean - prior * toxic_mean
        clean_grad = unlabelled_grad - prior * toxic_grad
        # A negative risk on clean text indicates overfitting, so switch to gradient ascent on that term.
        gradient = clean_grad - prior * toxic_grad if clean_risk >= 0 else -clean_grad
        gradient[:-2] += penalty
        momentum = 0.9 * momentum + 0.1 * gradient
        variance = 0.99 * variance + 0.01 * gradient**2
        weights -= (
            _LEARNING_RATE
            * momentum
            / (1 - 0.9**step)
            / (np.sqrt(variance / (1 - 0.99**step)) + 1e-8)
        )
        weights[:-2], weights[-2] = np.maximum(weights[:-2], 0), min(weights[-2], 0)
    return weights


def _sample_texts(docs: DataFrame, sample_size: int) -> DataFrame:
    texts_df = docs.select(coalesce("text", lit("")).alias("text"))
    fraction = sample_size / max(
        texts_df.agg(approx_count_distinct("text")).first()[0], 1
    )
    return texts_df.where(deterministic_uniform("text") < fraction).distinct()


def _select_features(
    toxic_df: DataFrame,
    unlabelled_df: DataFrame,
    size_ratio: float,
    prior: float,
    limit: int,
) -> pd.Index:
    """Select the features most significantly overrepresented in toxic texts, subject to a minimum precision."""

    def count_doc_frequencies(
        extractor: Callable[[pa.Array], np.ndarray], sample_df: DataFrame
    ) -> DataFrame:
        def count_partition(batches: Batches) -> Batches:
            for chunk in iter_text_chunks(batches):
                features, counts = np.unique(
                    extractor(chunk["text"]), return_counts=True
                )
                yield pa.record_batch({"cue": features.view(np.int64), "count": counts})

        return (
            map_batches(sample_df, count_partition, "cue long, count long")
            .groupBy("cue")
            .agg(F.sum("count").alias("count"))
        )

    def extract_distinct_features(texts: pa.Array) -> np.ndarray:
        rows, hashes, _ = extract_features(texts)
        return hashes[~pd.Index(hashes ^ mix64(rows.view(np.uint64))).duplicated()]

    frequent_df = count_doc_frequencies(extract_distinct_features, toxic_df).where(
        col("count") >= _MIN_HOLDERS
    )
    toxic_counts = (
        frequent_df.orderBy(desc("count"), "cue")
        .limit(_MAX_CANDIDATES)
        .toArrow()
        .to_pandas()
        .set_index("cue")
    )
    candidates = toxic_df.sparkSession.sparkContext.broadcast(
        pd.Index(toxic_counts.index.to_numpy().view(np.uint64))
    )
    unlabelled_counts = count_doc_frequencies(
        lambda texts: candidates.value.to_numpy()[
            count_features(candidates.value, texts).cues
        ],
        unlabelled_df,
    )
    unlabelled_counts = (
        unlabelled_counts.toArrow()
        .to_pandas()
        .set_index("cue")
        .reindex(toxic_counts.index, fill_value=0)
    )
    candidates.destroy()

    observed = toxic_counts["count"]
    expected = (unlabelled_counts["count"] + 1) * size_ratio
    log_likelihood_ratio = observed * np.log(observed / expected) - (
        observed - expected
    )
    is_informative = (
        (observed > expected)
        & (prior * observed / expected >= _MIN_PRECISION)
        & (log_likelihood_ratio >= _MIN_SURPRISE)
    )
    return pd.Index(
        log_likelihood_ratio[is_informative]
        .nlargest(limit)
        .index.to_numpy()
        .view(np.uint64)
    )


def _collect_feature_counts(sample_df: DataFrame, cues: pd.Index) -> SparseCounts:
    def count_partition(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            chunk_counts = count_features(cues, chunk["text"])
            offsets = np.searchsorted(chunk_counts.rows, np.arange(len(chunk) + 1))
            list_arrays = [
                to_list_array(values.astype(np.int32), offsets)
                for values in (chunk_counts.cues, chunk_counts.counts)
            ]
            yield pa.record_batch(
                [chunk["place"], *list_arrays, chunk_counts.lengths],
                ["place", "cues", "counts", "length"],
            )

    schema = "place long, cues array<int>, counts array<int>, length long"
    table = (
        map_batches(
            sample_df.withColumn("place", xxhash64("text")), count_partition, schema
        )
        .toArrow()
        .sort_by("place")
    )
    (feature_indices, offsets), (counts, _) = flatten_list_array(
        table["cues"]
    ), flatten_list_array(table["counts"])
    return SparseCounts(
        offsets_to_row_indices(offsets),
        feature_indices,
        counts,
        table["length"].to_numpy(),
    )
