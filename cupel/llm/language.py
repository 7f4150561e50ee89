"""Language identification by kernel ridge regression on a string kernel.

Uses the blended spectrum presence kernel: the number of distinct byte n-grams, up to a maximum length, that two texts
share, normalised to 1 for identical texts (Ionescu, Popescu and Cahill 2016). The Nystroem approximation restricts the
regression to kernel values against a few landmark texts, so training is a single pass that accumulates a small
matrix. Each language has its own one-versus-rest regression.

The kernel is an inner product of presence vectors, so the scores for a batch of texts are the matrix product
``presence @ landmarks.T @ coefficients``. The product of the last two factors is precomputed when the model is fitted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    get,
    greatest,
    lit,
    octet_length,
    when,
    xxhash64,
)

from cupel.errors import ConfigError
from cupel.llm.arrays import distinct, offsets_to_row_indices
from cupel.llm.corpus import deterministic_uniform
from cupel.llm.text import (
    PUNCTUATION_TRANSLATION,
    BYTE_MASKS,
    to_normalized_bytes,
    iter_text_chunks,
)
from cupel.llm.workers import Batches, apply_model, map_batches
from cupel.sources.workspace import scratch_space

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

# N-grams are hashed to this many bits, which bounds the model size regardless of landmark length.
_FEATURE_HASH_BITS = 22
# Odd multiplier for Fibonacci hashing: 2^64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Texts are scored in chunks that fit in the CPU cache, and very long texts are processed in slices.
_CHUNK_BYTES, _BYTES_AT_ONCE = 1 << 16, 1 << 20
_MAX_LANDMARK_BYTES = 8_192


def extract_distinct_ngrams(
    texts: pa.Array, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams of 1 to ``max_length`` bytes in each text, and the per-text offsets.

    A-Z are lowercased, ASCII punctuation is replaced with spaces, and each text is prefixed with a space.
    """
    data, offsets = to_normalized_bytes(texts, PUNCTUATION_TRANSLATION)
    key_type = np.uint32 if len(texts) < 1 << (32 - _FEATURE_HASH_BITS) else np.uint64
    unique_keys = np.zeros(0, key_type)
    for start in range(0, offsets[-1], _BYTES_AT_ONCE):
        rows = offsets_to_row_indices(offsets.clip(start, start + _BYTES_AT_ONCE))
        remaining_bytes = offsets[rows + 1] - np.arange(start, start + len(rows))
        byte_windows = np.ndarray(len(rows), "<u8", data, start, strides=1).copy()
        keys = [unique_keys]
        row_keys = rows.astype(key_type) << _FEATURE_HASH_BITS
        for length in range(1, max_length + 1):
            slots = ((byte_windows & BYTE_MASKS[length]) * _MULTIPLIER) >> (
                64 - _FEATURE_HASH_BITS
            )
            keys.append((row_keys | slots.astype(key_type))[remaining_bytes >= length])
        unique_keys = distinct(np.concatenate(keys))
    row_starts = np.arange(len(texts) + 1, dtype=key_type) << _FEATURE_HASH_BITS
    return (unique_keys & ((1 << _FEATURE_HASH_BITS) - 1)).astype(
        np.int32
    ), np.searchsorted(unique_keys, row_starts)


@dataclass(frozen=True)
class PresenceProjection:
    """Multiplies the normalised presence vectors of texts by ``matrix``, which has one row per hash slot in ``slots``."""

    max_length: int
    slots: np.ndarray
    matrix: np.ndarray

    @cached_property
    def _row_of_slot(self) -> np.ndarray:
        rows = np.full(1 << _FEATURE_HASH_BITS, -1, np.int32)
        rows[self.slots] = np.arange(len(self.slots))
        return rows

    def __call__(self, texts: pa.Array) -> np.ndarray:
        slots, offsets = extract_distinct_ngrams(texts, self.max_length)
        rows = self._row_of_slot[slots]
        matched = np.flatnonzero(rows >= 0)
        # The presence matrix is sparse and binary, so each row of the product is a sum of rows of ``matrix``.
        terms = self.matrix.take(rows[matched], axis=0)
        term_offsets = np.searchsorted(matched, offsets)
        product = np.zeros((len(texts), self.matrix.shape[1]))
        for row, (start, end) in enumerate(pairwise(term_offsets)):
            product[row] = np.ones(end - start, np.float32) @ terms[start:end]
        return product / np.sqrt(np.diff(offsets))[:, None]


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted classifier whose ``regression`` scores a text against each of ``languages``."""

    languages: list[str]
    regression: PresenceProjection

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score`` to ``docs``, replacing existing columns with those names. Only ``text`` is read.

        Predicts the highest-scoring language, breaking ties alphabetically, and clips its score to [0, 1]. A text that
        is null or has no letters gets ``und`` with score 0, as does every text if the model had no training data.
        Texts are not truncated, and each row is classified independently.
        """
        result_type = "struct<lang: string, score: double>"
        prediction = apply_model(
            docs.sparkSession, self, LanguageClassifier._best, result_type, _CHUNK_BYTES
        )
        output_columns = {
            "score": when(_has_letter(), col("lang_pred.score")).otherwise(0.0),
            "lang_pred": when(_has_letter(), col("lang_pred.lang")).otherwise(
                UNDETERMINED
            ),
        }
        return docs.withColumn("lang_pred", prediction).withColumns(output_columns)

    def _best(self, texts: pa.Array) -> pa.Array:
        scores = self.regression(texts)
        predicted_languages = pa.array(self.languages).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predicted_languages, scores.max(axis=1).clip(0, 1)], ["lang", "score"]
        )


def fit_language_classifier(
    examples: DataFrame,
    *,
    max_length: int = 4,
    landmarks: int = 256,
    ridge: float = 1e-3,
    max_examples_per_language: int = 2_000,
) -> LanguageClassifier:
    """Fit a classifier on the ``text`` and ``lang`` of ``examples``. Rows with no language or no letters are ignored.

    Uses about ``max_examples_per_language`` untruncated texts per language, sampled by text hash and deduplicated.
    The ``landmarks`` are split evenly across languages.
    """
    if not 1 <= max_length <= 8:
        raise ConfigError("max_length must be from 1 to 8 bytes")
    valid_df = examples.select("text", col("lang").cast("string")).where(
        col("lang").isNotNull() & _has_letter()
    )
    # Base sampling fractions on distinct counts so that heavily duplicated texts don't leave a language undersampled.
    distinct_counts = dict(
        valid_df.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(distinct_counts) > MAX_LANGUAGES:
        raise ConfigError(f"lang has more than {MAX_LANGUAGES} values")
    if not distinct_counts:
        return LanguageClassifier(
            [UNDETERMINED],
            PresenceProjection(max_length, np.zeros(0, int), np.zeros((0, 1))),
        )

    languages = sorted(distinct_counts)
    label = (array_position(lit(languages), col("lang")) - 1).cast("int")
    fractions = lit(
        [
            max_examples_per_language / distinct_counts[language]
            for language in languages
        ]
    )
    sampled_df = (
        valid_df.select("text", label.alias("label"))
        .where(deterministic_uniform("text") < get(fractions, "label"))
        .distinct()
    )
    with scratch_space(examples.sparkSession, "language") as scratch:
        sample = scratch.keep(sampled_df)
        landmark_texts = _sample_landmarks(sample, max(1, landmarks // len(languages)))
        kernel, scale, gram = _build_landmark_kernel(landmark_texts, max_length)
        moments = _compute_moments(sample, kernel, scale, len(languages))

    products, targets = np.hsplit(moments, [len(gram)])
    coefficients = np.linalg.lstsq(products + ridge * gram, targets)[0] * scale[:, None]
    blocks = np.array_split(kernel.matrix, 1 + len(kernel.slots) // 8_192)
    weights = np.concatenate([block @ coefficients for block in blocks])
    return LanguageClassifier(
        languages, PresenceProjection(max_length, kernel.slots, weights)
    )


def _sample_landmarks(sample: DataFrame, per_language: int) -> pa.Array:
    """Select landmarks by hash from the size-bounded ``sample``. Very long texts make poor landmarks, so they rank last."""
    size = greatest(octet_length("text"), lit(_MAX_LANDMARK_BYTES))
    key = xxhash64("label", "text")
    candidates = (
        sample.select("label", size.alias("size"), key.alias("key"))
        .toArrow()
        .to_pandas()
    )
    keys = (
        candidates.sort_values(["size", "key"])
        .groupby("label")
        .head(per_language)["key"]
        .tolist()
    )
    return (
        sample.where(key.isin(keys)).toArrow().sort_by("text")["text"].combine_chunks()
    )


def _build_landmark_kernel(
    landmarks: pa.Array, max_length: int
) -> tuple[PresenceProjection, np.ndarray, np.ndarray]:
    """Return the projection and scale that give kernel values against ``landmarks``, and the landmarks' Gram matrix."""
    slots, offsets = extract_distinct_ngrams(landmarks, max_length)
    unique_slots = distinct(slots)
    presence = np.zeros((len(unique_slots), len(landmarks)), np.uint8)
    presence[np.searchsorted(unique_slots, slots), offsets_to_row_indices(offsets)] = 1
    scale = 1 / np.sqrt(np.diff(offsets))
    projection = PresenceProjection(max_length, unique_slots, presence)
    gram = (
        np.concatenate(
            [projection(landmarks[row : row + 1]) for row in range(len(landmarks))]
        )
        * scale
    )
    return projection, scale, gram


def _compute_moments(
    sample: DataFrame, kernel: PresenceProjection, scale: np.ndarray, num_languages: int
) -> np.ndarray:
    """Compute ``K.T @ [K, Y]`` over ``sample``, where ``K`` holds kernel values and ``Y`` one-versus-rest targets."""
    kernel_bc = sample.sparkSession.sparkContext.broadcast(kernel)
    shape = (len(scale), len(scale) + num_languages)

    def accumulate_moments(batches: Batches) -> Batches:
        total = np.zeros(shape)
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            values = kernel_bc.value(chunk["text"]) * scale
            total += values.T @ np.hstack(
                [values, np.eye(num_languages)[chunk["label"].to_numpy()]]
            )
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    cells = (
        map_batches(sample, accumulate_moments, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    moments = cells.toArrow().sort_by("cell")["value"].to_numpy().reshape(shape)
    kernel_bc.destroy()
    return moments


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")
