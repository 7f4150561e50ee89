"""Score texts with a Katz backoff language model (Katz 1987) trained on a full corpus.

    P(word | context) = discounted count of (context, word) / count of context     if the n-gram was seen
                      = backoff weight of context * P(word | shorter context)      otherwise

Counts use Good-Turing discounting, and each backoff weight normalizes its context's probabilities to sum to 1. The
probability mass discounted from unigrams is assigned to the unknown word. No words or n-grams are pruned.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    log10,
    pmod,
    raise_error,
    xxhash64,
)

from cupel.errors import ConfigError
from cupel.llm.arrays import to_list_array, offsets_to_row_indices
from cupel.llm.corpus import Corpus
from cupel.llm.katz_scoring import compute_log_probabilities, add_hot_ngrams
from cupel.llm.katz_training import (
    CommonWords,
    StoredLevel,
    KatzTrainer,
    collect_common_words,
    count_words,
)
from cupel.llm.parcels import RECORDS_PER_SHARD, compute_shard_count
from cupel.llm.text import split_words, iter_text_chunks
from cupel.llm.workers import Batches, map_batches
from cupel.operators.skew import salted_left_join
from cupel.sources.folders import exists
from cupel.sources.literals import create_literal_df
from cupel.sources.workspace import Workspace, materialize, scratch_space

_SETTINGS_SCHEMA = "order int, words long, tokens long, max_discounted int, shards long, buckets int, waves int"
_SHARDS_PER_BUCKET = 8
_MAX_BUCKETS = 100_000
# Limits per scoring wave: tokens per shard, and tokens sharing one n-gram before it is treated as a hot key.
_TOKENS_PER_SHARD = 2 * RECORDS_PER_SHARD
_HOT_TOKENS = RECORDS_PER_SHARD // 2


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model with vocabulary size ``words`` and training token count ``tokens``.

    Both counts include the end-of-text marker. Text is split on ASCII whitespace and A-Z is lowercased. Words are
    identified by 64-bit hashes.
    """

    vocabulary: DataFrame
    common: Broadcast[CommonWords]
    levels: list[StoredLevel]
    words: int
    tokens: int
    waves: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        workspace: Workspace,
        *,
        order: int = 3,
        max_discounted: int = 5,
        waves: int = 2,
    ) -> KatzModel:
        """Train on the ``text`` column of ``docs`` and write the tables to ``workspace``. Null text counts as empty.

        Counts up to ``max_discounted`` are discounted. Backoff weights, and later scores, are computed in ``waves``
        passes, which reduces peak shuffle disk usage without changing the results. An interrupted fit resumes from
        its last completed table when called again with the same documents and workspace.
        """
        if order < 1 or waves < 1:
            raise ConfigError("order and waves must be at least 1")
        spark = workspace.spark
        texts = docs.select("text")
        if not exists(spark, workspace.path("settings", "_SUCCESS")):
            vocabulary = workspace.keep(count_words(texts), "vocabulary")
            vocab_size, num_tokens = vocabulary.agg(
                F.count("*"), coalesce(F.sum("count"), lit(0))
            ).first()
            num_shards = compute_shard_count(spark, num_tokens)
            num_cores = spark.sparkContext.defaultParallelism
            num_buckets = min(
                max(num_cores, math.ceil(num_shards / _SHARDS_PER_BUCKET)),
                num_shards,
                _MAX_BUCKETS,
            )
            settings = (
                order,
                vocab_size,
                num_tokens,
                max_discounted,
                num_shards,
                num_buckets,
                waves,
            )
            workspace.keep(
                create_literal_df(spark, [settings], _SETTINGS_SCHEMA), "settings"
            )
        return cls._assemble(workspace, texts)

    @classmethod
    def open(cls, workspace: Workspace) -> KatzModel:
        """Load a previously fitted model from ``workspace``."""
        incomplete_error = raise_error(
            f"the model in {workspace.root} is incomplete"
        ).cast("string")
        return cls._assemble(
            workspace, workspace.spark.range(1).select(incomplete_error.alias("text"))
        )

    @classmethod
    def _assemble(cls, workspace: Workspace, texts: DataFrame) -> KatzModel:
        spark = workspace.spark
        order, vocab_size, num_tokens, *trainer_args = spark.read.parquet(
            workspace.path("settings")
        ).first()
        vocabulary = spark.read.parquet(workspace.path("vocabulary"))
        common_words_bc = spark.sparkContext.broadcast(collect_common_words(vocabulary))
        trainer = KatzTrainer(
            workspace, texts, vocabulary, common_words_bc, num_tokens, *trainer_args
        )
        levels = []
        for _ in range(order):
            levels.append(trainer.level(levels[-1] if levels else None))
        return cls(
            vocabulary, common_words_bc, levels, vocab_size, num_tokens, trainer.waves
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the log10 probability of its text and end-of-text marker.

        The result also includes ``n_tokens``, ``n_known`` (tokens seen in training), ``perplexity`` and ``base_score``
        (a unigram baseline with add-0.5 smoothing). Other columns are ignored. Null text counts as empty, rows with
        duplicate or null ids are scored normally, and empty input returns an empty result. A model trained on no data
        scores every text as 0.
        """
        corpus = Corpus.of(docs)
        with scratch_space(docs.sparkSession, "katz") as scratch:
            texts = corpus.texts()
            word_stats = scratch.keep(self._word_statistics(texts, scratch))
            # Input larger than the training corpus needs more waves so that each shard's tokens still fit in one task.
            wave_capacity = _TOKENS_PER_SHARD * self.levels[-1].level.value.shards
            waves = max(
                self.waves,
                math.ceil(
                    (word_stats.agg(F.sum("n_tokens")).first()[0] or 0) / wave_capacity
                ),
            )
            levels = add_hot_ngrams(
                texts, self.common, self.levels, _HOT_TOKENS * waves, scratch
            )
            wave_dfs = (
                texts.filter(pmod(xxhash64("doc"), lit(waves)) == wave)
                for wave in range(waves)
            )
            scores = [
                scratch.keep(compute_log_probabilities(wave_df, self.common, levels))
                for wave_df in wave_dfs
            ]
            results = word_stats.join(reduce(DataFrame.union, scores), "doc")
            perplexity = F.pow(10, -col("score") / col("n_tokens"))
            return materialize(
                corpus.per_row(results).drop("doc").withColumn("perplexity", perplexity)
            )

    def _word_statistics(self, texts: DataFrame, scratch: Workspace) -> DataFrame:
        """Compute per-document unigram stats, with a broadcast lookup for common words and a join for rare ones."""
        common_words_bc = self.common
        log_total = math.log10(self.tokens + 0.5 * (self.words + 1))

        def compute_common_word_stats(batches: Batches) -> Batches:
            common_words = common_words_bc.value
            log_probs = np.append(np.log10(common_words.counts + 0.5) - log_total, 0)
            for chunk in iter_text_chunks(batches):
                words = split_words(chunk["text"])
                positions = common_words.hashes.get_indexer(words.hashes)
                rare_indices = np.flatnonzero(positions < 0)
                rare_offsets = np.searchsorted(rare_indices, words.bounds)
                stats = {
                    "doc": chunk["doc"],
                    "n_tokens": np.diff(words.bounds) + 1,
                    "n_known": np.diff(words.bounds - rare_offsets)
                    + (common_words.counts[0] > 0),
                    "base_score": np.bincount(
                        offsets_to_row_indices(words.bounds),
                        log_probs[positions],
                        len(chunk),
                    )
                    + log_probs[0],
                    "rare": to_list_array(
                        words.hashes[rare_indices].view(np.int64), rare_offsets
                    ),
                }
                yield pa.record_batch(stats)

        def sum_column(name: str) -> Column:
            return F.sum(name).alias(name)

        schema = (
            "doc long, n_tokens long, n_known long, base_score double, rare array<long>"
        )
        common_stats = scratch.keep(
            map_batches(texts, compute_common_word_stats, schema)
        )
        rare_words = salted_left_join(
            common_stats.select("doc", explode("rare").alias("word")),
            self.vocabulary,
            ["word"],
        )
        count = coalesce("count", lit(0))
        rare_stats = rare_words.select(
            "doc", lit(0), (count > 0).cast("long"), log10(count + 0.5) - log_total
        )
        all_stats = common_stats.drop("rare").union(rare_stats)
        return all_stats.groupBy("doc").agg(
            sum_column("n_tokens"), sum_column("n_known"), sum_column("base_score")
        )
