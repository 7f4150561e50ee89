"""Report queries that run each operator on a whole corpus, replacing large outputs with digests.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``embeddings``. A ``.sql`` file
named after a report and located next to this module is its DuckDB reference query, and the tests compare the results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
    size,
)

from cupel.llm.bpe import BpeTokenizer
from cupel.llm.decontamination import find_contamination
from cupel.llm.jaccard import JaccardJoin
from cupel.llm.katz import KatzModel
from cupel.llm.language import fit_language_classifier
from cupel.llm.lines import deduplicate_lines
from cupel.llm.neighbours import find_nearest_neighbours
from cupel.llm.sharding import assign_shards, equal_shard_weights, shard_for_keys
from cupel.llm.toxicity import ToxicityClassifier, fit_toxicity_classifier
from cupel.operators.skew import broadcast_if_small
from cupel.sources.workspace import Workspace, scratch_space

NUM_SHARDS = 8
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` falls in ``fold``, based on the CRC-32 of its string form. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot among eight equally weighted shards, and its shard if a ninth is added."""
    text = coalesce("text", lit(""))
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    rebalanced_shard = shard_for_keys(
        ["doc_id"], equal_shard_weights(NUM_SHARDS + 1)
    ).alias("grown_shard")
    sharded = assign_shards(doc_stats, ["doc_id"], equal_shard_weights(NUM_SHARDS))
    return sharded.select(
        *doc_stats.columns, lit("key").alias("law"), "shard", "slot", rebalanced_shard
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log probability under a Katz trigram model trained on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 5)
    with scratch_space(spark, "katz") as workspace:
        model = KatzModel.fit(docs.filter(~held_out), workspace)
        scored = model.score(docs)
    scored = scored.withColumns(
        {"held_out": held_out, "train_tokens": lit(model.tokens).cast("long")}
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    predicted = fit_language_classifier(docs.filter(~held_out)).predict(
        docs.select("doc_id", "text")
    )
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, how many it contains, and the best match."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    best_match = get("matches", 0)
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        best_match.isNotNull().alias("contaminated"),
        size("matches").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        coalesce(best_match["similarity"], lit(0.0)).alias("similarity"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every twentieth vector, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates, identified by the group's smallest id."""
    return JaccardJoin().groups(read_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in three or more documents, and report line counts and a digest of the remaining text."""
    deduplicated = deduplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(0, 5)
    classifier = train_toxicity_classifier(
        docs.filter(~held_out), read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return classifier.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of the token ids and the decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (
        load_word_tokenizer()
        .encode(docs, with_decoded=True)
        .select(
            "doc_id",
            size("token_ids").cast("long").alias("n_tokens"),
            sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
                "ids_sha256"
            ),
            sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def train_toxicity_classifier(docs: DataFrame, labels: DataFrame) -> ToxicityClassifier:
    """Train a positive-unlabelled classifier, with ``docs`` labelled toxic as positives and all ``docs`` as unlabelled.

    Non-toxic labels are used only to estimate the class prior.
    """
    is_toxic = col("toxic") == 1
    positives = docs.join(
        broadcast_if_small(labels.filter(is_toxic).select("doc_id")),
        "doc_id",
        "left_semi",
    )
    return fit_toxicity_classifier(
        positives, docs, labels.agg(avg(is_toxic.cast("int"))).first()[0] or 0
    )


def load_word_tokenizer(folder: str | None = None) -> BpeTokenizer:
    """Load the lowercase tokenizer with end-of-word markers from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return BpeTokenizer(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
