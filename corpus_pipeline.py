"""Preprocess raw documents into token IDs for model training.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each stage reads the full output
of the previous one, checkpointed as Parquet on shared storage, so losing an executor does not recompute earlier stages.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from cupel.llm.decontamination import decontaminate, add_unique_line_items
from cupel.llm.jaccard import JaccardJoin
from cupel.llm.lines import deduplicate_lines
from cupel.llm.queries import train_toxicity_classifier, read_table, load_word_tokenizer
from cupel.session import start_session
from cupel.sources.workspace import materialize, scratch_space


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return train_toxicity_classifier(docs, read_table(spark, sf_dir, "labels")).reject(
        docs
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents, keeping every document and updating ``n_chars``."""
    deduped_df = deduplicate_lines(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = when(col("n_dropped") > 0, F.length("text")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return deduped_df.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return JaccardJoin().deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, or a line of one, since earlier stages can split items."""
    return decontaminate(
        docs, add_unique_line_items(read_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs, token count and decoded text of each document."""
    encoded_df = load_word_tokenizer().encode(
        docs.select("doc_id", "text"), with_decoded=True
    )
    return encoded_df.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        "decoded",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Every stage except the last preserves its input columns, whatever their names. Rows with null or empty text pass
    through all stages and produce no tokens; all other rows are deduplicated. An empty table yields an empty result.
    """
    docs, (*filter_stages, (_, final_stage)) = (
        read_table(spark, sf_dir, "documents"),
        STAGES,
    )
    with scratch_space(spark, "corpus") as scratch:
        for name, stage in filter_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir), name)
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(start_session("corpus"), arguments.data_dir).write.parquet(arguments.output_dir)
