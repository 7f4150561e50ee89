"""Numeric surrogate keys that represent documents in shuffles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)


@dataclass(frozen=True)
class Corpus:
    """Wraps ``docs``, where a document is a distinct (``doc_id``, ``text``) pair and may appear in multiple rows.

    If all ids are unique and non-null, ``doc_id`` is the document key. Otherwise the key is a 64-bit hash of the pair.
    """

    docs: DataFrame
    has_unique_ids: bool

    @classmethod
    def of(cls, docs: DataFrame) -> Corpus:
        """Create a corpus, scanning the ids of ``docs`` once to check for nulls and duplicates."""
        null_or_duplicate_ids = (
            docs.groupBy("doc_id")
            .count()
            .filter(col("doc_id").isNull() | (col("count") > 1))
        )
        return cls(docs, null_or_duplicate_ids.isEmpty())

    @property
    def number(self) -> Column:
        """The numeric document key of each row."""
        doc_id = self.docs["doc_id"]
        text = self.docs["text"]
        return (
            doc_id.cast("long")
            if self.has_unique_ids
            else xxhash64(doc_id.isNull(), doc_id, text)
        )

    def texts(self) -> DataFrame:
        """Return one row per document, with its key ``doc`` and its ``text``."""
        texts = self.docs.select(self.number.alias("doc"), "text")
        return texts if self.has_unique_ids else texts.distinct()

    def per_row(self, results: DataFrame) -> DataFrame:
        """Expand ``results`` from one row per ``doc`` to one row per input row, and add ``doc_id``."""
        if self.has_unique_ids:
            return results.select(
                col("doc").cast(self.docs.schema["doc_id"].dataType).alias("doc_id"),
                "*",
            )
        row_keys = self.docs.select(
            "doc_id", self.number.alias("doc"), spark_partition_id().alias("part")
        )
        # Pre-aggregate duplicates per partition so that a heavily duplicated document does not skew the join.
        copy_counts = row_keys.groupBy("doc_id", "doc", "part").agg(
            F.count("*").alias("copies")
        )
        joined = copy_counts.join(results, "doc").repartition("doc", "part")
        return joined.withColumn("part", explode(sequence(lit(1), "copies"))).select(
            "doc_id", *results.columns
        )


def select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``count``: all rows above a cutoff derived from a histogram."""
    cutoff, cumulative_rows = 0, 0
    for count, num_rows in sorted(
        counts.groupBy("count").agg(F.count("*").alias("rows")).collect(), reverse=True
    ):
        cumulative_rows += num_rows
        if cumulative_rows > limit:
            cutoff = count
            break
    return counts.filter(col("count") > cutoff)


def deterministic_uniform(col_name: str) -> Column:
    """Return a pseudo-random value in [0, 1) that depends only on ``col_name``, so it is stable across task retries."""
    return shiftrightunsigned(xxhash64(col_name), 11) / float(1 << 53)
