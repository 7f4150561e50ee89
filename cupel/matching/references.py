"""Suggested repairs for malformed foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cupel.functions import bare_id, column


def suggest_parent_ids(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return each repairable orphaned ``key`` of ``child_df`` as ``parent_id``, with ``proposed_id`` and ``row_count``.

    A parent is proposed if it is the only one whose ID differs just in whitespace, case or leading zeros.
    Both tables are reduced to one row per ID first, so a parent with many children does not skew the joins.
    """
    parent_ids_df = parent_df.select(column(key).alias("parent_id")).distinct()
    child_counts_df = child_df.groupBy(column(key).alias("parent_id")).agg(
        count("*").alias("row_count")
    )
    orphans_df = child_counts_df.join(
        parent_ids_df, "parent_id", "left_anti"
    ).withColumn("bare_id", bare_id(col("parent_id")))
    unambiguous_df = (
        parent_ids_df.groupBy(bare_id(col("parent_id")).alias("bare_id"))
        .agg(F.min("parent_id").alias("proposed_id"), count("*").alias("bearers"))
        .filter(col("bearers") == 1)
    )
    repairs_df = orphans_df.filter(col("bare_id") != "").join(unambiguous_df, "bare_id")
    return repairs_df.select("parent_id", "proposed_id", "row_count")
