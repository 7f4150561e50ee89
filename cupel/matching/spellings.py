"""Grouping spelling variants of a name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from cupel.functions import column, match_key


def group_spellings(df: DataFrame, source: str) -> DataFrame:
    """Return one row per non-empty ``match_key`` of ``source``, with its ``usual_name`` and spelling and row counts.

    ``usual_name`` is the most frequent exact spelling, with ties going to the first in sort order. Rows
    are aggregated by spelling first, so each spelling is normalized once.
    """
    spelling_counts_df = df.groupBy(column(source).alias("spelling")).agg(
        count("*").alias("uses")
    )
    groups_df = spelling_counts_df.groupBy(
        match_key(col("spelling")).alias("match_key")
    ).agg(
        F.min(struct(-col("uses"), "spelling"))["spelling"].alias("usual_name"),
        count("*").alias("spelling_count"),
        F.sum("uses").alias("row_count"),
    )
    # A filter on the key itself would be pushed down to the scan, where it would normalize every row.
    return groups_df.filter(match_key(col("usual_name")) != "")
