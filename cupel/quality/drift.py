"""Detect distribution drift in categorical columns between consecutive batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lead, lit, stack, when

from cupel.functions import code_of, column
from cupel.operators.skew import salted_left_join
from cupel.sources.workspace import checkpoint


def measure_drift(df: DataFrame, batch_col: str, columns: Sequence[str]) -> DataFrame:
    """Compare the code distribution of ``columns`` in each batch (identified by ``batch_col``) with the previous batch.

    ``new_codes`` counts the codes absent from the previous batch. ``distance`` is the total
    variation distance between the two distributions, from 0 (identical) to 1 (disjoint). Null is treated
    as a separate code. The input is scanned once; all later steps use the per-code counts.
    """
    keys = ["column_name", "delivery"]
    counts_df = checkpoint(
        df.unpivot(
            [column(batch_col).alias("delivery")],
            [column(name) for name in columns],
            "column_name",
            "text",
        )
        .groupBy(*keys, code_of(col("text")).alias("code"))
        .count()
    )
    batch_window = Window.partitionBy("column_name").orderBy("delivery")
    totals_df = counts_df.groupBy(*keys).agg(
        F.sum("count").alias("row_count"),
        (
            F.sum(when(col("code").isNull(), col("count")).otherwise(0))
            / F.sum("count")
        ).alias("null_share"),
        lag("delivery").over(batch_window).alias("previous"),
        lead("delivery").over(batch_window).alias("next"),
    )

    # Emit each code's share twice: as the current value for its own batch and as the baseline for the next.
    share = col("count") / col("row_count")
    zero = lit(0.0)
    stacked_shares = stack(lit(2), "delivery", share, zero, "next", zero, share).alias(
        "delivery", "now", "before"
    )
    code_shares_df = (
        salted_left_join(counts_df, totals_df, keys)
        .select("column_name", "code", stacked_shares)
        .groupBy(*keys, "code")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    drift_df = code_shares_df.groupBy(*keys).agg(
        count_if(col("before") == 0).alias("new_codes"),
        (F.sum(F.abs(col("now") - col("before"))) / 2).alias("distance"),
    )
    metrics = [
        when(col("previous").isNotNull(), col(name)).alias(name)
        for name in ("new_codes", "distance")
    ]
    return totals_df.join(drift_df, keys).select(
        col("delivery").alias(batch_col),
        "column_name",
        "row_count",
        "null_share",
        *metrics,
    )
