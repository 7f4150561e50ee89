"""Find the most frequent values (approximate top-k) in a single pass with bounded memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, pmod, spark_partition_id

from cupel.functions import column

# A frequent-items sketch with n counters overcounts by less than _SKETCH_ERROR / n times the row count.
_SKETCH_ERROR = 3.5
_MERGE_GROUPS = 64


def merge_group() -> Column:
    """Return a grouping key for partial sketch merges, so no task receives a sketch from every input partition."""
    return pmod(spark_partition_id(), lit(_MERGE_GROUPS)).alias("merge_group")


def find_frequent_values(
    df: DataFrame, value: Column, *, top: int, error: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_count`` and the ``top`` most frequent values for each ``by`` group.

    The ``frequent`` column is an array of ``(item, count)``, where each count is overestimated by
    at most ``error`` times the row count. Only sketches are shuffled, and they are merged in two
    stages so that no task receives a sketch from every input partition.
    """
    num_counters = max(top, int(_SKETCH_ERROR / error))
    group_cols = [column(name) for name in by]
    sketches_df = (
        df.select(*group_cols, merge_group(), value.alias("item"))
        .groupBy(*group_cols, "merge_group")
        .agg(
            count("*").alias("row_count"),
            expr(f"approx_top_k_accumulate(item, {num_counters})").alias("sketch"),
        )
    )
    # Also group by a constant so that empty input produces no rows rather than an empty sketch.
    return (
        sketches_df.groupBy(*group_cols, lit(True).alias("whole"))
        .agg(
            F.sum("row_count").alias("row_count"),
            expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top})"
            ).alias("frequent"),
        )
        .drop("whole")
    )
