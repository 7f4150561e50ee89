"""Cap (winsorize) outliers at exact per-group percentiles."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from cupel.errors import ConfigError
from cupel.functions import clamp, column, is_finite
from cupel.operators.skew import salted_left_join
from cupel.operators.timeline import SkewAwareWindow

LOWER_BOUND = "lower_bound"
UPPER_BOUND = "upper_bound"


def cap_at_percentiles(
    df: DataFrame,
    source: str,
    target: str,
    by: Sequence[str],
    lower: float = 0.01,
    upper: float = 0.99,
) -> DataFrame:
    """Add per-group ``lower_bound`` and ``upper_bound`` columns, and ``source`` clamped to them as ``target``.

    Bounds use the nearest-rank method: quantile q of a group's n finite values is the value at
    rank ceil(q * n). Groups with no finite values get null bounds and are not capped. A null key
    forms its own group. Duplicate values are aggregated before ranking, and large groups are
    ranked in slices. ``df`` is scanned several times.
    """
    if not by or not 0 <= lower <= upper <= 1:
        raise ConfigError(
            "percentile capping needs group columns and 0 <= lower <= upper <= 1"
        )
    value = column(source)
    group_cols = [column(name) for name in by]
    window = SkewAwareWindow.over(df, by, [source])
    value_counts_df = (
        df.filter(is_finite(value))
        .groupBy(*group_cols, value)
        .agg(count("*").alias("_copies"))
    )
    ranked_df = window.totals(
        value_counts_df, col("_copies"), running="_rank", overall="_size"
    )

    def percentile(fraction: float) -> Column:
        # Use decimal arithmetic, since 0.07 * 100 is greater than 7 in floating point.
        return F.min(
            when(col("_rank") >= col("_size") * lit(Decimal(str(fraction))), value)
        )

    bounds_df = ranked_df.groupBy(*group_cols).agg(
        percentile(lower).alias(LOWER_BOUND), percentile(upper).alias(UPPER_BOUND)
    )
    joined_df = salted_left_join(df, bounds_df, by, hot=window.hot, match_nulls=True)
    return joined_df.withColumn(
        target, clamp(value, col(LOWER_BOUND), col(UPPER_BOUND))
    )
