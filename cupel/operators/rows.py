"""Drop incomplete and duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, isnan, row_number

from cupel.functions import column

_RANK_COL = "_cupel_rank"


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is null or NaN. Empty strings are kept.

    Unlike ``DataFrame.dropna``, these filters are pushed down to the Parquet scan.
    """
    float_cols = {
        name.lower()
        for name, type_name in df.dtypes
        if type_name in ("float", "double")
    }
    for name in columns:
        is_not_null = column(name).isNotNull()
        df = df.filter(
            is_not_null & ~isnan(column(name))
            if name.lower() in float_cols
            else is_not_null
        )
    return df


def drop_null_or_empty_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is null or an empty string. Whitespace-only strings are kept."""
    for name in columns:
        df = df.filter(column(name).cast("string") != "")
    return df


def deduplicate(
    df: DataFrame, keys: Sequence[str] = (), order_by: Sequence[Column] = ()
) -> DataFrame:
    """Keep one complete row per distinct value of ``keys``, treating nulls as equal.

    The first row by ``order_by`` is kept, or an arbitrary row if no order is given. Without
    keys, only exact duplicates are removed. Each task deduplicates locally before the single
    shuffle, so even a hot key contributes only one row per task.
    """
    if not keys:
        # Unlike ``distinct``, ``groupBy`` supports map columns.
        return (
            df.groupBy(*map(column, df.columns))
            .agg(count("*").alias(_RANK_COL))
            .drop(_RANK_COL)
        )
    if not order_by:
        return df.dropDuplicates(list(keys))
    return top_n_per_key(df, keys, order_by, 1)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows for each key, sorted by ``order_by``.

    Spark plans the rank filter as a partial ``WindowGroupLimit`` before the shuffle, so no task
    receives all rows of a key.
    """
    rank = row_number().over(Window.partitionBy(*map(column, keys)).orderBy(*order_by))
    return df.withColumn(_RANK_COL, rank).filter(col(_RANK_COL) <= n).drop(_RANK_COL)


def desc_nulls_last_order(columns: Sequence[str]) -> list[Column]:
    """Return descending sort expressions for ``columns``, with nulls last (treated as oldest)."""
    return [column(name).desc_nulls_last() for name in columns]
