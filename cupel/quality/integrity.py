"""Integrity checks on the impact of null filtering and deduplication: dropped rows, conflicts and orphans.

Rows are pre-aggregated or salted before each shuffle, so a hot key does not overload a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    when,
)

from cupel.functions import column, labels_where
from cupel.operators.rows import drop_null_rows
from cupel.operators.skew import salted_left_join

_DUPLICATE_COUNT_COL = "_cupel_copies"


def reconcile_row_counts(df: DataFrame, key: str, required: Sequence[str]) -> DataFrame:
    """Return a single row that breaks ``bronze_rows`` down into silver rows and dropped rows by reason.

    A row is dropped if it has a null in a ``required`` column, is an exact duplicate, or conflicts with
    another row with the same ``key``.
    """
    is_complete = col("complete")
    key_counts_df = (
        _versions(df)
        .groupBy(column(key), _all_not_null(required).alias("complete"))
        .agg(F.sum(_DUPLICATE_COUNT_COL).alias("rows"), count("*").alias("versions"))
    )
    count_exprs = {
        "bronze_rows": col("rows"),
        "missing_id_rows": when(~is_complete, col("rows")),
        "copy_rows": when(is_complete, col("rows") - col("versions")),
        "conflict_rows": when(is_complete, col("versions") - 1),
        "silver_rows": when(is_complete, 1),
    }
    return key_counts_df.agg(
        *(
            coalesce(F.sum(expr), lit(0)).alias(name)
            for name, expr in count_exprs.items()
        )
    )


def find_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return each ``id_value`` with conflicting rows, with its row count, version count and ``differing_columns``.

    Most keys are unique, so a count on the key column alone filters them out before full rows are compared.
    """

    def has_multiple_values(value: Column) -> Column:
        return (F.min(value) != F.max(value)) | count(value).between(1, count("*") - 1)

    keyed_df = drop_null_rows(df, [key])
    key_counts_df = keyed_df.groupBy(column(key)).agg(
        count("*").alias(_DUPLICATE_COUNT_COL)
    )
    duplicates_df = (
        salted_left_join(keyed_df, key_counts_df, [key])
        .filter(col(_DUPLICATE_COUNT_COL) > 1)
        .drop(_DUPLICATE_COUNT_COL)
    )
    differing_columns = labels_where(
        {name: has_multiple_values(column(name)) for name in df.columns if name != key}
    )
    return (
        _versions(duplicates_df)
        .groupBy(column(key).alias("id_value"))
        .agg(
            F.sum(_DUPLICATE_COUNT_COL).alias("row_count"),
            count("*").alias("version_count"),
            differing_columns.alias("differing_columns"),
        )
        .filter(col("version_count") > 1)
    )


def find_orphans(
    child_df: DataFrame,
    child_key: str,
    parent_df: DataFrame,
    parent_key: str,
    parent_required: Sequence[str],
) -> DataFrame:
    """Return each referenced ``parent_id`` that will be missing from silver, with its distinct child count.

    ``cause`` is ``absent`` if no parent row has the ID, and ``dropped`` if every parent row with the ID
    has a null in a ``parent_required`` column.
    """
    parent_id = column(parent_key).alias("parent_id")
    child_counts_df = (
        drop_null_rows(child_df, [child_key, parent_key])
        .groupBy(parent_id)
        .agg(count_distinct(column(child_key)).alias("child_count"))
    )
    parent_status_df = parent_df.groupBy(parent_id).agg(
        bool_or(_all_not_null(parent_required)).alias("survives")
    )
    cause = when(col("survives").isNull(), "absent").when(~col("survives"), "dropped")
    orphans_df = child_counts_df.join(parent_status_df, "parent_id", "left").filter(
        cause.isNotNull()
    )
    return orphans_df.select("parent_id", "child_count", cause.alias("cause"))


def _versions(df: DataFrame) -> DataFrame:
    return df.groupBy(*map(column, df.columns)).agg(
        count("*").alias(_DUPLICATE_COUNT_COL)
    )


def _all_not_null(column_names: Sequence[str]) -> Column:
    return ~array_contains(
        array(lit(False), *(column(name).isNull() for name in column_names)), True
    )
