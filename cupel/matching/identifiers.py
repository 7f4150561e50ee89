"""Deterministic record linkage on personal identifiers such as email addresses and phone numbers.

A value shared by more than ``max_holders`` IDs, such as a branch's own address, is treated as a
placeholder and is not used for linking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    size,
    sort_array,
)

from cupel.functions import column
from cupel.matching.components import connected_components
from cupel.operators.rows import drop_null_rows, top_n_per_key


def group_ids_by_shared_value(
    records: DataFrame, key: str, identifiers: Sequence[str], max_holders: int
) -> DataFrame:
    """Return one row per identifier value that links IDs, with those IDs as the sorted array ``holders``."""
    unpivoted_df = records.unpivot(
        [column(key).alias("id")],
        [column(name) for name in identifiers],
        "identifier",
        "value",
    )
    # Spark sorts much faster when the leading column has high cardinality.
    group_cols = ["value", "identifier"]
    # max_holders + 1 IDs are enough to detect a placeholder, so the rest need not be collected.
    capped_df = top_n_per_key(
        drop_null_rows(unpivoted_df, ["id", "value"]).distinct(),
        group_cols,
        [col("id")],
        max_holders + 1,
    )
    grouped_df = capped_df.groupBy(*group_cols).agg(
        sort_array(collect_list("id")).alias("holders")
    )
    return grouped_df.filter(size("holders").between(2, max_holders)).select("holders")


def cluster_by_identifiers(
    records: DataFrame, key: str, identifiers: Sequence[str], max_holders: int
) -> DataFrame:
    """Return one row per non-null ``key`` with its ``cluster_id`` and ``cluster_size``.

    A cluster contains all IDs that are transitively connected through shared values, and its
    ``cluster_id`` is the minimum of those IDs. An ID may appear in any number of rows.
    """
    groups_df = group_ids_by_shared_value(records, key, identifiers, max_holders)
    components_df = connected_components(
        groups_df.select(col("holders")[0], explode("holders"))
    )
    ids_df = drop_null_rows(records, [key]).select(column(key)).distinct()
    return ids_df.join(components_df, column(key) == col("node"), "left").select(
        column(key),
        coalesce("component", column(key)).alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )
