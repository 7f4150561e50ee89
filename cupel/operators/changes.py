"""Change detection between two snapshots of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from cupel.functions import column, labels_where


def diff_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return one row per key that was inserted, deleted, or updated in any of ``compare_cols``.

    Both snapshots must have one row per non-null key. The result contains the keys, ``change_kind``,
    the comma-separated ``changed_columns`` of an update, and the structs ``old`` and ``new``.
    Comparisons are null-safe: null equals null and differs from every other value.
    """

    def pack_values(snapshot_df: DataFrame, name: str) -> DataFrame:
        return snapshot_df.select(
            *map(column, keys), struct(*map(column, compare_cols)).alias(name)
        )

    before, after = col("old"), col("new")
    change_kind = (
        when(before.isNull(), "inserted")
        .when(after.isNull(), "deleted")
        .otherwise("updated")
    )
    changed_columns = labels_where(
        {name: ~before[name].eqNullSafe(after[name]) for name in compare_cols}
    )
    return (
        pack_values(old_df, "old")
        .join(pack_values(new_df, "new"), list(keys), "full")
        .filter(~before.eqNullSafe(after))
        .withColumns(
            {
                "change_kind": change_kind,
                "changed_columns": when(change_kind == "updated", changed_columns),
            }
        )
    )
