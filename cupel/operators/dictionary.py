"""Standardize codes using a dictionary (lookup) table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    lower,
    min_by,
    struct,
    trim,
    when,
)

from cupel.functions import code_of, column
from cupel.operators.skew import (
    BROADCAST_THRESHOLD_BYTES,
    left_join,
    can_broadcast,
    salted_left_join,
)


def map_codes(
    df: DataFrame,
    source: str,
    dictionary_df: DataFrame,
    *,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Look up ``source`` within each row's ``code_set`` and add ``clean_value`` and ``is_mapped``.

    ``dictionary_df`` has the columns ``entry_id``, ``code_set``, ``raw_value`` and ``clean_value``.
    Matching follows :func:`cupel.functions.map_code`: the lowest ``entry_id`` takes precedence,
    and unmatched rows keep their code. The dictionary is broadcast if its size is at most
    ``broadcast_bytes``. Otherwise a shuffle join is used, with hot keys salted.
    """
    join_keys = ["code_set", "_code"]
    lookup_df = dictionary_df.groupBy(
        "code_set", lower("raw_value").alias("_code")
    ).agg(min_by(struct("clean_value"), "entry_id").alias("_entry"))
    normalized_df = df.withColumn("_code", code_of(column(source)))
    if can_broadcast(dictionary_df, broadcast_bytes):
        joined_df = left_join(normalized_df, broadcast(lookup_df), join_keys)
    else:
        joined_df = salted_left_join(normalized_df, lookup_df, join_keys)
    is_mapped = col("_entry").isNotNull()
    clean_value = when(is_mapped, col("_entry.clean_value")).otherwise(col("_code"))
    return joined_df.withColumns(
        {"clean_value": clean_value, "is_mapped": is_mapped}
    ).drop("_code", "_entry")


def audit_dictionary(df: DataFrame, source: str, dictionary_df: DataFrame) -> DataFrame:
    """Return each dictionary entry with a ``finding`` and the ``row_count`` it would map in :func:`map_codes`.

    An entry is ``unreachable`` if its key is null or has leading or trailing spaces. If an earlier entry has the
    same key, it is ``repeated`` when their clean values match and ``overruled`` when they differ. All other
    entries are ``used`` or ``unused``.
    """
    join_keys = ["code_set", "_code"]
    entries_df = dictionary_df.withColumn("_code", lower("raw_value"))
    effective_df = entries_df.groupBy(*join_keys).agg(
        min_by(struct("entry_id", "clean_value"), "entry_id").alias("_winner")
    )
    usage_df = df.groupBy("code_set", code_of(column(source)).alias("_code")).agg(
        count("*").alias("_uses")
    )
    is_effective = col("_winner.entry_id") == col("entry_id")
    finding = (
        when(col("_winner").isNull() | (col("_code") != trim("_code")), "unreachable")
        .when(is_effective, when(col("_uses").isNull(), "unused").otherwise("used"))
        .when(col("_winner.clean_value").eqNullSafe(col("clean_value")), "repeated")
        .otherwise("overruled")
    )
    return salted_left_join(
        entries_df, effective_df.join(usage_df, join_keys, "left"), join_keys
    ).select(
        *map(column, dictionary_df.columns),
        finding.alias("finding"),
        coalesce(when(is_effective, col("_uses")), lit(0)).alias("row_count"),
    )
