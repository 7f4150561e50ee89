"""Bucketed Parquet tables that can be joined on their bucket keys without a shuffle or a sort."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cupel.functions.names import column, quoted_name, quote_sql_literal

# Spark uses the sort order within buckets only if this is enabled and each bucket is a single file.
BUCKET_ORDERING_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": True}


def save_bucketed(
    df: DataFrame,
    table_name: str,
    path: str,
    keys: Sequence[str],
    num_buckets: int,
    *,
    in_place: bool = False,
) -> DataFrame:
    """Write ``df`` to ``path`` as one sorted file per bucket, overwriting any partial write, and return the table.

    Set ``in_place`` to skip the shuffle when each bucket's rows are already in one partition but Spark cannot infer it.
    """
    partitioned_df = df if in_place else df.repartition(num_buckets, *map(column, keys))
    partitioned_df.write.bucketBy(num_buckets, *keys).sortBy(*keys).saveAsTable(
        table_name, "parquet", "overwrite", path=path
    )
    return df.sparkSession.table(table_name)


def load_bucketed(
    spark: SparkSession,
    table_name: str,
    path: str,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Load a table written by :func:`save_bucketed`, registering it if it is missing from the session's catalog."""
    if not spark.catalog.tableExists(table_name):
        key_list = ", ".join(map(quoted_name, keys))
        spark.sql(
            f"CREATE TABLE {table_name} ({spark.read.parquet(path).schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({key_list}) SORTED BY ({key_list}) INTO {num_buckets} BUCKETS LOCATION {quote_sql_literal(path)}"
        )
    return spark.table(table_name)


def union_bucketed(tables: Iterable[DataFrame], non_null_col: str) -> DataFrame:
    """Union identically bucketed ``tables``, preserving bucketing. ``non_null_col`` must be a non-key column without nulls.

    Spark 4.1 plans a union of plain Parquet scans as if it preserved bucketing but executes it as a concatenation,
    which produces incorrect aggregates. The filter forces a row-based union, which does preserve bucketing.
    """
    return reduce(
        DataFrame.union,
        (table.filter(column(non_null_col).isNotNull()) for table in tables),
    )
