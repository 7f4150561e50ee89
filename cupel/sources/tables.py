"""Save and manage catalog tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cupel.errors import ConfigError
from cupel.functions.names import quoted_name, quote_sql_literal


def save_table(
    df: DataFrame,
    name: str,
    mode: str = "overwrite",
    *,
    table_format: str | None = None,
    partition_by: Sequence[str] = (),
    path: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Save ``df`` with the given Spark save mode and return the table. An overwrite also replaces the schema.

    ``table_format`` defaults to the session's default format, which is Parquet in vanilla Spark.
    If ``path`` is omitted, the catalog chooses the table location.
    """
    table_format = (
        table_format or df.sparkSession.conf.get("spark.sql.sources.default")
    ).lower()
    options = (
        {"overwriteSchema": "true"}
        if (table_format, mode) == ("delta", "overwrite")
        else {}
    )
    if compression:
        options["compression"] = compression
    if path:
        options["path"] = path
        if mode != "overwrite" and not df.sparkSession.catalog.tableExists(name):
            # In any mode but "error", creating a table overwrites existing data at its path.
            mode = "error"
    df.write.saveAsTable(
        name,
        format=table_format,
        mode=mode,
        partitionBy=list(partition_by) or None,
        **options,
    )
    return df.sparkSession.table(name)


def describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    """Return the catalog metadata for table ``name``, such as its ``Provider`` and ``Location``."""
    return dict(row[:2] for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect())


def set_table_location(spark: SparkSession, name: str, location: str) -> None:
    """Point table ``name`` at the Parquet files in ``location``. The switch is atomic unless the schema changes."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ConfigError(f"table {name} is not one that lies at a path of its own")
        if spark.table(name).dtypes == spark.read.parquet(location).dtypes:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {quote_sql_literal(location)}")
            return
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, location, "parquet")


def truncate_partition(
    spark: SparkSession, name: str, partition_column: str, value: object
) -> None:
    """Remove all rows from one partition of table ``name`` by overwriting it with an empty DataFrame."""
    partition = quoted_name(partition_column)
    empty_df = spark.createDataFrame(
        [], spark.table(name).drop(partition_column).schema
    ).limit(0)
    spark.sql(
        f"INSERT OVERWRITE {name} PARTITION ({partition} = {{value}}) TABLE {{rows}}",
        value=value,
        rows=empty_df,
    )
