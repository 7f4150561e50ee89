"""Bronze tables partitioned by batch, with support for rolling back a batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cupel.errors import ConfigError
from cupel.functions.names import column, quoted_name, quote_sql_literal
from cupel.operators.skew import broadcast_or_salted_join
from cupel.sources.folders import exists
from cupel.sources.keyed import KeyedTable
from cupel.sources.tables import truncate_partition
from cupel.sources.workspace import checkpoint


@dataclass(frozen=True)
class BatchedTable:
    """The external Parquet table ``name``, stored at ``path`` and partitioned by ``batch_column``."""

    name: str
    path: str
    batch_column: str

    def append(self, df: DataFrame) -> None:
        """Append a batch, creating the table if it does not exist."""
        spark = df.sparkSession
        if not spark.catalog.tableExists(self.name):
            spark.sql(
                f"CREATE TABLE {self.name} ({df.schema.toNullable().toDDL()}) USING parquet "
                f"PARTITIONED BY ({quoted_name(self.batch_column)}) LOCATION {quote_sql_literal(self.path)}"
            )
            if exists(spark, self.path):
                spark.catalog.recoverPartitions(self.name)
        df.select(*map(column, spark.table(self.name).columns)).write.insertInto(
            self.name
        )

    def batch(self, spark: SparkSession, batch_id: str) -> DataFrame:
        """Return the rows of one batch, scanning only its partition."""
        return spark.table(self.name).filter(column(self.batch_column) == batch_id)

    def withdraw(
        self,
        spark: SparkSession,
        batch_id: str,
        derived_table: KeyedTable,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Roll back a batch, repair ``derived_table`` as if it was never loaded, and return the changes made to it.

        ``transform`` maps rows of this table to one ``derived_table`` row per key, preserving the key and batch columns.
        Only keys whose current row came from the batch are recomputed; keys that are in no other batch are deleted.
        The repair runs before the partition is truncated, so the rollback is idempotent and safe to rerun if interrupted.
        """
        if not derived_table.deleted_flag:
            raise ConfigError(
                f"table {derived_table.name} needs a deleted_flag, since a withdrawal can remove keys"
            )
        keys = list(derived_table.keys)
        is_in_batch = column(self.batch_column) == batch_id
        affected_keys_df = checkpoint(
            derived_table.find(self.batch(spark, batch_id))
            .filter(is_in_batch)
            .select(*map(column, keys))
        )
        flagged_df = broadcast_or_salted_join(
            spark.table(self.name).filter(~is_in_batch),
            affected_keys_df.withColumn("_tainted", lit(True)),
            keys,
        )
        recomputed_df = affected_keys_df.join(
            transform(flagged_df.filter("_tainted").drop("_tainted")), keys, "left"
        )
        updates_df = recomputed_df.withColumn(
            derived_table.deleted_flag, column(self.batch_column).isNull()
        )
        changes_df = replace(derived_table, sequence_by=(), compare=()).merge(
            updates_df
        )
        truncate_partition(spark, self.name, self.batch_column, batch_id)
        return changes_df
