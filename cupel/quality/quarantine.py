"""Quarantine invalid rows with their failure reasons instead of dropping them."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from cupel.errors import ConfigError
from cupel.functions import column, labels_where
from cupel.sources.workspace import materialize

ROUTE, REASONS = "route", "reasons"
ACCEPTED, QUARANTINED = "accepted", "quarantined"

_DELIVERY_COL = "_delivery"


def route_rows(df: DataFrame, failure_conditions: Mapping[str, Column]) -> DataFrame:
    """Add a ``reasons`` column naming the ``failure_conditions`` each row meets, and the resulting ``route``."""
    route = when(col(REASONS).isNull(), ACCEPTED).otherwise(QUARANTINED)
    return df.withColumn(REASONS, labels_where(failure_conditions)).withColumn(
        ROUTE, route
    )


@dataclass(frozen=True)
class QuarantineSink:
    """A Parquet folder partitioned into one output for accepted rows and one for quarantined rows.

    A single job writes both, so the input is read and cleaned once and every row ends up in
    exactly one output.
    """

    path: str

    def write(self, routed_df: DataFrame, delivery_id: int | None = None) -> None:
        """Overwrite both outputs with ``routed_df``, or only the partitions for ``delivery_id`` if it is given."""
        writer = routed_df.withColumn(
            _DELIVERY_COL, lit(delivery_id or 0)
        ).write.partitionBy(ROUTE, _DELIVERY_COL)
        overwrite_mode = "static" if delivery_id is None else "dynamic"
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(
            self.path, mode="overwrite"
        )

    def retry(
        self, quarantined_df: DataFrame, revalidate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Revalidate the stored quarantined rows and return the result. The sink must have been written in full.

        Passing rows are added to the accepted output before the remaining rows overwrite the quarantine. Their
        delivery ID is derived from the quarantine's file paths, so a retry interrupted in between is safe to rerun.
        """
        if any(
            f"/{_DELIVERY_COL}=0/" not in path for path in quarantined_df.inputFiles()
        ):
            raise ConfigError(
                f"the quarantine in {self.path} was written by deliveries"
            )
        retried_df = materialize(revalidate(quarantined_df))
        output_df = retried_df.select(*map(column, quarantined_df.columns), ROUTE)
        delivery_id = -1 - zlib.crc32(
            repr(sorted(quarantined_df.inputFiles())).encode()
        )
        self.write(output_df.filter(col(ROUTE) == ACCEPTED), delivery_id)
        if (remaining_df := output_df.filter(col(ROUTE) == QUARANTINED)).isEmpty():
            # Dynamic partition overwrite replaces nothing when there are no rows, so overwrite the path directly.
            remaining_df.drop(ROUTE).write.parquet(
                f"{self.path}/{ROUTE}={QUARANTINED}/{_DELIVERY_COL}=0", mode="overwrite"
            )
        else:
            self.write(remaining_df, 0)
        return retried_df

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Read both outputs using ``schema``."""
        df = spark.read.schema(schema).parquet(self.path)
        return df.drop(_DELIVERY_COL)

    def publish(
        self, spark: SparkSession, route: str, table_name: str, schema: StructType
    ) -> DataFrame:
        """Register the output for ``route`` as the external table ``table_name``, without copying it, and return it."""
        if spark.catalog.tableExists(table_name):
            spark.catalog.refreshTable(table_name)
            return spark.table(table_name)
        file_schema = StructType(
            [field for field in schema.toNullable() if field.name != ROUTE]
        )
        route_path = f"{self.path}/{ROUTE}={route}"
        return spark.catalog.createTable(
            table_name, route_path, "parquet", file_schema, recursiveFileLookup="true"
        )
