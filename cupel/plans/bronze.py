"""Bronze layer: ingest raw files into Parquet, one output row per source row."""

from __future__ import annotations

import secrets
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from cupel.errors import ConfigError
from cupel.functions import tidy_name
from cupel.operators.columns import cast_columns, map_names
from cupel.plans.config import Settings, build_from_settings, validate_type_names
from cupel.sources.files import (
    SAVE_MODES,
    FileSource,
    read_parquet_if_committed,
    write_parquet,
)

INGEST_TS, BATCH_ID, SOURCE_FILE, SOURCE_TS = AUDIT_COLUMNS = (
    "_ingest_ts",
    "_batch_id",
    "_source_file",
    "_source_ts",
)


@dataclass(frozen=True)
class Batch:
    """The id and timestamp of an ingestion batch. Set both to make a load reproducible."""

    id: str = field(default_factory=lambda: secrets.token_hex(4))
    time: datetime | None = None


@dataclass(frozen=True)
class Audit:
    """Which audit columns to add: ingestion timestamp, batch id, source file path and file modification time."""

    add_ingest_ts: bool = False
    add_batch_id: bool = False
    add_source_file: bool = False
    add_source_ts: bool = False

    def stamp(self, df: DataFrame, batch: Batch) -> DataFrame:
        """Append the enabled audit columns to ``df``."""
        audit_cols = {}
        if self.add_ingest_ts:
            audit_cols[INGEST_TS] = (
                current_timestamp() if batch.time is None else lit(batch.time)
            )
        if self.add_batch_id:
            audit_cols[BATCH_ID] = lit(batch.id)
        if self.add_source_file:
            audit_cols[SOURCE_FILE] = col("_metadata.file_path")
        if self.add_source_ts:
            audit_cols[SOURCE_TS] = col("_metadata.file_modification_time")
        return df.withColumns(audit_cols) if audit_cols else df


@dataclass(frozen=True)
class BronzeAsset:
    """Ingests one source into a Parquet directory in a single pass, without a shuffle.

    ``column_types`` is keyed by the original source column names, since casts run before renaming.
    """

    source: FileSource
    target: str
    name: str = "bronze"
    write_mode: str = "overwrite"
    column_types: Mapping[str, str] = field(default_factory=dict)
    tidy_names: bool = False
    audit: Audit = Audit()
    partition_by: Sequence[str] = ()
    compression: str | None = None

    def __post_init__(self) -> None:
        validate_type_names(self.column_types.values())
        if self.write_mode not in SAVE_MODES:
            raise ConfigError(
                f"write_mode must be one of {', '.join(SAVE_MODES)}, not {self.write_mode!r}"
            )

    @classmethod
    def from_settings(
        cls,
        source_path: str,
        target_path: str,
        name: str | None = None,
        file_format: str = "csv",
        options: Settings | None = None,
        columns: Sequence[str] = (),
        write_mode: str = "overwrite",
        partition_by: Sequence[str] = (),
        transformations: Settings | None = None,
        compression: str | None = None,
    ) -> BronzeAsset:
        """Build an asset from a bronze layer config entry."""
        source = FileSource.from_settings(source_path, file_format, options, columns)

        def build_asset(
            column_types: Mapping[str, str] | None = None,
            normalize_column_names: str | None = None,
            metadata: Settings | None = None,
        ) -> BronzeAsset:
            return cls(
                source,
                target_path,
                name=name or target_path,
                write_mode=write_mode.lower(),
                column_types=column_types or {},
                tidy_names=normalize_column_names == "snake_case",
                audit=build_from_settings(Audit, metadata, "metadata"),
                partition_by=partition_by,
                compression=compression,
            )

        return build_from_settings(build_asset, transformations, "transformations")

    def transform(self, df: DataFrame, batch: Batch) -> DataFrame:
        """Apply the configured casts, column name normalization and audit columns. ``df`` may be streaming."""
        df = cast_columns(df, self.column_types)
        return self.audit.stamp(
            map_names(df, tidy_name) if self.tidy_names else df, batch
        )

    def run(self, spark: SparkSession, batch: Batch | None = None) -> None:
        """Read the source and write the target, generating a new batch id unless ``batch`` is given."""
        df = self.transform(
            self.source.read(spark, as_text=self.column_types), batch or Batch()
        )
        write_parquet(
            df, self.target, self.write_mode, self.partition_by, self.compression
        )

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the entire target with ``df``, without applying transformations."""
        write_parquet(df, self.target, "overwrite", self.partition_by, self.compression)

    def parquet_folder(self, spark: SparkSession) -> str | None:
        """Return the directory containing all of the target's files, or None if it is partitioned."""
        return None if self.partition_by else self.target

    def refresh(self, spark: SparkSession) -> None:
        """Refresh Spark's cache for the target path so that newly added files are visible."""
        spark.catalog.refreshByPath(self.target)

    def output(self, spark: SparkSession) -> DataFrame | None:
        """Read the target, or return None if it has not been written."""
        return read_parquet_if_committed(spark, self.target)
