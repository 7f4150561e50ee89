"""Silver layer: clean bronze data with a rule chain and write it to a catalog table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cupel.errors import ConfigError
from cupel.operators.columns import cast_columns
from cupel.operators.schema import validate_schema
from cupel.plans.chain import RuleChain
from cupel.plans.config import Settings, build_from_settings, validate_type_names
from cupel.sources.files import SAVE_MODES
from cupel.sources.keyed import KeyedTable
from cupel.sources.tables import save_table, describe_table
from cupel.sources.tasks import limit_task_bytes_and_rows

# Columns cast to the same type in every silver table, regardless of their type in the incoming batch.
DEFAULT_PINNED_TYPES = {"day_raw": "date"}
KEYED_MODES = ("insert_new", "merge")


@dataclass(frozen=True)
class SilverAsset:
    """Cleans the Parquet directory ``source`` into the catalog table ``target``, stored at ``target_path`` if given.

    ``pinned_types`` are cast after all rules. If ``schema`` is given, data with mismatched column names or
    types is rejected before anything is written. In addition to Spark's save modes, ``write_mode`` may be
    ``insert_new`` or ``merge``, which are idempotent and match rows on the keys configured in ``keyed``.
    """

    source: str
    target: str
    name: str = "silver"
    rules: RuleChain = RuleChain()
    write_mode: str = "overwrite"
    pinned_types: Mapping[str, str] = field(default_factory=DEFAULT_PINNED_TYPES.copy)
    schema: Mapping[str, str] | None = None
    table_format: str | None = None
    partition_by: Sequence[str] = ()
    target_path: str | None = None
    keyed: KeyedTable | None = None
    compression: str | None = None

    def __post_init__(self) -> None:
        validate_type_names(
            [*self.pinned_types.values(), *(self.schema or {}).values()]
        )
        modes = SAVE_MODES + KEYED_MODES
        if self.write_mode not in modes:
            raise ConfigError(
                f"write_mode must be one of {', '.join(modes)}, not {self.write_mode!r}"
            )
        if (self.write_mode in KEYED_MODES) != (self.keyed is not None):
            raise ConfigError(
                f"merge settings go with the write modes {' and '.join(KEYED_MODES)}, and only with them"
            )
        if self.keyed and (
            self.table_format not in (None, "parquet") or self.partition_by
        ):
            raise ConfigError(
                "a table that is merged into is Parquet, and laid out by its keys"
            )

    @classmethod
    def from_settings(
        cls,
        source_path: str,
        target_table: str,
        name: str | None = None,
        transformations: Sequence[Settings] = (),
        write_mode: str = "overwrite",
        pin_column_types: Mapping[str, str] | None = None,
        schema: Mapping[str, str] | None = None,
        table_format: str | None = None,
        partition_by: Sequence[str] = (),
        target_path: str | None = None,
        merge: Settings | None = None,
        compression: str | None = None,
    ) -> SilverAsset:
        """Build an asset from an entry in the configuration's silver layer."""
        table_settings = {
            "name": target_table,
            "path": target_path,
            "compression": compression,
        }
        return cls(
            source_path,
            target_table,
            name=name or target_table,
            rules=RuleChain.from_config(transformations),
            write_mode=write_mode.lower(),
            pinned_types=(
                DEFAULT_PINNED_TYPES if pin_column_types is None else pin_column_types
            ),
            schema=schema,
            table_format=table_format,
            partition_by=partition_by,
            target_path=target_path,
            keyed=(
                None
                if merge is None
                else build_from_settings(
                    KeyedTable, {**merge, **table_settings}, "merge"
                )
            ),
            compression=compression,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the rules, cast the pinned types and validate the declared schema."""
        cleaned_df = cast_columns(self.rules(df), self.pinned_types)
        return (
            cleaned_df
            if self.schema is None
            else validate_schema(cleaned_df, self.schema)
        )

    def load(self, df: DataFrame) -> None:
        """Clean one batch and write it to the target table."""
        cleaned_df = self.transform(df)
        if self.write_mode == "merge":
            self.keyed.merge(cleaned_df)
        elif self.write_mode == "insert_new":
            self.keyed.insert_new(cleaned_df)
        else:
            with limit_task_bytes_and_rows(df):
                self._save(cleaned_df, self.write_mode)

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the target table with ``df`` without applying any transformations."""
        self._save(df, "overwrite")

    def parquet_folder(self, spark: SparkSession) -> str | None:
        """Return the table's data directory, or None if the table is partitioned or not plain Parquet."""
        details = describe_table(spark, self.target)
        is_plain_parquet = (
            details.get("Provider", "").lower() == "parquet" and not self.partition_by
        )
        return details.get("Location") if is_plain_parquet else None

    def refresh(self, spark: SparkSession) -> None:
        """Refresh cached table metadata to pick up files added directly to the table's directory."""
        spark.catalog.refreshTable(self.target)

    def run(self, spark: SparkSession) -> None:
        """Run a full load of the source directory."""
        self.load(spark.read.parquet(self.source))

    def output(self, spark: SparkSession) -> DataFrame | None:
        """Return the target table as a DataFrame, or None if it does not exist."""
        if self.keyed:
            return self.keyed.read(spark) if self.keyed.exists(spark) else None
        return (
            spark.table(self.target) if spark.catalog.tableExists(self.target) else None
        )

    def _save(self, df: DataFrame, mode: str) -> None:
        write_options = {
            "table_format": self.table_format,
            "partition_by": self.partition_by,
            "path": self.target_path,
        }
        save_table(df, self.target, mode, compression=self.compression, **write_options)
