"""Tables with one row per key, where the cost of an upsert is proportional to the size of the batch.

Inserts and updates are appended as new row versions to a Parquet table that is bucketed and sorted by the keys.
Readers use a view that filters out superseded versions with an anti-join within each bucket. A separate compaction
step combines small files and removes superseded versions.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    lit,
    raise_error,
    struct,
    when,
)

from cupel.errors import ConfigError
from cupel.functions.names import column, quoted_name, quote_sql_literal
from cupel.operators.rows import deduplicate, desc_nulls_last_order
from cupel.operators.schema import require_columns, validate_schema
from cupel.session import session_settings
from cupel.sources.folders import (
    FolderStats,
    get_folder_stats,
    list_folder,
    read_text_file,
    write_text_file,
)
from cupel.sources.tables import truncate_partition, describe_table
from cupel.sources.tasks import (
    get_min_partition_settings,
    get_split_size_settings,
    estimate_task_count,
)
from cupel.sources.workspace import checkpoint

MERGE_ACTION = "merge_action"
PREVIOUS = "previous"
INSERTED, UPDATED = "inserted", "updated"

# A key's first row has version 0. A generation is a partition that receives appends until its buckets are full.
_VERSION, _GENERATION = "_version", "_generation"
# Per-bucket limits for the build side of a hash join: stored bytes are checked first, then batch rows. A sort-merge
# join is used only if both limits are exceeded.
_MAX_HASHED_BYTES = 16 << 20
_MAX_HASHED_ROWS = 1_000_000


class _TableStorage(NamedTuple):
    """The underlying table of all row ``versions``, its location, and its bucket count."""

    versions: DataFrame
    path: str
    shards: int


@dataclass(frozen=True)
class KeyedTable:
    """A catalog table ``name`` with one row per value of ``keys``, maintained by upserting batches.

    A merge shuffles only the batch. For a large table, it scans only the batch's key range and probes a hash table
    built from the batch. Merges are idempotent: replaying a batch writes nothing, so a failed merge is safe to retry.
    Null keys raise an error. All table metadata is stored with the files, so a session without a metastore can
    re-register the table in its catalog.

    ``sequence_by``: ordering columns. A row replaces the stored one only if it is greater in these columns,
    with nulls lowest. If unset, a row replaces the stored one when they differ in ``compare``
    (by default, every column that is not preserved).
    ``preserve``: columns that keep their stored value on update, such as a surrogate key.
    ``deleted_flag``: a boolean soft-delete column. The row is stored as a tombstone so that an older
    update cannot restore its key. Both the row and the column are hidden from readers.
    ``unique_deliveries``: skip deduplication because the caller guarantees one row per key in each batch.
    ``shards``: the bucket count, fixed at table creation. Defaults to one per 16 MB of the first
    batch's input, and at least one per core and per shuffle partition.
    ``path``: the table location; defaults to ``<name>_versions`` in the database directory.
    ``file_bytes``: the target file size for compaction.
    ``compression``: the compression codec; defaults to the session's.
    """

    name: str
    keys: Sequence[str]
    sequence_by: Sequence[str] = ()
    compare: Sequence[str] = ()
    preserve: Sequence[str] = ()
    deleted_flag: str | None = None
    unique_deliveries: bool = False
    shards: int | None = None
    path: str | None = None
    file_bytes: int = 128 << 20
    compression: str | None = None

    def __post_init__(self) -> None:
        if not self.keys or isinstance(self.keys, str):
            raise ConfigError(f"table {self.name} needs a list of key columns")

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table has been created, by this session or any other."""
        return self._open(spark) is not None

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current table contents, including writes from other sessions."""
        self._open(spark)
        return spark.table(self.name)

    def find(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows whose keys appear in ``lookup_df``. Costs as much as merging a batch of that size."""
        keys = lookup_df.select(*self._key_columns()).dropna().distinct()
        found = (
            self._matched(keys, self._open(lookup_df.sparkSession))
            .filter(col("old").isNotNull())
            .select("old.*")
        )
        return found.filter(self._is_present()).drop(*self._hidden())

    def insert_new(self, batch_df: DataFrame) -> None:
        """Insert rows with new keys, creating the table if needed. Reads only the table's key columns."""
        storage = self._open(batch_df.sparkSession) or self._create(batch_df)
        rows = self._checked(batch_df, storage)
        with _align_shuffle_to_shards(storage):
            if _get_generation_stats(storage):
                rows = (
                    self._beside_versions(rows, storage)
                    .filter(column(_VERSION, "old").isNull())
                    .select("new.*")
                )
            else:
                rows = rows.repartition(storage.shards, *self._key_columns())
            self._append(rows, storage)

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows a merge would write, each with its ``merge_action`` and the ``previous`` row it replaces."""
        storage = self._open(batch_df.sparkSession) or self._create(batch_df)
        return self._changes(batch_df, storage).drop(_VERSION)

    def merge(self, batch_df: DataFrame) -> DataFrame:
        """Upsert ``batch_df``, creating the table if needed, and return the applied :meth:`changes`."""
        with self.merging(batch_df) as changes:
            return changes

    @contextmanager
    def merging(
        self, batch_df: DataFrame, *, update: bool = True
    ) -> Iterator[DataFrame]:
        """Yield the pending changes of a merge and write them on exit. The merge is insert-only unless ``update``."""
        storage = self._open(batch_df.sparkSession) or self._create(batch_df)
        observation = Observation()
        with _align_shuffle_to_shards(storage):
            changes = self._changes(batch_df, storage).filter(
                lit(update) | (col(MERGE_ACTION) == INSERTED)
            )
            changes = checkpoint(changes.observe(observation, count("*").alias("rows")))
        yield changes.drop(_VERSION)
        if observation.get["rows"]:
            # The changes are still partitioned by bucket, so each bucket gets one file without another shuffle.
            self._append(changes, storage)

    def compact(self, spark: SparkSession, max_files: int = 1) -> None:
        """Compact small files in generations with more than ``max_files`` per bucket. Query results are unchanged."""
        storage = self._open(spark)
        for generation, (file_count, size) in _get_generation_stats(storage).items():
            if (
                file_count > max_files * storage.shards
                and size < file_count * self.file_bytes / 2
            ):
                generation_df = spark.table(self._versions).filter(
                    col(_GENERATION) == generation
                )
                latest_df = deduplicate(
                    generation_df, self.keys, desc_nulls_last_order([_VERSION])
                )
                latest_df.write.insertInto(self._versions, overwrite=True)

    def purge(self, spark: SparkSession) -> None:
        """Rewrite the whole table to remove superseded versions, which slow down reads. Query results are unchanged.

        Generations are rewritten one at a time, oldest first, so the table is consistent after each step.
        """
        for generation in _get_generation_stats(self._open(spark)):
            current_df = spark.sql(self._current_rows()).filter(
                col(_GENERATION) == generation
            )
            if current_df.isEmpty():
                truncate_partition(spark, self._versions, _GENERATION, generation)
            else:
                current_df.withColumn(_VERSION, lit(0)).write.insertInto(
                    self._versions, overwrite=True
                )

    @property
    def _versions(self) -> str:
        return f"{self.name}_versions"

    def _key_columns(self) -> list[Column]:
        return [column(name) for name in self.keys]

    def _hidden(self) -> list[str]:
        return [_VERSION, _GENERATION, *filter(None, [self.deleted_flag])]

    def _is_present(self) -> str:
        return (
            f"{quoted_name(self.deleted_flag)} IS NOT TRUE"
            if self.deleted_flag
            else "TRUE"
        )

    def _current_rows(self) -> str:
        join_condition = " AND ".join(
            f"own.{key} = later.{key}" for key in map(quoted_name, self.keys)
        )
        return (
            f"SELECT own.* FROM {self._versions} own "
            f"LEFT ANTI JOIN (SELECT * FROM {self._versions} WHERE {_VERSION} > 0) later "
            f"ON {join_condition} AND own.{_VERSION} < later.{_VERSION}"
        )

    def _checked(self, batch_df: DataFrame, storage: _TableStorage) -> DataFrame:
        """Validate ``batch_df`` against the table schema and return one row per key, with version 0."""
        table_schema = storage.versions.drop(_VERSION, _GENERATION).schema
        validate_schema(
            batch_df, {field.name: field.dataType for field in table_schema}
        )
        if not self.unique_deliveries:
            batch_df = deduplicate(
                batch_df, self.keys, desc_nulls_last_order(self.sequence_by)
            )
        has_null_key = array_contains(
            array(*(key.isNull() for key in self._key_columns())), True
        )
        null_key_error = raise_error(f"a row for table {self.name} has a null key")
        return batch_df.withColumn(
            _VERSION, when(has_null_key, null_key_error).otherwise(0)
        )

    def _beside_versions(self, rows: DataFrame, storage: _TableStorage) -> DataFrame:
        """Left-join ``rows`` (aliased ``new``) to all stored versions of their keys (aliased ``old``)."""
        target_df = storage.versions
        if (
            sum(size for _, size in _get_generation_stats(storage).values())
            <= _MAX_HASHED_BYTES * storage.shards
        ):
            rows = rows.repartition(storage.shards, *self._key_columns())
            target_df = target_df.hint("shuffle_hash")
        else:
            rows, key_range_filter = self._measured(rows, storage.shards)
            target_df = target_df.filter(key_range_filter)
        join_condition = [
            column(name, "new") == column(name, "old") for name in self.keys
        ]
        return rows.alias("new").join(target_df.alias("old"), join_condition, "left")

    def _measured(self, rows: DataFrame, shards: int) -> tuple[DataFrame, Column]:
        """Return ``rows`` partitioned by bucket with a join hint based on their count, and a key range filter."""
        first_key = column(self.keys[0])
        observation = Observation()
        metrics = (
            count("*").alias("rows"),
            F.min(first_key).alias("least"),
            F.max(first_key).alias("greatest"),
        )
        rows = checkpoint(rows.observe(observation, *metrics)).repartition(
            shards, *self._key_columns()
        )
        row_count, *bounds = observation.get.values()
        # Only integers and valid UTF-8 strings round-trip through Python unchanged.
        is_exact = all(
            isinstance(bound, int) or (isinstance(bound, str) and "\ufffd" not in bound)
            for bound in bounds
        )
        join_strategy = (
            "shuffle_hash" if row_count <= _MAX_HASHED_ROWS * shards else "merge"
        )
        return rows.hint(join_strategy), (
            first_key.between(*bounds) if is_exact else lit(True)
        )

    def _matched(self, rows: DataFrame, storage: _TableStorage) -> DataFrame:
        """Pair each row (struct ``new``) with the latest stored version of its key (``old``, null if unmatched)."""
        if not _get_generation_stats(storage):
            null_old = lit(None).cast(storage.versions.schema).alias("old")
            return rows.repartition(storage.shards, *self._key_columns()).select(
                struct("*").alias("new"), null_old
            )
        keys = [
            column(name, "new").alias(f"key_{position}")
            for position, name in enumerate(self.keys)
        ]
        old = when(column(_VERSION, "old").isNotNull(), struct("old.*")).alias("old")
        joined_df = self._beside_versions(rows, storage).select(
            struct("new.*").alias("new"), old, *keys
        )
        return deduplicate(
            joined_df, joined_df.columns[2:], [column(_VERSION, "old").desc()]
        )

    def _changes(self, batch_df: DataFrame, storage: _TableStorage) -> DataFrame:
        data_cols = storage.versions.drop(_VERSION, _GENERATION).columns
        compare_cols = (
            self.sequence_by
            or self.compare
            or [name for name in data_cols if name not in self.preserve]
        )
        new, old = (
            struct(*(column(name, side) for name in compare_cols))
            for side in ("new", "old")
        )
        is_insert = col("old").isNull()
        is_update = new > old if self.sequence_by else ~new.eqNullSafe(old)

        exprs = {name: column(name, "new") for name in data_cols}
        exprs |= {
            name: when(is_insert, exprs[name]).otherwise(column(name, "old"))
            for name in self.preserve
        }
        exprs[_VERSION] = coalesce(column(_VERSION, "old") + 1, column(_VERSION, "new"))
        exprs[MERGE_ACTION] = when(is_insert, INSERTED).otherwise(UPDATED)
        exprs[PREVIOUS] = col("old").dropFields(_VERSION, _GENERATION)
        matched_df = self._matched(self._checked(batch_df, storage), storage)
        return (
            matched_df.filter(is_insert | is_update)
            .select(*exprs.values())
            .toDF(*exprs)
        )

    def _append(self, rows: DataFrame, storage: _TableStorage) -> None:
        last_generation, (_, size) = max(
            _get_generation_stats(storage).items(), default=(0, FolderStats(0, 0))
        )
        generation = last_generation + (size >= storage.shards * self.file_bytes)
        output_df = rows.withColumn(_GENERATION, lit(generation)).select(
            *map(column, storage.versions.columns)
        )
        output_df.write.insertInto(self._versions)

    def _folder(self, spark: SparkSession) -> str:
        if spark.catalog.tableExists(self._versions):
            return describe_table(spark, self._versions)["Location"]
        database, _, table = self._versions.rpartition(".")
        if database and not spark.catalog.databaseExists(database):
            spark.sql(f"CREATE DATABASE {database}")
        database_uri = spark.catalog.getDatabase(
            database or spark.catalog.currentDatabase()
        ).locationUri
        return self.path or f"{database_uri}/{table.lower()}"

    def _create(self, batch_df: DataFrame) -> _TableStorage:
        spark = batch_df.sparkSession
        folder = self._folder(batch_df.sparkSession)
        require_columns(batch_df, [*self.keys, *self._hidden()[2:]])
        if list_folder(spark, folder):
            raise ConfigError(
                f"table {self.name} cannot be created in {folder}, which holds other files"
            )
        columns = batch_df.schema.toNullable().toDDL()
        layout = {
            "keys": list(self.keys),
            "shards": self.shards or _default_shard_count(batch_df),
            "columns": columns,
        }
        write_text_file(
            spark,
            f"{folder}/_layout.json",
            json.dumps(layout | {"deleted_flag": self.deleted_flag}),
        )
        return self._open(spark)

    def _open(self, spark: SparkSession) -> _TableStorage | None:
        folder = self._folder(spark)
        layout = json.loads(read_text_file(spark, f"{folder}/_layout.json") or "{}")
        if not layout and not spark.catalog.tableExists(self.name):
            return None
        if (layout.get("keys"), layout.get("deleted_flag")) != (
            list(self.keys),
            self.deleted_flag,
        ):
            delete_mode = (
                f"deleting by {self.deleted_flag}"
                if self.deleted_flag
                else "without deletions"
            )
            raise ConfigError(
                f"table {self.name} was not created for merging by {', '.join(self.keys)}, {delete_mode}"
            )
        if not spark.catalog.tableExists(self.name):
            self._register(spark, folder, layout["columns"], layout["shards"])
        spark.catalog.refreshTable(self._versions)
        return _TableStorage(spark.table(self._versions), folder, layout["shards"])

    def _register(
        self, spark: SparkSession, folder: str, columns: str, shards: int
    ) -> None:
        keys, hidden_cols = (
            ", ".join(map(quoted_name, names)) for names in (self.keys, self._hidden())
        )
        codec_option = (
            f", compression {quote_sql_literal(self.compression)}"
            if self.compression
            else ""
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._versions} ({columns}, {_VERSION} bigint, {_GENERATION} int) "
            f"USING parquet OPTIONS (partitionOverwriteMode 'dynamic'{codec_option}) PARTITIONED BY ({_GENERATION}) "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {shards} BUCKETS LOCATION {quote_sql_literal(folder)}"
        )
        spark.catalog.recoverPartitions(self._versions)
        spark.sql(
            f"CREATE VIEW {self.name} AS SELECT * EXCEPT ({hidden_cols}) FROM ({self._current_rows()}) "
            f"WHERE {self._is_present()}"
        )


def _get_generation_stats(storage: _TableStorage) -> dict[int, FolderStats]:
    """Return the file count and total size of each generation, oldest first."""
    spark = storage.versions.sparkSession
    prefix = f"{_GENERATION}="
    gen_ids = sorted(
        int(name[len(prefix) :])
        for name in list_folder(spark, storage.path)
        if name.startswith(prefix)
    )
    return {
        gen_id: get_folder_stats(spark, f"{storage.path}/{prefix}{gen_id}")
        for gen_id in gen_ids
    }


def _align_shuffle_to_shards(storage: _TableStorage) -> AbstractContextManager[None]:
    """Return a context in which shuffles by key, such as batch deduplication, match the table's bucketing."""
    spark = storage.versions.sparkSession
    return session_settings(
        spark,
        get_split_size_settings(spark)
        | get_min_partition_settings(spark, storage.shards),
    )


def _default_shard_count(batch_df: DataFrame) -> int:
    shard_count = max(
        batch_df.sparkSession.sparkContext.defaultParallelism,
        estimate_task_count(batch_df),
    )
    return min(
        shard_count,
        int(batch_df.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
