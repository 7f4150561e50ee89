"""Shared storage for intermediate results that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cupel.errors import ConfigError
from cupel.functions.names import quote_sql_literal
from cupel.session import session_settings
from cupel.sources.folders import resolve_hadoop_path

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
# A step's shuffle files are no longer needed once its result is written to shared storage.
SHUFFLE_CLEANUP_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions may leave it unset and get a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ConfigError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cupel-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def unique_name(label: str) -> str:
    """Generate a unique directory or table name prefixed with ``label``."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared checkpoint directory, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint directory and read it back.

    This has more startup overhead than a checkpoint, but the result is smaller, supports column pruning
    and gives Spark accurate size statistics.
    """
    return Workspace.create(df.sparkSession, "result").keep(df)


@contextmanager
def scratch_space(
    spark: SparkSession, label: str, *, keep_after_failure: bool = False
) -> Iterator[Workspace]:
    """Yield a temporary workspace for a job's intermediate tables and delete it on exit.

    Results needed after the block must first be written elsewhere, for example with :func:`materialize`.
    """
    workspace = Workspace.create(spark, label)
    skip_cleanup = keep_after_failure
    try:
        yield workspace
        skip_cleanup = False
    finally:
        if not skip_cleanup:
            if spark.catalog.databaseExists(workspace.name):
                spark.sql(f"DROP DATABASE {workspace.name} CASCADE")
            root_path, fs = resolve_hadoop_path(spark, workspace.root)
            fs.delete(root_path, True)


@dataclass(frozen=True)
class Workspace:
    """A job's output locations: the directory ``root`` for files and the database ``name`` for tables.

    Use a fixed name and root to maintain tables across runs, or :meth:`create` a workspace for a single
    run. Its contents are not cleaned up automatically, because results are read from it lazily.
    """

    spark: SparkSession
    name: str
    root: str

    @classmethod
    def create(cls, spark: SparkSession, label: str) -> Workspace:
        """Create a unique workspace under the checkpoint directory, with ``label`` as its name prefix."""
        name = unique_name(label)
        return cls(spark, name, f"{get_checkpoint_dir(spark)}/{name}")

    def path(self, *parts: str) -> str:
        """Return a path under the workspace root."""
        return "/".join([self.root, *parts])

    def keep(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Write ``df`` as Parquet to the subdirectory ``name`` (by default a new, unique one) and read it back."""
        output_path = self.path(name or unique_name("step"))
        with session_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
            df.write.parquet(output_path, mode="overwrite")
        return df.sparkSession.read.schema(df.schema).parquet(output_path)

    def database(self) -> str:
        """Return the name of the workspace database, creating the database on first use."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {quote_sql_literal(self.path('tables'))}"
        )
        return self.name

    def table(self, name: str) -> str:
        """Return the qualified name of table ``name`` in the workspace database."""
        return f"{self.database()}.{name}"
