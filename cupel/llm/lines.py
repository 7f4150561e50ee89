"""Deduplicate lines across documents using an incremental, LSM-style index.

The index consists of a few sorted runs of 128-bit line hashes. Each run is a Parquet table bucketed and sorted by hash,
so it can be merge-joined without a shuffle or sort. A new batch is anti-joined against the runs to discard entries that
cannot change the result, and the rest is written as a level 0 run. Whenever a level has ``fan_in`` runs, they are
compacted into one run at the next level, so an entry is rewritten about log(batches) times. Only built-in Spark
expressions are used.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from cupel.errors import ConfigError
from cupel.llm.text import WHITE_SPACE
from cupel.operators.skew import (
    broadcast_if_small,
    broadcast_or_salted_join,
    get_shuffle_partitions,
)
from cupel.session import session_settings
from cupel.sources.buckets import (
    BUCKET_ORDERING_CONF,
    load_bucketed,
    save_bucketed,
    union_bucketed,
)
from cupel.sources.folders import list_committed_folders
from cupel.sources.workspace import (
    SHUFFLE_CLEANUP_CONF,
    Workspace,
    materialize,
    scratch_space,
)

_HASH_COLUMNS = ["hash_high", "hash_low"]
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


class SortedRun(NamedTuple):
    """The sorted index entries for batches ``first`` to ``last``. All fields are encoded in the run's folder name."""

    first: int
    last: int
    level: int
    buckets: int

    @property
    def name(self) -> str:
        return f"batches_{self.first}_to_{self.last}_level_{self.level}_buckets_{self.buckets}"


@dataclass(frozen=True)
class LineIndex:
    """Tracks, for each line key, the number of documents that contain it and the largest ``doc_id`` among them.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. A key is a duplicate if it has at least
    ``min_length`` code points and appears in at least ``min_docs`` documents. Rows with the same ``doc_id`` count as
    one document, and a null id sorts lowest. Each document must appear in only one batch.

    All state is stored in ``workspace``, so a later session can reopen the index with the same workspace and
    thresholds. A run becomes visible once its write commits, and a compacted run supersedes its input runs.
    The first batch fixes the number of ``buckets``, which defaults to the number of shuffle partitions.
    """

    workspace: Workspace
    min_length: int = 20
    min_docs: int = 3
    fan_in: int = 3
    buckets: int | None = None

    def __post_init__(self) -> None:
        if self.min_docs < 2 or self.fan_in < 2:
            raise ConfigError("min_docs and fan_in must be at least 2")

    def runs(self) -> list[SortedRun]:
        """Return the active runs, oldest first. Any other folder in the runs directory is safe to delete."""
        names = list_committed_folders(
            self.workspace.spark, self.workspace.path("runs")
        )
        committed_runs = [
            SortedRun(*map(int, re.findall("[0-9]+", name))) for name in names
        ]
        active_runs: list[SortedRun] = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.level)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(self, docs: DataFrame, batch: int) -> None:
        """Index the lines of ``docs``. Batch numbers increase from 0, and replaying an earlier number is a no-op."""
        self.add_lines(self.lines_of(docs), batch)

    def strip(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate lines from ``docs`` as :func:`deduplicate_lines` does, using all batches indexed so far."""
        return self.strip_lines(docs, self.lines_of(docs))

    def lines_of(self, docs: DataFrame) -> DataFrame:
        """Return one row per line whose key meets ``min_length``, with its document, ``position`` and key hash."""
        key = btrim("line", lit(WHITE_SPACE))
        # lower() is much faster than translate() and gives the same result for ASCII.
        is_ascii = length("key") == octet_length("key")
        lowercase_key = when(is_ascii, lower("key")).otherwise(
            translate("key", _UPPER, _LOWER)
        )
        return (
            docs.select("doc_id", "text", xxhash64("text").alias("version"))
            .select("doc_id", "version", posexplode(_lines()).alias("position", "line"))
            .withColumn("key", key)
            .filter(length("key") >= self.min_length)
            .withColumn("key", lowercase_key)
            .withColumns({name: xxhash64(lit(name), "key") for name in _HASH_COLUMNS})
            .drop("line", "key")
        )

    def unsettled(self, lines: DataFrame) -> DataFrame:
        """Aggregate ``lines`` into index entries, excluding known duplicates already kept by an equal or larger id."""
        key_doc_pairs = lines.select(*_HASH_COLUMNS, "doc_id").distinct()
        entries = key_doc_pairs.groupBy(*_HASH_COLUMNS).agg(
            count("*").alias("docs"), F.max("doc_id").alias("keeper")
        )
        for run in self.runs():
            known_duplicates = (
                self._read(run)
                .filter(col("docs") >= self.min_docs)
                .hint("merge")
                .alias("run")
            )
            key_conditions = [
                col(f"batch.{name}") == col(f"run.{name}") for name in _HASH_COLUMNS
            ]
            keeper_unchanged = col("run.keeper") >= col("batch.keeper")
            entries = entries.alias("batch").join(
                known_duplicates, [*key_conditions, keeper_unchanged], "left_anti"
            )
        return entries

    def add_lines(self, lines: DataFrame, batch: int) -> None:
        """Like :meth:`add`, but takes the output of :meth:`lines_of`."""
        spark, runs = self.workspace.spark, self.runs()
        num_buckets = (
            runs[0].buckets if runs else self.buckets or get_shuffle_partitions(spark)
        )
        with session_settings(spark, BUCKET_ORDERING_CONF | SHUFFLE_CLEANUP_CONF):
            if not runs or batch > runs[-1].last:
                runs.append(
                    self._write(
                        self.unsettled(lines), SortedRun(batch, batch, 0, num_buckets)
                    )
                )
            while (
                len(level_runs := [run for run in runs if run.level == runs[-1].level])
                >= self.fan_in
            ):
                compacted = SortedRun(
                    level_runs[0].first,
                    level_runs[-1].last,
                    level_runs[0].level + 1,
                    num_buckets,
                )
                runs[-len(level_runs) :] = [
                    self._write(self._merged(level_runs), compacted)
                ]

    def strip_lines(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        """Like :meth:`strip`, but reuses the output of :meth:`lines_of` for ``docs``."""
        if not (runs := self.runs()):
            raise ConfigError(
                f"no batch has been added to the line index in {self.workspace.root}"
            )
        with scratch_space(docs.sparkSession, "lines") as scratch:
            duplicate_keys = scratch.keep(
                self._merged(runs).filter(col("docs") >= self.min_docs)
            )
            joined_lines = broadcast_or_salted_join(
                lines, duplicate_keys, _HASH_COLUMNS
            )
            lines_to_drop = joined_lines.filter(
                col("docs").isNotNull() & ~col("doc_id").eqNullSafe(col("keeper"))
            )
            drops_df = materialize(
                lines_to_drop.groupBy("doc_id", "version").agg(
                    collect_set("position").alias("positions")
                )
            )

        join_condition = docs["doc_id"].eqNullSafe(drops_df["doc_id"]) & (
            xxhash64(docs["text"]) == drops_df["version"]
        )
        positions = drops_df["positions"]

        def remove_dropped_lines(lines: Column) -> Column:
            return transform(
                array_except(sequence(lit(0), size(lines) - 1), positions),
                lambda i: lines[i],
            )

        # Bind the split text to a lambda argument so that it is evaluated once per row rather than once per line.
        retained_lines = transform(array(_lines()), remove_dropped_lines)[0]
        output_columns = {
            "text": when(positions.isNull(), col("text")).otherwise(
                array_join(retained_lines, "\n")
            ),
            "n_lines": size(_lines()).cast("long"),
            "n_dropped": coalesce(array_size(positions), lit(0)).cast("long"),
        }
        joined_docs = docs.join(broadcast_if_small(drops_df), join_condition, "left")
        return joined_docs.withColumns(output_columns).drop(
            *(drops_df[name] for name in drops_df.columns)
        )

    def _merged(self, runs: list[SortedRun]) -> DataFrame:
        entries = union_bucketed(map(self._read, runs), "docs")
        return entries.groupBy(*_HASH_COLUMNS).agg(
            F.sum("docs").alias("docs"), F.max("keeper").alias("keeper")
        )

    def _read(self, run: SortedRun) -> DataFrame:
        table = self.workspace.table(run.name)
        path = self.workspace.path("runs", run.name)
        return load_bucketed(
            self.workspace.spark, table, path, _HASH_COLUMNS, run.buckets
        )

    def _write(self, entries: DataFrame, run: SortedRun) -> SortedRun:
        table = self.workspace.table(run.name)
        path = self.workspace.path("runs", run.name)
        save_bucketed(entries, table, path, _HASH_COLUMNS, run.buckets)
        return run


def deduplicate_lines(
    docs: DataFrame, min_length: int = 20, min_docs: int = 3, batches: int = 4
) -> DataFrame:
    """Remove each repeated line (see :class:`LineIndex`) from all documents but the one with the largest id.

    Returns every row of ``docs`` with the ``text`` that is left, ``n_lines`` before and ``n_dropped``; columns of
    these names are replaced and others stay. A null or empty text has one empty line and stays as it is. Repeated
    rows count once and are treated alike. An empty table gives an empty result.

    The documents enter a new index in ``batches`` ranges of ids, which bounds the size of each shuffle and has no
    effect on the result. The largest ids go first, so that they settle most repeated lines for the later batches.
    """
    with scratch_space(docs.sparkSession, "lines") as scratch:
        index = LineIndex(scratch, min_length, min_docs)
        lines = scratch.keep(index.lines_of(docs))
        min_id, max_id = (
            value or 0 for value in lines.agg(F.min("doc_id"), F.max("doc_id")).first()
        )
        doc_id = col("doc_id")
        span = max_id - min_id + 1
        for batch in range(batches):
            low, high = (
                max_id + 1 - span * (batch + 1) // batches,
                max_id - span * batch // batches,
            )
            if low <= high:
                in_batch = doc_id.between(low, high)
                index.add_lines(
                    lines.filter(
                        in_batch | doc_id.isNull() if low == min_id else in_batch
                    ),
                    batch,
                )
        return index.strip_lines(docs, lines)


def _lines() -> Column:
    return split(coalesce("text", lit("")), "\n")
