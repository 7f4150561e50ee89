"""Erase the rows with given IDs from all outputs of a pipeline."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from cupel.errors import ConfigError
from cupel.functions import column
from cupel.operators.skew import can_broadcast, salted_left_join
from cupel.plans.config import Settings
from cupel.plans.pipeline import Stage, read_stages
from cupel.plans.report import measure_outputs
from cupel.session import session_settings
from cupel.sources.files import write_parquet
from cupel.sources.folders import (
    can_move_files,
    exists,
    move_parts,
    read_text_file,
    write_text_file,
)
from cupel.sources.literals import create_literal_df
from cupel.sources.tasks import limit_task_bytes, compute_report
from cupel.sources.workspace import SHUFFLE_CLEANUP_CONF, Workspace, scratch_space

_SHOULD_ERASE_COL = "_cupel_is_due"
# Roughly two million IDs. Broadcasting them avoids a full shuffle of each output.
_MAX_BROADCAST_BYTES = 64 << 20


def erase(
    config: Settings,
    journal: Workspace,
    find_ids_to_erase: Callable[[], Mapping[str, DataFrame]],
) -> DataFrame:
    """Erase matching rows from each output of ``config``; report row counts before, and row and ID counts after.

    ``find_ids_to_erase`` returns the IDs to erase, keyed by ID column name. A row is erased if it matches on any of
    these columns. Other rows are unchanged, and outputs without matches are not rewritten.

    ``journal`` must be unique to this erasure. The IDs are persisted there before anything is erased, and each output's
    retained rows are staged before it is overwritten, so a restart resumes from wherever the erasure stopped.
    """
    spark, stages = journal.spark, read_stages(config)
    if unsupported := [
        stage.asset.name
        for stage in stages
        if stage.pace or getattr(stage.asset, "keyed", None)
    ]:
        raise ConfigError(
            f"assets that are loaded incrementally or by key cannot be rewritten: {', '.join(unsupported)}"
        )
    if not exists(spark, journal.path("settled")):
        ids_by_column = find_ids_to_erase()
        for name, ids_df in ids_by_column.items():
            journal.keep(ids_df.toDF(name).distinct(), f"due/{name}")
        write_text_file(spark, journal.path("settled"), json.dumps(list(ids_by_column)))
    id_columns = json.loads(read_text_file(spark, journal.path("settled")))
    ids_by_column = {
        name: spark.read.parquet(journal.path("due", name)) for name in id_columns
    }

    row_counts = [
        (stage.position, _erase_from_stage(stage, ids_by_column, journal))
        for stage in stages
    ]
    before_df = create_literal_df(spark, row_counts, "run_order int, rows_before long")
    after_cols = col("row_count").alias("rows_after"), col("id_count").alias(
        "ids_after"
    )
    outputs_df = compute_report(measure_outputs(spark, config))
    return outputs_df.join(before_df, "run_order").select(
        "layer", "dataset", "rows_before", *after_cols
    )


def _erase_from_stage(
    stage: Stage, ids_by_column: Mapping[str, DataFrame], journal: Workspace
) -> int:
    """Run or resume the erasure for one output and return its original row count."""
    spark, copied_marker, done_marker = journal.spark, *(
        journal.path(step, str(stage.position)) for step in ("copied", "done")
    )
    with scratch_space(spark, "erasure", keep_after_failure=True) as scratch:
        if not exists(spark, copied_marker):
            if (output_df := stage.asset.output(spark)) is None:
                raise ConfigError(
                    f"the output of {stage.layer} asset {stage.asset.name} cannot be found"
                )
            retained_df = output_df
            for name in ids_by_column.keys() & output_df.columns:
                retained_df = _exclude_ids(retained_df, ids_by_column[name], name)
            state = {"rows": output_df.count(), "copy": None}
            with limit_task_bytes(output_df), session_settings(
                spark, SHUFFLE_CLEANUP_CONF
            ):
                if retained_df.count() < state["rows"]:
                    state["copy"] = scratch.path("kept")
                    codec = (
                        stage.asset.compression
                        if stage.asset.parquet_folder(spark)
                        else None
                    )
                    write_parquet(retained_df, state["copy"], compression=codec)
            write_text_file(spark, copied_marker, json.dumps(state))
        state = json.loads(read_text_file(spark, copied_marker))
        if state["copy"] and not exists(spark, done_marker):
            # Use static overwrite so that partitions with no remaining rows are also removed.
            with session_settings(
                spark, {"spark.sql.sources.partitionOverwriteMode": "static"}
            ):
                _replace_output(stage, state["copy"], journal)
            write_text_file(spark, done_marker)
    return state["rows"]


def _exclude_ids(rows: DataFrame, ids_df: DataFrame, name: str) -> DataFrame:
    if can_broadcast(ids_df, _MAX_BROADCAST_BYTES):
        return rows.join(
            broadcast(ids_df.toDF(_SHOULD_ERASE_COL)),
            column(name) == col(_SHOULD_ERASE_COL),
            "left_anti",
        )
    return (
        salted_left_join(rows, ids_df.withColumn(_SHOULD_ERASE_COL, lit(True)), [name])
        .filter(col(_SHOULD_ERASE_COL).isNull())
        .drop(_SHOULD_ERASE_COL)
    )


def _replace_output(stage: Stage, copy: str, journal: Workspace) -> None:
    """Replace the output with the rows staged at ``copy``, moving the files if possible and rewriting otherwise."""
    spark = journal.spark
    asset = stage.asset
    truncated_marker = journal.path("emptied", str(stage.position))
    if not exists(spark, truncated_marker):
        asset.rewrite(spark.read.parquet(copy).limit(0))
        target_dir = asset.parquet_folder(spark)
        # Persist the strategy so a restart reuses it: once a file has moved, the staged copy is incomplete.
        write_text_file(
            spark,
            truncated_marker,
            (
                target_dir
                if target_dir
                and exists(spark, target_dir)
                and can_move_files(spark, copy, target_dir)
                else ""
            ),
        )
    if target_dir := read_text_file(spark, truncated_marker):
        move_parts(spark, copy, target_dir)
        asset.refresh(spark)
    else:
        asset.rewrite(spark.read.parquet(copy))
