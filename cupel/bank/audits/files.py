"""Validation of the cash slip CSV files sent by branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.bank.catalog import job
from cupel.bank.feeds import BRANCH_FILE_LINES, read_table
from cupel.bank.standards import SLIP_HEADER
from cupel.functions import tidy_name
from cupel.quality.csv_files import (
    compare_headers,
    count_line_classes,
    find_malformed_lines,
)
from cupel.sources.files import write_parquet
from cupel.sources.workspace import Workspace, materialize


@job
def csv_file_manifest(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Count the lines of each branch file by category, and quarantine those with the wrong number of fields."""
    workspace = workspace or Workspace.create(spark, "slips")
    lines_df = read_table(spark, data_dir, BRANCH_FILE_LINES)
    manifest_df = materialize(count_line_classes(lines_df))
    write_parquet(
        find_malformed_lines(lines_df, manifest_df),
        workspace.path("quarantine", "slips"),
    )
    return manifest_df


@job
def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect branch files with an unexpected header, whose columns would be misaligned if read by position."""
    return compare_headers(
        read_table(spark, data_dir, BRANCH_FILE_LINES),
        [tidy_name(name) for name in SLIP_HEADER],
    )
