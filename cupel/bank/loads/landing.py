"""Bronze ingestion of the bank's other sources: branch cash slips and card processor exports."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from cupel.bank.catalog import job
from cupel.bank.feeds import (
    BRANCH_FILE_LINES,
    CARD_SETTLEMENTS,
    read_table,
    get_table_path,
)
from cupel.bank.loads.medallion import FULL_AUDIT
from cupel.bank.standards import SLIP_HEADER, SLIP_TYPES
from cupel.functions import tidy_name
from cupel.operators.columns import cast_columns, map_names
from cupel.plans.bronze import BATCH_ID, Audit, Batch, BronzeAsset
from cupel.sources.files import CSV_QUOTE_ESCAPE_OPTIONS, FileSource, write_parquet
from cupel.sources.lines import read_by_header
from cupel.sources.workspace import Workspace

TIMESTAMP_AND_BATCH_AUDIT = Audit(add_ingest_ts=True, add_batch_id=True)

# The card processor escapes quotes by doubling them, and fields may contain line breaks.
SETTLEMENT_CSV_OPTIONS = {
    **CSV_QUOTE_ESCAPE_OPTIONS,
    "multiLine": True,
    "lineSep": "\n",
}
# Schema inference picks the narrowest type for a single delivery. These types fit every delivery.
SETTLEMENT_TYPES = {
    "settlement_id": "bigint",
    "gross_amount": "double",
    "fee": "double",
    "settled_on": "date",
}
# Branches may organize their files into subdirectories.
SLIP_OPTIONS = {"infer_schema": False, "recursiveFileLookup": True}
RAW_SLIP_SETTINGS = {
    "options": {"header": False, **SLIP_OPTIONS},
    "columns": [f"_c{position}" for position in range(len(SLIP_HEADER))],
}


def build_parquet_source(data_dir: str, table: str) -> FileSource:
    """Return a bronze asset source for the Parquet export of ``table``."""
    return FileSource(get_table_path(data_dir, table), "parquet")


def read_settlement_files(spark: SparkSession, source_path: str) -> DataFrame:
    """Read the card processor's CSV export with schema inference. Category codes stay strings to keep leading zeros."""
    inferred_df = FileSource(source_path, options=SETTLEMENT_CSV_OPTIONS).read(
        spark, as_text=["category_code"]
    )
    return cast_columns(inferred_df, SETTLEMENT_TYPES)


def land_branch_slips(
    spark: SparkSession, source_path: str, target_path: str
) -> DataFrame:
    """Ingest a directory of cash slip files, casting numbers and dates, normalizing names and adding audit columns.

    Header spelling varies between branches, so fields are mapped by position. Lines containing only spaces, tabs
    or other control characters are skipped as blank.
    """
    asset = BronzeAsset.from_settings(
        source_path,
        target_path,
        options=SLIP_OPTIONS,
        columns=SLIP_HEADER,
        transformations={
            "column_types": SLIP_TYPES,
            "normalize_column_names": "snake_case",
            "metadata": FULL_AUDIT,
        },
    )
    asset.run(spark)
    return asset.output(spark)


def read_branch_files_verbatim(spark: SparkSession, source_path: str) -> DataFrame:
    """Read the raw cash slip files for debugging, with every field as a string and header rows included."""
    return FileSource.from_settings(source_path, **RAW_SLIP_SETTINGS).read(spark)


def compare_write_modes(
    spark: SparkSession, deliveries: Mapping[str, FileSource], base_path: str
) -> DataFrame:
    """Ingest the same ``deliveries`` in order with each write mode, into new directories under ``base_path``.

    Returns one row per ``write_mode`` with each delivery's remaining row count and whether any write was ``refused``.
    """

    def run_write_mode(mode: str) -> DataFrame:
        batches = {name: Batch() for name in deliveries}
        refused = False
        for name, source in deliveries.items():
            try:
                BronzeAsset(
                    source,
                    f"{base_path}/{mode}",
                    write_mode=mode,
                    audit=TIMESTAMP_AND_BATCH_AUDIT,
                ).run(spark, batches[name])
            except AnalysisException as error:
                if error.getCondition() != "PATH_ALREADY_EXISTS":
                    raise
                refused = True
        counts = [
            count_if(col(BATCH_ID) == batch.id).alias(f"{name}_rows")
            for name, batch in batches.items()
        ]
        batch_ids_df = spark.read.schema(f"{BATCH_ID} string").parquet(
            f"{base_path}/{mode}"
        )
        return batch_ids_df.agg(
            lit(mode).alias("write_mode"), *counts, lit(refused).alias("refused")
        )

    return reduce(
        DataFrame.union, map(run_write_mode, ("overwrite", "append", "ignore", "error"))
    )


@job
def bronze_ingest_parquet(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Ingest the card settlements into bronze, casting selected columns and adding an ingest timestamp and batch id.

    Only some processors send a ``terminal_id``; its cast is skipped when the column is missing.
    """
    workspace = workspace or Workspace.create(spark, "settlements")
    asset = BronzeAsset(
        build_parquet_source(data_dir, CARD_SETTLEMENTS),
        workspace.path("bronze", CARD_SETTLEMENTS),
        column_types={
            "category_code": "int",
            "fee": "double",
            "settled_at": "date",
            "terminal_id": "string",
        },
        audit=TIMESTAMP_AND_BATCH_AUDIT,
    )
    asset.run(spark)
    return asset.output(spark)


@job
def bronze_ingest_by_header(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Ingest the branch cash slips into bronze, mapping fields to columns by each file's own header.

    Some branches swap the desk and amount columns, which positional mapping cannot detect.
    """
    workspace = workspace or Workspace.create(spark, "slips")
    slips = read_by_header(read_table(spark, data_dir, BRANCH_FILE_LINES), SLIP_HEADER)
    target_path = workspace.path("bronze", "slips_by_header")
    write_parquet(map_names(cast_columns(slips, SLIP_TYPES), tidy_name), target_path)
    return spark.read.parquet(target_path)
