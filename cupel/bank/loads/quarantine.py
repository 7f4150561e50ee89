"""Jobs that quarantine invalid transactions and reprocess them with more lenient parsing rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from cupel.bank.catalog import job
from cupel.bank.feeds import TRANSACTIONS, build_rule_chain
from cupel.bank.loads.streams import POSTING_SCHEMA
from cupel.bank.standards import POSTING_TIME_FORMATS, FALLBACK_POSTING_FORMATS
from cupel.quality.quarantine import (
    ACCEPTED,
    QUARANTINED,
    REASONS,
    ROUTE,
    QuarantineSink,
    route_rows,
)
from cupel.sources.folders import exists
from cupel.sources.literals import create_literal_df
from cupel.sources.workspace import Workspace

_OUTPUT_COLUMNS = [
    "txn_id",
    "account_id",
    "amount",
    "txn_timestamp",
    "txn_type",
    ROUTE,
    REASONS,
]


def _validate_postings(postings: DataFrame) -> DataFrame:
    failure_conditions = {
        "missing_txn_id": col("txn_id").isNull(),
        "missing_account_id": col("account_id").isNull(),
        "bad_amount": col("amount").isNull(),
        "bad_date": col("txn_timestamp").isNull(),
    }
    return route_rows(postings, failure_conditions)


def _parse_and_validate_postings(raw_df: DataFrame) -> DataFrame:
    """Add typed values and failure reasons to each posting. Raw values stay untrimmed as evidence for the source."""
    with_raw_struct = raw_df.withColumn("delivered", struct("*"))
    parsed_df = TRANSACTIONS.standardize(with_raw_struct).select(
        "delivered.*", "amount", "txn_timestamp", "txn_type"
    )
    return _validate_postings(parsed_df)


def _get_output_folder(workspace: Workspace) -> QuarantineSink:
    return QuarantineSink(workspace.path("screened", TRANSACTIONS.name))


def _read_published_tables(workspace: Workspace) -> list[DataFrame]:
    """Publish ``accepted_transactions`` and ``quarantined_transactions`` from their current files and return both."""
    spark = workspace.spark
    sink = _get_output_folder(workspace)
    schema = _parse_and_validate_postings(
        create_literal_df(spark, [], POSTING_SCHEMA)
    ).schema
    tables = {
        route: workspace.table(f"{route}_{TRANSACTIONS.name}")
        for route in (ACCEPTED, QUARANTINED)
    }
    return [
        sink.publish(spark, route, table, schema) for route, table in tables.items()
    ]


@job
def transactions_quarantine(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Split all transactions into an accepted table and a quarantine table with raw values and failure reasons."""
    workspace = workspace or Workspace.create(spark, "quarantine")
    _get_output_folder(workspace).write(
        _parse_and_validate_postings(TRANSACTIONS.landed(spark, data_dir))
    )
    accepted, quarantined = _read_published_tables(workspace)
    combined = accepted.withColumn(ROUTE, lit(ACCEPTED)).union(
        quarantined.withColumn(ROUTE, lit(QUARANTINED))
    )
    return combined.select(*_OUTPUT_COLUMNS)


@job
def transactions_quarantine_retry(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Reparse the quarantined transactions with more lenient rules and release those that now pass validation.

    Only the stored quarantine is read; if the workspace has none yet, the ledger is validated first. Released rows
    move to the accepted table, so the retry is idempotent. Returns the retried rows, with their original
    failure reasons in ``first_reasons``.
    """
    workspace = workspace or Workspace.create(spark, "retry")
    if not exists(spark, f"{_get_output_folder(workspace).path}/_SUCCESS"):
        transactions_quarantine(spark, data_dir, workspace)
    formats = [*POSTING_TIME_FORMATS, *FALLBACK_POSTING_FORMATS]
    trim_spec = {
        "name": "txn_timestamp_raw",
        "out": "txn_timestamp",
        "pattern_remove": r"\A\s+|\s+\z",
    }
    lenient_rules = build_rule_chain(
        (
            "parse_money",
            {
                "columns": [
                    {"name": "amount_raw", "out": "amount", "cast_type": "double"}
                ]
            },
        ),
        ("regex_clean", {"number_columns": [trim_spec]}),
        (
            "parse_date",
            {
                "columns": [
                    {
                        "name": "txn_timestamp",
                        "out": "txn_timestamp",
                        "formats": formats,
                    }
                ]
            },
        ),
    )

    def revalidate(rejected: DataFrame) -> DataFrame:
        return _validate_postings(
            lenient_rules(rejected.withColumnRenamed(REASONS, "first_reasons"))
        )

    _, quarantined = _read_published_tables(workspace)
    retried = _get_output_folder(workspace).retry(quarantined, revalidate)
    _read_published_tables(workspace)
    return retried.select(*_OUTPUT_COLUMNS, "first_reasons")
