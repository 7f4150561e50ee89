"""Integrity checks: row count reconciliation, conflicting duplicates, orphaned foreign keys and required columns."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from cupel.bank.catalog import job
from cupel.bank.feeds import (
    ACCOUNTS,
    CARD_SETTLEMENTS,
    FEEDS,
    LOAN_APPLICATIONS,
    TRANSACTIONS,
    build_rule_chain,
    read_table,
)
from cupel.errors import MissingColumnsError
from cupel.matching.references import suggest_parent_ids
from cupel.quality.integrity import reconcile_row_counts, find_conflicts, find_orphans
from cupel.sources.literals import create_literal_df

# Foreign key relationships, as (child feed, parent feed) pairs.
REFERENCES = [
    (child, parent)
    for child in FEEDS
    for parent in FEEDS
    if parent.key == child.parent_key
]
# Columns that downstream teams require from each source.
EXPECTED_COLUMNS = {
    ACCOUNTS.table: ["account_id", "customer_id"],
    TRANSACTIONS.table: ["txn_id", "currency_raw", "amount_raw", "branch_code"],
    CARD_SETTLEMENTS: ["Settlement_ID", "fee"],
    LOAN_APPLICATIONS: ["application_id", "applicant", "city"],
}


def _union_with_label(label_column: str, results: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (df.select(lit(name).alias(label_column), "*") for name, df in results.items()),
    )


@job
def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each feed's row counts between bronze and silver, accounting for every dropped row."""
    row_counts = {
        feed.name: reconcile_row_counts(
            feed.landed(spark, data_dir), feed.key, feed.required
        )
        for feed in FEEDS
    }
    return _union_with_label("dataset", row_counts)


@job
def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List keys whose duplicate rows have conflicting values, where deduplication would silently lose data."""
    return _union_with_label(
        "dataset",
        {
            feed.name: find_conflicts(feed.landed(spark, data_dir), feed.key)
            for feed in FEEDS
        },
    )


@job
def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no parent in silver, and report whether the parent was never received or was dropped."""
    landed_dfs = {feed.name: feed.landed(spark, data_dir) for feed in FEEDS}
    orphans = {
        child.name: find_orphans(
            landed_dfs[child.name],
            child.key,
            landed_dfs[parent.name],
            parent.key,
            parent.required,
        )
        for child, parent in REFERENCES
    }
    return _union_with_label("dataset", orphans)


@job
def orphan_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a parent for each orphaned key that differs from a silver key only in spaces, case or leading zeros."""
    complete_dfs = {feed.name: feed.complete(spark, data_dir) for feed in FEEDS}
    suggestions = {
        child.name: suggest_parent_ids(
            complete_dfs[child.name], complete_dfs[parent.name], parent.key
        )
        for child, parent in REFERENCES
    }
    return _union_with_label("dataset", suggestions)


@job
def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each source has its required columns, and report all missing ones."""
    results = {}
    for table, required_columns in EXPECTED_COLUMNS.items():
        try:
            df = build_rule_chain(
                ("schema_validation", {"required_columns": required_columns})
            )(read_table(spark, data_dir, table))
        except MissingColumnsError as error:
            schema = "passed boolean, missing_columns string, rows_passed bigint"
            results[table] = create_literal_df(
                spark, [(False, ",".join(error.columns), None)], schema
            )
        else:
            results[table] = df.agg(
                lit(True).alias("passed"),
                lit(None).cast("string").alias("missing_columns"),
                count("*").alias("rows_passed"),
            )
    return _union_with_label("table_name", results)
