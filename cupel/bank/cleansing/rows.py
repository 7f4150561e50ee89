"""Deduplication and surrogate key generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cupel.bank.catalog import job
from cupel.bank.feeds import (
    ACCOUNT_UPDATES,
    ACCOUNTS,
    KEEP_LATEST_UPDATE_RULE,
    TRANSACTIONS,
    build_rule_chain,
    read_table,
)


@job
def dedup_whole_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the transactions feed, keeping distinct rows that share an ID."""
    return build_rule_chain(("duplicate_handling", {}))(
        read_table(spark, data_dir, TRANSACTIONS.table)
    )


@job
def dedup_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest update for each account across all deliveries."""
    return build_rule_chain(KEEP_LATEST_UPDATE_RULE)(
        read_table(spark, data_dir, ACCOUNT_UPDATES)
    )


@job
def surrogate_key_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash the account and customer IDs into a surrogate key that is consistent across accounts and their updates."""
    key_columns = ["account_id", "customer_id"]
    add_surrogate_key = build_rule_chain(
        (
            "surrogate_key",
            {"column": "holding_sk", "method": "hash", "keys": key_columns},
        )
    )
    accounts_df, updates_df = (
        add_surrogate_key(
            read_table(spark, data_dir, table).select(
                lit(table).alias("table_name"), *key_columns
            )
        )
        for table in (ACCOUNTS.table, ACCOUNT_UPDATES)
    )
    return accounts_df.union(updates_df)
