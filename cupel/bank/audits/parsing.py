"""Audits of the configured formats, patterns and mappings against the actual feed data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from cupel.bank import standards
from cupel.bank.catalog import job
from cupel.bank.feeds import (
    ACCOUNTS,
    CODE_MAPPINGS,
    TRANSACTIONS,
    build_rule_chain,
    read_table,
    read_raw_codes,
)
from cupel.functions import code_of, parse_number
from cupel.operators.dictionary import audit_dictionary
from cupel.plans.preview import preview_rules
from cupel.quality.effects import count_effects
from cupel.quality.formats import (
    count_date_formats,
    count_unknown_codes,
    detect_parse_risk,
)


@job
def date_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transaction timestamps parsed by each format, and those whose value depends on format order."""
    transactions_df = read_table(spark, data_dir, TRANSACTIONS.table)
    return count_date_formats(
        transactions_df, "txn_timestamp_raw", standards.POSTING_TIME_FORMATS
    )


@job
def numeric_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List transaction amounts that fail to parse or are likely misparsed, such as parentheses and decimal commas."""
    raw_amount = col("amount_raw")
    return (
        read_table(spark, data_dir, TRANSACTIONS.table)
        .select("txn_id", raw_amount, parse_number(raw_amount).alias("amount"))
        .withColumn("hazard", detect_parse_risk(raw_amount, col("amount")))
        .filter(col("hazard").isNotNull())
    )


@job
def unmapped_code_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmapped status, currency and type codes so that they can be added to the mappings."""
    account_mappings = {
        "status_raw": standards.ACCOUNT_STATUSES,
        "currency_raw": standards.CURRENCIES,
    }
    transaction_mappings = {"txn_type_raw": standards.POSTING_TYPES}
    unmapped_df = count_unknown_codes(
        read_table(spark, data_dir, ACCOUNTS.table), account_mappings
    )
    return unmapped_df.union(
        count_unknown_codes(
            read_table(spark, data_dir, TRANSACTIONS.table), transaction_mappings
        )
    )


@job
def code_dictionary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows mapped by each code dictionary entry, and flag unreachable entries."""
    return audit_dictionary(
        read_raw_codes(spark, data_dir),
        "text",
        read_table(spark, data_dir, CODE_MAPPINGS),
    )


@job
def transaction_rules_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the configured transaction rules, showing which ones drop rows or null out values."""
    return preview_rules(
        read_table(spark, data_dir, TRANSACTIONS.table),
        build_rule_chain(*TRANSACTIONS.rules()),
    )


@job
def rule_impact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the account rows that each rule changes, nulls or drops, to review the rules before a release."""
    source_values = struct(*ACCOUNTS.columns)
    accounts_df = ACCOUNTS.standardize(
        ACCOUNTS.landed(spark, data_dir).withColumn("as_landed", source_values)
    )
    uncapped_balance = parse_number(col("balance_clean"))
    min_balance, max_balance = standards.BALANCE_RANGE
    return count_effects(
        accounts_df,
        {
            "trimmed": source_values != col("as_landed"),
            "balance_stripped": col("balance_clean") != col("balance_raw"),
            "balance_unparsed": col("balance_raw").isNotNull()
            & col("balance").isNull(),
            "date_unparsed": col("opened_date_raw").isNotNull()
            & col("opened_date").isNull(),
            "status_mapped": code_of(col("status_raw")).isin(
                *standards.ACCOUNT_STATUSES
            ),
            "currency_mapped": code_of(col("currency_raw")).isin(*standards.CURRENCIES),
            "currency_filled": col("currency_raw").isNull()
            & col("currency").isNotNull(),
            "capped_low": uncapped_balance < min_balance,
            "capped_high": uncapped_balance > max_balance,
            "missing_id": col("account_id").isNull() | col("customer_id").isNull(),
        },
    )
