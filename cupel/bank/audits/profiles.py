"""Data profiling of the raw feeds, used to choose their cleansing rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.bank.catalog import job
from cupel.bank.feeds import (
    ACCOUNT_UPDATES,
    ACCOUNTS,
    CUSTOMERS,
    FEEDS,
    TRANSACTIONS,
    read_table,
)
from cupel.quality import profile
from cupel.quality.drift import measure_drift


def _read_raw_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {feed.table: read_table(spark, data_dir, feed.table) for feed in FEEDS}


def _read_raw_columns(
    spark: SparkSession, data_dir: str, columns: dict[str, list[str]]
) -> dict[str, DataFrame]:
    return {
        table: read_table(spark, data_dir, table).select(*names)
        for table, names in columns.items()
    }


@job
def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, blank, padded, non-ASCII and distinct values of every raw column."""
    return profile.profile_columns(_read_raw_feeds(spark, data_dir))


@job
def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every raw column, to identify candidate keys and categorical columns cheaply."""
    return profile.estimate_distinct(_read_raw_feeds(spark, data_dir))


@job
def suggest_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a type for every raw column without losing leading zeros, and count the values that fit each type."""
    return profile.suggest_types(_read_raw_feeds(spark, data_dir))


@job
def value_shape_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the value patterns of dates, numbers and phone numbers, to help choose regexes and formats."""
    columns_by_table = {
        CUSTOMERS.table: ["phone_raw", "birth_date_raw"],
        ACCOUNTS.table: ["balance_raw", "opened_date_raw"],
        TRANSACTIONS.table: ["amount_raw", "txn_timestamp_raw"],
    }
    return profile.count_value_patterns(
        _read_raw_columns(spark, data_dir, columns_by_table)
    ).drop("table_name")


@job
def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys, such as high-volume accounts and placeholder contacts, that make up at least 0.5% of a column."""
    columns_by_table = {
        TRANSACTIONS.table: ["account_id"],
        ACCOUNTS.table: ["customer_id"],
        CUSTOMERS.table: ["email_raw", "phone_raw"],
    }
    return profile.find_dominant_values(
        _read_raw_columns(spark, data_dir, columns_by_table), share=0.005
    ).drop("table_name")


@job
def approx_capping_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p01, p50 and p99 amounts per transaction type, to help choose outlier capping bounds."""
    transactions_df = TRANSACTIONS.standardize(TRANSACTIONS.landed(spark, data_dir))
    return profile.estimate_quantiles(
        transactions_df, "amount", ["txn_type"], {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    )


@job
def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in status and currency codes between consecutive deliveries of account updates."""
    return measure_drift(
        read_table(spark, data_dir, ACCOUNT_UPDATES),
        "delivery_no",
        ["status_raw", "currency_raw"],
    )
