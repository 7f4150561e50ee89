"""Summaries by customer, account, channel and campaign segment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    lower,
    trunc,
    when,
)

from cupel.bank.calls import valid_age, subscription_label
from cupel.bank.catalog import job
from cupel.bank.feeds import ACCOUNTS, CUSTOMERS, MARKETING_CALLS, TRANSACTIONS

# Amounts of this magnitude or more are treated as parse errors and excluded.
AMOUNT_LIMIT = 1e12
MONEY_TYPE = "decimal(38,2)"


def rounded_amount() -> Column:
    """Return the transaction amount rounded to cents, or null if it is out of range."""
    return when(F.abs("amount") < AMOUNT_LIMIT, col("amount").cast("decimal(15,2)"))


@job
def customer_overview(
    spark: SparkSession, data_dir: str, silver: str | None = None
) -> DataFrame:
    """Aggregate accounts, transactions and calls into one row per customer.

    Each child table is aggregated before it is joined, so every join is one-to-one.
    """
    txn_stats_df = (
        TRANSACTIONS.silver(spark, data_dir, silver)
        .groupBy("account_id")
        .agg(
            count("*").alias("txn_count"), F.max("txn_timestamp").alias("last_txn_date")
        )
    )
    account_stats_df = (
        ACCOUNTS.silver(spark, data_dir, silver)
        .join(txn_stats_df, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("account_count"),
            count_if(col("status") == "Active").alias("active_accounts"),
            F.sum(when(col("currency") == "USD", col("balance"))).alias("usd_balance"),
            F.sum("txn_count").alias("txn_count"),
            F.max("last_txn_date").alias("last_txn_date"),
        )
    )
    call_stats_df = (
        MARKETING_CALLS.silver(spark, data_dir, silver)
        .groupBy("customer_id")
        .agg(count("*").alias("call_count"), F.max("day_raw").alias("last_call_date"))
    )
    # Only the IDs are needed, so it does not matter which row deduplication keeps for a customer.
    customers_df = (
        CUSTOMERS.silver(spark, data_dir, silver)
        if silver
        else CUSTOMERS.complete(spark, data_dir)
    )
    customer_ids_df = customers_df.select("customer_id").distinct()
    overview_df = customer_ids_df.join(account_stats_df, "customer_id", "left").join(
        call_stats_df, "customer_id", "left"
    )
    return overview_df.fillna(
        0, ["account_count", "active_accounts", "txn_count", "call_count"]
    )


@job
def account_daily_cash_flow(
    spark: SparkSession, data_dir: str, silver: str | None = None
) -> DataFrame:
    """Compute each account's inflow, outflow and running net for every day with transactions, exact to the cent.

    The running sum is over daily totals, so even a heavily skewed account has at most one row per day in the window.
    """
    amount = col("cents")
    daily_totals_df = (
        TRANSACTIONS.silver(spark, data_dir, silver)
        .select(
            "account_id",
            col("txn_timestamp").alias("txn_date"),
            rounded_amount().alias("cents"),
        )
        .groupBy("account_id", "txn_date")
        .agg(
            count_if(amount.isNotNull() & col("txn_date").isNotNull()).alias(
                "txn_count"
            ),
            F.sum(when(amount > 0, amount).otherwise(0))
            .cast(MONEY_TYPE)
            .alias("money_in"),
            F.sum(when(amount < 0, -amount).otherwise(0))
            .cast(MONEY_TYPE)
            .alias("money_out"),
        )
        # Filtering before the aggregation would make Spark parse every date and amount twice.
        .filter(col("txn_count") > 0)
    )
    running_window = (
        Window.partitionBy("account_id")
        .orderBy("txn_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_totals_df.withColumn(
        "running_net",
        F.sum(col("money_in") - col("money_out")).over(running_window).cast(MONEY_TYPE),
    )


@job
def channel_monthly_totals(
    spark: SparkSession, data_dir: str, silver: str | None = None
) -> DataFrame:
    """Report monthly transaction count, active accounts and volume by channel and transaction type."""
    month = trunc("txn_timestamp", "month").alias("month_start")
    channel = lower("channel_raw").alias("channel")
    return (
        TRANSACTIONS.silver(spark, data_dir, silver)
        .groupBy(month, channel, "txn_type")
        .agg(
            count("*").alias("txn_count"),
            count_distinct("account_id").alias("account_count"),
            F.sum(F.abs("amount")).alias("volume"),
        )
    )


@job
def campaign_response_by_segment(
    spark: SparkSession, data_dir: str, silver: str | None = None
) -> DataFrame:
    """Report the conversion rate of marketing calls by job and ten-year age band; band -1 means unknown age."""
    age = valid_age()
    return (
        MARKETING_CALLS.silver(spark, data_dir, silver)
        .groupBy(
            lower("job_raw").alias("job"),
            coalesce(age - age % 10, lit(-1)).alias("age_band"),
        )
        .agg(
            count("*").alias("call_count"),
            count_distinct("customer_id").alias("customer_count"),
            count(subscription_label()).alias("answered_count"),
            avg(subscription_label()).alias("yes_rate"),
        )
    )
