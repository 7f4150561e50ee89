"""The bank's streaming loads. Each watches a directory for new files and returns its active query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnan, lit
from pyspark.sql.streaming import StreamingQuery

from cupel.bank import standards
from cupel.bank.feeds import (
    ACCOUNTS,
    LATEST_UPDATE_RULES,
    TRANSACTIONS,
    UPDATE_ORDER,
    build_rule_chain,
)
from cupel.bank.loads.increments import ACCOUNT_VALUE_COLUMNS
from cupel.bank.loads.medallion import build_bronze_settings
from cupel.operators.skew import salted_left_join
from cupel.plans.bronze import BronzeAsset
from cupel.plans.silver import SilverAsset
from cupel.quality.quarantine import REASONS, ROUTE, QuarantineSink, route_rows
from cupel.sources.files import FileSource
from cupel.sources.keyed import KeyedTable
from cupel.sources.workspace import Workspace
from cupel.streaming.assets import stream_bronze, stream_silver
from cupel.streaming.monitors import stream_counts, stream_with_quarantine
from cupel.streaming.pace import Pace

POSTING_SCHEMA = ", ".join(f"{name} string" for name in TRANSACTIONS.columns)
ACCOUNT_SCHEMA = ", ".join(f"{name} string" for name in ACCOUNTS.columns)
UPDATE_SCHEMA = f"record_id bigint, changed_at timestamp_ntz, {ACCOUNT_SCHEMA}"
SETTLEMENT_SCHEMA = "txn_id string, account_id string, gross_amount double, fx_rate double, settled_at timestamp_ntz"


def land_postings(
    spark: SparkSession, source: str, bronze: str, pace: Pace
) -> StreamingQuery:
    """Ingest each new ledger CSV file into the ``bronze`` directory exactly once."""
    asset = BronzeAsset.from_settings(
        **build_bronze_settings(TRANSACTIONS, source, bronze), write_mode="append"
    )
    return stream_bronze(spark, asset, pace)


def refine_postings(
    spark: SparkSession, source: str, table: str, pace: Pace
) -> StreamingQuery:
    """Clean incoming postings into ``table``, keeping the first row per id no matter how late duplicates arrive."""
    rules = build_rule_chain(*TRANSACTIONS.rules())
    keyed_table = KeyedTable(table, ["txn_id"], unique_deliveries=True)
    asset = SilverAsset(
        source, table, rules=rules, write_mode="insert_new", keyed=keyed_table
    )
    return stream_silver(spark, asset, POSTING_SCHEMA, pace)


def upsert_accounts(
    spark: SparkSession, source: str, table: str, pace: Pace
) -> StreamingQuery:
    """Upsert each account's latest state into ``table``, tolerating out-of-order and duplicate updates."""
    select_rule = "select_columns", {
        "columns": ["account_id", *ACCOUNT_VALUE_COLUMNS, *UPDATE_ORDER]
    }
    rules = build_rule_chain(*LATEST_UPDATE_RULES, select_rule)
    keyed_table = KeyedTable(
        table, ["account_id"], sequence_by=UPDATE_ORDER, unique_deliveries=True
    )
    asset = SilverAsset(
        source, table, rules=rules, write_mode="merge", keyed=keyed_table
    )
    return stream_silver(spark, asset, UPDATE_SCHEMA, pace)


def monitor_settlements(
    spark: SparkSession, source: str, table: str, pace: Pace
) -> StreamingQuery:
    """Maintain counts of incoming rows and data quality failures per settlement date in ``table``."""
    stream_df = FileSource(source, "parquet").stream(
        spark, SETTLEMENT_SCHEMA, pace.files_per_batch
    )
    count_conditions = {
        "row_count": lit(True),
        "missing_id_rows": col("txn_id").isNull() | col("account_id").isNull(),
        "bad_amount_rows": col("gross_amount").isNull() | isnan("gross_amount"),
        "outlier_rate_rows": ~col("fx_rate").between(*standards.FX_RATE_RANGE),
    }
    dated_df = stream_df.withColumn("settled_on", col("settled_at").cast("date"))
    return stream_counts(
        dated_df,
        count_conditions,
        KeyedTable(table, ["settled_on"], unique_deliveries=True, shards=1),
        pace,
    )


def check_postings(
    accounts: DataFrame, source: str, outputs: QuarantineSink, pace: Pace
) -> StreamingQuery:
    """Accept incoming postings for known accounts and quarantine the rest.

    ``accounts`` holds raw account rows; an account is known if it would reach silver when the query starts. The known
    ids are bucketed once, so only the micro-batch side of the lookup is shuffled.
    """
    spark = accounts.sparkSession
    account_ids = (
        build_rule_chain(ACCOUNTS.drop_incomplete)(accounts)
        .select("account_id")
        .distinct()
    )
    known_accounts = KeyedTable(
        Workspace.create(spark, "known").table("accounts"),
        ["account_id"],
        unique_deliveries=True,
    )
    known_accounts.insert_new(account_ids)

    def validate_batch(batch_df: DataFrame) -> DataFrame:
        landed_df = build_rule_chain(TRANSACTIONS.as_landed)(batch_df)
        postings = salted_left_join(
            landed_df,
            known_accounts.find(landed_df).withColumn("is_known", lit(True)),
            ["account_id"],
        )
        is_missing_id = col("txn_id").isNull() | col("account_id").isNull()
        failure_conditions = {
            "missing_id": is_missing_id,
            "unknown_account": ~is_missing_id & col("is_known").isNull(),
        }
        return route_rows(TRANSACTIONS.standardize(postings), failure_conditions).drop(
            "is_known"
        )

    stream_df = FileSource(source, "parquet").stream(
        spark, POSTING_SCHEMA, pace.files_per_batch
    )
    return stream_with_quarantine(stream_df, validate_batch, outputs, pace)


def read_checked_postings(spark: SparkSession, outputs: QuarantineSink) -> DataFrame:
    """Read all postings written by :func:`check_postings`, with ``route`` set to the failure reason or ``accepted``."""
    schema = f"txn_id string, account_id string, amount double, txn_timestamp date, {REASONS} string, {ROUTE} string"
    return (
        outputs.read(spark, schema)
        .withColumn(ROUTE, coalesce(REASONS, ROUTE))
        .drop(REASONS)
    )
