"""Full loads of silver tables from the bank's Parquet exports."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel.bank import standards
from cupel.bank.catalog import job
from cupel.bank.feeds import (
    ACCOUNTS,
    CARD_SETTLEMENTS,
    CUSTOMERS,
    LOAN_APPLICATIONS,
    MARKETING_CALLS,
    TRANSACTIONS,
    capped,
    build_rule_chain,
    filled,
    read_table,
    get_table_path,
)
from cupel.bank.loads.landing import TIMESTAMP_AND_BATCH_AUDIT, build_parquet_source
from cupel.errors import SchemaMismatchError
from cupel.operators.schema import validate_schema
from cupel.operators.skew import find_hot_keys, salted_left_join
from cupel.plans.bronze import BronzeAsset
from cupel.plans.silver import SilverAsset
from cupel.sources.literals import create_literal_df
from cupel.sources.tables import save_table
from cupel.sources.workspace import Workspace

# The schema contract that the finance team's reports depend on.
SETTLED_AMOUNTS_SCHEMA = {
    "settlement_id": "bigint",
    "account_id": "string",
    "gross_amount": "double",
}


def append_settled_amounts(
    spark: SparkSession, deliveries: Iterable[DataFrame], table: str
) -> DataFrame:
    """Append each delivery that exactly matches the declared schema to ``table`` and reject the others.

    Returns one row per ``attempt`` with whether it was ``accepted``, each ``problem`` and its ``column_name``
    (comma-separated if there are several), and the table's resulting row count in ``rows_after``.
    """
    results = []
    for attempt, delivery in enumerate(deliveries, start=1):
        problem_kinds = problem_columns = None
        try:
            save_table(
                validate_schema(delivery, SETTLED_AMOUNTS_SCHEMA), table, "append"
            )
        except SchemaMismatchError as error:
            problem_kinds = ",".join(problem.kind for problem in error.problems)
            problem_columns = ",".join(problem.column for problem in error.problems)
        rows_after = (
            spark.table(table).count() if spark.catalog.tableExists(table) else 0
        )
        results.append(
            (attempt, problem_kinds is None, problem_kinds, problem_columns, rows_after)
        )
    schema = "attempt int, accepted boolean, problem string, column_name string, rows_after bigint"
    return create_literal_df(spark, results, schema)


@job
def silver_refine_settlements(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Load the card settlements into silver, handling nulls, deduplicating rows and capping outliers."""
    workspace = workspace or Workspace.create(spark, "settlements")
    asset = SilverAsset(
        get_table_path(data_dir, CARD_SETTLEMENTS),
        workspace.table("settlements"),
        rules=build_rule_chain(
            (
                "schema_validation",
                {"required_columns": ["settlement_id", "account_id", "gross_amount"]},
            ),
            ("null_handling", {"drop_if_null": ["account_id", "gross_amount"]}),
            ("duplicate_handling", {"unique_keys": ["settlement_id"]}),
            filled(merchant_name=standards.UNKNOWN, fx_rate=1),
            capped(
                fx_rate=standards.FX_RATE_RANGE,
                gross_amount=standards.SETTLED_AMOUNT_RANGE,
            ),
        ),
    )
    asset.run(spark)
    return asset.output(spark)


@job
def transactions_repeatable_rebuild(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Rebuild silver transactions with hashed surrogate keys, so downstream references stay valid across reruns."""
    workspace = workspace or Workspace.create(spark, "rebuild")
    asset = SilverAsset(
        get_table_path(data_dir, TRANSACTIONS.table),
        workspace.table(TRANSACTIONS.name),
        rules=build_rule_chain(*TRANSACTIONS.rules(key_method="hash")),
    )
    asset.run(spark)
    return asset.output(spark)


@job
def silver_overwrite_new_schema(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Publish the marketing calls without rules, then overwrite the table using rules that change its schema."""
    workspace = workspace or Workspace.create(spark, "redeploy")
    original_asset = SilverAsset(
        get_table_path(data_dir, MARKETING_CALLS.table),
        workspace.table("campaign_calls"),
    )
    new_rules = build_rule_chain(
        (
            "parse_numeric",
            {
                "columns": [
                    {"name": "balance_raw", "out": "balance_raw", "cast_type": "double"}
                ]
            },
        ),
        ("rename_columns", {"mapping": {"job_raw": "job"}}),
        ("json_key_default", {"columns": [{"name": "campaign", "default": "general"}]}),
    )
    updated_asset = replace(original_asset, rules=new_rules)
    original_asset.run(spark)
    updated_asset.run(spark)
    return updated_asset.output(spark)


@job
def applications_nested_to_silver(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Ingest the nested loan applications into bronze and flatten them into one silver row per pledge and lien."""
    workspace = workspace or Workspace.create(spark, "collateral")
    bronze = BronzeAsset(
        build_parquet_source(data_dir, LOAN_APPLICATIONS),
        workspace.path("bronze", LOAN_APPLICATIONS),
        audit=TIMESTAMP_AND_BATCH_AUDIT,
    )
    pledge_class_spec = {
        "name": "pledges_kind",
        "out": "pledge_class",
        "mapping": standards.COLLATERAL_CLASSES,
    }
    silver = SilverAsset(
        bronze.target,
        workspace.table("collateral"),
        rules=build_rule_chain(
            (
                "schema_validation",
                {"required_columns": ["application_id", "customer_id", "pledges"]},
            ),
            (
                "select_columns",
                {"columns": ["application_id", "customer_id", "applicant", "pledges"]},
            ),
            ("array_size_validation", {"columns": ["pledges"]}),
            ("null_handling", {"drop_if_null": ["customer_id", "pledges"]}),
            ("flatten_json", {}),
            ("normalize_status", {"columns": [pledge_class_spec]}),
            filled(pledge_class=standards.UNKNOWN),
            capped(pledges_worth=standards.COLLATERAL_VALUE_RANGE),
            ("json_key_default", {"columns": [{"name": "currency", "default": "USD"}]}),
            ("surrogate_key", {"column": "row_sk"}),
        ),
    )
    bronze.run(spark)
    silver.run(spark)
    return silver.output(spark).select(
        "application_id",
        "customer_id",
        "applicant_full_name",
        "applicant_address_city",
        "pledge_class",
        "pledges_worth",
        "pledges_liens",
        "currency",
        "row_sk",
    )


@job
def transactions_attach_keys(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Load a transaction fact table with the persisted surrogate keys of each row's account and customer."""
    workspace = workspace or Workspace.create(spark, "facts")
    accounts, customers = (
        save_table(feed.silver(spark, data_dir), workspace.table(feed.name))
        for feed in (ACCOUNTS, CUSTOMERS)
    )
    # Join customers to accounts first, so the transactions are joined only once.
    dimension_keys = salted_left_join(
        accounts.select("account_id", "customer_id", "account_sk"),
        customers.select("customer_id", "customer_sk"),
        ["customer_id"],
    )
    postings = TRANSACTIONS.silver(spark, data_dir).select(
        "txn_id", "account_id", "amount", "txn_timestamp"
    )
    hot_keys = find_hot_keys(
        read_table(spark, data_dir, TRANSACTIONS.table), ["account_id"]
    )
    facts = salted_left_join(
        postings, dimension_keys, ["account_id"], hot=hot_keys
    ).withColumns(
        {
            "has_account": col("account_sk").isNotNull(),
            "has_customer": col("customer_sk").isNotNull(),
        }
    )
    return save_table(facts, workspace.table("transaction_facts")).select(
        "txn_id",
        "account_id",
        "customer_id",
        "has_account",
        "has_customer",
        "account_sk",
        "customer_sk",
    )
