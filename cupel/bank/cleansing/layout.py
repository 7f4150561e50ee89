"""Schema transformations: renaming columns, flattening nested data and adding missing columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.bank.catalog import job
from cupel.bank.feeds import (
    ACCOUNTS,
    LOAN_APPLICATIONS,
    Rule,
    build_rule_chain,
    filled,
    read_table,
)
from cupel.bank.standards import UNKNOWN_LOCALE


def _clean_loan_applications(
    spark: SparkSession, data_dir: str, columns: list[str], *rules: Rule
) -> DataFrame:
    return build_rule_chain(*rules)(
        read_table(spark, data_dir, LOAN_APPLICATIONS).select(
            "application_id", *columns
        )
    )


@job
def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the account columns by applying the accumulated history of renames in order."""
    renames = {
        "balance_raw": "amount",
        "amount": "balance_text",
        "branch_raw": "branch",
        "status_raw": "status_text",
        "customer_id": "owner_id",
    }
    return build_rule_chain(("rename_columns", {"mapping": renames}))(
        read_table(spark, data_dir, ACCOUNTS.table)
    )


@job
def flatten_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the applicant struct of each loan application into top-level columns."""
    return _clean_loan_applications(
        spark,
        data_dir,
        ["applicant", "customer_id", "submitted_at"],
        ("flatten_json", {}),
    )


@job
def flatten_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode loan applications to one row per tag, pledge and lien, keeping applications that have none."""
    return _clean_loan_applications(
        spark, data_dir, ["tags", "pledges", "attrs"], ("flatten_json", {})
    )


@job
def default_absent_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform loan applications to a wider schema by adding missing columns with default values."""
    defaults = {
        "tier": "basic",
        "risk_band": 0,
        "city": "unknown",
        "customer_id": "none",
        "remarks": "none",
    }
    column_specs = [
        {"name": name, "default": default} for name, default in defaults.items()
    ]
    conformed_df = build_rule_chain(("json_key_default", {"columns": column_specs}))(
        read_table(spark, data_dir, LOAN_APPLICATIONS)
    )
    return conformed_df.select(
        "application_id", "customer_id", "remarks", "tier", "risk_band", "city"
    )


@job
def empty_collections_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert empty arrays and maps in loan applications to null, so missing data is represented consistently."""
    collection_columns = ["tags", "pledges", "attrs"]
    # Only some versions of the application form include guarantors.
    rule = "array_size_validation", {"columns": [*collection_columns, "guarantors"]}
    return _clean_loan_applications(spark, data_dir, collection_columns, rule)


@job
def json_text_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each applicant's device JSON into typed columns, flagging malformed documents."""
    parse_config = {
        "column": "device_json",
        "schema": "os string, locale string, screen struct<width: int, height: int>",
        "prefix": "device",
        "valid_column": "is_valid",
    }
    rules = ("parse_json", parse_config), filled(device_locale=UNKNOWN_LOCALE)
    return _clean_loan_applications(spark, data_dir, ["device_json"], *rules).drop(
        "device_json"
    )
