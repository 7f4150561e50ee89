"""The daily pipeline that loads the bank's CSV feeds through bronze to silver."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, every, lit

from cupel.bank.feeds import ACCOUNTS, FEEDS, Feed
from cupel.bank.standards import COMPRESSION
from cupel.errors import AssetError, ConfigError
from cupel.functions import snake_name
from cupel.operators.skew import salted_left_join
from cupel.plans.bronze import AUDIT_COLUMNS, SOURCE_FILE, SOURCE_TS
from cupel.plans.chain import build_rule_entries
from cupel.plans.config import Settings
from cupel.plans.erasure import erase
from cupel.plans.pipeline import run_pipeline
from cupel.plans.report import measure_outputs
from cupel.sources.files import CSV_QUOTE_ESCAPE_OPTIONS
from cupel.sources.tasks import compute_report
from cupel.sources.workspace import Workspace, checkpoint

logger = logging.getLogger(__name__)

# The feeds escape quotes by doubling them, so a backslash is a literal character.
CSV_OPTIONS = {"header": True, **CSV_QUOTE_ESCAPE_OPTIONS}
FULL_AUDIT = {"add_ingest_ts": True, "add_batch_id": True, "add_source_file": True}
# Files are ordered by modification time, then by path.
DELIVERY_ORDER = [SOURCE_TS, SOURCE_FILE]


def build_bronze_settings(feed: Feed, source_path: str, target_path: str) -> Settings:
    """Return the settings of a bronze asset that ingests a feed's CSV files as strings, with all audit columns."""
    return {
        "source_path": source_path,
        "target_path": target_path,
        "options": {**CSV_OPTIONS, "infer_schema": False},
        "columns": feed.columns,
        "transformations": {
            "normalize_column_names": "snake_case",
            "metadata": FULL_AUDIT,
        },
    }


def build_daily_config(
    landing_dir: str,
    workspace: Workspace,
    feeds: Sequence[Feed] = FEEDS,
    incremental: bool = False,
) -> dict:
    """Build the config that loads each ``landing_dir/<feed>`` into a bronze directory and silver table of that name.

    A full refresh rebuilds both layers from all files. An ``incremental`` run appends only new files to bronze and
    merges their rows into silver, where each id keeps the row from the latest file containing it, regardless of how
    the files were split across runs and batches. Do not mix the two modes in one workspace.
    """
    database = workspace.database()
    assets = {"bronze": [], "silver": []}
    for feed in feeds:
        common_settings = {"name": feed.name, "id_column": feed.key}
        bronze_path = workspace.path("bronze", feed.name)
        rules = build_rule_entries(
            *feed.rules("hash", DELIVERY_ORDER) if incremental else feed.rules()
        )
        bronze = common_settings | build_bronze_settings(
            feed, f"{landing_dir}/{feed.name}", bronze_path
        )
        silver = common_settings | {
            "source_path": bronze_path,
            "target_table": f"{database}.{feed.name}",
            "transformations": rules,
        }
        if incremental:
            bronze_progress, silver_progress = (
                {"progress_path": workspace.path("progress", layer, feed.name)}
                for layer in assets
            )
            sequence_columns = [feed.silver_name(name) for name in DELIVERY_ORDER]
            merge_options = {
                "keys": [feed.key],
                "sequence_by": sequence_columns,
                "unique_deliveries": True,
            }
            bronze["transformations"]["metadata"] = FULL_AUDIT | {"add_source_ts": True}
            bronze |= {"incremental": bronze_progress, "write_mode": "append"}
            silver |= {
                "incremental": silver_progress,
                "write_mode": "merge",
                "merge": merge_options,
            }
        assets["bronze"].append(bronze | {"compression": COMPRESSION})
        assets["silver"].append(silver | {"compression": COMPRESSION})
    return {"execution": {"order": ["bronze", "silver"]}, "assets": assets}


def load_all_feeds(
    spark: SparkSession, config: Settings, journal_path: str | None = None
) -> DataFrame:
    """Run the pipeline in ``config`` and report the row count and distinct id count of each asset's output."""
    run_pipeline(spark, config, journal_path)
    return compute_report(measure_outputs(spark, config).drop("is_written"))


def load_with_restarts(
    spark: SparkSession, configs: Iterable[Settings], journal_path: str
) -> DataFrame:
    """Run each config version in ``configs`` until one succeeds, resuming from the previous point of failure.

    Returns the output metrics after each ``attempt``. If every attempt fails, the last error is raised.
    """
    reports = []
    last_error = ConfigError("there is no configuration to run")
    for attempt, config in enumerate(configs, start=1):
        try:
            run_pipeline(spark, config, journal_path)
            last_error = None
        except AssetError as error:
            logger.warning("attempt %d stopped: %s", attempt, error)
            last_error = error
        metrics = measure_outputs(spark, config).withColumn("attempt", lit(attempt))
        # Materialize the counts before the next attempt modifies the outputs.
        reports.append(
            checkpoint(
                metrics.select("attempt", "layer", "dataset", "is_written", "row_count")
            )
        )
        if last_error is None:
            return reduce(DataFrame.union, reports)
    raise last_error


def load_feed(
    feed: Feed, landing_dir: str, workspace: Workspace, incremental: bool = False
) -> DataFrame:
    """Load one feed's CSV files under ``landing_dir`` into silver and return the table without audit columns."""
    *_, silver_result = run_pipeline(
        workspace.spark, build_daily_config(landing_dir, workspace, [feed], incremental)
    )
    return silver_result.asset.output(workspace.spark).drop(
        *AUDIT_COLUMNS, *map(snake_name, AUDIT_COLUMNS)
    )


def erase_former_customers(workspace: Workspace, journal_path: str) -> DataFrame:
    """Erase from the daily pipeline's outputs all rows of customers who have accounts but only closed ones.

    The CSV files in the landing zone are not modified, so make sure the sources stop sending these customers first.
    """

    def find_former_customer_keys() -> dict[str, DataFrame]:
        accounts = workspace.spark.table(workspace.table(ACCOUNTS.name)).select(
            "account_id", "customer_id", "status"
        )
        customer_status = accounts.groupBy("customer_id").agg(
            every(col("status").eqNullSafe("Closed")).alias("has_left")
        )
        accounts_to_erase = checkpoint(
            salted_left_join(accounts, customer_status, ["customer_id"]).filter(
                "has_left"
            )
        )
        return {
            name: accounts_to_erase.select(name)
            for name in ("customer_id", "account_id")
        }

    return erase(
        build_daily_config("", workspace),
        replace(workspace, root=journal_path),
        find_former_customer_keys,
    )
