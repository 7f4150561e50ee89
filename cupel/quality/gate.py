"""Write-audit-publish: run quality checks on newly built tables and publish only those that pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from cupel.errors import ConfigError
from cupel.functions import column
from cupel.plans.config import Settings, build_from_settings
from cupel.sources.literals import create_literal_df
from cupel.sources.tables import set_table_location, save_table
from cupel.sources.workspace import Workspace, unique_name

_RESULTS_SCHEMA = "dataset string, check_name string, checked_rows long, failed_rows long, passed boolean, published_rows long"
# Check type -> (requires a column, requires a parent).
_CHECK_REQUIREMENTS = {
    "lost_rows": (False, False),
    "null_values": (True, False),
    "orphans": (True, True),
}


class PublishCandidate(NamedTuple):
    """The ``rows`` to publish and the ``source`` DataFrame they were derived from."""

    rows: DataFrame
    source: DataFrame


@dataclass(frozen=True)
class QualityCheck:
    """A check that passes if at most ``limit`` percent of the rows of ``dataset`` fail.

    ``lost_rows`` counts the source rows minus the candidate rows, ``null_values`` the rows where ``column`` is null,
    and ``orphans`` the rows whose ``column`` has no match in the same column of the ``parent`` candidate.
    """

    dataset: str
    check: str
    limit: float
    column: str | None = None
    parent: str | None = None

    def __post_init__(self) -> None:
        if _CHECK_REQUIREMENTS.get(self.check) != (
            bool(self.column),
            bool(self.parent),
        ):
            raise ConfigError(
                "a check is lost_rows, null_values with a column, or orphans with a column and a parent"
            )

    def count(self, candidates: Mapping[str, PublishCandidate]) -> DataFrame:
        """Return a single row with the checked and failed row counts."""
        df, source_df = candidates[self.dataset]
        if self.check == "lost_rows":
            return _added_up(
                _select_check_counts(source_df, 1, 1).union(
                    _select_check_counts(df, 0, -1)
                )
            )
        if self.check == "null_values":
            return _added_up(_select_check_counts(df, 1, column(self.column).isNull()))
        # Aggregate child rows before the join, so a parent key with many children does not cause skew.
        child_counts_df = df.groupBy(column(self.column).alias("id")).count()
        parent_keys_df = (
            candidates[self.parent]
            .rows.select(column(self.column).alias("known"))
            .distinct()
        )
        joined_df = child_counts_df.join(
            parent_keys_df, col("id") == col("known"), "left"
        )
        return _added_up(
            _select_check_counts(
                joined_df, col("count"), when(col("known").isNull(), col("count"))
            )
        )


def write_audit_publish(
    candidates: Mapping[str, PublishCandidate],
    checks: Sequence[Settings],
    workspace: Workspace,
) -> DataFrame:
    """Write each candidate to a staging location, run the configured ``checks``, and publish those that pass them all.

    Publishing points the table ``published_<dataset>`` at the same files that were audited. A dataset that fails keeps
    its previous version and does not block the others. Results are returned and saved as ``publication_checks``.
    """
    spark = workspace.spark
    release = unique_name("release")
    checks = [
        build_from_settings(QualityCheck, settings, f"check {index}")
        for index, settings in enumerate(checks, start=1)
    ]
    if unknown_datasets := {
        name for check in checks for name in (check.dataset, check.parent)
    } - {None, *candidates}:
        raise ConfigError(
            f"checks name datasets that are no candidates: {', '.join(sorted(unknown_datasets))}"
        )
    staged = {
        name: PublishCandidate(workspace.keep(df, f"{release}/{name}"), source_df)
        for name, (df, source_df) in candidates.items()
    }

    count_dfs = [
        check.count(staged).select(lit(index), "*")
        for index, check in enumerate(checks)
    ]
    empty_df = create_literal_df(spark, [], "number int, checked long, failed long")
    results = [
        (
            check.dataset,
            check.check,
            checked,
            failed,
            100 * failed <= check.limit * checked,
        )
        for check, (_, checked, failed) in zip(
            checks, sorted(reduce(DataFrame.union, count_dfs, empty_df).collect())
        )
    ]
    failed_datasets = {dataset for dataset, *_, passed in results if not passed}
    published_counts = {}
    for name in staged:
        table = workspace.table(f"published_{name}")
        if name not in failed_datasets:
            set_table_location(spark, table, workspace.path(release, name))
        published_counts[name] = (
            spark.table(table).count() if spark.catalog.tableExists(table) else None
        )
    report_df = create_literal_df(
        spark,
        [(*result, published_counts[result[0]]) for result in results],
        _RESULTS_SCHEMA,
    )
    return save_table(
        report_df,
        workspace.table("publication_checks"),
        path=workspace.path(release, "publication_checks"),
    )


def _select_check_counts(
    df: DataFrame, checked: Column | int, failed: Column | int
) -> DataFrame:
    return df.select(
        lit(checked).cast("long").alias("checked"),
        lit(failed).cast("long").alias("failed"),
    )


def _added_up(counts_df: DataFrame) -> DataFrame:
    return counts_df.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in counts_df.columns)
    )
