"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from cupel.session import session_settings
from cupel.sources.workspace import unique_name

UUID_PATTERN = "[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"


def make_arrow_table(rows: Iterable[Sequence[object]], schema: str) -> pa.Table:
    """Build an Arrow table from ``rows`` using the Spark DDL ``schema``."""
    struct_type = DataType.fromDDL(schema)
    return pa.Table.from_pylist(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct_type),
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from ``rows`` without starting Python workers."""
    return spark.createDataFrame(
        make_arrow_table(rows, schema), DataType.fromDDL(schema)
    )


def write_files(directory: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write ``files``, a mapping of file names to lines, into ``directory`` and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def add_parquet_file(
    directory: Path, rows: Iterable[Sequence[object]], schema: str
) -> None:
    """Write ``rows`` to a new Parquet file in ``directory``."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema),
        directory / f"{len(list(directory.iterdir()))}.parquet",
    )


def evaluate(
    spark: SparkSession,
    expression: Column,
    values: Sequence[object],
    type_name: str = "string",
) -> list:
    """Evaluate ``expression`` for each of ``values``, supplied in a column named ``value``."""
    df = make_df(spark, [(value,) for value in values], f"value {type_name}")
    return [row[0] for row in df.select(expression).collect()]


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect the rows of ``df`` as tuples, sorted with nulls first."""
    return sort_nulls_first(tuple(row) for row in df.collect())


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Return ``rows`` sorted with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def assert_plan_scales(df: DataFrame) -> None:
    """Assert that the plan of ``df`` has no Python operators, Cartesian products or nested loop joins."""
    assert not re.findall(
        "Python|InPandas|InArrow|CartesianProduct|BroadcastNestedLoopJoin",
        get_physical_plan(df),
    )


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition of ``df``, using 32 shuffle partitions."""
    settings = {"spark.sql.shuffle.partitions": 32, "spark.sql.adaptive.enabled": False}
    with session_settings(df.sparkSession, settings):
        partition_sizes = Counter(
            row[-1] for row in df.select("*", spark_partition_id()).collect()
        )
    return max(partition_sizes.values()) / partition_sizes.total()


@contextmanager
def _capture_stages(spark: SparkSession) -> Iterator[list]:
    """Capture Spark's status data for each stage run in the block. The yielded list is populated on exit."""
    spark_context = spark.sparkContext
    tag = unique_name("watched")
    stages = []
    spark_context.addJobTag(tag)
    try:
        yield stages
    finally:
        spark_context.removeJobTag(tag)
    jvm_context = spark_context._jsc.sc()
    tracker = spark_context.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in jvm_context.statusTracker().getJobIdsForTag(tag)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages += map(
        jvm_context.statusStore().lastStageAttempt,
        filter(tracker.getStageInfo, sorted(stage_ids)),
    )


@contextmanager
def shuffles_of(spark: SparkSession) -> Iterator[list[tuple[int, int]]]:
    """Capture the task count and shuffle records read for each stage in the block that reads a shuffle.

    AQE partition coalescing is disabled within the block. The yielded list is populated on exit.
    """
    shuffle_stats = []
    with _capture_stages(spark) as stages, session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        yield shuffle_stats
    shuffle_stats += [
        (stage.numTasks(), stage.shuffleReadRecords())
        for stage in stages
        if stage.shuffleReadRecords()
    ]


@contextmanager
def shuffled_per_task(spark: SparkSession) -> Iterator[list[int]]:
    """Capture the shuffle read and write record counts of each task in the block. The yielded list is populated on exit."""
    record_counts = []
    status_store = spark.sparkContext._jsc.sc().statusStore()
    with _capture_stages(spark) as stages:
        yield record_counts
    for stage in stages:
        tasks = status_store.taskList(
            stage.stageId(), stage.attemptId(), stage.numTasks()
        )
        for metrics in (
            tasks.apply(index).taskMetrics().get() for index in range(tasks.size())
        ):
            record_counts += [
                metrics.shuffleReadMetrics().recordsRead(),
                metrics.shuffleWriteMetrics().recordsWritten(),
            ]


def run_duckdb_sql(query: str, data_dir: str) -> pa.Table:
    """Run ``query`` in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(query))


def assert_matches_sql(
    df: DataFrame, query: str, data_dir: str, ignored_columns: Sequence[str] = ()
) -> None:
    """Assert that ``df``, excluding ``ignored_columns``, has the same columns and rows as the DuckDB result of ``query``."""
    expected = run_duckdb_sql(query, data_dir)
    actual = df.drop(*ignored_columns).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by their non-float columns first, since floating-point sums may differ in their last digits."""

    def sort_key(row: tuple) -> tuple:
        floats = [
            math.inf if math.isnan(value) else value
            for value in row
            if isinstance(value, float)
        ]
        return (
            repr(
                [
                    math.isnan(value) if isinstance(value, float) else value
                    for value in row
                ]
            ),
            floats,
        )

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(found: object, wanted: object) -> bool:
    if type(found) is not type(wanted):
        return False
    if isinstance(found, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    if isinstance(found, dict):
        return _values_match(list(found.items()), list(wanted.items()))
    if isinstance(found, list | tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    return found == wanted
