"""Keep task sizes bounded as input grows, for jobs that sort or hash their entire input."""

from __future__ import annotations

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from cupel.operators.skew import get_shuffle_partitions
from cupel.session import session_settings
from cupel.sources.workspace import checkpoint

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SPLIT_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
)
_MAX_FILE_PARTITIONS_CONF = "spark.sql.files.maxPartitionNum"
_OPEN_COST_CONF = "spark.sql.files.openCostInBytes"
# High-cardinality data can be up to 30x larger in task memory than in Parquet files.
BYTES_PER_TASK = 16 << 20
# Repetitive rows compress to almost nothing on disk but use as much memory as any other rows.
ROWS_PER_TASK = 500_000


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count for the input size of ``df``, with the session's shuffle partitions as the minimum."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    task_count = 0.0
    for source in map(sources.apply, range(sources.size())):
        size_bytes = int(str(source.stats().sizeInBytes()))
        # Spark reports Long.MaxValue for sources of unknown size and overestimates the size of computed ones.
        if size_bytes < 1 << 62:
            max_tasks = (
                source.rdd().getNumPartitions()
                if source.nodeName() == "LogicalRDD"
                else math.inf
            )
            task_count += min(size_bytes / BYTES_PER_TASK, max_tasks)
    return max(get_shuffle_partitions(df.sparkSession), math.ceil(task_count))


def get_split_size_settings(
    spark: SparkSession, most_bytes: float = math.inf
) -> dict[str, int]:
    """Return settings that cap a task's file or shuffle input at ``BYTES_PER_TASK``, or ``most_bytes`` if lower."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    sizes = {
        name: min(BYTES_PER_TASK, most_bytes, parse_bytes(spark.conf.get(name)))
        for name in _SPLIT_SIZE_CONFS
    }
    # Lift any session limit on the number of splits, or Spark would enlarge them to stay within it.
    return sizes | {_MAX_FILE_PARTITIONS_CONF: (1 << 31) - 1}


def get_min_partition_settings(spark: SparkSession, partitions: int) -> dict[str, int]:
    """Return settings that make shuffles start with at least the given number of ``partitions``."""
    settings = {_SHUFFLE_PARTITIONS_CONF: partitions}
    # AQE ignores spark.sql.shuffle.partitions when initialPartitionNum is set.
    if initial_partitions := spark.conf.get(_INITIAL_PARTITIONS_CONF, None):
        settings[_INITIAL_PARTITIONS_CONF] = max(partitions, int(initial_partitions))
    return settings


def limit_task_bytes(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context in which scans and shuffles of the input of ``df`` scale by task count, not task size."""
    spark = df.sparkSession
    return session_settings(
        spark,
        get_split_size_settings(spark)
        | get_min_partition_settings(spark, estimate_task_count(df)),
    )


def get_max_rows_per_file(spark: SparkSession) -> int:
    """Return the row limit per output file: ``ROWS_PER_TASK``, or the session's limit if lower."""
    limit = int(spark.conf.get("spark.sql.files.maxRecordsPerFile"))
    return limit if 0 < limit < ROWS_PER_TASK else ROWS_PER_TASK


def limit_task_bytes_and_rows(df: DataFrame) -> AbstractContextManager[None]:
    """Like :func:`limit_task_bytes`, but also scale the task count with the row count, regardless of compression.

    This counts ``df`` first, which for Parquet files reads only the footers.
    """
    spark = df.sparkSession
    task_count = df.count() / ROWS_PER_TASK
    if task_count <= 1:
        return limit_task_bytes(df)
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    split_conf = get_split_size_settings(spark, math.ceil(size_bytes / task_count))
    # An open cost of a full split stops Spark from packing files into one task, as some may be far denser than others.
    open_cost_conf = {_OPEN_COST_CONF: BYTES_PER_TASK}
    return session_settings(
        spark,
        split_conf
        | open_cost_conf
        | get_min_partition_settings(
            spark, max(estimate_task_count(df), math.ceil(task_count))
        ),
    )


def compute_report(report: DataFrame) -> DataFrame:
    """Eagerly compute a small ``report`` over large tables, under :func:`limit_task_bytes`."""
    with limit_task_bytes(report):
        return checkpoint(report)
