"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from cupel.operators.skew import HOT_KEY_MIN_ROWS_CONF
from cupel.session import session_settings, start_local_session
from cupel.sources import tasks
from cupel.sources.workspace import CHECKPOINT_DIR_CONF, Workspace
from tests.support import assert_plan_scales


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    if active_session := SparkSession.getActiveSession():
        return active_session
    settings = {
        CHECKPOINT_DIR_CONF: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # Tests are too short to benefit from the JVM's optimizing (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    return start_local_session("tests", cores=4, settings=settings)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the bank tables at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def workspace(spark: SparkSession) -> Workspace:
    return Workspace.create(spark, "test")


@pytest.fixture(params=["ansi", "lenient"])
def either_sql_mode(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[None]:
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param == "ansi"}):
        yield


@pytest.fixture
def as_at_scale(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths by lowering the hot-key threshold and disabling automatic broadcast joins."""
    with session_settings(
        spark, {HOT_KEY_MIN_ROWS_CONF: 20, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield


@pytest.fixture(params=["small", "at_scale"])
def either_scale(request: pytest.FixtureRequest) -> None:
    if request.param == "at_scale":
        request.getfixturevalue("as_at_scale")


@pytest.fixture
def tiny_tasks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the target bytes per task so that a few hundred kilobytes of input is split into many tasks."""
    monkeypatch.setattr(tasks, "BYTES_PER_TASK", 16 << 10)


@pytest.fixture
def task_rows(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[int]:
    """Lower the target rows per task, and stop AQE from coalescing partitions just to reach its minimum size."""
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 500)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": 1}
    ):
        yield tasks.ROWS_PER_TASK


@pytest.fixture
def checked_writes(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> None:
    """Check the plan of every written or checkpointed DataFrame, since a job's result is often just a table scan."""

    def with_plan_check(method: Callable) -> Callable:
        def wrapper(instance: object, *args: object, **kwargs: object) -> object:
            assert_plan_scales(
                instance._df if isinstance(instance, DataFrameWriter) else instance
            )
            return method(instance, *args, **kwargs)

        return wrapper

    methods = {
        DataFrameWriter: ["parquet", "saveAsTable", "insertInto"],
        type(spark.range(0)): ["checkpoint"],
    }
    for cls, names in methods.items():
        for name in names:
            monkeypatch.setattr(cls, name, with_plan_check(getattr(cls, name)))
