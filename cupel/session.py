"""SparkSession helpers for the CLI and tests. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def start_session(
    app_name: str = "cupel",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a UTC session with the Spark UI disabled. ``master`` defaults to that of ``spark-submit`` or Spark."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # A streaming merge would otherwise leave a checkpoint behind for every micro-batch.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording the Python call site of every expression triples the time it takes to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def start_local_session(
    app_name: str = "cupel", cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with minimal logging and one shuffle partition per core."""
    local_defaults = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return start_session(
        app_name, f"local[{cores}]", {**local_defaults, **(settings or {})}
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
