"""Helpers for running this package's functions in Spark's Python workers with low memory usage."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from cupel.llm.text import CHUNK_BYTES, iter_text_chunks

Batches = Iterator[pa.RecordBatch]
Model = TypeVar("Model")

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 << 20
# These functions are glibc-only and fall back to no-ops. The options are M_TRIM_THRESHOLD and M_MMAP_THRESHOLD.
_trim_heap, _tune_heap = (
    getattr(ctypes.pythonapi, name, lambda *_: 0) for name in ("malloc_trim", "mallopt")
)
_MALLOC_OPTIONS = {-1: 128 << 20, -3: 32 << 20}


def prepare_workers(spark: SparkSession) -> None:
    """Configure the session for full documents and add the library to the ``PYTHONPATH`` of local workers.

    Spark holds several off-heap copies of each Arrow batch (64 MB by default), so the batch size is reduced for the
    rest of the session unless it was set explicitly. On a cluster, the library must already be installed.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    sc = spark.sparkContext
    project_root = str(Path(__file__).resolve().parents[2])
    paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    if sc.master.startswith("local") and project_root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*paths, project_root])
        )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition of ``df``."""

    def apply(batches: Batches) -> Batches:
        with _reuse_task_memory():
            yield from func(batches)

    prepare_workers(df.sparkSession)
    return df.mapInArrow(apply, schema)


def apply_model(
    spark: SparkSession,
    model: Model,
    func: Callable[[Model, pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Return a column that computes ``func(model, text)``. The model is broadcast, so the caller must bound its size.

    Only the text column is sent to Python; all other columns stay in the JVM.
    """
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    def apply(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _reuse_task_memory():
            for chunk in iter_text_chunks(
                (pa.record_batch({"text": texts}) for texts in text_batches),
                chunk_bytes,
            ):
                yield func(broadcast_model.value, chunk["text"])

    # Mark the UDF nondeterministic, or Spark would inline it into a filter on its result and evaluate it twice.
    return arrow_udf(apply, result_type).asNondeterministic()("text")


@contextmanager
def _reuse_task_memory() -> Iterator[None]:
    """Reuse freed memory within a task. Allocating every array from the OS would take about 20% of the runtime."""
    for option, value in _MALLOC_OPTIONS.items():
        _tune_heap(option, value)
    _release_memory()
    yield
    _release_memory()


def _release_memory() -> None:
    """Return unused memory to the OS. Workers are reused across jobs, so each allocator would otherwise retain its peak."""
    pa.default_memory_pool().release_unused()
    _trim_heap(0)
