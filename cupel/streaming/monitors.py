"""Data quality monitoring and quarantine for streams."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if
from pyspark.sql.streaming import StreamingQuery

from cupel.operators.rows import drop_null_rows
from cupel.quality.quarantine import QuarantineSink
from cupel.session import session_settings
from cupel.sources.keyed import KeyedTable
from cupel.streaming.pace import Pace


def stream_counts(
    df: DataFrame,
    conditions: Mapping[str, Column],
    table: KeyedTable,
    options: Pace,
    state_partitions: int = 2,
) -> StreamingQuery:
    """Maintain running counts in ``table``, per key, of the rows that match each of the ``conditions``.

    There is no watermark, so late rows are always counted and state is never evicted: use a low-cardinality
    key such as the date. Rows with a null key are dropped. Each micro-batch upserts totals rather than
    increments, so replays are idempotent.

    Tasks pre-aggregate their rows, so only partial counts reach the state store. Each state partition writes
    files in every micro-batch, so ``state_partitions`` is far lower than a typical shuffle partition count.
    """
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    totals_df = drop_null_rows(df, table.keys).groupBy(*table.keys).agg(*counts)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.merge(batch_df)

    # A streaming query captures the session settings when it starts.
    with session_settings(
        df.sparkSession, {"spark.sql.shuffle.partitions": state_partitions}
    ):
        return options.start(
            totals_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
        )


def stream_with_quarantine(
    df: DataFrame,
    route_rows: Callable[[DataFrame], DataFrame],
    sink: QuarantineSink,
    options: Pace,
) -> StreamingQuery:
    """Apply ``route_rows`` to each micro-batch and write accepted and quarantined rows separately."""
    return options.start(
        df.writeStream.foreachBatch(
            lambda batch_df, batch_id: sink.write(route_rows(batch_df), batch_id)
        )
    )
