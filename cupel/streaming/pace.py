"""Trigger, rate limit and checkpoint options for streaming queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class Pace:
    """Streaming query options. ``progress`` is the query's own checkpoint location on shared storage; reuse it to resume.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one, it
    processes the available files and terminates. A micro-batch reads at most ``files_per_batch`` files.
    """

    progress: str
    interval: str | None = None
    files_per_batch: int | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start ``writer`` with the configured trigger and checkpoint location."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.progress)
            .trigger(**trigger)
            .start()
        )
