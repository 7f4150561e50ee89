"""Incrementally load bronze and silver assets as source files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cupel.errors import ConfigError
from cupel.plans.bronze import Batch, BronzeAsset
from cupel.plans.silver import KEYED_MODES, SilverAsset
from cupel.session import session_settings
from cupel.sources.files import (
    SMALL_ROW_GROUP_OPTIONS,
    FileSource,
    read_parquet_if_committed,
)
from cupel.sources.tasks import get_split_size_settings
from cupel.streaming.pace import Pace

# Each micro-batch adds a file to every bucket of the table, so small files are compacted at this interval.
BATCHES_PER_COMPACTION = 64


def validate_idempotent_writes(asset: BronzeAsset | SilverAsset) -> None:
    """Raise ``ConfigError`` unless the asset's write mode preserves earlier batches and is idempotent on replay."""
    allowed_modes = ("append",) if isinstance(asset, BronzeAsset) else KEYED_MODES
    if asset.write_mode not in allowed_modes:
        raise ConfigError(
            f"loading files as they arrive needs the write_mode {' or '.join(allowed_modes)}"
        )


def run_incremental_load(
    spark: SparkSession, asset: BronzeAsset | SilverAsset, pace: Pace
) -> None:
    """Load source files not yet recorded in the checkpoint at ``pace.progress``, blocking until the query ends."""
    if isinstance(asset, BronzeAsset):
        stream_bronze(spark, asset, pace).awaitTermination()
    elif (source_df := read_parquet_if_committed(spark, asset.source)) is not None:
        stream_silver(spark, asset, source_df.schema, pace).awaitTermination()


def stream_bronze(
    spark: SparkSession, asset: BronzeAsset, pace: Pace
) -> StreamingQuery:
    """Append each new source file to the asset's target directory exactly once.

    Each run of the query gets its own batch ID, and ``_ingest_ts`` is the micro-batch timestamp. Declare
    the source's ``columns`` to start a CSV stream before its first file arrives.
    """
    validate_idempotent_writes(asset)
    schema = asset.source.schema(spark, as_text=asset.column_types)
    stream_df = asset.transform(
        asset.source.stream(spark, schema, pace.files_per_batch), Batch()
    )
    writer = stream_df.writeStream.format("parquet").options(
        path=asset.target, **SMALL_ROW_GROUP_OPTIONS
    )
    if asset.compression:
        writer = writer.option("compression", asset.compression)
    return pace.start(
        writer.partitionBy(*asset.partition_by) if asset.partition_by else writer
    )


def stream_silver(
    spark: SparkSession, asset: SilverAsset, schema: StructType | str, pace: Pace
) -> StreamingQuery:
    """Clean each micro-batch of new Parquet files with the given ``schema`` and merge it into the asset's table.

    Rows are deduplicated against the target table, so there is no watermark to drop late data
    and no streaming state to grow. Replaying a micro-batch after a failure is idempotent.
    """
    validate_idempotent_writes(asset)
    stream_df = FileSource(asset.source, "parquet").stream(
        spark, schema, pace.files_per_batch
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        asset.load(batch_df)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            asset.keyed.compact(
                batch_df.sparkSession, max_files=BATCHES_PER_COMPACTION // 2
            )

    # A streaming query captures the session settings when it starts.
    with session_settings(spark, get_split_size_settings(spark)):
        return pace.start(stream_df.writeStream.foreachBatch(process_batch))
