"""Run a config-driven pipeline that loads datasets from raw files into clean tables, layer by layer."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.functions import current_timestamp

from cupel.errors import AssetError, ConfigError
from cupel.plans.bronze import BronzeAsset
from cupel.plans.config import DOC_KEYS, Settings, build_from_settings
from cupel.plans.silver import SilverAsset
from cupel.sources.files import read_parquet_if_committed, write_parquet
from cupel.sources.literals import create_literal_df
from cupel.streaming.assets import run_incremental_load, validate_idempotent_writes
from cupel.streaming.pace import Pace

logger = logging.getLogger(__name__)

ASSET_CLASSES = {"bronze": BronzeAsset, "silver": SilverAsset}
# Asset settings used only for documentation and reporting.
_METADATA_KEYS = ("asset_type", "id_column", *DOC_KEYS)


class Stage(NamedTuple):
    """An asset and its 1-based ``position`` in a pipeline run.

    ``digest`` hashes its settings and those of all earlier stages. ``pace`` holds an incremental asset's stream options.
    """

    position: int
    layer: str
    asset: BronzeAsset | SilverAsset
    digest: str
    id_column: str | None
    pace: Pace | None

    def run(self, spark: SparkSession) -> None:
        """Run a full load or, for an incremental asset, load only the unprocessed files."""
        if self.pace:
            run_incremental_load(spark, self.asset, self.pace)
        else:
            self.asset.run(spark)


def read_stages(config: Settings) -> list[Stage]:
    """Validate the configuration and return its stages in execution order. Does not require a SparkSession."""

    def list_assets(
        execution: Settings, assets: Mapping[str, Sequence[Settings]]
    ) -> list[tuple[str, Settings]]:
        order = build_from_settings(lambda order: order, execution, "execution")
        if not isinstance(order, list | tuple) or not set(order) <= set(ASSET_CLASSES):
            raise ConfigError(
                f"execution.order must list layers out of {', '.join(ASSET_CLASSES)}, not {order!r}"
            )
        assets_by_layer = build_from_settings(
            lambda bronze=(), silver=(): {"bronze": bronze, "silver": silver},
            assets,
            "assets",
        )
        return [
            (layer, settings) for layer in order for settings in assets_by_layer[layer]
        ]

    stages, digest = [], hashlib.sha256()
    for position, (layer, settings) in enumerate(
        build_from_settings(list_assets, config, "pipeline"), start=1
    ):
        if not isinstance(settings, Mapping):
            raise ConfigError(
                f"{layer} asset {position}: expected settings by name, not {settings!r}"
            )
        context = f"{layer} asset {settings.get('name', position)}"
        load_settings = {
            key: value for key, value in settings.items() if key not in _METADATA_KEYS
        }
        digest.update(repr(load_settings).encode())
        incremental = load_settings.pop("incremental", None)
        asset = build_from_settings(
            ASSET_CLASSES[layer].from_settings, load_settings, context
        )
        stream_options = (
            None
            if incremental is None
            else build_from_settings(
                partial(_build_stream_options, asset),
                incremental,
                f"{context}: incremental",
            )
        )
        stages.append(
            Stage(
                position,
                layer,
                asset,
                digest.hexdigest(),
                settings.get("id_column"),
                stream_options,
            )
        )
    return stages


def run_pipeline(
    spark: SparkSession, config: Settings, journal: str | None = None
) -> list[Stage]:
    """Run the assets of ``config`` in order and return the stages that ran.

    The configuration is validated before anything is written. The first failure aborts the run
    with an :class:`AssetError`; earlier writes are not rolled back.

    ``journal`` is a directory unique to one run, such as a daily load. Completed assets are recorded
    there, and a restart with the same journal skips them instead of loading them twice. An asset
    reruns if its settings, or those of an earlier asset, have changed; if that would append
    duplicate rows, the restart raises a :class:`ConfigError`.
    """
    stages = read_stages(config)
    pending_stages = _get_pending_stages(spark, stages, journal) if journal else stages
    for stage in pending_stages:
        logger.info(
            "%d/%d: %s asset %s",
            stage.position,
            len(stages),
            stage.layer,
            stage.asset.name,
        )
        try:
            stage.run(spark)
        except Exception as error:
            raise AssetError(stage.layer, stage.asset.name, error) from error
        if journal:
            _mark_stage_finished(spark, journal, stage)
    return pending_stages


def _build_stream_options(
    asset: BronzeAsset | SilverAsset,
    progress_path: str,
    files_per_batch: int | None = None,
) -> Pace:
    validate_idempotent_writes(asset)
    return Pace(progress_path, files_per_batch=files_per_batch)


def _get_pending_stages(
    spark: SparkSession, stages: list[Stage], journal: str
) -> list[Stage]:
    journal_df = read_parquet_if_committed(spark, journal)
    entries = [] if journal_df is None else journal_df.collect()
    finished_digests = {entry.digest for entry in entries}
    current_digests = {stage.digest for stage in stages}
    stale_assets = {
        (entry.layer, entry.asset)
        for entry in entries
        if entry.digest not in current_digests
    }
    pending_stages = [stage for stage in stages if stage.digest not in finished_digests]
    for stage in pending_stages:
        if (
            stage.asset.write_mode == "append"
            and not stage.pace
            and (stage.layer, stage.asset.name) in stale_assets
        ):
            raise ConfigError(
                f"{stage.layer} asset {stage.asset.name} was already appended under earlier settings"
            )
    return pending_stages


def _mark_stage_finished(spark: SparkSession, journal: str, stage: Stage) -> None:
    entry = (stage.position, stage.layer, stage.asset.name, stage.digest)
    entry_df = create_literal_df(
        spark, [entry], "position int, layer string, asset string, digest string"
    )
    write_parquet(
        entry_df.withColumn("finished_at", current_timestamp()), journal, "append"
    )
