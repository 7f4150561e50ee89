"""Cupel: configuration-driven ingestion and cleansing on Apache Spark."""

from cupel.errors import (
    AssetError,
    ConfigError,
    MissingColumnsError,
    NameCollisionError,
    SchemaMismatchError,
)
from cupel.plans.bronze import Audit, Batch, BronzeAsset
from cupel.plans.chain import RuleChain
from cupel.plans.config import load_config
from cupel.plans.pipeline import read_stages, run_pipeline
from cupel.plans.preview import preview_rules
from cupel.plans.report import measure_outputs
from cupel.plans.silver import SilverAsset
from cupel.sources.files import FileSource
from cupel.sources.keyed import KeyedTable

__all__ = [
    "AssetError",
    "Audit",
    "Batch",
    "BronzeAsset",
    "ConfigError",
    "FileSource",
    "KeyedTable",
    "MissingColumnsError",
    "NameCollisionError",
    "RuleChain",
    "SchemaMismatchError",
    "SilverAsset",
    "load_config",
    "measure_outputs",
    "preview_rules",
    "read_stages",
    "run_pipeline",
]
