"""Marketing call models: subscription prediction and age imputation."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, floor, struct

from cupel.bank.calls import valid_age, subscription_label
from cupel.bank.catalog import job
from cupel.bank.feeds import MARKETING_CALLS
from cupel.bank.standards import AGE_RANGE
from cupel.functions import clamp, code_of
from cupel.learning.additive import (
    fit_logistic_model,
    fit_linear_model,
    log_bucket,
    predict,
)
from cupel.sources.workspace import Workspace, materialize

# Models train only on calls before this date; later calls are held out for evaluation.
TRAINING_END = date(2024, 10, 1)


def _prepare_call_data(
    spark: SparkSession, data_dir: str, silver: str | None
) -> DataFrame:
    """Select the model inputs for each call and materialize them once for both training and scoring."""
    calls = MARKETING_CALLS.silver(spark, data_dir, silver)
    input_columns = [
        "call_id",
        "day_raw",
        "job_raw",
        "marital_raw",
        "education_raw",
        "balance",
    ]
    return materialize(
        calls.select(
            *input_columns,
            valid_age().alias("known_age"),
            subscription_label().alias("label"),
        )
    )


def _build_background_features() -> dict[str, Column]:
    categorical_features = {
        name: code_of(col(f"{name}_raw")) for name in ("job", "marital", "education")
    }
    return {**categorical_features, "balance": log_bucket(col("balance"))}


@job
def call_response_model(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    silver: str | None = None,
) -> DataFrame:
    """Train a subscription classifier on past calls, save it, and score the holdout calls with the saved model."""
    workspace = workspace or Workspace.create(spark, "response")
    calls = _prepare_call_data(spark, data_dir, silver)
    features = {**_build_background_features(), "age": floor(col("known_age") / 5)}
    # Save each model version to its own timestamped path, so a score can be traced back to its model.
    model_path = workspace.path(
        "models", "call_response", f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    )
    fit_logistic_model(
        calls.filter(col("day_raw") < TRAINING_END), features, col("label")
    ).save(model_path)
    scored = predict(
        PipelineModel.load(model_path),
        calls.filter(col("day_raw") >= TRAINING_END),
        features,
        "score",
    )
    return scored.select("call_id", "label", "score")


@job
def impute_missing_age(
    spark: SparkSession, data_dir: str, silver: str | None = None
) -> DataFrame:
    """Impute each call's missing or implausible age from job, marital status, education and balance."""
    calls = _prepare_call_data(spark, data_dir, silver)
    features = _build_background_features()
    # Interaction feature: marital status affects expected age differently by job, e.g. for students and pensioners.
    features["life_stage"] = struct(features["job"], features["marital"])
    known_age = col("known_age")
    model = fit_linear_model(
        calls.filter(col("day_raw") < TRAINING_END), features, known_age, AGE_RANGE
    )
    estimated_age = clamp(col("estimate"), *AGE_RANGE)
    return predict(model, calls, features, "estimate").select(
        "call_id",
        known_age,
        estimated_age.alias("estimated_age"),
        coalesce(known_age, estimated_age).alias("filled_age"),
        known_age.isNull().alias("is_imputed"),
    )
