"""Additive linear and logistic models over a few categorical features, with one coefficient per category.

Rows with identical features are aggregated into one weighted row before fitting, so the solver iterates
over the distinct combinations rather than the full table. Features are hashed into a fixed number
of buckets: there is no vocabulary to collect, and a category unseen in training has no effect.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, log2, signum

from cupel.sources.literals import create_literal_df
from cupel.sources.workspace import checkpoint

Features = Mapping[str, Column]

_NUM_HASH_FEATURES = 1 << 15
# The ridge (L2) penalty, in rows: a category needs about this many consistent rows to outweigh the shrinkage.
_REGULARIZATION_STRENGTH = 5.0
_ESTIMATOR_PARAMS = {
    "featuresCol": "_features",
    "labelCol": "_label",
    "weightCol": "_weight",
    "maxIter": 40,
    "tol": 1e-4,
}


def log_bucket(amount: Column, buckets_per_doubling: int = 1) -> Column:
    """Bucket a signed amount on a log scale, with ``buckets_per_doubling`` buckets each time the amount doubles."""
    return signum(amount) * floor(buckets_per_doubling * log2(1 + F.abs(amount))) + 0.0


def fit_logistic_model(
    df: DataFrame, features: Features, label: Column
) -> PipelineModel:
    """Fit a logistic regression on ``label``, which is 1 or 0. Rows with a null label are excluded."""
    weighted_df = (
        _prepare_training_data(df, features, label)
        .groupBy(*_feature_column_names(features), "_label")
        .agg(count("*").alias("_weight"))
    )
    estimator = LogisticRegression(
        probabilityCol="_probability",
        rawPredictionCol="",
        predictionCol="",
        **_ESTIMATOR_PARAMS,
    )
    return _fit_pipeline(
        weighted_df,
        features,
        estimator,
        label_range=(0.0, 1.0),
        penalty=_REGULARIZATION_STRENGTH / 4,
    )


def fit_linear_model(
    df: DataFrame, features: Features, label: Column, label_range: tuple[float, float]
) -> PipelineModel:
    """Fit a least-squares regression on ``label``, which lies in ``label_range``. Rows with a null label are excluded."""
    grouped = _prepare_training_data(df, features, label).groupBy(
        *_feature_column_names(features)
    )
    weighted_df = grouped.agg(
        avg("_label").alias("_label"), count("*").alias("_weight")
    )
    estimator = LinearRegression(
        predictionCol="_estimate", solver="l-bfgs", **_ESTIMATOR_PARAMS
    )
    return _fit_pipeline(
        weighted_df, features, estimator, label_range, penalty=_REGULARIZATION_STRENGTH
    )


def predict(
    model: PipelineModel, df: DataFrame, features: Features, output_col: str
) -> DataFrame:
    """Add the model's predicted probability or value to ``df`` as ``output_col``, which is never null."""
    scored_df = model.transform(df.withColumns(_categorical_columns(features)))
    prediction = (
        vector_to_array(col("_probability"))[1]
        if "_probability" in scored_df.columns
        else col("_estimate")
    )
    return scored_df.withColumn(output_col, prediction).drop(
        *_feature_column_names(features), "_features", "_probability", "_estimate"
    )


def _feature_column_names(features: Features) -> list[str]:
    return [f"_feature_{name}" for name in features]


def _categorical_columns(features: Features) -> dict[str, Column]:
    return {
        name: value.cast("string")
        for name, value in zip(_feature_column_names(features), features.values())
    }


def _prepare_training_data(
    df: DataFrame, features: Features, label: Column
) -> DataFrame:
    return df.withColumns(
        {**_categorical_columns(features), "_label": label.cast("double")}
    ).filter(label.isNotNull())


def _fit_pipeline(
    weighted_df: DataFrame,
    features: Features,
    estimator: Estimator,
    label_range: tuple[float, float],
    penalty: float,
) -> PipelineModel:
    # One featureless row at each end of the label range keeps the fit well defined when labels are absent or constant.
    pseudo_rows_df = create_literal_df(
        weighted_df.sparkSession,
        [(bound, 1) for bound in label_range],
        "_label double, _weight bigint",
    )
    weighted_df = checkpoint(
        weighted_df.unionByName(pseudo_rows_df, allowMissingColumns=True)
    )
    row_count = weighted_df.agg(F.sum("_weight")).first()[0]
    hasher = FeatureHasher(
        inputCols=_feature_column_names(features),
        outputCol="_features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    estimator.setParams(regParam=penalty / row_count, standardization=False)
    return Pipeline(stages=[hasher, estimator]).fit(weighted_df)
