"""Clustering rows into behavioural segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, stddev_pop, struct

from cupel.functions import column
from cupel.sources.workspace import checkpoint

# A standard deviation below this is floating-point noise in a constant feature.
_ZERO_SPREAD_TOLERANCE = 1e-12


def segment(
    df: DataFrame,
    features: Sequence[str],
    num_segments: int,
    output_col: str = "segment",
    seed: int = 0,
) -> DataFrame:
    """Add a segment ID from 0 to ``num_segments - 1``, using k-means on the standardized, finite ``features``.

    IDs follow the sort order of the centroids, so similar segments get consistent IDs across reruns.
    """
    checkpointed_df = checkpoint(df)
    feature_cols = [column(name) for name in features]
    stats = checkpointed_df.agg(
        *(struct(avg(col), stddev_pop(col)) for col in feature_cols)
    ).first()
    scaled_cols = [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(feature_cols, stats)
        if (stddev or 0) > _ZERO_SPREAD_TOLERANCE
    ]
    if not scaled_cols:
        return checkpointed_df.withColumn(output_col, lit(0))
    features_df = checkpointed_df.withColumn(
        "_point", array_to_vector(array(*scaled_cols))
    )
    model = KMeans(
        k=num_segments,
        featuresCol="_point",
        predictionCol="_cluster",
        seed=seed,
        maxIter=100,
        tol=5e-3,
    ).fit(features_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return (
        model.transform(features_df)
        .withColumn(output_col, segment_ids[F.col("_cluster")])
        .drop("_point", "_cluster")
    )
