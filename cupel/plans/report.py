"""Report row and ID counts for the stored outputs of a pipeline."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from cupel.functions import column
from cupel.plans.config import Settings
from cupel.plans.pipeline import Stage, read_stages
from cupel.sources.literals import create_literal_df


def measure_outputs(spark: SparkSession, config: Settings) -> DataFrame:
    """Return one row per asset of ``config`` with its output's ``is_written`` flag, ``row_count`` and ``id_count``.

    ``id_count`` is the number of distinct values in the asset's ``id_column``, or null if none is
    configured. All outputs are measured in one query that reads only that column.
    """
    outputs = [(stage, stage.asset.output(spark)) for stage in read_stages(config)]
    assets_df = create_literal_df(
        spark,
        [
            (
                stage.layer,
                stage.asset.name,
                stage.position,
                df is not None,
                stage.id_column,
            )
            for stage, df in outputs
        ],
        "layer string, dataset string, run_order int, is_written boolean, id_column string",
    )
    id_dfs = [_ids(stage, df) for stage, df in outputs if df is not None]
    counts_df = (
        reduce(
            DataFrame.union,
            id_dfs or [create_literal_df(spark, [], "run_order int, id string")],
        )
        .groupBy("run_order")
        .agg(count("*").alias("row_count"), count_distinct("id").alias("id_count"))
    )
    is_written = col("is_written")
    conditions = {
        "row_count": is_written,
        "id_count": is_written & col("id_column").isNotNull(),
    }
    metrics = [
        when(condition, coalesce(name, lit(0))).alias(name)
        for name, condition in conditions.items()
    ]
    return assets_df.join(counts_df, "run_order", "left").select(
        "layer", "dataset", "run_order", is_written, *metrics
    )


def _ids(stage: Stage, df: DataFrame) -> DataFrame:
    id_col = column(stage.id_column) if stage.id_column else lit(None)
    return df.select(
        lit(stage.position).alias("run_order"), id_col.cast("string").alias("id")
    )
