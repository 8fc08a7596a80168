"""Identify usage patterns by clustering the devices' daily CO2 profiles."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.functions.timestamps import utc_hour
from airstrata.sensors.readings import nullify_fault_codes
from airstrata.session import materialize, run_concurrently

BLOCK_HOURS = 4
PROFILE_BLOCKS = {
    f"co2_{start:02d}": start // BLOCK_HOURS for start in range(0, 24, BLOCK_HOURS)
}


def build_daily_profiles(silver: DataFrame) -> DataFrame:
    """Return each device's mean CO2 in six four-hour UTC blocks, excluding devices that are missing any block."""
    block_of_day = F.floor(utc_hour("detailed_timestamp") / BLOCK_HOURS)
    blocks_df = silver.withColumns(
        {"co2": nullify_fault_codes("co2_level"), "block": block_of_day}
    )
    means = [
        F.avg(F.when(F.col("block") == block, F.col("co2"))).alias(name)
        for name, block in PROFILE_BLOCKS.items()
    ]
    return blocks_df.groupBy("device").agg(*means).dropna(subset=list(PROFILE_BLOCKS))


def cluster_profiles(
    silver: DataFrame, *, num_clusters: int = 5, num_runs: int = 3, seed: int = 0
) -> DataFrame:
    """Return the daily profiles with a `cluster_id` from the lowest-cost of `num_runs` k-means runs."""
    profiles_df = materialize(build_daily_profiles(silver))
    # Spark's k-means fails on fewer than two distinct points.
    if profiles_df.select(*PROFILE_BLOCKS).distinct().limit(2).count() < 2:
        return profiles_df.withColumn("cluster_id", F.lit(0))
    features_df = profiles_df.withColumn(
        "features", array_to_vector(F.array(*PROFILE_BLOCKS))
    )
    estimators = [
        KMeans(k=num_clusters, seed=seed + run, predictionCol="cluster_id")
        for run in range(num_runs)
    ]
    models = run_concurrently(
        silver.sparkSession,
        *[partial(estimator.fit, features_df) for estimator in estimators],
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
