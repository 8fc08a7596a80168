"""Predict each device's area type from its readings, to classify unregistered devices and detect incorrect labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstrata.functions.timestamps import day_type, utc_hour
from airstrata.sensors.readings import nullify_fault_codes, join_device_attributes
from airstrata.session import materialize

KNOWN_AREAS = ("office", "housing", "workshop", "school", "depot")

_BLOCK_HOURS = 3
# Student's t has heavier tails than a normal distribution, so one outlier feature cannot dominate the others.
_DEGREES_OF_FREEDOM = 4
_MIN_VARIANCE = 1e-6
_DEVICE_COLUMNS = ("device", "readings", "known_area")


def predict_areas(
    silver: DataFrame,
    devices: DataFrame,
    *,
    areas: Sequence[str] = KNOWN_AREAS,
    min_readings: int = 50,
) -> DataFrame:
    """Return `known_area` (if in `areas`) and `predicted_area` for each device with at least `min_readings` readings.

    The model is naive Bayes over a device's mean temperature, mean humidity and weekly CO2 profile. Its statistics are
    additive, so a labelled device is subtracted from its own class before it is scored. This gives exact leave-one-out
    predictions from a single training pass. Missing features are skipped, and if none are usable the prediction
    defaults to the first of `areas`.
    """
    features_df = join_device_attributes(
        _extract_features(silver).filter(F.col("readings") >= min_readings), devices
    )
    labelled_df = materialize(
        features_df.withColumn(
            "known_area", F.when(F.col("area").isin(*areas), F.col("area"))
        )
    )
    non_null_features = F.map_filter("features", lambda _, value: value.isNotNull())
    feature_values_df = labelled_df.select(
        *_DEVICE_COLUMNS, F.explode_outer(non_null_features).alias("feature", "value")
    )

    loss = F.col("misfit")
    best_area = F.min(F.when(loss.isNotNull(), F.struct(loss, "candidate")))[
        "candidate"
    ]
    predicted_area = F.coalesce(best_area, F.lit(areas[0])).alias("predicted_area")
    return (
        _compute_leave_one_out_losses(
            feature_values_df, _train_model(feature_values_df)
        )
        .groupBy(*_DEVICE_COLUMNS)
        .agg(predicted_area)
    )


def _extract_features(silver: DataFrame) -> DataFrame:
    """Build a feature map per device. CO2 features are log ratios to the device's mean, per day type and time block."""
    slot = day_type("timestamp") * 24 + F.floor(
        utc_hour("detailed_timestamp") / _BLOCK_HOURS
    )
    measures = {
        "co2": F.log(nullify_fault_codes("co2_level")),
        "humidity": nullify_fault_codes("humidity"),
        "temperature": nullify_fault_codes("temperature"),
    }
    slot_stats_df = silver.groupBy("device", slot.alias("slot")).agg(
        F.count("*").alias("readings"),
        *[F.avg(value).alias(name) for name, value in measures.items()],
    )
    device_stats_df = slot_stats_df.groupBy("device").agg(
        F.sum("readings").alias("readings"),
        F.map_from_entries(
            F.collect_list(F.struct(F.col("slot").cast("string"), "co2"))
        ).alias("week"),
        *[F.avg(name).alias(name) for name in measures],
    )
    co2_profile = F.transform_values(
        "week", lambda _, slot_mean: slot_mean - F.col("co2")
    )
    mean_features = F.create_map(
        F.lit("humidity"), F.col("humidity"), F.lit("temperature"), F.col("temperature")
    )
    return device_stats_df.select(
        "device", "readings", F.map_concat(co2_profile, mean_features).alias("features")
    )


def _train_model(feature_values_df: DataFrame) -> DataFrame:
    """Compute sufficient statistics: one row per feature and candidate area, regardless of the number of devices."""
    value = F.col("value")
    return (
        feature_values_df.dropna(subset=["known_area", "feature"])
        .groupBy("feature", F.col("known_area").alias("candidate"))
        .agg(
            F.count(value).alias("n"),
            F.sum(value).alias("total"),
            F.sum(value * value).alias("squares"),
        )
    )


def _compute_leave_one_out_losses(
    feature_values_df: DataFrame, model_df: DataFrame
) -> DataFrame:
    """Compute the mean loss (`misfit`) for each device and candidate area, excluding that device from the model."""
    value = F.col("value")
    is_own_class = F.col("known_area").eqNullSafe(F.col("candidate")).cast("int")
    n = F.col("n") - is_own_class
    total = F.col("total") - is_own_class * value
    sum_squares = F.col("squares") - is_own_class * value * value
    leave_one_out_stats = {
        "mean": F.try_divide(total, n),
        "scatter": sum_squares - F.try_divide(total * total, n),
        "freedom": F.greatest(n - 1, F.lit(0)),
    }
    candidates_df = (
        feature_values_df.repartition("device")
        .join(F.broadcast(model_df), "feature", "left")
        .withColumns(leave_one_out_stats)
    )

    feature_window = Window.partitionBy("device", "feature")
    pooled_variance = F.try_divide(
        F.sum("scatter").over(feature_window), F.sum("freedom").over(feature_window)
    )
    squared_distance = (value - F.col("mean")) ** 2 / F.greatest(
        pooled_variance, F.lit(_MIN_VARIANCE)
    )
    scored_df = candidates_df.withColumn(
        "misfit", F.log1p(squared_distance / _DEGREES_OF_FREEDOM)
    )
    return scored_df.groupBy(*_DEVICE_COLUMNS, "candidate").agg(
        F.avg("misfit").alias("misfit")
    )
