"""Sketches and models over the stored and landed readings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airstrata.analytics import behaviour, sketches
from airstrata.models import (
    anomalies,
    areas,
    co2_forecast,
    humidity,
    temperature_levels,
    usage_clusters,
)
from airstrata.queries.sandbox import Exports, create_lake
from airstrata.sinks.tables import overwrite_partitions


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the active devices per area, daily and over the trailing week, from stored daily sketches."""
    exports = Exports(spark, data_dir)
    sketch_table = create_lake(spark).device_sketches
    overwrite_partitions(
        sketch_table,
        sketches.build_daily_device_sketches(
            exports.stored_samples, exports.stored_devices
        ),
    )
    return sketches.estimate_active_devices(sketch_table.read())


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct readings landed per day, to monitor the duplicate rate without deduplicating."""
    return sketches.estimate_distinct_readings(Exports(spark, data_dir).bronze)


def approx_heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter devices: all with at least 0.2% of the landed rows, and none with less than 0.1%."""
    return sketches.find_heavy_hitter_devices(Exports(spark, data_dir).landing_samples)


def approx_measure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of each measure per month and area."""
    exports = Exports(spark, data_dir)
    return sketches.estimate_measure_percentiles(
        exports.stored_samples, exports.stored_devices
    )


def clipped_device_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's baseline CO2 level and standard deviation, applying 3-sigma clipping until convergence."""
    return behaviour.compute_co2_baselines(Exports(spark, data_dir).stored_samples)


def adjusted_device_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's temperature adjusted for its area's hourly effects, comparable across active periods."""
    exports = Exports(spark, data_dir)
    return temperature_levels.compute_adjusted_temperatures(
        exports.stored_samples, exports.stored_devices
    )


def infer_device_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each device's area type from its readings, and return it alongside the registered area."""
    exports = Exports(spark, data_dir)
    return areas.predict_areas(exports.stored_samples, exports.stored_devices)


def impute_humidity(
    spark: SparkSession, data_dir: str, *, first_day: date = date(2024, 3, 12)
) -> DataFrame:
    """Return the readings from `first_day` onward, with missing humidity imputed by a model trained on earlier days."""
    return humidity.fill_humidity(Exports(spark, data_dir).stored_samples, first_day)


def forecast_device_co2(
    spark: SparkSession, data_dir: str, *, day: date = date(2024, 3, 18)
) -> DataFrame:
    """Forecast each device's hourly CO2 level for `day` from the preceding days."""
    return co2_forecast.forecast_co2(Exports(spark, data_dir).stored_samples, day)


def device_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the devices into five clusters by their daily CO2 profile."""
    return usage_clusters.cluster_profiles(Exports(spark, data_dir).stored_samples)


def reading_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reading with an anomaly score relative to its device and time of week."""
    exports = Exports(spark, data_dir)
    return anomalies.score_readings(exports.stored_samples, exports.stored_devices)
