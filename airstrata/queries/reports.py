"""Lookups and reports over the stored readings and devices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airstrata.analytics import behaviour, reports
from airstrata.operators.enrich import enrich
from airstrata.queries.sandbox import Exports, create_lake
from airstrata.sensors import devices, readings
from airstrata.sensors.schemas import DEVICE_ATTRIBUTES


def device_range_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    device: str = "Hq7Vz2Rig0Kx",
    after: date = date(2024, 2, 28),
    before: date = date(2024, 3, 4),
) -> DataFrame:
    """Return a device's readings between two event days (exclusive), from a silver table partitioned by event day."""
    silver = create_lake(spark, silver=Exports(spark, data_dir).stored_samples).silver
    return reports.get_readings_between(silver.read(), device, after, before)


def enrich_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the stored readings to the raw device list. Duplicate device codes yield one row per match."""
    data = Exports(spark, data_dir)
    return enrich(
        data.stored_samples, data.landing_devices, {"device": "code"}, DEVICE_ATTRIBUTES
    )


def latest_reading_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each device, with its device attributes."""
    data = Exports(spark, data_dir)
    return reports.get_latest_readings(data.stored_samples, data.stored_devices)


def silent_devices(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2024, 3, 16),
    last_day: date = date(2024, 3, 18),
) -> DataFrame:
    """Return the registered devices with no readings from `first_day` to `last_day` (inclusive)."""
    data = Exports(spark, data_dir)
    return reports.find_devices_without_readings(
        data.stored_samples, data.stored_devices, first_day, last_day
    )


def customer_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's daily averages and peak CO2 across all their devices."""
    data = Exports(spark, data_dir)
    return reports.aggregate_daily_by_customer(data.stored_samples, data.stored_devices)


def area_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return averages by year, month, area and device type, with area and month subtotals."""
    data = Exports(spark, data_dir)
    return reports.rollup_by_area_and_type(data.stored_samples, data.stored_devices)


def report_by_area_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly report for the landing readings, using each device's area as of the event day."""
    data = Exports(spark, data_dir)
    return reports.monthly_averages_as_of(
        readings.to_silver(data.bronze), data.stored_devices, data.device_updates
    )


def device_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's SCD Type 2 history with validity dates. The device table holds only the current version."""
    data = Exports(spark, data_dir)
    return devices.build_scd2_history(data.stored_devices, data.device_updates)


def top_co2_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten devices with the highest average CO2 per month and area."""
    data = Exports(spark, data_dir)
    return reports.get_top_co2_devices(data.stored_samples, data.stored_devices)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of more than six hours between a device's consecutive readings."""
    return behaviour.find_outages(Exports(spark, data_dir).stored_samples)


def high_co2_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes in which a device reported at least three consecutive CO2 readings above 1,200 ppm."""
    return behaviour.find_co2_episodes(Exports(spark, data_dir).stored_samples)


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of at least six consecutive readings from a device with all three measures unchanged."""
    return behaviour.find_stuck_sensor_runs(Exports(spark, data_dir).stored_samples)


def trailing_day_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its device's rolling averages over the preceding 24 hours."""
    return behaviour.add_rolling_means(Exports(spark, data_dir).stored_samples)


def resample_device_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each device's readings to an hourly series so devices with different sampling rates are comparable."""
    return behaviour.resample_hourly(Exports(spark, data_dir).stored_samples)
