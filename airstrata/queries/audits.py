"""Audits of landed data and of how cleaning and upserts would affect it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstrata.analytics import cleaning_audits, landing_audits
from airstrata.operators.lateness import drop_late, find_late
from airstrata.plans.maintenance import check_layers
from airstrata.queries.sandbox import Exports
from airstrata.sensors import devices, readings
from airstrata.sensors.schemas import MAX_DELAY_DAYS


def rank_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every landed row among the duplicates of its reading, in deduplication priority order."""
    return cleaning_audits.rank_duplicates(Exports(spark, data_dir).bronze)


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-priority row for each landed reading, before late arrivals are filtered out."""
    return readings.deduplicate_readings(Exports(spark, data_dir).bronze)


def find_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that landed more than once, and whether their duplicates conflict."""
    return cleaning_audits.duplicate_keys(Exports(spark, data_dir).bronze)


def find_late_arrivals(
    spark: SparkSession, data_dir: str, *, max_days: int = MAX_DELAY_DAYS
) -> DataFrame:
    """Return the landed rows that arrived too late for silver, with their delay."""
    return find_late(Exports(spark, data_dir).bronze, "timestamp", "received", max_days)


def drop_late_arrivals(
    spark: SparkSession, data_dir: str, *, max_days: int = MAX_DELAY_DAYS
) -> DataFrame:
    """Return the landed rows that arrived on time, including duplicates."""
    return drop_late(Exports(spark, data_dir).bronze, "timestamp", "received", max_days)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which data quality rules bronze and silver violate. Raise if silver is not valid input for the gold job."""
    bronze_df = Exports(spark, data_dir).bronze
    return check_layers(bronze_df, readings.to_silver(bronze_df))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed rows per arrival day that lacked a key, were dropped as duplicates, were late, or were kept."""
    return cleaning_audits.reconcile_row_counts(Exports(spark, data_dir).bronze)


def lost_on_time_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time readings that are missing from silver because deduplication selected a late duplicate."""
    return cleaning_audits.find_dropped_on_time_readings(
        Exports(spark, data_dir).bronze
    )


def batch_order_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver rows that differ between a full backfill and daily runs."""
    return cleaning_audits.compare_daily_and_full_runs(Exports(spark, data_dir).bronze)


def event_days_to_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event days written by each arrival day's silver run, which the gold job must refresh."""
    return cleaning_audits.count_writes_by_event_day(Exports(spark, data_dir).bronze)


def silver_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per event day that upserting the resent readings into silver would insert, update or leave unchanged."""
    exports = Exports(spark, data_dir)
    return cleaning_audits.preview_upsert(
        readings.to_bronze(exports.resent_samples), exports.stored_samples
    )


def device_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change that the landed device list would make for each device code."""
    exports = Exports(spark, data_dir)
    return devices.build_change_feed(exports.stored_devices, exports.landing_devices)


def timestamp_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the timestamp strings per arrival day that parse to a full timestamp, to a date only, or not at all."""
    return landing_audits.count_timestamp_outcomes(
        Exports(spark, data_dir).landing_samples
    )


def landing_measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure's nulls, fault codes, range and mean per arrival day."""
    return landing_audits.profile_measures(Exports(spark, data_dir).landing_samples)


def arrival_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival delay distribution per device type, with the share of rows within each lateness threshold."""
    exports = Exports(spark, data_dir)
    return landing_audits.compute_delay_histogram(
        exports.landing_samples, exports.stored_devices
    )


def unknown_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unregistered devices that send readings, with the most likely matching registered code."""
    exports = Exports(spark, data_dir)
    return landing_audits.find_unregistered_devices(
        exports.landing_samples, exports.stored_devices
    )
