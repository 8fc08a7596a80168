"""Reports over cleaned readings and their devices.

Readings are pre-aggregated per device before joining the device table. This keeps the join small and avoids skew:
even a device that sends a third of all readings contributes only a few rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.functions.text import null_if_empty
from airstrata.operators.averages import finalize_partial_aggregates, partial_aggregates
from airstrata.operators.dedupe import keep_first, top_n_per_key
from airstrata.operators.enrich import enrich, enrich_as_of
from airstrata.sensors.devices import get_versions
from airstrata.sensors.readings import (
    nullify_fault_codes,
    join_device_attributes,
    drop_future_readings,
)
from airstrata.sensors.schemas import DEVICE_ATTRIBUTES, MEASURES


def monthly_averages(silver: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute reading counts and means by month of year and area directly from silver, without a gold table."""
    per_device = silver.groupBy(F.month("timestamp").alias("month"), "device").agg(
        *partial_aggregates(MEASURES)
    )
    return (
        join_device_attributes(per_device, devices)
        .groupBy("month", "area")
        .agg(*finalize_partial_aggregates(MEASURES))
    )


def monthly_averages_as_of(
    silver: DataFrame, devices: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compute `monthly_averages` using each device's area as of the reading's event day.

    The area comes from the latest accepted update on or before that day, falling back to `devices`.
    """
    history = get_versions(devices, updates).withColumnsRenamed(
        {"code": "device", "received": "timestamp"}
    )
    per_day = silver.groupBy("device", "timestamp").agg(*partial_aggregates(MEASURES))
    enriched = enrich_as_of(per_day, history, "device", "timestamp", ["area"])
    grouped = enriched.groupBy(
        F.month("timestamp").alias("month"), null_if_empty("area").alias("area")
    )
    return grouped.agg(*finalize_partial_aggregates(MEASURES))


def rollup_by_area_and_type(silver: DataFrame, devices: DataFrame) -> DataFrame:
    """Roll up means per year and month at three grains: `type` (area and type), `area` and `month` (overall)."""
    per_device = silver.groupBy(
        F.year("timestamp").alias("year"), F.month("timestamp").alias("month"), "device"
    )
    enriched = join_device_attributes(
        per_device.agg(*partial_aggregates(MEASURES)), devices, ["area", "type"]
    )
    group_cols = ["year", "month", "area", "type"]
    grain = (
        F.when(F.grouping("type") == 0, "type")
        .when(F.grouping("area") == 0, "area")
        .otherwise("month")
    )
    rollup_df = enriched.groupingSets(
        [group_cols, group_cols[:3], group_cols[:2]], *group_cols
    ).agg(grain.alias("grain"), *finalize_partial_aggregates(MEASURES))
    return rollup_df.select(
        "grain", *[name for name in rollup_df.columns if name != "grain"]
    )


def aggregate_daily_by_customer(silver: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute the reading count, reporting device count, means and peak CO2 per customer and event day."""
    per_device = silver.groupBy("device", "timestamp").agg(
        *partial_aggregates(MEASURES), F.max("co2_level").alias("peak")
    )
    reading_count, *means = finalize_partial_aggregates(MEASURES)
    return (
        join_device_attributes(per_device, devices, ["customer"])
        .groupBy("customer", "timestamp")
        .agg(
            reading_count,
            F.count("device").alias("devices"),
            *means,
            F.max("peak").alias("max_co2_level"),
        )
    )


def get_top_co2_devices(
    silver: DataFrame, devices: DataFrame, *, top_n: int = 10, min_readings: int = 20
) -> DataFrame:
    """Return the `top_n` devices by mean CO2 per month and area, ignoring fault codes. Device code breaks ties."""
    per_device = (
        silver.groupBy(F.month("timestamp").alias("month"), "device")
        .agg(
            F.count(nullify_fault_codes("co2_level")).alias("readings"),
            F.avg(nullify_fault_codes("co2_level")).alias("avg_co2_level"),
        )
        .filter(F.col("readings") >= min_readings)
    )
    order_by = [F.desc("avg_co2_level"), "device"]
    ranked = top_n_per_key(
        join_device_attributes(per_device, devices), ["month", "area"], order_by, top_n
    )
    return ranked.select(
        "month", "area", "place", "device", "readings", "avg_co2_level"
    )


def get_latest_readings(silver: DataFrame, devices: DataFrame) -> DataFrame:
    """Return each device's latest reading with its attributes as stored, ignoring future-dated readings."""
    latest = keep_first(
        drop_future_readings(silver), ["device"], [F.desc("detailed_timestamp")]
    )
    return enrich(latest, devices, {"device": "code"}, DEVICE_ATTRIBUTES)


def find_devices_without_readings(
    silver: DataFrame, devices: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Find registered devices with no readings in the inclusive event day range, and their prior `last_seen` time."""
    last_seen = (
        silver.filter(F.col("timestamp") <= last_day)
        .groupBy("device")
        .agg(
            F.max("timestamp").alias("last_day"),
            F.max("detailed_timestamp").alias("last_seen"),
        )
    )
    enriched = enrich(devices, last_seen, {"code": "device"}, ["last_day", "last_seen"])
    return enriched.filter(
        F.col("last_day").isNull() | (F.col("last_day") < first_day)
    ).drop("last_day")


def get_readings_between(
    silver: DataFrame, device: str, after: date, before: date
) -> DataFrame:
    """Return a device's readings for event days strictly between two dates. Other partitions are pruned."""
    return silver.filter(
        (F.col("timestamp") > after)
        & (F.col("timestamp") < before)
        & (F.col("device") == device)
    )
