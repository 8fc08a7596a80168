"""Data quality audits of raw landed readings, including duplicates and invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstrata.functions.columns import evaluate_once
from airstrata.functions.text import normalize_code
from airstrata.functions.timestamps import parse_event_day, parse_instant
from airstrata.sensors.readings import nullify_fault_codes, join_device_attributes
from airstrata.sensors.schemas import FAULT_CODES, MEASURES


def count_timestamp_outcomes(landed: DataFrame) -> DataFrame:
    """Count rows and devices by arrival day and timestamp parse outcome. Only `instant` rows can reach silver."""
    raw_timestamp = F.col("timestamp")
    outcome = (
        F.when(raw_timestamp.isNull() | (F.trim(raw_timestamp) == ""), "missing")
        .when(parse_instant(raw_timestamp).isNotNull(), "instant")
        .when(parse_event_day(raw_timestamp).isNotNull(), "day_only")
        .otherwise("unreadable")
    )
    return landed.groupBy("received", outcome.alias("outcome")).agg(
        F.count("*").alias("landed"), F.count_distinct("device").alias("devices")
    )


def profile_measures(landed: DataFrame) -> DataFrame:
    """Profile each measure per arrival day: null and fault code counts, and the min, max and mean of valid values."""
    profiles = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count("*").alias("landed"),
            F.count_if(F.col(name).isNull()).alias("missing"),
            F.count_if(F.col(name).isin(*FAULT_CODES[name])).alias("faults"),
            F.min(nullify_fault_codes(name)).alias("lowest"),
            F.max(nullify_fault_codes(name)).alias("highest"),
            F.avg(nullify_fault_codes(name)).alias("mean"),
        )
        for name in MEASURES
    ]
    return (
        landed.groupBy("received")
        .agg(F.array(*profiles).alias("profiles"))
        .select("received", F.inline("profiles"))
    )


def compute_delay_histogram(landed: DataFrame, devices: DataFrame) -> DataFrame:
    """Count rows by device type and delay in days, with the cumulative share that arrived within each delay."""
    with_delay = landed.withColumn(
        "delay",
        evaluate_once(F.datediff("received", parse_event_day(F.col("timestamp")))),
    )
    per_device = (
        with_delay.dropna(subset="delay")
        .groupBy("device", "delay")
        .agg(F.count("*").alias("landed"))
    )
    per_type = (
        join_device_attributes(per_device, devices, ["type"])
        .groupBy("type", "delay")
        .agg(F.sum("landed").alias("landed"))
    )
    cumulative_window = Window.partitionBy("type").orderBy("delay")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.sum("landed").over(cumulative_window) / F.sum("landed").over(
        total_window
    )
    return per_type.withColumn("share_within", cumulative_share)


def find_unregistered_devices(landed: DataFrame, devices: DataFrame) -> DataFrame:
    """Find devices that sent readings but are not registered.

    `likely_code` is a registered code, if any, that differs only in case or leading and trailing spaces.
    """
    per_device = (
        landed.filter(F.col("device").isNotNull())
        .groupBy("device")
        .agg(
            F.count("*").alias("landed"),
            F.min("received").alias("first_received"),
            F.max("received").alias("last_received"),
        )
    )
    unregistered = per_device.join(
        devices, F.col("device") == F.col("code"), "left_anti"
    )
    code_lookup = devices.groupBy(normalize_code("code").alias("folded")).agg(
        F.min("code").alias("likely_code")
    )
    return unregistered.join(
        code_lookup, normalize_code("device") == F.col("folded"), "left"
    ).drop("folded")
