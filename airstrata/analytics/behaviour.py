"""Per-device time-series analysis: outages, high-CO2 episodes, stuck sensors and baselines."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.functions.timestamps import DAY, HOUR
from airstrata.operators.clipping import compute_sigma_clipped_stats
from airstrata.operators.timelines import (
    find_gaps,
    find_runs,
    compute_time_weighted_means,
    compute_trailing_averages,
)
from airstrata.sensors.readings import nullify_fault_codes, drop_future_readings
from airstrata.sensors.schemas import (
    MAX_SESSION_GAP,
    MEASURES,
    READING_KEY,
    SHORT_NAMES,
)


def find_outages(silver: DataFrame, max_gap: timedelta = MAX_SESSION_GAP) -> DataFrame:
    """Find gaps longer than `max_gap` between a device's consecutive readings."""
    gaps = find_gaps(drop_future_readings(silver), *READING_KEY, max_gap)
    gap_micros = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return gaps.withColumn("gap_ms", F.call_function("div", gap_micros, F.lit(1000)))


def find_co2_episodes(
    silver: DataFrame,
    *,
    threshold: int = 1200,
    min_readings: int = 3,
    max_gap: timedelta = MAX_SESSION_GAP,
) -> DataFrame:
    """Find runs of consecutive readings with CO2 above `threshold`.

    A reading at or below the threshold ends a run, as does an outage. Faulty readings are skipped.
    """
    valid_df = silver.filter(nullify_fault_codes("co2_level").isNotNull()).withColumn(
        "high", F.col("co2_level") > threshold
    )
    runs = find_runs(
        valid_df,
        *READING_KEY,
        ["high"],
        min_length=min_readings,
        max_gap=max_gap,
        peaks=["co2_level"],
    )
    return runs.filter("high").select(
        "device",
        "started",
        "ended",
        F.col("length").alias("readings"),
        "peak_co2_level",
    )


def find_stuck_sensor_runs(silver: DataFrame, *, min_readings: int = 6) -> DataFrame:
    """Find runs in which all three measures stay constant, regardless of gaps. Incomplete readings are skipped."""
    runs = find_runs(
        silver.dropna(subset=MEASURES), *READING_KEY, MEASURES, min_length=min_readings
    )
    return runs.select(
        "device", "started", "ended", F.col("length").alias("readings"), *MEASURES
    )


def add_rolling_means(silver: DataFrame, window_duration: timedelta = DAY) -> DataFrame:
    """Add per-device means over the trailing window that ends at each reading."""
    return compute_trailing_averages(silver, *READING_KEY, MEASURES, window_duration)


def resample_hourly(
    silver: DataFrame, max_gap: timedelta = MAX_SESSION_GAP
) -> DataFrame:
    """Compute time-weighted means and their coverage per device and UTC hour, ignoring fault codes."""
    valid_df = drop_future_readings(silver).withColumns(
        {name: nullify_fault_codes(name) for name in MEASURES}
    )
    return compute_time_weighted_means(
        valid_df, ["device"], "detailed_timestamp", MEASURES, HOUR, max_gap
    ).select(
        "device",
        F.col("start").alias("hour_start"),
        *[F.col(f"mean_{name}").alias(f"avg_{name}") for name in MEASURES],
        *[
            F.col(f"coverage_{name}").alias(f"{SHORT_NAMES[name]}_coverage")
            for name in MEASURES
        ],
    )


def compute_co2_baselines(silver: DataFrame, *, sigmas: int = 3) -> DataFrame:
    """Compute each device's CO2 baseline and spread.

    Sigma clipping removes spikes and fault codes, so no explicit list of fault codes is needed.
    """
    clipped_stats = compute_sigma_clipped_stats(
        silver, "device", "co2_level", sigmas=sigmas
    )
    return clipped_stats.withColumnsRenamed({"mean": "baseline", "deviation": "spread"})
