"""Approximate aggregations using fixed-size sketches, for metrics whose exact values would need a full shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.sensors.readings import join_device_attributes, drop_null_keys
from airstrata.sensors.schemas import MEASURES, READING_KEY

# 2^15 HyperLogLog buckets give a standard error of 0.6% in at most 32 KB.
_BUCKET_BITS = 15

# The relative rank error of each percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# The error in frequent-item counts is at most 0.022% of the total row count.
_TRACKED_DEVICES = 10_000
_MERGE_TASKS = 256


def build_daily_device_sketches(silver: DataFrame, devices: DataFrame) -> DataFrame:
    """Count `readings` and build a HyperLogLog `sketch` of the reporting devices per event day and area."""
    per_device = join_device_attributes(
        silver.groupBy("device", "timestamp").count(), devices
    )
    sketch = F.hll_sketch_agg(F.xxhash64("device"), _BUCKET_BITS)
    return per_device.groupBy("timestamp", "area").agg(
        F.sum("count").alias("readings"), sketch.alias("sketch")
    )


def estimate_active_devices(sketches: DataFrame, *, days: int = 7) -> DataFrame:
    """Estimate distinct devices per day and over a trailing window of `days` days, using only the daily sketches."""
    is_current_day = F.col("ahead") == 0
    return (
        sketches.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.date_add("timestamp", "ahead").alias("timestamp"), "area")
        .agg(
            F.max(F.when(is_current_day, F.col("readings"))).alias("readings"),
            F.max(F.when(is_current_day, F.hll_sketch_estimate("sketch"))).alias(
                "day_devices"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_devices"),
        )
        .filter(F.col("readings").isNotNull())
    )


def estimate_distinct_readings(bronze: DataFrame) -> DataFrame:
    """Count rows with a non-null key and estimate the number of distinct keys per arrival day."""
    estimate = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64(*READING_KEY), _BUCKET_BITS)
    )
    row_count = F.count("*")
    by_day = drop_null_keys(bronze).groupBy("received")
    return by_day.agg(
        row_count.alias("landed"),
        F.least(estimate, row_count).alias("distinct_readings"),
    )


def estimate_measure_percentiles(silver: DataFrame, devices: DataFrame) -> DataFrame:
    """Estimate each measure's median and tail percentiles per month and area. Values are never interpolated."""
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("value_count"),
            F.percentile_approx(
                name, list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
            ).alias("found"),
        )
        for name in MEASURES
    ]
    return (
        join_device_attributes(silver, devices)
        .groupBy(F.month("timestamp").alias("month"), "area")
        .agg(F.array(*summaries).alias("summaries"))
        .select("month", "area", F.inline("summaries"))
        .filter(F.col("value_count") > 0)
        .withColumns(
            {name: F.col("found")[index] for index, name in enumerate(_PERCENTILES)}
        )
        .drop("found")
    )


def find_heavy_hitter_devices(landed: DataFrame, *, share: float = 0.0015) -> DataFrame:
    """Find devices estimated to account for at least `share` of all rows, in one pass that shuffles only sketches.

    Sketches are merged in two stages so that no single task receives one from every input split.
    """
    if share < 10 / _TRACKED_DEVICES:
        raise ValueError(
            f"a share below {10 / _TRACKED_DEVICES} would drown in the sketch's error"
        )
    partial_sketches = (
        landed.filter(F.col("device").isNotNull())
        .withColumn("part", F.spark_partition_id() % _MERGE_TASKS)
        .groupBy("part")
        .agg(
            F.expr(f"approx_top_k_accumulate(device, {_TRACKED_DEVICES})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would return one.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {_TRACKED_DEVICES})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_k = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / share)})")
    return (
        merged.select(F.inline(top_k), "total_rows")
        .filter(F.col("count") >= share * F.col("total_rows"))
        .toDF("device", "estimated_rows", "total_rows")
    )
