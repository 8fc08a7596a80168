"""Per-device temperature levels, adjusted for area-wide hourly effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstrata.functions.text import null_if_empty
from airstrata.functions.timestamps import HOUR, period_index
from airstrata.sensors.readings import nullify_fault_codes, join_device_attributes
from airstrata.session import cached, materialize

BROADCAST_BYTES = 32 * 1024 * 1024
_BYTES_PER_SLOT = 64


def compute_adjusted_temperatures(
    silver: DataFrame, devices: DataFrame, *, passes: int = 10
) -> DataFrame:
    """Fit temperature = device level + slot effect by alternating means, where a slot is an (area, hour) pair.

    Effects are initialized to zero, and `adjusted_temperature` is the device level from the final pass. Readings are
    pre-aggregated by device and slot, so a device has at most one row per hour. The aggregates stay partitioned by
    device, so as long as the slot effects can be broadcast, a pass only shuffles one partial sum per slot and task.
    """
    hourly_df = (
        silver.filter(nullify_fault_codes("temperature").isNotNull())
        .groupBy("device", period_index("detailed_timestamp", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("readings"),
            F.sum(F.col("temperature").cast("double")).alias("total"),
        )
    )
    # No area is an empty string at this point, so it is a safe sentinel for null in the join key.
    partitioned_df = (
        join_device_attributes(hourly_df, devices)
        .fillna("", "area")
        .repartition("device")
    )
    slot_key = ["area", "hour"]
    readings = F.col("readings")
    total = F.col("total")
    by_device = Window.partitionBy("device")

    with cached(partitioned_df.sortWithinPartitions("device")) as cached_df:
        (slot_bytes,) = (
            cached_df.select(slot_key)
            .distinct()
            .agg(F.sum(F.octet_length("area") + _BYTES_PER_SLOT))
            .first()
        )
        use_broadcast = (slot_bytes or 0) <= BROADCAST_BYTES
        fitted_df = cached_df.withColumn("effect", F.lit(0.0))
        for _ in range(passes - 1):
            level = F.sum(total - readings * F.col("effect")).over(by_device) / F.sum(
                readings
            ).over(by_device)
            effects_df = (
                fitted_df.withColumn("level", level)
                .groupBy(slot_key)
                .agg(
                    (F.sum(total - readings * F.col("level")) / F.sum(readings)).alias(
                        "effect"
                    )
                )
            )
            fitted_df = cached_df.join(
                F.broadcast(effects_df) if use_broadcast else materialize(effects_df),
                slot_key,
            )
        return materialize(
            fitted_df.groupBy("device", null_if_empty("area").alias("area")).agg(
                F.sum(readings).alias("readings"),
                (F.sum(total) / F.sum(readings)).alias("avg_temperature"),
                (F.sum(total - readings * F.col("effect")) / F.sum(readings)).alias(
                    "adjusted_temperature"
                ),
            )
        )
