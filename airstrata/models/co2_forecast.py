"""Hourly CO2 forecast per device for a given day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions.timestamps import day_type, utc_hour, utc_midnight
from airstrata.sensors.readings import nullify_fault_codes

# Weights of a historical reading, by its offset from the forecast hour and by its day type.
# The small weights provide a fallback for devices with sparse history.
_HOUR_OFFSET_WEIGHTS = {-2: 0.01, -1: 0.1, 0: 1.0, 1: 0.1, 2: 0.01}
_BASE_HOUR_WEIGHT = 0.0005
_OTHER_DAY_TYPE_WEIGHT = 0.03


def forecast_co2(silver: DataFrame, day: date) -> DataFrame:
    """Return 24 hourly forecasts for each device with a valid CO2 value before `day`.

    Each row holds `device`, `hour_start`, `history` and `forecast_co2_level`. The forecast is a weighted mean of
    the device's earlier values, computed on a log scale to dampen spikes. A single aggregation reduces the readings
    to 24 pairs of sums per device, and smoothing is applied to those sums.
    """
    weight = F.when(day_type("timestamp") == day_type(F.lit(day)), 1.0).otherwise(
        _OTHER_DAY_TYPE_WEIGHT
    )
    log_co2 = F.log1p(F.greatest("co2_level", F.lit(0)))
    hourly_df = (
        silver.filter(
            (F.col("timestamp") < day) & nullify_fault_codes("co2_level").isNotNull()
        )
        .groupBy("device", utc_hour("detailed_timestamp").alias("hour"))
        .agg(
            F.count("*").alias("history"),
            F.sum(weight).alias("weight"),
            F.sum(weight * log_co2).alias("total"),
        )
    )
    profiles_df = hourly_df.groupBy("device").agg(
        *[F.sum(name).alias(name) for name in ("history", "weight", "total")],
        F.map_from_entries(
            F.collect_list(F.struct("hour", F.struct("weight", "total")))
        ).alias("hours"),
    )

    def smooth_over_hours(name: str) -> Column:
        weighted_terms = [
            hour_weight
            * F.coalesce(
                F.try_element_at("hours", (F.col("hour") + offset + 24) % 24)[name],
                F.lit(0.0),
            )
            for offset, hour_weight in _HOUR_OFFSET_WEIGHTS.items()
        ]
        return sum(weighted_terms, _BASE_HOUR_WEIGHT * F.col(name))

    return profiles_df.withColumn(
        "hour", F.explode(F.sequence(F.lit(0), F.lit(23)))
    ).select(
        "device",
        F.timestamp_seconds(
            F.unix_seconds(utc_midnight(day)) + F.col("hour") * 3600
        ).alias("hour_start"),
        "history",
        F.expm1(smooth_over_hours("total") / smooth_over_hours("weight")).alias(
            "forecast_co2_level"
        ),
    )
