"""Score how anomalous each reading is for its device and time of week, across all three measures.

CO2 varies in proportion to its level, so it is modelled on a log scale. In this module, a measure's `signal` is its
value on the model's scale.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.functions.columns import clamp
from airstrata.functions.timestamps import day_type, utc_hour
from airstrata.operators.enrich import enrich
from airstrata.sensors.readings import nullify_fault_codes, join_device_attributes
from airstrata.sensors.schemas import MEASURES, READING_KEY
from airstrata.session import materialize

# Weight of the area's weekly profile in each hourly slot, as an equivalent number of device readings.
_AREA_PRIOR_WEIGHT = 2.0

# Each device's standard deviation is shrunk towards these typical values, weighted as `_STDDEV_PRIOR_WEIGHT` readings.
PRIOR_STDDEV = {"co2_level": 0.08, "humidity": 3.0, "temperature": 1.2}
_STDDEV_PRIOR_WEIGHT = 20.0

# Clip residuals to this many prior standard deviations during fitting, so spikes do not inflate the estimates.
_CLIP_SIGMAS = 5.0

_MEASURE_PAIRS = tuple(combinations(MEASURES, 2))


def score_readings(silver: DataFrame, devices: DataFrame) -> DataFrame:
    """Return each reading with its `expected_` values, an `anomaly_score`, and the `main_measure` driving the score.

    The expected value is the device's leave-one-out mean for the same hour and day type (weekday, Saturday or Sunday),
    shrunk towards its area's profile when the device has few readings. The score is the Mahalanobis distance from that
    value under the device's own standard deviations and correlations, normalized for the number of measures present.
    It is about 1 for a typical reading and rarely exceeds 3 by chance. Fault codes are scored but excluded from
    fitting. If no measure can be compared, the score is 0 and `main_measure` is null.
    """
    slot = day_type("timestamp") * 24 + utc_hour("detailed_timestamp")
    signals_df = silver.withColumns(
        {"slot": slot, **_build_measure_columns("signal", _measure_signal)}
    )
    signals_df = signals_df.withColumns(_build_measure_columns("sound", _valid_signal))

    profiles_df = materialize(_build_weekly_profiles(signals_df, devices))
    expected_df = signals_df.join(profiles_df, ["device", "slot"]).withColumns(
        _build_measure_columns("expected", _expected_signal)
    )
    stats_df = materialize(_compute_residual_stats(expected_df))
    z_scores_df = enrich(
        expected_df, stats_df, {"device": "device"}, stats_df.columns[1:]
    ).withColumns(_build_measure_columns("z", _z_score))

    return z_scores_df.withColumn(
        "expected_co2_level", F.expm1("expected_co2_level")
    ).select(
        *READING_KEY,
        "area",
        *MEASURES,
        *[f"expected_{name}" for name in MEASURES],
        _mahalanobis_distance().alias("anomaly_score"),
        _most_anomalous_measure().alias("main_measure"),
    )


def _build_measure_columns(
    prefix: str, build_column: Callable[[str], Column]
) -> dict[str, Column]:
    return {f"{prefix}_{name}": build_column(name) for name in MEASURES}


def _measure_signal(name: str) -> Column:
    return (
        F.log1p(clamp(F.col(name), low=0))
        if name == "co2_level"
        else F.col(name).cast("double")
    )


def _valid_signal(name: str) -> Column:
    return F.when(nullify_fault_codes(name).isNotNull(), F.col(f"signal_{name}"))


def _build_weekly_profiles(signals_df: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute each signal's sum, count and `prior_` (device mean plus area offset) per device and weekly slot."""

    def device_mean(name: str) -> Column:
        device_window = Window.partitionBy("device")
        return F.try_divide(
            F.sum(f"sum_{name}").over(device_window),
            F.sum(f"count_{name}").over(device_window),
        )

    def area_offset(name: str) -> Column:
        return F.avg(
            F.try_divide(f"sum_{name}", f"count_{name}") - F.col(f"level_{name}")
        ).alias(f"swing_{name}")

    def prior_mean(name: str) -> Column:
        return F.col(f"level_{name}") + F.coalesce(f"swing_{name}", F.lit(0.0))

    slot_stats_df = signals_df.groupBy("device", "slot").agg(
        *[F.sum(f"sound_{name}").alias(f"sum_{name}") for name in MEASURES],
        *[F.count(f"sound_{name}").alias(f"count_{name}") for name in MEASURES],
    )
    # Use a struct as the join key so that null areas match each other.
    enriched_df = join_device_attributes(slot_stats_df, devices).withColumn(
        "place", F.struct("area", "slot")
    )
    enriched_df = materialize(
        enriched_df.withColumns(_build_measure_columns("level", device_mean))
    )
    area_offsets_df = materialize(
        enriched_df.groupBy("place").agg(*map(area_offset, MEASURES))
    )
    prior_columns = _build_measure_columns("prior", prior_mean)
    return (
        enriched_df.join(area_offsets_df, "place")
        .withColumns(prior_columns)
        .select(*slot_stats_df.columns, "area", *prior_columns)
    )


def _expected_signal(name: str) -> Column:
    current_signal = F.col(f"sound_{name}")
    others_sum = F.coalesce(f"sum_{name}", F.lit(0.0)) - F.coalesce(
        current_signal, F.lit(0.0)
    )
    others_count = F.col(f"count_{name}") - current_signal.isNotNull().cast("int")
    return (others_sum + _AREA_PRIOR_WEIGHT * F.col(f"prior_{name}")) / (
        others_count + _AREA_PRIOR_WEIGHT
    )


def _compute_residual_stats(expected_df: DataFrame) -> DataFrame:
    """Compute each signal's residual standard deviation (`spread_`) and the pairwise correlations per device."""

    def clipped_residual(name: str) -> Column:
        scaled_residual = (
            F.col(f"sound_{name}") - F.col(f"expected_{name}")
        ) / PRIOR_STDDEV[name]
        return F.coalesce(
            clamp(scaled_residual, -_CLIP_SIGMAS, _CLIP_SIGMAS), F.lit(0.0)
        )

    def sum_of_products(left: str, right: str) -> Column:
        return F.sum(F.col(f"deviation_{left}") * F.col(f"deviation_{right}"))

    sum_squares = {
        name: sum_of_products(name, name) + _STDDEV_PRIOR_WEIGHT for name in MEASURES
    }
    stddevs = [
        (
            PRIOR_STDDEV[name]
            * F.sqrt(
                sum_squares[name] / (F.count(f"sound_{name}") + _STDDEV_PRIOR_WEIGHT)
            )
        ).alias(f"spread_{name}")
        for name in MEASURES
    ]
    correlations = [
        (sum_of_products(a, b) / F.sqrt(sum_squares[a] * sum_squares[b])).alias(
            f"{a}_with_{b}"
        )
        for a, b in _MEASURE_PAIRS
    ]
    return (
        expected_df.withColumns(_build_measure_columns("deviation", clipped_residual))
        .groupBy("device")
        .agg(*stddevs, *correlations)
    )


def _z_score(name: str) -> Column:
    return (F.col(f"signal_{name}") - F.col(f"expected_{name}")) / F.col(
        f"spread_{name}"
    )


def _mahalanobis_distance() -> Column:
    """Return the Mahalanobis distance normalized for the measures present. Missing ones are zero and uncorrelated."""
    is_present = {name: F.col(f"z_{name}").isNotNull().cast("int") for name in MEASURES}
    x, y, z = (F.coalesce(f"z_{name}", F.lit(0.0)) for name in MEASURES)
    corr_xy, corr_xz, corr_yz = (
        F.col(f"{a}_with_{b}") * is_present[a] * is_present[b]
        for a, b in _MEASURE_PAIRS
    )
    # Decorrelate the measures by regressing each on the preceding ones and keeping the residual.
    y_residual = y - corr_xy * x
    y_variance = 1 - corr_xy * corr_xy
    beta_zy = (corr_yz - corr_xy * corr_xz) / y_variance
    z_residual = z - corr_xz * x - beta_zy * y_residual
    z_variance = 1 - corr_xz * corr_xz - beta_zy * beta_zy * y_variance
    squared_distance = (
        x * x
        + y_residual * y_residual / y_variance
        + z_residual * z_residual / z_variance
    )
    return F.sqrt(squared_distance / F.greatest(sum(is_present.values()), F.lit(1)))


def _most_anomalous_measure() -> Column:
    max_abs_z = F.greatest(*[F.abs(f"z_{name}") for name in MEASURES])
    return F.coalesce(
        *[F.when(F.abs(f"z_{name}") == max_abs_z, name) for name in MEASURES]
    )
