"""Impute missing or fault-coded humidity readings from CO2 and temperature.

Occupancy raises both CO2 and humidity, while warmer air has lower relative humidity. These effects vary by room,
so a separate linear regression is fitted per device, solved in closed form from a single aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions.columns import clamp
from airstrata.operators.enrich import enrich
from airstrata.sensors.readings import nullify_fault_codes
from airstrata.session import materialize

# CO2 above this level indicates a sensor spike rather than occupancy.
MAX_PLAUSIBLE_CO2 = 2_200

# Per-device slopes are shrunk towards a fleet-wide prior with the weight of this many readings.
_FLEET_PRIOR_WEIGHT = 10
_FALLBACK_HUMIDITY = 50.0

_COVARIANCE_PAIRS = (
    ("co2", "co2"),
    ("warmth", "warmth"),
    ("co2", "warmth"),
    ("co2", "humid"),
    ("warmth", "humid"),
)


@dataclass(frozen=True)
class HumidityModel:
    """Per-device means and covariances, with fleet-wide priors for devices with little or no history."""

    devices: DataFrame
    fleet: dict[str, float | None]

    @classmethod
    def fit(cls, silver: DataFrame) -> HumidityModel:
        training_df = silver.withColumns(
            {
                **_feature_columns(),
                "humid": nullify_fault_codes("humidity").cast("double"),
            }
        ).dropna(subset="humid")
        has_features = F.col("co2").isNotNull() & F.col("warmth").isNotNull()
        agg_exprs = {f"mean_{name}": F.avg(name) for name in ("co2", "warmth", "humid")}
        agg_exprs |= {
            f"{a}_{b}": F.covar_pop(F.when(has_features, F.col(a)), b)
            for a, b in _COVARIANCE_PAIRS
        }
        per_device_df = training_df.groupBy("device").agg(
            F.count_if(has_features).alias("history"),
            *[expr.alias(name) for name, expr in agg_exprs.items()],
        )
        stats_df = materialize(per_device_df)
        return cls(
            stats_df,
            stats_df.agg(*[F.avg(name).alias(name) for name in agg_exprs])
            .first()
            .asDict(),
        )

    def predict(self, silver: DataFrame) -> DataFrame:
        """Add `predicted_humidity` without using the row's own humidity. Missing features contribute nothing."""
        co2, temp = (
            feature - self._mean(name) for name, feature in _feature_columns().items()
        )
        # Covariances between CO2 (c), temperature (t) and humidity (h).
        cc, tt, ct, ch, th = (
            self._covariance(f"{a}_{b}") for a, b in _COVARIANCE_PAIRS
        )
        joint_adjustment = F.try_divide(
            (ch * tt - th * ct) * co2 + (th * cc - ch * ct) * temp, cc * tt - ct * ct
        )
        adjustment = F.coalesce(
            joint_adjustment,
            F.try_divide(ch * co2, cc),
            F.try_divide(th * temp, tt),
            F.lit(0.0),
        )
        prediction = (
            F.coalesce(self._mean("humid"), F.lit(_FALLBACK_HUMIDITY)) + adjustment
        )

        df = enrich(
            silver, self.devices, {"device": "device"}, self.devices.columns[1:]
        )
        df = df.withColumn("predicted_humidity", prediction)
        return df.select(
            *silver.columns,
            clamp(F.col("predicted_humidity"), 0.0, 100.0).alias("predicted_humidity"),
        )

    def _mean(self, name: str) -> Column:
        return F.coalesce(
            f"mean_{name}", F.lit(self.fleet[f"mean_{name}"]).cast("double")
        )

    def _covariance(self, name: str) -> Column:
        device_term = F.coalesce(F.col("history") * F.col(name), F.lit(0.0))
        return device_term + _FLEET_PRIOR_WEIGHT * (self.fleet[name] or 0.0)


def fill_humidity(silver: DataFrame, first_day: date) -> DataFrame:
    """Train on readings before `first_day`, and return predicted and imputed humidity from that day onwards."""
    is_training = F.col("timestamp") < first_day
    scored_df = HumidityModel.fit(silver.filter(is_training)).predict(
        silver.filter(~is_training)
    )
    imputed = F.coalesce(
        nullify_fault_codes("humidity").cast("double"), "predicted_humidity"
    ).alias("filled_humidity")
    return scored_df.select(
        "device", "detailed_timestamp", "humidity", "predicted_humidity", imputed
    )


def _feature_columns() -> dict[str, Column]:
    co2 = nullify_fault_codes("co2_level").cast("double")
    return {
        "co2": F.when(co2 <= MAX_PLAUSIBLE_CO2, co2),
        "warmth": nullify_fault_codes("temperature").cast("double"),
    }
