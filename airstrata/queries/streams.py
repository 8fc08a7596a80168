"""Queries that run the streaming jobs with a checkpoint restart halfway through.

Each job processes half of the arrival days and stops once it has caught up. The other half is then written, and
the job is restarted from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airstrata.plans.bronze import collect_arrival_days, load_lines
from airstrata.plans.lake import Lake
from airstrata.queries.sandbox import Exports, land_lines, create_lake
from airstrata.sensors.schemas import MEASURES
from airstrata.streaming import aggregates, layers
from airstrata.streaming.batches import await_termination_checked, read_file_stream

_AVERAGE_COLUMNS = ("readings", *[f"avg_{name}" for name in MEASURES])


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landing files as they arrive, processing each line exactly once, and return bronze."""
    lake = create_lake(spark)
    for batch_df in _split_in_half(Exports(spark, data_dir).landing_lines):
        land_lines(lake, batch_df)
        layers.ingest_lines(lake).awaitTermination()
    if not lake.bronze.exists():
        load_lines(lake, days=[])
    return lake.bronze.read()


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from a stream of raw readings. The result matches a single full batch run."""
    lake = create_lake(spark)
    _replay_deliveries(
        lake,
        _split_in_half(Exports(spark, data_dir).landing_samples),
        layers.maintain_silver,
    )
    return lake.silver.read()


def stream_gold_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from a stream of clean readings."""
    data = Exports(spark, data_dir)
    lake = create_lake(spark, devices=data.stored_devices)
    _replay_deliveries(lake, _split_in_half(data.stored_samples), layers.maintain_gold)
    return lake.gold.read()


def stream_device_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device table after upserting a stream of daily updates out of order, newer half first."""
    data = Exports(spark, data_dir)
    lake = create_lake(spark, devices=data.stored_devices)
    _replay_deliveries(
        lake, _split_in_half(data.device_updates)[::-1], layers.maintain_devices
    )
    return lake.devices.read()


def stream_average_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published averages per month and area from a stream of clean readings."""
    data = Exports(spark, data_dir)
    lake = create_lake(spark, devices=data.stored_devices)
    _replay_deliveries(
        lake, _split_in_half(data.stored_samples), aggregates.maintain_monthly_averages
    )
    return lake.monthly_averages.read().select("month", "area", *_AVERAGE_COLUMNS)


def stream_hourly_area_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly averages per area from a stream of raw readings, excluding duplicates and late arrivals."""
    data = Exports(spark, data_dir)
    lake = create_lake(spark, devices=data.stored_devices)
    _replay_deliveries(
        lake, _split_in_half(data.landing_samples), aggregates.maintain_hourly_averages
    )
    return lake.hourly_averages.read().select("hour_start", "area", *_AVERAGE_COLUMNS)


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize a stream of raw readings into each device's periods of uninterrupted reporting."""
    lake = create_lake(spark)
    _replay_deliveries(
        lake,
        _split_in_half(Exports(spark, data_dir).landing_samples),
        aggregates.maintain_sessions,
    )
    return lake.sessions.read().drop("last_day")


def _split_in_half(df: DataFrame) -> list[DataFrame]:
    days = collect_arrival_days(df)
    if len(days) < 2:
        return [df]
    is_first_half = F.col("received") < days[len(days) // 2]
    return [df.filter(is_first_half), df.filter(~is_first_half)]


def _replay_deliveries(
    lake: Lake,
    batches: list[DataFrame],
    job: Callable[[Lake, DataFrame], StreamingQuery],
) -> None:
    source_dir = lake.path("landing_zone/feed")
    for batch_df in batches:
        batch_df.write.mode("append").parquet(source_dir)
        await_termination_checked(
            job(
                lake,
                read_file_stream(lake.spark, "parquet", source_dir, batch_df.schema),
            )
        )
