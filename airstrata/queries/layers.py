"""Queries that run the silver, gold and report jobs, individually or as end-to-end refreshes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.analytics.reports import monthly_averages
from airstrata.plans import (
    bronze,
    erasure,
    layers,
    maintenance,
    masking,
    repair,
    retention,
)
from airstrata.plans.catch_up import catch_up
from airstrata.plans.lake import Lake
from airstrata.queries.sandbox import (
    Exports,
    create_disposable_lake,
    seed_lake,
    land_readings,
    create_lake,
)
from airstrata.sensors import devices, readings
from airstrata.sensors.schemas import (
    AVERAGE_REPORT_SCHEMA,
    GOLD_COLUMNS,
    READING_KEY,
    SILVER_COLUMNS,
)
from airstrata.sinks.reports import read_reports
from airstrata.sinks.tables import append, compact, create
from airstrata.sinks.upsert import upsert
from airstrata.sources.files import list_delivered_days


def report_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly report from the landing readings and devices in one query plan, without writing tables."""
    data = Exports(spark, data_dir)
    return monthly_averages(
        readings.to_silver(data.bronze), devices.get_accepted_rows(data.landing_devices)
    )


def silver_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all of bronze, upsert it into the existing silver table and return silver."""
    data = Exports(spark, data_dir)
    lake = create_lake(spark, bronze=data.bronze, silver=data.stored_samples)
    layers.build_silver(lake)
    return lake.silver.read()


def silver_by_dates(
    spark: SparkSession,
    data_dir: str,
    *,
    arrival_days: Sequence[str] = (
        "2024-03-18",
        "2024-03-19",
        "2024-03-31",
        "2024-05-01",
    ),
) -> DataFrame:
    """Return silver after cleaning and upserting only the given arrival days, as in a daily run or a backfill."""
    data = Exports(spark, data_dir)
    lake = create_lake(spark, bronze=data.bronze, silver=data.stored_samples)
    layers.build_silver(lake, arrival_days)
    return lake.silver.read()


def silver_first_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial silver load from bronze and return row counts per arrival day to validate it."""
    lake = create_lake(spark, bronze=Exports(spark, data_dir).bronze)
    layers.build_silver(lake)
    return lake.silver.read().groupBy("received").agg(F.count("*").alias("readings"))


def silver_relayout_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of silver partitioned by year and month instead of by day."""
    lake = create_lake(spark, silver=Exports(spark, data_dir).stored_samples)
    return maintenance.copy_by_year_and_month(
        lake.silver, lake.path("silver/samples_by_month")
    ).read()


def silver_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[str] = ("2024-03-01", "2024-03-08"),
) -> DataFrame:
    """Archive readings older than each cutoff, then return daily device summaries across silver and its archive."""
    lake, delete_dir = create_disposable_lake(
        spark, silver=Exports(spark, data_dir).stored_samples
    )
    for cutoff in cutoffs:
        for path in retention.archive_days(lake, cutoff):
            delete_dir(path)
    return retention.summarize_device_days(lake)


def silver_retention_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: tuple[str, str] = ("2024-03-01", "2024-03-08"),
    backfill_from: str = "2024-02-27",
) -> DataFrame:
    """Return the same summaries as `silver_retention`, with readings backfilled into already archived days.

    The first retention run sees only the readings that arrived before its cutoff. A backfill then adds the readings
    that arrived a day late and reloads some arrival days that were already archived.
    """
    silver_df = Exports(spark, data_dir).stored_samples
    lake = create_lake(spark, silver=silver_df.filter(F.col("received") < cutoffs[0]))
    retention.archive_days(lake, cutoffs[0])
    upsert(
        lake.silver,
        silver_df.filter(F.col("received") >= backfill_from),
        READING_KEY,
        fixed_partitions=["timestamp"],
    )
    retention.archive_days(lake, cutoffs[1])
    return retention.summarize_device_days(lake)


def silver_retention_resends(
    spark: SparkSession, data_dir: str, *, cutoff: str = "2024-03-19"
) -> DataFrame:
    """Archive silver, load the landing readings into it, archive again and return daily device summaries.

    Some archived readings are resent individually, with different measures or on a different arrival day. All archived
    keys are retained, so each reading is counted once regardless of its age.
    """
    data = Exports(spark, data_dir)
    lake = create_lake(spark, bronze=data.bronze, silver=data.stored_samples)
    retention.archive_days(lake, cutoff, remember_days=None)
    layers.build_silver(lake)
    retention.archive_days(lake, cutoff, remember_days=None)
    return retention.summarize_device_days(lake)


def gold_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after its initial load from the existing silver and device tables."""
    data = Exports(spark, data_dir)
    lake = create_lake(spark, silver=data.stored_samples, devices=data.stored_devices)
    layers.build_gold(lake)
    return lake.gold.read()


def gold_by_dates(
    spark: SparkSession,
    data_dir: str,
    *,
    event_days: Sequence[str] = (
        "2024-02-28",
        "2024-02-29",
        "2024-03-01",
        "2024-03-02",
    ),
) -> DataFrame:
    """Return gold after updating devices and rebuilding the given event days. Other days keep their old attributes."""
    data = Exports(spark, data_dir)
    lake = create_lake(
        spark,
        silver=data.stored_samples,
        gold=data.gold,
        devices=data.stored_devices,
        landed_devices=data.landing_devices,
    )
    bronze.load_devices(lake)
    layers.build_gold(lake, event_days)
    return lake.gold.read()


def gold_area_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply device updates to all of gold and count the readings that move in and out of each area per month."""
    data = Exports(spark, data_dir)
    lake = create_lake(
        spark,
        gold=data.gold,
        devices=data.stored_devices,
        landed_devices=data.landing_devices,
    )
    bronze.load_devices(lake)
    return maintenance.apply_device_changes(lake)


def average_report(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Publish gold's averages per month and area as a CSV report and read it back."""
    lake = create_lake(spark, gold=Exports(spark, data_dir).gold)
    layers.publish_report(lake, run_date)
    return _read_single_report(lake)


def incremental_average_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landing readings into gold and return the updated report, without rereading unchanged gold files."""
    data = Exports(spark, data_dir)
    lake = create_lake(spark, gold=data.gold)
    layers.update_averages(lake)
    layers.upsert_gold(
        lake, readings.to_gold(readings.to_silver(data.bronze), data.stored_devices)
    )
    layers.update_report(lake)
    return layers.update_averages(lake)


def landing_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five jobs on an empty lake and return the CSV report."""
    data = Exports(spark, data_dir)
    lake = create_lake(
        spark, landed_readings=data.landing_samples, landed_devices=data.landing_devices
    )
    layers.refresh(lake)
    return _read_single_report(lake)


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_ends: Sequence[date] = (date(2024, 3, 24), date(2024, 3, 31)),
) -> DataFrame:
    """Return gold after refreshing arrival days in batches: one up to each date in `batch_ends`, then the rest."""
    data = Exports(spark, data_dir)
    lake = _create_seeded_lake(data, landed_readings=data.landing_samples)
    days = list_delivered_days(spark, lake.readings_inbox, "received")
    for previous_end, batch_end in zip(
        [date.min, *batch_ends], [*batch_ends, date.max]
    ):
        batch = [day for day in days if previous_end < day <= batch_end]
        if batch:
            layers.refresh(lake, batch, run_date=batch[-1])
    return lake.gold.read()


def catch_up_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report after two catch-up runs: one over the full landing zone and one after corrections arrive."""
    data = Exports(spark, data_dir)
    lake = _create_seeded_lake(data, landed_readings=data.landing_samples)
    catch_up(lake)
    land_readings(lake, data.resent_samples)
    catch_up(lake)
    return layers.update_averages(lake)


def catch_up_with_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report after a catch-up run detects a corrected delivery and fully retracts the faulty one."""
    data = Exports(spark, data_dir)
    lake = create_lake(
        spark, landed_readings=data.landing_samples, devices=data.stored_devices
    )
    catch_up(lake, retract=True)
    land_readings(lake, data.resent_samples)
    catch_up(lake, retract=True)
    return layers.update_averages(lake)


def fix_days_through_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after a full load and an upsert of corrected arrival days. Corrections never delete rows."""
    data = Exports(spark, data_dir)
    lake = create_lake(
        spark, landed_readings=data.landing_samples, devices=data.stored_devices
    )
    layers.refresh_layers(lake)
    land_readings(lake, data.resent_samples)
    layers.refresh_layers(lake, bronze.collect_arrival_days(data.resent_samples))
    return lake.gold.read().select(*SILVER_COLUMNS, "area")


def fix_days_with_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after applying corrections with retractions, as if the faulty data had never been loaded."""
    data = Exports(spark, data_dir)
    lake = create_lake(
        spark, landed_readings=data.landing_samples, devices=data.stored_devices
    )
    layers.refresh_layers(lake)
    land_readings(lake, data.resent_samples)
    maintenance.correct_days(lake, bronze.collect_arrival_days(data.resent_samples))
    return lake.gold.read()


def new_fields_through_layers(
    spark: SparkSession, data_dir: str, *, fields: Mapping[str, str] | None = None
) -> DataFrame:
    """Evolve the layer schemas with fields from newer sensors, ingest the latest landing files and return gold."""
    data = Exports(spark, data_dir)
    fields = fields or {"firmware": "string", "battery": "double"}
    lake = create_lake(
        spark,
        landed_lines=data.landing_lines,
        silver=data.stored_samples,
        gold=data.gold,
        devices=data.stored_devices,
    )
    maintenance.add_fields(lake, fields)
    bronze.load_lines(lake)
    layers.build_gold(lake, layers.build_silver(lake))
    return lake.gold.read().select(*SILVER_COLUMNS, "area", *fields)


def erase_customer(
    spark: SparkSession, data_dir: str, *, customer: str = "Ovrelkin Estates"
) -> DataFrame:
    """Erase a customer from all lake files and return erased and remaining row counts per layer and arrival day."""
    data = Exports(spark, data_dir)
    lake, delete_dir = create_disposable_lake(
        spark,
        devices=data.stored_devices,
        bronze=data.bronze,
        silver=data.stored_samples,
        gold=data.gold,
    )
    audit_df, obsolete_paths = erasure.erase_customer(lake, customer)
    for path in obsolete_paths:
        delete_dir(path)
    return audit_df


def masked_environment_copy(
    spark: SparkSession,
    data_dir: str,
    *,
    source_env: str = "preprod",
    target_env: str = "nonprod",
    key: str = "example-mask-key",
) -> DataFrame:
    """Copy the four layers to another environment, pseudonymized, and return their union with a `layer` column."""
    data = Exports(spark, data_dir)
    target = replace(create_lake(spark), env=target_env)
    source = replace(target, env=source_env)
    seed_lake(
        source,
        devices=data.stored_devices,
        bronze=data.bronze,
        silver=data.stored_samples,
        gold=data.gold,
    )
    masking.copy_masked(source, target, key)
    layer_dfs = [
        table.read()
        .withColumnRenamed("code", "device")
        .withColumn("layer", F.lit(name))
        for name, table in target.layers.items()
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), layer_dfs
    )
    return combined_df.select("layer", *GOLD_COLUMNS)


def repair_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load device updates and corrections without the gold job, then repair and return missing or stale gold rows."""
    data = Exports(spark, data_dir)
    lake = _create_seeded_lake(
        data,
        bronze=readings.to_bronze(data.resent_samples),
        landed_devices=data.landing_devices,
    )
    bronze.load_devices(lake)
    layers.build_silver(lake)
    return repair.repair_gold(lake)


def gold_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after appending weekly batches and compacting its small files. Compaction does not change rows."""
    data = Exports(spark, data_dir)
    lake = create_lake(spark)
    staging_table = lake.table("gold/by_arrival", "received")
    days = sorted(
        partition["received"] for partition in create(staging_table, data.gold)
    )
    for offset in range(0, len(days) or 1, 7):
        append(
            lake.gold, staging_table.read_where("received", days[offset : offset + 7])
        )
    compact(lake.gold)
    return lake.gold.read()


def _create_seeded_lake(data: Exports, **datasets: DataFrame) -> Lake:
    """Seed a lake with silver and devices, then build gold from them so that one shuffle serves silver and gold."""
    lake = create_lake(
        data.spark, silver=data.stored_samples, devices=data.stored_devices, **datasets
    )
    layers.build_gold(lake)
    return lake


def _read_single_report(lake: Lake) -> DataFrame:
    return read_reports(lake.spark, lake.reports, AVERAGE_REPORT_SCHEMA).drop(
        "run_date"
    )
