"""Queries that read the landing zone and load it into bronze."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.plans import bronze
from airstrata.plans.job import read_source
from airstrata.plans.spec import Source
from airstrata.queries.sandbox import (
    Exports,
    write_landing_files,
    land_readings,
    create_lake,
)
from airstrata.sensors import lines, schemas
from airstrata.session import run_concurrently
from airstrata.sinks.reports import EXACT_CSV
from airstrata.sources.files import list_delivered_days, read_files


def bronze_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed device list into the stored device table and return the result."""
    exports = Exports(spark, data_dir)
    lake = create_lake(
        spark, devices=exports.stored_devices, landed_devices=exports.landing_devices
    )
    bronze.load_devices(lake)
    return lake.devices.read()


def device_updates_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the backlog of daily device updates and return the device table with each code's last update date."""
    exports = Exports(spark, data_dir)
    lake = create_lake(spark, devices=exports.stored_devices)
    bronze.apply_device_updates(lake, exports.device_updates)
    return lake.devices.read()


def bronze_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed JSON readings into bronze and return every row with its parsed event day and timestamp."""
    lake = create_lake(spark, landed_readings=Exports(spark, data_dir).landing_samples)
    bronze.load_readings(lake)
    return lake.bronze.read()


def bronze_fix_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after reloading only the arrival days that were redelivered."""
    exports = Exports(spark, data_dir)
    lake = create_lake(spark, landed_readings=exports.landing_samples)
    bronze.load_readings(lake)
    land_readings(lake, exports.resent_samples)
    bronze.load_readings(lake, bronze.collect_arrival_days(exports.resent_samples))
    return lake.bronze.read()


def bronze_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load malformed landing files and return bronze, with one row per JSON object line regardless of its values."""
    lake = create_lake(spark, landed_lines=Exports(spark, data_dir).landing_lines)
    bronze.load_lines(lake)
    return lake.bronze.read()


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed lines that violate the declared schema or lack a required field, with the rejection reason."""
    lake = create_lake(spark)
    bronze.quarantine_lines(lake, Exports(spark, data_dir).landing_lines)
    return lake.quarantined_lines.read()


def infer_landing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of the landing files to detect new fields and type drift."""
    lake = create_lake(spark, landed_lines=Exports(spark, data_dir).landing_lines)
    return lines.infer_fields(lake.landed_lines())


def landed_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each arrival-day partition of the three landing sources."""
    exports = Exports(spark, data_dir)
    lake = create_lake(spark)
    sources = {
        "landing_samples": exports.landing_samples,
        "resent_samples": exports.resent_samples,
        "landing_lines": exports.landing_lines,
    }

    def count_rows_by_day(name: str) -> DataFrame:
        write_landing_files(sources[name], lake.path(name), "parquet")
        grouped = read_files(
            spark, "parquet", lake.path(name), schema=sources[name].schema
        ).groupBy("received")
        return grouped.agg(F.count("*").alias("landed")).select(
            F.lit(name).alias("source"), "*"
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *[partial(count_rows_by_day, name) for name in sources]
        ),
    )


def scan_with_options(
    spark: SparkSession, data_dir: str, *, orc_from: date = date(2024, 4, 1)
) -> DataFrame:
    """Round-trip the landed readings through gzipped CSV for arrival days before `orc_from`, and ORC from then on."""
    landed_df = Exports(spark, data_dir).landing_samples
    lake = create_lake(spark)
    # Use a unique null marker that cannot collide with real values, so nulls and empty strings stay distinct.
    csv_options = {
        **EXACT_CSV,
        "header": "true",
        "sep": ";",
        "lineSep": "\n",
        "nullValue": f"null-{uuid.uuid4().hex}",
    }
    is_orc = F.col("received") >= orc_from
    run_concurrently(
        spark,
        lambda: write_landing_files(
            landed_df.filter(~is_orc),
            lake.path("csv"),
            "csv",
            compression="gzip",
            **csv_options,
        ),
        lambda: write_landing_files(landed_df.filter(is_orc), lake.path("orc"), "orc"),
    )
    sources = [
        Source(
            "csv",
            lake.path("csv"),
            schemas.LANDED_READINGS_SCHEMA,
            {**csv_options, "multiLine": "true"},
        ),
        Source("orc", lake.path("orc"), schemas.LANDED_READINGS_SCHEMA),
    ]
    source_dfs = [
        read_source(spark, source).select(
            F.lit(source.format).alias("source_format"), "*"
        )
        for source in sources
    ]
    return reduce(DataFrame.unionByName, source_dfs)


def scan_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed JSON readings using Spark's schema inference."""
    landed_df = Exports(spark, data_dir).landing_samples
    lake = create_lake(spark)
    write_landing_files(
        landed_df,
        lake.readings_inbox,
        "json",
        compression="lz4",
        ignoreNullFields="false",
    )
    return read_files(spark, "json", lake.readings_inbox).select(landed_df.columns)


def scan_partition_paths(
    spark: SparkSession, data_dir: str, *, days: Sequence[date] | None = None
) -> DataFrame:
    """Read the landed readings for the given arrival days (default: latest seven) without listing other partitions' files."""
    lake = create_lake(spark, landed_readings=Exports(spark, data_dir).landing_samples)
    days = (
        list_delivered_days(spark, lake.readings_inbox, "received")[-7:]
        if days is None
        else days
    )
    return lake.landed_readings(days).withColumnRenamed("CO2_level", "co2_level")
