"""Idempotent jobs that load the landing zone into bronze."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from airstrata.operators.enrich import enrich
from airstrata.operators.quality import any_null
from airstrata.plans.lake import Days, Lake
from airstrata.sensors import devices, lines, readings
from airstrata.sensors.schemas import REQUIRED_FIELDS
from airstrata.session import cached, run_concurrently
from airstrata.sinks.staging import recover_pending_write
from airstrata.sinks.tables import create, overwrite, overwrite_partitions, replace_days
from airstrata.sinks.upsert import upsert
from airstrata.sources.files import list_delivered_days
from airstrata.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadCounts:
    """The number of readings loaded, and how many of them are missing the required device or timestamp."""

    rows: int
    incomplete: int


def load_readings(lake: Lake, days: Days = None) -> LoadCounts:
    """Parse the landed readings for the given arrival days (default: all) and overwrite those bronze partitions.

    The landing zone and bronze are both partitioned by arrival day, so this is a single pass without a shuffle. If a
    requested day's files no longer contain any readings, its partition is cleared.
    """
    recover_pending_write(lake.bronze)
    observation = Observation()
    days = None if days is None else list(days)
    added_fields = lake.added_fields()
    landed_df = lake.landed_readings(days, added_fields).observe(
        observation,
        F.count("*").alias("rows"),
        F.count_if(any_null(REQUIRED_FIELDS)).alias("incomplete"),
    )
    bronze_df = readings.to_bronze(landed_df, list(added_fields))
    if days is None:
        overwrite_partitions(lake.bronze, bronze_df, rebalance=False)
    else:
        replace_days(lake.bronze, bronze_df, days, rebalance=False)
    counts = LoadCounts(**observation.get)
    log.info(
        "loaded %d readings, of which %d lack a device or timestamp",
        counts.rows,
        counts.incomplete,
    )
    return counts


def load_lines(lake: Lake, days: Days = None) -> None:
    """Like `load_readings`, for malformed files: load only JSON objects into bronze and quarantine invalid lines."""
    days = (
        list_delivered_days(lake.spark, lake.readings_inbox, "received")
        if days is None
        else list(days)
    )
    recover_pending_write(lake.bronze)
    added_fields = lake.added_fields()
    with cached(parse_for_loading(lake.landed_lines(days), added_fields)) as parsed_df:
        replace_days(
            lake.bronze,
            readings.to_bronze(
                lines.get_parsed_readings(parsed_df), list(added_fields)
            ),
            days,
            rebalance=False,
        )
        replace_days(
            lake.quarantined_lines, lines.get_quarantined_lines(parsed_df), days
        )


def parse_for_loading(
    lines_df: DataFrame, added_fields: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse lines, keeping the raw text only for invalid ones so that the result is cheap to cache for two writes."""
    parsed_df = lines.parse_lines(lines_df, added_fields)
    return parsed_df.withColumn(
        "line", F.when(F.col("reason").isNotNull(), F.col("line"))
    )


def quarantine_lines(lake: Lake, lines_df: DataFrame) -> None:
    """Validate without loading bronze: overwrite the quarantine partitions for the arrival days in `lines_df`."""
    replace_days(
        lake.quarantined_lines,
        lines.get_quarantined_lines(lines.parse_lines(lines_df)),
        collect_arrival_days(lines_df),
    )


def load_devices(lake: Lake) -> None:
    """Upsert the landed device list by code and quarantine rejected rows. Devices are never deleted."""
    landed_df = lake.landed_devices()
    accepted_df = devices.get_accepted_rows(landed_df)
    if _has_last_received_column(lake.devices):
        accepted_df = accepted_df.withColumn("last_received", F.lit(None).cast("date"))
    run_concurrently(
        lake.spark,
        lambda: upsert(lake.devices, accepted_df, ["code"], deduplicated=True),
        lambda: overwrite(lake.rejected_devices, devices.get_rejected_rows(landed_df)),
    )


def apply_device_updates(lake: Lake, updates_df: DataFrame) -> None:
    """Apply any number of daily device updates in a single upsert, and quarantine rejected rows by day.

    Adds a `last_received` column to the device table so that an older update never overwrites a newer one.
    Days can therefore be applied out of order, but all rows for a day must be in the same batch.
    """
    table = lake.devices
    latest_df = devices.get_latest_accepted(updates_df)

    def upsert_devices() -> None:
        if not table.exists():
            create(table, latest_df)
            return
        if not _has_last_received_column(table):
            overwrite(
                table,
                table.read().withColumn("last_received", F.lit(None).cast("date")),
            )
        existing_df = table.read().withColumnRenamed("last_received", "stored_day")
        joined_df = enrich(latest_df, existing_df, {"code": "code"}, ["stored_day"])
        upsert(
            table,
            joined_df.filter("stored_day IS NULL OR stored_day <= last_received"),
            ["code"],
            deduplicated=True,
        )

    run_concurrently(
        lake.spark,
        upsert_devices,
        lambda: replace_days(
            lake.rejected_device_updates,
            devices.get_rejected_rows(updates_df),
            collect_arrival_days(updates_df),
        ),
    )


def collect_arrival_days(df: DataFrame) -> list[date]:
    """Return the sorted distinct values of `received`."""
    return sorted(row.received for row in df.select("received").distinct().collect())


def _has_last_received_column(table: Table) -> bool:
    recover_pending_write(table)
    return table.exists() and "last_received" in table.layout().schema.names
