"""The silver, gold and report jobs, and the end-to-end refresh that runs arrival days through all layers.

Each job reads the stored output of the previous one. Jobs are safe to retry: rerunning one after any failure
produces the same tables as an uninterrupted run.
"""

from __future__ import annotations

from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.operators.averages import finalize_partial_aggregates, partial_aggregates
from airstrata.operators.enrich import can_broadcast
from airstrata.operators.quality import enforce_constraints
from airstrata.operators.ranking import find_skewed_key_hashes
from airstrata.plans.bronze import load_devices, load_readings
from airstrata.plans.lake import Days, Lake
from airstrata.sensors import readings
from airstrata.sensors.schemas import (
    MAX_DELAY_DAYS,
    MEASURES,
    READING_KEY,
    SILVER_COLUMNS,
)
from airstrata.session import cached, run_concurrently
from airstrata.sinks.reports import write_report
from airstrata.sinks.rollup import update_file_totals
from airstrata.sinks.upsert import upsert
from airstrata.sources.folders import Folder

# Silver files with fewer rows are compacted when writing gold; otherwise each would produce a tiny file per area.
_LARGE_FILE_ROWS = 20_000

# A key with this many duplicates is skewed and must be reduced before its rows are shuffled to a single task.
_SKEW_THRESHOLD_ROWS = 250_000


def build_silver(
    lake: Lake, arrival_days: Days = None, *, max_delay_days: int = MAX_DELAY_DAYS
) -> list[date]:
    """Clean the bronze readings for the given arrival days (default: all) and upsert them into silver.

    Deduplication applies only within this batch; the retained record always replaces the stored row. Returns the
    event days that were written, to be passed to `build_gold`.

    A single range shuffle on day, device and timestamp both co-locates duplicates and clusters the rows for silver's
    files. Only a batch with a skewed key is reduced first and then shuffled again for the write.
    """
    added_columns = list(lake.added_fields())
    bronze_df = readings.drop_null_keys(
        lake.bronze.read_where("received", arrival_days)
    )
    key = READING_KEY
    use_range_partitioning = not find_skewed_key_hashes(
        bronze_df, READING_KEY, _SKEW_THRESHOLD_ROWS
    )
    if use_range_partitioning:
        key = ("timestamp", *READING_KEY)
        bronze_df = bronze_df.repartitionByRange(*key)
    cleaned_df = readings.to_silver(bronze_df, max_delay_days, added_columns, key)
    validated_df = enforce_constraints(
        cleaned_df, key, readings.silver_rules(max_delay_days)
    )
    with (
        cached(validated_df)
        if use_range_partitioning and lake.silver.exists()
        else nullcontext()
    ):
        written_partitions = upsert(
            lake.silver,
            validated_df,
            READING_KEY,
            fixed_partitions=["timestamp"],
            deduplicated=True,
            arranged=use_range_partitioning,
        )
    return sorted(
        date.fromisoformat(partition["timestamp"]) for partition in written_partitions
    )


def build_gold(lake: Lake, event_days: Days = None) -> None:
    """Enrich silver for the given event days (default: all) with current device attributes and upsert it into gold.

    Silver and gold files are both clustered by day, so readings are not shuffled if the device table can be broadcast.
    """
    days = None if event_days is None else list(event_days)
    silver_df = lake.silver.read_where("timestamp", days)
    skip_shuffle = silver_df.count() > _LARGE_FILE_ROWS * len(
        silver_df.inputFiles()
    ) and can_broadcast(lake.devices.read())
    upsert_gold(
        lake,
        read_enriched_silver(lake, days, broadcast=skip_shuffle),
        arranged=skip_shuffle,
    )


def read_enriched_silver(
    lake: Lake, event_days: Days = None, *, broadcast: bool = False
) -> DataFrame:
    """Return the expected gold rows for the given event days (default: all days in silver)."""
    silver_df = lake.silver.read_where("timestamp", event_days)
    devices_df = lake.devices.read()
    added_columns = [
        name for name in silver_df.columns if name.lower() not in SILVER_COLUMNS
    ]
    return readings.to_gold(
        silver_df, F.broadcast(devices_df) if broadcast else devices_df, added_columns
    )


def upsert_gold(lake: Lake, df: DataFrame, *, arranged: bool = False) -> None:
    """Upsert into gold. A reading's timestamp fixes its month and day, but a device update can change its area."""
    upsert(
        lake.gold,
        df,
        READING_KEY,
        fixed_partitions=["month"],
        fixed_day="timestamp",
        arranged=arranged,
    )


def publish_report(lake: Lake, run_date: date | str | None = None) -> str:
    """Write the averages of all gold rows per month and area as a dated CSV report, and return its folder."""
    return write_report(readings.to_report(lake.gold.read()), lake.reports, run_date)


def update_report(
    lake: Lake, run_date: date | str | None = None, *, rescan: bool = False
) -> str:
    """Publish the same report as `publish_report` incrementally, reading only gold files added since the last update."""
    return write_report(
        update_averages(lake, rescan=rescan).drop("readings"), lake.reports, run_date
    )


def update_averages(lake: Lake, *, rescan: bool = False) -> DataFrame:
    """Update the stored totals per gold file, and return the `readings` count and averages per month and area.

    Every write to gold marks the month partitions it changes. Only those are listed, and only their new files are read.
    Pass `rescan` once after an external tool has modified gold's files.
    """
    update_file_totals(
        lake.gold, lake.gold_totals, partial_aggregates(MEASURES), rescan=rescan
    )
    return (
        lake.gold_totals.read()
        .groupBy("month", "area")
        .agg(*finalize_partial_aggregates(MEASURES))
    )


def refresh_layers(lake: Lake, arrival_days: Days = None) -> None:
    """Refresh bronze, silver and gold from the given arrival days (default: all) and any landed device list.

    Gold is refreshed for the event days that the batch touched. Using the arrival days would miss readings that
    arrived a day late.
    """
    days = None if arrival_days is None else list(arrival_days)

    def load_bronze_and_silver() -> list[date]:
        load_readings(lake, days)
        return build_silver(lake, days)

    def load_landed_devices() -> None:
        if Folder(lake.spark, lake.devices_inbox).data_names():
            load_devices(lake)

    event_days, _ = run_concurrently(
        lake.spark, load_bronze_and_silver, load_landed_devices
    )
    build_gold(lake, event_days)


def refresh(
    lake: Lake, arrival_days: Days = None, run_date: date | str | None = None
) -> str:
    """Run all five jobs in order, from the landing zone to the report, and return the report's folder."""
    refresh_layers(lake, arrival_days)
    return update_report(lake, run_date)
