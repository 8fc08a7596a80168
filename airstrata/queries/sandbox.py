"""Helpers for reading exported tables and loading them unchanged into a temporary lake."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airstrata.plans.lake import Lake
from airstrata.sensors import readings, schemas
from airstrata.session import bounded_splits, get_shared_dir, run_concurrently
from airstrata.sinks.tables import create
from airstrata.sources.folders import Folder

# Each task writes one file per arrival day, so use larger input splits than for tasks that write a single partition.
_DELIVERY_SPLIT_BYTES = 48 * 1024 * 1024


@dataclass(frozen=True)
class Exports:
    """Reader for a directory that contains one `<name>.parquet` export per table."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder.rstrip('/')}/{name}.parquet"
        )

    @property
    def landing_samples(self) -> DataFrame:
        """Raw readings from the landing zone, with unparsed timestamp strings."""
        return self._read("landing_samples", schemas.LANDED_READINGS_SCHEMA)

    @property
    def resent_samples(self) -> DataFrame:
        """Corrected readings that replace entire arrival days."""
        return self._read("resent_samples", schemas.LANDED_READINGS_SCHEMA)

    @property
    def landing_lines(self) -> DataFrame:
        """The latest landing files, one row per unparsed line."""
        return self._read("landing_lines", schemas.LANDED_LINES_SCHEMA)

    @property
    def landing_devices(self) -> DataFrame:
        """The incoming raw device list."""
        return self._read("landing_devices", schemas.DEVICES_SCHEMA)

    @property
    def device_updates(self) -> DataFrame:
        """Small daily batches of full-row device updates."""
        return self._read("device_updates", schemas.DEVICE_UPDATES_SCHEMA)

    @property
    def stored_samples(self) -> DataFrame:
        """The existing silver table from previous runs."""
        return self._read("stored_samples", schemas.CLEAN_READINGS_SCHEMA)

    @property
    def stored_devices(self) -> DataFrame:
        """The existing device table from previous runs."""
        return self._read("stored_devices", schemas.DEVICES_SCHEMA)

    @property
    def bronze(self) -> DataFrame:
        """The landing readings with their parsed event day and event timestamp."""
        return readings.to_bronze(self.landing_samples)

    @property
    def gold(self) -> DataFrame:
        """The stored readings enriched with their month and stored device attributes."""
        return readings.to_gold(self.stored_samples, self.stored_devices)


def create_lake(spark: SparkSession, **datasets: DataFrame) -> Lake:
    """Create an isolated lake in the shared directory and populate it with `seed_lake`."""
    return create_disposable_lake(spark, **datasets)[0]


def create_disposable_lake(
    spark: SparkSession, **datasets: DataFrame
) -> tuple[Lake, Callable[[str], None]]:
    """Like `create_lake`, but also return a function that deletes a directory inside the lake.

    Deletion is restricted to this lake, which contains only data created by the current run.
    """
    shared_dir = Folder(spark, get_shared_dir(spark))
    lake_name = shared_dir.reserve("lake-")
    root = f"{shared_dir.path}/{lake_name}"

    def delete_dir(path: str) -> None:
        if not path.startswith(f"{root}/") or ".." in path.split("/"):
            raise ValueError(f"{path} was not made here")
        shared_dir.discard(lake_name, path.removeprefix(f"{root}/"))

    return seed_lake(Lake(spark, root), **datasets), delete_dir


def seed_lake(lake: Lake, **datasets: DataFrame) -> Lake:
    """Write each DataFrame to the lake table named by its keyword.

    `landed_readings`, `landed_lines` and `landed_devices` are written to the landing zone instead.
    """
    landing_writers = {
        "landed_readings": land_readings,
        "landed_lines": land_lines,
        "landed_devices": land_devices,
    }
    write_tasks = [
        (
            partial(landing_writers[name], lake, df)
            if name in landing_writers
            else partial(create, getattr(lake, name), df)
        )
        for name, df in datasets.items()
    ]
    if write_tasks:
        run_concurrently(lake.spark, *write_tasks)
    return lake


def land_readings(lake: Lake, rows: DataFrame) -> None:
    """Write readings to the landing zone as JSON Lines, overwriting the partitions for their arrival days.

    The files are compressed because they would otherwise be far larger than the rest of the lake. A partition may
    contain any number of files, so no shuffle is needed.
    """
    payload_df = rows.withColumnsRenamed(schemas.JSON_KEYS)
    with bounded_splits(lake.spark, _DELIVERY_SPLIT_BYTES):
        write_landing_files(
            payload_df, lake.readings_inbox, "json", rebalance=False, compression="lz4"
        )


def land_lines(lake: Lake, rows: DataFrame) -> None:
    """Write unparsed lines to the landing zone as text files partitioned by arrival day."""
    write_landing_files(rows.select("line", "received"), lake.readings_inbox, "text")


def land_devices(lake: Lake, rows: DataFrame) -> None:
    """Write a device list to the landing zone as Parquet files."""
    rows.write.parquet(lake.devices_inbox)


def write_landing_files(
    rows: DataFrame,
    path: str,
    file_format: str,
    *,
    rebalance: bool = True,
    **options: str,
) -> None:
    """Write rows partitioned by arrival day, using dynamic partition overwrite."""
    writer = (
        (rows.hint("rebalance", "received") if rebalance else rows)
        .write.partitionBy("received")
        .options(**options)
    )
    writer.option("partitionOverwriteMode", "dynamic").save(
        path, file_format, "overwrite"
    )
