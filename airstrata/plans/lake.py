"""Storage locations of an environment's landing zone, layers and reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airstrata.sensors import lines, schemas
from airstrata.sources.files import read_files
from airstrata.sources.tables import Table

Days = Iterable[date | str] | None

_STANDARD_COLUMNS = frozenset(schemas.BRONZE_COLUMNS)


@dataclass(frozen=True)
class Lake:
    """The paths and tables under `root/env`. Environments share a root but are otherwise isolated."""

    spark: SparkSession
    root: str
    env: str = "nonprod"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{self.env}/{name}"

    def table(
        self, name: str, *partitions: str, **layout_options: tuple[str, ...] | bool
    ) -> Table:
        return Table(self.spark, self.path(name), partitions, **layout_options)

    def checkpoint(self, stream_name: str) -> str:
        return self.path(f"checkpoints/{stream_name}")

    @property
    def readings_inbox(self) -> str:
        """Landing path for JSON Lines readings, with one `received=yyyy-MM-dd` folder per arrival day."""
        return self.path("landing_zone/data")

    @property
    def devices_inbox(self) -> str:
        """Landing path for the Parquet files with the latest device list."""
        return self.path("landing_zone/devices")

    @property
    def devices(self) -> Table:
        """The current state of each device code, without history."""
        return self.table("bronze/devices")

    @property
    def bronze(self) -> Table:
        """Every landed reading with its event day and timestamp, including duplicates and late arrivals."""
        return self.table("bronze/samples", "received")

    @property
    def silver(self) -> Table:
        """Deduplicated on-time readings, sorted for lookups. Partitioning by device would create too many folders."""
        return self.table("silver/samples", "timestamp", sort_by=schemas.READING_KEY)

    @property
    def archive(self) -> Table:
        """Sums and counts of readings that have aged out of silver. `retention.summarize_device_days` totals them."""
        return self.table("silver/daily_archive", "timestamp")

    @property
    def retired_keys(self) -> Table:
        """Keys of the readings in the archive's latest days, kept to avoid double-counting redelivered readings."""
        return self.table(
            "silver/retired_keys", "timestamp", sort_by=schemas.READING_KEY
        )

    @property
    def gold(self) -> Table:
        """Silver enriched with month and device attributes. Files are clustered by event day, the unit of refresh."""
        day_columns = ("timestamp",)
        return self.table(
            "gold/samples_devices",
            "month",
            "area",
            cluster_by=day_columns,
            sort_by=day_columns,
            stamped=True,
        )

    @property
    def layers(self) -> dict[str, Table]:
        """The four tables from which all others are derived."""
        return {
            "devices": self.devices,
            "bronze": self.bronze,
            "silver": self.silver,
            "gold": self.gold,
        }

    @property
    def gold_totals(self) -> Table:
        """Sums and counts per gold file, used to update the report incrementally."""
        return self.table("gold/totals_per_file", "month")

    @property
    def gold_findings(self) -> Table:
        """The missing and stale rows found by each check of gold, with their expected values."""
        return self.table("gold/findings", "checked_at")

    @property
    def loaded_deliveries(self) -> Table:
        """A fingerprint of each arrival day's landing files at the time `catch_up` loaded them."""
        return self.table("bronze/loaded_deliveries")

    @property
    def late_copies(self) -> Table:
        """Late records seen by the streaming silver job, kept because newer ones are deduplicated against them."""
        return self.table("silver/late_copies", "timestamp")

    @property
    def sessions(self) -> Table:
        """Each device's periods of uninterrupted reporting."""
        return self.table("report/device_sessions", "last_day")

    @property
    def hourly_averages(self) -> Table:
        return self.table("report/hourly_averages")

    @property
    def monthly_averages(self) -> Table:
        return self.table("report/monthly_averages")

    @property
    def device_sketches(self) -> Table:
        """A distinct-count sketch of the reporting devices per event day and area."""
        return self.table("report/device_sketches", "timestamp")

    @property
    def rejected_devices(self) -> Table:
        return self.table("quarantine/devices")

    @property
    def rejected_device_updates(self) -> Table:
        return self.table("quarantine/device_updates", "received")

    @property
    def quarantined_lines(self) -> Table:
        return self.table("quarantine/lines", "received")

    @property
    def reports(self) -> str:
        """Output path for CSV reports, with one folder per run date."""
        return self.path("report/month_area_avg_report")

    def added_fields(self) -> dict[str, str]:
        """Return the names and types of the fields added to bronze beyond its standard schema."""
        bronze = self.bronze
        fields = bronze.latest_layout().schema if bronze.exists() else []
        return {
            field.name: field.dataType.simpleString()
            for field in fields
            if field.name.lower() not in _STANDARD_COLUMNS
        }

    def landed_readings(
        self, days: Days = None, added_fields: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Read the readings for the given arrival days (default: all) with the declared schema plus `added_fields`."""
        schema = schemas.build_landed_json_schema(added_fields or {})
        return read_files(
            self.spark,
            "json",
            self.readings_inbox,
            schema=schema,
            day_column="received",
            days=days,
        )

    def landed_lines(self, days: Days = None) -> DataFrame:
        """Read the same files as `landed_readings`, as raw text lines."""
        text_df = read_files(
            self.spark,
            "text",
            self.readings_inbox,
            schema=lines.TEXT_SCHEMA,
            options=lines.TEXT_OPTIONS,
            day_column="received",
            days=days,
        )
        return lines.from_text_files(text_df)

    def landed_devices(self) -> DataFrame:
        return read_files(
            self.spark, "parquet", self.devices_inbox, schema=schemas.DEVICES_SCHEMA
        )
