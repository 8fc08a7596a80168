"""Reconcile all of gold against silver and the device table, and repair it when the skipped runs are unknown."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions.columns import is_in_null_safe
from airstrata.operators.enrich import can_broadcast
from airstrata.plans.lake import Lake
from airstrata.plans.layers import read_enriched_silver
from airstrata.sensors.schemas import DEVICE_ATTRIBUTES, READING_KEY
from airstrata.session import temporary_copy
from airstrata.sinks.staging import recover_pending_write
from airstrata.sinks.tables import add_columns, append, create
from airstrata.sinks.upsert import FILE_COLUMN, upsert_prejoined, with_file_column
from airstrata.sources.files import list_delivered_days

_DEVICE_DAY_KEY = ["device", "timestamp"]


def repair_gold(lake: Lake) -> DataFrame:
    """Upsert silver readings that are missing or stale in gold, and return the repaired rows with a `finding` column.

    The finding is `missing` if gold lacked the reading, `stale_reading` if any of the reading's own values differed,
    and `stale_device` otherwise. Findings are appended to `lake.gold_findings` with the check timestamp before gold is
    modified. Readings that exist only in gold, such as those archived from silver, are left unchanged.

    Both tables are scanned once, without shuffling readings, to compare checksums per device and day. Only mismatched
    device-days are joined row by row, and only files that contain a stale row are rewritten. The repair is idempotent:
    a second run finds nothing and does not modify gold.
    """
    recover_pending_write(lake.gold)
    expected_df = read_enriched_silver(
        lake, broadcast=can_broadcast(lake.devices.read())
    )
    if not lake.gold.exists():
        create(lake.gold, expected_df.limit(0))
    if lake.gold_findings.exists():
        add_columns(lake.gold_findings, lake.added_fields())
    checked_at = datetime.now(UTC).strftime("%Y%m%dT%H%M%S.%fZ")
    with temporary_copy(
        _find_mismatched_device_days(expected_df, _read_unarchived_gold(lake))
    ) as mismatched_df:
        days = {
            row.day
            for row in mismatched_df.selectExpr("string(timestamp) AS day")
            .distinct()
            .collect()
        }
        expected_subset_df, stored_subset_df = (
            df.filter(is_in_null_safe("timestamp", days))
            .join(mismatched_df, _DEVICE_DAY_KEY, "left_semi")
            .select(df.columns)
            for df in (expected_df, with_file_column(lake.gold.read()))
        )
        discrepancies_df = _find_discrepancies(
            expected_subset_df, stored_subset_df
        ).withColumn("checked_at", F.lit(checked_at))
        append(lake.gold_findings, discrepancies_df, rebalance=False)
    findings_df = lake.gold_findings.read_where("checked_at", [checked_at])
    upsert_prejoined(lake.gold, findings_df, READING_KEY)
    return findings_df.drop(FILE_COLUMN, "checked_at")


def _read_unarchived_gold(lake: Lake) -> DataFrame:
    """Read gold without the days archived out of silver, which would all mismatch and have no source for a repair."""
    archived_days, silver_days = (
        set(list_delivered_days(lake.spark, table.path, "timestamp"))
        for table in (lake.archive, lake.silver)
    )
    return lake.gold.read().filter(
        ~F.col("timestamp").isin(archived_days - silver_days).eqNullSafe(True)
    )


def _find_mismatched_device_days(
    expected_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return the device-days whose 64-bit row hashes XOR to nonzero. Rows that are equal on both sides cancel out."""
    # xxhash64 skips nulls, so include null flags to detect a value that moved to an adjacent column.
    checksum = F.xxhash64(
        *expected_df.columns, *map(F.isnull, expected_df.columns)
    ).alias("checksum")
    checksums_df = expected_df.select(*_DEVICE_DAY_KEY, checksum).union(
        stored_df.select(*_DEVICE_DAY_KEY, checksum)
    )
    return (
        checksums_df.groupBy(_DEVICE_DAY_KEY)
        .agg(F.bit_xor("checksum").alias("rest"))
        .filter("rest != 0")
        .drop("rest")
    )


def _find_discrepancies(expected_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    value_columns = [name for name in expected_df.columns if name not in READING_KEY]
    joined_df = expected_df.join(
        stored_df.select(
            *READING_KEY, F.struct(*value_columns).alias("was"), FILE_COLUMN
        ),
        list(READING_KEY),
        "left",
    )

    def columns_differ(names: list[str]) -> Column:
        return F.struct(*names) != F.struct(
            *[F.col("was")[name].alias(name) for name in names]
        )

    finding = (
        F.when(F.col("was").isNull(), "missing")
        .when(
            columns_differ(
                [name for name in value_columns if name not in DEVICE_ATTRIBUTES]
            ),
            "stale_reading",
        )
        .when(columns_differ(list(DEVICE_ATTRIBUTES)), "stale_device")
    )
    return joined_df.select(
        *expected_df.columns, finding.alias("finding"), FILE_COLUMN
    ).filter("finding IS NOT NULL")
