"""Incremental refresh that detects new or changed arrival days by comparing the landing zone with previous loads."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
from pyspark.sql import functions as F

from airstrata.plans.lake import Lake
from airstrata.plans.layers import refresh, refresh_layers, update_report
from airstrata.plans.maintenance import correct_days
from airstrata.sinks.staging import recover_pending_write
from airstrata.sinks.upsert import upsert
from airstrata.sources.files import parse_date, list_delivered_days, read_files


def catch_up(
    lake: Lake,
    *,
    since: date | str = date.min,
    run_date: date | str | None = None,
    retract: bool = False,
) -> list[date]:
    """Refresh all arrival days with new or changed landing files in one batch, and return those days.

    A day is marked as loaded only after the report is written, using the fingerprint taken before the load began. After
    a failure, or if a file lands during the run, the next call therefore reprocesses the day. If nothing has changed,
    nothing is written. Use `since` to skip listing earlier days once they can no longer change.

    A refresh only inserts and updates. With `retract`, days already in bronze go through `correct_days` instead, so
    readings removed from their files are also removed from silver, gold and the report. This requires a scan of bronze.
    """
    pending_days = find_pending_days(lake, since)
    if not pending_days:
        return []
    if retract:
        _refresh_with_retractions(lake, set(pending_days), run_date)
    else:
        refresh(lake, list(pending_days), run_date)
    fingerprints = pa.table(
        {"received": list(pending_days), "fingerprint": list(pending_days.values())}
    )
    upsert(
        lake.loaded_deliveries,
        lake.spark.createDataFrame(fingerprints),
        ["received"],
        deduplicated=True,
    )
    return list(pending_days)


def find_pending_days(lake: Lake, since: date | str = date.min) -> dict[date, int]:
    """Return the days that `catch_up` would process, in order, each mapped to a fingerprint of its landing files.

    The fingerprint covers each file's name, size and modification time. File contents are not read, and directory
    timestamps are ignored because object stores do not keep them.
    """
    days = [
        day
        for day in list_delivered_days(lake.spark, lake.readings_inbox, "received")
        if day >= parse_date(since)
    ]
    if not days:
        return {}
    files_df = read_files(
        lake.spark, "binaryFile", lake.readings_inbox, day_column="received", days=days
    )
    file_hash = F.xxhash64(
        F.substring_index("path", "/", -1), "length", "modificationTime"
    )
    landed_fingerprints = dict.fromkeys(days, 0)
    # Spark cannot infer the partition column when there are no files.
    if "received" in files_df.columns:
        landed_fingerprints.update(
            files_df.groupBy("received").agg(F.bit_xor(file_hash)).collect()
        )

    state_table = lake.loaded_deliveries
    recover_pending_write(state_table)
    loaded_fingerprints = (
        dict(state_table.read().collect()) if state_table.exists() else {}
    )
    return {
        day: fingerprint
        for day, fingerprint in landed_fingerprints.items()
        if loaded_fingerprints.get(day) != fingerprint
    }


def _refresh_with_retractions(
    lake: Lake, days: set[date], run_date: date | str | None
) -> None:
    recover_pending_write(lake.bronze)
    corrected_days = days.intersection(
        list_delivered_days(lake.spark, lake.bronze.path, "received")
    )
    # Run even when there are no new days: this loads the device list used to enrich the corrected readings.
    refresh_layers(lake, sorted(days - corrected_days))
    if corrected_days:
        correct_days(lake, sorted(corrected_days))
    update_report(lake, run_date)
