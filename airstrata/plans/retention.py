"""Archive expired silver readings as daily summaries that still support long-term averages.

The archive is append-only. Each run appends sums and counts per device, event day and arrival day under a unique run
ID, then removes the readings from silver in a write with the same ID. Until that write commits, the run's summaries are
ignored and the next run rolls them back. A reading is therefore counted in one of the two tables, never in both.

For the days just before the cutoff, which still receive resends and backfills, a second table stores the keys of the
readings in each summary. These keys distinguish readings that are already counted from late arrivals.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.functions.columns import is_in_null_safe
from airstrata.operators.averages import (
    merge_partial_aggregates,
    partial_aggregate_names,
    partial_aggregates,
    with_means,
)
from airstrata.operators.quality import DataQualityError
from airstrata.plans.lake import Lake
from airstrata.sensors.schemas import MEASURES, SHORT_NAMES
from airstrata.session import run_concurrently, temporary_copy
from airstrata.sinks.staging import (
    recover_pending_write,
    is_write_committed,
    list_unreferenced_folders,
)
from airstrata.sinks.tables import add_columns, append, replace_days
from airstrata.sinks.upsert import delete
from airstrata.sources.files import parse_date, list_delivered_days
from airstrata.sources.tables import Table

KEY_RETENTION_DAYS = 31

_DEVICE_DAY_KEY = ["device", "timestamp"]
_READING_KEY = [*_DEVICE_DAY_KEY, "detailed_timestamp"]
_DELIVERY_KEY = [*_DEVICE_DAY_KEY, "received"]
# `run` is the run that wrote the row, and `made_by` the run that created its summary. They differ in the reversal rows
# that cancel a replaced summary.
_LINEAGE_KEY = [*_DELIVERY_KEY, "made_by"]
_SUMMARY_KEY = [*_LINEAGE_KEY, "first_at", "last_at"]
# Added as null columns to an archive that has only totals per device and day.
_METADATA_COLUMN_TYPES = {
    "received": "date",
    "first_at": "timestamp_ltz",
    "last_at": "timestamp_ltz",
    "made_by": "string",
    "run": "string",
}
# Hidden folders in the archive that hold one empty marker file per run, named by run ID.
_OPEN, _CLOSED = "_runs/open", "_runs/closed"


def archive_days(
    lake: Lake, cutoff: date | str, *, remember_days: int | None = KEY_RETENTION_DAYS
) -> list[str]:
    """Aggregate the event days before `cutoff` into the archive, verify the result, then remove them from silver.

    Late readings for an archived day are added exactly once: a reading that is already counted is skipped, regardless
    of its arrival day. The archive stores no individual values, so a resent reading can correct a summary only if all
    of that summary's readings are resent, in which case they replace it.

    This deduplication requires the reading keys, which are retained for the last `remember_days` days before the
    cutoff, or for all days if it is `None`. For older days, a resent summary is matched only by its arrival day, first
    and last timestamps, and count; a reading resent in any other way is counted again. A day's count never decreases,
    and rerunning after a failure does not double-count.

    Tables never delete the files they replace. Returns the hidden folders that now hold the expired readings and keys;
    they are unreferenced and can be deleted to reclaim space.
    """
    if remember_days is not None and remember_days < 0:
        raise ValueError("remember_days must not be negative")
    cutoff, keys_table = parse_date(cutoff), lake.retired_keys

    def find_expired_key_days(days: set[date]) -> set[date]:
        return {
            day
            for day in days
            if remember_days is not None and (cutoff - day).days > remember_days
        }

    for table in (lake.silver, keys_table):
        recover_pending_write(table)
    if lake.archive.exists():
        add_columns(lake.archive, _METADATA_COLUMN_TYPES)
    _finalize_open_runs(lake)
    days = {day for day in _list_event_days(lake.silver) if day < cutoff}
    if days or not lake.archive.exists():
        # A day that still has stored keys must also store the keys of all later summaries.
        _run_archival(
            lake,
            days,
            remembered=days
            - (find_expired_key_days(days) - _list_event_days(keys_table)),
        )
    if expired_key_days := find_expired_key_days(_list_event_days(keys_table)):
        replace_days(
            keys_table, keys_table.read_where("timestamp", []), expired_key_days
        )
    return [
        path
        for table in (lake.silver, keys_table)
        for path in list_unreferenced_folders(table)
    ]


def summarize_device_days(lake: Lake) -> DataFrame:
    """Return counts and means per device and event day over the full history, with an `archived` flag.

    Late or resent readings for an archived day appear in a separate row until the next run archives them.
    """
    summaries_df = lake.archive.read()
    for run in _find_interrupted_runs(lake):
        summaries_df = summaries_df.filter(~F.col("run").eqNullSafe(run))
    archived_df = summaries_df.groupBy(_DEVICE_DAY_KEY).agg(
        *merge_partial_aggregates(MEASURES), F.lit(True).alias("archived")
    )
    recent_df = (
        lake.silver.read()
        .groupBy(_DEVICE_DAY_KEY)
        .agg(*partial_aggregates(MEASURES), F.lit(False).alias("archived"))
    )
    combined_df = with_means(archived_df.unionByName(recent_df), MEASURES)
    counts = [
        F.col(f"count_{name}").alias(f"{SHORT_NAMES[name]}_values") for name in MEASURES
    ]
    return combined_df.select(
        *_DEVICE_DAY_KEY,
        "archived",
        "readings",
        *counts,
        *[f"avg_{name}" for name in MEASURES],
    )


def _list_event_days(table: Table) -> set[date]:
    return set(list_delivered_days(table.spark, table.path, "timestamp"))


def _find_interrupted_runs(lake: Lake) -> list[str]:
    """Return the open runs whose write to silver has not committed, so their readings are still there."""
    return [
        run
        for run in lake.archive.folder.data_names(_OPEN)
        if not is_write_committed(lake.silver, run)
    ]


def _finalize_open_runs(lake: Lake) -> None:
    archive = lake.archive
    for run in _find_interrupted_runs(lake):
        interrupted_run_df = lake.spark.range(1).select(F.lit(run).alias("run"))
        delete(archive, interrupted_run_df, ["run"])
        delete(lake.retired_keys, interrupted_run_df, {"made_by": "run"})
    archive.folder.move_all(
        [
            (f"{_OPEN}/{run}", f"{_CLOSED}/{run}")
            for run in archive.folder.data_names(_OPEN)
        ]
    )


def _run_archival(lake: Lake, days: set[date], remembered: set[date]) -> None:
    run = f"retire-{uuid.uuid4().hex}"
    lake.archive.folder.write_text(f"{_OPEN}/{run}", "")
    with _compute_archive_deltas(lake, days) as (readings, reversals_df):
        summaries_df = _summaries(readings).withColumn("made_by", F.lit(run))
        if reversals_df is not None:
            summaries_df = summaries_df.unionByName(reversals_df)
        keys_df = _select_reading_keys(
            readings.filter(is_in_null_safe("timestamp", set(map(str, remembered)))),
            run,
        )
        run_concurrently(
            lake.spark,
            partial(append, lake.archive, summaries_df.withColumn("run", F.lit(run))),
            partial(
                append, lake.retired_keys, keys_df, rebalance=reversals_df is not None
            ),
        )
        _verify(lake, readings, days, run)
    replace_days(
        lake.silver, lake.silver.read_where("timestamp", []), days, write_id=run
    )
    _finalize_open_runs(lake)


@contextmanager
def _compute_archive_deltas(
    lake: Lake, days: set[date]
) -> Iterator[tuple[DataFrame, DataFrame | None]]:
    """Yield the silver readings to archive for `days`, and reversal rows that negate the summaries they replace.

    Only previously archived days are joined. Their summaries are first materialized with their resent counts, so that
    Spark knows their size and can split a skewed device's readings in the join.
    """
    archived_days = days & _list_event_days(lake.archive)
    new_df, late_df = (
        lake.silver.read_where("timestamp", day_subset)
        for day_subset in (days - archived_days, archived_days)
    )
    if not archived_days:
        yield new_df, None
        return
    keys_table = lake.retired_keys
    keys_df = (
        keys_table.read_where("timestamp", archived_days)
        if keys_table.exists()
        else _select_reading_keys(new_df.limit(0), "")
    )
    with temporary_copy(
        _with_resent_counts(
            lake.archive.read_where("timestamp", archived_days), keys_df, late_df
        )
    ) as active_df:
        counted_keys_df = keys_df.join(
            active_df.filter("returned > 0 AND returned < readings"),
            _LINEAGE_KEY,
            "left_semi",
        )
        covered_df = _find_covered_summaries(
            active_df.filter("returned IS NULL"),
            late_df.join(keys_df, _READING_KEY, "left_anti"),
        )
        replaced_df = active_df.filter("returned = readings").unionByName(covered_df)
        negated_totals = [
            (-F.col(name)).alias(name) for name in partial_aggregate_names(MEASURES)
        ]
        yield new_df.unionByName(
            late_df.join(counted_keys_df, _READING_KEY, "left_anti")
        ), replaced_df.select(*_SUMMARY_KEY, *negated_totals)


def _summaries(readings: DataFrame) -> DataFrame:
    time_bounds = [
        F.min("detailed_timestamp").alias("first_at"),
        F.max("detailed_timestamp").alias("last_at"),
    ]
    return readings.groupBy(_DELIVERY_KEY).agg(
        *time_bounds, *partial_aggregates(MEASURES)
    )


def _select_reading_keys(readings: DataFrame, run: str) -> DataFrame:
    return readings.select(*_READING_KEY, "received", F.lit(run).alias("made_by"))


def _with_resent_counts(
    archived_df: DataFrame, keys_df: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return the active summaries with their resent reading count in `returned`, or null if they have no stored keys."""
    active_df = (
        archived_df.groupBy(_SUMMARY_KEY)
        .agg(*merge_partial_aggregates(MEASURES))
        .filter("readings > 0")
    )
    incoming_keys_df = (
        readings.select(_READING_KEY).distinct().withColumn("is_back", F.lit(True))
    )
    resent_counts_df = (
        keys_df.join(incoming_keys_df, _READING_KEY, "left")
        .groupBy(_LINEAGE_KEY)
        .agg(F.count("is_back").alias("returned"))
    )
    return active_df.join(resent_counts_df, _LINEAGE_KEY, "left")


def _find_covered_summaries(summaries_df: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the summaries whose arrival day resent their first and last reading and at least their count in that range."""
    coverage_condition = """
        any(detailed_timestamp = first_at) AND any(detailed_timestamp = last_at)
        AND count_if(detailed_timestamp BETWEEN first_at AND last_at) >= readings
    """
    grouped = summaries_df.join(
        readings.select(*_READING_KEY, "received"), _DELIVERY_KEY
    ).groupBy(summaries_df.columns)
    return (
        grouped.agg(F.expr(coverage_condition).alias("is_back"))
        .filter("is_back")
        .drop("is_back")
    )


def _verify(lake: Lake, readings: DataFrame, days: set[date], run: str) -> None:
    expected_counts_df = readings.groupBy(_DELIVERY_KEY).agg(
        F.count("*").alias("readings")
    )
    written_df = lake.archive.read_where("timestamp", days).filter(F.col("run") == run)
    if not expected_counts_df.subtract(
        written_df.select(expected_counts_df.columns)
    ).isEmpty():
        raise DataQualityError(
            f"{lake.archive.path} does not account for all expired readings; silver keeps them"
        )
