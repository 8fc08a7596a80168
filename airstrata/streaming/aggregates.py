"""Incrementally maintain averages and device sessions from a stream of readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airstrata.functions.timestamps import HOUR, to_micros, period_index, utc_day
from airstrata.operators.averages import (
    merge_partial_aggregates,
    partial_aggregates,
    with_means,
)
from airstrata.operators.dedupe import deduplicate_within_batches
from airstrata.operators.timelines import merge_spans, spans
from airstrata.plans.lake import Lake
from airstrata.sensors import readings
from airstrata.sensors.schemas import (
    MAX_DELAY_DAYS,
    MAX_SESSION_GAP,
    MEASURES,
    READING_KEY,
)
from airstrata.session import cached, temporary_copy
from airstrata.sinks.staging import prepare_write
from airstrata.sinks.tables import replace_days
from airstrata.sinks.upsert import upsert
from airstrata.sources.files import list_delivered_days
from airstrata.sources.tables import Table
from airstrata.streaming.batches import start


def maintain_monthly_averages(
    lake: Lake, silver: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Update the `readings` count and means per month and area after each batch of clean readings, however old."""

    def write_batch(batch: DataFrame, write_id: str) -> None:
        add_to_averages(
            lake,
            lake.monthly_averages,
            batch.withColumn("month", F.month("timestamp")),
            "month",
            write_id,
        )

    return start(silver, write_batch, lake.checkpoint("monthly_averages"), every=every)


def maintain_hourly_averages(
    lake: Lake, landed: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Maintain the `readings` count and means per area and UTC hour, counting exact duplicates once.

    Deliveries must be ordered by arrival day. An on-time reading is then at most the allowed delay plus one day
    behind the latest, so the watermark bounds the deduplication state without dropping rows. The latest hours are
    written immediately, without waiting for the watermark. Wait with `batches.await_termination_checked`, which
    raises an error if out-of-order deliveries cause rows to be dropped.
    """
    deduplicated = (
        deduplicate_within_batches(
            _filter_on_time(landed).select(*READING_KEY, *MEASURES)
        )
        .withWatermark("detailed_timestamp", f"{MAX_DELAY_DAYS + 1} days 1 hour")
        .dropDuplicates()
    )

    def write_batch(batch: DataFrame, write_id: str) -> None:
        hourly = batch.withColumn(
            "hour_start",
            F.timestamp_seconds(period_index("detailed_timestamp", HOUR) * 3600),
        )
        add_to_averages(lake, lake.hourly_averages, hourly, "hour_start", write_id)

    return start(
        deduplicated, write_batch, lake.checkpoint("hourly_averages"), every=every
    )


def add_to_averages(
    lake: Lake, table: Table, batch: DataFrame, time_col: str, write_id: str
) -> None:
    """Merge a batch of readings into a table of totals and means per `time_col` and area, once per `write_id`.

    The batch is pre-aggregated per device before the join with the device table. A streaming aggregation would
    have to join first, and could not split the skewed key of a high-volume device across tasks.
    """
    key = [time_col, "area"]
    per_device = batch.groupBy(time_col, "device").agg(*partial_aggregates(MEASURES))
    per_area = (
        readings.join_device_attributes(per_device, lake.devices.read())
        .groupBy(key)
        .agg(*merge_partial_aggregates(MEASURES))
    )
    # A stateful stream requires each batch to be read exactly once, even if the write is then skipped.
    with temporary_copy(per_area) as new_partials:
        if not prepare_write(table, write_id) or (
            table.exists() and new_partials.isEmpty()
        ):
            return
        partials = new_partials
        if table.exists():
            stored = (
                table.read()
                .select(new_partials.columns)
                .join(new_partials.select(time_col), time_col, "left_semi")
            )
            partials = new_partials.unionByName(stored)
        updated = with_means(
            partials.groupBy(key).agg(*merge_partial_aggregates(MEASURES)), MEASURES
        )
        upsert(
            table, updated, key, deduplicated=True, null_safe=True, write_id=write_id
        )


def maintain_sessions(
    lake: Lake,
    landed: DataFrame,
    *,
    max_gap: timedelta = MAX_SESSION_GAP,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each device's sessions of continuous reporting, including open ones, with their `landed` row counts.

    Spark's session windows would not emit open sessions, and would send all rows of a device to one task. Instead,
    each batch is aggregated into time spans, which are merged with nearby stored sessions regardless of arrival order.
    """

    def write_batch(batch: DataFrame, write_id: str) -> None:
        merge_into_sessions(lake, batch, max_gap, write_id)

    return start(
        _filter_on_time(landed), write_batch, lake.checkpoint("sessions"), every=every
    )


def merge_into_sessions(
    lake: Lake, batch: DataFrame, max_gap: timedelta, write_id: str
) -> None:
    """Merge a batch of readings into the sessions table, once per `write_id`. A reading may merge two sessions.

    Sessions are partitioned by `last_day`, the day of their last reading, so partitions too old for the batch to
    extend are neither read nor rewritten.
    """
    table, days = lake.sessions, []
    if not prepare_write(table, write_id):
        return
    with cached(
        spans(batch, "device", "detailed_timestamp", max_gap)
    ) as partial_sessions:
        if table.exists():
            lookback_start = F.timestamp_micros(
                F.unix_micros("started") - to_micros(max_gap)
            )
            (first_day,) = partial_sessions.agg(F.min(utc_day(lookback_start))).first()
            if first_day is None:
                return
            days = [
                day
                for day in list_delivered_days(lake.spark, table.path, "last_day")
                if day >= first_day
            ]
            stored = table.read_where("last_day", days).drop("last_day")
            partial_sessions = partial_sessions.unionByName(
                stored.withColumnRenamed("landed", "count")
            )
        sessions = merge_spans(partial_sessions, "device", max_gap).withColumnRenamed(
            "count", "landed"
        )
        replace_days(
            table,
            sessions.withColumn("last_day", utc_day("ended")),
            days,
            write_id=write_id,
        )


def _filter_on_time(landed: DataFrame) -> DataFrame:
    """Keep readings with non-null keys that arrived within the allowed delay.

    Future-dated readings are dropped too, since they would advance the watermark prematurely.
    """
    return readings.drop_null_keys(readings.to_bronze(landed)).filter(
        readings.arrival_delay_days().between(0, MAX_DELAY_DAYS)
    )
