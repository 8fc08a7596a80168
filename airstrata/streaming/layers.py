"""Streaming jobs that maintain the bronze, silver, gold and device tables.

Results do not depend on row order or batch boundaries. These jobs use no watermark, because a duplicate that is
weeks late can still change silver; their state is stored in tables instead. Each job reads the lake's added fields
at startup. If columns are added to its tables later, the job fails until it is restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airstrata.operators.dedupe import keep_first
from airstrata.plans.bronze import apply_device_updates, parse_for_loading
from airstrata.plans.lake import Lake
from airstrata.plans.layers import upsert_gold
from airstrata.sensors import lines, readings
from airstrata.sensors.schemas import (
    BRONZE_COLUMNS,
    DEDUP_ORDER,
    READING_KEY,
    build_landed_json_schema,
)
from airstrata.session import cached
from airstrata.sinks.staging import recover_pending_write
from airstrata.sinks.tables import append, compact
from airstrata.sinks.upsert import FILE_COLUMN, upsert_prejoined, with_file_column
from airstrata.streaming.batches import start, read_file_stream

_LATE_FILES_PER_DAY = 8


def stream_landed_readings(lake: Lake) -> DataFrame:
    """Stream readings from the landing zone, using the declared schema plus the lake's added fields."""
    return read_file_stream(
        lake.spark,
        "json",
        lake.readings_inbox,
        build_landed_json_schema(lake.added_fields()),
    )


def ingest_lines(lake: Lake, *, every: str | None = None) -> StreamingQuery:
    """Append each landing file's JSON objects to bronze as it arrives, and quarantine its invalid lines."""
    recover_pending_write(lake.bronze)
    added_fields = lake.added_fields()

    def write_batch(batch: DataFrame, write_id: str) -> None:
        with cached(parse_for_loading(batch, added_fields)) as parsed:
            bronze = readings.to_bronze(
                lines.get_parsed_readings(parsed), list(added_fields)
            )
            append(lake.bronze, bronze, rebalance=False, write_id=write_id)
            append(
                lake.quarantined_lines,
                lines.get_quarantined_lines(parsed),
                write_id=write_id,
            )

    text_stream = read_file_stream(
        lake.spark, "text", lake.readings_inbox, lines.TEXT_SCHEMA, lines.TEXT_OPTIONS
    )
    return start(
        lines.from_text_files(text_stream),
        write_batch,
        lake.checkpoint("bronze"),
        every=every,
    )


def maintain_silver(
    lake: Lake, landed: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Incrementally update silver so that it matches a full batch cleaning of all readings streamed so far."""

    def write_batch(batch: DataFrame, write_id: str) -> None:
        merge_into_silver(lake, batch, write_id)

    return start(
        readings.to_bronze(landed, list(lake.added_fields())),
        write_batch,
        lake.checkpoint("silver"),
        every=every,
    )


def merge_into_silver(
    lake: Lake, bronze: DataFrame, write_id: str | None = None
) -> None:
    """Deduplicate a batch against all earlier readings and merge it into silver. This is idempotent.

    Silver holds the top-ranked record for each reading, provided it arrived on time. Late records are stored in a
    separate table, since a top-ranked late record must keep suppressing lower-ranked duplicates. Only readings whose
    top-ranked record changes are upserted or deleted.
    """
    key = list(READING_KEY)
    added_cols = [name for name in bronze.columns if name.lower() not in BRONZE_COLUMNS]
    for table in (lake.silver, lake.late_copies):
        recover_pending_write(table)
    with cached(readings.deduplicate_readings(bronze, added_cols)) as deduplicated:
        days = [
            row.timestamp
            for row in deduplicated.select("timestamp").distinct().collect()
        ]
        stored_dfs = (
            [with_file_column(lake.silver.read_where("timestamp", days))]
            if lake.silver.exists()
            else []
        )
        stored_dfs += (
            [lake.late_copies.read_where("timestamp", days)]
            if lake.late_copies.exists()
            else []
        )
        candidates = deduplicated.withColumns(
            {"is_new": F.lit(True), FILE_COLUMN: F.lit(None).cast("string")}
        )
        for stored in stored_dfs:
            stored_matches = stored.join(deduplicated, key, "left_semi").withColumn(
                "is_new", F.lit(False)
            )
            candidates = candidates.unionByName(
                stored_matches, allowMissingColumns=True
            )
        # Propagate the stored row's file path to every record with its key, so the upsert need not search silver.
        with_files = candidates.withColumn(
            FILE_COLUMN, F.max(FILE_COLUMN).over(Window.partitionBy(key))
        )
        top_ranked = (
            keep_first(with_files, key, [*DEDUP_ORDER, *added_cols, "is_new"])
            .filter("is_new")
            .select(*deduplicated.columns, FILE_COLUMN)
        )
        # Write silver first: if the late table were ahead of it, a replayed batch would find no changes to apply.
        changes = top_ranked.withColumn("is_late", readings.is_late())
        upsert_prejoined(
            lake.silver, changes, key, delete_flag="is_late", write_id=write_id
        )
        late_partitions = append(
            lake.late_copies, deduplicated.filter(readings.is_late()), write_id=write_id
        )
    compact(
        lake.late_copies,
        days=[partition["timestamp"] for partition in late_partitions],
        tolerated=_LATE_FILES_PER_DAY,
    )


def maintain_gold(
    lake: Lake, silver: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of clean readings into gold. Each batch joins the current snapshot of the device table."""
    added_cols = list(lake.added_fields())

    def write_batch(batch: DataFrame, _: str) -> None:
        upsert_gold(lake, readings.to_gold(batch, lake.devices.read(), added_cols))

    return start(silver, write_batch, lake.checkpoint("gold"), every=every)


def maintain_devices(
    lake: Lake, updates: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Apply daily device updates, which may arrive out of order. Each day's files must arrive together."""

    def write_batch(batch: DataFrame, _: str) -> None:
        apply_device_updates(lake, batch)

    return start(updates, write_batch, lake.checkpoint("devices"), every=every)
