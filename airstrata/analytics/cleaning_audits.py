"""Audits of bronze-to-silver cleaning: which rows are duplicates, which are kept, and which are dropped and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.operators.lateness import drop_late
from airstrata.operators.quality import any_null
from airstrata.operators.ranking import number_rows
from airstrata.sensors.readings import (
    is_late,
    deduplicate_readings,
    to_silver,
    drop_null_keys,
)
from airstrata.sensors.schemas import DEDUP_ORDER, MAX_DELAY_DAYS, MEASURES, READING_KEY


def rank_duplicates(bronze: DataFrame) -> DataFrame:
    """Return each row with its rank in deduplication order (`copy_number`) and its key's row count (`copies`).

    Null is treated as a key value, so a device's rows with unparseable timestamps form one group.
    """
    readings = bronze.select(*READING_KEY, *MEASURES, "received")
    ranked = number_rows(
        readings, READING_KEY, DEDUP_ORDER, number="copy_number", size="copies"
    )
    return ranked.select(*READING_KEY, "copy_number", "copies", *MEASURES, "received")


def duplicate_keys(bronze: DataFrame) -> DataFrame:
    """Find duplicate keys, including null ones, and count their distinct measure combinations (`variants`)."""
    variants = bronze.groupBy(*READING_KEY, *MEASURES).agg(
        F.count("*").alias("copies"),
        F.min("received").alias("first"),
        F.max("received").alias("last"),
    )
    per_key = variants.groupBy(*READING_KEY).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("variants"),
        F.min("first").alias("first_received"),
        F.max("last").alias("last_received"),
    )
    return per_key.filter(F.col("copies") > 1)


def reconcile_row_counts(bronze: DataFrame) -> DataFrame:
    """Break down each arrival day's `landed` row count into `no_key`, `extra_copies`, `late` and `kept`."""
    landed_counts = bronze.groupBy("received").agg(
        F.count("*").alias("landed"), F.count_if(any_null(READING_KEY)).alias("no_key")
    )
    deduplicated_counts = (
        deduplicate_readings(bronze)
        .groupBy("received")
        .agg(F.count_if(is_late()).alias("late"), F.count_if(~is_late()).alias("kept"))
    )
    daily_counts = landed_counts.join(deduplicated_counts, "received", "left").fillna(
        0, ["late", "kept"]
    )
    extra_copies = F.col("landed") - F.col("no_key") - F.col("late") - F.col("kept")
    return daily_counts.select(
        "received",
        "landed",
        "no_key",
        extra_copies.alias("extra_copies"),
        "late",
        "kept",
    )


def find_dropped_on_time_readings(bronze: DataFrame) -> DataFrame:
    """Find readings that arrived on time but are excluded from silver because deduplication picks a late duplicate."""
    per_key = (
        drop_null_keys(bronze)
        .groupBy(*READING_KEY)
        .agg(
            F.min(F.struct(*DEDUP_ORDER, is_late().alias("late"))).alias("winner"),
            F.count_if(~is_late()).alias("on_time_copies"),
        )
    )
    return per_key.filter(F.col("winner.late") & (F.col("on_time_copies") > 0)).select(
        *READING_KEY,
        F.col("winner.received").alias("winner_received"),
        F.col("winner.humidity").alias("winner_humidity"),
        "on_time_copies",
    )


def compare_daily_and_full_runs(bronze: DataFrame) -> DataFrame:
    """Find readings whose silver row differs between daily incremental runs and a single full run.

    A full run picks the top-ranked duplicate overall. Daily runs keep the top-ranked duplicate from the last day the
    reading arrived on time. Both are per-key minimums, so neither silver table has to be materialized.
    """
    candidate = F.struct(*DEDUP_ORDER, is_late().alias("late"))
    latest_first = F.struct(
        (-F.unix_date("received")).alias("recency"), candidate.alias("copy")
    )
    per_key = (
        drop_null_keys(bronze)
        .groupBy(*READING_KEY)
        .agg(
            F.min(candidate).alias("full"),
            F.min(F.when(~is_late(), latest_first))["copy"].alias("daily"),
        )
    )
    full_run_row = F.when(~F.col("full.late"), F.col("full"))
    return per_key.filter(F.col("full") != F.col("daily")).select(
        *READING_KEY,
        full_run_row["received"].alias("full_received"),
        full_run_row["humidity"].alias("full_humidity"),
        F.col("daily.received").alias("daily_received"),
        F.col("daily.humidity").alias("daily_humidity"),
    )


def count_writes_by_event_day(bronze: DataFrame) -> DataFrame:
    """Count the `readings` that each arrival day's silver run writes to each event day.

    Duplicates within an arrival day have the same delay, so counting distinct keys is sufficient.
    """
    on_time = drop_late(drop_null_keys(bronze), "timestamp", "received", MAX_DELAY_DAYS)
    return on_time.groupBy("received", "timestamp").agg(
        F.count_distinct(*READING_KEY).alias("readings")
    )


def preview_upsert(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count the rows per event day that cleaning and upserting `bronze` would insert, update or leave unchanged."""
    values = F.struct(*MEASURES, "received")
    joined = to_silver(bronze).join(
        silver.select(*READING_KEY, values.alias("stored")), list(READING_KEY), "left"
    )
    stored = F.col("stored")
    return joined.groupBy("timestamp").agg(
        F.count_if(stored.isNull()).alias("inserted"),
        F.count_if(stored != values).alias("updated"),
        F.count_if(stored == values).alias("unchanged"),
    )
