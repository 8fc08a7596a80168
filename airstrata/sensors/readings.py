"""Transformations that take readings from the landing zone through bronze, silver and gold to the report.

`added` lists the columns a lake stores beyond the standard schema. They are passed through each layer and act as the
final tie-breakers in deduplication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions.columns import evaluate_once
from airstrata.functions.text import null_if_empty
from airstrata.functions.timestamps import parse_day_and_instant
from airstrata.operators.averages import compute_group_averages
from airstrata.operators.dedupe import keep_first
from airstrata.operators.enrich import enrich
from airstrata.operators.lateness import drop_late
from airstrata.operators.quality import any_null
from airstrata.sensors.schemas import (
    BRONZE_COLUMNS,
    DEDUP_ORDER,
    DEVICE_ATTRIBUTES,
    FAULT_CODES,
    GOLD_COLUMNS,
    JSON_KEYS,
    MAX_DELAY_DAYS,
    MEASURES,
    READING_KEY,
    SILVER_COLUMNS,
)


def to_bronze(landing_df: DataFrame, added: Sequence[str] = ()) -> DataFrame:
    """Parse each reading's timestamp string into an event day and an event time. No rows are dropped."""
    renamed_df = landing_df.withColumnsRenamed(
        {key: name for name, key in JSON_KEYS.items()}
    )
    parsed_df = renamed_df.withColumn(
        "time", evaluate_once(parse_day_and_instant(F.col("timestamp")))
    )
    typed_df = parsed_df.withColumns(
        {"timestamp": F.col("time.day"), "detailed_timestamp": F.col("time.instant")}
    )
    return typed_df.select(*BRONZE_COLUMNS, *added)


def to_silver(
    bronze: DataFrame,
    max_delay_days: int = MAX_DELAY_DAYS,
    added: Sequence[str] = (),
    key: Sequence[str] = READING_KEY,
) -> DataFrame:
    """Deduplicate the readings, then drop late arrivals.

    The order matters: if deduplication keeps a late row, the reading is dropped even if a duplicate arrived on time.
    """
    return drop_late(
        deduplicate_readings(bronze, added, key),
        "timestamp",
        "received",
        max_delay_days,
    )


def to_gold(
    silver: DataFrame, devices_df: DataFrame, added: Sequence[str] = ()
) -> DataFrame:
    """Enrich readings with the month of the year and device attributes. Readings from unknown devices are kept."""
    enriched_df = join_device_attributes(silver, devices_df, DEVICE_ATTRIBUTES)
    return enriched_df.withColumn("month", F.month("timestamp")).select(
        *GOLD_COLUMNS, *added
    )


def to_report(gold: DataFrame, *, with_keys: bool = True) -> DataFrame:
    """Average each measure by month of the year and area. If `with_keys` is false, drop the grouping columns."""
    report_df = compute_group_averages(gold, ["month", "area"], MEASURES).drop(
        "readings"
    )
    return report_df if with_keys else report_df.drop("month", "area")


def unpivot_measures(silver: DataFrame) -> DataFrame:
    """Unpivot to one row per reading and non-null measure, with its name in `measure` and its value in `amount`."""
    unpivoted_df = silver.unpivot(
        ["device", "detailed_timestamp", "timestamp"],
        list(MEASURES),
        "measure",
        "amount",
    )
    return unpivoted_df.filter(F.col("amount").isNotNull())


def drop_null_keys(bronze: DataFrame) -> DataFrame:
    """Drop readings with a null device or event time, since they could never be matched or updated by key."""
    return bronze.filter(~any_null(READING_KEY))


def drop_future_readings(readings_df: DataFrame) -> DataFrame:
    """Drop readings dated after their arrival day, which indicates that the device's clock was ahead."""
    return readings_df.filter(F.col("timestamp") <= F.col("received"))


def deduplicate_readings(
    bronze: DataFrame, added: Sequence[str] = (), key: Sequence[str] = READING_KEY
) -> DataFrame:
    """Keep the first row per key in `DEDUP_ORDER`, even if late. `key` may add columns derived from `READING_KEY`."""
    return keep_first(
        drop_null_keys(bronze).select(*SILVER_COLUMNS, *added),
        key,
        [*DEDUP_ORDER, *added],
    )


def join_device_attributes(
    df: DataFrame, devices_df: DataFrame, attributes: Sequence[str] = ("area",)
) -> DataFrame:
    """Join device attributes. As in gold, an empty area becomes null, since partition values cannot distinguish the two."""
    return enrich(
        df,
        devices_df.withColumn("area", null_if_empty("area")),
        {"device": "code"},
        attributes,
    )


def arrival_delay_days() -> Column:
    """Return the calendar days from a reading's event day to its arrival day; negative if the device's clock was ahead."""
    return F.datediff("received", "timestamp")


def is_late(max_delay_days: int = MAX_DELAY_DAYS) -> Column:
    """Return whether a reading arrived too late for silver, or null if it has no event day."""
    return arrival_delay_days() > max_delay_days


def nullify_fault_codes(measure: str) -> Column:
    """Return the measure with fault codes replaced by null."""
    return F.when(~F.col(measure).isin(*FAULT_CODES[measure]), F.col(measure))


def silver_rules(max_delay_days: int = MAX_DELAY_DAYS) -> dict[str, Column]:
    """Return the violation condition for each silver data quality rule, other than key uniqueness."""
    return {"missing_key": any_null(READING_KEY), "late_row": is_late(max_delay_days)}
