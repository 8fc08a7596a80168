"""Validation and change tracking for device batches.

Strings are compared exactly, comparisons are null-safe, and an empty string is distinct from null. Exact duplicates
are removed. A row is rejected if its code is null, or if its batch contains a different row with the same code.
If the input has a `received` column, each arrival day is treated as a separate batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstrata.functions.text import normalize_label
from airstrata.operators.dedupe import collapse_duplicates, keep_first
from airstrata.sensors.schemas import DEVICE_ATTRIBUTES


def get_accepted_rows(batch_df: DataFrame) -> DataFrame:
    """Return one row per code and batch, excluding null codes and codes with conflicting rows."""
    return (
        _deduplicate_by_code(batch_df)
        .filter(~F.col("ambiguous"))
        .select(batch_df.columns)
    )


def get_rejected_rows(batch_df: DataFrame) -> DataFrame:
    """Return the distinct rejected rows, with `reason` set to `no_code` or `ambiguous`."""
    key = _get_delivery_key(batch_df)
    distinct_df = batch_df.distinct()
    ambiguous_df = distinct_df.join(
        _deduplicate_by_code(batch_df).filter("ambiguous").select(key), key, "left_semi"
    )
    null_code_df = distinct_df.filter(F.col("code").isNull()).withColumn(
        "reason", F.lit("no_code")
    )
    return null_code_df.unionByName(
        ambiguous_df.withColumn("reason", F.lit("ambiguous"))
    )


def get_latest_accepted(updates_df: DataFrame) -> DataFrame:
    """Reduce a backlog of updates to the latest accepted row per code, with its arrival day as `last_received`."""
    latest_df = keep_first(
        get_accepted_rows(updates_df), ["code"], [F.desc("received")]
    )
    return latest_df.withColumnRenamed("received", "last_received")


def get_versions(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Union the stored rows with the accepted updates (at most one per code and day). Stored rows have null `received`."""
    return get_accepted_rows(updates_df).unionByName(
        stored_df.select("code", *DEVICE_ATTRIBUTES), allowMissingColumns=True
    )


def build_scd2_history(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each device, with `valid_from` inclusive and `valid_until` exclusive.

    No-op updates do not create a version. `valid_from` is null for the stored version, and `valid_until` is null
    for the current one.
    """
    window = Window.partitionBy("code").orderBy("received")
    attributes = F.struct(*DEVICE_ATTRIBUTES)
    flagged_df = get_versions(stored_df, updates_df).withColumn(
        "repeats", F.lag(attributes).over(window).eqNullSafe(attributes)
    )
    return flagged_df.filter(~F.col("repeats")).select(
        "code",
        *DEVICE_ATTRIBUTES,
        F.col("received").alias("valid_from"),
        F.lead("received").over(window).alias("valid_until"),
    )


def build_change_feed(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the change a batch would make to each code, with the `old_` and `new_` value of every attribute.

    `outcome` is `not_delivered`, `rejected`, `inserted`, `unchanged` or `updated`.
    """
    attributes = F.struct(*DEVICE_ATTRIBUTES)
    joined_df = stored_df.select("code", attributes.alias("old")).join(
        _deduplicate_by_code(batch_df).select(
            "code", attributes.alias("delivered"), "ambiguous"
        ),
        "code",
        "full",
    )
    old = F.col("old")
    delivered = F.col("delivered")
    ambiguous = F.col("ambiguous")
    outcome = (
        F.when(delivered.isNull(), "not_delivered")
        .when(ambiguous, "rejected")
        .when(old.isNull(), "inserted")
        .when(old == delivered, "unchanged")
        .otherwise("updated")
    )
    new = F.when(~ambiguous, delivered).otherwise(old)
    return joined_df.select(
        "code",
        outcome.alias("outcome"),
        *[old[name].alias(f"old_{name}") for name in DEVICE_ATTRIBUTES],
        *[new[name].alias(f"new_{name}") for name in DEVICE_ATTRIBUTES],
    )


def normalize_attributes(devices_df: DataFrame) -> DataFrame:
    """Normalize `type` and `area` so that variants such as `Office` and `office ` are grouped together."""
    return devices_df.withColumns(
        {name: normalize_label(name) for name in ("type", "area")}
    )


def _get_delivery_key(batch_df: DataFrame) -> list[str]:
    return ["code", "received"] if "received" in batch_df.columns else ["code"]


def _deduplicate_by_code(batch_df: DataFrame) -> DataFrame:
    return collapse_duplicates(
        batch_df.filter(F.col("code").isNotNull()), _get_delivery_key(batch_df)
    )
