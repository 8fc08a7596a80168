"""Table maintenance jobs: data repairs, schema evolution, layout migrations and the data quality gate."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions.json_lines import SCALAR_TYPES
from airstrata.operators.quality import DataQualityError, any_null, count_violations
from airstrata.operators.sieve import apply_bloom_filter
from airstrata.plans.lake import Lake
from airstrata.plans.layers import upsert_gold
from airstrata.sensors import readings
from airstrata.sensors.schemas import (
    DEVICE_ATTRIBUTES,
    GOLD_COLUMNS,
    LANDED_READINGS_SCHEMA,
    MEASURES,
    READING_KEY,
    SILVER_COLUMNS,
)
from airstrata.session import cached, materialize, run_concurrently, temporary_copy
from airstrata.sinks.staging import recover_pending_write
from airstrata.sinks.tables import add_columns, create, overwrite, replace_days
from airstrata.sinks.upsert import upsert
from airstrata.sources.files import parse_date
from airstrata.sources.tables import Table

# Columns of the layer tables, plus intermediate columns used by the jobs.
_RESERVED_NAMES = {*GOLD_COLUMNS, "code", "file_name", "line", "reason", "time", "gone"}


def apply_device_changes(lake: Lake) -> DataFrame:
    """Update every gold row with its device's current attributes, and count the rows that moved between areas.

    Returns `rows_before`, `rows_after`, `moved_in` and `moved_out` per month and area; `rows_after` is counted
    from the table as written. Only the rows of changed devices are upserted.
    """
    recover_pending_write(lake.gold)
    old_column_names = {name: f"old_{name}" for name in DEVICE_ATTRIBUTES}
    gold_df = lake.gold.read()
    device_counts_df = (
        gold_df.groupBy("device", "month", *DEVICE_ATTRIBUTES)
        .count()
        .withColumnsRenamed(old_column_names)
    )
    joined_df = materialize(
        readings.join_device_attributes(
            device_counts_df, lake.devices.read(), DEVICE_ATTRIBUTES
        )
    )

    is_stale = F.struct(*old_column_names.values()) != F.struct(*DEVICE_ATTRIBUTES)
    changed_df = materialize(
        joined_df.filter(is_stale)
        .select("device", "month", *DEVICE_ATTRIBUTES)
        .distinct()
    )
    upsert_gold(
        lake, gold_df.drop(*DEVICE_ATTRIBUTES).join(changed_df, ["device", "month"])
    )

    row_count = F.col("count")
    moved_count = F.when(~F.col("old_area").eqNullSafe(F.col("area")), row_count)
    count_dfs = [
        joined_df.select(
            "month",
            F.col("old_area").alias("area"),
            row_count.alias("rows_before"),
            moved_count.alias("moved_out"),
        ),
        joined_df.select("month", "area", moved_count.alias("moved_in")),
        lake.gold.read().select("month", "area", F.lit(1).alias("rows_after")),
    ]
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), count_dfs
    )
    count_columns = ["rows_before", "rows_after", "moved_in", "moved_out"]
    return combined_df.groupBy("month", "area").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns]
    )


def correct_days(lake: Lake, arrival_days: Iterable[date | str]) -> None:
    """Reprocess corrected landing folders through all layers, as if the faulty data had never been delivered.

    A refresh only inserts and updates. Here, every key in the old or new delivery is deduplicated again across all of
    its bronze records, and is deleted if no valid record remains. This scans bronze, but shuffles very few unaffected
    readings. Bronze is overwritten last, so a retry after a failure still finds the old keys.
    """
    recover_pending_write(lake.bronze)
    days = [parse_date(day) for day in arrival_days]
    added_fields = lake.added_fields()
    key = list(READING_KEY)
    added_columns = list(added_fields)

    def apply_corrections(table: Table, df: DataFrame, partition_column: str) -> None:
        flagged_df = df.withColumn("gone", F.col("received").isNull())
        upsert(
            table,
            flagged_df,
            key,
            fixed_partitions=[partition_column],
            fixed_day="timestamp",
            delete_flag="gone",
        )

    with cached(
        readings.to_bronze(lake.landed_readings(days, added_fields), added_columns)
    ) as corrected_df:
        bronze_df = lake.bronze.read()
        is_replaced = F.col("received").isin(days)
        old_and_new_df = readings.drop_null_keys(
            bronze_df.filter(is_replaced).unionByName(corrected_df)
        )
        rows_per_event_day = dict(old_and_new_df.groupBy("timestamp").count().collect())
        other_arrivals_df = bronze_df.filter(
            ~is_replaced & F.col("timestamp").isin(list(rows_per_event_day))
        )
        candidates_df = apply_bloom_filter(
            other_arrivals_df,
            key,
            old_and_new_df.select(key),
            sum(rows_per_event_day.values()),
        ).unionByName(corrected_df)

        # Both sides are grouped by the join key alone, so the join needs no additional shuffle.
        affected_keys_df = old_and_new_df.groupBy(key).agg(
            F.min("timestamp").alias("timestamp")
        )
        changes_df = affected_keys_df.join(
            readings.to_silver(candidates_df, added=added_columns).drop("timestamp"),
            key,
            "left",
        )
        with temporary_copy(
            changes_df.select(*SILVER_COLUMNS, *added_columns)
        ) as silver_df:
            gold_df = readings.to_gold(silver_df, lake.devices.read(), added_columns)
            run_concurrently(
                lake.spark,
                lambda: apply_corrections(lake.silver, silver_df, "timestamp"),
                lambda: apply_corrections(lake.gold, gold_df, "month"),
            )
        replace_days(lake.bronze, corrected_df, days, rebalance=False)


def add_fields(lake: Lake, fields: Mapping[str, str]) -> None:
    """Add landed JSON fields, by name and type, to the bronze, silver and gold schemas without rewriting data files.

    The new columns are null for existing rows and are populated by subsequent jobs; streaming queries must be restarted
    first. This is idempotent, and a rerun completes an interrupted run.
    """
    for name, data_type in fields.items():
        if (
            not name.isidentifier()
            or name.lower() in _RESERVED_NAMES
            or data_type not in SCALAR_TYPES
        ):
            raise ValueError(
                f"a field needs a plain, unused name and one of the types {SCALAR_TYPES}: {name} {data_type}"
            )
    recover_pending_write(lake.bronze)
    if not lake.bronze.exists():
        create(
            lake.bronze,
            readings.to_bronze(lake.spark.createDataFrame([], LANDED_READINGS_SCHEMA)),
        )
    # Update bronze last, because its schema determines which columns the jobs load.
    for table in (lake.gold, lake.silver, lake.late_copies, lake.bronze):
        if table.exists():
            add_columns(table, fields)


def repair_padded_devices(silver: Table) -> None:
    """Trim spaces from the device codes in silver. This changes the key, so the upsert matches on the old values."""
    recover_pending_write(silver)
    padded_df = silver.read().filter(
        F.col("device").startswith(" ") | F.col("device").endswith(" ")
    )
    trimmed_df = padded_df.withColumns(
        {
            "old_device": F.col("device"),
            "taken_at": F.col("detailed_timestamp"),
            "device": F.trim("device"),
        }
    )
    key_mapping = {"device": "old_device", "detailed_timestamp": "taken_at"}
    upsert(silver, trimmed_df, key_mapping, fixed_partitions=["timestamp"])


def copy_by_year_and_month(silver: Table, path: str) -> Table:
    """Copy silver into a table partitioned by year and month, for histories too long for daily partitions."""
    target = Table(
        silver.spark, path, ("year", "month"), sort_by=("timestamp", *READING_KEY)
    )
    if target.folder.overlaps(silver.folder):
        raise ValueError(
            "the copy needs a folder of its own, neither within nor around the old table"
        )
    silver_df = silver.read()
    overwrite(
        target,
        silver_df.withColumns(
            {"year": F.year("timestamp"), "month": F.month("timestamp")}
        ),
    )
    expected_count = silver_df.count()
    actual_count = target.read().count()
    if actual_count != expected_count:
        raise DataQualityError(
            f"{path} has {actual_count} rows, but {silver.path} has {expected_count}"
        )
    return target


def check_layers(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return whether each rule is `violated` in each layer, and raise if silver is not valid input for the gold job.

    Bronze may violate any rule. The only violation allowed in silver is missing measures.
    """
    rules = {**readings.silver_rules(), "missing_measure": any_null(MEASURES)}
    results_df = materialize(
        _evaluate_rules({"bronze": bronze, "silver": silver}, rules)
    )
    fatal_violations_df = results_df.filter(
        (F.col("layer") == "silver")
        & (F.col("rule") != "missing_measure")
        & F.col("violated")
    )
    violated_rules = sorted(row.rule for row in fatal_violations_df.collect())
    if violated_rules:
        raise DataQualityError(
            f"silver breaks these rules: {', '.join(violated_rules)}"
        )
    return results_df


def _evaluate_rules(
    layers: Mapping[str, DataFrame], rules: Mapping[str, Column]
) -> DataFrame:
    result_dfs = [
        count_violations(df, READING_KEY, rules).select(
            F.lit(name).alias("layer"),
            "rule",
            (F.col("violations") > 0).alias("violated"),
        )
        for name, df in layers.items()
    ]
    return reduce(DataFrame.unionByName, result_dfs)
