"""Queries that exercise upsert and overwrite semantics on raw, uncleaned batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.operators.merge import MergeCondition
from airstrata.plans.maintenance import repair_padded_devices
from airstrata.queries.sandbox import Exports, create_lake
from airstrata.sensors.schemas import READING_KEY
from airstrata.sinks.tables import create, overwrite, overwrite_partitions
from airstrata.sinks.upsert import AmbiguousUpsertError, upsert
from airstrata.sources.tables import Table


def upsert_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a raw device batch, excluding codes that would make the upsert ambiguous, and return the table.

    Rows with a null code and duplicate rows for a new code are all inserted.
    """
    exports = Exports(spark, data_dir)
    table = create_lake(spark, devices=exports.stored_devices).devices
    batch_df = exports.landing_devices
    conflicts_df = MergeCondition.of(["code"]).conflicts(table.read(), batch_df)
    upsert(table, batch_df.join(conflicts_df, "code", "left_anti"), ["code"])
    return table.read()


def upsert_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conflicting keys from an upsert of uncleaned readings into silver, or no rows if it succeeds."""
    exports = Exports(spark, data_dir)
    silver = create_lake(spark, silver=exports.stored_samples).silver
    try:
        upsert(silver, exports.bronze, READING_KEY, fixed_partitions=["timestamp"])
    except AmbiguousUpsertError as error:
        return error.conflicts
    return MergeCondition.of(READING_KEY).conflicts(
        exports.stored_samples.limit(0), exports.bronze.limit(0)
    )


def upsert_mapped_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after trimming its padded device codes with an upsert that matches on the untrimmed code."""
    silver = create_lake(spark, silver=Exports(spark, data_dir).stored_samples).silver
    repair_padded_devices(silver)
    return silver.read()


def overwrite_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily summary after a full overwrite with the resent readings, which drops all other partitions."""
    exports = Exports(spark, data_dir)
    table = _create_table_by_arrival_day(exports)
    overwrite(table, exports.resent_samples)
    return _summarize_by_day(table)


def overwrite_listed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily summary after overwriting only the partitions present in the resent readings."""
    exports = Exports(spark, data_dir)
    table = _create_table_by_arrival_day(exports)
    overwrite_partitions(table, exports.resent_samples)
    return _summarize_by_day(table)


def _create_table_by_arrival_day(exports: Exports) -> Table:
    table = create_lake(exports.spark).table("bronze/untyped", "received")
    create(table, exports.landing_samples)
    return table


def _summarize_by_day(table: Table) -> DataFrame:
    return (
        table.read()
        .groupBy("received")
        .agg(
            F.count("*").alias("landed"),
            F.count_distinct("device").alias("devices"),
            F.avg("co2_level").alias("avg_co2_level"),
        )
    )
