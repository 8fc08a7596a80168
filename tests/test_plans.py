"""Tests for the physical plan properties that determine whether a job scales on a cluster."""

import re

import pytest
from pyspark.sql import functions as F

from airstrata.analytics import reports
from airstrata.operators.quality import enforce_constraints
from airstrata.queries import audits, layers
from airstrata.queries import reports as report_queries
from airstrata.queries.sandbox import Exports, seed_lake
from airstrata.sensors import readings, schemas
from airstrata.sinks.staging import cluster_for_write, publish
from tests.helpers import day, get_final_plan


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def cluster_like(spark):
    """Return a session with auto-broadcast disabled and low AQE size thresholds to simulate cluster-scale data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    # Use Spark's default, as a caller-provided session would.
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    return session


def test_to_silver_partially_deduplicates_before_single_shuffle_and_parses_once(
    spark, folder
):
    silver_df = readings.to_silver(Exports(spark, folder).bronze)
    plan = get_final_plan(
        enforce_constraints(silver_df, schemas.READING_KEY, readings.silver_rules())
    )
    assert plan.count("Exchange") == 1
    assert re.search(r"WindowGroupLimit .* Partial", plan.split("Exchange")[1])
    assert len([line for line in plan.splitlines() if "RLIKE" in line]) == 1


def test_lookup_prunes_partitions_and_pushes_down_device_filter(spark, folder, lake):
    seed_lake(lake, silver=Exports(spark, folder).stored_samples)
    plan = get_final_plan(
        reports.get_readings_between(lake.silver.read(), "a", day(1), day(4))
    )
    assert re.search(r"PartitionFilters: \[[^]]*> 2024-03-01[^]]*< 2024-03-04", plan)
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(device,a\)", plan)


def test_report_reads_only_measure_columns(spark, folder, lake):
    seed_lake(lake, gold=Exports(spark, folder).gold)
    plan = get_final_plan(readings.to_report(lake.gold.read()))
    assert (
        "ReadSchema: struct<humidity:bigint,co2_level:bigint,temperature:bigint>"
        in plan
    )


def test_aqe_splits_skewed_device_partition_in_join_and_write(
    cluster_like, folder, lake
):
    exports = Exports(cluster_like, folder)
    skewed_device = F.when(F.hash("detailed_timestamp") % 3 == 0, "flooding").otherwise(
        F.col("device")
    )
    skewed_date = F.when(skewed_device == "flooding", day(1)).otherwise(
        F.col("timestamp")
    )
    silver_df = exports.stored_samples.repartition(16).withColumns(
        {"device": skewed_device, "timestamp": skewed_date}
    )
    plan = get_final_plan(
        cluster_for_write(
            readings.to_gold(silver_df, exports.stored_devices),
            lake.gold,
            lake.gold.partitions,
        )
    )
    assert "SortMergeJoin(skew=true)" in plan
    assert len(re.findall(r"AQEShuffleRead .*skewed", plan)) == 2


@pytest.mark.parametrize(
    "query",
    [
        layers.report_from_landing,
        audits.unknown_devices,
        audits.device_change_feed,
        audits.arrival_delay_histogram,
        report_queries.report_by_area_as_of,
        report_queries.top_co2_devices,
        report_queries.silent_devices,
        report_queries.stuck_sensor_runs,
        report_queries.trailing_day_averages,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_forced_broadcast_cartesian_single_partition_or_python_udf(
    cluster_like, folder, query
):
    plan = query(cluster_like, folder)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)


def test_gold_compaction_reads_exported_readings_once(spark, folder, monkeypatch):
    input_files = []

    def record_input_files(table, df, *args, **kwargs):
        input_files.extend(name for name in df.inputFiles() if "stored_samples" in name)
        return publish(table, df, *args, **kwargs)

    monkeypatch.setattr("airstrata.sinks.tables.publish", record_input_files)
    assert (
        layers.gold_compaction(spark, folder).count()
        == Exports(spark, folder).stored_samples.count()
    )
    assert len(input_files) == 1


def test_resampling_uses_single_shuffle_for_all_measures(spark, folder):
    plan = get_final_plan(report_queries.resample_device_hours(spark, folder))
    assert plan.count("Exchange") == 1
    assert not re.search("Expand|posexplode", plan.split("Exchange")[1])
