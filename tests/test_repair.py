import pytest
from pyspark.sql import functions as F

from airstrata.plans import layers, maintenance, retention
from airstrata.plans.repair import repair_gold
from airstrata.queries.drill import LakeWithFailingGold, SimulatedCrash
from airstrata.queries.sandbox import seed_lake
from airstrata.sensors.schemas import READING_KEY
from airstrata.sinks.tables import overwrite
from airstrata.sinks.upsert import upsert
from tests.helpers import (
    instant_at,
    collect_multiset,
    make_silver_row,
    make_silver_df,
    list_data_files,
    day,
    make_devices_df,
)


@pytest.fixture
def built(spark, lake):
    area_by_device = {"sound": "depot", "moved": "office", "edited": "office"}
    rows = [
        make_silver_row(code, instant_at(days=day_offset), None, 50)
        for code in area_by_device
        for day_offset in (-1, 0)
    ]
    devices_df = make_devices_df(
        spark, [(code, "infrared", area, None) for code, area in area_by_device.items()]
    )
    layers.build_gold(
        seed_lake(lake, silver=make_silver_df(spark, rows), devices=devices_df)
    )
    return lake


def update_devices_without_gold(lake):
    silver_updates = [
        make_silver_row("edited", instant_at(), 50, None),
        make_silver_row("edited", instant_at(hours=1)),
        make_silver_row("unknown", instant_at()),
    ]
    upsert(lake.silver, make_silver_df(lake.spark, silver_updates), READING_KEY)
    upsert(
        lake.devices,
        make_devices_df(lake.spark, [("moved", "infrared", "", None)]),
        ["code"],
    )


def assert_gold_is_current(lake):
    assert collect_multiset(lake.gold.read()) == collect_multiset(
        layers.read_enriched_silver(lake)
    )


def test_repair_classifies_persists_and_fixes_findings_idempotently(built):
    unaffected_files = {
        name for name in list_data_files(built.gold.path) if "depot" in name
    }
    update_devices_without_gold(built)
    assert collect_multiset(repair_gold(built), "device", "area", "finding") == {
        ("edited", "office", "stale_reading"): 1,
        ("edited", "office", "missing"): 1,
        ("unknown", None, "missing"): 1,
        ("moved", None, "stale_device"): 2,
    }
    assert_gold_is_current(built)
    files_after_repair = list_data_files(built.gold.path)
    assert unaffected_files < files_after_repair

    assert (
        collect_multiset(repair_gold(built)) == {}
        and list_data_files(built.gold.path) == files_after_repair
    )
    assert built.gold_findings.read().count() == 5


def test_repair_moves_misdated_reading_to_correct_month_partition(built):
    is_target_row = (F.col("device") == "edited") & (F.col("month") == 3)
    incorrect_values = {"timestamp": F.lit(day(40)), "month": F.lit(4)}
    column_overrides = {
        name: F.when(is_target_row, value).otherwise(F.col(name))
        for name, value in incorrect_values.items()
    }
    overwrite(built.gold, built.gold.read().withColumns(column_overrides))
    assert collect_multiset(repair_gold(built), "timestamp", "finding") == {
        (day(1), "stale_reading"): 1
    }
    assert_gold_is_current(built)


def test_failed_repair_preserves_findings_and_completes_on_retry(spark, built):
    update_devices_without_gold(built)
    with pytest.raises(SimulatedCrash):
        repair_gold(LakeWithFailingGold(spark, built.root))
    repair_gold(built)
    assert_gold_is_current(built)
    assert built.gold_findings.read().count() == 5


def test_repair_keeps_archived_readings_and_compares_added_columns(built):
    retention.archive_days(built, day(1))
    assert collect_multiset(repair_gold(built)) == {}
    maintenance.add_fields(built, {"battery": "double"})
    upsert(
        built.silver,
        built.silver.read()
        .filter("device = 'sound'")
        .withColumn("battery", F.lit(0.5)),
        READING_KEY,
    )
    assert collect_multiset(repair_gold(built), "battery", "finding") == {
        (0.5, "stale_reading"): 1
    }
    assert collect_multiset(built.gold.read(), "battery") == {(None,): 5, (0.5,): 1}


def test_repair_reports_all_readings_missing_when_gold_does_not_exist(spark, lake):
    seed_lake(
        lake,
        silver=make_silver_df(spark, [make_silver_row("a", instant_at())]),
        devices=make_devices_df(spark, [("a", None, "x", None)]),
    )
    assert collect_multiset(repair_gold(lake), "finding") == {("missing",): 1}
    assert_gold_is_current(lake)
