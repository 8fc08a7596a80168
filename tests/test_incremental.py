"""Tests for change detection in gold and the landing zone without relying on directory modification times."""

import os
import shutil
from pathlib import Path

import pytest

from airstrata.plans import catch_up, layers
from airstrata.queries.drill import LakeWithFailingGold, SimulatedCrash
from airstrata.queries.sandbox import seed_lake
from airstrata.sensors import readings
from airstrata.sensors.schemas import AVERAGE_REPORT_SCHEMA, READING_KEY
from airstrata.sinks.tables import append, overwrite_partitions
from airstrata.sinks.upsert import delete
from airstrata.sources.tables import Table
from tests.helpers import (
    instant_at,
    collect_multiset,
    make_silver_row,
    make_silver_df,
    day,
    make_devices_df,
    write_landing_rows,
    write_landing_text,
    landed,
)

FEBRUARY, MARCH = "month=2", "month=3"


def devices(spark, area="office"):
    return make_devices_df(spark, [("a", None, area, None), ("b", None, "depot", None)])


def make_gold_df(spark, *rows):
    return readings.to_gold(make_silver_df(spark, rows), devices(spark))


def with_gold(lake):
    gold_df = make_gold_df(
        lake.spark,
        make_silver_row("b", instant_at(days=-1), 100),
        make_silver_row("a", instant_at(), 200),
        make_silver_row("b", instant_at(), 400),
    )
    return seed_lake(lake, devices=devices(lake.spark), gold=gold_df)


def freeze_folder_mtimes(lake):
    """Reset directory modification times to simulate an object store."""
    for path in Path(lake.root).rglob("*/"):
        os.utime(path, (0, 0))


def test_overwrite_partitions_on_stamped_table_preserves_other_partitions(spark, lake):
    overwrite_partitions(
        with_gold(lake).gold,
        make_gold_df(spark, make_silver_row("a", instant_at(days=3), 7)),
    )
    assert collect_multiset(lake.gold.read(), "co2_level") == {
        (100,): 1,
        (7,): 1,
        (400,): 1,
    }


def test_catch_up_processes_new_and_changed_days(spark, lake):
    seed_lake(lake, devices=devices(spark))
    assert catch_up.catch_up(lake) == []
    write_landing_rows(lake, [landed("a", day_number) for day_number in (1, 2, 3, 4)])
    assert catch_up.catch_up(lake) == [day(1), day(2), day(3), day(4)]

    write_landing_rows(lake, [landed("b", 1), landed("b", 5)], "more.json")
    write_landing_rows(lake, [landed("a", 2, co2=999)])
    write_landing_text(lake, day(3), [])
    freeze_folder_mtimes(lake)
    assert list(catch_up.find_pending_days(lake, since=day(3))) == [day(3), day(5)]
    assert catch_up.catch_up(lake) == [day(1), day(2), day(3), day(5)]
    assert collect_multiset(lake.gold.read(), "device", "co2_level") == {
        ("a", 500): 3,
        ("a", 999): 1,
        ("b", 500): 2,
    }

    paths_before = set(Path(lake.root).rglob("*"))
    assert (
        catch_up.catch_up(lake) == []
        and set(Path(lake.root).rglob("*")) == paths_before
    )


def test_empty_landing_partition_is_pending_again_when_files_arrive(spark, lake):
    Path(
        seed_lake(lake, devices=devices(spark)).readings_inbox, f"received={day(1)}"
    ).mkdir(parents=True)
    assert (
        catch_up.catch_up(lake) == [day(1)] and catch_up.find_pending_days(lake) == {}
    )
    write_landing_rows(lake, [landed("a")])
    assert list(catch_up.find_pending_days(lake)) == [day(1)]


def test_catch_up_reprocesses_day_after_failure_or_concurrent_file_arrival(
    spark, lake, monkeypatch
):
    write_landing_rows(seed_lake(lake, devices=devices(spark)), [landed("a")])
    with pytest.raises(SimulatedCrash):
        catch_up.catch_up(LakeWithFailingGold(spark, lake.root))

    def refresh_then_write_landing_file(*args):
        layers.refresh(*args)
        write_landing_rows(lake, [landed("b")], "more.json")

    with monkeypatch.context() as patch:
        patch.setattr(catch_up, "refresh", refresh_then_write_landing_file)
        assert catch_up.catch_up(lake) == [day(1)]
    assert catch_up.catch_up(lake) == [day(1)]
    assert collect_multiset(lake.gold.read(), "device") == {("a",): 1, ("b",): 1}
