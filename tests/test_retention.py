"""Tests for archiving expired readings from the silver layer. All devices and readings are synthetic."""

import random
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from airstrata.__main__ import main
from airstrata.operators.averages import partial_aggregates
from airstrata.operators.quality import DataQualityError
from airstrata.plans import bronze, erasure, layers, retention
from airstrata.plans.lake import Lake
from airstrata.queries.drill import FailingTable, SimulatedCrash
from airstrata.queries.layers import silver_retention
from airstrata.queries.sandbox import seed_lake
from airstrata.sensors.schemas import MEASURES, READING_KEY
from airstrata.sinks.upsert import upsert
from tests.helpers import (
    instant_at,
    collect_multiset,
    make_silver_row,
    make_silver_df,
    list_data_files,
    day,
    make_devices_df,
    write_landing_rows,
    landed,
    collect_tuples,
)

EXPECTED_DEVICE_DAYS = {
    ("a", day(1), True, 2, 1, 100.0),
    ("b", day(1), True, 1, 0, None),
    ("a", day(2), False, 1, 1, 65535.0),
}


@pytest.fixture
def filled(spark, lake):
    rows = [
        make_silver_row("a", instant_at(), 100),
        make_silver_row("a", instant_at(hours=23), None),
        make_silver_row("b", instant_at(), None),
    ]
    return seed_lake(
        lake,
        silver=make_silver_df(
            spark, [*rows, make_silver_row("a", instant_at(days=1), 65535)]
        ),
    )


def collect_device_days(lake):
    device_days_df = retention.summarize_device_days(lake)
    return collect_multiset(
        device_days_df,
        "device",
        "timestamp",
        "archived",
        "readings",
        "co2_values",
        "avg_co2_level",
    )


def test_rerun_after_failure_following_archive_write_is_idempotent(filled, monkeypatch):
    retained_files = {
        name for name in list_data_files(filled.silver.path) if str(day(2)) in name
    }
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(retention, "replace_days", None)
        retention.archive_days(filled, day(2))
    for _ in range(2):
        retention.archive_days(filled, day(2))
        assert collect_device_days(filled) == dict.fromkeys(EXPECTED_DEVICE_DAYS, 1)
    assert list_data_files(filled.silver.path) == retained_files


def test_silver_rows_are_retained_when_archive_reconciliation_fails(
    filled, monkeypatch
):
    original_summaries = retention._summaries
    monkeypatch.setattr(
        retention,
        "_summaries",
        lambda df: original_summaries(df.filter("co2_level IS NOT NULL")),
    )
    with pytest.raises(DataQualityError):
        retention.archive_days(filled, day(2))
    assert len(collect_tuples(filled.silver.read())) == 4


def upsert_silver_rows(lake, *rows):
    upsert(lake.silver, make_silver_df(lake.spark, rows), READING_KEY)


def collect_retention_summary(lake, **options):
    retention.archive_days(lake, day(2), **options)
    return collect_tuples(
        retention.summarize_device_days(lake), "archived", "readings", "avg_co2_level"
    )


def test_late_reading_is_added_to_archived_day_once(lake):
    upsert_silver_rows(
        lake, *[make_silver_row("a", instant_at(hours=hour), 100) for hour in range(17)]
    )
    assert collect_retention_summary(lake) == [(True, 17, 100.0)]
    for _ in range(2):
        upsert_silver_rows(lake, make_silver_row("a", instant_at(minutes=90), 280))
        assert collect_retention_summary(lake) == [(True, 18, 110.0)]
    assert collect_retention_summary(lake) == [(True, 18, 110.0)]


@pytest.mark.parametrize(("before", "after"), [(1, 1), (0, 0), (0, 1), (1, 0)])
def test_reloading_arrival_day_replaces_its_summary(lake, before, after):
    def load_to_silver(rows, arrival_day):
        write_landing_rows(lake, rows)
        bronze.load_readings(lake, [arrival_day])
        layers.build_silver(lake, [arrival_day])

    load_to_silver(
        [landed(co2=100, time=f"0{hour}:00:00.000") for hour in (1, 2, 3)], day(1)
    )
    load_to_silver([landed(co2=500, received=2, time="23:00:00.000")], day(2))
    assert collect_retention_summary(lake, remember_days=before) == [(True, 4, 200.0)]
    load_to_silver(
        [landed(co2=200, time=f"0{hour}:00:00.000") for hour in (1, 2, 3, 4)], day(1)
    )
    assert collect_retention_summary(lake, remember_days=after) == [(True, 5, 260.0)]


def make_reading(hour, co2, received=1, device="a"):
    return *make_silver_row(device, instant_at(hours=hour), co2)[:-1], day(received)


def test_archived_reading_resent_alone_or_on_another_day_is_deduplicated(lake):
    upsert_silver_rows(lake, *[make_reading(hour, 100) for hour in range(3)])
    collect_retention_summary(lake)
    upsert_silver_rows(
        lake,
        make_reading(0, 100),
        make_reading(1, 900, received=2),
        make_reading(3, 500, received=2),
    )
    assert collect_retention_summary(lake) == [(True, 4, 200.0)]


def test_partial_resend_with_late_reading_is_not_treated_as_full_reload(lake):
    upsert_silver_rows(lake, *[make_reading(hour, 100) for hour in (0, 1, 3)])
    collect_retention_summary(lake)
    upsert_silver_rows(
        lake, make_reading(0, 100), make_reading(2, 500), make_reading(3, 100)
    )
    assert collect_retention_summary(lake) == [(True, 4, 200.0)]


def test_random_resends_match_reference_model(lake):
    rng, summaries = random.Random(0), []
    for _ in range(4):
        keys = [
            (f"d{device}", hour)
            for device in range(30)
            for hour in range(4)
            if rng.random() < 0.55
        ]
        batch = {key: (rng.randrange(1000), rng.choice((1, 2))) for key in keys}
        upsert_silver_rows(
            lake,
            *[
                make_reading(hour, *batch[device, hour], device)
                for device, hour in keys
            ],
        )
        retention.archive_days(lake, day(2))

        summaries = [
            summary for summary in summaries if not summary.keys() <= batch.keys()
        ]
        new_summaries = {}
        for key in batch.keys() - {key for summary in summaries for key in summary}:
            new_summaries.setdefault((key[0], batch[key][1]), {})[key] = batch[key][0]
        summaries += new_summaries.values()

    co2_by_device = {}
    for (device, _), co2 in (
        reading for summary in summaries for reading in summary.items()
    ):
        co2_by_device.setdefault(device, []).append(co2)
    expected = {
        (device, len(values), sum(values) / len(values))
        for device, values in co2_by_device.items()
    }
    assert (
        set(
            collect_tuples(
                retention.summarize_device_days(lake),
                "device",
                "readings",
                "avg_co2_level",
            )
        )
        == expected
    )


def test_retired_keys_are_retained_for_latest_days_only(lake, capsys):
    upsert_silver_rows(
        lake, *[make_silver_row("a", instant_at(days=days)) for days in range(5)]
    )
    retention.archive_days(lake, day(4), remember_days=2)
    assert sorted(collect_tuples(lake.retired_keys.read(), "timestamp")) == [
        (day(2),),
        (day(3),),
    ]

    main(
        [
            "--retire-before",
            str(day(5)),
            "--remember-days",
            "2",
            "--root",
            lake.root,
            "--env",
            lake.env,
        ]
    )
    assert sorted(collect_tuples(lake.retired_keys.read(), "timestamp")) == [
        (day(3),),
        (day(4),),
    ]
    assert {path.split("/")[-4] for path in capsys.readouterr().out.splitlines()} == {
        "samples",
        "retired_keys",
    }
    with pytest.raises(ValueError):
        retention.archive_days(lake, day(5), remember_days=-1)


def test_customer_erasure_deletes_retired_keys(spark, filled):
    seed_lake(filled, devices=make_devices_df(spark, [("a", "t", "office", "Leaving")]))
    retention.archive_days(filled, day(2))
    erasure.erase_customer(filled, "Leaving")
    assert collect_tuples(filled.retired_keys.read(), "device") == [("b",)]


def test_rerun_includes_silver_changes_made_after_failed_run(lake, monkeypatch):
    upsert_silver_rows(
        lake, *[make_silver_row("a", instant_at(hours=hour), 100) for hour in range(3)]
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(retention, "replace_days", None)
        retention.archive_days(lake, day(2))
    assert collect_tuples(
        retention.summarize_device_days(lake), "archived", "readings"
    ) == [(False, 3)]
    upsert_silver_rows(lake, make_silver_row("a", instant_at(hours=5), 500))
    assert collect_retention_summary(lake) == [(True, 4, 200.0)]


@pytest.mark.parametrize(
    ("name", "moves"),
    [("archive", 1), ("archive", 3), ("retired_keys", 2), ("silver", 1), ("silver", 2)],
)
def test_rerun_recovers_from_crash_between_renames(filled, monkeypatch, name, moves):
    table = getattr(filled, name)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            Lake,
            name,
            FailingTable(table.spark, table.path, table.partitions, moves=moves),
        )
        retention.archive_days(filled, day(2))
    retention.archive_days(filled, day(2))
    assert collect_device_days(filled) == dict.fromkeys(EXPECTED_DEVICE_DAYS, 1)
    assert len(collect_tuples(filled.retired_keys.read())) == 3


def test_new_readings_are_added_to_legacy_archive_of_daily_totals(spark, lake):
    legacy_archive_df = (
        make_silver_df(spark, [make_silver_row("a", instant_at(), 100)])
        .groupBy("device", "timestamp")
        .agg(*partial_aggregates(MEASURES))
    )
    upsert_silver_rows(
        seed_lake(lake, archive=legacy_archive_df),
        make_silver_row("a", instant_at(hours=1), 300),
    )
    assert collect_retention_summary(lake) == [(True, 2, 200.0)]


def test_retention_query_deletes_all_files_of_expired_days(spark, data_root):
    files = silver_retention(spark, str(data_root / "sf0.001")).inputFiles()
    silver_path = next(
        Path(urlsplit(uri).path).parents[1]
        for uri in files
        if "/silver/samples/" in uri
    )
    assert (
        min(path.parent.name for path in silver_path.rglob("*.parquet"))
        == "timestamp=2024-03-08"
    )
