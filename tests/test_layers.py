import itertools
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from airstrata.operators.quality import DataQualityError, enforce_constraints
from airstrata.plans import bronze, layers, maintenance
from airstrata.plans.lake import Lake
from airstrata.queries.drill import FailingTable, LakeWithFailingGold, SimulatedCrash
from airstrata.queries.sandbox import seed_lake, land_devices
from airstrata.sensors import readings, schemas
from airstrata.sinks import upsert as upserts
from airstrata.sinks.tables import append, overwrite
from airstrata.sources.folders import Folder
from airstrata.sources.tables import Table, UnfinishedWriteError
from tests.helpers import (
    assert_same_rows,
    instant_at,
    collect_multiset,
    make_silver_row,
    make_silver_df,
    list_data_files,
    day,
    make_devices_df,
    make_df,
    write_landing_rows,
    write_landing_text,
    landed,
    make_landed_df,
    count_scanned_rows,
    collect_tuples,
)


def collect_silver_rows(spark, rows, *columns, **silver_options):
    return collect_tuples(
        readings.to_silver(
            readings.to_bronze(make_landed_df(spark, rows)), **silver_options
        ),
        *columns,
    )


def make_office_devices_df(spark, *codes):
    return make_devices_df(
        spark, [(code, "infrared", "office", "Oak") for code in codes]
    )


def test_reading_is_dropped_when_dedup_selects_late_duplicate(spark):
    rows = [landed(humidity=50), landed(humidity=40, received=4)]
    assert collect_silver_rows(spark, rows) == []
    assert collect_silver_rows(spark, rows, "humidity", max_delay_days=3) == [(40,)]


def test_dedup_prefers_null_humidity(spark):
    assert collect_silver_rows(
        spark, [landed(humidity=value) for value in (30, None, 60)], "humidity"
    ) == [(None,)]


def test_dedup_tie_break_is_independent_of_input_order(spark):
    duplicates = [
        landed(received=2, co2=1),
        landed(co2=600, temperature=1),
        landed(co2=500, temperature=30),
    ]
    rows = [
        (str(index), *row[1:])
        for index, permutation in enumerate(itertools.permutations(duplicates))
        for row in permutation
    ]
    assert set(
        collect_silver_rows(spark, rows, "co2_level", "temperature", "received")
    ) == {(500, 30, day(1))}


def test_arrival_delay_is_measured_in_calendar_days(spark):
    rows = [
        landed(f"delay {delay}", 5, 5 + delay, time="23:59:59.999")
        for delay in (-1, 0, 1, 2)
    ]
    rows += [landed(None), landed("no instant", time="08:00:00"), landed("")]
    assert sorted(collect_silver_rows(spark, rows, "device")) == [
        ("",),
        ("delay -1",),
        ("delay 0",),
        ("delay 1",),
    ]


def test_report_groups_by_month_of_year(spark):
    silver_df = make_silver_df(
        spark,
        [
            make_silver_row("a", instant_at(), co2=400, humidity=None),
            make_silver_row("a", instant_at(days=365), 600, None),
        ],
    )
    gold_df = readings.to_gold(silver_df, make_office_devices_df(spark, "a"))
    assert collect_tuples(readings.to_report(gold_df)) == [
        (3, "office", 500.0, None, 20.0)
    ]
    assert readings.to_report(gold_df, with_keys=False).columns == [
        "avg_co2_level",
        "avg_humidity",
        "avg_temperature",
    ]


def test_bronze_applies_declared_schema_and_counts_incomplete_rows(lake):
    lines = [
        '{"device": "a", "timestamp": "junk", "CO2_level": "high", "humidity": 5}',
        '{"timestamp": ""}',
        "{}",
    ]
    write_landing_text(lake, day(1), lines)
    assert bronze.load_readings(lake) == bronze.LoadCounts(rows=3, incomplete=2)
    assert (None, "a", 5, None, None, None, day(1)) in collect_multiset(
        lake.bronze.read()
    )


def test_bronze_overwrites_only_requested_days(lake):
    write_landing_rows(lake, [landed("old", 1), landed("old", 2)])
    bronze.load_readings(lake)
    files_before = list_data_files(lake.bronze.path)
    with pytest.raises(AnalysisException):
        bronze.load_readings(lake, [day(2), day(3)])
    assert list_data_files(lake.bronze.path) == files_before

    write_landing_rows(lake, [landed("new", 1), landed("new", 2)])
    bronze.load_readings(lake, [day(2)])
    assert collect_multiset(lake.bronze.read(), "device", "received") == {
        ("old", day(1)): 1,
        ("new", day(2)): 1,
    }
    assert len(files_before & list_data_files(lake.bronze.path)) == 1


def test_reloading_empty_day_clears_bronze_partition(lake):
    write_landing_rows(lake, [landed("a", 1), landed("b", 2)])
    bronze.load_readings(lake)
    write_landing_text(lake, day(2), [])
    assert bronze.load_readings(lake, [day(2)]).rows == 0
    assert collect_tuples(lake.bronze.read(), "device") == [("a",)]


def test_load_devices_quarantines_invalid_rows_and_is_idempotent(spark, lake):
    device_rows = [("a", None, "", "x")] * 2 + [
        ("b", "t", "1", None),
        ("b", "t", "2", None),
        (None, "t", "3", None),
    ]
    seed_lake(
        lake,
        devices=make_office_devices_df(spark, "a", "b", "c"),
        landed_devices=make_devices_df(spark, device_rows),
    )
    for _ in range(2):
        bronze.load_devices(lake)
        assert collect_multiset(lake.devices.read(), "code", "area") == {
            ("a", ""): 1,
            ("b", "office"): 1,
            ("c", "office"): 1,
        }
        assert collect_multiset(
            lake.rejected_devices.read(), "area", "reason"
        ).keys() == {
            ("1", "ambiguous"),
            ("2", "ambiguous"),
            ("3", "no_code"),
        }


def test_incremental_updates_and_snapshots_write_to_same_device_table(spark, lake):
    rows = [
        ("a", "t", "depot", None, day(1)),
        ("a", "t", "x", None, day(2)),
        ("a", "t", "y", None, day(2)),
    ]
    updates_df = make_df(spark, rows, schemas.DEVICE_UPDATES_SCHEMA)
    for _ in range(2):
        bronze.apply_device_updates(lake, updates_df)
        assert collect_tuples(lake.devices.read(), "area", "last_received") == [
            ("depot", day(1))
        ]
        assert collect_multiset(lake.rejected_device_updates.read(), "received") == {
            (day(2),): 2
        }
    land_devices(lake, make_office_devices_df(spark, "a"))
    bronze.load_devices(lake)
    assert collect_tuples(lake.devices.read(), "area", "last_received") == [
        ("office", None)
    ]


def test_silver_upsert_is_last_write_wins_and_preserves_other_partitions(lake):
    write_landing_rows(
        lake,
        [
            landed(humidity=30),
            landed(humidity=60, received=2),
            landed("other", 9),
            landed(None, 1),
        ],
    )
    bronze.load_readings(lake)
    assert layers.build_silver(lake) == [day(1), day(9)]
    assert collect_multiset(lake.silver.read(), "device", "humidity") == {
        ("a", 30): 1,
        ("other", 50): 1,
    }

    files_before = list_data_files(lake.silver.path)
    for _ in range(2):
        assert layers.build_silver(lake, [day(2), day(5)]) == [day(1)]
        assert collect_multiset(lake.silver.read(), "device", "humidity") == {
            ("a", 60): 1,
            ("other", 50): 1,
        }
    assert [
        str(day(9)) in name for name in files_before & list_data_files(lake.silver.path)
    ] == [True]


def test_refresh_propagates_one_day_late_readings_to_gold(spark, lake):
    seed_lake(lake, devices=make_office_devices_df(spark, "a"))
    write_landing_rows(lake, [landed(taken=1, received=2), landed(taken=3)])
    report_path = layers.refresh(lake, [day(2)], run_date=day(2))
    assert collect_tuples(lake.gold.read(), "timestamp", "area") == [(day(1), "office")]
    (csv_file,) = Path(report_path).glob("*.csv")
    assert csv_file.read_text().splitlines() == [
        "month,area,avg_co2_level,avg_humidity,avg_temperature",
        "3,office,500.0,50.0,20.0",
    ]


def test_refresh_retry_recovers_from_failed_gold_write(spark, lake):
    seed_lake(lake, devices=make_office_devices_df(spark, "a"))
    write_landing_rows(
        lake,
        [
            landed("a", 1),
            landed("b", 1),
            landed("a", 1, 2, humidity=60),
            landed("a", 2),
        ],
    )
    layers.refresh_layers(lake, [day(1)])
    with pytest.raises(SimulatedCrash):
        layers.refresh_layers(LakeWithFailingGold(spark, lake.root, lake.env), [day(2)])
    with pytest.raises(UnfinishedWriteError):
        layers.publish_report(lake)
    layers.refresh_layers(lake, [day(2)])
    assert sorted(
        collect_tuples(lake.gold.read(), "device", "timestamp", "humidity")
    ) == [
        ("a", day(1), 60),
        ("a", day(2), 50),
        ("b", day(1), 50),
    ]


def test_refresh_with_empty_day_list_is_noop(spark, lake):
    seed_lake(lake, devices=make_office_devices_df(spark, "a"))
    write_landing_rows(lake, [landed()])
    layers.refresh_layers(lake)
    files_before = list_data_files(lake.root)
    layers.refresh_layers(lake, [])
    assert list_data_files(lake.root) == files_before


def test_registering_device_moves_readings_out_of_null_area_partition(spark, lake):
    seed_lake(
        lake,
        silver=make_silver_df(
            spark,
            [make_silver_row("a", instant_at()), make_silver_row("b", instant_at())],
        ),
        devices=make_office_devices_df(spark, "a"),
    )
    layers.build_gold(lake)
    overwrite(lake.devices, make_office_devices_df(spark, "a", "b"))
    assert collect_multiset(maintenance.apply_device_changes(lake)).keys() == {
        (3, "office", 1, 2, 1, 0),
        (3, None, 1, 0, 0, 1),
    }
    assert all("area=office" in name for name in list_data_files(lake.gold.path))
    assert collect_tuples(maintenance.apply_device_changes(lake)) == [
        (3, "office", 2, 2, 0, 0)
    ]


def test_update_averages_reads_only_new_files(spark, lake):
    devices_df = make_devices_df(spark, [("a", None, "lab/clean room é", None)])
    existing_rows = [
        make_silver_row("a", instant_at(days=-1), co2=100),
        make_silver_row("a", instant_at(), co2=200),
        make_silver_row("a", instant_at(hours=1), co2=300),
    ]
    seed_lake(
        lake, gold=readings.to_gold(make_silver_df(spark, existing_rows), devices_df)
    )
    layers.update_averages(lake)
    # Corrupt February's file so that any attempt to read it again fails.
    (february_file,) = Path(lake.gold.path).glob("month=2/*/*.parquet")
    february_file.write_bytes(b"not parquet")

    batch_df = readings.to_gold(
        make_silver_df(
            spark,
            [
                make_silver_row("a", instant_at(), co2=400),
                make_silver_row("a", instant_at(days=1), co2=500),
            ],
        ),
        devices_df,
    )
    for _ in range(2):
        layers.upsert_gold(lake, batch_df)
        averages_df = layers.update_averages(lake)
        assert collect_multiset(averages_df, "month", "readings", "avg_co2_level") == {
            (2, 1, 100.0): 1,
            (3, 3, 400.0): 1,
        }


def assert_report_is_current(lake):
    recomputed_df = readings.to_report(lake.gold.read())
    assert_same_rows(
        collect_tuples(layers.update_averages(lake).drop("readings")),
        collect_tuples(recomputed_df),
    )


def test_single_day_refresh_does_not_list_files_in_other_months(
    spark, lake, monkeypatch
):
    silver_df = make_silver_df(
        spark,
        [make_silver_row("a", instant_at(days=-1)), make_silver_row("a", instant_at())],
    )
    seed_lake(
        lake,
        devices=make_office_devices_df(spark, "a"),
        gold=readings.to_gold(silver_df, make_office_devices_df(spark, "a")),
    )
    layers.update_averages(lake)
    february_totals_files = {
        name
        for name in list_data_files(lake.gold_totals.path)
        if name.startswith("month=2")
    }

    listed_paths = []
    for cls, method_name in (
        (Folder, "names"),
        (Folder, "_statuses"),
        (Table, "_scan"),
    ):
        original = getattr(cls, method_name)

        def record_listing(self, *args, original=original):
            if self.path.endswith("gold/samples_devices"):
                listed_paths.extend(args[-1] if isinstance(self, Table) else args)
            return original(self, *args)

        monkeypatch.setattr(cls, method_name, record_listing)
    write_landing_rows(lake, [landed("a", 2)])
    layers.refresh(lake, [day(2)])
    monkeypatch.undo()

    assert any("month=3/area" in name for name in listed_paths)
    assert not any(
        "month=2/area" in name or name.endswith(("samples_devices", "devices/month=2"))
        for name in listed_paths
    )
    assert february_totals_files < list_data_files(lake.gold_totals.path)
    assert_report_is_current(lake)


def test_report_stays_current_after_area_changes_deleted_months_and_crashes(
    spark, lake, monkeypatch
):
    silver_df = make_silver_df(
        spark,
        [
            make_silver_row("a", instant_at(days=-1), 100),
            make_silver_row("a", instant_at(), 200),
            make_silver_row("b", instant_at(), 400),
        ],
    )
    seed_lake(
        lake,
        devices=make_office_devices_df(spark, "a", "b"),
        gold=readings.to_gold(silver_df, make_office_devices_df(spark, "a", "b")),
    )
    layers.update_averages(lake)
    overwrite(
        lake.devices,
        make_devices_df(
            spark, [("a", None, "a+b %2F/é", None), ("b", "infrared", "office", "Oak")]
        ),
    )
    maintenance.apply_device_changes(lake)

    failing_table = FailingTable(
        spark, lake.gold_totals.path, lake.gold_totals.partitions
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Lake, "gold_totals", failing_table)
        layers.update_averages(lake)
    assert_report_is_current(lake)

    for predicate in ("month = 3", "false"):
        overwrite(lake.gold, lake.gold.read().filter(predicate))
        assert_report_is_current(lake)


def test_future_timestamp_does_not_widen_gold_upsert_scan(spark, tmp_path, monkeypatch):
    # Unlike the library's sessions, Spark defaults to INT96 timestamps, which have no usable Parquet statistics.
    int96_session = spark.newSession()
    int96_session.conf.set("spark.sql.parquet.outputTimestampType", "INT96")
    lake = Lake(int96_session, str(tmp_path))
    devices_df = make_office_devices_df(int96_session, "a")
    for day_offset in range(6):
        rows = [
            make_silver_row("a", instant_at(days=day_offset, minutes=minute))
            for minute in range(10)
        ]
        append(
            lake.gold, readings.to_gold(make_silver_df(int96_session, rows), devices_df)
        )

    scanned_row_counts = []
    original_matched_files = upserts._matched_files

    def record_scanned_rows(candidates_df, *args):
        scanned_row_counts.append(count_scanned_rows(candidates_df))
        return original_matched_files(candidates_df, *args)

    monkeypatch.setattr(upserts, "_matched_files", record_scanned_rows)
    batch_df = make_silver_df(
        int96_session,
        [
            make_silver_row("a", instant_at(days=1), 900),
            make_silver_row("a", instant_at(days=380)),
        ],
    )
    layers.upsert_gold(lake, readings.to_gold(batch_df, devices_df))
    assert scanned_row_counts == [10]
    assert collect_multiset(lake.gold.read(), "co2_level") == {(500,): 60, (900,): 1}


def test_correction_deletes_retracted_readings_and_restores_those_dropped_by_late_duplicates(
    spark, lake, monkeypatch
):
    seed_lake(lake, devices=make_office_devices_df(spark, "a"))
    duplicate_rows = [landed("blocked", 1), landed("blocked", 1, 5, humidity=1)]
    write_landing_rows(
        lake,
        [
            *duplicate_rows,
            landed("retracted", 5),
            landed("a", 5),
            landed("elsewhere", 4),
        ],
    )
    layers.refresh_layers(lake)
    write_landing_rows(lake, [landed("a", 5, humidity=60)])

    # The first attempt fails after silver and gold have been written.
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(maintenance, "replace_days", None)
        maintenance.correct_days(lake, [day(5)])
    maintenance.correct_days(lake, [day(5)])
    expected = {("blocked", 50): 1, ("a", 60): 1, ("elsewhere", 50): 1}
    for table in (lake.bronze, lake.silver, lake.gold):
        assert collect_multiset(table.read(), "device", "humidity") == expected


def test_copy_by_year_and_month_does_not_modify_source_table(spark, lake):
    seed_lake(
        lake,
        silver=make_silver_df(
            spark,
            [
                make_silver_row("a", instant_at()),
                make_silver_row("a", instant_at(days=1)),
                make_silver_row("a", instant_at(days=365)),
            ],
        ),
    )
    files_before = list_data_files(lake.silver.path)
    for _ in range(2):
        target_table = maintenance.copy_by_year_and_month(
            lake.silver, lake.path("copy")
        )
    partition_dirs = sorted(
        str(Path(name).parent) for name in list_data_files(target_table.path)
    )
    assert partition_dirs == ["year=2024/month=3", "year=2025/month=3"]
    for path in (
        lake.silver.path + "/",
        lake.path("silver"),
        lake.silver.path + "/copy",
    ):
        with pytest.raises(ValueError):
            maintenance.copy_by_year_and_month(lake.silver, path)
    assert list_data_files(lake.silver.path) == files_before


@pytest.mark.parametrize(
    ("rule", "rows"),
    [
        ("repeated_key", [landed(), landed(humidity=1)]),
        ("late_row", [landed(received=3)]),
        ("missing_key", [landed(None)]),
    ],
)
def test_silver_constraint_violation_raises(spark, rule, rows):
    invalid_df = readings.to_bronze(make_landed_df(spark, rows))
    with pytest.raises(DataQualityError, match=rule):
        maintenance.check_layers(invalid_df, invalid_df)
    with pytest.raises(PySparkException, match=rule):
        enforce_constraints(
            invalid_df, schemas.READING_KEY, readings.silver_rules()
        ).select(F.count("*")).collect()
