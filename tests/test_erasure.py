"""Tests for customer data erasure. All devices and customers are synthetic."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from airstrata.plans import erasure
from airstrata.queries.sandbox import create_disposable_lake
from airstrata.sensors import readings
from airstrata.sinks import upsert
from airstrata.sinks.tables import overwrite
from tests.helpers import (
    instant_at,
    make_silver_row,
    make_silver_df,
    list_data_files,
    day,
    make_devices_df,
    landed,
    make_landed_df,
    collect_tuples,
)


@pytest.fixture
def own(spark):
    devices_df = make_devices_df(
        spark, [("a", "t", "office", "Leaving"), ("b", "t", "office", "leaving ")]
    )
    landed_rows = [
        *map(landed, ["a", "a", "A", None]),
        landed("a", time="junk"),
        landed("a", 2),
        landed("b", 3),
    ]
    silver_df = make_silver_df(
        spark,
        [
            make_silver_row("a", instant_at()),
            make_silver_row("a ", instant_at()),
            make_silver_row("a", instant_at(days=1)),
            make_silver_row("b", instant_at(days=2)),
        ],
    )
    bronze_df = readings.to_bronze(make_landed_df(spark, landed_rows))
    gold_df = readings.to_gold(silver_df, devices_df)
    derived_tables = {
        "late_copies": silver_df,
        "gold_findings": gold_df.selectExpr("*", "'earlier' AS checked_at"),
    }
    return create_disposable_lake(
        spark,
        devices=devices_df,
        bronze=bronze_df,
        silver=silver_df,
        gold=gold_df,
        **derived_tables,
    )


def to_local_path(path):
    return Path(path.removeprefix("file:"))


def read_codes_from_all_files(lake):
    tables = [
        pq.ParquetFile(file).read()
        for file in to_local_path(lake.root).rglob("*.parquet")
    ]
    columns = [
        table[name]
        for table in tables
        for name in ("device", "code")
        if name in table.column_names
    ]
    return {code for column in columns for code in column.to_pylist()}


def test_erases_rows_from_all_files_without_rewriting_unaffected_partitions(
    own, monkeypatch
):
    lake, delete_path = own
    monkeypatch.setattr(upsert, "_PARTITIONS_PER_DELETE", 2)
    overwrite(lake.silver, lake.silver.read())
    shutil.copytree(
        to_local_path(lake.bronze.path) / f"received={day(1)}",
        to_local_path(lake.bronze.path) / "_writes/failed/new",
    )
    unaffected_files = {
        name
        for name in list_data_files(to_local_path(lake.root))
        if f"={day(3)}" in name
    }

    report_df, stale_paths = erasure.erase_customer(lake, "Leaving")
    silver_and_gold_counts = [(day(1), 1, 1), (day(2), 1, 0), (day(3), 0, 1)]
    assert set(collect_tuples(report_df)) == {
        ("devices", None, 1, 1),
        *[("bronze", day(1), 3, 2), ("bronze", day(2), 1, 0), ("bronze", day(3), 0, 1)],
        *[
            (layer, *counts)
            for layer in ("silver", "gold")
            for counts in silver_and_gold_counts
        ],
    }
    for path in stale_paths:
        delete_path(path)
    assert read_codes_from_all_files(lake) == {"A", "a ", "b", None}
    assert unaffected_files and unaffected_files <= list_data_files(
        to_local_path(lake.root)
    )


def test_erasure_resumes_after_failure_and_is_idempotent(own, monkeypatch):
    lake, delete_path = own

    def fail_on_gold_delete(table, *args):
        if table.path == lake.gold.path:
            raise OSError("stopped")
        upsert.delete(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(erasure, "delete", fail_on_gold_delete)
        erasure.erase_customer(lake, "Leaving")
    report_df, _ = erasure.erase_customer(lake, "Leaving")
    assert {layer for layer, _, erased, _ in collect_tuples(report_df) if erased} == {
        "devices",
        "gold",
    }

    report_df, stale_paths = erasure.erase_customer(lake, "Leaving")
    assert set(collect_tuples(report_df, "erased")) == {(0,)}
    for path in stale_paths:
        delete_path(path)
    assert "a" not in read_codes_from_all_files(lake)


def test_disposable_lake_rejects_deletes_outside_its_root(spark, tmp_path):
    lake, delete_path = create_disposable_lake(spark)
    for path in (str(tmp_path), f"{lake.root}/../other"):
        with pytest.raises(ValueError):
            delete_path(path)
