import os
import shutil
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from airstrata.queries.drill import FailingTable, SimulatedCrash
from airstrata.session import cached, session_settings
from airstrata.sinks.staging import list_expired_folders, publish
from airstrata.sinks.tables import (
    append,
    compact,
    create,
    overwrite,
    overwrite_partitions,
    replace_days,
)
from airstrata.sources.files import list_delivered_days, read_files
from airstrata.sources.folders import Folder
from airstrata.sources.tables import Table
from tests.helpers import (
    collect_multiset,
    list_data_files,
    day,
    make_df,
    collect_tuples,
)

DAY_SCHEMA = "day date, value int"


@pytest.fixture
def by_day(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), ("day",))
    create(table, make_df(spark, [(day(1), 1), (day(2), 2)], DAY_SCHEMA))
    return table


def test_special_partition_values_and_complex_types_round_trip(spark, tmp_path):
    schema = "area string, `a.b` array<int>, pairs map<string,int>, price decimal(9,2), nested struct<x:string>"
    areas = ["007", "a/b", " x ", "entrepôt", "100%25", "[*]?", "_x", None]
    df = make_df(
        spark,
        [(area, [1], [("k", 1)], Decimal("1.50"), {"x": area}) for area in areas],
        schema,
    )
    table = Table(spark, str(tmp_path / "a table #1"), ("area",))
    assert {partition["area"] for partition in create(table, df)} == set(areas)
    assert table.read().dtypes == df.dtypes
    assert sorted(collect_tuples(table.read()), key=repr) == sorted(
        collect_tuples(df), key=repr
    )
    assert collect_multiset(
        table.read_where("area", ["a/b", "[*]?", None, "absent"]), "area"
    ).keys() == {
        ("a/b",),
        ("[*]?",),
        (None,),
    }


def test_empty_table_preserves_schema(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), ("day",))
    create(table, make_df(spark, [], DAY_SCHEMA))
    assert table.exists() and table.read().dtypes == [("day", "date"), ("value", "int")]


def test_create_raises_if_table_exists(spark, by_day):
    with pytest.raises(FileExistsError):
        create(by_day, make_df(spark, [], DAY_SCHEMA))


def test_table_is_readable_as_plain_parquet(spark, by_day):
    overwrite(by_day, by_day.read().withColumn("value", F.col("value") * 10))
    assert collect_multiset(spark.read.parquet(by_day.path), "day", "value") == {
        (day(1), 10): 1,
        (day(2), 20): 1,
    }


def test_read_rejects_delta_table(spark, by_day):
    (Path(by_day.path) / "_delta_log").mkdir()
    with pytest.raises(ValueError, match="Delta"):
        Table(spark, by_day.path).read()


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_writes_ignore_session_partition_overwrite_mode(spark, by_day, mode):
    untouched_files = {
        name for name in list_data_files(by_day.path) if str(day(1)) in name
    }
    with session_settings(spark, {"spark.sql.sources.partitionOverwriteMode": mode}):
        overwrite_partitions(by_day, make_df(spark, [(day(2), 20)], DAY_SCHEMA))
        assert collect_multiset(by_day.read()) == {(day(1), 1): 1, (day(2), 20): 1}
        assert untouched_files < list_data_files(by_day.path)
        overwrite(by_day, make_df(spark, [(day(2), 200)], DAY_SCHEMA))
        assert collect_multiset(by_day.read()) == {(day(2), 200): 1}


def test_replace_days_clears_partition_with_no_new_rows(spark, by_day):
    replace_days(by_day, make_df(spark, [(day(3), 3)], DAY_SCHEMA), [day(2), day(3)])
    assert collect_multiset(by_day.read()) == {(day(1), 1): 1, (day(3), 3): 1}


def test_failed_overwrite_preserves_data_and_leaves_no_orphan_files(by_day):
    files_before = sorted(Path(by_day.path).rglob("*.parquet"))
    failing_df = by_day.read().withColumn(
        "value", F.when(F.col("value") == 1, 5).otherwise(F.raise_error("planted"))
    )
    with pytest.raises(PySparkException, match="planted"):
        overwrite(by_day, failing_df)
    assert collect_multiset(by_day.read()) == {(day(1), 1): 1, (day(2), 2): 1}
    assert sorted(Path(by_day.path).rglob("*.parquet")) == files_before


def test_write_invalidates_cached_scan(spark, by_day):
    with cached(by_day.read()) as cached_df:
        assert cached_df.count() == 2
        overwrite(by_day, make_df(spark, [(day(3), 3)], DAY_SCHEMA))
        assert collect_tuples(by_day.read()) == [(day(3), 3)]


def test_overwrite_retains_replaced_files(by_day):
    files_before = list_data_files(by_day.path)
    overwrite(by_day, by_day.read())
    (replaced_dir,) = Path(by_day.path).glob("_writes/*/replaced")
    assert list_data_files(replaced_dir) == files_before


def test_expired_folders_include_only_files_replaced_by_completed_writes(spark, by_day):
    df = make_df(spark, [(day(3), 3)], DAY_SCHEMA)
    replace_days(by_day, df, [day(1)], write_id="first")
    with pytest.raises(SimulatedCrash):
        overwrite(FailingTable(spark, by_day.path, by_day.partitions), by_day.read())
    assert len(list(Path(by_day.path).glob("_writes/*/replaced"))) == 2
    assert list_expired_folders(by_day, timedelta(days=1)) == []
    for write_dir in Path(by_day.path).glob("_writes/*"):
        os.utime(write_dir, (0, 0))
    assert list_expired_folders(by_day, timedelta(days=1)) == []

    (expired_dir,) = list_expired_folders(by_day, timedelta(0))
    assert [
        name.split("/")[0]
        for name in list_data_files(expired_dir.removeprefix("file:"))
    ] == [f"day={day(1)}"]
    shutil.rmtree(expired_dir.removeprefix("file:"))
    replace_days(by_day, df, [day(2)], write_id="first")
    assert collect_multiset(by_day.read()) == {(day(2), 2): 1, (day(3), 3): 1}


def test_folder_listing_preserves_special_characters(spark, tmp_path):
    names = sorted(["a,b", ",", "{x}", "two\nlines", "é +%20", "_hidden"])
    for name in names:
        (tmp_path / name).touch()
    assert Folder(spark, str(tmp_path)).names() == names


def test_publish_aborts_on_concurrent_write_conflict(spark, by_day):
    stale_files = list_data_files(by_day.path)
    overwrite(by_day, make_df(spark, [(day(3), 3)], DAY_SCHEMA))
    with pytest.raises(RuntimeError, match="another writer"):
        publish(
            by_day,
            make_df(spark, [(day(4), 4)], DAY_SCHEMA),
            by_day.layout(),
            replacing=stale_files,
        )
    assert collect_tuples(by_day.read()) == [(day(3), 3)]


def test_overwrite_handles_many_files(spark, by_day):
    for value in (1, 2):
        rows = [(day(number), value) for number in range(70)]
        overwrite(by_day, make_df(spark, rows, DAY_SCHEMA))
    assert sorted(collect_tuples(by_day.read())) == rows


def test_append_is_idempotent_per_write_id(spark, by_day):
    for write_id in ("stream/1", "stream/1", "stream/2"):
        append(
            by_day,
            make_df(spark, [(5, day(1))], "VALUE short, day date"),
            write_id=write_id,
        )
    assert collect_multiset(by_day.read())[day(1), 5] == 2


def test_compaction_merges_only_partitions_with_multiple_small_files(spark, by_day):
    append(by_day, make_df(spark, [(day(2), 2), (day(2), 3)], DAY_SCHEMA))
    rows_before = collect_multiset(by_day.read())
    files_before = list_data_files(by_day.path)
    assert compact(by_day, smaller_than=1) == 0
    assert [compact(by_day), compact(by_day)] == [2, 0]
    assert (
        collect_multiset(by_day.read()) == rows_before
        and len(list_data_files(by_day.path)) == 2
    )
    assert [
        str(day(1)) in name for name in files_before & list_data_files(by_day.path)
    ] == [True]


def test_compaction_respects_day_filter_and_writes_in_batches(
    spark, by_day, monkeypatch
):
    monkeypatch.setattr("airstrata.sinks.tables._FILES_PER_COMPACTION", 2)
    for _ in range(2):
        append(
            by_day,
            make_df(spark, [(day(number), 0) for number in (1, 2, 3)], DAY_SCHEMA),
        )
    rows_before = collect_multiset(by_day.read())
    assert (
        compact(by_day, days=[day(3), day(9)], tolerated=2) == 0
        and compact(by_day, days=[day(3), day(9)]) == 2
    )
    assert (
        compact(by_day) == 6
        and len(list(Path(by_day.path).glob("_writes/*/replaced"))) == 3
    )
    assert (
        collect_multiset(by_day.read()) == rows_before
        and len(list_data_files(by_day.path)) == 3
    )


def test_missing_partition_is_empty_in_read_where_but_raises_in_read_files(
    spark, by_day
):
    pruned_df = by_day.read_where("day", ["2024-03-02", day(9)])
    assert (
        collect_tuples(pruned_df) == [(day(2), 2)] and len(pruned_df.inputFiles()) == 1
    )
    assert collect_tuples(by_day.read_where("day", [day(9)])) == []
    assert collect_tuples(by_day.read_where("value", [1])) == [(day(1), 1)]

    assert list_delivered_days(spark, by_day.path, "day") == [day(1), day(2)]
    raw_df = read_files(
        spark,
        "parquet",
        by_day.path + "/",
        day_column="day",
        days=["2024-03-01", day(1)],
    )
    assert collect_tuples(raw_df, "day", "value") == [(day(1), 1)]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_files(
            spark, "parquet", by_day.path, day_column="day", days=[day(1), day(9)]
        )
    with pytest.raises(ValueError):
        read_files(spark, "parquet", by_day.path, day_column="day", days=["*"])
