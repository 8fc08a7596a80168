import random
import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from airstrata.queries.drill import FailingTable, SimulatedCrash
from airstrata.sinks.staging import publish
from airstrata.sinks.tables import append, create, overwrite
from airstrata.sinks.upsert import AmbiguousUpsertError, upsert
from airstrata.sources.folders import Folder
from airstrata.sources.tables import Table, UnfinishedWriteError
from tests.helpers import (
    instant_at,
    collect_multiset,
    list_data_files,
    make_df,
    parallel_map,
    collect_tuples,
)

ROW_SCHEMA = "id int, area string, value int"


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), ("area",))
    create(table, make_df(spark, [(1, "x", 10), (2, "y", 20)], ROW_SCHEMA))
    return table


def test_updates_matches_inserts_new_rows_and_preserves_the_rest(spark, table):
    reordered_schema = "value int, area string, extra string, ID long"
    upsert(
        table,
        make_df(
            spark,
            [(None, "y", "ignored", 2), (30, "y", "ignored", 3)],
            reordered_schema,
        ),
        ["id"],
    )
    assert collect_multiset(table.read()) == {
        (1, "x", 10): 1,
        (2, "y", None): 1,
        (3, "y", 30): 1,
    }
    assert table.read().dtypes == [("id", "int"), ("area", "string"), ("value", "int")]


def test_partition_change_removes_row_from_old_partition(spark, table):
    upsert(table, make_df(spark, [(1, None, 10)], ROW_SCHEMA), ["id"])
    assert collect_multiset(table.read()) == {(1, None, 10): 1, (2, "y", 20): 1}
    upsert(table, make_df(spark, [(1, "y", 10)], ROW_SCHEMA), ["id"])
    assert collect_multiset(spark.read.parquet(table.path), "id", "area") == {
        (1, "y"): 1,
        (2, "y"): 1,
    }


def test_rewrites_only_files_with_matching_rows(spark, table):
    unmatched_files = list_data_files(table.path)
    append(table, make_df(spark, [(3, "y", 30), (4, "y", 40)], ROW_SCHEMA))
    matched_files = list_data_files(table.path) - unmatched_files
    upsert(table, make_df(spark, [(3, "y", 31), (5, "x", 50)], ROW_SCHEMA), ["id"])
    assert unmatched_files < list_data_files(
        table.path
    ) and not matched_files & list_data_files(table.path)
    assert sorted(collect_tuples(table.read(), "id", "value")) == [
        (1, 10),
        (2, 20),
        (3, 31),
        (4, 40),
        (5, 50),
    ]


def test_rewriting_many_files_avoids_per_file_overhead_and_plan_literals(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path / "many"), ("area",))
    df = make_df(
        spark, [(row_id, "xy"[row_id % 2], 0) for row_id in range(120)], ROW_SCHEMA
    )
    create(table, df, options={"maxRecordsPerFile": "1"})
    call_counts, plans = Counter(), []
    for method in ("exists", "_rename"):

        def count_calls(*args, method=method, original=getattr(Folder, method)):
            call_counts[method] += 1
            return original(*args)

        monkeypatch.setattr(Folder, method, count_calls)

    def capture_plan_and_publish(target, output_df, *args, **kwargs):
        plans.append(output_df._jdf.queryExecution().analyzed().toString())
        return publish(target, output_df, *args, **kwargs)

    monkeypatch.setattr("airstrata.sinks.upsert.publish", capture_plan_and_publish)
    upsert(table, df.filter("id > 0").withColumn("value", F.lit(1)), ["id"])
    # Partition y is swapped as a whole. Partition x retains one file, so the other 59 are renamed individually.
    assert (
        call_counts["_rename"] == 2 + 2 + 59 + 1
        and call_counts["exists"] < 40
        and "file_path" not in plans[0]
    )
    assert collect_multiset(table.read(), "value") == {(0,): 1, (1,): 119}


def test_prunes_partitions_when_key_determines_partition(spark, table):
    # Corrupt the other partition's file so that any attempt to read it fails.
    (other_partition_file,) = Path(table.path).glob("area=x/*.parquet")
    other_partition_file.write_bytes(b"not parquet")
    upsert(
        table,
        make_df(spark, [(2, "y", 21)], ROW_SCHEMA),
        ["id"],
        fixed_partitions=["area"],
    )
    upsert(table, make_df(spark, [(2, "y", 22)], ROW_SCHEMA), ["id", "area"])
    assert collect_tuples(table.read_where("area", ["y"])) == [(2, "y", 22)]


def test_empty_string_matches_rows_in_null_partition(spark, table):
    for rows in ([(3, "", 30)], [(3, "", 31), (4, "new", 40)]):
        upsert(
            table, make_df(spark, rows, ROW_SCHEMA), ["id"], fixed_partitions=["area"]
        )
    assert collect_tuples(table.read_where("area", [None])) == [(3, None, 31)]


def test_column_names_need_no_quoting(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), ("the day",))
    schema = "`a.b` int, count int, `the day` string"
    for rows in ([(1, 1, "x"), (2, 2, "x")], [(1, 1, "y"), (3, 3, "y")]):
        upsert(table, make_df(spark, rows, schema), ["a.b", "count"])
    assert sorted(collect_tuples(table.read())) == [
        (1, 1, "y"),
        (2, 2, "x"),
        (3, 3, "y"),
    ]


def test_rejects_multiple_source_rows_matching_one_target_row(spark, table):
    files_before = list_data_files(table.path)
    with pytest.raises(AmbiguousUpsertError) as exc_info:
        upsert(
            table,
            make_df(
                spark,
                [(1, "x", 11), (1, "x", 11), (7, "x", 0), (7, "x", 0)],
                ROW_SCHEMA,
            ),
            ["id"],
        )
    assert collect_tuples(exc_info.value.conflicts, "id", "source_rows") == [(1, 2)]
    assert list_data_files(table.path) == files_before


@pytest.mark.parametrize("key", [[], {}, "id"])
def test_rejects_empty_or_bare_string_key(spark, table, key):
    with pytest.raises(ValueError, match="key"):
        upsert(table, make_df(spark, [], ROW_SCHEMA), key)


def test_rejects_source_with_missing_column(spark, table):
    with pytest.raises(ValueError, match="value"):
        upsert(table, make_df(spark, [(1, "x")], "id int, area string"), ["id"])


def test_empty_batch_writes_nothing(spark, table):
    paths_before = sorted(Path(table.path).rglob("*"))
    assert upsert(table, make_df(spark, [], ROW_SCHEMA), ["id"]) == []
    assert sorted(Path(table.path).rglob("*")) == paths_before


def test_key_mapping_allows_updating_key_column(spark, table):
    upsert(
        table,
        make_df(spark, [(2, "x", 11, 1)], f"{ROW_SCHEMA}, old_id int"),
        {"id": "old_id"},
    )
    assert collect_multiset(table.read()) == {(2, "x", 11): 1, (2, "y", 20): 1}


def test_batch_time_range_bounds_are_inclusive(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    schema = "taken timestamp, value int"
    upsert(
        table,
        make_df(
            spark,
            [(instant_at(microseconds=n), 0) for n in range(4)] + [(None, 0)],
            schema,
        ),
        ["taken"],
    )
    batch_df = make_df(
        spark,
        [(instant_at(microseconds=1), 1), (instant_at(microseconds=2), 1), (None, 1)],
        schema,
    )
    upsert(table, batch_df, ["taken"], null_safe=True)
    assert [value for _, value in collect_tuples(table.read().orderBy("taken"))] == [
        1,
        0,
        1,
        1,
        0,
    ]


def test_upserts_into_externally_written_parquet(spark, tmp_path):
    for month, rows in {"03": [(1, 10)], "04": [(2, 20)]}.items():
        make_df(spark, rows, "id int, value int").write.parquet(
            str(tmp_path / f"table/month={month}")
        )
    table = Table(spark, str(tmp_path / "table"))
    upsert(
        table,
        make_df(spark, [(1, 11, 3)], "id int, value int, month int"),
        ["id", "month"],
    )
    assert collect_multiset(table.read()) == {(1, 11, 3): 1, (2, 20, 4): 1}


def reference_upsert(target_rows, source_rows, null_safe):
    """Return the expected rows, or None if the upsert is ambiguous. Source rows are (id, area, value, delete flag)."""

    def keys_match(left, right):
        return left[0] == right[0] and (null_safe or left[0] is not None)

    matches_per_target = [
        [new for new in source_rows if keys_match(old, new)] for old in target_rows
    ]
    if any(len(matches) > 1 for matches in matches_per_target):
        return None
    merged_rows = [
        matches[0] if matches else (*old, False)
        for old, matches in zip(target_rows, matches_per_target)
    ]
    inserted_rows = [
        new
        for new in source_rows
        if not any(keys_match(old, new) for old in target_rows)
    ]
    return [row[:3] for row in merged_rows + inserted_rows if not row[3]]


def test_random_batches_follow_the_rules(spark, tmp_path):
    def check_seed(seed):
        rng, target_rows = random.Random(seed), []
        null_safe = seed % 4 == 3
        partition_columns = ("area",) if seed % 2 else ()
        table = Table(spark, str(tmp_path / str(seed)), partition_columns)
        for _ in range(5):
            source_rows = [
                (
                    rng.choice([None, *range(7)]),
                    rng.choice([None, "x", "a/b c"]),
                    rng.randrange(99),
                    is_deleted,
                )
                for is_deleted in rng.choices(
                    [False, None, True], [6, 1, 1], k=rng.randint(1, 5)
                )
            ]
            batch_df = make_df(spark, source_rows, f"{ROW_SCHEMA}, gone boolean")
            expected = reference_upsert(target_rows, source_rows, null_safe)
            if expected is None:
                with pytest.raises(AmbiguousUpsertError):
                    upsert(
                        table, batch_df, ["id"], delete_flag="gone", null_safe=null_safe
                    )
            else:
                upsert(table, batch_df, ["id"], delete_flag="gone", null_safe=null_safe)
                target_rows = expected
            assert collect_multiset(table.read()) == Counter(
                target_rows
            ), f"seed {seed}"

    parallel_map(check_seed, range(8))


def test_large_batches_and_files_match_reference_upsert(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("airstrata.sinks.upsert._SMALL_BATCH_ROWS", 0)
    monkeypatch.setattr("airstrata.sinks.upsert._UNSHUFFLED_ROWS", range(1000))
    test_random_batches_follow_the_rules(spark, tmp_path)


def test_updates_every_target_row_with_duplicate_key(spark, table):
    append(table, make_df(spark, [(1, "y", 12), (None, "y", 0)], ROW_SCHEMA))
    upsert(table, make_df(spark, [(1, "z", 13), (None, "y", 0)], ROW_SCHEMA), ["id"])
    assert collect_multiset(table.read()) == {
        (1, "z", 13): 2,
        (2, "y", 20): 1,
        (None, "y", 0): 2,
    }


def test_task_failure_leaves_table_unchanged(spark, table):
    batch_df = make_df(spark, [(1, "x", 11), (2, "y", 0)], ROW_SCHEMA).withColumn(
        "value", F.expr("int(11 / value)")
    )
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        upsert(table, batch_df, ["id"])
    assert collect_multiset(table.read()) == {(1, "x", 10): 1, (2, "y", 20): 1}


def test_task_retries_and_lost_cache_blocks_do_not_affect_result(
    spark, table, monkeypatch
):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("planted failure")

    def unpersist_and_publish(*args, **kwargs):
        cached_rdds = spark.sparkContext._jsc.getPersistentRDDs().values()
        assert len(cached_rdds) > 0
        for rdd in cached_rdds:
            rdd.unpersist(True)
        return publish(*args, **kwargs)

    flaky_df = spark.range(2, 30_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id long"
    )
    batch_df = flaky_df.selectExpr("id", "'y' AS area", "0 AS value")
    monkeypatch.setattr("airstrata.sinks.upsert.publish", unpersist_and_publish)
    upsert(table, batch_df, ["id"])
    append(table, batch_df, rebalance=False)
    assert collect_multiset(table.read().groupBy("id").count(), "count") == {
        (1,): 1,
        (2,): 29_998,
    }


@pytest.mark.parametrize("operation", ["upsert", "overwrite", "append"])
def test_rerun_recovers_from_crash_at_any_rename(spark, table, tmp_path, operation):
    batch_df = make_df(spark, [(1, "y", 11), (3, "z", 30)], ROW_SCHEMA)
    original_rows = collect_multiset(table.read())
    write, expected = {
        "upsert": (
            lambda target: upsert(target, batch_df, ["id"]),
            collect_multiset(batch_df) + Counter([(2, "y", 20)]),
        ),
        "overwrite": (
            lambda target: overwrite(target, batch_df),
            collect_multiset(batch_df),
        ),
        "append": (
            lambda target: append(target, batch_df, write_id="once"),
            collect_multiset(batch_df) + original_rows,
        ),
    }[operation]

    def check_crash_recovery(num_renames):
        path = str(shutil.copytree(table.path, tmp_path / f"copy-{num_renames}"))
        healthy_table = Table(spark, path, table.partitions)
        try:
            write(FailingTable(spark, path, table.partitions, moves=num_renames))
            return False
        except SimulatedCrash:
            if num_renames == 0:
                assert collect_multiset(healthy_table.read()) == original_rows
            else:
                with pytest.raises(UnfinishedWriteError):
                    healthy_table.read()
        write(healthy_table)
        assert collect_multiset(healthy_table.read()) == expected
        return True

    crashed = parallel_map(check_crash_recovery, range(9))
    assert crashed[:3] == [True] * 3 and not crashed[-1]
