"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airstrata.sensors import schemas

START = datetime(2024, 3, 1, tzinfo=timezone.utc)


def day(day_of_month):
    """Return the given day of March 2024; day 0 is February 29."""
    return date(2024, 3, 1) + timedelta(days=day_of_month - 1)


def instant_at(**offset):
    """Return the UTC timestamp at the given offset from the start of March 2024."""
    return START + timedelta(**offset)


def make_df(spark, rows, schema):
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def landed(
    device="a",
    taken=1,
    received=None,
    humidity=50,
    co2=500,
    temperature=20,
    time="08:00:00.000",
):
    """Build a landed reading. `taken` and `received` are days of March 2024; `received` defaults to `taken`."""
    return (
        device,
        f"{day(taken)}T{time}Z",
        co2,
        humidity,
        temperature,
        day(taken if received is None else received),
    )


def make_silver_row(device, event_time, co2=500, humidity=50, temperature=20):
    """Build a silver row received on its event date."""
    return (
        device,
        co2,
        humidity,
        temperature,
        event_time.date(),
        event_time,
        event_time.date(),
    )


def make_landed_df(spark, rows):
    return make_df(spark, rows, schemas.LANDED_READINGS_SCHEMA)


def make_silver_df(spark, rows):
    return make_df(spark, rows, schemas.CLEAN_READINGS_SCHEMA)


def make_devices_df(spark, rows):
    return make_df(spark, rows, schemas.DEVICES_SCHEMA)


def write_landing_rows(lake, rows, file_name="readings.json"):
    """Write readings to the lake's landing partitions, overwriting any files with the same name."""
    for received in {row[-1] for row in rows}:
        keys = ("device", "timestamp", "CO2_level", "humidity", "temperature")
        write_landing_text(
            lake,
            received,
            [json.dumps(dict(zip(keys, row))) for row in rows if row[-1] == received],
            file_name,
        )


def write_landing_text(lake, received, lines, file_name="readings.json"):
    partition_dir = Path(lake.readings_inbox) / f"received={received}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / file_name).write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )


def collect_tuples(df, *columns):
    """Collect a DataFrame as tuples, with timestamps in UTC regardless of the system time zone."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_multiset(df, *columns):
    return Counter(collect_tuples(df, *columns))


def list_data_files(path):
    """Return the relative paths of the non-hidden data files under a directory."""
    relative_paths = [
        file.relative_to(path) for file in Path(path).rglob("*") if file.is_file()
    ]
    return {
        str(file)
        for file in relative_paths
        if not any(part.startswith(("_", ".")) for part in file.parts)
    }


def get_final_plan(df):
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df):
    """Count the rows read by the file scans of a shuffle-free plan, after Parquet pushdown but before other filters."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


@contextmanager
def task_metrics(spark, log_file):
    """Yield a list that is filled on exit with the event log metrics of each task run inside the block."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_dir = jvm.java.net.URI(log_file.parent.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_file.name, jvm.scala.Option.empty(), log_dir, conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, log_file.read_text().splitlines())
    metrics.extend(event["Task Metrics"] for event in events if "Task Metrics" in event)


def count_shuffled_rows(metrics):
    assert metrics
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in metrics
    )


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    actual, expected = (
        sorted([tuple(map(_to_naive_utc, row)) for row in rows], key=sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"


def _to_naive_utc(value):
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None)
        if getattr(value, "tzinfo", None)
        else value
    )


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each exported table in `data_dir`."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for file in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
    return connection


def parallel_map(func, cases):
    """Run independent cases concurrently, since small Spark jobs are mostly idle. Results are in input order."""
    with ThreadPoolExecutor(4) as pool:
        return list(pool.map(func, cases))
