"""SparkSession setup, and helpers for storing intermediate results in a shared directory."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from airstrata.sources.folders import Folder

T = TypeVar("T")

# These settings only affect performance and log readability, never results.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Spark's default INT96 timestamps have no usable statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh reuses the same few plans for every batch, and needs more than the default 100 cached codegen classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}

# About a million narrow rows of Parquet.
SPLIT_BYTES = 16 * 1024 * 1024

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"

_settings_lock = threading.Lock()
# Each session's original split size, followed by the sizes requested by its active `bounded_splits` blocks.
_split_sizes: dict[SparkSession, list[str]] = {}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply the settings that are modifiable at runtime, and restore their previous values on exit."""
    previous_settings = {
        name: spark.conf.get(name, None)
        for name in settings
        if spark.conf.isModifiable(name)
    }
    try:
        for name in previous_settings:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def call_with_settings(
    spark: SparkSession, settings: Mapping[str, str], func: Callable[[], T]
) -> T:
    """Call `func` with temporary settings that Spark reads only during that call.

    A lock is held so that threads can share the session, so `func` should return quickly.
    """
    with _settings_lock, session_settings(spark, settings):
        return func()


@contextmanager
def bounded_splits(spark: SparkSession, max_bytes: int = SPLIT_BYTES) -> Iterator[None]:
    """Limit each task's input split to about `max_bytes`. If threads share the session, the smallest limit applies.

    A partitioned write without a shuffle sorts each task's entire input, and Spark's default splits of compressed files
    are too large for that.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with _settings_lock:
        sizes = _split_sizes.setdefault(spark, [spark.conf.get(_SPLIT_SETTING)])
        sizes.append(str(max_bytes))
        spark.conf.set(_SPLIT_SETTING, min(sizes, key=parse_bytes))
    try:
        yield
    finally:
        with _settings_lock:
            sizes.remove(str(max_bytes))
            spark.conf.set(_SPLIT_SETTING, min(sizes, key=parse_bytes))
            if len(sizes) == 1:
                del _split_sizes[spark]


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="airstrata-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared directory and read it back.

    The copy survives executor loss, truncates the lineage, and has a known size: Spark broadcasts it in a join if
    it is small, and can otherwise apply skew join optimization to the other side.
    """
    return _read_materialized(new_scratch_path(df.sparkSession, "step"), df)


@contextmanager
def temporary_copy(df: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the copy on exit so that long-running jobs do not accumulate files."""
    shared_folder = Folder(df.sparkSession, get_shared_dir(df.sparkSession))
    name = shared_folder.reserve("step-")
    try:
        yield _read_materialized(f"{shared_folder.path}/{name}", df)
    finally:
        shared_folder.discard(name)


def _read_materialized(path: str, df: DataFrame) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for reuse across actions within the context. Blocks on a lost executor are recomputed."""
    if df.storageLevel.useMemory or df.storageLevel.useDisk:
        yield df
        return
    # By default a cached plan keeps all shuffle partitions, so a small batch would run thousands of empty tasks.
    call_with_settings(
        df.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
        df.persist,
    )
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps as concurrent Spark jobs and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
