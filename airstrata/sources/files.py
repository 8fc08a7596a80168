"""Read delivered files in any Spark-supported format, usually partitioned into one `column=day` folder per day."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airstrata.sources.folders import Folder


def read_files(
    spark: SparkSession,
    file_format: str,
    path: str,
    *,
    schema: StructType | str | None = None,
    options: Mapping[str, str] | None = None,
    day_column: str | None = None,
    days: Iterable[date | str] | None = None,
) -> DataFrame:
    """Read the files under `path`, passing `options` to Spark's reader unchanged.

    With `days`, only those partitions are listed and read. A missing partition raises an error, since it means
    an expected delivery has not arrived. Without a schema, Spark infers one in an extra pass.
    """
    reader = spark.read.format(file_format)
    if schema is not None:
        reader = reader.schema(schema)
    if days is None:
        return reader.options(**(options or {})).load(path)
    if day_column is None:
        raise ValueError("selecting days needs the name of the day column")
    partition_paths = [
        f"{path.rstrip('/')}/{day_column}={day}"
        for day in sorted({parse_date(day) for day in days})
    ]
    reader = reader.option("basePath", path).options(**(options or {}))
    return (
        reader.load(partition_paths)
        if partition_paths
        else reader.load(path).filter(F.lit(False))
    )


def list_delivered_days(spark: SparkSession, path: str, day_column: str) -> list[date]:
    """Return the days that have a partition folder under `path`, in ascending order."""
    prefix = f"{day_column}="
    return [
        parse_date(name.removeprefix(prefix))
        for name in Folder(spark, path).names()
        if name.startswith(prefix)
    ]


def parse_date(day: date | str) -> date:
    """Parse a date or ISO date string. Any other value raises an error, so it cannot end up in a path."""
    return date.fromisoformat(str(day))
