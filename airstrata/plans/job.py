"""Run an ETL job from its spec."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airstrata.operators.sql import apply_sql
from airstrata.plans.lake import Days
from airstrata.plans.spec import (
    TABLE_FORMATS,
    JobSpec,
    Source,
    SpecError,
    Target,
    Transform,
)
from airstrata.session import session_settings
from airstrata.sinks.reports import write_report
from airstrata.sinks.staging import recover_pending_write
from airstrata.sinks.tables import overwrite, overwrite_partitions
from airstrata.sinks.upsert import upsert
from airstrata.sources.files import parse_date, read_files
from airstrata.sources.tables import Table


def run_job(
    spark: SparkSession,
    spec: JobSpec,
    dates: Days = None,
    *,
    run_date: date | str | None = None,
    extract: Callable[[SparkSession], DataFrame] | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    load: Callable[[DataFrame], None] | None = None,
) -> None:
    """Extract, transform and load with the spec's session settings applied.

    `dates` filters on the source's day column, and `run_date` names the output folder of a CSV report. Each of
    the three steps can be overridden with a callable; the others still follow the spec.
    """
    if dates is not None and spec.source.day_column is None:
        raise SpecError(
            "dates were given, but extract names no 'source_partition' for them to select on"
        )
    days = None if dates is None else [parse_date(day) for day in dates]
    with session_settings(spark, spec.settings):
        if load is None and spec.target.format in TABLE_FORMATS:
            recover_pending_write(get_target_table(spark, spec.target))
        df = extract(spark) if extract else read_source(spark, spec.source, days)
        df = transform(df) if transform else apply_transform(df, spec.transform)
        if load:
            load(df)
        else:
            write_target(df, spec.target, run_date)


def read_source(spark: SparkSession, source: Source, days: Days = None) -> DataFrame:
    """Read the source. A missing day yields no rows for a table source, but raises an error for a file source."""
    if source.format in TABLE_FORMATS:
        return Table(spark, source.path).read_where(source.day_column, days)
    return read_files(
        spark,
        source.format,
        source.path,
        schema=source.schema,
        options=source.options,
        day_column=source.day_column,
        days=days,
    )


def apply_transform(df: DataFrame, transform: Transform | None) -> DataFrame:
    """Apply the transform's function or SQL, or return `df` unchanged if there is no transform."""
    if transform is None:
        return df
    tables = {
        name: read_source(df.sparkSession, source)
        for name, source in transform.tables.items()
    }
    return (
        transform.function(df, **tables)
        if transform.function
        else apply_sql(df, transform.sql, tables)
    )


def write_target(
    df: DataFrame, target: Target, run_date: date | str | None = None
) -> None:
    """Write a dated CSV report, or upsert or overwrite a table. The session's partition overwrite mode is ignored."""
    if target.format == "csv":
        write_report(
            df,
            target.path,
            run_date,
            mode=target.mode,
            options=target.options,
            single_file=target.single_file,
        )
        return
    table = get_target_table(df.sparkSession, target)
    options = {name.lower(): value for name, value in target.options.items()}
    is_dynamic_overwrite = (
        options.pop("partitionoverwritemode", "static").lower() == "dynamic"
    )
    if target.mode == "merge":
        fixed_partitions = target.fixed_partitions
        fixed_day = target.fixed_day
        upsert(
            table,
            df,
            target.key,
            fixed_partitions=fixed_partitions,
            fixed_day=fixed_day,
            options=options,
        )
    elif is_dynamic_overwrite:
        overwrite_partitions(table, df, options=options, rebalance=target.rebalance)
    else:
        overwrite(table, df, options=options, rebalance=target.rebalance)


def get_target_table(spark: SparkSession, target: Target) -> Table:
    """Return the table that a spec writes to, for example to read the job's output."""
    return Table(
        spark, target.path, target.partitions, target.sort_by, target.cluster_by
    )
