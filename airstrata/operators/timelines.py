"""Per-key time series operators: gap detection, sessionization, runs, trailing averages and resampling.

A window partitioned by key alone would put a high-volume device's entire history into one task. These operators
partition by time slices of a few hours instead, and pass only a small per-slice aggregate to the final merge step.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType
from pyspark.sql.window import WindowSpec

from airstrata.functions.timestamps import to_micros, period_index
from airstrata.operators.averages import with_means

SLICE_DURATION = timedelta(hours=6)

_ROWS_PER_TASK = 500_000
_GAPS_PER_SLICE = 4


def spans(rows: DataFrame, key: str, time: str, max_gap: timedelta) -> DataFrame:
    """Aggregate rows into spans (`started`, `ended`, row `count`) that contain no gap longer than `max_gap`."""
    grouped = rows.groupBy(key, period_index(time, max_gap).alias("_slice"))
    spans_df = grouped.agg(
        F.min(time).alias("started"),
        F.max(time).alias("ended"),
        F.count("*").alias("count"),
    )
    return spans_df.drop("_slice")


def find_gaps(rows: DataFrame, key: str, time: str, max_gap: timedelta) -> DataFrame:
    """Return the pairs of consecutive timestamps, `gap_start` and `gap_end`, that are more than `max_gap` apart."""
    previous_end = F.lag("ended").over(Window.partitionBy(key).orderBy("started"))
    gaps_df = spans(rows, key, time, max_gap).select(
        key, previous_end.alias("gap_start"), F.col("started").alias("gap_end")
    )
    return gaps_df.filter(_elapsed_micros("gap_start", "gap_end") > to_micros(max_gap))


def merge_spans(spans_df: DataFrame, key: str, max_gap: timedelta) -> DataFrame:
    """Merge spans that overlap or are at most `max_gap` apart into sessions, summing their counts.

    Sessions are themselves spans, so stored sessions can be merged with new spans in any order.
    """
    window = Window.partitionBy(key).orderBy("started", "ended")
    max_previous_end = F.max("ended").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _assign_run_ids(
            spans_df,
            window,
            _elapsed_micros(max_previous_end, "started") <= to_micros(max_gap),
            "_session",
        )
        .groupBy(key, "_session")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("count").alias("count"),
        )
        .drop("_session")
    )


def find_runs(
    rows: DataFrame,
    key: str,
    time: str,
    state: Sequence[str],
    *,
    min_length: int = 1,
    max_gap: timedelta | None = None,
    peaks: Sequence[str] = (),
    slice_length: timedelta = SLICE_DURATION,
) -> DataFrame:
    """Find the maximal runs of consecutive rows that have equal `state` columns and are at most `max_gap` apart.

    Returns the key, the state, `started`, `ended`, `length` and `peak_<name>`, the maximum of each column in `peaks`.
    """

    def continues_run(window: WindowSpec, start: str, end: str) -> Column:
        same_state = F.lag(F.struct(*state)).over(window) == F.struct(*state)
        return (
            same_state
            if max_gap is None
            else same_state
            & (_elapsed_micros(F.lag(end).over(window), start) <= to_micros(max_gap))
        )

    slice_window = Window.partitionBy(key, "_slice").orderBy(time)
    sliced_df = rows.select(
        key, time, *state, *[name for name in peaks if name not in state]
    )
    num_partitions = _estimate_num_partitions(sliced_df)
    sliced_df = sliced_df.withColumn(
        "_slice", period_index(time, slice_length)
    ).repartition(num_partitions, key, "_slice")
    sliced_df = sliced_df.withColumn(
        "_closes", F.lead(time).over(slice_window).isNull()
    )
    segments_df = (
        _assign_run_ids(
            sliced_df, slice_window, continues_run(slice_window, time, time), "_piece"
        )
        .groupBy(key, "_slice", "_piece", *state)
        .agg(
            F.min(time).alias("started"),
            F.max(time).alias("ended"),
            F.count("*").alias("length"),
            F.max("_closes").alias("_closes"),
            *[F.max(name).alias(f"peak_{name}") for name in peaks],
        )
    )

    # Only the first and last segment of a slice can be part of a longer run. Interior segments are complete and stay
    # partitioned by slice, so a key's cross-slice window partition holds at most two segments per slice.
    is_first = F.col("_piece") == 1
    is_boundary = is_first | F.col("_closes")
    segments_df = segments_df.filter(is_boundary | (F.col("length") >= min_length))
    segments_df = segments_df.withColumn(
        "_inner", F.when(~is_boundary, F.col("_slice"))
    ).repartition(num_partitions, key, "_inner")
    merge_window = Window.partitionBy(key, "_inner").orderBy("started")
    return (
        _assign_run_ids(
            segments_df,
            merge_window,
            is_first & continues_run(merge_window, "started", "ended"),
            "_run",
        )
        .groupBy(key, "_inner", "_run", *state)
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("length").alias("length"),
            *[F.max(f"peak_{name}").alias(f"peak_{name}") for name in peaks],
        )
        .filter(F.col("length") >= min_length)
        .drop("_inner", "_run")
    )


def compute_trailing_averages(
    rows: DataFrame,
    key: str,
    time: str,
    measures: Sequence[str],
    span: timedelta,
    *,
    slices: int = 4,
) -> DataFrame:
    """For every row, compute its key's `readings` count and averages over the interval (`time - span`, `time`].

    A sliding window frame would re-aggregate the whole span for every row. Instead, each row emits a positive delta
    at its own timestamp and a negative delta one span later, so a running sum gives the span's totals. Each span is
    split into `slices` slices, each seeded with the totals of the preceding ones. Integer measures are summed
    exactly, so a very large value leaves no rounding error once it exits the window.
    """
    if to_micros(span) % slices:
        raise ValueError(f"a span of {span} cannot be cut into {slices} equal slices")
    increments = {"readings": F.lit(1)}
    for name in measures:
        is_integer = isinstance(rows.select(name).schema[0].dataType, IntegralType)
        increments[f"sum_{name}"] = F.col(name).cast(
            "decimal(38, 0)" if is_integer else "double"
        )
        increments[f"count_{name}"] = F.col(name).isNotNull().cast("int")
    increments_df = rows.select(
        key,
        period_index(time, span / slices).alias("_slice"),
        F.unix_micros(time).alias("_at"),
        *[increment.alias(name) for name, increment in increments.items()],
    )

    exit_flag = F.col("_leaving").cast("int")
    deltas_df = increments_df.withColumn(
        "_leaving", F.explode(F.array(F.lit(False), F.lit(True)))
    ).select(
        key,
        "_leaving",
        (F.col("_slice") + exit_flag * slices).alias("_slice"),
        (F.col("_at") + exit_flag.cast("long") * to_micros(span)).alias("_at"),
        *[
            F.when(F.col("_leaving"), -F.col(name)).otherwise(F.col(name)).alias(name)
            for name in increments
        ],
    )
    initial_totals_df = (
        increments_df.groupBy(key, "_slice")
        .agg(*[F.sum(name).alias(name) for name in increments])
        .withColumn(
            "_slice",
            F.explode(F.sequence(F.col("_slice") + 1, F.col("_slice") + slices)),
        )
    )

    running_window = (
        Window.partitionBy(key, "_slice")
        .orderBy("_at")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals_df = deltas_df.unionByName(
        initial_totals_df, allowMissingColumns=True
    ).withColumns({name: F.sum(name).over(running_window) for name in increments})
    return with_means(running_totals_df.filter(~F.col("_leaving")), measures).select(
        key,
        F.timestamp_micros("_at").alias(time),
        "readings",
        *[f"avg_{name}" for name in measures],
    )


def compute_time_weighted_means(
    rows: DataFrame,
    key: Sequence[str],
    time: str,
    value_columns: Sequence[str],
    step: timedelta,
    max_gap: timedelta,
) -> DataFrame:
    """Compute time-weighted means per key and epoch-aligned `step`, interpolating linearly between consecutive values.

    Each of `value_columns` is handled independently: nulls are skipped, and gaps longer than `max_gap` are not
    interpolated. Each yields `mean_<name>` and `coverage_<name>`, the fraction of the step beginning at `start` that
    its line segments cover. Steps without any segment have no row. Each slice consists of whole steps and is padded
    with the rows up to `max_gap` before and after it, so it holds both endpoints of every segment that overlaps it,
    and one shuffle serves all columns and steps.
    """
    slice_length = step * max(1, math.ceil(_GAPS_PER_SLICE * max_gap / step))
    timestamped_df = rows.dropna(subset=[time]).select(*key, time, *value_columns)
    slice_bounds = [
        period_index(
            F.timestamp_micros(F.unix_micros(time) + sign * to_micros(max_gap)),
            slice_length,
        )
        for sign in (-1, 1)
    ]
    sliced_df = timestamped_df.withColumn(
        "_slice", F.explode(F.sequence(*slice_bounds))
    ).repartition(_estimate_num_partitions(timestamped_df), *key, "_slice")

    exploded_values = F.posexplode(
        F.array(*[F.col(name).cast("double") for name in value_columns])
    ).alias("_series", "_value")
    points_df = sliced_df.select(
        *key, "_slice", F.unix_micros(time).alias("_at"), exploded_values
    ).dropna(subset=["_value"])
    slice_window = Window.partitionBy(*key, "_slice", "_series").orderBy(
        "_at", "_value"
    )
    pairs_df = points_df.withColumns(
        {f"_next{name}": F.lead(name).over(slice_window) for name in ("_at", "_value")}
    )
    segment_start = F.col("_at")
    segment_end = F.col("_next_at")
    step_micros = to_micros(step)
    segments_df = pairs_df.filter(
        (segment_end > segment_start)
        & (segment_end - segment_start <= to_micros(max_gap))
    )

    step_start = F.col("_start")
    overlaps_df = segments_df.withColumn(
        "_start",
        F.explode(
            F.sequence(
                segment_start - F.pmod(segment_start, step_micros),
                segment_end - 1,
                F.lit(step_micros),
            )
        ),
    )
    overlaps_df = overlaps_df.filter(
        period_index(F.timestamp_micros(step_start), slice_length) == F.col("_slice")
    )
    start_offset = F.greatest(segment_start, step_start) - segment_start
    end_offset = F.least(segment_end, step_start + step_micros) - segment_start
    midpoint_value = F.col("_value") + (F.col("_next_value") - F.col("_value")) * (
        (start_offset + end_offset) / 2 / (segment_end - segment_start)
    )
    aggregations = []
    for series_index, name in enumerate(value_columns):
        covered_micros = F.when(
            F.col("_series") == series_index, end_offset - start_offset
        )
        aggregations.append(
            (F.sum(midpoint_value * covered_micros) / F.sum(covered_micros)).alias(
                f"mean_{name}"
            )
        )
        aggregations.append(
            F.coalesce(F.sum(covered_micros) / step_micros, F.lit(0.0)).alias(
                f"coverage_{name}"
            )
        )
    return (
        overlaps_df.groupBy(
            *key, "_slice", F.timestamp_micros(step_start).alias("start")
        )
        .agg(*aggregations)
        .drop("_slice")
    )


def _estimate_num_partitions(rows: DataFrame) -> int:
    """Return a partition count that bounds the number of rows each task has to sort and group.

    By default, Spark sizes tasks by compressed bytes and never exceeds the session's shuffle partition count.
    """
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows.count() / _ROWS_PER_TASK),
    )


def _elapsed_micros(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def _assign_run_ids(
    rows: DataFrame, window: WindowSpec, continues_run: Column, id_column: str
) -> DataFrame:
    """Number the runs in each window partition from 1. A row starts a new run unless `continues_run` is true."""
    flagged_df = rows.withColumn(id_column, F.when(continues_run, 0).otherwise(1))
    return flagged_df.withColumn(
        id_column,
        F.sum(id_column).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
