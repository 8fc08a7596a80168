"""Sigma clipping: per-key mean and standard deviation of integer values after iterative outlier removal."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.session import materialize

_MAX_BROADCAST_KEYS = 100_000
_HALF_BITS = 32


def compute_sigma_clipped_stats(
    df: DataFrame,
    key: str,
    value_col: str,
    *,
    sigmas: int = 3,
    task_values: int = 100_000,
) -> DataFrame:
    """Per key, remove values more than `sigmas` standard deviations from the mean until a round removes none.

    Returns the `kept` and `removed` counts, the number of `rounds` that removed values, and the `mean` and
    population standard `deviation` of the kept values. Null keys and values are ignored.

    Rows are first aggregated into a histogram. A key with at most `task_values` distinct values, which covers every
    16-bit sensor, runs all its rounds in one task. Higher-cardinality keys are clipped with joins until they fit.
    Both paths apply the same rule to exact sums, so a value exactly on the bound is always kept.
    """
    grouped = df.dropna(subset=[key, value_col]).groupBy(
        key, F.col(value_col).alias("value")
    )
    histogram_df = grouped.agg(F.count("*").alias("times"))
    large_keys_df = (
        histogram_df.groupBy(key)
        .count()
        .where(F.col("count") > task_values)
        .select(key)
    )
    histogram_df = histogram_df.withColumns(
        {"removed": F.lit(0).cast("long"), "rounds": F.lit(0)}
    )
    if large_keys_df.isEmpty():
        return _clip_in_tasks(histogram_df, key, sigmas)

    # A high-cardinality key stays in `active_df` until it fits in one task or converges (a round removes nothing).
    large_keys_df = _materialize_key_state(large_keys_df)
    small_df = histogram_df.join(large_keys_df, key, "left_anti")
    active_df = materialize(histogram_df.join(large_keys_df, key, "left_semi"))
    converged_dfs = []
    while not active_df.isEmpty():
        stats_df = _materialize_key_state(_compute_round_stats(active_df, key, sigmas))
        fits_in_task = F.col("values") <= task_values
        converged_dfs.append(stats_df.where(~fits_in_task & ~F.col("has_outliers")))
        small_df = small_df.unionByName(
            active_df.join(stats_df.where(fits_in_task), key, "left_semi")
        )
        active_df = materialize(
            _remove_outliers(
                active_df, stats_df.where(~fits_in_task & F.col("has_outliers")), key
            )
        )
    result_df = _clip_in_tasks(small_df, key, sigmas)
    for converged_df in converged_dfs:
        result_df = result_df.unionByName(converged_df.select(result_df.columns))
    return result_df


def _materialize_key_state(df: DataFrame) -> DataFrame:
    """Materialize one row per high-cardinality key, with a broadcast hint if small enough, to avoid join skew."""
    materialized_df = materialize(df)
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= _MAX_BROADCAST_KEYS
        else materialized_df
    )


def _make_clip_bounds_fn(
    sigmas: int,
) -> Callable[[int, int, int], tuple[int, int, float, float]]:
    """Return a function from count, sum and sum of squares to inclusive clip bounds, mean and standard deviation."""

    def compute_bounds(
        count: int, total: int, sum_squares: int
    ) -> tuple[int, int, float, float]:
        # A value is kept if (count * value - total) ** 2 <= sigmas ** 2 * scaled_variance, evaluated exactly with
        # Python's arbitrary-precision integers.
        scaled_variance = count * sum_squares - total * total
        margin = math.isqrt(sigmas * sigmas * scaled_variance)
        lower = max(-((margin - total) // count), -(2**63))
        upper = min((total + margin) // count, 2**63 - 1)
        return lower, upper, total / count, math.sqrt(scaled_variance) / count

    return compute_bounds


def _compute_round_stats(histogram_df: DataFrame, key: str, sigmas: int) -> DataFrame:
    """Return each key's current statistics, its clip bounds, and whether any value lies outside them."""
    compute_bounds = _make_clip_bounds_fn(sigmas)

    @F.pandas_udf("least long, greatest long, mean double, deviation double")
    def compute_bounds_udf(counts: pd.Series, sums: pd.Series) -> pd.DataFrame:
        def combine_halves(
            high: int, low: int, high_high: int, high_low: int, low_low: int
        ) -> tuple[int, int]:
            return (high << _HALF_BITS) + low, (
                ((high_high << _HALF_BITS) + 2 * high_low) << _HALF_BITS
            ) + low_low

        results = [
            compute_bounds(count, *combine_halves(*map(int, parts)))
            for count, parts in zip(counts.tolist(), sums)
        ]
        return pd.DataFrame(results, columns=["least", "greatest", "mean", "deviation"])

    # Squares of longs overflow even a decimal, but products of their 32-bit halves do not.
    value = F.col("value").cast("long")
    halves = (F.shiftright(value, _HALF_BITS), value.bitwiseAND(2**_HALF_BITS - 1))
    high, low = (half.cast("decimal(10, 0)") for half in halves)
    sums = [
        F.sum(term * F.col("times")).cast("string")
        for term in (high, low, high * high, high * low, low * low)
    ]
    stats_df = histogram_df.groupBy(key, "rounds").agg(
        F.count("*").alias("values"),
        F.sum("times").alias("kept"),
        F.max("removed").alias("removed"),
        F.min("value").alias("smallest"),
        F.max("value").alias("largest"),
        F.array(*sums).alias("sums"),
    )
    bounds_df = (
        stats_df.withColumn("judged", compute_bounds_udf("kept", "sums"))
        .select("*", "judged.*")
        .drop("sums", "judged")
    )
    return bounds_df.withColumn(
        "has_outliers", F.expr("smallest < least OR largest > greatest")
    )


def _remove_outliers(
    histogram_df: DataFrame, stats_df: DataFrame, key: str
) -> DataFrame:
    """Return the histogram for the keys in `stats_df` after one clipping round, updating `removed` and `rounds`."""
    is_outlier = ~F.col("value").between(F.col("least"), F.col("greatest"))
    with_bounds_df = histogram_df.join(stats_df.select(key, "least", "greatest"), key)
    outlier_counts_df = _materialize_key_state(
        with_bounds_df.where(is_outlier).groupBy(key).agg(F.sum("times").alias("lost"))
    )
    return (
        with_bounds_df.where(~is_outlier)
        .join(outlier_counts_df, key)
        .withColumns(
            {"removed": F.col("removed") + F.col("lost"), "rounds": F.col("rounds") + 1}
        )
        .select(histogram_df.columns)
    )


def _clip_in_tasks(histogram_df: DataFrame, key: str, sigmas: int) -> DataFrame:
    """Run each key's remaining rounds on its sorted histogram, where the kept values form a contiguous range."""
    compute_bounds = _make_clip_bounds_fn(sigmas)

    def clip(
        values: list[int], frequencies: list[int]
    ) -> tuple[int, int, int, float, float]:
        start, end, rounds = 0, len(values), 0
        count = initial_count = sum(frequencies)
        total = sum(value * n for value, n in zip(values, frequencies))
        sum_squares = sum(value * value * n for value, n in zip(values, frequencies))
        while True:
            lower, upper, mean, stddev = compute_bounds(count, total, sum_squares)
            prev_range = start, end
            start = bisect_left(values, lower, *prev_range)
            end = bisect_right(values, upper, *prev_range)
            if (start, end) == prev_range:
                return count, initial_count - count, rounds, mean, stddev
            rounds += 1
            for i in (*range(prev_range[0], start), *range(end, prev_range[1])):
                count -= frequencies[i]
                total -= values[i] * frequencies[i]
                sum_squares -= values[i] ** 2 * frequencies[i]

    @F.pandas_udf("kept long, removed long, rounds int, mean double, deviation double")
    def clip_udf(
        batches: Iterator[tuple[pd.Series, pd.Series]],
    ) -> Iterator[pd.DataFrame]:
        for values, frequencies in batches:
            results = [
                clip(v.tolist(), n.tolist()) for v, n in zip(values, frequencies)
            ]
            yield pd.DataFrame(
                results, columns=["kept", "removed", "rounds", "mean", "deviation"]
            )

    sorted_bins = F.array_sort(F.collect_list(F.struct("value", "times")))
    bins_df = histogram_df.groupBy(key, "removed", "rounds").agg(
        sorted_bins.alias("bins")
    )
    return bins_df.withColumn("clipped", clip_udf("bins.value", "bins.times")).select(
        key,
        "clipped.kept",
        (F.col("removed") + F.col("clipped.removed")).alias("removed"),
        (F.col("rounds") + F.col("clipped.rounds")).alias("rounds"),
        "clipped.mean",
        "clipped.deviation",
    )
