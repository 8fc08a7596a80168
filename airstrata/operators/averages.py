"""Group averages, computed directly or from partial aggregates that can be joined, stored and merged first.

Each average ignores nulls in its own measure, is null if all values are null, and is named `avg_<measure>`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_group_averages(
    df: DataFrame, keys: Sequence[Column | str], measures: Sequence[str]
) -> DataFrame:
    """Return one row per group, with its row count as `readings` and the mean of each measure."""
    means = [F.avg(name).alias(f"avg_{name}") for name in measures]
    return df.groupBy(*keys).agg(F.count("*").alias("readings"), *means)


def partial_aggregates(measures: Sequence[str]) -> list[Column]:
    """Return sum and count expressions that `finalize_partial_aggregates` can roll up to any coarser grouping."""
    sums = [F.sum(F.col(name).cast("double")).alias(f"sum_{name}") for name in measures]
    counts = [F.count(name).alias(f"count_{name}") for name in measures]
    return [F.count("*").alias("readings"), *sums, *counts]


def partial_aggregate_names(measures: Sequence[str]) -> list[str]:
    return [
        "readings",
        *[f"{prefix}_{name}" for prefix in ("sum", "count") for name in measures],
    ]


def merge_partial_aggregates(measures: Sequence[str]) -> list[Column]:
    """Return expressions that merge rows of `partial_aggregates` into partial aggregates with the same columns."""
    return [F.sum(name).alias(name) for name in partial_aggregate_names(measures)]


def with_means(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add the mean of each measure to every row of `partial_aggregates`."""
    sums = {name: F.col(f"sum_{name}").cast("double") for name in measures}
    return df.withColumns(
        {
            f"avg_{name}": F.try_divide(total, f"count_{name}")
            for name, total in sums.items()
        }
    )


def finalize_partial_aggregates(measures: Sequence[str]) -> list[Column]:
    """Return expressions that roll up rows of `partial_aggregates` into a `readings` count and overall means."""
    means = [
        F.try_divide(F.sum(f"sum_{name}"), F.sum(f"count_{name}")).alias(f"avg_{name}")
        for name in measures
    ]
    return [F.sum("readings").alias("readings"), *means]
