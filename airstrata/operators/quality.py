"""Generic data quality checks."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class DataQualityError(ValueError):
    """Raised when stored or incoming rows violate a constraint that downstream jobs rely on."""


def any_null(columns: Sequence[str]) -> Column:
    """Return whether any of `columns` is null. File readers ignore NOT NULL, so it must be checked explicitly."""
    return reduce(operator.or_, [F.col(name).isNull() for name in columns])


def count_violations(
    df: DataFrame, key: Sequence[str], rules: Mapping[str, Column]
) -> DataFrame:
    """Return one row per rule with its number of `violations`, using a single pass and a single shuffle.

    `rules` maps names to conditions that are true for invalid rows. The built-in `repeated_key` rule counts the rows
    beyond the first for each key, treating nulls as equal.
    """
    per_key_df = df.groupBy(*key).agg(
        (F.count("*") - 1).alias("repeated_key"),
        *[F.count_if(is_violated).alias(name) for name, is_violated in rules.items()],
    )
    totals_df = per_key_df.agg(
        *[
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ["repeated_key", *rules]
        ]
    )
    return totals_df.unpivot([], None, "rule", "violations")


def enforce_constraints(
    df: DataFrame, key: Sequence[str], rules: Mapping[str, Column]
) -> DataFrame:
    """Return the same rows, with lazy checks that fail on a duplicate key or rule violation when evaluated.

    After deduplication on `key` this needs no extra pass or shuffle, and a failed write commits nothing.
    """
    numbered_df = df.withColumn(
        "_copy", F.row_number().over(Window.partitionBy(*key).orderBy(*key))
    )
    checks = {"repeated_key": F.col("_copy") > 1, **rules}
    violated_rule = F.coalesce(
        *[F.when(is_violated, F.lit(name)) for name, is_violated in checks.items()]
    )
    error_expr = F.raise_error(F.concat(F.lit("quality rule broken: "), violated_rule))
    return numbered_df.filter(
        F.when(violated_rule.isNull(), True).otherwise(error_expr)
    ).drop("_copy")
