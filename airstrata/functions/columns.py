"""General-purpose column helpers."""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def is_in_null_safe(name: str, values: Collection[str | None]) -> Column:
    """Check whether a column matches any of `values`, given as strings. Unlike `isin`, `None` matches nulls."""
    column = F.col(quoted(name))
    is_match = column.isin(sorted(value for value in values if value is not None))
    return is_match | column.isNull() if None in values else is_match


def clamp(value: Column, low: float, high: float = math.inf) -> Column:
    """Clamp a value to the range [`low`, `high`]. Unlike `least` and `greatest`, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row, however often it is referenced.

    Predicate pushdown inlines the expressions that a filter references, which repeats costly work such as parsing.
    A generator acts as a pushdown barrier, and this one yields exactly one row per input row.
    """
    return F.explode(F.array(expr))
