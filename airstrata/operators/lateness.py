"""Filters for late-arriving data, based on the calendar days between a row's event day and its arrival day.

Time of day is ignored, and a row that arrives before its event day is on time. A row where either day is null is
neither on time nor late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_late(
    df: DataFrame, event_day_col: str, arrival_day_col: str, max_days: int
) -> DataFrame:
    """Return the rows that arrived at most `max_days` after their event day."""
    return df.filter(F.datediff(arrival_day_col, event_day_col) <= max_days)


def find_late(
    df: DataFrame, event_day_col: str, arrival_day_col: str, max_days: int
) -> DataFrame:
    """Return the rows that arrived more than `max_days` after their event day, with their `delay` in days."""
    return df.withColumn("delay", F.datediff(arrival_day_col, event_day_col)).filter(
        F.col("delay") > max_days
    )
