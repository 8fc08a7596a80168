"""Enrich facts with dimension attributes.

Dimensions grow with the data, so nothing here forces a broadcast: Spark chooses a broadcast join while the dimension
is below its size threshold. Above it, adaptive query execution splits the facts of a skewed key across tasks,
provided that the dimension is materialized and not an aggregate (see `session.materialize`). Jobs that must
not shuffle their facts can check `can_broadcast` first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MAX_BROADCAST_BYTES = 128 * 1024 * 1024


def can_broadcast(dim_df: DataFrame) -> bool:
    """Return whether the session allows broadcast joins and the dimension's uncompressed size is within the limit."""
    if dim_df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    (size_bytes,) = dim_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return (size_bytes or 0) <= _MAX_BROADCAST_BYTES


def enrich(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: Mapping[str, str],
    attributes: Sequence[str],
) -> DataFrame:
    """Left-join `attributes` onto the facts, where `on` maps fact join keys to dimension join keys.

    Facts with an unmatched or null key get null attributes. Duplicate dimension keys duplicate the matching facts.
    """
    lookup_df = dim_df.select(
        *[F.col(dim_key).alias(fact_key) for fact_key, dim_key in on.items()],
        *attributes,
    )
    return fact_df.join(lookup_df, list(on), "left").select(
        *fact_df.columns, *attributes
    )


def enrich_as_of(
    fact_df: DataFrame,
    history_df: DataFrame,
    key: str,
    day_col: str,
    attributes: Sequence[str],
) -> DataFrame:
    """As-of join the `attributes` of the key's latest history row on or before each fact's day, including nulls.

    `history_df` has one row per key and day; a null day precedes all other days. The inputs are unioned and sorted
    instead of joined, with each key handled by a single task, so pre-aggregate the facts by key and day.
    """
    states_df = history_df.select(key, day_col, F.struct(*attributes).alias("_state"))
    timeline_df = fact_df.withColumn("_is_fact", F.lit(True)).unionByName(
        states_df, allowMissingColumns=True
    )
    as_of_window = (
        Window.partitionBy(key)
        .orderBy(day_col)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled_df = timeline_df.withColumn(
        "_state", F.last("_state", ignorenulls=True).over(as_of_window)
    )
    return filled_df.filter("_is_fact").select(*fact_df.columns, "_state.*")
