"""Deduplication and top-N selection by key. Null is treated as a regular key value throughout.

Each operator reduces a key's rows before the shuffle, so heavily duplicated keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key. Columns given by name sort ascending, with nulls first."""
    return top_n_per_key(df, key, order_by, 1, place="_place").drop("_place")


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    *,
    place: str = "place",
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1. Spark applies the limit before and after the shuffle."""
    numbered_df = df.withColumn(
        place, F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    )
    return numbered_df.filter(F.col(place) <= limit)


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop exact duplicates within each Arrow batch, without a shuffle.

    On a stream, `dropDuplicates` shuffles every row, so a row that is resent indefinitely would overload one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.schema.names
            yield from pa.Table.from_batches([batch]).group_by(
                columns, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def find_repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate keys, with their row count as `copies`."""
    return (
        df.groupBy(*key).agg(F.count("*").alias("copies")).filter(F.col("copies") > 1)
    )


def collapse_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per key, flagged as `ambiguous` if the key's rows differ. The comparison is null-safe."""
    non_key_struct = F.struct(*[name for name in df.columns if name not in key])
    min_max_df = df.groupBy(*key).agg(
        F.min(non_key_struct).alias("_least"), F.max(non_key_struct).alias("_greatest")
    )
    return min_max_df.select(
        *key, "_least.*", (F.col("_least") != F.col("_greatest")).alias("ambiguous")
    )
