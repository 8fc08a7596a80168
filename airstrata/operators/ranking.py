"""Skew-tolerant row numbering within each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstrata.session import materialize

_SAMPLES_PER_SKEWED_KEY = 50
_MAX_SKEWED_KEYS = 10_000


def number_rows(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    *,
    number: str = "row_number",
    size: str = "key_rows",
    heavy_rows: int = 20_000,
) -> DataFrame:
    """Add the 1-based row number within each key as `number`, and the key's row count as `size`.

    Rows are sorted ascending by `order_by`, with nulls first. A window sorts each key in a single task, so keys with
    more than about `heavy_rows` rows are range-partitioned, numbered per partition and then offset. Both paths
    produce the same numbers.
    """
    skewed_hashes = find_skewed_key_hashes(df, key, heavy_rows)
    if not skewed_hashes:
        return _number_rows_by_window(df, key, order_by, number, size)
    is_skewed = F.xxhash64(*key).isin(skewed_hashes)
    non_skewed_df = _number_rows_by_window(
        df.filter(~is_skewed), key, order_by, number, size
    )
    return non_skewed_df.unionByName(
        _number_rows_by_range_partition(
            df.filter(is_skewed), key, order_by, number, size
        )
    )


def find_skewed_key_hashes(
    df: DataFrame, key: Sequence[str], heavy_rows: int
) -> list[int]:
    """Return the hashes of keys estimated from a sample to have at least `heavy_rows` rows.

    The list only selects the execution path for a key's rows. Its length is capped: a key outside the
    10,000 most frequent holds less than 1/10,000 of the rows.
    """
    fraction = min(1.0, _SAMPLES_PER_SKEWED_KEY / heavy_rows)
    counts_df = (
        df.sample(fraction, seed=0).groupBy(F.xxhash64(*key).alias("hash")).count()
    )
    skewed_df = (
        counts_df.filter(F.col("count") >= fraction * heavy_rows)
        .orderBy(F.desc("count"))
        .limit(_MAX_SKEWED_KEYS)
    )
    return [row.hash for row in skewed_df.collect()]


def _number_rows_by_window(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], number: str, size: str
) -> DataFrame:
    ordered_window = Window.partitionBy(*key).orderBy(*order_by)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            number: F.row_number().over(ordered_window),
            size: F.count("*").over(full_window),
        }
    )


def _number_rows_by_range_partition(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], number: str, size: str
) -> DataFrame:
    # The input partition ID is a tiebreaker that lets identical rows fall into different ranges. The partition count
    # is explicit, or Spark would coalesce the partitions because duplicates compress so well.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = df.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(num_partitions, *key, *order_by, "_origin")
    # Spark samples the range boundaries, so materialize the result before using it twice.
    sorted_df = materialize(
        partitioned_df.sortWithinPartitions(*key, *order_by).withColumns(
            {
                "_part": F.struct(*key, F.spark_partition_id().alias("_range")),
                "_at": F.monotonically_increasing_id(),
            }
        )
    )

    range_window = Window.partitionBy(*[F.col("_part")[name] for name in key]).orderBy(
        "_part._range"
    )
    full_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    range_stats_df = sorted_df.groupBy("_part").agg(
        F.count("*").alias("_rows"), F.min("_at").alias("_first")
    )
    offsets_df = range_stats_df.select(
        "_part",
        (
            F.sum("_rows").over(range_window) - F.col("_rows") - F.col("_first") + 1
        ).alias("_shift"),
        F.sum("_rows").over(full_window).alias(size),
    )
    # Safe to broadcast: at most one row per skewed key plus one per range partition.
    joined_df = sorted_df.join(F.broadcast(offsets_df), "_part")
    return joined_df.select(
        *df.columns, (F.col("_at") + F.col("_shift")).cast("int").alias(number), size
    )
