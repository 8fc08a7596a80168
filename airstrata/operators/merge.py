"""Upsert joins that find the target rows a batch replaces and the keys with ambiguous matches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions.columns import quoted
from airstrata.operators.dedupe import find_repeated_keys
from airstrata.operators.quality import any_null

MergeKey = Sequence[str] | Mapping[str, str]


@dataclass(frozen=True)
class MergeCondition:
    """Equality condition between target (`stored`) and `source` columns. Nulls match only if `null_safe` is set.

    One side of every join holds only the join keys, aliased `_key_0`, `_key_1` and so on, to avoid ambiguous names.
    """

    stored: tuple[str, ...]
    source: tuple[str, ...]
    null_safe: bool = False

    @classmethod
    def of(cls, key: MergeKey, null_safe: bool = False) -> MergeCondition:
        """Build a condition from a list of key columns, or from a mapping of target columns to source columns."""
        if isinstance(key, str) or not key:
            raise ValueError("an upsert needs a list or map of at least one key column")
        return cls(
            tuple(key),
            tuple(key.values() if isinstance(key, Mapping) else key),
            null_safe,
        )

    def source_keys(self, source_df: DataFrame) -> DataFrame:
        return _select_join_keys(source_df, self.source)

    def matched(self, target_df: DataFrame, source_keys_df: DataFrame) -> DataFrame:
        return target_df.join(source_keys_df, self._on(self.stored), "left_semi")

    def unmatched(self, target_df: DataFrame, source_keys_df: DataFrame) -> DataFrame:
        return target_df.join(source_keys_df, self._on(self.stored), "left_anti")

    def tally(
        self, target_df: DataFrame, source_keys_df: DataFrame, extra_cols: Sequence[str]
    ) -> DataFrame:
        """Return `stored_rows`, `source_rows` and the minimum of each of the target's `extra_cols` per matched key.

        Both sides are partially aggregated before a single shuffle, so heavily duplicated keys do not cause skew.
        """
        target_keys_df = _select_join_keys(
            target_df, self.stored, *extra_cols
        ).withColumn("_stored", F.lit(True))
        union_df = target_keys_df.unionByName(
            source_keys_df.withColumn("_stored", F.lit(False)), allowMissingColumns=True
        )
        if not self.null_safe:
            union_df = union_df.filter(~any_null(source_keys_df.columns))
        counts_df = union_df.groupBy(source_keys_df.columns).agg(
            F.count_if("_stored").alias("stored_rows"),
            F.count_if(~F.col("_stored")).alias("source_rows"),
            *[F.min(name).alias(name) for name in extra_cols],
        )
        return counts_df.filter("stored_rows > 0 AND source_rows > 0").drop(
            *source_keys_df.columns
        )

    def conflicts(self, target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        """Return the keys where multiple source rows match a target row, with their count as `source_rows`."""
        keys_df = self.source_keys(source_df)
        duplicate_keys_df = find_repeated_keys(keys_df, keys_df.columns)
        return duplicate_keys_df.join(
            target_df, self._on(self.stored), "left_semi"
        ).toDF(*self.stored, "source_rows")

    def once_per_stored_row(
        self, target_df: DataFrame, source_df: DataFrame
    ) -> DataFrame:
        """Return each source row once per matching target row, or once if it has no match."""
        keys_df = _select_join_keys(target_df, self.stored)
        condition = self._on(self.source)
        updates_df = source_df.join(keys_df, condition).drop(*keys_df.columns)
        return updates_df.unionByName(
            source_df.join(keys_df.distinct(), condition, "left_anti")
        )

    def _on(self, key_cols: Sequence[str]) -> Column:
        equality_op = "<=>" if self.null_safe else "="
        return F.expr(
            " AND ".join(
                f"{quoted(name)} {equality_op} _key_{i}"
                for i, name in enumerate(key_cols)
            )
        )


def _select_join_keys(
    df: DataFrame, key_cols: Sequence[str], *extra_cols: str
) -> DataFrame:
    return df.selectExpr(
        *[f"{quoted(name)} AS _key_{i}" for i, name in enumerate(key_cols)], *extra_cols
    )
