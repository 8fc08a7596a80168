"""Upsert by key into a Parquet table, in three steps.

1. Scan the batch once to find the partitions, days and time range that it can match.
2. Shuffle the batch's keys and the stored keys in that range once to find the file and position of each matched row.
3. Replace those files with the batch and the files' unmatched rows.

The cost therefore scales with the batch rather than the table: adding a day's readings to a monthly partition does
not rewrite the rest of that month.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import ExitStack, nullcontext
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from airstrata.functions.columns import is_in_null_safe, quoted
from airstrata.operators.merge import MergeKey, MergeCondition
from airstrata.operators.sieve import apply_bloom_filter
from airstrata.session import bounded_splits, cached
from airstrata.sinks.staging import (
    Partition,
    prepare_write,
    publish,
    rebalance_by_partition,
)
from airstrata.sinks.tables import resolve_columns_by_name, create
from airstrata.sources.tables import Layout, Table

FILE_COLUMN = "_file"

_PARTITIONS_PER_DELETE = 64

_POSITION_COLUMNS = ("_file_id", "_row")

# Batches of at most this many rows are broadcast, so that only the matching stored keys are shuffled.
_SMALL_BATCH_ROWS = 200_000

# Larger batches Bloom-filter the stored keys, which only pays off if those outnumber the batch by more than this factor.
_PREFILTER_RATIO = 2

# Files whose total row count is in this range are rewritten without a shuffle. Below it, they are better merged with
# the batch; above it, even one bit per row is too much to broadcast.
_UNSHUFFLED_ROWS = range(100_000, 500_000_000)


class AmbiguousUpsertError(ValueError):
    """Raised when multiple source rows match one stored row. `conflicts` holds the conflicting keys."""

    def __init__(self, table: Table, conflicts: DataFrame):
        super().__init__(
            f"several source rows match one row of {table.path}; nothing was written"
        )
        self.conflicts = conflicts


def upsert(
    table: Table,
    source: DataFrame,
    key: MergeKey,
    *,
    fixed_partitions: Sequence[str] = (),
    fixed_day: str | None = None,
    deduplicated: bool = False,
    arranged: bool = False,
    delete_flag: str | None = None,
    null_safe: bool = False,
    options: Mapping[str, str] | None = None,
    write_id: str | None = None,
) -> list[Partition]:
    """Update the stored rows that `source` matches, insert its unmatched rows, and return the partitions written.

    A missing table is created from the source as is. Otherwise columns are resolved by name, and a matched row
    may move to another partition. All unmatched source rows are inserted, including duplicates, but multiple
    source rows matching one stored row raise `AmbiguousUpsertError`. The source must be deterministic.

    key: the merge key columns, or a mapping from table columns to source columns.
    fixed_partitions: partition columns determined by the key. The scan is pruned to the source's values.
    fixed_day: a date column determined by the key. Within those partitions, only the source's days are read.
    deduplicated: the source is known to have unique keys, so the duplicate check is skipped.
    arranged: the source is cheap to recompute and clustered like the table's files. It is not cached or shuffled.
    delete_flag: a boolean source column; where it is true, the matched row is deleted and nothing is inserted.
    null_safe: treat null keys as equal. By default they never match, and are inserted on every run.
    """
    match = MergeCondition.of(key, null_safe)
    if not prepare_write(table, write_id):
        return []
    if not table.exists():
        rows = _drop_deleted_rows(source, delete_flag)
        with bounded_splits(table.spark) if arranged else nullcontext():
            return create(
                table, rows, options=options, rebalance=not arranged, write_id=write_id
            )

    layout = table.layout()
    table_cols = {name.lower() for name in layout.schema.names}
    extra_cols = [
        quoted(name)
        for name in dict.fromkeys([*match.source, delete_flag])
        if name and name.lower() not in table_cols
    ]
    shared_key_cols = [
        stored_col
        for stored_col, source_col in zip(match.stored, match.source)
        if stored_col == source_col
    ]
    partition_col = next(
        (
            name
            for name in layout.partitions
            if name in (*fixed_partitions, *shared_key_cols)
        ),
        None,
    )

    batch = source.select(*resolve_columns_by_name(source, layout), *extra_cols)
    with nullcontext(batch) if arranged else cached(batch) as changes:
        stats = _collect_batch_stats(changes, match, partition_col, fixed_day)
        if not stats.partitions:
            return []
        stored = (
            table.read_where(partition_col, stats.partitions)
            if partition_col
            else table.read()
        )
        stored_candidates, source_candidates = (
            stored.filter(stats.within_reach),
            changes,
        )
        # Skip the join for rows whose partition or day is not in the table yet, such as the most recent one.
        if layout.partitions[:1] == (partition_col,):
            new_partitions = stats.partitions - {
                None,
                *table.outer_partitions(layout).values(),
            }
            source_candidates = changes.filter(
                ~is_in_null_safe(partition_col, new_partitions).eqNullSafe(True)
            )
        if fixed_day not in (None, partition_col):
            stored_days = (
                stored_candidates.selectExpr(f"string({quoted(fixed_day)}) AS day")
                .distinct()
                .collect()
            )
            source_candidates = source_candidates.filter(
                is_in_null_safe(fixed_day, {row.day for row in stored_days})
            )

        keys = match.source_keys(source_candidates)
        with bounded_splits(table.spark), cached(
            _find_matches(stored_candidates, keys, stats.rows, match, layout)
        ) as matches:
            uris, has_stored_duplicates, is_ambiguous = _matched_files(
                stored_candidates, matches, layout
            )
            if is_ambiguous and not deduplicated:
                raise AmbiguousUpsertError(
                    table, match.conflicts(stored_candidates, source)
                )
            keys = keys if deduplicated else keys.distinct()
            if has_stored_duplicates:
                uris = _collect_file_paths(
                    match.matched(with_file_column(stored_candidates), keys)
                )

            files = [table.folder.name_of(uri) for uri in sorted(uris)]
            affected_rows = table.read_files(files)
            incoming = (
                match.once_per_stored_row(affected_rows, changes)
                if has_stored_duplicates
                else changes
            )
            incoming = _drop_deleted_rows(incoming, delete_flag).select(layout.columns)
            clustered, unclustered = ([incoming], []) if arranged else ([], [incoming])
            if (
                files
                and not has_stored_duplicates
                and affected_rows.count() in _UNSHUFFLED_ROWS
            ):
                clustered.append(_exclude_positions(affected_rows, matches, layout))
            elif files:
                unclustered.append(match.unmatched(affected_rows, keys))
            rows = _union_for_write(table, layout, clustered, unclustered)
            return publish(
                table,
                rows,
                layout,
                replacing=files,
                options=options,
                rebalance=False,
                write_id=write_id,
            )


def with_file_column(stored: DataFrame) -> DataFrame:
    """Add `FILE_COLUMN`, the path of the file that each table row is read from."""
    return stored.withColumn(FILE_COLUMN, F.col("_metadata.file_path"))


def upsert_prejoined(
    table: Table,
    source: DataFrame,
    key: MergeKey,
    *,
    delete_flag: str | None = None,
    write_id: str | None = None,
) -> list[Partition]:
    """Like `upsert`, but skip the search for matching files because the caller has already joined the table.

    `FILE_COLUMN` in the source holds the file of each row's match, and is null for new keys. Keys must be unique.
    """
    match = MergeCondition.of(key)
    if not prepare_write(table, write_id):
        return []
    if not table.exists():
        return create(
            table,
            _drop_deleted_rows(source.drop(FILE_COLUMN), delete_flag),
            write_id=write_id,
        )

    layout = table.layout()
    with cached(source) as changes:
        uris = _collect_file_paths(changes)
        if not uris:
            return []
        files = [table.folder.name_of(uri) for uri in sorted(uris - {None})]
        affected_rows = table.read_files(files)
        keys = match.source_keys(changes.filter(F.col(FILE_COLUMN).isNotNull()))
        clustered = []
        unclustered = [
            _drop_deleted_rows(changes, delete_flag).select(
                resolve_columns_by_name(changes, layout)
            )
        ]
        with bounded_splits(table.spark), ExitStack() as stack:
            if files and affected_rows.count() in _UNSHUFFLED_ROWS:
                matches = stack.enter_context(
                    cached(
                        _find_matches(affected_rows, keys, keys.count(), match, layout)
                    )
                )
                if matches.filter("stored_rows > 1").isEmpty():
                    clustered.append(_exclude_positions(affected_rows, matches, layout))
            if files and not clustered:
                unclustered.append(match.unmatched(affected_rows, keys))
            rows = _union_for_write(table, layout, clustered, unclustered)
            return publish(
                table, rows, layout, replacing=files, rebalance=False, write_id=write_id
            )


def delete(table: Table, source: DataFrame, key: MergeKey) -> None:
    """Delete all stored rows that `source` matches, rewriting only the affected files. Null keys never match.

    Partitions are processed in chunks, so an interrupted run keeps its progress.
    """
    match = MergeCondition.of(key)
    if not prepare_write(table) or not table.exists():
        return
    layout = table.layout()
    keys = match.source_keys(source)
    partition_values = (
        list(table.outer_partitions(layout).values()) if layout.partitions else [None]
    )
    for offset in range(0, len(partition_values), _PARTITIONS_PER_DELETE):
        chunk = partition_values[offset : offset + _PARTITIONS_PER_DELETE]
        stored = (
            table.read_where(layout.partitions[0], chunk)
            if layout.partitions
            else table.read()
        )
        if files := [
            table.folder.name_of(uri)
            for uri in sorted(
                _collect_file_paths(match.matched(with_file_column(stored), keys))
            )
        ]:
            publish(
                table,
                _rebalance_if_unpartitioned(
                    match.unmatched(table.read_files(files), keys), layout
                ),
                layout,
                replacing=files,
            )


@dataclass(frozen=True)
class _BatchStats:
    """A batch's values of the fixed partition column, a predicate for its days and time range, and its row count."""

    partitions: set[str | None]
    within_reach: Column
    rows: int


def _collect_batch_stats(
    changes: DataFrame,
    match: MergeCondition,
    partition_col: str | None,
    day_col: str | None,
) -> _BatchStats:
    """Compute the batch statistics used to prune the table scan.

    Collects one row per partition value and day: a single row without those columns, and none for an empty batch.
    """
    timestamp_cols = {
        field.name for field in changes.schema if field.dataType == TimestampType()
    }
    time_key = next(
        (
            pair
            for pair in zip(match.stored, match.source)
            if timestamp_cols.issuperset(pair)
        ),
        None,
    )
    partition_expr, day_expr = (
        quoted(name) if name else "''" for name in (partition_col, day_col)
    )
    micros_expr = f"unix_micros({quoted(time_key[1])})" if time_key else "0"

    group_stats = (
        changes.selectExpr(
            f"{partition_expr} AS _partition",
            f"{day_expr} AS _day",
            f"{micros_expr} AS _instant",
        )
        .groupBy("_partition", "_day")
        .agg(
            F.expr("array_compact(array(min(_instant), max(_instant))) AS ends"),
            F.count("*").alias("size"),
        )
        .selectExpr(
            "nullif(string(_partition), '') AS partition",
            "string(_day) AS day",
            "ends",
            "size",
        )
        .collect()
    )

    # Unlike a single time range, a list of days is not widened by one outlier timestamp. Date columns also have
    # statistics in every Parquet file, regardless of which session wrote it.
    predicate = (
        is_in_null_safe(day_col, {row.day for row in group_stats})
        if day_col
        else F.lit(True)
    )
    if time_key:
        bounds = [bound for row in group_stats for bound in row.ends] or [0]
        time_col = F.col(quoted(time_key[0]))
        in_time_range = time_col.between(
            F.timestamp_micros(F.lit(min(bounds))),
            F.timestamp_micros(F.lit(max(bounds))),
        )
        predicate &= (
            in_time_range | time_col.isNull() if match.null_safe else in_time_range
        )
    return _BatchStats(
        {row.partition for row in group_stats},
        predicate,
        sum(row.size for row in group_stats),
    )


def _file_id(uri_col: str, layout: Layout) -> Column:
    """Hash a file's table-relative path to a numeric ID, which is much cheaper to shuffle than the path."""
    return F.xxhash64(F.substring_index(uri_col, "/", -len(layout.partitions) - 1))


def _with_row_position(stored: DataFrame, layout: Layout) -> DataFrame:
    position = _file_id("_metadata.file_path", layout), F.col("_metadata.row_index")
    return stored.withColumns(dict(zip(_POSITION_COLUMNS, position)))


def _find_matches(
    stored: DataFrame,
    keys: DataFrame,
    batch_size: int,
    match: MergeCondition,
    layout: Layout,
) -> DataFrame:
    """Return one row per matched key with the stored row's position, which is valid only if a single row matches."""
    with_positions = _with_row_position(stored, layout)
    if batch_size <= _SMALL_BATCH_ROWS:
        with_positions = match.matched(with_positions, F.broadcast(keys))
    elif stored.count() > _PREFILTER_RATIO * batch_size:
        with_positions = apply_bloom_filter(
            with_positions, match.stored, keys, batch_size
        )
    return match.tally(with_positions, keys, _POSITION_COLUMNS)


def _matched_files(
    stored: DataFrame, matches: DataFrame, layout: Layout
) -> tuple[set[str], bool, bool]:
    """Return the file URIs in `matches`, and whether the table and the source each have duplicate matched keys."""
    file_lookup = (
        with_file_column(stored)
        .select(FILE_COLUMN)
        .distinct()
        .withColumn("_file_id", _file_id(FILE_COLUMN, layout))
    )
    per_file = matches.groupBy("_file_id").agg(
        F.max("stored_rows").alias("ours"), F.max("source_rows").alias("theirs")
    )
    stats = per_file.join(file_lookup, "_file_id").collect()
    return (
        {row[FILE_COLUMN] for row in stats},
        any(row.ours > 1 for row in stats),
        any(row.theirs > 1 for row in stats),
    )


def _exclude_positions(
    stored: DataFrame, positions: DataFrame, layout: Layout
) -> DataFrame:
    """Drop the rows at `positions` without shuffling `stored`, by broadcasting the positions as bitmaps."""
    block, word, bit = map(
        F.expr,
        ("_row div 4096", "int(_row % 4096 div 64)", "shiftleft(1L, int(_row % 64))"),
    )
    bitmaps = (
        positions.select(*_POSITION_COLUMNS)
        .repartition("_file_id", block)
        .groupBy("_file_id", block.alias("_block"), word.alias("_word"))
        .agg(F.bit_or(bit).alias("_bits"))
        .groupBy("_file_id", "_block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias(
                "_mask"
            )
        )
    )
    with_positions = _with_row_position(stored, layout).withColumn("_block", block)
    joined = with_positions.join(F.broadcast(bitmaps), ["_file_id", "_block"], "left")
    return joined.filter(
        F.zeroifnull(F.try_element_at("_mask", word)).bitwiseAND(bit) == 0
    ).select(layout.columns)


def _union_for_write(
    table: Table,
    layout: Layout,
    clustered: list[DataFrame],
    unclustered: list[DataFrame],
) -> DataFrame:
    """Union all rows to write, shuffling only those that are not already clustered like the table's files."""
    rebalanced = (
        [
            rebalance_by_partition(
                reduce(DataFrame.unionByName, unclustered), table, layout.partitions
            )
        ]
        if unclustered
        else []
    )
    return reduce(DataFrame.unionByName, [*clustered, *rebalanced])


def _collect_file_paths(rows: DataFrame) -> set[str | None]:
    return set(rows.select(FILE_COLUMN).distinct().toArrow()[0].to_pylist())


def _rebalance_if_unpartitioned(rows: DataFrame, layout: Layout) -> DataFrame:
    """Add a rebalance hint for unpartitioned tables; `publish` already rebalances partitioned ones."""
    return rows if layout.partitions else rows.hint("rebalance")


def _drop_deleted_rows(rows: DataFrame, delete_flag: str | None) -> DataFrame:
    return (
        rows.filter(f"{quoted(delete_flag)} IS NOT TRUE").drop(delete_flag)
        if delete_flag
        else rows
    )
