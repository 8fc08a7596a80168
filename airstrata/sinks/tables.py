"""Table operations: create, append, overwrite, add columns and compact.

`write_id` is an idempotency key for a write, such as a streaming micro-batch: a table commits each id at most once.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from airstrata.sinks.staging import (
    Partition,
    cluster_for_write,
    recover_pending_write,
    prepare_write,
    publish,
    with_default_codec,
)
from airstrata.sources.files import parse_date
from airstrata.sources.tables import LAYOUT_FILE, Layout, Table

_FILES_PER_COMPACTION = 10_000


def create(
    table: Table,
    rows: DataFrame,
    *,
    options: Mapping[str, str] | None = None,
    rebalance: bool = True,
    write_id: str | None = None,
) -> list[Partition]:
    """Create a table from `rows`, which sets its schema and partitioning. Fails if the table exists."""
    if not prepare_write(table, write_id):
        return []
    if table.exists():
        raise FileExistsError(f"there is already a table at {table.path}")
    return publish(
        table,
        rows,
        _build_layout(table, rows),
        options=options,
        rebalance=rebalance,
        write_id=write_id,
    )


def append(
    table: Table,
    rows: DataFrame,
    *,
    rebalance: bool = True,
    write_id: str | None = None,
) -> list[Partition]:
    """Append `rows` to the table, creating it if absent, and return the partitions written."""
    if not prepare_write(table, write_id):
        return []
    rows, layout = _conform_to_layout(table, rows)
    return publish(table, rows, layout, rebalance=rebalance, write_id=write_id)


def overwrite(
    table: Table,
    rows: DataFrame,
    *,
    options: Mapping[str, str] | None = None,
    rebalance: bool = True,
) -> None:
    """Overwrite the whole table, including its layout, regardless of the session's partition overwrite mode.

    `rows` may be derived from the table itself. If computing them fails, the existing data is preserved.
    """
    recover_pending_write(table)
    old_paths = table.folder.data_names() + (
        [LAYOUT_FILE] if table.folder.exists(LAYOUT_FILE) else []
    )
    publish(
        table,
        rows,
        _build_layout(table, rows),
        replacing=old_paths,
        options=options,
        rebalance=rebalance,
    )


def overwrite_partitions(
    table: Table,
    rows: DataFrame,
    *,
    options: Mapping[str, str] | None = None,
    rebalance: bool = True,
) -> None:
    """Overwrite the partitions present in `rows`, leaving all other partitions untouched.

    The new contents depend only on the batch, so a rerun recovers from any interruption and Spark's dynamic
    partition overwrite is sufficient. Only a table with version stamps needs a staged write, to update them.
    """
    recover_pending_write(table)
    if not table.exists():
        create(table, rows, options=options, rebalance=rebalance)
        return
    rows, layout = _conform_to_layout(table, rows)
    if not layout.partitions:
        overwrite(table, rows, options=options)
        return
    if table.keeps_stamps():
        publish(
            table,
            rows,
            layout,
            replacing_written=True,
            options=options,
            rebalance=rebalance,
        )
        return
    writer = cluster_for_write(rows, table, layout.partitions, rebalance).write.options(
        **with_default_codec(table, options)
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        table.path, "overwrite", list(layout.partitions)
    )


def replace_days(
    table: Table,
    rows: DataFrame,
    days: Iterable[date | str],
    *,
    rebalance: bool = True,
    write_id: str | None = None,
) -> None:
    """Replace the given `days` of a day-partitioned table with `rows`, which may be derived from those partitions.

    Unlike `overwrite_partitions`, this also clears a listed day that has no replacement rows. Rows for
    unlisted days are appended to their partitions.
    """
    if not prepare_write(table, write_id):
        return
    rows, layout = _conform_to_layout(table, rows)
    target_partitions = {f"{layout.partitions[0]}={parse_date(day)}" for day in days}
    old_paths = [
        name for name in table.folder.data_names() if name in target_partitions
    ]
    publish(
        table, rows, layout, replacing=old_paths, rebalance=rebalance, write_id=write_id
    )


def add_columns(table: Table, column_types: Mapping[str, str]) -> None:
    """Add any missing columns to the table's schema. Existing files are not rewritten, and read as null for them."""
    recover_pending_write(table)
    layout = table.layout()
    existing_types = {field.name.lower(): field.dataType for field in layout.schema}
    requested_fields = [
        StructField(name, DataType.fromDDL(data_type))
        for name, data_type in column_types.items()
    ]
    if type_conflicts := [
        field.name
        for field in requested_fields
        if existing_types.get(field.name.lower(), field.dataType) != field.dataType
    ]:
        raise ValueError(
            f"{table.path} has these columns with other types: {', '.join(type_conflicts)}"
        )
    if new_fields := [
        field for field in requested_fields if field.name.lower() not in existing_types
    ]:
        new_layout = Layout(
            StructType([*layout.schema, *new_fields]), layout.partitions
        )
        old_paths = [LAYOUT_FILE] if table.folder.exists(LAYOUT_FILE) else []
        publish(
            table,
            table.spark.createDataFrame([], new_layout.schema),
            new_layout,
            replacing=old_paths,
        )


def compact(
    table: Table,
    *,
    smaller_than: int = 16 * 1024 * 1024,
    tolerated: int = 1,
    days: Iterable[date | str] | None = None,
) -> int:
    """Compact the small files left by appends and upserts, and return the number of files compacted.

    Files of at least `smaller_than` bytes are skipped, as are partitions with at most `tolerated` small files.
    Partitions are processed in turn and committed in batches with a bounded file count, so an interrupted run keeps its
    progress. For a table partitioned only by day, `days` restricts compaction to those partitions.
    """
    recover_pending_write(table)
    layout = table.layout()
    pending_files = []
    compacted_count = 0
    target_partitions = (
        None
        if days is None
        else {f"{layout.partitions[0]}={parse_date(day)}" for day in days}
    )
    partition_paths = (
        table.folder.leaves("", len(layout.partitions))
        if target_partitions is None
        else sorted(target_partitions)
    )
    prefixes = [name and f"{name}/" for name in partition_paths]
    for i, prefix in enumerate(prefixes, start=1):
        small_files = [
            name
            for name, size in table.folder.file_sizes(prefix).items()
            if size < smaller_than
        ]
        pending_files += (
            [prefix + name for name in small_files]
            if len(small_files) > tolerated
            else []
        )
        if pending_files and (
            len(pending_files) >= _FILES_PER_COMPACTION or i == len(prefixes)
        ):
            rows = table.read_files(pending_files)
            rows = rows if layout.partitions else rows.hint("rebalance")
            publish(
                replace(table, cluster_by=()), rows, layout, replacing=pending_files
            )
            compacted_count = compacted_count + len(pending_files)
            pending_files = []
    return compacted_count


def resolve_columns_by_name(rows: DataFrame, layout: Layout) -> list[Column | str]:
    """Return the columns of `rows` ordered and cast to the table schema. Extra columns are ignored; missing ones raise."""
    source_types = {field.name: field.dataType for field in rows.schema}
    source_columns = {name.lower() for name in source_types}
    missing_columns = [
        name for name in layout.schema.names if name.lower() not in source_columns
    ]
    if missing_columns:
        raise ValueError(
            f"the rows lack these columns of the table: {', '.join(missing_columns)}"
        )
    return [
        (
            name
            if source_types.get(field.name) == field.dataType
            else F.col(name).cast(field.dataType).alias(field.name)
        )
        for name, field in zip(layout.columns, layout.schema)
    ]


def _build_layout(table: Table, rows: DataFrame) -> Layout:
    columns_by_lowercase = {name.lower(): name for name in rows.columns}
    return Layout(
        rows.schema.toNullable(),
        tuple(
            columns_by_lowercase.get(name.lower(), name) for name in table.partitions
        ),
    )


def _conform_to_layout(table: Table, rows: DataFrame) -> tuple[DataFrame, Layout]:
    if not table.exists():
        return rows, _build_layout(table, rows)
    layout = table.layout()
    return rows.select(resolve_columns_by_name(rows, layout)), layout
