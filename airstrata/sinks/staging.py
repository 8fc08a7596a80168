"""Crash-safe staged writes to Parquet tables.

Spark's built-in overwrite deletes before it writes, which destroys a table that the job is also reading.
Here Spark writes new files to a hidden staging folder in the table, and they are then committed by renaming:

    _writes/<name>/new/         staged output, invisible to readers
    _pending.json               commit manifest, present during the renames so that the next writer can finish them
    _writes/<name>/replaced/    files that the write removed from the table
    _writes/done/               one small commit marker per completed write
    _stamps.json                version stamps, if enabled: the last write to change each top-level partition

Replacing a whole partition takes two renames, regardless of its file count. Replaced files are never deleted here;
`list_expired_folders` tells a cleanup job which are safe to delete. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterable, Iterator, Mapping
from datetime import timedelta
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.functions.columns import quoted
from airstrata.session import SPLIT_BYTES
from airstrata.sources.folders import Folder
from airstrata.sources.tables import (
    LAYOUT_FILE,
    PENDING_FILE,
    STAMPS_FILE,
    Layout,
    Table,
    parse_partition_value,
)

Partition = dict[str, str | None]

# A scan can split a file only at row group boundaries.
_ROW_GROUP_OPTIONS = {"parquet.block.size": str(SPLIT_BYTES // 2)}


def publish(
    table: Table,
    rows: DataFrame,
    layout: Layout,
    *,
    replacing: Iterable[str] = (),
    replacing_written: bool = False,
    stamps: Mapping[str, str | None] | None = None,
    options: Mapping[str, str] | None = None,
    rebalance: bool = True,
    write_id: str | None = None,
) -> list[Partition]:
    """Stage `rows` and commit them to the table, replacing the files and folders listed in `replacing`.

    With `replacing_written`, every partition written to is also overwritten. `stamps`, if given, replaces the table's
    version stamps. Returns the partitions that received new files, with their values as strings.
    """
    folder, replacing = table.folder, list(replacing)
    work_dir = folder.reserve("_writes/")
    try:
        write_options = _ROW_GROUP_OPTIONS | with_default_codec(table, options)
        writer = cluster_for_write(
            rows, table, layout.partitions, rebalance
        ).write.options(**write_options)
        writer.partitionBy(*layout.partitions).parquet(f"{folder.path}/{work_dir}/new")
        if LAYOUT_FILE in replacing or not folder.exists(LAYOUT_FILE):
            folder.write_text(f"{work_dir}/new/{LAYOUT_FILE}", layout.to_json())
        written_partitions = [
            name[len(f"{work_dir}/new/") :]
            for name in folder.leaves(f"{work_dir}/new", len(layout.partitions))
        ]
        replacing += folder.present(written_partitions) if replacing_written else []
        if stamps is None and layout.partitions and table.keeps_stamps():
            stamps = _compute_version_stamps(
                table,
                [*written_partitions, *replacing],
                work_dir.removeprefix("_writes/"),
            )
        if stamps is not None:
            folder.write_text(f"{work_dir}/new/{STAMPS_FILE}", json.dumps(stamps))
        if folder.present(replacing) != set(replacing):
            raise RuntimeError(
                f"another writer has changed {table.path} meanwhile; nothing was written"
            )
        marker_path = _commit_marker_path(write_id or work_dir.removeprefix("_writes/"))
        manifest = {
            "work": work_dir,
            "replacing": folder.condensed(replacing),
            "done": marker_path,
        }
        folder.write_text(f"{work_dir}/{PENDING_FILE}", json.dumps(manifest))
    except Exception:
        folder.discard(work_dir)
        raise
    folder.move(f"{work_dir}/{PENDING_FILE}", PENDING_FILE)
    recover_pending_write(table)
    folder.discard(work_dir, "new")
    return [_parse_partition_path(name) for name in written_partitions]


def with_default_codec(
    table: Table, options: Mapping[str, str] | None
) -> dict[str, str]:
    """Return the write options, defaulting to Zstandard unless the options or the session specify a codec.

    Compression matters because every layer stores its own copy of a reading, and rewrites retain the files they
    replace. Timestamps make up most of these files, and Snappy barely compresses them.
    """
    session_codec = table.spark.conf.get("spark.sql.parquet.compression.codec", None)
    return ({} if session_codec else {"parquet.compression": "zstd"}) | dict(
        options or {}
    )


def cluster_for_write(
    rows: DataFrame, table: Table, partitions: tuple[str, ...], rebalance: bool = True
) -> DataFrame:
    """Cluster rows by partition so that the write produces few, evenly sized files.

    Unlike a repartition, a rebalance lets Spark split a large partition across as many tasks as it needs.
    Input that already matches the table's partitioning can skip the shuffle with `rebalance=False`.
    """
    if rebalance and partitions:
        rows = rebalance_by_partition(rows, table, partitions)
    return (
        rows.sortWithinPartitions(*map(quoted, partitions + table.sort_by))
        if table.sort_by
        else rows
    )


def rebalance_by_partition(
    rows: DataFrame, table: Table, partitions: tuple[str, ...]
) -> DataFrame:
    """Apply only the shuffle step of `cluster_for_write`, for writes in which just some of the rows need it."""
    shuffle_columns = partitions + table.cluster_by if partitions else ()
    return rows.hint("rebalance", *[F.col(quoted(name)) for name in shuffle_columns])


def recover_pending_write(table: Table) -> None:
    """Complete the remaining renames of a pending write. This is idempotent and runs at the start of every write."""
    folder = table.folder
    if not folder.exists(PENDING_FILE):
        return
    manifest = json.loads(folder.read_text(PENDING_FILE))
    replaced_dir = f"{manifest['work']}/replaced"
    staging_dir = f"{manifest['work']}/new"
    moves = [(name, f"{replaced_dir}/{name}") for name in manifest["replacing"]]
    already_moved = folder.present(target for _, target in moves)
    folder.move_all(
        [(name, target) for name, target in moves if target not in already_moved]
    )
    if folder.exists(f"{staging_dir}/{LAYOUT_FILE}"):
        folder.move(f"{staging_dir}/{LAYOUT_FILE}", LAYOUT_FILE)
    folder.move_all(
        [
            (f"{staging_dir}/{name}", name)
            for name in _iter_pending_moves(folder, staging_dir)
        ]
    )
    if folder.exists(f"{staging_dir}/{STAMPS_FILE}"):
        if folder.exists(STAMPS_FILE):
            folder.move(STAMPS_FILE, f"{replaced_dir}/{STAMPS_FILE}")
        folder.move(f"{staging_dir}/{STAMPS_FILE}", STAMPS_FILE)
    folder.move(PENDING_FILE, manifest["done"])
    table.spark.catalog.refreshByPath(folder.path)


def prepare_write(table: Table, write_id: str | None = None) -> bool:
    """Recover any pending write, then return True unless `write_id` has already been committed."""
    recover_pending_write(table)
    return write_id is None or not is_write_committed(table, write_id)


def is_write_committed(table: Table, write_id: str) -> bool:
    return table.folder.exists(_commit_marker_path(write_id))


def list_expired_folders(table: Table, older_than: timedelta) -> list[str]:
    """Return the paths of folders that contain only files replaced at least `older_than` ago.

    Nothing reads these folders, so they can be deleted at any time. Live files, commit markers, and the files of running
    or pending writes are never included. A write's age is checked against the modification time of its commit marker
    file, and also that of its folder if the file system tracks one.
    """
    folder = table.folder
    cutoff_ms = (time.time() - older_than.total_seconds()) * 1000
    work_dirs = [
        f"_writes/{name}"
        for name, mtime in folder.change_times("_writes").items()
        if mtime <= cutoff_ms
    ]
    expired_dirs = folder.present(
        f"{work_dir}/replaced" for work_dir in work_dirs if work_dir != "_writes/done"
    )
    unexpired_manifests = [PENDING_FILE] if folder.exists(PENDING_FILE) else []
    unexpired_manifests += [
        f"_writes/done/{name}"
        for name, mtime in folder.change_times("_writes/done").items()
        if mtime > cutoff_ms
    ]
    expired_dirs -= {
        f"{json.loads(folder.read_text(path))['work']}/replaced"
        for path in unexpired_manifests
    }
    return [f"{folder.path}/{name}" for name in sorted(expired_dirs)]


def list_unreferenced_folders(table: Table) -> list[str]:
    """Return the paths of all folders that contain replaced files or files orphaned by a failed write.

    Only the table's single writer may call this, since a running write is indistinguishable from a failed one.
    """
    recover_pending_write(table)
    work_dirs = [
        f"_writes/{name}" for name in table.folder.names("_writes") if name != "done"
    ]
    unreferenced_dirs = table.folder.present(
        f"{work_dir}/{subdir}"
        for work_dir in work_dirs
        for subdir in ("new", "replaced")
    )
    return [f"{table.folder.path}/{name}" for name in sorted(unreferenced_dirs)]


def _commit_marker_path(write_id: str) -> str:
    return f"_writes/done/{quote(write_id, safe='')}.json"


def _iter_pending_moves(
    folder: Folder, staging_dir: str, prefix: str = ""
) -> Iterator[str]:
    """Yield the staged paths still to be moved: the whole folder for a new partition, otherwise individual files."""
    for entry in folder.data_names(f"{staging_dir}/{prefix}"):
        name = prefix + entry
        if "=" in entry and folder.exists(name):
            yield from _iter_pending_moves(folder, staging_dir, f"{name}/")
        else:
            yield name


def _compute_version_stamps(
    table: Table, changed_paths: list[str], stamp: str
) -> dict[str, str]:
    """Return the table's version stamps after a write to `changed_paths`. Unstamped partitions also get `stamp`."""
    saved_stamps = table.saved_stamps()
    current_stamps = {
        name: saved_stamps.get(name) or stamp for name in table.folder.data_names()
    }
    return current_stamps | {
        name.partition("/")[0]: stamp for name in changed_paths if name != LAYOUT_FILE
    }


def _parse_partition_path(path: str) -> Partition:
    return {
        unquote(segment.partition("=")[0]): parse_partition_value(segment)
        for segment in path.split("/")
        if segment
    }
