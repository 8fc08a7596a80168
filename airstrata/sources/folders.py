"""Basic file operations for jobs, on any file system that Spark supports."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

_MAX_SEQUENTIAL_MOVES = 64
_MOVE_THREADS = 16


class Folder:
    """A folder on HDFS, an object store or a local disk. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(path)
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        root = self._files.makeQualified(root)
        self.path: str = root.toString()
        self._prefix: str = root.toUri().getPath().rstrip("/") + "/"
        self._reserved: set[str] = set()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """List the direct children of a subfolder, or return an empty list if it does not exist."""
        folder = self._at(name)
        if not self._files.exists(folder):
            return []
        # Fetch the listing from the JVM as a single string, `{a,b}`, to avoid a Py4J round trip per entry.
        stat_to_paths, array_to_string = self._listing_helpers
        paths = stat_to_paths(self._files.listStatus(folder))
        listing = array_to_string(paths)[1:-1]
        parent = listing and paths[0].toString().rpartition("/")[0]
        return sorted(f",{listing}".split(f",{parent}/")[1:])

    @cached_property
    def _listing_helpers(self) -> tuple[Callable, Callable]:
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        return (
            file_util.stat2Paths,
            getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString,
        )

    def data_names(self, name: str = "") -> list[str]:
        """Like `names`, but exclude the hidden entries that Spark's readers skip."""
        return [entry for entry in self.names(name) if _is_data_entry(entry)]

    def leaves(self, name: str, depth: int) -> list[str]:
        """List the entries `depth` levels below a subfolder, such as its leaf partitions."""
        paths = [name]
        for _ in range(depth):
            paths = [
                f"{parent}/{entry}" if parent else entry
                for parent in paths
                for entry in self.data_names(parent)
            ]
        return paths

    def overlaps(self, other: Folder) -> bool:
        """Return whether the two folders are the same or one contains the other."""
        shorter, longer = sorted([f"{self.path}/", f"{other.path}/"], key=len)
        return longer.startswith(shorter)

    def change_times(self, name: str = "") -> dict[str, int]:
        """Map each data entry to its modification time in milliseconds. Object stores have none for folders."""
        return {
            entry: status.getModificationTime()
            for entry, status in self._statuses(name)
        }

    def file_sizes(self, name: str = "") -> dict[str, int]:
        return {
            entry: status.getLen()
            for entry, status in self._statuses(name)
            if "=" not in entry
        }

    def _statuses(self, name: str) -> list[tuple]:
        statuses = self._files.listStatus(self._at(name)) if self.exists(name) else []
        named_statuses = ((status.getPath().getName(), status) for status in statuses)
        return [
            (entry, status) for entry, status in named_statuses if _is_data_entry(entry)
        ]

    def present(self, names: Iterable[str]) -> set[str]:
        """Return the subset of `names` that exist, listing each parent folder once."""
        existing = set()
        for parent, entries in _group_by_parent(names).items():
            existing.update(
                parent + entry for entry in entries.intersection(self.names(parent))
            )
        return existing

    def condensed(self, names: Iterable[str]) -> list[str]:
        """Collapse paths into their parent subfolder, recursively, wherever they cover all of its data entries."""
        individual_paths, complete_folders = [], []
        for parent, entries in _group_by_parent(names).items():
            if parent and entries == set(self.data_names(parent)):
                complete_folders.append(parent.rstrip("/"))
            else:
                individual_paths += [parent + entry for entry in entries]
        return sorted(
            individual_paths
            + (self.condensed(complete_folders) if complete_folders else [])
        )

    def name_of(self, uri: str) -> str:
        """Convert a file URI reported by Spark to a path relative to this folder."""
        return unquote(urlsplit(uri).path).removeprefix(self._prefix)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new file; fails if it already exists."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder; fails if the target already exists."""
        self.move_all([(name, new_name)])

    def move_all(self, moves: Sequence[tuple[str, str]]) -> None:
        """Move each `(source, target)` pair with one rename. Large batches of renames run concurrently."""
        targets = [new_name for _, new_name in moves]
        # Check a single target directly instead of listing its parent: some folders, such as the log of completed
        # writes, grow without bound.
        existing = (
            self.present(targets)
            if len(targets) > 1
            else set(filter(self.exists, targets))
        )
        if existing:
            raise FileExistsError(f"{self.path}/{min(existing)}")
        for parent in _group_by_parent(targets):
            self._files.mkdirs(self._at(parent))
        if len(moves) <= _MAX_SEQUENTIAL_MOVES:
            for name, new_name in moves:
                self._rename(name, new_name)
            return
        with ThreadPoolExecutor(_MOVE_THREADS) as pool:
            list(pool.map(self._rename, *zip(*moves)))

    def _rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._at(name), self._at(new_name)):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")

    def reserve(self, prefix: str) -> str:
        """Reserve and return a unique name for a new subfolder."""
        name = prefix + uuid.uuid4().hex
        self._reserved.add(name)
        return name

    def discard(self, name: str, subpath: str = "") -> None:
        """Delete a subfolder reserved by this instance, or a path within it. Nothing else can be deleted."""
        if name not in self._reserved:
            raise ValueError(f"{self.path}/{name} was not made here")
        self._files.delete(self._at(f"{name}/{subpath}"), True)


def _is_data_entry(entry: str) -> bool:
    return not entry.startswith(".") and (not entry.startswith("_") or "=" in entry)


def _group_by_parent(names: Iterable[str]) -> dict[str, set[str]]:
    """Group base names by their parent path, which is empty or ends in a slash."""
    entries = defaultdict(set)
    for name in names:
        parent, slash, entry = name.rpartition("/")
        entries[parent + slash].add(entry)
    return entries
