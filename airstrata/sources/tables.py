"""Lake tables: folders of Parquet files in Hive-style `column=value` partitions, readable by any engine."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructType

from airstrata.functions.columns import is_in_null_safe, quoted
from airstrata.sources.folders import Folder

LAYOUT_FILE = "_layout.json"
PENDING_FILE = "_pending.json"
STAMPS_FILE = "_stamps.json"


class UnfinishedWriteError(RuntimeError):
    """Raised when a write is being committed to the table, or was interrupted mid-commit."""


@dataclass(frozen=True)
class Layout:
    """The schema and partition columns of a table, saved alongside its data files when it is created.

    Partition discovery alone is not enough: Spark would infer the area `007` as a number, move partition columns
    to the end, and find no schema for an empty table.
    """

    schema: StructType
    partitions: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [quoted(name) for name in self.schema.names]

    def to_json(self) -> str:
        return json.dumps(
            {"schema": self.schema.jsonValue(), "partitions": self.partitions}
        )

    @classmethod
    def from_json(cls, text: str) -> Layout:
        metadata = json.loads(text)
        return cls(
            StructType.fromJson(metadata["schema"]), tuple(metadata["partitions"])
        )


@dataclass(frozen=True)
class Table:
    """A table at `path`, which need not exist yet.

    `partitions` applies when the table is created or fully overwritten; afterwards the saved layout takes
    precedence. `sort_by` orders the rows within each file, so that scans can skip row groups. Within a partition,
    rows with the same `cluster_by` values are co-located, so that an upsert of one value rewrites few files.
    `stamped` enables partition version stamps (see `stamps`) from the next write; all later writers maintain them.
    """

    spark: SparkSession
    path: str
    partitions: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    stamped: bool = field(default=False, kw_only=True)

    @cached_property
    def folder(self) -> Folder:
        folder = Folder(self.spark, self.path)
        if folder.exists("_delta_log"):
            raise ValueError(
                f"{self.path} is a Delta table; export its current rows to plain Parquet first"
            )
        return folder

    def exists(self) -> bool:
        folder = self.folder
        return (
            folder.exists(LAYOUT_FILE)
            or folder.exists(PENDING_FILE)
            or bool(folder.data_names())
        )

    def layout(self) -> Layout:
        """Return the saved layout, or infer one for Parquet files written by another tool."""
        if self.folder.exists(PENDING_FILE):
            raise UnfinishedWriteError(
                f"{self.path} is in the middle of a write; rerun the job that writes it"
            )
        if self.folder.exists(LAYOUT_FILE):
            return Layout.from_json(self.folder.read_text(LAYOUT_FILE))
        df = self.spark.read.parquet(self.path)
        subfolders = self.folder.name_of(df.inputFiles()[0]).split("/")[:-1]
        return Layout(
            df.schema,
            tuple(name.partition("=")[0] for name in subfolders if "=" in name),
        )

    def latest_layout(self) -> Layout:
        """Like `layout`, but return the saved layout even during a write, for callers that only need the schema."""
        has_saved_layout = self.folder.exists(LAYOUT_FILE)
        return (
            Layout.from_json(self.folder.read_text(LAYOUT_FILE))
            if has_saved_layout
            else self.layout()
        )

    def read(self) -> DataFrame:
        """Read the current rows. As with any Spark file scan, the table must be read again after a write."""
        return self._scan(self.layout(), [self.path])

    def read_where(
        self, column: str, values: Iterable[date | int | str | None] | None
    ) -> DataFrame:
        """Read the rows where `column` is in `values`, or all rows for `None`. Values need not exist in the table.

        If `column` is the first partition column, the other partitions are pruned without being listed.
        """
        if values is None:
            return self.read()
        layout = self.layout()
        string_values = {None if value is None else str(value) for value in values}
        paths = [self.path]
        if layout.partitions[:1] == (column,):
            folders = [
                folder
                for folder, value in self.outer_partitions(layout).items()
                if value in string_values
            ]
            paths = [f"{self.folder.path}/{folder}" for folder in folders]
        return self._scan(layout, paths).filter(is_in_null_safe(column, string_values))

    def read_files(self, names: Iterable[str]) -> DataFrame:
        """Read the given files by their table-relative paths. The scan does not list or open any other file."""
        return self._scan(
            self.layout(),
            [f"{self.folder.path}/{name}" for name in self.folder.condensed(names)],
        )

    def stamps(self) -> dict[str, str | None]:
        """Map each top-level partition folder to a version stamp that changes whenever a write modifies its files.

        Unlike folder modification times, this works on any file system. Folders never stamped map to `None`.
        """
        if not self.layout().partitions:
            raise ValueError(f"{self.path} has no partitions to stamp")
        saved = self.saved_stamps()
        return {name: saved.get(name) for name in self.folder.data_names()}

    def saved_stamps(self) -> dict[str, str | None]:
        """Return the version stamps saved by the last write."""
        return (
            json.loads(self.folder.read_text(STAMPS_FILE))
            if self.folder.exists(STAMPS_FILE)
            else {}
        )

    def keeps_stamps(self) -> bool:
        return self.stamped or self.folder.exists(STAMPS_FILE)

    def outer_partitions(self, layout: Layout) -> dict[str, str | None]:
        """Map each top-level partition folder to its value, formatted as Spark would cast it to a string."""
        values = {
            folder: parse_partition_value(folder) for folder in self.folder.data_names()
        }
        if isinstance(layout.schema[layout.partitions[0]].dataType, IntegralType):
            return {
                folder: value and str(int(value)) for folder, value in values.items()
            }
        return values

    def _scan(self, layout: Layout, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(layout.schema)
        if layout.partitions:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*paths).select(layout.columns)


def parse_partition_value(folder: str) -> str | None:
    """Parse the string value from a `column=value` folder name. Nulls and empty strings share the default partition."""
    value = folder.partition("=")[2]
    return None if value == "__HIVE_DEFAULT_PARTITION__" else unquote(value)
