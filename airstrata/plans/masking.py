"""Populate a test environment from another environment, pseudonymizing device codes and customers."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from functools import partial

from pyspark.sql import functions as F

from airstrata.functions.columns import quoted
from airstrata.functions.pseudonyms import pseudonymize
from airstrata.plans.lake import Lake
from airstrata.session import SPLIT_BYTES, bounded_splits, run_concurrently
from airstrata.sinks.staging import list_unreferenced_folders
from airstrata.sinks.tables import overwrite
from airstrata.sources.folders import Folder
from airstrata.sources.tables import Table

IDENTIFIER_COLUMNS = ("code", "device", "customer")


def copy_masked(
    source: Lake,
    target: Lake,
    key: str | bytes,
    *,
    masked: Collection[str] = IDENTIFIER_COLUMNS,
) -> list[str]:
    """Overwrite the target's devices, bronze, silver and gold with the source's, pseudonymizing the `masked` columns.

    Pseudonyms depend only on the value and the key, so joins and duplicates are preserved without a lookup table, and
    each layer is copied in one pass without a shuffle. The source's schema and partitioning are preserved. Add any
    other identifying string column to `masked`. The source is not modified, and the key is not stored.

    A rerun overwrites the copy. Returns the hidden folders that hold the target's previous data: delete them if that
    data was unmasked, or was masked with a compromised key.
    """
    if not key:
        raise ValueError("without a key, anybody could recompute the pseudonyms")
    if Folder(source.spark, source.path("")).overlaps(
        Folder(target.spark, target.path(""))
    ):
        raise ValueError("the copy needs an environment of its own")
    if missing_layers := [
        name for name, table in source.layers.items() if not table.exists()
    ]:
        raise ValueError(
            f"{source.path('')} lacks these layers: {', '.join(missing_layers)}"
        )
    masked_names = {name.lower() for name in masked}

    def copy_table(source_table: Table, target_table: Table) -> None:
        df = source_table.read()
        pseudonyms = {
            name: pseudonymize(F.col(quoted(name)), key)
            for name in df.columns
            if name.lower() in masked_names
        }
        partitioned_target = replace(
            target_table, partitions=source_table.layout().partitions
        )
        overwrite(partitioned_target, df.withColumns(pseudonyms), rebalance=False)

    copy_jobs = [
        partial(copy_table, table, target.layers[name])
        for name, table in source.layers.items()
    ]
    # Halve the split size: each task sorts its input before writing, and pseudonyms roughly double the row width.
    with bounded_splits(source.spark, SPLIT_BYTES // 2):
        run_concurrently(source.spark, *copy_jobs)
    return [
        path
        for table in target.layers.values()
        for path in list_unreferenced_folders(table)
    ]
