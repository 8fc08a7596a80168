"""Count the columns of a sparse matrix that occur in only one row, shuffling the entries as packed arrays.

Each entry is encoded as its owner (`holder`) and 32 bits of its column hash, in one array per hash bucket. Entries are
reduced to one per column both before and after the shuffle, so very frequent columns do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.llm.arrays import unflatten_bytes, flatten_bytes, iter_batches

# Parallel arrays of 64-bit column hashes and owner IDs.
Entries = tuple[np.ndarray, np.ndarray]

_ENTRIES_AT_ONCE = 1 << 19
_BUCKETS_PER_PARTITION = 8
_PACKED_ENTRY_DTYPE = np.dtype([("column", "<u4"), ("holder", "<i8")])
_MULTIPLE_OWNERS = 0


def count_unshared_columns(
    df: DataFrame,
    extract_entries: Callable[[pa.Array], Entries],
    estimated_entries: int,
) -> DataFrame:
    """Return the `unshared` column count for each `holder`. The count is a lower bound and nearly always exact.

    `extract_entries` converts batches of `df` rows, passed as structs, into entries, about `estimated_entries` in
    total. Roughly one column in 8,000 has a hash collision within its bucket and is treated as shared. Holder 0 is
    reserved to mean multiple owners.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        estimated_entries // _ENTRIES_AT_ONCE, _BUCKETS_PER_PARTITION * num_partitions
    )

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for column_hashes, holders in _iter_entry_batches(batches, extract_entries):
            keys, holders = _resolve_key_owners(
                (column_hashes >> 32) % num_buckets << 32 | column_hashes & 0xFFFFFFFF,
                holders,
            )
            bucket_starts = _find_run_starts(keys >> 32)
            packed = np.rec.fromarrays(
                [keys.astype(np.uint32), holders], _PACKED_ENTRY_DTYPE
            )
            entries = unflatten_bytes(
                packed.view(np.uint8, np.ndarray),
                np.append(bucket_starts, len(keys)) * _PACKED_ENTRY_DTYPE.itemsize,
            )
            yield pa.record_batch(
                {
                    "entries": entries.cast(pa.binary()),
                    "bucket": keys[bucket_starts] >> 32,
                }
            )

    def find_sole_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = holders = np.empty(0, np.int64)
        for entry_batch in _iter_entry_batches(batches, _unpack_entries):
            keys, holders = _resolve_key_owners(
                *map(np.append, (keys, holders), entry_batch)
            )
            # Carry over the last bucket, since it may continue in the next batch.
            last_bucket_start = np.searchsorted(keys, keys[-1] >> 32 << 32)
            yield _build_sole_owner_batch(holders[:last_bucket_start])
            keys = keys[last_bucket_start:]
            holders = holders[last_bucket_start:]
        yield _build_sole_owner_batch(holders)

    bucketed_df = df.mapInArrow(
        pack_entries, "entries binary, bucket long"
    ).repartition("bucket")
    unshared_df = bucketed_df.sortWithinPartitions("bucket").mapInArrow(
        find_sole_owners, "holder long"
    )
    return unshared_df.groupBy("holder").agg(F.count("*").alias("unshared"))


def _iter_entry_batches(
    batches: Iterator[pa.RecordBatch], extract_entries: Callable[[pa.Array], Entries]
) -> Iterator[Entries]:
    """Yield the extracted entries in non-empty batches of about `_ENTRIES_AT_ONCE`."""
    buffer, size = [], 0
    for entries in (
        extract_entries(chunk)
        for batch in batches
        for chunk in iter_batches(batch.to_struct_array())
    ):
        buffer.append(entries)
        if (size := size + len(entries[0])) >= _ENTRIES_AT_ONCE:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _resolve_key_owners(keys: np.ndarray, holders: np.ndarray) -> Entries:
    """Return the sorted distinct keys, each with its sole owner or `_MULTIPLE_OWNERS`."""
    order = np.argsort(keys)
    keys, holders = keys[order], holders[order]
    starts = _find_run_starts(keys)
    min_holders = np.minimum.reduceat(holders, starts)
    max_holders = np.maximum.reduceat(holders, starts)
    return keys[starts], np.where(
        min_holders == max_holders, min_holders, _MULTIPLE_OWNERS
    )


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))


def _unpack_entries(rows: pa.StructArray) -> Entries:
    entries, buckets = rows.flatten()
    data, offsets = flatten_bytes(entries)
    packed = data.view(_PACKED_ENTRY_DTYPE)
    entry_buckets = np.repeat(
        buckets.to_numpy(), np.diff(offsets) // _PACKED_ENTRY_DTYPE.itemsize
    )
    return entry_buckets << 32 | packed["column"], packed["holder"]


def _build_sole_owner_batch(holders: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"holder": holders[holders != _MULTIPLE_OWNERS]})
