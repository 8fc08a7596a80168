"""Product quantisation (Jégou et al., 2011) in exact integer arithmetic, trained on all rows with Lloyd's algorithm.

Each vector is split into subvectors, and each subvector is encoded as the index of the nearest centroid in its
subspace's codebook. Assignments and exact distances are stored with each row between iterations. If a subvector's
centroid has not moved, no other unchanged centroid can have become closer, so it is compared only with the active
centroids, those that moved (Kaukoranta et al., 2000). All other subvectors are compared with every centroid. Only each
task's partial sums per centroid are shuffled, never the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.llm.arrays import unflatten_bytes, flatten_bytes, iter_batches
from airstrata.llm.frames import (
    named,
    stored,
    successive_tables,
    make_unique_column_name,
    with_derived_columns,
)
from airstrata.llm.vectors import (
    DOUBLE_EXACT_LIMIT,
    INT64_MAX,
    ROUNDING_TOLERANCE,
    is_complete,
    to_matrix,
)

_HALF_BITS = 32


class QuantizationResult(NamedTuple):
    rows: DataFrame
    codebooks: np.ndarray  # Shape: (parts, entries, subvector_dim)


def compress(
    rows: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
) -> QuantizationResult:
    """Train codebooks on all integer vectors and add each row's `code` (one byte per subvector) and squared `error`.

    Centroids are initialised from the `entries` rows with the smallest ids, or from all rows if there are fewer. Null
    ids sort last and ties are broken by vector. Each iteration assigns every subvector to its nearest centroid (lowest
    index on ties) and updates each centroid to the mean of its subvectors, rounded down. Centroids of empty clusters
    are left unchanged. A final assignment step produces the codes.

    Rows with a null vector or a null component are dropped. Vectors are zero-padded to the maximum length, rounded up
    to a multiple of `parts`. Duplicate rows are all counted. Codes are exact for any component values, but `error` is
    null if it overflows a long. Empty input yields an empty DataFrame and empty codebooks.
    """
    if parts < 1 or not 1 <= entries <= 256 or rounds < 0:
        raise ValueError(
            "parts must be positive, entries between 1 and 256, and rounds not negative"
        )
    vector, code, distances = (
        make_unique_column_name(rows, name) for name in ("vector", "code", "distances")
    )
    vector_col = named(vector_column).cast("array<long>").alias(vector)
    state_schema = f"{code} binary, {distances} array<long>"

    with successive_tables() as materialize:
        current_df = materialize(rows.filter(is_complete(vector_col)))
        subvector_dim = max(
            1, -(-(current_df.agg(F.max(F.size(vector_col))).first()[0] or 0) // parts)
        )
        seeds = (
            current_df.orderBy(named(id_column).asc_nulls_last(), vector_col)
            .limit(entries)
            .select(vector_col)
            .toArrow()[0]
        )
        books = _split_subvectors(seeds.combine_chunks(), parts, subvector_dim)
        assigned_df = with_derived_columns(
            current_df, vector_col, partial(_assign_all, books), state_schema
        )
        for _ in range(rounds if len(seeds) else 0):
            current_df = materialize(assigned_df)
            prev_books, books = books, _update_centroids(
                current_df.select(vector_col, code), books
            )
            reassign = partial(_assign_active, books, (books != prev_books).any(axis=2))
            assigned_df = with_derived_columns(
                current_df,
                F.struct(vector_col, code, distances),
                reassign,
                state_schema,
            )
        return QuantizationResult(
            stored(_add_code_and_error(assigned_df, code, distances)), books
        )


def encode(
    rows: DataFrame, codebooks: np.ndarray, *, vector_column: str = "embedding"
) -> DataFrame:
    """Add `code` and `error` as in `compress`, using existing codebooks. Extra vector dimensions are ignored."""
    code = make_unique_column_name(rows, "code")
    distances = make_unique_column_name(rows, "distances")
    vector_col = named(vector_column).cast("array<long>")
    state_schema = f"{code} binary, {distances} array<long>"
    assigned_df = with_derived_columns(
        rows.filter(is_complete(vector_col)),
        vector_col,
        partial(_assign_all, codebooks),
        state_schema,
    )
    return _add_code_and_error(assigned_df, code, distances)


def decode(
    rows: DataFrame, codebooks: np.ndarray, *, code_column: str = "code"
) -> DataFrame:
    """Add `decoded`, the vector reconstructed from each code, or null if the code is null or invalid for `codebooks`."""
    parts, entries, _ = codebooks.shape

    def decode_batch(codes: pa.Array) -> list[pa.Array]:
        indices = _unpack_codes(codes.fill_null(bytes(parts)), parts)
        is_invalid = (indices >= entries).any(axis=1) | codes.is_null().to_numpy(
            zero_copy_only=False
        )
        vectors = np.pad(codebooks, ((0, 0), (0, 256 - entries), (0, 0)))[
            np.arange(parts), indices
        ]
        return [_to_list_array(vectors.reshape(len(codes), -1), pa.array(is_invalid))]

    code = named(code_column)
    return with_derived_columns(
        rows, F.when(F.length(code) == parts, code), decode_batch, "decoded array<long>"
    )


def nearest_entries(
    points: np.ndarray, codebook: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid (lowest index on ties) and its squared distance, capped at `INT64_MAX`."""
    float_points = points.astype(float)
    centroids = codebook.astype(float)
    squared_norms = np.square(float_points).sum(axis=1)[:, None] + np.square(
        centroids
    ).sum(axis=1)
    distances = squared_norms - float_points @ (2 * centroids.T)
    nearest = distances.argmin(axis=1)
    min_distances = np.clip(
        distances[np.arange(len(points)), nearest], 0, 2 * DOUBLE_EXACT_LIMIT
    ).astype(np.int64)
    if squared_norms.max(initial=0) >= DOUBLE_EXACT_LIMIT:
        # Doubles may be inexact here, so use them to shortlist candidates and compare those with Python integers.
        error_bound = np.where(
            squared_norms < DOUBLE_EXACT_LIMIT, 0, squared_norms * ROUNDING_TOLERANCE
        )
        is_candidate = distances - error_bound <= (distances + error_bound).min(
            axis=1, keepdims=True
        )
        for row in np.flatnonzero((is_candidate & (error_bound > 0)).any(axis=1)):
            candidates = np.flatnonzero(is_candidate[row])
            exact_distances = np.square(
                codebook[candidates].astype(object) - points[row].astype(object)
            ).sum(axis=1)
            nearest[row], min_distances[row] = candidates[
                exact_distances.argmin()
            ], min(exact_distances.min(), INT64_MAX)
    return nearest, min_distances


def reassigned(
    points: np.ndarray,
    codebook: np.ndarray,
    moved: np.ndarray,
    nearest: np.ndarray,
    least: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Incrementally update a `nearest_entries` result (`nearest`, `least`) after the centroids in `moved` changed."""
    nearest = nearest.astype(np.int64)
    least = least.copy()
    active = np.flatnonzero(moved)
    is_stale = moved[nearest] | (least == INT64_MAX)
    nearest[is_stale], least[is_stale] = nearest_entries(points[is_stale], codebook)
    if len(active):
        stable_rows = np.flatnonzero(~is_stale)
        candidate, distance = nearest_entries(points[stable_rows], codebook[active])
        is_better = (distance < least[stable_rows]) | (
            (distance == least[stable_rows])
            & (active[candidate] < nearest[stable_rows])
        )
        nearest[stable_rows[is_better]], least[stable_rows[is_better]] = (
            active[candidate[is_better]],
            distance[is_better],
        )
    return nearest, least


def _split_subvectors(vectors: pa.Array, parts: int, subvector_dim: int) -> np.ndarray:
    """Split vectors into an array of shape (parts, n_vectors, subvector_dim)."""
    return (
        to_matrix(vectors, parts * subvector_dim)
        .reshape(len(vectors), parts, subvector_dim)
        .swapaxes(0, 1)
    )


def _unpack_codes(codes: pa.Array, parts: int) -> np.ndarray:
    return flatten_bytes(codes)[0].reshape(len(codes), parts)


def _to_list_array(matrix: np.ndarray, null_mask: pa.Array | None = None) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=null_mask)


def _assign_subvectors(
    assign_fn: Callable, vectors: pa.Array, books: np.ndarray, *further: np.ndarray
) -> list[pa.Array]:
    """Apply `assign_fn` to each subspace and return the codes and per-subvector distances."""
    parts, _, subvector_dim = books.shape
    nearest, min_distances = map(
        np.column_stack,
        zip(
            *map(
                assign_fn,
                _split_subvectors(vectors, parts, subvector_dim),
                books,
                *further,
            )
        ),
    )
    return [
        unflatten_bytes(
            nearest.astype(np.uint8).ravel(), np.arange(len(vectors) + 1) * parts
        ),
        _to_list_array(min_distances),
    ]


def _assign_all(books: np.ndarray, vectors: pa.Array) -> list[pa.Array]:
    return _assign_subvectors(nearest_entries, vectors, books)


def _assign_active(
    books: np.ndarray, moved: np.ndarray, rows: pa.StructArray
) -> list[pa.Array]:
    vectors, codes, distances = rows.flatten()
    prev_state = _unpack_codes(codes, len(books)).T, to_matrix(distances, len(books)).T
    return _assign_subvectors(reassigned, vectors, books, moved, *prev_state)


def _update_centroids(assigned_df: DataFrame, books: np.ndarray) -> np.ndarray:
    """Recompute the codebooks from (vector, code) rows. Collects one row per centroid component to the driver."""
    parts, entries, subvector_dim = books.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Sum the high and low 32 bits of each component separately to avoid overflow.
        sums = {
            name: np.zeros(parts * entries * subvector_dim, np.int64)
            for name in ("upper", "lower", "members")
        }
        for chunk in (
            chunk
            for batch in batches
            for chunk in iter_batches(batch.to_struct_array())
        ):
            vectors, codes = chunk.flatten()
            centroid_offsets = (
                np.arange(parts) * entries + _unpack_codes(codes, parts)
            ) * subvector_dim
            flat_indices = (
                centroid_offsets[:, :, None] + np.arange(subvector_dim)
            ).ravel()
            halves = np.divmod(
                to_matrix(vectors, parts * subvector_dim).ravel(), 1 << _HALF_BITS
            )
            for total, weights in zip(sums.values(), [*halves, None]):
                total += np.bincount(flat_indices, weights, len(total)).astype(np.int64)
        nonempty = np.flatnonzero(sums["members"])
        yield pa.record_batch(
            {
                "cell": nonempty,
                **{name: total[nonempty] for name, total in sums.items()},
            }
        )

    partial_sums_df = assigned_df.mapInArrow(
        compute_partial_sums, "cell long, upper long, lower long, members long"
    )
    total = F.sum(
        F.col("upper").cast("decimal(19,0)") * (1 << _HALF_BITS) + F.col("lower")
    )
    flat_indices, totals, counts = (
        partial_sums_df.groupBy("cell")
        .agg(total, F.sum("members"))
        .toArrow()
        .to_pydict()
        .values()
    )
    means = books.copy()
    means.flat[flat_indices] = [
        int(total) // count for total, count in zip(totals, counts)
    ]
    return means


def _add_code_and_error(assigned_df: DataFrame, code: str, distances: str) -> DataFrame:
    error = F.aggregate(
        distances,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.when(x < INT64_MAX, x)),
    )
    return assigned_df.withColumns({"code": F.col(code), "error": error}).drop(
        code, distances
    )
