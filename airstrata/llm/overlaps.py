"""Compute one tile of the Jaccard similarity join by multiplying a sparse binary matrix by its transpose."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

_SPARSE_COLUMN_THRESHOLD = 16
_COLUMNS_PER_BLOCK = 1024


def find_similar_rows(
    rows: np.ndarray, shingles: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find rows whose Jaccard similarity meets `threshold` in the binary matrix with entries at `rows[i], shingles[i]`.

    Returns the indices of the candidate rows (those with enough shared shingles to possibly match), their pairwise
    overlap counts, and a boolean matrix marking the pairs that meet the threshold.
    """
    sizes = np.bincount(rows)
    order = np.argsort(shingles)
    rows, shingles = rows[order], shingles[order]
    columns = np.cumsum(np.concatenate([[False], shingles[1:] != shingles[:-1]]))

    is_shared = np.bincount(columns)[columns] > 1
    is_candidate = (
        np.bincount(rows[is_shared], minlength=len(sizes)) * threshold.denominator
        >= sizes * threshold.numerator
    )
    entry_mask = is_shared & is_candidate[rows]
    overlap = count_overlaps(
        (np.cumsum(is_candidate) - 1)[rows[entry_mask]],
        columns[entry_mask],
        int(is_candidate.sum()),
    )

    # |a & b| >= t |a | b| is equivalent to (1 + t) |a & b| >= t (|a| + |b|).
    scaled_sizes = sizes[is_candidate] * threshold.numerator
    is_similar = (
        overlap * (threshold.denominator + threshold.numerator) - scaled_sizes
        >= scaled_sizes[:, None]
    )
    return np.flatnonzero(is_candidate), overlap, is_similar


def count_overlaps(rows: np.ndarray, columns: np.ndarray, num_rows: int) -> np.ndarray:
    """Count the columns shared by each pair of distinct rows. Entries must be sorted by column."""
    overlap = np.zeros((num_rows, num_rows), np.int64)
    is_sparse = np.bincount(columns)[columns] <= _SPARSE_COLUMN_THRESHOLD

    # A column's entries are contiguous, so comparing entries at small offsets finds every pair in a sparse column.
    row_idx = rows[is_sparse]
    col_idx = columns[is_sparse]
    for offset in range(1, _SPARSE_COLUMN_THRESHOLD):
        same_column = col_idx[offset:] == col_idx[:-offset]
        if not same_column.any():
            break
        np.add.at(
            overlap, (row_idx[offset:][same_column], row_idx[:-offset][same_column]), 1
        )
    overlap += overlap.T.copy()

    # Columns with many entries are cheaper to multiply as dense blocks. Per-block counts are exact in float32.
    row_idx = rows[~is_sparse]
    dense_columns, col_idx = np.unique(columns[~is_sparse], return_inverse=True)
    for first_col in range(0, len(dense_columns), _COLUMNS_PER_BLOCK):
        start, end = np.searchsorted(
            col_idx, [first_col, first_col + _COLUMNS_PER_BLOCK]
        )
        block = np.zeros(
            (num_rows, min(_COLUMNS_PER_BLOCK, len(dense_columns) - first_col)),
            np.float32,
        )
        block[row_idx[start:end], col_idx[start:end] - first_col] = 1
        overlap += (block @ block.T).astype(np.int64)
    return overlap


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row with the smallest row index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for row in range(len(adjacency)):
        frontier = [row] if labels[row] < 0 else []
        while len(frontier):
            labels[frontier] = row
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
