"""Partition vectors into spherical Voronoi cells and use per-cell statistics to bound their inner products."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Angles are subject to rounding error, so their bounds are widened by a margin well above that error.
_BOUND_TOLERANCE = 1e-5
_MAX_PAIRS_PER_BATCH = 1 << 20
_CENTRING_ITERATIONS = 3


class Queries(NamedTuple):
    directions: np.ndarray
    lengths: np.ndarray
    homes: np.ndarray  # Pivot of each query's assigned cell
    floors: np.ndarray  # Minimum score a candidate must reach

    def take(self, indices: np.ndarray) -> Queries:
        return Queries(*[field[indices] for field in self])


@dataclass(frozen=True)
class Cells:
    """Per-cell statistics: the pivot (a unit vector) and the maximum angular radius and norm of its candidates."""

    pivots: np.ndarray
    radii: np.ndarray
    lengths: np.ndarray

    def queries(
        self, vectors: np.ndarray, cell_ids: np.ndarray, min_scores: np.ndarray
    ) -> Queries:
        return Queries(*_to_polar(vectors), self.pivots[cell_ids], min_scores)

    def least_radii(
        self, queries: Queries, cell_ids: np.ndarray | list[int]
    ) -> np.ndarray:
        """Return, per query and cell, a lower bound on the radius of candidates that reach the minimum score.

        The bound is infinite if no candidate can qualify. To reach a positive minimum score, even the candidate with
        the largest norm must be within a maximum angle of the query. The triangle inequality then gives a minimum
        angle between the candidate and its pivot. The candidate also lies across the hyperplane that bisects its own
        pivot and the query's, so the query must be within the maximum angle of that hyperplane.
        """
        pivots = self.pivots[cell_ids]
        cosines = queries.directions @ pivots.T
        min_cosines = queries.floors[:, None] / np.maximum(
            np.outer(queries.lengths, self.lengths[cell_ids]), 1
        )
        max_angles = (
            np.where(min_cosines > 0, _cosine_to_angle(min_cosines), np.pi)
            + _BOUND_TOLERANCE
        )
        cosine_margins = (
            np.einsum("ij,ij->i", queries.directions, queries.homes)[:, None] - cosines
        )
        plane_angles = np.pi / 2 - _cosine_to_angle(
            cosine_margins
            / (
                np.sqrt(np.maximum(2 - 2 * (queries.homes @ pivots.T), 0))
                + _BOUND_TOLERANCE
            )
        )
        return np.where(
            (min_cosines > 1 + _BOUND_TOLERANCE) | (plane_angles > max_angles),
            np.inf,
            _cosine_to_angle(cosines) - max_angles,
        )


def choose_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Pick up to `max_pivots` distinct sample directions and refine them with spherical k-means to shrink the radii."""
    directions, norms = _to_polar(sample)
    directions = np.unique(directions[norms > 0], axis=0)
    if not len(directions):
        return np.eye(1, sample.shape[1])
    pivots = np.random.default_rng(0).permutation(directions)[:max_pivots]
    for _ in range(_CENTRING_ITERATIONS):
        sums = np.zeros_like(pivots)
        np.add.at(sums, assign_cells(directions, pivots)[0], directions)
        centroids, sum_norms = _to_polar(sums)
        pivots = np.where(sum_norms[:, None] > _BOUND_TOLERANCE, centroids, pivots)
    return pivots


def assign_cells(vectors: np.ndarray, pivots: np.ndarray) -> list[np.ndarray]:
    """Return each vector's cell ID, radius and norm. Zero vectors cannot score above 0, so their radius is set to 0."""
    directions, norms = _to_polar(vectors)
    cell_ids = np.concatenate(
        [
            (batch @ pivots.T).argmax(axis=1)
            for batch in split_into_batches(directions, len(pivots))
        ]
    )
    return [
        cell_ids,
        _cosine_to_angle(np.einsum("ij,ij->i", directions, pivots[cell_ids]))
        * (norms > 0),
        norms,
    ]


def group_nearby_cells(
    pivots: np.ndarray, eligible: np.ndarray, max_groups: int
) -> np.ndarray:
    """Return each cell's group ID by nearest seed. Seeds are chosen by farthest-first traversal of eligible cells."""
    group_ids = np.zeros(len(pivots), np.int64)
    max_similarity = np.full(len(pivots), -np.inf)
    for group_id in range(min(max_groups, eligible.sum())):
        seed_similarity = (
            pivots @ pivots[np.where(eligible, max_similarity, np.inf).argmin()]
        )
        group_ids[seed_similarity > max_similarity] = group_id
        max_similarity = np.maximum(max_similarity, seed_similarity)
    return group_ids


def split_into_batches(rows: np.ndarray, pairs_per_row: int) -> list[np.ndarray]:
    """Split the rows into batches that each produce a bounded number of pairs."""
    batch_size = max(1, _MAX_PAIRS_PER_BATCH // pairs_per_row)
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


def _to_polar(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms


def _cosine_to_angle(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
