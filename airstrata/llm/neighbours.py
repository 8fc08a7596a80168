"""Exact top-k search by inner product, implemented as a Voronoi kNN join (Lu et al., 2012).

1. Assign each vector to the cell of its nearest pivot by angle. That angle is the vector's `radius`.
2. Search each query's own cell first. The k-th best score there is a lower bound (`floor`) on its final top-k scores.
3. From that bound and per-cell statistics, `voronoi.Cells` derives the minimum radius a candidate needs to qualify.
   Nearby query cells are grouped, and each candidate is replicated only to the groups where it can qualify.
4. Process each group in blocks of bounded size, pruning cells again for each query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstrata.llm.frames import (
    explode_slices,
    named,
    scratch_tables,
    hash_to_slice,
    stored,
    with_derived_columns,
)
from airstrata.llm.vectors import (
    DOUBLE_EXACT_LIMIT,
    INT64_MAX,
    ROUNDING_TOLERANCE,
    is_complete,
    to_matrix,
)
from airstrata.llm.voronoi import (
    Cells,
    Queries,
    choose_pivots,
    group_nearby_cells,
    split_into_batches,
    assign_cells,
)

_SAMPLE_PER_PIVOT = 16
_MIN_BLOCK_SIZE = 2048
_MATCH_SCHEMA = "query_id long, vec_id long, score long, overflow long"
_BOUNDED_QUERY_SCHEMA = (
    "id long, vector array<long>, cell int, serial long, floor double"
)


@dataclass(frozen=True)
class SearchMetrics:
    """Accumulators for pairs `scored` and candidates `shipped` to groups. Re-executed tasks are counted again."""

    scored: Accumulator
    shipped: Accumulator

    @classmethod
    def counter(cls, spark: SparkSession) -> SearchMetrics:
        return cls(spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0))


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    pivots: int | None = None,
    sample_values: int = 1 << 23,
    block_values: int = 1 << 21,
    metrics: SearchMetrics | None = None,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Ids and vector components are integers. Ties are broken by the smaller id, and a query never matches its own id.
    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Duplicate candidates are not
    deduplicated, and queries with the same id share one ranking. Scores are exact for vectors of any length. Reading a
    returned score that overflows a long raises an error; overflow in any other score does not.

    `pivots` is the number of cells. It defaults to the square root of the candidate count and is capped so that the
    pivot sample fits in `sample_values` vector components. Each task receives about `block_values` components from each
    side. These three settings do not affect the result. Only the sample and per-cell statistics are collected to the
    driver.
    """
    if k < 1 or (pivots is not None and pivots < 1):
        raise ValueError("k and pivots must be positive")
    spark = queries.sparkSession
    query_df, candidate_df = (
        _select_valid_vectors(df, id_column, vector_column)
        for df in (queries, candidates)
    )
    num_candidates, dim = candidate_df.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    if not num_candidates:
        return _rank_top_k(spark.createDataFrame([], _MATCH_SCHEMA), k)
    pivot_vectors = _fit_pivots(
        candidate_df,
        num_candidates,
        dim,
        pivots or math.isqrt(num_candidates),
        sample_values,
    )
    block_rows = max(1, block_values // dim)

    def add_cell_columns(df: DataFrame) -> DataFrame:
        schema = "cell int, radius double, length double"
        assigned_df = with_derived_columns(
            df,
            F.col("vector"),
            lambda vectors: assign_cells(to_matrix(vectors, dim), pivot_vectors),
            schema,
        )
        return assigned_df.withColumn("serial", F.monotonically_increasing_id())

    with scratch_tables() as materialize:
        query_df, candidate_df = materialize(add_cell_columns(query_df)), stored(
            add_cell_columns(candidate_df)
        )
        cells, cell_plan = _summaries(pivot_vectors, query_df, candidate_df, block_rows)
        searcher = _TopKSearcher(cells, k, metrics)
        cell_plan_df = F.broadcast(spark.createDataFrame(cell_plan))
        home_cell_df = _union_queries_and_candidates(
            query_df.withColumn("floor", F.lit(-math.inf)), candidate_df
        ).join(cell_plan_df, "cell")
        salted_cells = home_cell_df.withColumn(
            "piece", hash_to_slice("serial", "pieces")
        ).groupBy("cell", "piece")
        bounded_df = salted_cells.applyInArrow(
            lambda block: searcher.floors(block), _BOUNDED_QUERY_SCHEMA
        )
        query_df = stored(
            bounded_df.join(
                cell_plan_df.select("cell", "group", "query_slices"), "cell"
            )
        )

    # Use smaller candidate slices so that most cores do not sit idle when there are few queries.
    rows_per_slice = min(
        block_rows,
        max(
            num_candidates // spark.sparkContext.defaultParallelism + 1, _MIN_BLOCK_SIZE
        ),
    )
    routes_df = stored(
        _build_routing_table(query_df, searcher, cell_plan_df, rows_per_slice)
    )
    routed_queries = query_df.join(
        F.broadcast(routes_df.select("group", "data_slices").distinct()), "group"
    ).withColumns(
        {
            "row": hash_to_slice("serial", "query_slices"),
            "column": explode_slices("data_slices"),
        }
    )
    candidate_slice = F.expr(
        f"int((before + pmod(xxhash64(serial), rows)) div {rows_per_slice})"
    )
    routed_candidates = candidate_df.join(routes_df, "cell").filter(
        "radius >= least_radius"
    )
    routed_candidates = routed_candidates.withColumns(
        {"row": explode_slices("query_slices"), "column": candidate_slice}
    )
    blocks = _union_queries_and_candidates(
        routed_queries, routed_candidates, "group", "row", "column"
    ).groupBy("group", "row", "column")
    return _rank_top_k(
        blocks.applyInArrow(lambda block: searcher.solve(block), _MATCH_SCHEMA), k
    )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    typed_df = df.select(
        named(id_column).cast("long"), named(vector_column).cast("array<long>")
    ).toDF("id", "vector")
    return typed_df.filter(F.col("id").isNotNull() & is_complete(F.col("vector")))


def _fit_pivots(
    candidate_df: DataFrame,
    num_candidates: int,
    dim: int,
    max_pivots: int,
    sample_values: int,
) -> np.ndarray:
    num_pivots = max(1, min(max_pivots, sample_values // (dim * _SAMPLE_PER_PIVOT)))
    sample_size = num_pivots * _SAMPLE_PER_PIVOT
    sample = (
        candidate_df.filter(
            F.pmod(F.xxhash64("id"), F.lit(num_candidates)) < sample_size
        )
        .orderBy("id")
        .limit(sample_size)
        .toArrow()
    )
    return choose_pivots(to_matrix(sample["vector"].combine_chunks(), dim), num_pivots)


def _summaries(
    pivots: np.ndarray, query_df: DataFrame, candidate_df: DataFrame, block_rows: int
) -> tuple[Cells, pa.Table]:
    """Return the cell statistics and a partitioning plan with one row per cell.

    The plan holds the candidate count (`rows`), the number of salt buckets for the initial within-cell search
    (`pieces`), and the `group` that the cell's queries belong to.
    """
    combined_df = candidate_df.select("cell", "radius", "length").unionByName(
        query_df.select("cell"), allowMissingColumns=True
    )
    aggregations = [
        F.count_if(F.isnull("radius")),
        F.count("radius"),
        F.max("radius"),
        F.max("length"),
    ]
    stats_table = combined_df.groupBy("cell").agg(*aggregations).fillna(0).toArrow()
    stats = np.zeros((len(aggregations), len(pivots)))
    stats[:, stats_table["cell"].to_numpy()] = [
        column.to_numpy() for column in stats_table.columns[1:]
    ]
    query_counts, candidate_counts = stats[:2].astype(np.int64)

    group_ids = group_nearby_cells(
        pivots, query_counts > 0, -(-query_counts.sum() // block_rows)
    )
    plan = {
        "cell": np.arange(len(pivots), dtype=np.int32),
        "rows": candidate_counts,
        "pieces": np.maximum(query_counts, candidate_counts) // block_rows + 1,
        "group": group_ids,
        "query_slices": -(
            -np.bincount(group_ids, query_counts).astype(np.int64) // block_rows
        )[group_ids],
    }
    return Cells(
        pivots, np.where(candidate_counts > 0, stats[2], -np.inf), stats[3]
    ), pa.table(plan)


def _build_routing_table(
    query_df: DataFrame,
    searcher: _TopKSearcher,
    cell_plan_df: DataFrame,
    rows_per_slice: int,
) -> DataFrame:
    """Return one row for each `group` and each `cell` it must search.

    `least_radius` is the minimum radius of the candidates to send, and `before` is the cell's row offset in the group.
    """
    required_cells_df = query_df.mapInArrow(
        searcher.needs, "group long, query_slices long, cell int, least_radius double"
    )
    routes_df = required_cells_df.groupBy("group", "query_slices", "cell").agg(
        F.min("least_radius").alias("least_radius")
    )
    group_window = Window.partitionBy("group")
    return routes_df.join(cell_plan_df.select("cell", "rows"), "cell").withColumns(
        {
            "before": F.sum("rows").over(group_window.orderBy("cell")) - F.col("rows"),
            "data_slices": F.ceil(F.sum("rows").over(group_window) / rows_per_slice),
        }
    )


def _union_queries_and_candidates(
    query_df: DataFrame, candidate_df: DataFrame, *key_columns: str
) -> DataFrame:
    """Union both sides. Query rows have a non-null `floor`, and candidate rows have a non-null `radius`."""
    common_columns = [*key_columns, "id", "vector", "cell", "serial"]
    return query_df.select(*common_columns, "floor").unionByName(
        candidate_df.select(*common_columns, "radius"), allowMissingColumns=True
    )


def _rank_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(
            F.desc("overflow"), F.desc("score"), "vec_id"
        )
    )
    error_message = F.format_string(
        "the score of query %d and vector %d does not fit a long", "query_id", "vec_id"
    )
    score = (
        F.when(F.col("overflow") == 0, F.col("score"))
        .otherwise(F.raise_error(error_message))
        .alias("score")
    )
    return (
        matches_df.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", score)
    )


class _VectorBatch(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray
    floats: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dim: int) -> _VectorBatch:
        vectors = to_matrix(table["vector"].combine_chunks(), dim)
        floats = vectors.astype(float)
        return cls(
            table["id"].to_numpy(), vectors, floats, np.linalg.norm(floats, axis=1)
        )

    def take(self, indices: np.ndarray | slice) -> _VectorBatch:
        return _VectorBatch(*[array[indices] for array in self])


@dataclass(frozen=True)
class _TopKSearcher:
    """Executor-side search logic. Match arrays have one column per match: query index, candidate id, score, overflow sign."""

    cells: Cells
    k: int
    work: SearchMetrics | None

    def floors(self, block: pa.Table) -> pa.Table:
        query_rows, _, lower_bounds = self._best(block)
        return query_rows.select(["id", "vector", "cell", "serial"]).append_column(
            "floor", pa.array(lower_bounds)
        )

    def needs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_cells = np.arange(len(self.cells.pivots), dtype=np.int32)
        for batch in batches:
            groups, (_, queries) = batch["group"].to_numpy(), self._queries(
                pa.table(batch)
            )
            for group in np.unique(groups):
                members = np.flatnonzero(groups == group)
                min_radii = np.full(len(all_cells), np.inf)
                for indices in split_into_batches(members, len(all_cells)):
                    min_radii = np.minimum(
                        min_radii,
                        self.cells.least_radii(queries.take(indices), all_cells).min(
                            axis=0
                        ),
                    )
                is_required = min_radii <= self.cells.radii
                group_keys = batch.select(["group", "query_slices"]).take(
                    np.full(is_required.sum(), members[0])
                )
                yield group_keys.append_column(
                    "cell", all_cells[is_required]
                ).append_column("least_radius", min_radii[is_required])

    def solve(self, block: pa.Table) -> pa.Table:
        query_rows, (query_idx, *match_fields), _ = self._best(block)
        if self.work:
            self.work.shipped.add(len(block) - len(query_rows))
        return pa.table(
            [query_rows["id"].take(query_idx), *match_fields],
            ["query_id", "vec_id", "score", "overflow"],
        )

    def _queries(self, table: pa.Table) -> tuple[_VectorBatch, Queries]:
        query_batch = _VectorBatch.of(table, self.cells.pivots.shape[1])
        return query_batch, self.cells.queries(
            query_batch.floats,
            table["cell"].to_numpy(),
            table["floor"].to_numpy().copy(),
        )

    def _best(self, block: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        """Return the block's query rows, each query's top `k` matches that meet its lower bound, and the updated bounds."""
        query_rows, candidate_rows = (
            block.filter(block[name].is_valid()) for name in ("floor", "radius")
        )
        candidate_rows = candidate_rows.sort_by(
            [("cell", "ascending"), ("id", "ascending")]
        )
        (query_batch, queries), candidates = self._queries(query_rows), _VectorBatch.of(
            candidate_rows, self.cells.pivots.shape[1]
        )
        cells, starts = np.unique(candidate_rows["cell"].to_numpy(), return_index=True)

        radii, matches = candidate_rows["radius"].to_numpy(), [
            np.empty((4, 0), np.int64)
        ]
        for cell, (start, end) in zip(cells, pairwise([*starts, len(candidate_rows)])):
            active_queries = np.flatnonzero(
                self.cells.least_radii(queries, [cell])[:, 0] <= radii[start:end].max()
            )
            if self.work:
                self.work.scored.add(len(active_queries) * int(end - start))
            for indices in split_into_batches(active_queries, end - start):
                query_idx, *match_fields = _shortlist_matches(
                    query_batch.take(indices),
                    candidates.take(slice(start, end)),
                    queries.floors[indices],
                    self.k,
                )
                matches.append(np.stack([indices[query_idx], *match_fields]))
                if sum(chunk.shape[1] for chunk in matches) > 3 * self.k * len(
                    query_rows
                ):
                    matches = [_select_top_k(matches, queries.floors, self.k)]
        return (
            query_rows,
            _select_top_k(matches, queries.floors, self.k),
            queries.floors,
        )


def _shortlist_matches(
    queries: _VectorBatch, candidates: _VectorBatch, lower_bounds: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return a small superset of each query's top `k` matches. Candidates must be sorted by id."""
    scores = low = high = queries.floats @ candidates.floats.T
    if queries.lengths.max() * candidates.lengths.max() >= DOUBLE_EXACT_LIMIT:
        norm_products = np.outer(queries.lengths, candidates.lengths)
        error_bound = np.where(
            norm_products < DOUBLE_EXACT_LIMIT, 0, norm_products * ROUNDING_TOLERANCE
        )
        low = scores - error_bound
        high = scores + error_bound
    is_eligible = (high >= lower_bounds[:, None]) & (
        queries.ids[:, None] != candidates.ids
    )
    if len(rows_to_prune := np.flatnonzero(is_eligible.sum(axis=1) > k)):
        min_scores = np.where(is_eligible[rows_to_prune], low[rows_to_prune], -np.inf)
        max_scores = high[rows_to_prune]
        kth_score = np.partition(min_scores, -k, axis=1)[:, -k, None]
        # Prune a candidate that can at best tie the k-th score once k smaller ids are guaranteed to reach that score.
        reaches_kth = min_scores >= kth_score
        is_eligible[rows_to_prune] &= (max_scores > kth_score) | (
            (max_scores == kth_score)
            & (reaches_kth.cumsum(axis=1, dtype=np.int32) - reaches_kth < k)
        )

    pairs = query_idx, candidate_idx = np.nonzero(is_eligible)
    is_inexact = low[pairs] < high[pairs]
    score = np.where(is_inexact, 0, scores[pairs]).astype(np.int64)
    overflow = np.zeros(len(query_idx), np.int64)
    for pair in np.flatnonzero(is_inexact):
        exact = math.sumprod(
            queries.vectors[query_idx[pair]].tolist(),
            candidates.vectors[candidate_idx[pair]].tolist(),
        )
        score[pair] = clamped = min(max(exact, -INT64_MAX - 1), INT64_MAX)
        overflow[pair] = (exact > clamped) - (exact < clamped)
    return [query_idx, candidates.ids[candidate_idx], score, overflow]


def _select_top_k(
    matches: list[np.ndarray], lower_bounds: np.ndarray, k: int
) -> np.ndarray:
    """Return each query's top `k` matches, and raise its lower bound in place to the k-th score if there is one."""
    query_idx, candidate_id, score, overflow = merged = np.concatenate(matches, axis=1)
    query_idx, _, score, overflow = merged = merged[
        :, np.lexsort((candidate_id, ~score, -overflow, query_idx))
    ]
    rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
    is_kth = (rank == k - 1) & (overflow >= 0)
    lower_bounds[query_idx[is_kth]] = np.maximum(
        lower_bounds[query_idx[is_kth]], score[is_kth]
    )
    return merged[:, rank < k]
