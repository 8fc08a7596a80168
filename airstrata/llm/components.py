"""Connected components via the alternating large-star/small-star algorithm (Kiveris et al., 2014), using only DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.llm.frames import Materializer, with_group_aggregates


def connected_components(edge_list: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each `node` to its `component`, the smallest node reachable from it. That smallest node gets no row itself.

    The first two columns of `edge_list` are the endpoints of undirected edges and may have any orderable type.
    Self-loops, duplicate edges and edges with a null endpoint are ignored. The number of iterations is logarithmic in
    component size, even for chains, and each iteration's edges are passed to `materialize`. A node's edges do not need
    to fit in a single task.
    """
    endpoints = edge_list.select(
        edge_list[0].alias("one"), edge_list[1].alias("other")
    ).filter("one != other")
    edges = materialize(
        endpoints.select(
            _orient_edge(F.greatest("one", "other"), F.least("one", "other"))
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges.toDF("node", "component")


def _orient_edge(child: Column, parent: Column) -> list[Column]:
    """Return the columns of an edge directed from the larger node (`child`) to the smaller one (`parent`)."""
    return [child.alias("child"), parent.alias("parent")]


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "other").union(edges.select("parent", "child"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges),
        ["node"],
        "other",
        {"smallest": (F.min, F.col("other"))},
    )
    return neighbours.filter("other > node").select(
        _orient_edge(F.col("other"), F.least("node", "smallest"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    neighbours = with_group_aggregates(
        edges, ["child"], "parent", {"smallest": (F.min, F.col("parent"))}
    )
    new_child = F.when(F.col("parent") == F.col("smallest"), F.col("child")).otherwise(
        F.col("parent")
    )
    return neighbours.select(_orient_edge(new_child, F.col("smallest")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("edges"), F.expr("any(other < node) AS child"))
    )
    return degrees.filter("child AND edges > 1").count() == 0
