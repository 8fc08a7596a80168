import numpy as np
import pytest

from airstrata.llm import codebooks, queries
from airstrata.llm.codebooks import (
    compress,
    decode,
    encode,
    nearest_entries,
    reassigned,
)
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    sorted_tuples,
    with_clashing_columns,
)

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def reference_quantize(rows, num_subspaces, num_centroids, num_iterations):
    """Run product quantization with naive Lloyd's k-means, using Python's arbitrary-precision integers."""
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    sub_dim = -(-max(len(vector) for _, vector in rows) // num_subspaces)
    padded = [
        vector + [0] * (num_subspaces * sub_dim - len(vector)) for _, vector in rows
    ]
    all_centroids, assignments = [], []
    for subspace in range(num_subspaces):
        points = [
            vector[subspace * sub_dim : (subspace + 1) * sub_dim] for vector in padded
        ]
        centroids = points[:num_centroids]
        for iteration in range(num_iterations + 1):
            sq_dists = [
                [
                    sum((a - b) ** 2 for a, b in zip(point, centroid))
                    for centroid in centroids
                ]
                for point in points
            ]
            nearest = [(dists.index(min(dists)), min(dists)) for dists in sq_dists]
            for cluster in range(len(centroids) if iteration < num_iterations else 0):
                members = [
                    point
                    for point, (assigned, _) in zip(points, nearest)
                    if assigned == cluster
                ]
                centroids[cluster] = [
                    sum(column) // len(members) for column in zip(*members)
                ] or centroids[cluster]
        all_centroids.append(centroids)
        assignments.append(nearest)
    errors = [
        sum(sq_dist for _, sq_dist in row_assignments)
        for row_assignments in zip(*assignments)
    ]
    codes = [
        bytes(cluster for cluster, _ in row_assignments)
        for row_assignments in zip(*assignments)
    ]
    return (
        sorted_tuples(
            (row[0], code, e if e < 2**63 else None)
            for row, code, e in zip(rows, codes, errors)
        ),
        all_centroids,
    )


def run_quantization(spark, rows, **options):
    result_df, centroids = compress(
        with_clashing_columns(spark.createDataFrame(rows, VECTORS_SCHEMA)), **options
    )
    assert_clashing_columns_preserved(result_df)
    return (
        sorted_tuples(result_df.select("vec_id", "code", "error").collect()),
        centroids.tolist(),
    )


def test_ties_and_heavily_duplicated_vector_match_reference(spark):
    points = np.random.default_rng(0).integers(-4, 5, size=(400, 6)).tolist()
    rows = [
        (400 - i, [1, 1, -2, 0, 3, 3] if i % 3 == 0 else point)
        for i, point in enumerate(points)
    ]
    assert run_quantization(
        spark, rows, parts=3, entries=20, rounds=4
    ) == reference_quantize(rows, 3, 20, 4)


@pytest.mark.parametrize("entries", [5, 256])
def test_edge_case_vectors_match_reference(spark, entries):
    extremes = [
        [2**40, 1, 2, 3],
        [2**40 + 3, 0, 0, 0],
        [2**40 + 2, 1, 0, 0],
        [2**63 - 1] * 2,
        [2**63 - 2] * 2,
        [-(2**63)],
    ]
    valid_rows = [
        *enumerate([[], [-1], *extremes, [1, 2, 3, 4, 5]]),
        (None, [7, 7]),
        (1, [-3]),
        (1, [-3]),
    ]
    actual = run_quantization(
        spark,
        [(-2, None), (-1, [1, None]), *valid_rows],
        parts=2,
        entries=entries,
        rounds=2,
    )
    assert actual == reference_quantize(valid_rows, 2, entries, 2)


def test_points_with_unchanged_centroid_are_compared_only_to_moved_centroids(
    monkeypatch,
):
    rng, comparisons = np.random.default_rng(1), []
    monkeypatch.setattr(
        codebooks,
        "nearest_entries",
        lambda a, b: comparisons.append(len(a) * len(b)) or nearest_entries(a, b),
    )
    for move_fraction in (0, 0.1, 0.5, 1) * 10:
        points = rng.integers(-3, 4, size=(200, 2))
        old_centroids = rng.integers(-3, 4, size=(30, 2))
        new_centroids = np.where(
            rng.random((30, 1)) < move_fraction,
            rng.integers(-3, 4, size=(30, 2)),
            old_centroids,
        )
        moved = (new_centroids != old_centroids).any(axis=1)
        old_assignments = nearest_entries(points, old_centroids)
        comparisons.clear()
        assert np.array_equal(
            reassigned(points, new_centroids, moved, *old_assignments),
            nearest_entries(points, new_centroids),
        )
        num_stale = moved[old_assignments[0]].sum()
        assert sum(comparisons) == num_stale * 30 + (200 - num_stale) * moved.sum()


def test_new_vectors_decode_with_reported_reconstruction_error(spark):
    points = np.random.default_rng(2).integers(-99, 99, size=(90, 4)).tolist()
    centroids = np.array(points[:8]).reshape(8, 2, 2).swapaxes(0, 1)
    rows = decode(
        encode(
            spark.createDataFrame([*enumerate(points), (99, None)], VECTORS_SCHEMA),
            centroids,
        ),
        centroids,
    ).collect()
    assert len(rows) == 90 and all(
        np.square(np.subtract(r.embedding, r.decoded)).sum() == r.error for r in rows
    )
    codes_df = spark.createDataFrame(
        [(b"\1\1",), (None,), (b"\1",), (b"\1\x08",)], "code binary"
    ).coalesce(1)
    assert [row.decoded for row in decode(codes_df, centroids).collect()] == [
        points[1],
        None,
        None,
        None,
    ]


def test_no_valid_vectors_yields_empty_result(spark):
    result_df, centroids = compress(spark.createDataFrame([(1, None)], VECTORS_SCHEMA))
    assert result_df.select("code", "error").collect() == [] and centroids.size == 0


def test_query_groups_null_labels_and_drops_invalid_vectors(spark, tmp_path):
    points = np.random.default_rng(3).normal(size=(300, 8)).tolist()
    rows = [(vec_id, point, vec_id % 3 or None) for vec_id, point in enumerate(points)]
    rows += [(-1, None, 1), (-2, [float("nan")] * 8, 1), (-3, [None] * 8, None)]
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>, label int"
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = queries.embedding_codes(spark, str(tmp_path)).collect()
    label_errors = [
        sum(row.error for row in actual if row.vec_id % 3 == label)
        for label in range(3)
    ]
    assert sorted((row.vec_id, row.label_error) for row in actual) == [
        (n, label_errors[n % 3]) for n in range(300)
    ]
    assert all(label_errors)
