import random

from airstrata.llm.components import connected_components
from airstrata.llm.frames import scratch_tables
from tests.llm.corpus import reference_connected_components


def test_converges_quickly_on_chains_stars_and_degenerate_edges(spark):
    rng = random.Random(0)
    chain_edges = [(node, node + 1) for node in range(200)]
    star_edges = [(999, node) for node in range(500, 900)]
    random_edges = [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    edges = chain_edges + star_edges + random_edges + [(5000, 5000), (3, 2), (3, 2)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )

    checkpoints = []
    with scratch_tables() as materialize:
        edges_df = spark.createDataFrame(
            [*edges, (None, 7), (7000, None)], "a long, b long"
        )
        actual = connected_components(
            edges_df, lambda df: checkpoints.append(df) or materialize(df)
        ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
    assert len(checkpoints) <= 10


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables() as materialize:
        (path,) = materialize(spark.range(1).coalesce(1)).inputFiles()
        assert spark.read.parquet(path).count() == 1
    assert not spark._jvm.java.io.File(spark._jvm.java.net.URI(path)).exists()
