"""Test data and helpers for the corpus operators. All texts, addresses and numbers in these tests are synthetic."""

import random
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Names that the operators use for their own intermediate columns, and one that needs quoting.
CLASHING_COLUMNS = [
    *[
        "row",
        "size",
        "node",
        "digest",
        "chunk",
        "block",
        "draw",
        "address",
        "label",
        "vector",
        "page",
        "original",
    ],
    *[
        "_key",
        "_found",
        "_derived",
        "_salt",
        "_entry",
        "_draw",
        "_origin",
        "_repeated",
        "a.b",
    ],
]

# A memory pool must outlive the buffers allocated from it.
_MEMORY_POOLS = []


def make_documents_df(spark, texts):
    """Build a documents DataFrame from `(doc_id, text)` pairs, or from plain texts numbered from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def with_clashing_columns(df):
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def assert_clashing_columns_preserved(df):
    values = df.select(*[f"`{name}`" for name in CLASHING_COLUMNS]).distinct().collect()
    assert [tuple(row) for row in values] == [tuple(CLASHING_COLUMNS)]


def random_text(seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def long_texts():
    """Return a 20 MB line and a 3 MB run of one character, each as the Arrow array a task would receive."""
    return [
        pa.array([text])
        for text in (f"{random_text(0, 30_000)} é. " * 103, "a" * 3_000_000)
    ]


def table(data_root, name, scale="sf0.01"):
    return pq.read_table(data_root / scale / f"{name}.parquet").to_pylist()


def sorted_tuples(rows):
    return sorted((tuple(row) for row in rows), key=repr)


def spark_hash(*values):
    """Compute Spark's `xxhash64` for strings, NumPy integers and nulls."""
    state = 42
    for value in (value for value in values if value is not None):
        state = xxhash.xxh64_intdigest(
            value.encode() if isinstance(value, str) else value.tobytes(), state
        )
    return state - (state >> 63 << 64)


def reference_connected_components(nodes, edges):
    """Compute connected components by naive minimum-label propagation."""
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def measure_peak_memory_mb(func):
    """Return the result of `func` and its peak Python, NumPy and Arrow memory in MB, which may be slightly overstated."""
    default_pool = pa.default_memory_pool()
    _MEMORY_POOLS.append(pa.proxy_memory_pool(default_pool))
    pa.set_memory_pool(_MEMORY_POOLS[-1])
    tracemalloc.start()
    try:
        return (
            func(),
            (tracemalloc.get_traced_memory()[1] + _MEMORY_POOLS[-1].max_memory()) / 1e6,
        )
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(default_pool)
