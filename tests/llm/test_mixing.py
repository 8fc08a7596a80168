import math
from collections import Counter
from itertools import count

import numpy as np
import pytest
from pyspark.sql import functions as F

from airstrata.llm import queries
from airstrata.llm.mixing import mix_sources
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    sorted_tuples,
    spark_hash,
    with_clashing_columns,
)

SOURCES_SCHEMA = "doc_id long, text string, source string"
SOURCE_SIZES = {"web": 1500, "books": 300, None: 60}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [
        source for source, num_docs in SOURCE_SIZES.items() for _ in range(num_docs)
    ]
    return spark.createDataFrame(
        [(n, "word " * (1 + n % 9), source) for n, source in enumerate(sources)],
        SOURCES_SCHEMA,
    )


def count_tokens_by_source(rows):
    token_counts = Counter()
    for row in rows:
        token_counts[row.source] += len(row.text.split())
    return token_counts


@pytest.mark.parametrize("blocks", [1, 16, 1 << 16])
def test_weights_reach_target_entropy_and_each_source_fills_its_quota(docs, blocks):
    rows = mix_sources(
        docs, target_entropy=0.9, max_epochs=10, budget=8000, blocks=blocks
    ).collect()
    available = count_tokens_by_source(docs.collect())
    sampled = count_tokens_by_source(rows)
    weights = {r.source: r.weight for r in rows}
    unnormalized = {
        source: tokens ** rows[0].exponent for source, tokens in available.items()
    }
    assert weights == pytest.approx(
        {
            source: value / sum(unnormalized.values())
            for source, value in unnormalized.items()
        }
    )
    assert (
        0.9
        <= -sum(weight * math.log(weight) for weight in weights.values()) / math.log(3)
        < 0.90001
    )
    assert all(
        abs(sampled[source] - 8000 * weight) <= 0.5 + 9 / 2
        for source, weight in weights.items()
    )

    sample_counts = Counter((row.source, row.doc_id) for row in rows)
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    for source, weight in weights.items():
        epochs = 8000 * weight / available[source]
        assert {
            n for (doc_source, _), n in sample_counts.items() if doc_source == source
        } <= {math.floor(epochs), math.ceil(epochs)}


def reference_sample_counts(rows, budget, target_entropy, num_blocks):
    """Return the expected sample count for each (doc_id, epoch), computed in plain Python."""
    token_counts = Counter()
    for _, text, source in rows:
        token_counts[source] += len(text.split())

    def compute_weights(exponent):
        return {
            source: total**exponent / sum(n**exponent for n in token_counts.values())
            for source, total in token_counts.items()
        }

    exponent = 0
    for step in (0.5**iteration for iteration in range(1, 21)):
        entropy = -sum(
            weight * math.log(weight)
            for weight in compute_weights(exponent + step).values()
        )
        exponent += step * (entropy >= target_entropy * math.log(len(token_counts)))

    def sort_key(row, epoch):
        row_hash = spark_hash(np.int32(0), np.int64(row[0]), row[1])
        return (
            spark_hash(
                np.int32(0), row[2], np.int64(epoch), np.int64(row_hash % num_blocks)
            ),
            row_hash,
        )

    sample_counts = Counter()
    for source, weight in compute_weights(exponent).items():
        remaining_budget, row_counts = round(weight * budget), Counter(
            row for row in rows if row[2] == source
        )
        for epoch, row in (
            (e, row)
            for e in count()
            for row in sorted(row_counts, key=lambda row: sort_key(row, e))
        ):
            tokens = row_counts[row] * len(row[1].split())
            if tokens <= 2 * remaining_budget:
                sample_counts[row[0], epoch] = row_counts[row]
            if (remaining_budget := remaining_budget - tokens) < 0:
                break
    return sample_counts


@pytest.mark.parametrize(("budget", "blocks"), [(3000, 8), (9000, 1 << 16)])
def test_matches_reference_with_duplicate_rows_in_partial_epochs(
    spark, docs, budget, blocks
):
    rows = [tuple(row) for row in docs.collect()]
    rows += rows[::3] * 2 + rows[1600:1601] * 200
    mixed_df = mix_sources(
        spark.createDataFrame(rows, SOURCES_SCHEMA),
        budget=budget,
        target_entropy=0.85,
        blocks=blocks,
    )
    assert Counter(
        (row.doc_id, row.epoch) for row in mixed_df.collect()
    ) == reference_sample_counts(rows, budget, 0.85, blocks)


def test_max_epochs_takes_precedence_over_target_entropy(docs):
    available = count_tokens_by_source(docs.collect())
    sampled = count_tokens_by_source(mix_sources(docs, max_epochs=2.5).collect())
    assert sampled[None] == pytest.approx(2.5 * available[None], abs=5)
    with pytest.raises(ValueError, match="cannot fill"):
        mix_sources(docs, max_epochs=2, budget=2 * sum(available.values()) + 1)


def test_entropy_extremes_give_proportional_and_uniform_weights(docs):
    proportional = mix_sources(docs, target_entropy=0).collect()
    assert (
        sorted(row.doc_id for row in proportional) == list(range(docs.count()))
        and proportional[0].exponent == 1
    )
    uniform = mix_sources(docs, max_epochs=100).select("weight").distinct().collect()
    assert [row.weight for row in uniform] == pytest.approx(
        [1 / 3] * len(uniform), abs=1e-4
    )


def test_block_shuffle_order_depends_only_on_seed_and_epoch(docs):
    def collect_order(df, epoch=0, **options):
        mixed_df = mix_sources(df, max_epochs=3, blocks=4, **options).filter(
            F.col("source").isNull()
        )
        ordered_df = mixed_df.filter(f"epoch = {epoch}").orderBy("position")
        return [(row.position.block, row.doc_id) for row in ordered_df.collect()]

    baseline = collect_order(docs)
    assert len({block for block, _ in baseline}) == 4 and baseline == collect_order(
        docs.repartition(3)
    )
    for reshuffled in (collect_order(docs, epoch=1), collect_order(docs, seed=1)):
        assert baseline != reshuffled and sorted(n for _, n in baseline) == sorted(
            n for _, n in reshuffled
        )


def test_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (None, "x y", "a"),
        (2, "x", "b"),
        (2, "x", "b"),
        (3, "", "no words"),
    ]
    rows += [(4, "x " * 500_000, "")]
    result = mix_sources(
        with_clashing_columns(spark.createDataFrame(rows, SOURCES_SCHEMA)),
        target_entropy=0,
    )
    assert sorted_tuples(result.select("doc_id").collect()) == sorted_tuples(
        [(1,), (None,), (2,), (2,), (4,)]
    )
    assert_clashing_columns_preserved(result)
    assert mix_sources(spark.createDataFrame([], SOURCES_SCHEMA)).count() == 0


def test_source_mixture_query_meets_budget_without_python_udfs(spark, data_root):
    result = queries.source_mixture(spark, str(data_root / "sf0.01"))
    total_words = sum(
        len(row.text.split())
        for row in queries.read_table(
            spark, data_root / "sf0.01", "documents"
        ).collect()
    )
    assert sum(row.n_tokens for row in result.collect()) == pytest.approx(
        total_words, rel=0.02
    )
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
