import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from airstrata.llm import arrays, jaccard, unshared
from airstrata.llm.frames import scratch_tables
from airstrata.llm.jaccard import mark_near_duplicates, find_similar_pairs
from airstrata.llm.overlaps import count_overlaps
from airstrata.llm.tiling import Tiling
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents_df,
    sorted_tuples,
    random_text,
    reference_connected_components,
    with_clashing_columns,
)


def build_shingle_sets(texts, shingle_size):
    shingle_sets = []
    for text in texts:
        tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(tokens[i : i + shingle_size])
                for i in range(max(1, len(tokens) - shingle_size + 1))
            }
            if tokens
            else set()
        )
    return shingle_sets


def brute_force_similar_pairs(shingle_sets, threshold):
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and len(a & b) >= Fraction(str(threshold)) * len(a | b)
    ]


def reference_near_dedup(texts, shingle_size, threshold):
    shingle_sets = build_shingle_sets(texts, shingle_size)
    component_ids = reference_connected_components(
        range(len(texts)), brute_force_similar_pairs(shingle_sets, threshold)
    )
    return sorted_tuples(
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    )


def run_near_dedup(docs, **options):
    return sorted_tuples(
        mark_near_duplicates(docs, **options)
        .select("doc_id", "n_shingles", "component_id")
        .collect()
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(40)}"
    return " ".join(words)


def make_overlapping_texts():
    """Return a loose cluster and a chain of near-duplicates, plus shared-prefix, very short and unrelated texts."""
    rng, prefix = random.Random(0), random_text(2, 60)
    cluster = [
        apply_random_edits(rng, random_text(1, 120), rng.randint(0, 4))
        for _ in range(60)
    ]
    chain = [random_text(3, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    prefixed_texts = [
        f"{prefix} {random_text(100 + i, rng.randint(1, 30))}" for i in range(40)
    ]
    short_texts = [" ".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(80)]
    texts = (
        cluster
        + chain
        + prefixed_texts
        + short_texts
        + [random_text(200 + i, 50) for i in range(20)]
    )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("words", "threshold", "tile_rows"), [(4, 0.85, 1024), (5, 0.8, 6), (2, 0.4, 25)]
)
def test_near_dedup_matches_brute_force(spark, words, threshold, tile_rows):
    texts = make_overlapping_texts()
    actual = run_near_dedup(
        make_documents_df(spark, texts),
        words=words,
        threshold=threshold,
        tile_rows=tile_rows,
    )
    assert actual == reference_near_dedup(texts, words, threshold)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = [*make_overlapping_texts(), None]
    sets = build_shingle_sets(texts, 3)
    canonical_ids = {
        doc_id: sets.index(shingles) for doc_id, shingles in enumerate(sets) if shingles
    }
    expected = [
        (i, j, len(sets[i] & sets[j]), len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
        for i, j in brute_force_similar_pairs(sets, 0.7)
        if (canonical_ids[i], canonical_ids[j]) == (i, j)
    ]
    pairs_df, members_df = find_similar_pairs(
        make_documents_df(spark, texts), words=3, threshold=0.7, tile_rows=20
    )
    assert (
        sorted_tuples(pairs_df.collect()) == sorted_tuples(expected)
        and dict(members_df.collect()) == canonical_ids
    )


def make_templated_texts(count):
    """Return texts of 40 passages with two variants each, so all are similar but few are near-duplicates."""
    rng = random.Random(0)
    variants = [
        (random_text(2 * slot, 12), random_text(2 * slot + 1, 12)) for slot in range(40)
    ]
    return [" ".join(map(rng.choice, variants)) for _ in range(count)]


def test_templated_text_replication_does_not_exceed_all_pairs_tiling(
    spark, monkeypatch
):
    row_counts = []
    original_per_tile = jaccard._per_tile
    monkeypatch.setattr(
        jaccard,
        "_per_tile",
        lambda tiles, *args: row_counts.append(tiles.count())
        or original_per_tile(tiles, *args),
    )
    texts = make_templated_texts(300)
    texts += [
        apply_random_edits(random.Random(seed), text, 8)
        for seed, text in enumerate(texts[:20])
    ]
    assert run_near_dedup(
        make_documents_df(spark, texts), tile_rows=32
    ) == reference_near_dedup(texts, 5, 0.8)
    assert sum(row_counts) <= 320 * (320 // 32)


def planned_tiles(spark, members, label_expr=None):
    """Return the nodes of each tile, using 10-row tiling.

    If `label_expr` is given, return only the tiles that remain after labelling the nodes with it.
    """
    with scratch_tables() as store:
        tiling = Tiling(Fraction(4, 5), 10, store)
        blocks = tiling.blocks(
            spark.createDataFrame(members, "block long, node long, size long")
        )
        tiles = (
            tiling.remaining_tiles(blocks.withColumn("label", F.expr(label_expr)))
            if label_expr
            else tiling.all_tiles(blocks)
        )
        return [
            row[-1]
            for row in tiles.groupBy("block", "across", "slice")
            .agg(F.collect_list("node"))
            .collect()
        ]


def pairs_within(groups):
    return {pair for nodes in groups for pair in combinations(sorted(nodes), 2)}


def test_merges_overlapping_blocks_and_prunes_tiles_by_size(spark):
    overlapping = {
        start: [node for node in range(start, 40) if (node + 1) % 9 != start]
        for start in range(6)
    }
    blocks = {
        **overlapping,
        100: range(100, 200),
        **{start: [start, start + 1] for start in range(200, 400, 2)},
    }
    sizes = {
        node: int(20 * 1.04 ** (node - 100)) if 100 <= node < 200 else 50
        for node in range(400)
    }
    tiles = planned_tiles(
        spark,
        [
            (block_id, node, sizes[node])
            for block_id, nodes in blocks.items()
            for node in nodes
        ],
    )
    assert {
        (a, b) for a, b in pairs_within(blocks.values()) if 5 * sizes[a] >= 4 * sizes[b]
    } <= pairs_within(tiles)
    replication = np.bincount(np.concatenate(tiles))
    assert (
        replication[:40].max() == 4
        and replication[100:200].max() == 2
        and replication[200:].max() == 1
    )


def test_large_component_is_compared_only_with_rows_outside_it(spark):
    tiles = planned_tiles(
        spark, [(0, node, 50) for node in range(300)], "if(node % 60 = 1, node, 0)"
    )
    assert {
        (a, b) for a, b in combinations(range(1, 300), 2) if 1 in (a % 60, b % 60)
    } <= pairs_within(tiles)
    assert sum(map(len, tiles)) < 3 * 300


def test_edge_case_texts_and_threshold_boundary(spark):
    words = [f"w{i}" for i in range(103)]
    long_text = random_text(4, 150_000)
    other_words = [word.replace("w", "v") for word in words]
    at_threshold = [" ".join(words), " ".join(words[:88])]
    below_threshold = [" ".join(other_words), " ".join(other_words[:87])]
    short_texts = [
        "a b",
        "A\tB ",
        "a b c",
        "ab",
        "É",
        "é",
        "a\u00a0b",
        "a a a a a a",
        "a a a a",
    ]
    texts = [
        *at_threshold,
        *below_threshold,
        None,
        None,
        "",
        " \n",
        *short_texts,
        long_text,
        long_text + " more",
    ]
    expected = reference_near_dedup(texts, 4, 0.85)
    assert {(1, 85, 0), (3, 84, 3), (5, 0, 5)} <= set(expected)
    assert (
        run_near_dedup(make_documents_df(spark, texts), words=4, threshold=0.85)
        == expected
    )


def test_null_and_duplicate_ids_and_clashing_columns(spark):
    text_a = random_text(5, 50)
    text_b = random_text(6, 50)
    rows = [
        (None, text_a),
        (7, text_a + " x"),
        (7, text_a + " x"),
        (7, text_b),
        (3, text_b + " x"),
        (None, "alone"),
    ]
    result = mark_near_duplicates(with_clashing_columns(make_documents_df(spark, rows)))
    assert_clashing_columns_preserved(result)
    expected = [
        (None, 7, False),
        (7, 7, True),
        (7, 7, True),
        (7, 3, False),
        (3, 3, True),
        (None, None, True),
    ]
    assert sorted_tuples(
        result.select("doc_id", "component_id", "representative").collect()
    ) == sorted_tuples(expected)


def test_empty_input(spark):
    assert run_near_dedup(make_documents_df(spark, [])) == []


def test_overlap_counts_match_matrix_product_for_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    matrix = rng.random((60, 2500)) < rng.random(2500)
    columns, rows = np.nonzero(matrix.T)
    off_diagonal = ~np.eye(60, dtype=bool)
    assert (count_overlaps(rows, columns, 60) == matrix.astype(int) @ matrix.T)[
        off_diagonal
    ].all()


def test_unshared_columns_are_counted_across_batches_and_tasks(spark, monkeypatch):
    monkeypatch.setattr(unshared, "_ENTRIES_AT_ONCE", 7)
    monkeypatch.setattr(arrays, "RUN_BYTES", 60)
    rng = random.Random(0)
    columns = [rng.getrandbits(64) - 2**63 for _ in range(1500)]
    entries = [
        (rng.choice([columns[0], *rng.sample(columns, 2)]), rng.randint(1, 20))
        for _ in range(3000)
    ]
    rows_per_column = Counter(column for column, _ in set(entries))
    entries_df = spark.createDataFrame(
        [(list(entry),) for entry in entries], "entry array<long>"
    )
    result = unshared.count_unshared_columns(
        entries_df,
        lambda batch: tuple(batch.field(0).flatten().to_numpy().reshape(-1, 2).T),
        0,
    )
    assert dict(result.collect()) == Counter(
        row_id for column, row_id in set(entries) if rows_per_column[column] == 1
    )
