import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from airstrata.llm.exact_dedup import (
    POLYNOMIALS,
    compute_fingerprints,
    mark_duplicates,
    without_white_space,
)
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents_df,
    sorted_tuples,
    random_text,
    with_clashing_columns,
)

LONG_TEXT = random_text(1, 60_000) + "😀é" * 40_000
EDGE_CASE_ROWS = [
    *[
        (1, "a b"),
        (2, "ab"),
        (3, "a\tb"),
        (4, "a\x0b\x0c\r\nb"),
        (5, "A b"),
        (6, "a\u00a0b"),
        (7, "a\x1cb"),
    ],
    *[(10, None), (11, ""), (12, " \n"), (13, "\x00"), (14, "\x00\x00")],
    *[(21, "tie "), (20, " tie"), (None, "t ie"), (None, "no id")],
    *[
        (30, "again"),
        (30, "again"),
        (30, "again"),
        (30, "same id, other text"),
        (31, "again"),
    ],
    *[(40, LONG_TEXT), (41, LONG_TEXT.replace(" ", "  ")), (42, LONG_TEXT[:-1] + "è")],
]


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append((doc_id, text or ""))
    expected = []
    for group in groups.values():
        group.sort(key=lambda row: (-len(row[1]), row[0] is None, row[0]))
        expected += [
            (doc_id, group[0][0], len(group), rank == 0)
            for rank, (doc_id, _) in enumerate(group)
        ]
    return sorted_tuples(expected)


def run_exact_dedup(docs, **options):
    return sorted_tuples(
        mark_duplicates(docs, **options)
        .select("doc_id", "keep_id", "group_size", "kept")
        .collect()
    )


def test_edge_case_rows_match_reference(spark):
    assert run_exact_dedup(
        make_documents_df(spark, EDGE_CASE_ROWS)
    ) == reference_exact_dedup(EDGE_CASE_ROWS)


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark):
    rng = random.Random(0)
    rows = [(doc_id, "".join(rng.choices("ab ", k=3))) for doc_id in range(400)] + [
        (400, "abba"),
        (401, "baab"),
    ]
    # With base 1, the polynomial hash is just the sum of the bytes, which forces collisions.
    assert run_exact_dedup(
        make_documents_df(spark, rows), polynomials=[(101, 1)], chunk_chars=2
    ) == reference_exact_dedup(rows)


@pytest.mark.parametrize("chunk_chars", [1, 7, 1000])
def test_combined_chunk_hashes_match_full_text_hash(spark, chunk_chars):
    text = "größer 😀 " + random_text(2, 20)
    texts_df = spark.createDataFrame([(0, text)], "row long, text string")
    (actual,) = compute_fingerprints(
        texts_df, without_white_space, chunk_chars, POLYNOMIALS
    ).collect()
    data = text.replace(" ", "").encode()
    hashes = [
        sum(byte * base**power for power, byte in enumerate(data[::-1])) % prime
        for prime, base in POLYNOMIALS
    ]
    assert tuple(actual.fingerprint) == (len(data), *hashes)


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    docs = with_clashing_columns(
        make_documents_df(spark, [(1, "a"), (1, "a"), (2, "A")])
    ).withColumn("kept", F.lit("old"))
    result_df = mark_duplicates(docs, normalize=F.lower)
    assert_clashing_columns_preserved(result_df)
    assert sorted_tuples(result_df.select("doc_id", "kept").collect()) == [
        (1, False),
        (1, True),
        (2, False),
    ]


def test_empty_input(spark):
    assert run_exact_dedup(make_documents_df(spark, [])) == []
