"""Tests for the Bloom filter, which allows false positives but must never drop a row that a join would match."""

import pytest

from airstrata.operators import sieve
from tests.helpers import collect_multiset


@pytest.fixture
def rows(spark):
    return spark.range(20_000).selectExpr(
        "id", "nullif(concat('d', id % 7), 'd0') AS `a.b`", "id div 7 AS n"
    )


@pytest.mark.parametrize(("most_words", "most_others"), [(1 << 22, 1500), (70, 12_000)])
def test_no_false_negatives_and_bounded_false_positives(
    rows, monkeypatch, most_words, most_others
):
    monkeypatch.setattr(sieve, "_MOST_WORDS", most_words)
    matching_df = rows.filter("id % 10 = 0")
    filtered_rows = collect_multiset(
        sieve.apply_bloom_filter(
            rows, ["a.b", "n"], matching_df.drop("id").toDF("x", "y"), 2000
        )
    )
    assert collect_multiset(matching_df) <= filtered_rows <= collect_multiset(rows)
    assert filtered_rows.total() < 2000 + most_others


def test_empty_key_set_filters_out_all_rows(rows):
    assert sieve.apply_bloom_filter(
        rows, ["n"], rows.select("n").filter("n < 0"), 0
    ).isEmpty()


@pytest.mark.parametrize(
    ("ours", "theirs"),
    [
        ("1L", "1"),
        ("'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE"),
        ("DATE '2024-03-01'", "'2024-03-01'"),
    ],
)
def test_keeps_keys_equal_under_type_coercion_or_collation(spark, ours, theirs):
    assert (
        sieve.apply_bloom_filter(
            spark.sql(f"SELECT {ours} AS k"),
            ["k"],
            spark.sql(f"SELECT {theirs} AS k"),
            1,
        ).count()
        == 1
    )


def test_filter_is_skipped_when_key_count_is_too_large(rows):
    assert (
        sieve.apply_bloom_filter(rows, ["n"], rows.select("n").limit(1), 10**10) is rows
    )
