"""Exact deduplication using composable polynomial fingerprints, verified by comparing texts chunk by chunk.

A fingerprint treats a text's bytes as polynomial coefficients and evaluates the polynomial at a fixed base modulo
each of two primes. Since `hash(a + b) = hash(a) * base ** len(b) + hash(b)`, the chunks of a large text can be hashed
in separate tasks and combined afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.llm.arrays import flatten_bytes
from airstrata.llm.frames import (
    WHITE_SPACE,
    Materializer,
    explode_slices,
    named,
    row_key,
    scratch_tables,
    split_by_bitmap_filter,
    hash_to_slice,
    stored,
    make_unique_column_name,
    sanitize_text,
    with_derived_columns,
    with_group_aggregates,
    with_lookup_columns,
)

# (prime, base) pairs for the polynomial hashes. Primes are below 2 ** 31 so that products fit in a long.
POLYNOMIALS = ((2_147_483_647, 1_583_458_089), (2_147_483_629, 1_169_391_817))

_MAX_CHUNK_CHARS = 1 << 22
_COMPARISONS_PER_SLICE = 64


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(text, WHITE_SPACE, "")


def mark_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalize: Callable[[Column], Column] = without_white_space,
    chunk_chars: int = 1 << 16,
    polynomials: Sequence[tuple[int, int]] = POLYNOMIALS,
) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept` to every row. Texts are duplicates if they are equal after `normalize`.

    Exactly one row per group is kept: the one with the most code points in its original text, with ties broken by
    smallest id (nulls last). Null and empty texts are duplicates of each other. Rows with the same id and text each
    count towards `group_size`, but at most one is kept. `chunk_chars` and `polynomials` do not affect the result.
    """
    if not 0 < chunk_chars <= _MAX_CHUNK_CHARS:
        raise ValueError(f"chunk_chars must be between 1 and {_MAX_CHUNK_CHARS}")
    key = row_key(id_column, text_column)
    texts = docs.select(key.alias("row"), sanitize_text(text_column).alias("text"))
    with scratch_tables() as materialize:
        fingerprints = materialize(
            compute_fingerprints(texts, normalize, chunk_chars, polynomials)
        )
        groups = _verify_duplicate_groups(
            fingerprints, texts, normalize, chunk_chars, materialize
        )
        duplicates = stored(
            groups.select(
                "row", "repeats", "group_size", F.col("best.row").alias("winner")
            )
        )

    repeated_key = make_unique_column_name(docs, "repeated")

    def build_dedup_columns(match: Column) -> dict[str, Column]:
        is_canonical = match["row"] == match["winner"]
        return {
            "keep_id": F.when(match.isNull(), named(id_column)).otherwise(
                match["winner"]["id"]
            ),
            "group_size": F.coalesce(match["group_size"], F.lit(1)),
            "kept": F.coalesce(is_canonical, F.lit(True)),
            repeated_key: F.when(is_canonical & (match["repeats"] > 1), match["row"]),
        }

    marked_df = with_lookup_columns(
        docs, key, duplicates, "row", build_dedup_columns, sparse=True
    )
    if not duplicates.filter("row = winner AND repeats > 1").isEmpty():
        resolved_df = _keep_one_per_key(
            marked_df.filter(F.col(repeated_key).isNotNull()), repeated_key
        )
        marked_df = marked_df.filter(F.col(repeated_key).isNull()).union(resolved_df)
    return marked_df.drop(repeated_key)


def compute_fingerprints(
    texts: DataFrame,
    normalize: Callable[[Column], Column],
    chunk_chars: int,
    polynomials: Sequence[tuple[int, int]],
) -> DataFrame:
    """Return the `fingerprint`, `code_points` and occurrence count (`repeats`) for each distinct `row` key in `texts`."""
    with_lengths = texts.withColumn("code_points", F.length("text"))
    is_large = F.octet_length("text") > chunk_chars
    small_texts = with_lengths.filter(~is_large).select(
        "row", "code_points", F.lit(0).alias("place"), normalize(F.col("text"))
    )
    large_text_chunks = with_lengths.filter(is_large).select(
        "row", "code_points", _explode_chunks(normalize(F.col("text")), chunk_chars)
    )
    chunks = large_text_chunks.hint("rebalance").union(small_texts)

    hash_indices = range(len(polynomials))
    schema = ", ".join(
        ["bytes long", *[f"hash{i} long, shift{i} long" for i in hash_indices]]
    )
    hashed_df = with_derived_columns(
        chunks, F.col("chunk"), _ChunkHasher(polynomials), schema
    ).drop("chunk")
    grouped_df = hashed_df.groupBy("row", "code_points").agg(
        F.sort_array(F.collect_set(F.struct(*hashed_df.columns[2:]))).alias("parts"),
        F.count_if(F.col("place") == 0).alias("repeats"),
    )

    def combine_hashes(text: Column, chunk: Column) -> Column:
        hashes = [
            ((text[f"hash{i}"] * chunk[f"shift{i}"] + chunk[f"hash{i}"]) % prime).alias(
                f"hash{i}"
            )
            for i, (prime, _) in enumerate(polynomials)
        ]
        return F.struct((text["bytes"] + chunk["bytes"]).alias("bytes"), *hashes)

    initial = F.struct(
        *[
            F.lit(0).cast("long").alias(name)
            for name in ["bytes", *[f"hash{i}" for i in hash_indices]]
        ]
    )
    return grouped_df.select(
        "row",
        "code_points",
        "repeats",
        F.aggregate("parts", initial, combine_hashes).alias("fingerprint"),
    )


def _explode_chunks(text: Column, chunk_chars: int) -> Column:
    """Explode a text into one row per `chunk`, with its index in `place`. An empty text yields one empty chunk."""
    pattern = rf"(?s).{{1,{chunk_chars}}}+|\A\z"
    return F.posexplode(F.regexp_extract_all(text, F.lit(pattern), 0)).alias(
        "place", "chunk"
    )


class _ChunkHasher:
    """Computes each chunk's byte length and, per polynomial, its hash and shift factor (`base ** length % prime`)."""

    def __init__(self, polynomials: Sequence[tuple[int, int]]):
        self._polynomials = polynomials
        self._powers = [np.ones(1, np.uint64) for _ in polynomials]

    def __call__(self, chunks: pa.Array) -> list[np.ndarray]:
        data, offsets = flatten_bytes(chunks)
        lengths = np.diff(offsets)
        reversed_data = data[::-1].astype(np.uint64)
        bounds = list(pairwise((len(data) - offsets).tolist()))
        results = [lengths]
        for i, (prime, base) in enumerate(self._polynomials):
            powers = self._powers[i]
            while len(powers) <= lengths.max():
                powers = self._powers[i] = np.concatenate(
                    [powers, powers * pow(base, len(powers), prime) % prime]
                )
            # At most 2 ** 24 terms of 39 bits, so the sum cannot overflow.
            sums = np.array(
                [
                    reversed_data[start:end] @ powers[: end - start]
                    for end, start in bounds
                ],
                np.uint64,
            )
            results += [sums % prime, powers[lengths]]
        return results


def _verify_duplicate_groups(
    fingerprints: DataFrame,
    texts: DataFrame,
    normalize: Callable[[Column], Column],
    chunk_chars: int,
    materialize: Materializer,
) -> DataFrame:
    """Return the rows that have duplicates, with their group's canonical row (`best`) and `group_size`.

    Hash collisions, which match the canonical row's fingerprint but not its text, are regrouped in the next attempt.
    """
    pending = fingerprints.withColumn("attempt", F.lit(0))
    sort_key = F.struct(-F.col("code_points"), F.col("row.id").isNull(), "row")
    aggregates = {"best": (F.min, sort_key), "group_size": (F.sum, F.col("repeats"))}
    for attempt in count():
        groups = materialize(
            with_group_aggregates(
                pending,
                ["fingerprint", "attempt"],
                "row",
                aggregates,
                F.col("group_size") > 1,
            )
        )
        unverified = groups.filter(F.col("attempt") == attempt).selectExpr(
            "row", "best.row AS winner", "group_size"
        )
        candidate_texts = split_by_bitmap_filter(texts, unverified, "row")[0].join(
            unverified, "row"
        )
        chunks = candidate_texts.select(
            *unverified.columns, _explode_chunks(normalize(F.col("text")), chunk_chars)
        )
        collisions = materialize(_find_hash_collisions(materialize(chunks)))
        if collisions.isEmpty():
            return groups
        flagged = groups.join(
            collisions.withColumn("later", F.lit(attempt + 1)), "row", "left"
        )
        pending = flagged.withColumn("attempt", F.coalesce("later", "attempt")).select(
            *pending.columns
        )


def _find_hash_collisions(chunks: DataFrame) -> DataFrame:
    """Return rows with a chunk that differs from the canonical row's. Large groups are salted to avoid join skew."""
    with_slice_counts = chunks.withColumn(
        "slices", F.ceil(F.col("group_size") / _COMPARISONS_PER_SLICE)
    )
    canonical = with_slice_counts.filter("row = winner").select(
        "winner", "place", "slices", F.col("chunk").alias("expected")
    )
    expected = (
        canonical.distinct()
        .withColumn("slice", explode_slices("slices"))
        .drop("slices")
    )
    candidates = with_slice_counts.filter("row != winner").withColumn(
        "slice", hash_to_slice("row", "slices")
    )
    # An inner join is sufficient: texts of equal byte length are identical if they match at every shared chunk index.
    return (
        candidates.join(expected, ["winner", "place", "slice"])
        .filter("chunk != expected")
        .select("row")
        .distinct()
    )


def _keep_one_per_key(df: DataFrame, key: str) -> DataFrame:
    """Set `kept` on exactly one row per key, in two stages: first within each input partition, then across partitions."""
    partition_column = make_unique_column_name(df, "origin")
    is_first = (
        F.row_number().over(Window.partitionBy(key, partition_column).orderBy(F.lit(0)))
        == 1
    )
    locally_marked = df.withColumn(partition_column, F.spark_partition_id()).withColumn(
        "kept", is_first
    )
    regrouped = locally_marked.withColumn(
        partition_column, F.when(F.col("kept"), -1).otherwise(F.col(partition_column))
    )
    return regrouped.withColumn("kept", F.col("kept") & is_first).drop(partition_column)
