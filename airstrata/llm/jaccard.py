"""Near-duplicate detection by an exact Jaccard self-join of word shingles, computed as a blocked sparse matrix product.

Let A be the binary document-by-shingle matrix. A times its transpose holds the size of every pairwise intersection.
Nearly all intersections are too small to reach the threshold, and the set sizes allow them to be pruned:

1. Exact deduplication: identical sets share one row of A.
2. Candidate filtering: a set can only reach the threshold if few enough of its shingles are unique to it. A hash-based
   sample of the columns is enough to prune most rows.
3. Prefix filtering: similar sets share one of their rarest few shingles. The rows containing such a shingle form a
   block, keyed by its smallest row. Every similar pair falls within some block, and near duplicates reuse the same
   blocks instead of creating more.
4. Verification: each block is multiplied with itself in tiles (see `tiling`), which emit components rather than pairs.
   In a block with several tiles, off-diagonal tiles are computed only for rows that are not yet connected.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.llm.arrays import (
    Words,
    flatten_bytes,
    hash_values,
    hash_ngrams,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from airstrata.llm.components import connected_components
from airstrata.llm.frames import (
    Materializer,
    named,
    row_key,
    scratch_tables,
    split_by_bitmap_filter,
    stored,
    make_unique_column_name,
    sanitize_text,
    with_derived_columns,
    with_group_aggregates,
    with_lookup_columns,
)
from airstrata.llm.overlaps import label_components, find_similar_rows
from airstrata.llm.tiling import Tiling
from airstrata.llm.unshared import Entries, count_unshared_columns

_LINK_EXPRS = (
    "array_sort(array(one_set.id, other_set.id))[0] AS class_id",
    "array_sort(array(one_set.id, other_set.id))[1] AS other_id",
    "shared",
    "shared / (one_set.size + other_set.size - shared) AS jaccard",
)


def mark_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    threshold: float | Fraction = 0.8,
    tile_rows: int = 1024,
) -> DataFrame:
    """Cluster near duplicates and add `n_shingles`, `component_id` and `representative` to every row.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text's shingle set holds its distinct n-grams of
    `words` words, or the whole word sequence if it is shorter. Two rows are linked if the Jaccard similarity of their
    sets is at least `threshold`, compared in integer arithmetic. There are no false negatives; shingles are compared
    by 64-bit hashes.

    `component_id` is the smallest id in the connected component, and `representative` flags that row. Null ids sort
    last. A text that is null or has no words matches nothing. Rows with the same id but different texts are evaluated
    separately, and rows with the same id and text get the same results. `tile_rows` bounds per-task memory and never
    affects the result.
    """
    representatives = _find_representatives(
        _select_keyed_texts(docs, id_column, text_column),
        words,
        _to_fraction(threshold),
        tile_rows,
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        return {
            "n_shingles": F.coalesce(match["size"], F.lit(0)),
            "component_id": F.when(match.isNull(), named(id_column)).otherwise(
                match["leader"]["id"]
            ),
            "representative": F.coalesce(match["row"] == match["leader"], F.lit(True)),
        }

    return with_lookup_columns(
        docs,
        row_key(id_column, text_column),
        representatives,
        "row",
        build_output_columns,
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    threshold: float | Fraction = 0.8,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return the rows that `mark_near_duplicates` flags as representative, unchanged. Few texts are shuffled."""
    representatives = _find_representatives(
        _select_keyed_texts(docs, id_column, text_column),
        words,
        _to_fraction(threshold),
        tile_rows,
    )
    duplicates = representatives.filter("row != leader").select("row")
    join_key = row_key(id_column, text_column)
    keep_column = make_unique_column_name(docs, "stays")
    flagged = with_lookup_columns(
        docs,
        join_key,
        duplicates,
        "row",
        lambda match: {keep_column: match.isNull()},
        sparse=True,
    )
    return flagged.filter(keep_column).drop(keep_column)


def find_similar_pairs(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    threshold: float | Fraction = 0.8,
    tile_rows: int = 1024,
) -> tuple[DataFrame, DataFrame]:
    """Return the similar pairs behind `mark_near_duplicates`, between classes of identical sets, and the class members.

    The first DataFrame lists each pair once: `class_id`, a larger `other_id`, the `shared` shingle count and `jaccard`.
    The second has `doc_id` and `class_id`, the smallest id with the same set, for each distinct row that has words.
    The number of pairs is quadratic in the cluster size, so prefer `mark_near_duplicates` if you only need clusters.
    """
    exact_threshold = _to_fraction(threshold)

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        candidates, overlap, adjacency = _compare_tile_rows(tile, exact_threshold)
        nodes = tile["node"].to_numpy()[candidates]
        left, right = np.nonzero(adjacency & (nodes[:, None] < nodes))
        return pa.table(
            {"one": nodes[left], "other": nodes[right], "shared": overlap[left, right]}
        )

    with scratch_tables() as materialize:
        rows, sets, matrix, blocks = _prepare_similarity_join(
            _select_keyed_texts(docs, id_column, text_column),
            words,
            exact_threshold,
            tile_rows,
            materialize,
        )
        tiles = Tiling(exact_threshold, tile_rows, materialize).all_tiles(blocks)
        pairs = materialize(
            _per_tile(
                tiles, matrix, find_tile_pairs, "one long, other long, shared long"
            ).distinct()
        )
        for side in ("one", "other"):
            set_info = F.struct(F.col("earliest.row.id").alias("id"), "size").alias(
                f"{side}_set"
            )
            pairs = pairs.join(sets.select(F.col("node").alias(side), set_info), side)
        members = rows.distinct().join(sets, ["digest", "checksum"])
        return (
            stored(pairs.selectExpr(*_LINK_EXPRS)),
            stored(
                members.selectExpr("row.id AS doc_id", "earliest.row.id AS class_id")
            ),
        )


def _select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(
        row_key(id_column, text_column).alias("row"),
        sanitize_text(text_column).alias("text"),
    )


def _to_fraction(threshold: float | Fraction) -> Fraction:
    return Fraction(threshold).limit_denominator(10_000)


def _prepare_similarity_join(
    texts: DataFrame,
    words: int,
    threshold: Fraction,
    tile_rows: int,
    materialize: Materializer,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Return the rows that have words, their distinct shingle sets, the matrix of candidate sets, and its blocks."""
    if not 0 < threshold <= 1 or words < 1 or tile_rows < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and words and tile_rows positive"
        )
    # Sample twice the fraction of shingles that may be unique to a set, so most sets exceed that limit in the sample.
    shingler = _Shingler(words, min(2 * (1 - threshold), 1))
    with scratch_tables() as materialize_temp:
        schema = "size long, digest long, checksum long, sample binary"
        summaries = materialize_temp(
            with_derived_columns(texts, F.col("text"), shingler.describe, schema).drop(
                "text"
            )
        )
        rows = materialize(summaries.drop("sample").filter("size > 0"))
        first_row = F.min(F.struct(F.col("row.id").isNull(), "row")).alias("earliest")
        distinct_sets = rows.groupBy("digest", "checksum", "size").agg(first_row)
        sets = materialize(
            distinct_sets.withColumn("node", F.monotonically_increasing_id())
        )
        candidates = materialize(
            _filter_candidate_sets(sets, summaries, shingler.sampled, threshold)
        )

    candidate_texts = (
        split_by_bitmap_filter(texts, candidates, "row")[0]
        .join(candidates, "row")
        .dropDuplicates(["node"])
    )
    matrix = materialize(
        with_derived_columns(
            candidate_texts, F.col("text"), shingler.sets, "shingles array<long>"
        ).drop("row", "text")
    )
    return (
        rows,
        sets,
        matrix,
        Tiling(threshold, tile_rows, materialize).blocks(
            materialize(_assign_blocks(matrix, threshold, materialize))
        ),
    )


def _find_representatives(
    texts: DataFrame, words: int, threshold: Fraction, tile_rows: int
) -> DataFrame:
    """Return each distinct `row` that has words, with its set `size` and its component's representative as `leader`."""
    with scratch_tables() as materialize:
        rows, sets, matrix, blocks = _prepare_similarity_join(
            texts, words, threshold, tile_rows, materialize
        )
        labelled_sets = _add_component_labels(
            sets,
            _find_components(matrix, blocks, Tiling(threshold, tile_rows, materialize)),
        )
        with_representative = with_group_aggregates(
            labelled_sets, ["label"], "node", {"leader": (F.min, F.col("earliest"))}
        )
        representatives = materialize(
            with_representative.select(
                "digest", "checksum", F.col("leader.row").alias("leader")
            )
        )
        return stored(
            rows.distinct()
            .join(representatives, ["digest", "checksum"])
            .select("row", "size", "leader")
        )


@dataclass(frozen=True)
class _Shingler:
    words: int
    sampled: (
        Fraction  # fraction of the shingle hash space sampled for candidate filtering
    )

    def _of(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        tokens = Words.of(pc.ascii_lower(texts))
        ngram_hashes, offsets = hash_ngrams(
            hash_values(tokens.values), tokens.offsets, self.words
        )
        sorted_hashes = [
            np.sort(ngram_hashes[start:end].view(np.int64))
            for start, end in pairwise(offsets.tolist())
        ]
        return [
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            for hashes in sorted_hashes
        ]

    def _digests(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return a 128-bit digest of each set, as two longs."""
        return np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, sets)), "<i8"
        ).reshape(-1, 2)

    def describe(self, texts: pa.Array) -> list:
        """Return each set's size, digest and `sample`: its shingles in the sampled hash range, packed as bytes."""
        sets = self._of(texts)
        max_sampled_hash = min(int(self.sampled * 2**64), 2**64 - 1) - 2**63
        samples = [
            shingles[: shingles.searchsorted(max_sampled_hash, "right")].tobytes()
            for shingles in sets
        ]
        return [[len(shingles) for shingles in sets], *self._digests(sets).T, samples]

    def sets(self, texts: pa.Array) -> list:
        sets = self._of(texts)
        return [
            pa.ListArray.from_arrays(
                lengths_to_offsets([len(shingles) for shingles in sets]),
                np.concatenate(sets),
            )
        ]


def _get_sampled_entries(summaries: pa.StructArray) -> Entries:
    """Return the sampled shingles, each paired with the first 64 bits of its set's digest as the set key."""
    samples, digests = summaries.flatten()
    data, offsets = flatten_bytes(samples)
    return data.view(np.int64), np.repeat(digests.to_numpy(), np.diff(offsets) // 8)


def _max_unshared_shingles(share: Fraction) -> Column:
    """Return the maximum number of shingles a set can lose while retaining at least the fraction `share` of them."""
    return F.expr(
        f"size * {share.denominator - share.numerator} div {share.denominator}"
    )


def _filter_candidate_sets(
    sets: DataFrame,
    summaries: DataFrame,
    sample_fraction: Fraction,
    threshold: Fraction,
) -> DataFrame:
    """Return the sets not pruned by their sampled shingles, each with a `row` key for looking up its text."""
    expected_entries = int(sample_fraction * (sets.agg(F.sum("size")).first()[0] or 0))
    counts = count_unshared_columns(
        summaries.select("sample", "digest"), _get_sampled_entries, expected_entries
    )
    unshared_counts = counts.withColumnRenamed("holder", "digest")
    # Different sets can collide on this half of the digest. The count is then meaningless, so keep all of them.
    with_counts = sets.join(unshared_counts, "digest", "left").withColumn(
        "alike", F.count("*").over(Window.partitionBy("digest"))
    )
    is_candidate = (
        F.coalesce("unshared", F.lit(0)) <= _max_unshared_shingles(threshold)
    ) | (F.col("alike") > 1)
    return with_counts.filter(is_candidate).select(
        "node", "size", F.col("earliest.row").alias("row")
    )


def _assign_blocks(
    matrix: DataFrame, threshold: Fraction, materialize: Materializer
) -> DataFrame:
    """Assign nodes to blocks by prefix filtering, returning distinct (`block`, `node`, `size`) rows."""
    entries = matrix.select("node", "size", F.explode("shingles").alias("shingle"))
    frequency_agg = {"holders": (F.sum, F.lit(1))}
    shared_entries = with_group_aggregates(
        entries, ["shingle"], "node", frequency_agg, F.col("holders") > 1
    )
    # All sets use the same shingle order, rarest first, so shingles unique to a set take the lowest ranks.
    node_window = Window.partitionBy("node")
    rank = (
        F.col("size")
        - F.count("*").over(node_window)
        + F.row_number().over(node_window.orderBy("holders", "shingle"))
    )
    prefixes = materialize(
        shared_entries.select("node", "size", "shingle", rank.alias("place")).filter(
            _is_in_prefix(threshold)
        )
    )

    # The overlap covers more of the smaller set in a similar pair, so a shorter prefix of it has a common shingle.
    in_short_prefix = _is_in_prefix(2 * threshold / (1 + threshold))
    aggregates = {
        **frequency_agg,
        "block": (F.min, F.col("node")),
        "early": (F.max, in_short_prefix),
    }
    block_entries = with_group_aggregates(
        prefixes, ["shingle"], "node", aggregates, F.expr("holders > 1 AND early")
    )
    return block_entries.select("block", "node", "size").distinct()


def _is_in_prefix(share: Fraction) -> Column:
    return F.col("place") <= _max_unshared_shingles(share) + 1


def _per_tile(
    tiles: DataFrame,
    matrix: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    result: str,
) -> DataFrame:
    """Join tile rows to their `shingles` and apply `func` to each tile. `result` is the output schema."""
    with_shingles = tiles.join(matrix.drop("size"), "node")
    return with_shingles.groupBy("block", "across", "slice").applyInArrow(func, result)


def _compare_tile_rows(
    tile: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    shingles = tile["shingles"].combine_chunks()
    row_indices = offsets_to_parent_indices(
        lengths_to_offsets(pc.list_value_length(shingles).to_numpy())
    )
    return find_similar_rows(row_indices, shingles.flatten().to_numpy(), threshold)


def _find_components(matrix: DataFrame, blocks: DataFrame, tiling: Tiling) -> DataFrame:
    threshold = tiling.threshold
    materialize = tiling.store

    def find_tile_components(tile: pa.Table) -> pa.Table:
        candidates, _, adjacency = _compare_tile_rows(tile, threshold)
        nodes = tile["node"].to_numpy()[candidates]
        order = np.argsort(nodes)
        nodes = nodes[order]
        roots = nodes[label_components(adjacency[np.ix_(order, order)])]
        return pa.table(
            {"node": nodes[nodes != roots], "component": roots[nodes != roots]}
        )

    def compute_edges(tiles: DataFrame) -> DataFrame:
        return _per_tile(
            tiles, matrix, find_tile_components, "node long, component long"
        )

    components = connected_components(
        compute_edges(tiling.diagonal_tiles(blocks)), materialize
    )
    large_blocks = blocks.filter("slices > 1")
    if (
        large_blocks.isEmpty()
        or (
            remaining_tiles := materialize(
                tiling.remaining_tiles(_add_component_labels(large_blocks, components))
            )
        ).isEmpty()
    ):
        return components
    return connected_components(
        components.union(compute_edges(remaining_tiles)), materialize
    )


def _add_component_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's component as `label`, defaulting to the node's own id."""
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("label", F.coalesce("component", "node")).drop("component")
