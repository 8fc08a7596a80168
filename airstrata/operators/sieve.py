"""Bloom filter that drops non-matching rows before a join's shuffle, when the join keys are too many to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType, TimestampType

from airstrata.functions.columns import quoted

# Eight bits per key give a false positive rate of about 4%.
_KEYS_PER_WORD = 8

# Caps the broadcast at about 50 MB. Additional keys share these words until the filter is saturated.
_MOST_WORDS = 1 << 22
_MAX_KEYS = 32 * _MOST_WORDS

_WORDS_PER_BLOCK = 64


def apply_bloom_filter(
    rows: DataFrame, key: Sequence[str], keys_df: DataFrame, key_count: int
) -> DataFrame:
    """Return the rows whose `key` is in `keys_df`, plus some false positives, so an exact join must follow.

    The keys are broadcast as a Bloom filter of bounded size, and `rows` is not shuffled. `key_count` only sizes the
    filter. All rows are returned if there are too many keys, or if equal keys might hash differently.
    """
    probe_cols = [quoted(name) for name in key]
    build_cols = [quoted(name) for name in keys_df.columns]
    if key_count > _MAX_KEYS or not _are_hash_compatible(
        rows.select(probe_cols), keys_df
    ):
        return rows
    words = min(key_count // _KEYS_PER_WORD + 1, _MOST_WORDS)

    block, word, bitmask = _place(build_cols, words)
    bloom_filter_df = (
        keys_df.groupBy(block.alias("_sieve_block"), word.alias("_word"))
        .agg(F.bit_or(bitmask).alias("_bits"))
        .groupBy("_sieve_block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias(
                "_sieve_words"
            )
        )
    )
    block, word, bitmask = _place(probe_cols, words)
    might_contain = (
        F.try_element_at("_sieve_words", word).bitwiseAND(bitmask) == bitmask
    )
    return rows.join(
        F.broadcast(bloom_filter_df),
        (block == F.col("_sieve_block")) & might_contain,
        "left_semi",
    )


def _place(key: Sequence[str], words: int) -> tuple[Column, Column, Column]:
    """Return a key's block, its word within the block, and its three-bit mask, from separate parts of one hash."""
    hash_sql = f"xxhash64({', '.join(key)})"
    index_sql = f"shiftrightunsigned({hash_sql}, 18) % {words}"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    return (
        F.expr(f"{index_sql} div {_WORDS_PER_BLOCK}"),
        F.expr(f"int({index_sql} % {_WORDS_PER_BLOCK})"),
        F.expr(mask_sql),
    )


def _are_hash_compatible(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Return whether equal join keys are guaranteed to hash equally, which type coercion or collations can break."""
    left_types = [field.dataType for field in left_df.schema]
    safe_types = (StringType(), DateType(), TimestampType())
    types_match = left_types == [field.dataType for field in right_df.schema]
    return types_match and all(
        dtype in safe_types or isinstance(dtype, IntegralType) for dtype in left_types
    )
