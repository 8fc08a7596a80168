"""Fill-in-the-middle (FIM) transformation (Bavarian et al., 2022): split a text in three and move the middle last.

Tasks index each text's unit boundaries in a `roaring.RoaringBitmap` and select two split points by rank. Only the split
points are returned from Python; built-in Spark functions assemble the output and restore the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.llm.arrays import unflatten_bytes, flatten_bytes
from airstrata.llm.frames import (
    named,
    make_unique_column_name,
    sanitize_text,
    with_derived_columns,
)
from airstrata.llm.roaring import CHUNK_SIZE, RoaringBitmap

UNITS = ("token", "character", "line")

_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that precede the prefix, suffix and middle.

    No sentinel may contain another or end with the start of any sentinel, so concatenation cannot form a spurious one.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        tokens = astuple(self)
        proper_suffixes = [
            token[start:] for token in tokens for start in range(1, len(token))
        ]
        if any(a in b for a, b in permutations(tokens, 2)) or any(
            a.startswith(b) for a, b in product(tokens, proper_suffixes)
        ):
            raise ValueError(f"these sentinels could be confused: {tokens}")


def fill_in_middle(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    unit: str = "token",
    percent: int = 90,
    suffix_first_percent: int = 20,
    sentinels: Sentinels = Sentinels(),
    seed: int = 1,
) -> DataFrame:
    """Add `n_units`, `form`, `prefix_chars`, `middle_chars` and the transformed text, `output`, to every row.

    A `token` is a run of ASCII letters or any other single code point; a `line` includes its line feed. The SHA-256 of
    `seed:id` supplies four 32-bit random values. Two choose the split points among all unit boundaries, including both
    ends, so a segment may be empty. The third samples `percent` of the texts to transform, and the fourth assigns
    `suffix_first_percent` of those the form `spm` (suffix, prefix, middle) and the others `psm`. Unsampled texts are
    `plain`: unchanged, with null lengths.

    A text that is null, empty or contains a sentinel is always plain, and null text becomes an empty string. A null id
    is hashed as an empty string, and duplicate rows get identical results. Lengths are in code points. No shuffle is
    needed, and the boundary index of a long text uses at most about one bit per byte.
    """
    if (
        unit not in UNITS
        or not 0 <= percent <= 100
        or not 0 <= suffix_first_percent <= 100
    ):
        raise ValueError(
            f"unit must be one of {UNITS}, and the percentages between 0 and 100"
        )
    sanitized_col = make_unique_column_name(docs, "text")
    digest_col = make_unique_column_name(docs, "digest")
    seeded_id = F.concat(
        F.lit(f"{seed}:"), F.coalesce(named(id_column).cast("string"), F.lit(""))
    )
    prepared_df = docs.withColumns(
        {sanitized_col: sanitize_text(text_column), digest_col: F.sha2(seeded_id, 256)}
    )
    text = F.col(sanitized_col)
    random_values = [
        F.conv(F.substring(digest_col, 8 * i + 1, 8), 16, 10).cast("long")
        for i in range(4)
    ]
    split_points_df = with_derived_columns(
        prepared_df,
        F.struct(text, *random_values[:2]),
        lambda chunk: _choose_split_points(*chunk.flatten(), unit),
        "n_units long, prefix_chars long, middle_chars long",
    )

    is_plain = (text == "") | (random_values[2] % 100 >= percent)
    for sentinel in astuple(sentinels):
        is_plain |= text.contains(sentinel)
    form = (
        F.when(is_plain, "plain")
        .when(random_values[3] % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    lengths = {
        name: F.when(F.col("form") != "plain", F.col(name))
        for name in ("prefix_chars", "middle_chars")
    }
    transformed_df = split_points_df.withColumn("form", form).withColumns(
        {"output": _format_infill_text(text, sentinels), **lengths}
    )
    return transformed_df.drop(sanitized_col, digest_col)


def restore_original_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from the output of `fill_in_middle`."""
    head, middle = (
        F.substring_index(output, sentinels.middle, side) for side in (1, -1)
    )

    def extract_segment(start_sentinel: str, end_sentinel: str) -> Column:
        return F.substring_index(
            F.substring_index(head, start_sentinel, -1), end_sentinel, 1
        )

    prefix = extract_segment(sentinels.prefix, sentinels.suffix)
    suffix = extract_segment(sentinels.suffix, sentinels.prefix)
    return F.when(form == "plain", output).otherwise(F.concat(prefix, middle, suffix))


def _format_infill_text(text: Column, sentinels: Sentinels) -> Column:
    prefix_length = F.col("prefix_chars").cast("int")
    middle_length = F.col("middle_chars").cast("int")
    prefix = [F.lit(sentinels.prefix), F.left(text, prefix_length)]
    middle = [F.lit(sentinels.middle), F.substr(text, prefix_length + 1, middle_length)]
    suffix = [
        F.lit(sentinels.suffix),
        F.substr(text, prefix_length + middle_length + 1),
    ]
    return (
        F.when(F.col("form") == "psm", F.concat(*prefix, *suffix, *middle))
        .when(F.col("form") == "spm", F.concat(*suffix, *prefix, *middle))
        .otherwise(text)
    )


def _choose_split_points(
    texts: pa.Array, first_random: pa.Array, second_random: pa.Array, unit: str
) -> list[np.ndarray]:
    """Return each text's unit count and the lengths of its prefix and middle in code points."""
    data, offsets = flatten_bytes(texts)
    boundaries = RoaringBitmap(_iter_unit_starts(data, offsets, unit))
    ranks = boundaries.rank(offsets)
    unit_counts = np.diff(ranks)
    split_indices = (
        np.column_stack(
            [
                np.zeros_like(unit_counts),
                first_random.to_numpy(),
                second_random.to_numpy(),
            ]
        )
        % (unit_counts + 1)[:, None]
    )
    segment_starts = boundaries.select(
        (ranks[:-1, None] + np.sort(split_indices, axis=1)).ravel()
    )
    lengths = pc.utf8_length(
        unflatten_bytes(data, np.append(segment_starts, len(data))).view(
            pa.large_string()
        )
    ).to_numpy()
    return [unit_counts, lengths[0::3], lengths[1::3]]


def _iter_unit_starts(
    data: np.ndarray, offsets: np.ndarray, unit: str
) -> Iterator[np.ndarray]:
    """Yield one boolean mask per chunk of the concatenated texts, marking unit starts and the end of the last text."""
    for chunk_start in range(0, len(data) + 1, CHUNK_SIZE):
        padding = (int(chunk_start == 0), int(chunk_start + CHUNK_SIZE > len(data)))
        window = np.pad(
            data[max(chunk_start - 1, 0) : chunk_start + CHUNK_SIZE], padding
        )
        is_unit_start = (
            window[:-1] == ord("\n") if unit == "line" else (window[1:] & 0xC0) != 0x80
        )
        if unit == "token":
            is_letter = _IS_LETTER.take(window)
            is_unit_start &= ~(is_letter[:-1] & is_letter[1:])
        is_unit_start[
            offsets[(offsets >= chunk_start) & (offsets < chunk_start + CHUNK_SIZE)]
            - chunk_start
        ] = True
        yield is_unit_start
