"""Corpus pipeline: language filtering, exact and near deduplication, source mixing, and BPE tokenization.

Every stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last return
rows of `docs` with the input schema. Empty input yields empty output, and very long texts are never truncated.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airstrata.llm import bpe, jaccard
from airstrata.llm.exact_dedup import mark_duplicates
from airstrata.llm.frames import stored, sanitize_text, with_row_index
from airstrata.llm.language import fit_language_model, identify_languages
from airstrata.llm.mixing import mix_sources
from airstrata.llm.queries import MIXTURE_PARAMS, read_table, load_standard_vocabulary

_INPUT_COLUMNS = ("doc_id", "text", "lang", "source")


def _apply_selection(
    docs: DataFrame, select_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `select_fn` and restore the input schema. Pass-through columns are aliased to avoid name collisions."""
    aliases = [
        name if name in _INPUT_COLUMNS else f"passenger_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return select_fn(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or have an ambiguous language. The model is trained on `lang`.

    Rows without a `lang` label can still be kept. If no row is labeled, the model cannot be trained to detect
    ambiguity, so a warning is issued and every text containing a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        warnings.warn(
            "no text has a `lang` to learn from, so none is dropped for its language",
            stacklevel=2,
        )
        return docs.filter(sanitize_text("text").rlike(r"\p{L}"))
    return _apply_selection(
        docs, lambda df: identify_languages(df, model).filter("NOT ambiguous")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id."""
    return _apply_selection(docs, lambda df: mark_duplicates(df).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents by Jaccard similarity (five-word shingles, threshold 0.8) and keep the smallest id in each.

    Texts without words are kept, as are duplicates of a kept row, which the previous stage removes.
    """
    return jaccard.drop_near_duplicates(docs, words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the word count. Null counts as a separate source.

    Rows are returned in training order: by epoch, with blocks shuffled across all sources.
    """
    return _apply_selection(
        docs, lambda df: mix_sources(df, **MIXTURE_PARAMS).orderBy("epoch", "position")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as packed 32-bit token ids and report whether it round-trips. Null texts yield no tokens.

    `sequence` is the row index in storage order, so that a data loader can reproduce the mixture's ordering.
    """
    indexed_df = with_row_index(docs.select(*_INPUT_COLUMNS), "sequence")
    encoded_df = bpe.encode(
        indexed_df, load_standard_vocabulary(), packed=True, offsets=False, verify=True
    )
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", "round_trip", "sequence"
    )


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
