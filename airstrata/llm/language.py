"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a binary codeword. Each bit splits the languages in two, and is predicted by a naive Bayes classifier
over hashed character n-grams. Decoding is loss-weighted (Escalera et al., 2010): a text's distance from a codeword is
the classifiers' exponential loss against its bits, each weighted by how reliable that classifier is for that language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstrata.llm.arrays import (
    code_points,
    to_numpy_mask,
    map_code_points,
    iter_batches,
    iter_text_windows,
)
from airstrata.llm.frames import (
    Materializer,
    named,
    scratch_tables,
    split_by_bitmap_filter,
    sanitize_text,
    with_derived_columns,
)

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 18
_BUCKETS_PER_TASK = 1 << 10
_MAX_EXHAUSTIVE_LANGUAGES = 5
_MAX_CODE_BITS = 63
# Probability mass spread uniformly over the buckets, to cover n-grams unseen in a language's training sample.
_SMOOTHING = 0.01
# Pseudocount of neutral n-grams added when averaging log-likelihood ratios, so very short texts get low confidence.
_PRIOR_NGRAM_COUNT = 8


def build_codewords(num_languages: int) -> np.ndarray:
    """Build the code matrix: one row per language, with at most 63 entries of +1 or -1.

    A small number of languages gets an exhaustive code. Up to 64 get a Hadamard code, whose codewords differ in over
    half their bits. Beyond that it is extended to a Reed-Muller code, with a Hamming distance of at least 16 for up to
    two million languages.
    """
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return 1 - 2 * ((splits >> np.arange(num_languages)[:, None]) & 1)
    index_bits = (num_languages - 1).bit_length()
    points = np.arange(1, min(2**index_bits, _MAX_CODE_BITS + 1))
    monomials = points[np.argsort(np.bitwise_count(points), kind="stable")][
        :index_bits, None
    ]
    coefficients = (np.arange(num_languages)[:, None] >> np.arange(index_bits)) & 1
    return 1 - 2 * (coefficients @ (points & monomials == monomials) % 2)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    code: np.ndarray  # shape (languages, bits)
    log_ratios: np.ndarray  # shape (bits, n-gram buckets)
    reliability: np.ndarray  # shape (languages, bits); each row sums to 1


def fit_language_model(
    labelled: DataFrame,
    *,
    text_column: str = "text",
    label_column: str = "lang",
    texts_per_language: int = 2000,
) -> LanguageModel:
    """Train a model on at most `texts_per_language` distinct, untruncated texts per language, sampled by hash.

    Rows with a null label or no letters are ignored; if no rows remain, the model has no languages. Any number of
    languages is supported: the model takes 1 MB per code bit (63 MB at most) plus 1 KB per language.
    """
    rows = labelled.select(
        named(label_column).cast("string").alias("lang"),
        sanitize_text(text_column).alias("text"),
    )
    rows = rows.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    with scratch_tables() as materialize:
        text_hashes = materialize(
            rows.select("lang", F.xxhash64("text").alias("draw")).distinct()
        )
        text_counts = dict(sorted(text_hashes.groupBy("lang").count().collect()))
        languages = tuple(text_counts)
        code = build_codewords(len(languages))
        uniform_reliability = np.full(code.shape, 1 / max(1, code.shape[1]))
        if len(languages) < 2:
            return LanguageModel(
                languages,
                code,
                np.empty((0, 1 << _BUCKET_BITS), np.float32),
                uniform_reliability,
            )

        sampled_hashes = materialize(
            _sample_per_language(text_hashes, text_counts, texts_per_language)
        )
        sampled_rows = split_by_bitmap_filter(
            rows.withColumn("draw", F.xxhash64("text")), sampled_hashes, "draw"
        )[0].join(sampled_hashes, ["lang", "draw"])
        sample = materialize(
            sampled_rows.dropDuplicates(["language", "draw"]).select("language", "text")
        )
        model = LanguageModel(
            languages,
            code,
            _fit_log_ratios(sample, code, materialize),
            uniform_reliability,
        )
        return replace(model, reliability=_estimate_bit_reliability(sample, model))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_column: str = "text",
    min_score: float = 0.1,
) -> DataFrame:
    """Add `lang_pred`, `score` and `ambiguous` to every row, based only on that row's full text.

    `score`, from 0 to 1, is the relative margin between the nearest and second-nearest codewords. Texts scoring below
    `min_score` are ambiguous, which is typical of very short, mixed-language and unknown-language texts. Ties go to
    the language that sorts first. A text that is null or has no letters is `und` and ambiguous with score 0, as is
    every text if the model has no languages. Long texts are scored by accumulating over windows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.code, model.log_ratios, model.reliability)
    )
    labels = np.array([*model.languages, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> list[np.ndarray]:
        code, log_ratios, reliability = broadcast_model.value
        margins, has_letters = _compute_margins(texts, log_ratios)
        distances = (
            np.exp(-margins) @ (reliability * (code > 0)).T
            + np.exp(margins) @ (reliability * (code < 0)).T
        )
        is_classifiable = has_letters & (len(code) > 0)
        nearest = np.zeros(len(texts), np.int64)
        score = np.ones(len(texts))
        if len(code) > 1:
            sorted_distances = np.sort(distances, axis=1)
            nearest = distances.argmin(axis=1)
            score = 1 - sorted_distances[:, 0] / sorted_distances[:, 1]
        score = np.where(is_classifiable, score, 0)
        return [
            labels[np.where(is_classifiable, nearest, -1)],
            score,
            ~is_classifiable | (score < min_score),
        ]

    return with_derived_columns(
        docs,
        sanitize_text(text_column),
        predict_batch,
        "lang_pred string, score double, ambiguous boolean",
    )


def _sample_per_language(
    text_hashes: DataFrame, text_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Return each language's index and its `sample_size` smallest hashes. A prefilter leaves about twice that to rank."""
    columns = {
        "lang": [*text_counts],
        "language": range(len(text_counts)),
        "share": 2 * sample_size / np.array([*text_counts.values()]),
    }
    sampling_rates = text_hashes.sparkSession.createDataFrame(pa.table(columns))
    prefiltered = text_hashes.join(sampling_rates, "lang").filter(
        F.col("draw") / 2.0**64 + 0.5 <= F.col("share")
    )
    rank = F.row_number().over(Window.partitionBy("language").orderBy("draw"))
    return (
        prefiltered.withColumn("place", rank)
        .filter(F.col("place") <= sample_size)
        .select("lang", "language", "draw")
    )


def _iter_ngram_buckets(
    texts: pa.Array,
) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
    """Yield the hash bucket at every position for each n-gram length, a letter mask, and the texts' start offsets.

    N-grams stay within a word and may include its boundaries. Bucket 0 means no n-gram. A long text is processed in
    windows, and each window's last characters are carried over to the next because their n-grams extend into it.
    """
    left_pad, right_pad, separator = (
        pa.scalar(" " * num_spaces, texts.type)
        for num_spaces in (1, _MAX_NGRAM_LENGTH, 0)
    )
    symbols = np.empty(0, np.uint32)
    for window in iter_text_windows(
        pc.binary_join_element_wise(left_pad, texts, right_pad, separator)
    ):
        codes, offsets = code_points(window)
        normalised = map_code_points(
            codes,
            lambda chars: code_points(pc.utf8_lower(chars))[0]
            * to_numpy_mask(pc.utf8_is_alpha(chars)),
        )
        symbols = np.concatenate([symbols[1 - _MAX_NGRAM_LENGTH :], normalised])
        shifted = np.lib.stride_tricks.sliding_window_view(
            symbols, len(symbols) + 1 - _MAX_NGRAM_LENGTH
        )
        is_letter = shifted[0] > 0
        buckets = []
        hash_state = np.zeros(len(is_letter), np.uint32)
        within_word = np.ones(len(is_letter), bool)
        for length, last_symbols in enumerate(shifted, start=1):
            hash_state = (
                hash_state ^ (hash_state >> 15) ^ (last_symbols + np.uint32(1))
            ) * np.uint32(0x9E3779B1)
            if length > 2:
                within_word &= shifted[length - 2] > 0
            is_valid = within_word if length > 2 else is_letter | (last_symbols > 0)
            buckets.append(
                ((hash_state >> (32 - _BUCKET_BITS)) * is_valid).astype(np.intp)
            )
        yield buckets, is_letter, offsets[:-1]


def _compute_margins(
    texts: pa.Array, log_ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mean log-likelihood ratio per n-gram for every bit, and whether the text has any letters."""
    log_ratio_sums = np.zeros((len(texts), len(log_ratios)))
    letter_counts = np.zeros(len(texts), np.int64)
    for buckets, is_letter, starts in _iter_ngram_buckets(texts):
        for bit, weights in enumerate(log_ratios):
            log_ratio_sums[:, bit] += np.add.reduceat(
                sum(weights.take(indices) for indices in buckets), starts
            )
        letter_counts += np.add.reduceat(is_letter, starts, dtype=np.int64)
    return (
        log_ratio_sums
        / (_MAX_NGRAM_LENGTH * letter_counts + _PRIOR_NGRAM_COUNT)[:, None],
        letter_counts > 0,
    )


def _fit_log_ratios(
    sample: DataFrame, code: np.ndarray, materialize: Materializer
) -> np.ndarray:
    """Fit each bit's log-likelihood ratios on the executors, modelling each class as a uniform mixture of languages."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["language"].unique():
                counts = np.zeros(1 << _BUCKET_BITS, np.int64)
                for texts in iter_batches(
                    batch["text"].filter(pc.equal(batch["language"], language))
                ):
                    for buckets, _, _ in _iter_ngram_buckets(texts):
                        counts += np.bincount(
                            np.concatenate(buckets), minlength=len(counts)
                        )
                seen_buckets = np.flatnonzero(counts[1:]) + 1
                yield pa.record_batch(
                    {
                        "language": pa.repeat(language, len(seen_buckets)),
                        "bucket": seen_buckets,
                        "n": counts[seen_buckets],
                    }
                )

    partial_counts = sample.mapInArrow(
        count_ngrams, "language long, bucket long, n long"
    )
    counts = materialize(
        partial_counts.groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    )
    totals = np.bincount(
        *map(np.asarray, counts.groupBy("language").sum("n").toArrow().columns),
        len(code),
    )
    mixture_weights = [(code == sign) / (code == sign).sum(axis=0) for sign in (1, -1)]

    def compute_log_ratios(rows: pa.Table) -> pa.Table:
        language, (buckets, bucket_indices) = rows["language"].to_numpy(), np.unique(
            rows["bucket"], return_inverse=True
        )
        probabilities = np.full(
            (len(buckets), len(code)), _SMOOTHING / (1 << _BUCKET_BITS)
        )
        probabilities[bucket_indices, language] += (
            rows["n"].to_numpy() / totals[language]
        )
        ratios = np.log(
            probabilities @ mixture_weights[0] / (probabilities @ mixture_weights[1])
        ).astype(np.float32)
        return pa.table({"buckets": [buckets.tobytes()], "ratios": [ratios.tobytes()]})

    bucket_ranges = counts.withColumn(
        "range", F.floor(F.col("bucket") / _BUCKETS_PER_TASK)
    ).groupBy("range")
    log_ratios = np.zeros((code.shape[1], 1 << _BUCKET_BITS), np.float32)
    for buckets, ratios in bucket_ranges.applyInArrow(
        compute_log_ratios, "buckets binary, ratios binary"
    ).collect():
        log_ratios.T[np.frombuffer(buckets, np.int64)] = np.frombuffer(
            ratios, np.float32
        ).reshape(-1, len(log_ratios))
    return log_ratios


def _estimate_bit_reliability(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """Return each bit classifier's accuracy on each language's texts, Laplace-smoothed and normalised per language."""
    broadcast_log_ratios = sample.sparkSession.sparkContext.broadcast(model.log_ratios)

    def predict_bits(texts: pa.Array) -> list:
        return [(_compute_margins(texts, broadcast_log_ratios.value)[0] > 0).tolist()]

    predictions = with_derived_columns(
        sample, F.col("text"), predict_bits, "signs array<boolean>"
    )
    bits = predictions.select(
        "language", F.posexplode("signs").alias("bit", "positive")
    )
    bit_counts = bits.groupBy("language", "bit").agg(
        F.count_if("positive"), F.count("*")
    )
    accuracy = np.full(model.code.shape, 0.5)
    for language, bit, num_positive, num_texts in bit_counts.collect():
        accuracy[language, bit] = (
            (
                num_positive
                if model.code[language, bit] > 0
                else num_texts - num_positive
            )
            + 1
        ) / (num_texts + 2)
    return accuracy / accuracy.sum(axis=1, keepdims=True)
