"""A quality classifier: logistic regression over hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013).

The features are word n-grams, word-shape n-grams (which detect low-quality patterns in unseen words), and one feature
each for the text's binned length and repetitiveness.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.llm.arrays import (
    Words,
    hash_values,
    splitmix64,
    hash_ngrams,
    offsets_to_parent_indices,
    iter_batches,
    get_word_shapes,
    iter_text_windows,
)
from airstrata.llm.frames import (
    named,
    scratch_tables,
    sanitize_text,
    with_derived_columns,
)

_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
_REPETITION_BINS = 10
_SUMMARY_FEATURE_VALUE = 0.3


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: the learning rate's scale and offset, and the L1 and L2 regularisation strengths."""

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 1.0

    def weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss. The L1 penalty makes most exactly 0."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, buckets: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update both rows of `state` in place with one example. Its `buckets` must be distinct."""
        z, grad_sq_sum = state[:, buckets]
        weights = self.weights(z, grad_sq_sum)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_sq_sum = grad_sq_sum + gradient**2
        state[:, buckets] = (
            z
            + gradient
            - (np.sqrt(new_sq_sum) - np.sqrt(grad_sq_sum)) / self.alpha * weights,
            new_sq_sum,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_examples: int = 20_000,
    examples_per_shard: int = 5000,
    epochs: int = 3,
    ftrl: FtrlParams = FtrlParams(),
) -> np.ndarray:
    """Train on the full texts of at most `max_examples` labelled ids, sampled by hash, and return the weights.

    Each epoch trains on shards of about `examples_per_shard` examples in parallel and averages their states, so the
    shard size affects the weights. If it is at least `max_examples`, there is one shard and training is sequential.

    Null ids and labels other than 0 and 1 are ignored. Duplicate ids use their mean label and lexicographically
    smallest text. If there are no examples, all weights are 0 and every text scores 0.5.
    """
    labels_df = labels.select(
        named(id_column).alias("id"), named(label_column).cast("double").alias("label")
    )
    mean_labels = (
        labels_df.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    texts = docs.select(
        named(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    state = np.zeros((2, _NUM_BUCKETS))
    with scratch_tables() as materialize:
        sampled = F.broadcast(
            materialize(mean_labels.orderBy(F.xxhash64("id"), "id").limit(max_examples))
        )
        examples = materialize(
            texts.join(sampled, "id")
            .groupBy("id", "label")
            .agg(F.min("text").alias("text"))
        )
        n_shards = -(-examples.count() // examples_per_shard)
        for epoch in range(epochs if n_shards else 0):
            shuffle_key = F.xxhash64(F.lit(epoch), "id")
            sharded = examples.repartitionById(
                n_shards, F.pmod(shuffle_key, F.lit(n_shards)).cast("int")
            )
            state = _train_epoch(
                sharded.sortWithinPartitions(shuffle_key, "id"), state, ftrl
            )
    return ftrl.weights(*state).astype(np.float32)


def score_quality(
    docs: DataFrame,
    weights: np.ndarray,
    *,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add `score` (the probability of label 1 given the full text) and `predicted` (1 if `score >= threshold`, else 0).

    Null and empty texts are scored as having no words. N-grams in long texts are counted one window at a time.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        buckets, values, offsets = features(texts)
        scores = _sigmoid(
            np.add.reduceat(broadcast_weights.value[buckets] * values, offsets[:-1])
        )
        return [scores, (scores >= threshold).astype(np.int32)]

    return with_derived_columns(
        docs, sanitize_text(text_column), score_batch, "score double, predicted int"
    )


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts' features in CSR format: bucket indices, values and row offsets. No row is empty.

    An n-gram's value is the square root of its relative frequency among n-grams of the same type, so that all rows
    have a similar norm.
    """
    ngram_counts, n_words = _count_ngrams(texts)
    all_rows = np.arange(len(texts))
    key_arrays = []
    value_arrays = []
    for keys, counts in ngram_counts:
        row_indices = keys >> _BUCKET_BITS
        totals = np.bincount(row_indices, counts, len(texts))
        key_arrays.append(keys)
        value_arrays.append(np.sqrt(counts / totals[row_indices]))
        distinct_ratio = np.bincount(row_indices, minlength=len(texts)) / np.maximum(
            totals, 1
        )
    for feature_id, summary in enumerate(
        [0 * all_rows, np.log2(1 + n_words), distinct_ratio * _REPETITION_BINS], start=1
    ):
        key_arrays.append(
            _to_feature_keys(
                all_rows,
                splitmix64(summary.astype(np.uint64) + np.uint64(feature_id << 32)),
            )
        )
        value_arrays.append(np.full(len(texts), _SUMMARY_FEATURE_VALUE))

    keys, inverse = np.unique(np.concatenate(key_arrays), return_inverse=True)
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * _NUM_BUCKETS)
    return (
        keys % _NUM_BUCKETS,
        np.bincount(inverse, np.concatenate(value_arrays)),
        offsets,
    )


def _to_feature_keys(row_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return row_indices * _NUM_BUCKETS + (hashes % _NUM_BUCKETS).astype(np.int64)


def _count_ngrams(
    texts: pa.Array,
) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Return feature keys and counts for the unigrams and bigrams of shapes and words, plus each text's word count."""
    ngram_counts = {}
    n_words = 0
    last_word_hashes = np.empty((2, 0), np.uint64)
    for window in iter_text_windows(texts, _find_last_word_start):
        words = Words.of(window)
        encoded = words.values.dictionary_encode()
        vocab_hashes = np.stack(
            [
                ~hash_values(get_word_shapes(encoded.dictionary)),
                hash_values(encoded.dictionary),
            ]
        )
        token_hashes = vocab_hashes.take(encoded.indices.to_numpy(), axis=1)
        for token_type, n in product((0, 1), (1, 2)):
            carryover = last_word_hashes[token_type, : n - 1]
            token_offsets = np.append(0, words.offsets[1:] + len(carryover))
            ngrams, offsets = hash_ngrams(
                np.append(carryover, token_hashes[token_type]), token_offsets, n
            )
            key_counts = np.unique(
                _to_feature_keys(offsets_to_parent_indices(offsets), ngrams),
                return_counts=True,
            )
            if (token_type, n) in ngram_counts:
                keys, counts = map(np.append, ngram_counts[token_type, n], key_counts)
                keys, inverse = np.unique(keys, return_inverse=True)
                key_counts = keys, np.bincount(inverse, counts)
            ngram_counts[token_type, n] = key_counts
        n_words = n_words + np.diff(words.offsets)
        last_word_hashes = token_hashes[:, -1:]
    return list(ngram_counts.values()), n_words


def _find_last_word_start(text: pa.Array) -> int:
    """Return the start offset of the last word, which may be truncated, or 0 if fewer than two words precede it."""
    return int(Words.of(text).starts[2:].max(initial=0))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _train_epoch(shards: DataFrame, state: np.ndarray, ftrl: FtrlParams) -> np.ndarray:
    """Train on each partition independently, starting from `state`, and return the mean of the resulting states."""
    broadcast_state = shards.sparkSession.sparkContext.broadcast(state)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = broadcast_state.value.copy()
        for batch in batches:
            labels = iter(batch["label"].to_pylist())
            for texts in iter_batches(batch["text"]):
                buckets, values, offsets = features(texts)
                for start, end in pairwise(offsets.tolist()):
                    ftrl.learn(
                        local_state, buckets[start:end], values[start:end], next(labels)
                    )
        yield pa.record_batch({"state": [local_state.astype(np.float32).tobytes()]})

    states = [
        np.frombuffer(row.state, np.float32)
        for row in shards.mapInArrow(train_shard, "state binary").collect()
    ]
    broadcast_state.destroy()
    return np.mean(states, axis=0, dtype=np.float64).reshape(state.shape)
