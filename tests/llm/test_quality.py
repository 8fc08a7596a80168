import math
import re
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from airstrata.llm import arrays, queries
from airstrata.llm.quality import FtrlParams, features, fit_quality_model, score_quality
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents_df,
    long_texts,
    measure_peak_memory_mb,
    random_text,
    spark_hash,
    table,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def text_of(number):
    """Return a high-quality text for odd numbers, and one containing a spam phrase for even numbers.

    Both classes use the same words in a different order, so only bigram features can separate them.
    """
    phrase = " buy it now and " if number % 2 else " buy now and it "
    return phrase.join(random_text(number * 10 + part, 4) for part in range(5))


def scores(spark, weights, texts, **options):
    return (
        score_quality(make_documents_df(spark, texts), weights, **options)
        .orderBy("doc_id")
        .collect()
    )


def test_ftrl_updates_match_published_algorithm():
    ftrl = FtrlParams(alpha=0.3, beta=1, l1=0.2, l2=0.5)
    state = np.zeros((2, 3))
    z, n = [0.0] * 3, [0.0] * 3
    for x, y in [((1, 2, 0.01), 1), ((0.5, -1, 0.01), 0), ((2, 1, 0.01), 1)] * 3:
        w = [
            (
                -(a - math.copysign(0.2, a)) / ((1 + b**0.5) / 0.3 + 0.5)
                if abs(a) > 0.2
                else 0
            )
            for a, b in zip(z, n)
        ]
        error = 1 / (1 + math.exp(-sum(a * b for a, b in zip(w, x)))) - y
        for i in range(3):
            g = error * x[i]
            z[i] += g - ((n[i] + g * g) ** 0.5 - n[i] ** 0.5) / 0.3 * w[i]
            n[i] += g * g
        ftrl.learn(state, np.arange(3), np.array(x), y)
    assert np.allclose(state, [z, n]) and ftrl.weights(*state)[2] == 0


def test_features_are_independent_of_other_texts_in_batch():
    batched = features(pa.array(["one two", "", "Three 4 four four", "x"]))
    single = features(pa.array(["Three 4 four four"]))
    start, end = batched[2][2:4]
    assert (batched[0][start:end] == single[0]).all() and np.allclose(
        batched[1][start:end], single[1]
    )


def mix_hash(value):
    return int(arrays.splitmix64(np.array([value], np.uint64))[0])


def reference_features(text):
    words = text.encode().split()
    feature_values = Counter()
    word_shapes = [
        re.sub(
            b"[0-9]",
            b"9",
            re.sub(b"[a-z\x80-\xff]", b"a", re.sub(b"[A-Z]", b"A", word)),
        )
        for word in words
    ]
    shape_hashes = [
        2**64 - 1 - xxh3_64_intdigest(re.sub(rb"(.)\1+", rb"\1", shape))
        for shape in word_shapes
    ]
    for hashes in (shape_hashes, [xxh3_64_intdigest(word) for word in words]):
        for n in (1, 2):
            ngrams = [
                hashes[i : i + n] for i in range(max(len(hashes) - n + 1, bool(hashes)))
            ]
            counts = Counter(
                reduce(lambda acc, x: mix_hash(acc ^ x), ngram, n) % 2**18
                for ngram in ngrams
            )
            feature_values.update(
                {
                    bucket: math.sqrt(count / len(ngrams))
                    for bucket, count in counts.items()
                }
            )
    for stat_id, stat in enumerate(
        [0, math.log2(1 + len(words)), len(counts) / max(len(ngrams), 1) * 10], start=1
    ):
        feature_values[mix_hash(int(stat) + (stat_id << 32)) % 2**18] += 0.3
    return feature_values


def test_training_and_scoring_match_reference(spark):
    texts = [*map(text_of, range(12)), "", "One", "A1 b2 A1 b2 Éé!!\n"]
    z, n = Counter(), Counter()

    def compute_weight(bucket):
        thresholded_z = math.copysign(max(abs(z[bucket]) - 0.05, 0), z[bucket])
        return -thresholded_z / ((0.1 + math.sqrt(n[bucket])) / 0.5 + 1)

    def score(text):
        return 1 / (
            1
            + math.exp(
                -sum(
                    compute_weight(bucket) * value
                    for bucket, value in reference_features(text).items()
                )
            )
        )

    for epoch in range(3):
        for number in sorted(
            range(len(texts)),
            key=lambda number: spark_hash(np.int32(epoch), np.int64(number)),
        ):
            error = score(texts[number]) - number % 2
            for bucket, value in reference_features(texts[number]).items():
                updated_n = n[bucket] + (error * value) ** 2
                z[bucket] += error * value - (
                    math.sqrt(updated_n) - math.sqrt(n[bucket])
                ) / 0.5 * compute_weight(bucket)
                n[bucket] = updated_n

    labels = spark.createDataFrame(
        [(number, number % 2) for number in range(len(texts))], LABELS_SCHEMA
    )
    actual = scores(
        spark,
        fit_quality_model(make_documents_df(spark, texts), labels),
        [*texts, text_of(99)],
    )
    assert [row.score for row in actual] == pytest.approx(
        [*map(score, [*texts, text_of(99)])], abs=1e-5
    )


def test_long_texts_use_bounded_memory_and_windowing_preserves_features(monkeypatch):
    for text in long_texts():
        assert measure_peak_memory_mb(lambda: features(text))[1] < 200
    monkeypatch.setattr(arrays, "RUN_BYTES", 20)
    for text in (text_of(1) * 3 + " " * 90, "é" * 70, " " * 50 + "a" * 50 + " b c d e"):
        assert dict(zip(*features(pa.array([text]))[:2])) == pytest.approx(
            reference_features(text)
        )


def test_sharded_training_learns_word_order(spark):
    docs = with_clashing_columns(
        make_documents_df(spark, [*map(text_of, range(400)), (0, None), (None, "x")])
    )
    edge_case_labels = [(None, 1), (1, None), (2, 7), (3, 1), (4, 1), (9999, 0)]
    labels = spark.createDataFrame(
        [(number, number % 2) for number in range(400)] + edge_case_labels,
        LABELS_SCHEMA,
    )
    weights = fit_quality_model(
        docs, with_clashing_columns(labels), max_examples=300, examples_per_shard=100
    )
    held_out_rows = scores(
        spark, weights, [text_of(number) for number in range(1000, 1040)]
    )
    assert [row.predicted for row in held_out_rows] == [0, 1] * 20
    assert_clashing_columns_preserved(score_quality(docs, weights))

    null_row, empty_row, long_row = scores(
        spark, weights, [None, "", text_of(0) + text_of(1) * 10_000]
    )
    assert 0 < null_row.score == empty_row.score < 1 and long_row.predicted == 1


@pytest.mark.parametrize(("threshold", "predicted"), [(0.5, 1), (0.51, 0)])
def test_scores_default_to_one_half_without_labels(spark, threshold, predicted):
    weights = fit_quality_model(
        make_documents_df(spark, ["a"]), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert [
        tuple(row)[2:] for row in scores(spark, weights, ["a b"], threshold=threshold)
    ] == [(0.5, predicted)]
    assert scores(spark, weights, []) == []


def test_held_out_accuracy(spark, data_root):
    true_labels = {
        row["doc_id"]: row["quality"] for row in table(data_root, "labels", "sf0.1")
    }
    rows = (
        queries.quality_scores(spark, str(data_root / "sf0.1"))
        .filter("held_out")
        .collect()
    )
    preds_on_positives, preds_on_negatives = (
        [row.predicted for row in rows if true_labels.get(row.doc_id) == label]
        for label in (1, 0)
    )
    assert np.mean(preds_on_positives) >= 0.98 and np.mean(preds_on_negatives) <= 0.25
