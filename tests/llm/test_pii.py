"""Tests for PII detection. All names, addresses, numbers and keys are synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airstrata.llm import queries
from airstrata.llm.crf import Crf, forward_backward, viterbi
from airstrata.llm.pii import detect_pii_batch, detect_pii, fit_tagger
from airstrata.llm.pii_examples import LABELLED_SCHEMA, generate_training_examples
from airstrata.llm.pii_patterns import find_pattern_spans
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents_df,
    long_texts,
    measure_peak_memory_mb,
    random_text,
    table,
    with_clashing_columns,
)
from tests.llm.personal_lines import ANNOTATED_LINES, HELD_OUT_LINES, parse_annotations


def passes_luhn(digits):
    return (
        sum(
            int("0246813579"[int(d)] if position % 2 else d)
            for position, d in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


FRAGMENTS = [
    *"@.._+- (a0é٣",
    "a@b.c",
    "1.",
    "255.",
    "256",
    "0001",
    "4111",
    "1111",
    "+49",
]
REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda match, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match, digits: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match, digits: 9 <= len(digits) <= 15),
}


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(generate_training_examples(spark))


def collect_pii_spans(spark, tagger, texts):
    rows = (
        detect_pii(make_documents_df(spark, texts), tagger).orderBy("doc_id").collect()
    )
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.spans]
        for row in rows
    ]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20))
def test_pattern_spans_match_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == reference_pii_spans(
        "".join(fragments)
    )


def test_decoding_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    is_start = np.array([True, False, False, False, False, True, True, False])
    paths = np.array(list(product(range(3), repeat=len(is_start))))
    prev_tags = np.where(is_start, 0, np.roll(paths, 1, axis=1))
    is_last = np.append(is_start[1:], True)
    for _ in range(40):
        emissions = rng.normal(size=(len(is_start), 3)) * [4, 1, 1]
        transitions = rng.normal(size=(3, 3))
        path_scores = (
            emissions[np.arange(len(is_start)), paths]
            + transitions[prev_tags, paths]
            + is_last * transitions[paths, 0]
        ).sum(axis=1)
        assert (
            Crf(emissions, transitions).decode(np.arange(len(is_start))[None], is_start)
            == paths[path_scores.argmax()]
        ).all()

        path_probs = np.exp(path_scores) / np.exp(path_scores).sum()
        reference_counts = np.zeros((3, 3))
        np.add.at(reference_counts, (prev_tags, paths), path_probs[:, None])
        np.add.at(reference_counts, (paths[:, is_last], 0), path_probs[:, None])
        marginals, transition_counts = forward_backward(
            emissions, transitions, is_start
        )
        assert np.allclose(
            marginals, np.tensordot(path_probs, np.eye(3)[paths], 1)
        ) and np.allclose(transition_counts, reference_counts)


def test_pruned_tokens_decode_as_outside_for_any_continuation():
    rng, num_pruned = np.random.default_rng(1), 0
    for _ in range(300):
        emissions = rng.normal(size=(16, 3)) * 2 + [3, 0, 0]
        transitions = rng.normal(size=(3, 3)) * 2
        is_outside = Crf(emissions, transitions).surely_outside(emissions[:10])
        emissions[10:, rng.integers(3)] += 50
        assert not viterbi(emissions, transitions, np.arange(16) == 0)[:10][
            is_outside
        ].any()
        num_pruned += is_outside.sum()
    assert num_pruned > 300


@pytest.mark.parametrize(
    "marked", [ANNOTATED_LINES, HELD_OUT_LINES], ids=["seen", "unseen"]
)
def test_exact_span_precision_and_recall_on_hand_written_lines(tagger, marked):
    lines, expected = parse_annotations(marked)
    predicted = {
        (row, *span)
        for row, spans in enumerate(tagger.spans(pa.array(lines)))
        for span in spans
    }
    recall = len(expected & predicted) / len(expected)
    precision = len(expected & predicted) / len(predicted)
    assert recall >= 0.9 and precision >= 0.9


def test_long_spans_are_not_dropped(spark):
    rows = [("lock: 1 2 3 done", [("code", 6, 11)]), ("all done", [])] * 10
    digits = " ".join("123" * 20)
    tagger = fit_tagger(spark.createDataFrame(rows, LABELLED_SCHEMA))
    assert collect_pii_spans(spark, tagger, [f"lock: {digits} done"]) == [
        [("code", digits)]
    ]


@pytest.mark.parametrize("separator", ["\n", " é😀 "])
def test_spans_are_independent_of_window_size(tagger, separator):
    text = pa.array(
        [
            separator.join(
                [
                    *parse_annotations(ANNOTATED_LINES)[0],
                    " " * 900,
                    "it's" * 300,
                    "Dr. Ann Lee",
                ]
            )
        ]
    )
    expected = tagger.spans(text)
    assert len(expected[0]) > 35 and all(
        tagger.spans(text, window_size) == expected for window_size in (1, 60, 101, 500)
    )


def test_long_texts_use_bounded_memory(tagger):
    for text in long_texts():
        assert measure_peak_memory_mb(lambda: detect_pii_batch(text, tagger))[1] < 200


def test_precision_and_recall_on_held_out_generated_lines(spark, tagger):
    lines = generate_training_examples(spark, 600, seed=1).collect()
    expected = {(row, *span) for row, line in enumerate(lines) for span in line.spans}
    predicted = {
        (row, *span)
        for row, spans in enumerate(tagger.spans(pa.array(x.text for x in lines)))
        for span in spans
    }
    assert len(expected & predicted) >= 0.8 * max(len(expected), len(predicted))
    assert len(
        {span[:2] for span in expected} & {span[:2] for span in predicted}
    ) >= 0.95 * max(len(expected), len(predicted))


def test_combines_pattern_and_tagger_spans(spark, tagger):
    texts = [
        "😀 é ask Dr. Maria Keller, or write to m.k@example.org\n"
        "she lives at 12 Linden Road and says call 555-010-4477",
        'set token = "3f9a0c1d7e5b2a8c4d6e0f1a9b8c7d6e5f4a3b2c" on 10.0.0.7 and call +1 (202) 555-0143',
        "The Quick Fox read version 2.0 of the licence. It was released 2019-04-12 as order 1234567812345678.",
    ]
    assert collect_pii_spans(spark, tagger, texts) == [
        [
            ("email", "m.k@example.org"),
            ("local_phone", "555-010-4477"),
            ("name", "Maria Keller"),
            ("street", "12 Linden Road"),
        ],
        [
            ("ip", "10.0.0.7"),
            ("phone", "+1 (202) 555-0143"),
            ("secret", "3f9a0c1d7e5b2a8c4d6e0f1a9b8c7d6e5f4a3b2c"),
        ],
        [],
    ]


def test_edge_case_texts(spark, tagger):
    long_inputs = [
        random_text(1, 300_000) + " a@b.org",
        "a" * 1_000_000 + "@",
        "7" * 1_000_000 + ".1.1.1",
    ]
    texts = [
        None,
        "",
        " \n",
        "4111 1111 1111 1111",
        "4111 1111 1111 1111",
        *long_inputs,
    ]
    card_spans = [("card", "4111 1111 1111 1111")]
    assert collect_pii_spans(spark, tagger, texts) == [
        [],
        [],
        [],
        card_spans,
        card_spans,
        [("email", "a@b.org")],
        [],
        [],
    ]
    assert collect_pii_spans(spark, tagger, []) == []
    assert_clashing_columns_preserved(
        detect_pii(with_clashing_columns(make_documents_df(spark, [None])), tagger)
    )


def test_fit_handles_empty_null_and_oversized_training_data(spark):
    for rows in (
        [],
        [(None, [("name", 0, 1)]), ("text", None), ("text", [None, (None, 0, 4)])],
    ):
        assert collect_pii_spans(
            spark, fit_tagger(spark.createDataFrame(rows, LABELLED_SCHEMA)), ["a@b.org"]
        ) == [[("email", "a@b.org")]]
    with pytest.raises(ValueError, match="exceed"):
        fit_tagger(generate_training_examples(spark), max_bytes=100)


def test_personal_data_query_matches_reference_and_ignores_plain_prose(
    spark, data_root
):
    texts = {doc["doc_id"]: doc["text"] for doc in table(data_root, "documents")}
    rows = queries.personal_data(spark, str(data_root / "sf0.01")).collect()
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans, n_tagged, n_spans in rows:
        expected = reference_pii_spans(texts[doc_id])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in expected)
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in REFERENCE_RULES
        ]
        assert digest == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and spans.startswith(serialized)
        assert not spans or re.search("[0-9]", texts[doc_id])
        assert sum(counts) + n_tagged == n_spans == spans.count(":") // 2
        assert spans.count("secret") == texts[doc_id].lower().count('token = "')
