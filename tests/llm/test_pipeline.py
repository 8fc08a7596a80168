from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from airstrata.llm import frames
from airstrata.llm.frames import stored
from airstrata.llm.mixing import mix_sources
from airstrata.llm.queries import MIXTURE_PARAMS
from airstrata.session import session_settings
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    random_text,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(spark):
    alphabets = {"aa": "abcdefgh", "bb": "nopqrstu"}
    languages = enumerate([*alphabets] * 50)
    clean_rows = [
        (n, random_text(n, 80, alphabets[lang]), lang, "small" if n < 20 else "large")
        for n, lang in languages
    ]
    edge_case_rows = [
        *[
            (100, None, "aa", "small"),
            (101, "", None, None),
            (102, "12 34", "bb", "large"),
        ],
        *[(110, clean_rows[0][1].replace(" ", "  "), "aa", "small"), clean_rows[1]],
        (120, clean_rows[2][1] + " abc", "aa", "large"),
        (None, random_text(130, 80, alphabets["aa"]), None, "small"),
    ]
    return spark.createDataFrame(
        [(*row, len(row[1] or "")) for row in clean_rows + edge_case_rows],
        DOCUMENTS_SCHEMA,
    )


def test_each_stage_transforms_previous_stage_output(spark):
    docs = with_clashing_columns(corpus(spark)).withColumns(
        {name: F.lit(7) for name in ("kept", "score", "epoch")}
    )
    schema = docs.schema.simpleString()
    id_counts = [Counter(row.doc_id for row in docs.collect())]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, "unused"))
        assert (
            docs.schema.simpleString() == schema
            and docs.filter("kept + score + epoch != 21").isEmpty()
        )
        assert_clashing_columns_preserved(docs)
        id_counts.append(Counter(row.doc_id for row in docs.collect()))

    assert [
        sorted(before - after) for before, after in zip(id_counts[:3], id_counts[1:])
    ] == [[100, 101, 102], [0, 1], [120]]
    assert dict(docs.groupBy("source").count().collect()) == {"small": 26, "large": 75}
    tokenized_rows = corpus_pipeline.tokenize(spark, docs, "unused").collect()
    assert Counter(row.doc_id for row in tokenized_rows) == id_counts[-1]
    assert all(
        row.round_trip and len(row.token_ids) == 4 * row.n_tokens > 0
        for row in tokenized_rows
    )


def test_every_stage_accepts_null_and_empty_texts(spark):
    rows = [(1, None, None, None, None), (2, "", "aa", "s", 0), (3, "a", "aa", "s", 1)]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    ids_by_stage = [
        sorted(row.doc_id for row in stage(spark, docs, "unused").collect())
        for _, stage in corpus_pipeline.STAGES
    ]
    assert ids_by_stage == [[3], [1, 3], [1, 2, 3], [2, 3], [1, 2, 3]]


def test_sequence_numbers_follow_mixture_order(spark):
    docs = corpus(spark)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        mixed_df = stored(corpus_pipeline.mix(spark, docs, "unused"))
    tokenized_rows = corpus_pipeline.tokenize(spark, mixed_df, "unused").collect()
    expected = sorted(
        mix_sources(docs, **MIXTURE_PARAMS).collect(),
        key=lambda row: (row.epoch, row.position),
    )
    assert len(mixed_df.inputFiles()) > 4 and expected[-1].epoch == 1
    assert {row.sequence: row.doc_id for row in tokenized_rows} == dict(
        enumerate(row.doc_id for row in expected)
    )


def test_language_filter_keeps_texts_with_letters_when_no_text_is_labelled(spark):
    docs = spark.createDataFrame(
        [(1, "é", None, "s", 1), (2, "7", None, "s", 1), (3, None, "aa", "s", 0)],
        DOCUMENTS_SCHEMA,
    )
    with pytest.warns(UserWarning, match="no text has a `lang`"):
        assert [
            row.doc_id
            for row in corpus_pipeline.keep_identified(spark, docs, "unused").collect()
        ] == [1]


def test_long_texts_are_not_truncated_and_prefilter_overflow_does_not_change_results(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "_SIEVE_KEYS", 0)
    long_text = random_text(1, 400_000)
    texts = [
        long_text,
        long_text.replace(" ", "\n"),
        f"{long_text} more",
        "a" * 3_000_000,
        "b " + "a" * 3_000_000,
    ]
    rows = [
        (doc_id, text, "aa", "only", len(text)) for doc_id, text in enumerate(texts)
    ]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    tokenized_rows = (
        corpus_pipeline.run(spark, str(tmp_path)).drop("token_ids").collect()
    )
    assert sorted(row.doc_id for row in tokenized_rows) == [0, 3, 4]
    assert all(row.round_trip and row.n_tokens >= 750_000 for row in tokenized_rows)


@pytest.mark.filterwarnings("ignore:no text has")
def test_empty_input(spark, tmp_path):
    corpus(spark).limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.count() == 0 and "token_ids" in result.columns
