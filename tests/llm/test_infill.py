import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airstrata.llm import infill
from airstrata.llm.infill import Sentinels, fill_in_middle, restore_original_text
from airstrata.llm.roaring import (
    CHUNK_SIZE,
    ArrayContainer,
    BitmapContainer,
    RoaringBitmap,
    RunContainer,
)
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents_df,
    sorted_tuples,
    measure_peak_memory_mb,
    random_text,
    with_clashing_columns,
)

UNITS = {
    "token": "[A-Za-z]+|[^A-Za-z]",
    "character": "(?s).",
    "line": "[^\n]*\n|[^\n]+",
}


def reference_infill(doc_id, text, unit):
    units = re.findall(UNITS[unit], text)
    digest = hashlib.sha256(
        f"1:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hashes = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or hashes[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text, text
    start, end = sorted(value % (len(units) + 1) for value in hashes[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    form, context = (
        ("spm", f"<S>{suffix}<P>{prefix}")
        if hashes[3] % 100 < 20
        else ("psm", f"<P>{prefix}<S>{suffix}")
    )
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        f"{context}<M>{middle}",
        text,
    )


def test_rank_and_select_match_sorted_list_for_all_container_types():
    rng = np.random.default_rng(0)
    indices = np.arange(CHUNK_SIZE)
    chunks = [
        rng.random(CHUNK_SIZE) < 0.01,
        indices < 0,
        rng.random(CHUNK_SIZE) < 0.5,
        indices % 900 > 400,
        indices >= 0,
    ]
    chunks += [
        (indices % 2 == 1) & (indices > 999),
        indices == CHUNK_SIZE - 1,
        indices < 0,
        rng.random(20_001) < 0.5,
    ]
    bitmap = RoaringBitmap(chunks)
    mask = np.concatenate(chunks)
    expected_types = [
        ArrayContainer,
        BitmapContainer,
        RunContainer,
        RunContainer,
        BitmapContainer,
        ArrayContainer,
    ]
    assert list(map(type, bitmap.containers.values())) == [
        *expected_types,
        BitmapContainer,
    ]
    assert (bitmap.select(np.arange(mask.sum())) == np.flatnonzero(mask)).all()
    assert (bitmap.rank(np.arange(len(mask))) == np.cumsum(mask) - mask).all()


@pytest.mark.parametrize("unit", UNITS)
def test_edge_case_texts_match_reference_and_round_trip(spark, unit):
    edge_cases = [
        None,
        "",
        "a",
        "ab",
        " ",
        "\n\n",
        "é😀e\u0301\x00x",
        "a <P> b",
        "<S>",
        "x<M>",
        "<<P<S<M>"[:-1],
        "P>S>M>",
    ]
    long_cases = [
        "x" * CHUNK_SIZE,
        "y" * (3 * CHUNK_SIZE) + "!",
        "7" * 200_000,
        "雨" * 70_000,
        random_text(1, 60_000).replace(" a", "\n"),
    ]
    rows = [
        *enumerate([*long_cases, *edge_cases * 12, ("z" * 99 + " ") * 2000]),
        (None, "no id"),
        *[(-(2**63), "twice over")] * 2,
    ]
    result_df = fill_in_middle(
        with_clashing_columns(make_documents_df(spark, rows).coalesce(2)), unit=unit
    )
    columns = ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"]
    actual = result_df.select(
        *columns, restore_original_text(F.col("output"), F.col("form"))
    ).collect()
    assert sorted_tuples(actual) == sorted_tuples(
        reference_infill(doc_id, text or "", unit) for doc_id, text in rows
    )
    assert {row.form for row in actual} == {"plain", "psm", "spm"}
    assert_clashing_columns_preserved(result_df)


def test_custom_sentinels_rates_and_column_names(spark):
    sentinels = Sentinels("[pre]", "[suf]", "[mid]")
    docs = make_documents_df(spark, ["a <P> b c d"] * 30).toDF("form", "output")
    options = {
        "id_column": "form",
        "text_column": "output",
        "percent": 100,
        "suffix_first_percent": 100,
    }
    result_df = fill_in_middle(docs, sentinels=sentinels, **options)
    restored_text = restore_original_text(F.col("output"), F.col("form"), sentinels)
    assert sorted_tuples(
        result_df.select("form", restored_text).distinct().collect()
    ) == [("spm", "a <P> b c d")]
    assert (
        result_df.collect()
        != fill_in_middle(docs, sentinels=sentinels, seed=2, **options).collect()
    )
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "marks",
    [("<a>", "<a>", "<c>"), ("|a|", "<b>", "<c>"), ("", "b", "c"), ("ab", "bc", "d")],
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="confused"):
        Sentinels(*marks)


def test_empty_input_and_all_empty_texts(spark):
    assert fill_in_middle(make_documents_df(spark, [])).collect() == []
    assert [
        row.output
        for row in fill_in_middle(make_documents_df(spark, [None, ""])).collect()
    ] == ["", ""]


def test_splitting_long_text_uses_less_memory_than_text_size():
    texts = pa.array(["word " * 4_000_000])
    splits, peak_mb = measure_peak_memory_mb(
        lambda: infill._choose_split_points(
            texts, pa.array([7_999_999]), pa.array([2]), "token"
        )
    )
    assert [column[0] for column in splits] == [
        8_000_000,
        5,
        19_999_994,
    ] and peak_mb < 10
