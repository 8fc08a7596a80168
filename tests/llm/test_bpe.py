import hashlib
import struct
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airstrata.llm import arrays, bpe, queries
from airstrata.llm.arrays import unflatten_bytes, flatten_bytes
from airstrata.llm.pretokenize import find_piece_offsets
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents_df,
    long_texts,
    measure_peak_memory_mb,
    random_text,
    table,
    with_clashing_columns,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [*"' \nl7é!", "'ll", "\u3000", "a" * 45, "ab" * 23, "thereon" * 7, "=" * 70]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_standard_vocabulary()


@pytest.fixture(scope="module")
def oracle(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding(
        "oracle", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.text("''  \n\tstrevmldSé7½!😀\u00a0\x1c\x85\u0301", max_size=14),
        min_size=1,
        max_size=4,
    )
)
def test_pretokenizer_matches_regex(texts):
    array = pa.array(["before", *texts]).slice(1)
    piece_offsets, text_offsets = find_piece_offsets(array)
    pieces = [
        piece.decode()
        for piece in unflatten_bytes(flatten_bytes(array)[0], piece_offsets).to_pylist()
    ]
    assert [pieces[a:b] for a, b in zip(text_offsets, text_offsets[1:])] == [
        regex.findall(PATTERN, text) for text in texts
    ]


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary, oracle):
    unicode_sample = "".join(
        f"a{chr(code)}1" for code in range(0, 0x20000, 3) if not 0xD800 <= code < 0xE000
    )
    runs = [
        symbol * length
        for symbol in ("a", " ", "0", "=", "é", "ab")
        for length in (2, 3, 39, 40, 41, 42, 3001)
    ]
    long_cases = [random_text(1, 200_000), random_text(2, 3000).replace(" ", "")]
    texts = [
        None,
        "",
        "<|endoftext|>",
        "I'll  've\n\n x",
        "twice",
        "twice",
        "\x00\x00",
        unicode_sample,
        *runs,
        *long_cases,
    ]
    encoded_df = bpe.encode(
        with_clashing_columns(make_documents_df(spark, texts)), vocabulary, verify=True
    )
    result_df = bpe.decode(encoded_df, vocabulary).cache()
    assert_clashing_columns_preserved(result_df)
    assert result_df.filter("round_trip").count() == len(texts)
    for row in (
        result_df.select("doc_id", "n_tokens", "token_ids", "token_offsets", "decoded")
        .toArrow()
        .to_pylist()
    ):
        data = (texts[row["doc_id"]] or "").encode()
        assert row["token_ids"] == oracle(data.decode()) and row["n_tokens"] == len(
            row["token_ids"]
        )
        bounds = zip(row["token_offsets"], [*row["token_offsets"][1:], len(data)])
        assert [data[start:end] for start, end in bounds] == [
            vocabulary.tokens[token_id] for token_id in row["token_ids"]
        ]
        assert row["decoded"] == data
    result_df.unpersist()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe._Encoder(
        SimpleNamespace(value=bpe._tables(vocabulary.tokens)),
        packed=False,
        offsets=True,
        verify=True,
    )


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=30))
def test_encoding_is_independent_of_window_and_chunk_size(encoder, oracle, fragments):
    text = "".join(fragments)
    with patch.object(arrays, "RUN_BYTES", 9), patch.object(bpe, "_CHUNK_BYTES", 5):
        _, ids, offsets, round_trip, _ = encoder(pa.array([text]))
    assert (
        ids[0].as_py() == oracle(text)
        and round_trip[0]
        and offsets == encoder(pa.array([text]))[2]
    )


def test_long_texts_use_bounded_memory(encoder):
    for text in long_texts():
        (*_, round_trip, _), peak_mb = measure_peak_memory_mb(lambda: encoder(text))
        assert round_trip[0] and peak_mb < 200


def test_decodes_token_range_from_offsets(spark, vocabulary):
    encoded_df = bpe.encode(
        make_documents_df(spark, ["café au lait, please"]), vocabulary
    )
    ranges = [
        bpe.decode_range(F.col("text"), F.col("token_offsets"), F.lit(a), F.lit(b))
        for a, b in [(1, 4), (4, 99)]
    ]
    ids, middle, rest = encoded_df.select("token_ids", *ranges).first()
    assert [middle, rest] == [
        b"".join(vocabulary.tokens[token_id] for token_id in part)
        for part in (ids[1:4], ids[4:])
    ]


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    array_df = spark.createDataFrame(
        [([0],), ([],), (None,), ([0, None],), ([-1],), ([60_000],)],
        "token_ids array<int>",
    )
    assert [row.decoded for row in bpe.decode(array_df, vocabulary).collect()] == [
        b"!",
        b"",
        *[None] * 4,
    ]
    packed_df = spark.createDataFrame(
        [(b"\0\0\0",), (b"\0\0\0\0",), (b"\xff" * 4,), (None,)], "token_ids binary"
    )
    assert [
        row.decoded for row in bpe.decode(packed_df.coalesce(1), vocabulary).collect()
    ] == [None, b"!", None, None]


def test_empty_input_invalid_utf8_and_incomplete_vocabulary(spark, vocabulary, oracle):
    assert (
        bpe.decode(
            bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary
        ).count()
        == 0
    )
    invalid_utf8_df = spark.range(1).select(
        F.lit(b"a\xffb").cast("string").alias("text")
    )
    assert bpe.encode(invalid_utf8_df, vocabulary).first().token_ids == oracle(
        "a\ufffdb"
    )
    with pytest.raises(ValueError, match="every single byte"):
        bpe.Vocabulary((b"a", b"b"))


def test_round_trip_query_matches_tiktoken(spark, data_root, oracle):
    expected = []
    for doc in table(data_root, "documents"):
        ids = oracle(doc["text"])
        contents = struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode()
        digests = [hashlib.sha256(data).hexdigest() for data in contents]
        expected.append((doc["doc_id"], len(ids), *digests))
    assert sorted(
        map(tuple, queries.token_round_trip(spark, str(data_root / "sf0.01")).collect())
    ) == sorted(expected)
