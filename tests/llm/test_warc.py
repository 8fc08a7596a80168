import base64
import hashlib
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from airstrata.llm import queries
from airstrata.llm.warc import read_archives, write_archives
from airstrata.llm.warc_format import iter_records
from tests.llm.corpus import sorted_tuples, random_text, table, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_pages_df(spark, count=400):
    template = (
        "<html><head><title>A site</title></head><body><nav>"
        + random_text(0, 150)
        + "</nav>{}</body></html>"
    )
    return spark.createDataFrame(
        [
            (
                page_id,
                f"https://example.org/{page_id}",
                template.format(random_text(page_id, 30)),
            )
            for page_id in range(count)
        ],
        PAGES_SCHEMA,
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    adversarial_html = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"
    large_html = random_text(1, 400_000) + "a" * 500_000
    rows = [
        *[
            (1, "http://a/", adversarial_html),
            (5, "http://b/ é\r\nWARC-Type: x", adversarial_html),
            (-3, None, adversarial_html),
        ],
        (None, "", adversarial_html),
        *[
            (10, "http://c/", None),
            (11, "http://c/", ""),
            (20, "http://d/", large_html),
            (30, "u", "x"),
            (30, "u", "x"),
        ],
    ]
    write_archives(
        with_clashing_columns(spark.createDataFrame(rows, PAGES_SCHEMA)),
        str(tmp_path / "with space"),
    )
    records = read_archives(spark, str(tmp_path / "with space")).collect()

    refers_to = {1: 5, -3: 5, None: 5, 10: 11}
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    actual = [
        (record.page_id, record.refers_to, record.payload_bytes, record.payload_digest)
        for record in records
    ]
    assert sorted_tuples(actual) == sorted_tuples(
        (page_id, refers_to.get(page_id), len(payload), digest(payload))
        for page_id, payload in payloads
    )
    for record in records:
        expected_payload = (
            None if record.page_id in refers_to else dict(payloads)[record.page_id]
        )
        assert (record.record_type, record.payload) == (
            "revisit" if expected_payload is None else "response",
            expected_payload,
        )
    assert {"http://b/%20%C3%A9%0D%0AWARC-Type:%20x", "about:blank"} <= {
        record.url for record in records
    }


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "u", "é"), (2, "u", "é"), (3, "u", "a"), (4, "u", "a")], PAGES_SCHEMA
    )
    write_archives(pages_df, str(tmp_path), min_revisit_bytes=2)
    actual = (
        read_archives(spark, str(tmp_path)).select("page_id", "refers_to").collect()
    )
    assert sorted_tuples(actual) == [(1, 2), (2, None), (3, None), (4, None)]


def test_records_decompress_independently_with_archive_dictionary(spark, tmp_path):
    index = write_archives(
        make_pages_df(spark), str(tmp_path), dictionary_bytes=8192, archive_bytes=12_000
    ).collect()
    assert sorted(entry.page_id for entry in index) == list(range(400))
    assert {entry.archive for entry in index} == {
        path.name for path in tmp_path.glob("*.warc.zst")
    }
    assert any(entry.archive.endswith("-001.warc.zst") for entry in index)

    for entry in index[::20]:
        archive = (tmp_path / entry.archive).read_bytes()
        magic, size = struct.unpack_from("<II", archive)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + size])
        )
        frame = archive[entry.offset : entry.offset + entry.length]
        record = zstandard.ZstdDecompressor(dict_data=dictionary).decompress(frame)
        assert (
            magic == 0x184D2A5D
            and zstandard.get_frame_parameters(frame).dict_id
            == dictionary.dict_id()
            != 0
        )
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and f"example.org/{entry.page_id}\r\n".encode() in record
        )
        assert len(frame) < len(zstandard.compress(record)) / 2


def test_small_input_is_compressed_with_dictionary(spark, tmp_path):
    pages_df = make_pages_df(spark, 3)
    for entry in write_archives(pages_df, str(tmp_path)).collect():
        archive = (tmp_path / entry.archive).read_bytes()
        assert struct.unpack_from("<I", archive) == (0x184D2A5D,)
        with pytest.raises(zstandard.ZstdError):
            zstandard.decompress(archive[entry.offset : entry.offset + entry.length])
    payloads = {
        row.payload.decode() for row in read_archives(spark, str(tmp_path)).collect()
    }
    assert payloads == {page.html for page in pages_df.collect()}


def test_hadoop_only_path_fails_fast(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.crawls.link./data", tmp_path.as_uri()
    )
    with pytest.raises(ValueError, match="PyArrow cannot write"):
        write_archives(make_pages_df(spark, 3), "viewfs://crawls/data/archives")
    assert not list(tmp_path.iterdir())


def test_detects_corrupt_and_truncated_archives(spark, tmp_path):
    write_archives(make_pages_df(spark, 50), str(tmp_path))
    path = next(tmp_path.glob("*.warc.zst"))
    archive = path.read_bytes()
    with pytest.raises(zstandard.ZstdError):
        list(iter_records(archive[:-1] + bytes([archive[-1] ^ 1])))
    path.write_bytes(archive[:-9])
    with pytest.raises(PythonException, match="ends within"):
        read_archives(spark, str(tmp_path)).collect()


def test_handles_empty_input_and_rejects_existing_output(spark, tmp_path):
    assert (
        write_archives(make_pages_df(spark, 0), str(tmp_path)).count()
        == read_archives(spark, str(tmp_path)).count()
        == 0
    )
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, 1), str(tmp_path))


def test_query_returns_one_record_per_page(spark, data_root):
    payloads = {
        page["page_id"]: (page["html"] or "").encode()
        for page in table(data_root, "pages")
    }
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    expected = [
        (
            page_id,
            len(payload),
            digest(payload),
            *(
                ("response", None)
                if max_id_by_payload[payload] == page_id
                else ("revisit", max_id_by_payload[payload])
            ),
        )
        for page_id, payload in payloads.items()
    ]
    assert sorted_tuples(
        queries.archived_pages(spark, str(data_root / "sf0.01")).collect()
    ) == sorted_tuples(expected)
