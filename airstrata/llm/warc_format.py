"""Serialize and parse WARC 1.1 records and the Zstandard files that contain them."""

from __future__ import annotations

import base64
import hashlib
import string
import struct
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import zstandard

# RFC 8878 magic numbers for skippable frames (WARC uses one of them for its dictionary) and data frames.
_SKIPPABLE_FRAME_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_DATA_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DOUBLE_CRLF = b"\r\n\r\n"


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def _build_record(headers: Mapping[str, str], block: bytes) -> bytes:
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(["\r\n".join(lines).encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF])


def _build_record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{sha1_base32(f'{digest} {url}'.encode())}>"


def parse_page_id(record_id: str | None) -> int | None:
    """Extract the page ID from a record ID generated by this module, or return None if it has none."""
    raw_page_id = (
        record_id.split(":")[2]
        if record_id and record_id.startswith("<urn:page:")
        else ""
    )
    return int(raw_page_id) if raw_page_id else None


def _encode_target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def build_warcinfo_record(filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<urn:archive:{sha1_base32(f'{date} {filename}'.encode())}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        headers, b"software: airstrata\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: Mapping | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit record with no payload if `original` (`page_id` and `url`) is given."""
    digest = sha1_base32(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _build_record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
        + _DOUBLE_CRLF
    )
    if not original:
        return _build_record(headers, http_header + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _build_record_id(
            original["page_id"], original["url"], digest
        ),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return _build_record(headers | revisit_headers, http_header)


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    raw_headers, _, body = message.partition(_DOUBLE_CRLF)
    headers = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in headers}, body


def split_record(record: bytes) -> tuple[dict[str, str], bytes]:
    headers, body = split_message(record)
    if not record.startswith(b"WARC/") or len(body) != int(
        headers.get("content-length", -1)
    ) + len(_DOUBLE_CRLF):
        raise ValueError("a frame does not hold exactly one WARC record")
    return headers, body[: -len(_DOUBLE_CRLF)]


def train_dictionary(records: list[bytes], size: int) -> bytes:
    """Train a Zstandard dictionary. With too few records, use their last `size` bytes as a raw-content dictionary."""
    try:
        return zstandard.train_dictionary(size, records, k=1024, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join([build_page_record(None, None, b"", None, ""), *records])[
            -size:
        ]


def build_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed


def create_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level, dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )


def iter_records(archive: bytes) -> Iterator[tuple[int, bytes]]:
    """Yield each record's offset and decompressed content. Raise an error if the archive is corrupt or truncated."""
    data = memoryview(archive).cast("B")
    start = 0
    decompressor = zstandard.ZstdDecompressor()
    while start < len(data):
        magic, size = struct.unpack_from("<II", data, start)
        end = (
            start + 8 + size
            if magic in _SKIPPABLE_FRAME_MAGICS
            else _find_frame_end(data, start)
        )
        if end > len(data):
            raise ValueError(f"the archive ends within the frame at byte {start}")
        if magic == _DICTIONARY_FRAME_MAGIC:
            dictionary = bytes(data[start + 8 : end])
            if dictionary.startswith(_DATA_FRAME_MAGIC):
                dictionary = (
                    zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
                )
            decompressor = zstandard.ZstdDecompressor(
                dict_data=zstandard.ZstdCompressionDict(dictionary)
            )
        elif magic not in _SKIPPABLE_FRAME_MAGICS:
            yield start, decompressor.decompressobj().decompress(data[start:end])
        start = end


def _find_frame_end(data: memoryview, start: int) -> int:
    """Find the frame's end offset by scanning its block headers, which hold a last-block flag, block type and size."""
    end = start + zstandard.frame_header_size(data[start:])
    is_last_block = False
    while not is_last_block and end <= len(data):
        header = int.from_bytes(data[end : end + 3], "little")
        is_last_block = header & 1
        is_rle_block = (header >> 1) & 3 == 1
        end += 3 + (1 if is_rle_block else header >> 3)
    return end + 4 * zstandard.get_frame_parameters(data[start:]).has_checksum
