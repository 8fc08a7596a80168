"""Byte-level BPE encoding and decoding with a pretrained rank file.

Texts are split into pieces by `pretokenize`. Within a piece, the adjacent token pair with the lowest merge rank is
merged, leftmost first, until no mergeable pair remains. Each task encodes a distinct piece once and caches the result.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from airstrata.llm.arrays import (
    unflatten_bytes,
    to_numpy_mask,
    flatten_bytes,
    lengths_to_offsets,
    iter_text_windows,
)
from airstrata.llm.frames import named, sanitize_text, with_derived_columns
from airstrata.llm.pretokenize import last_cut, find_piece_offsets

_TOKEN_ID_DTYPE = np.dtype("<u4")
_NO_MERGE = np.iinfo(_TOKEN_ID_DTYPE).max
_SHORT_PIECE_THRESHOLD = 40
_MAX_CACHED_PIECES = 400_000
_CHUNK_BYTES = 1 << 14


@dataclass(frozen=True)
class Vocabulary:
    """Token byte strings ordered by rank. A token's rank is also its id."""

    tokens: tuple[bytes, ...]

    def __post_init__(self):
        if len(set(self.tokens)) < len(self.tokens) or not {
            bytes([byte]) for byte in range(256)
        } <= set(self.tokens):
            raise ValueError(
                "a vocabulary needs distinct tokens, with every single byte among them"
            )

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Load a local `.tiktoken` file, which has a base64-encoded token and its rank on each line."""
        with open(path, "rb") as file:
            entries = (line.split() for line in file if line.strip())
            tokens_by_rank = {
                int(rank): base64.b64decode(token) for token, rank in entries
            }
        if set(tokens_by_rank) != set(range(len(tokens_by_rank))):
            raise ValueError(f"the ranks in {path} have gaps")
        return cls(tuple(tokens_by_rank[rank] for rank in range(len(tokens_by_rank))))


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_column: str = "text",
    packed: bool = False,
    offsets: bool = True,
    verify: bool = False,
) -> DataFrame:
    """Add `n_tokens`, `token_ids` and, if `offsets` is set, `token_offsets` (each token's starting UTF-8 byte offset).

    Ids and offsets are arrays or, if `packed` is set, binary values of little-endian uint32, the format that training
    data loaders read. If `verify` is set, the same task also decodes the ids: `round_trip` indicates whether the output
    matches the input text, and `decoded_sha256` is the output's digest. Null and empty texts produce no tokens. Special
    tokens are encoded as ordinary text. Long texts are encoded in windows, which does not affect the result.
    """
    tables = docs.sparkSession.sparkContext.broadcast(_tables(vocabulary.tokens))
    data_type = "binary" if packed else "array<int>"
    schema = f"n_tokens long, token_ids {data_type}" + (
        f", token_offsets {data_type}" if offsets else ""
    )
    schema += ", round_trip boolean, decoded_sha256 string" if verify else ""
    return with_derived_columns(
        docs,
        sanitize_text(text_column),
        _Encoder(tables, packed, offsets, verify),
        schema,
    )


def decode(
    rows: DataFrame, vocabulary: Vocabulary, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a binary `decoded` column from token ids in either the array or the packed format produced by `encode`.

    The result is null if the ids are null or truncated, or if any id is null or out of vocabulary.
    """
    broadcast_tokens = rows.sparkSession.sparkContext.broadcast(
        pa.array(vocabulary.tokens, pa.large_binary())
    )
    packed = isinstance(rows.select(named(ids_column)).schema[0].dataType, BinaryType)
    ids_col = named(ids_column)
    ids_col = (
        F.when(F.length(ids_col) % _TOKEN_ID_DTYPE.itemsize == 0, ids_col)
        if packed
        else ids_col.cast("array<long>")
    )

    def decode_batch(values: pa.Array) -> list[pa.Array]:
        if packed:
            data, offsets = flatten_bytes(values)
            ids = data.view(_TOKEN_ID_DTYPE)
            offsets = offsets // _TOKEN_ID_DTYPE.itemsize
        else:
            ids = values.flatten().fill_null(-1).to_numpy()
            offsets = lengths_to_offsets(
                pc.list_value_length(values).fill_null(0).to_numpy()
            )
        is_unknown = (ids < 0) | (ids >= len(broadcast_tokens.value))
        is_valid = pc.and_(
            values.is_valid(),
            pa.array(np.diff(lengths_to_offsets(is_unknown)[offsets]) == 0),
        )
        return [
            pc.if_else(
                is_valid,
                _decode_ids(
                    broadcast_tokens.value, np.where(is_unknown, 0, ids), offsets
                ),
                None,
            )
        ]

    return with_derived_columns(rows, ids_col, decode_batch, "decoded binary")


def decode_range(text: Column, offsets: Column, start: Column, end: Column) -> Column:
    """Return the bytes of the zero-based token range [`start`, `end`), sliced from `text` using its offsets array."""
    data = text.cast("binary")
    start_byte, end_byte = (
        F.coalesce(F.get(offsets, index), F.length(data)) for index in (start, end)
    )
    return F.substr(data, start_byte + 1, end_byte - start_byte)


def _decode_ids(tokens: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Decode each id sequence delimited by `offsets` to bytes."""
    data, byte_offsets = flatten_bytes(tokens.take(ids))
    return unflatten_bytes(data, byte_offsets[offsets])


def _tables(
    tokens: Sequence[bytes],
) -> tuple[pa.Array, dict[bytes, int], np.ndarray, np.ndarray]:
    """Build the lookup tables: tokens, ranks, sorted keys of all mergeable token pairs, and each pair's merged id."""
    ranks = {token: rank for rank, token in enumerate(tokens)}
    splits = (
        (token[:i], token[i:], rank)
        for token, rank in ranks.items()
        for i in range(1, len(token))
    )
    merges = sorted(
        (ranks[a] * len(ranks) + ranks[b], rank)
        for a, b, rank in splits
        if a in ranks and b in ranks
    )
    pair_keys, merged_ids = zip(*merges, (len(ranks) ** 2, _NO_MERGE))
    return (
        pa.array(tokens, pa.large_binary()),
        ranks,
        np.array(pair_keys, np.int64),
        np.array(merged_ids, _TOKEN_ID_DTYPE),
    )


class _Encoder:
    """Encodes batches of texts within one task, using a bounded cache that maps pieces to their packed ids."""

    def __init__(self, tables: Broadcast, packed: bool, offsets: bool, verify: bool):
        self._tables = tables
        self._packed = packed
        self._offsets = offsets
        self._verify = verify
        self._cache: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> list:
        tokens = self._tables.value[0]
        packed_ids = bytearray()
        offsets = 0
        round_trip = np.ones(len(texts), bool)
        digests = [hashlib.sha256() for _ in range(len(texts) * self._verify)]
        for window in iter_text_windows(texts, last_cut):
            ids, window_offsets = self._encoded(window)
            packed_ids += ids.tobytes()
            offsets = offsets + window_offsets
            if self._verify:
                decoded = _decode_ids(tokens, ids, window_offsets)
                round_trip &= to_numpy_mask(
                    pc.equal(decoded, window.cast(decoded.type))
                )
                for digest, data in zip(
                    digests, decoded.to_numpy(zero_copy_only=False)
                ):
                    digest.update(data)

        ids = np.frombuffer(packed_ids, _TOKEN_ID_DTYPE)
        columns = [np.diff(offsets), self._per_text(ids, offsets)]
        if self._offsets:
            positions = np.append(
                _TOKEN_ID_DTYPE.type(0),
                pc.binary_length(tokens).to_numpy().astype(_TOKEN_ID_DTYPE)[ids],
            )[:-1]
            np.cumsum(positions, out=positions)
            positions -= np.repeat(
                flatten_bytes(texts)[1][:-1].astype(_TOKEN_ID_DTYPE), np.diff(offsets)
            )
            columns.append(self._per_text(positions, offsets))
        return columns + (
            [round_trip, [digest.hexdigest() for digest in digests]]
            if self._verify
            else []
        )

    def _encoded(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        piece_offsets, first_piece_indices = find_piece_offsets(texts)
        pieces = unflatten_bytes(
            flatten_bytes(texts)[0], piece_offsets
        ).dictionary_encode()
        distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded_pieces = pa.array(self._ids_of(distinct_pieces), pa.large_binary())
        id_bytes, id_byte_offsets = flatten_bytes(encoded_pieces.take(pieces.indices))
        return (
            id_bytes.view(_TOKEN_ID_DTYPE),
            id_byte_offsets[first_piece_indices] // _TOKEN_ID_DTYPE.itemsize,
        )

    def _per_text(self, values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        if self._packed:
            return unflatten_bytes(
                values.view(np.uint8), offsets * _TOKEN_ID_DTYPE.itemsize
            )
        return pa.ListArray.from_arrays(offsets, values.view(np.int32))

    def _ids_of(self, pieces: list[bytes]) -> list[bytes]:
        tokens, ranks, pair_keys, merged_ids = self._tables.value
        if len(self._cache) > _MAX_CACHED_PIECES:
            self._cache.clear()
        long_piece_ids = {}
        pieces_by_length = [[] for _ in range(_SHORT_PIECE_THRESHOLD + 1)]
        for piece in pieces:
            if piece in self._cache:
                continue
            if piece in ranks:
                self._cache[piece] = ranks[piece].to_bytes(
                    _TOKEN_ID_DTYPE.itemsize, "little"
                )
            elif len(piece) <= _SHORT_PIECE_THRESHOLD:
                pieces_by_length[len(piece)].append(piece)
            else:
                long_piece_ids[piece] = _merge_long(piece, tokens, ranks)
        self._cache.update(_merge_short(pieces_by_length, ranks, pair_keys, merged_ids))
        return [self._cache.get(piece) or long_piece_ids[piece] for piece in pieces]


def _merge_short(
    pieces_by_length: list[list[bytes]],
    ranks: dict,
    pair_keys: np.ndarray,
    merged_ids: np.ndarray,
) -> dict[bytes, bytes]:
    """Encode short pieces in bulk. Pieces with equal token counts form a matrix that shrinks by one column per merge."""
    byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], _TOKEN_ID_DTYPE)

    def lookup_merges(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        query_keys = left.astype(np.int64) * len(ranks) + right
        indices = np.searchsorted(pair_keys, query_keys)
        return np.where(
            pair_keys[indices] == query_keys, merged_ids[indices], _NO_MERGE
        )

    encoded, pieces = {}, np.empty(0, object)
    ids = pair_ranks = np.empty((0, len(pieces_by_length) - 1), _TOKEN_ID_DTYPE)
    for width in range(len(pieces_by_length) - 1, 0, -1):
        # `pair_ranks` holds the rank (and thus the id) that results from merging each token with the next one.
        new_ids = byte_ids[
            np.frombuffer(b"".join(pieces_by_length[width]), np.uint8)
        ].reshape(-1, width)
        new_pair_ranks = np.pad(
            lookup_merges(new_ids[:, :-1], new_ids[:, 1:]),
            ((0, 0), (0, 1)),
            constant_values=_NO_MERGE,
        )
        pieces = np.concatenate([pieces, np.array(pieces_by_length[width], object)])
        ids = np.concatenate([ids, new_ids])
        pair_ranks = np.concatenate([pair_ranks, new_pair_ranks])

        finished = pair_ranks.min(axis=1) == _NO_MERGE
        encoded.update(
            zip(
                pieces[finished],
                ids[finished]
                .view(f"V{width * _TOKEN_ID_DTYPE.itemsize}")
                .ravel()
                .tolist(),
            )
        )
        pieces = pieces[~finished]
        ids = ids[~finished]
        pair_ranks = pair_ranks[~finished]

        rows = np.arange(len(ids))
        merge_pos = pair_ranks.argmin(axis=1)
        ids[rows, merge_pos] = pair_ranks[rows, merge_pos]
        keep_mask = np.arange(width) != merge_pos[:, None] + 1
        ids = ids[keep_mask].reshape(len(rows), width - 1)
        pair_ranks = pair_ranks[keep_mask].reshape(len(rows), width - 1)
        pair_ranks[rows, merge_pos] = _NO_MERGE
        for left in (merge_pos - 1, merge_pos):
            in_bounds = (left >= 0) & (left < width - 2)
            valid_rows, left = rows[in_bounds], left[in_bounds]
            pair_ranks[valid_rows, left] = lookup_merges(
                ids[valid_rows, left], ids[valid_rows, left + 1]
            )
    return encoded


def _merge_long(piece: bytes, tokens: pa.Array, ranks: dict[bytes, int]) -> bytes:
    """Encode a piece of any length in chunks, overlapping each chunk with the last few preceding tokens.

    A token sequence is the correct encoding if every adjacent pair is the encoding of its own bytes. So if re-encoding
    reproduces the first overlapping token, all earlier tokens remain valid. Otherwise, retry with twice the overlap.
    """
    cached_merge = lru_cache(16)(partial(_merge_by_heap, ranks=ranks))
    ids = np.empty(len(piece), _TOKEN_ID_DTYPE)
    n_tokens = 0
    for start in range(0, len(piece), _CHUNK_BYTES):
        prefix_len = max(n_tokens - 4, 0)
        while True:
            overlap_bytes = (
                sum(map(len, tokens.take(ids[prefix_len:n_tokens]).to_pylist()))
                if prefix_len
                else start
            )
            tail_ids = cached_merge(piece[start - overlap_bytes : start + _CHUNK_BYTES])
            if not prefix_len or tail_ids[0] == ids[prefix_len]:
                break
            prefix_len = max(2 * prefix_len - n_tokens, 0)
        n_tokens = prefix_len + len(tail_ids)
        ids[prefix_len:n_tokens] = tail_ids
    return ids[:n_tokens].tobytes()


def _merge_by_heap(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a single piece in near-linear time using a min-heap of candidate merges."""
    token_ends = list(
        range(1, len(piece) + 1)
    )  # Indexed by token start; 0 once merged into the previous token
    prev_starts = list(range(-1, len(piece)))
    heap = [
        (ranks[piece[i : i + 2]], i, i + 2)
        for i in range(len(piece) - 1)
        if piece[i : i + 2] in ranks
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = token_ends[start]
        if not 0 < middle < end or token_ends[middle] != end:
            continue
        token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
        spans = [(prev_starts[start], end)] if start else []
        spans += [(start, token_ends[end])] if end < len(piece) else []
        for span_start, span_end in spans:
            if (rank := ranks.get(piece[span_start:span_end])) is not None:
                heapq.heappush(heap, (rank, span_start, span_end))
    return [ranks[piece[start:end]] for start, end in enumerate(token_ends) if end]
