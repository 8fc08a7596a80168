"""Executor-side helpers that expose Arrow string columns as NumPy arrays of bytes, code points and words."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

RUN_BYTES = 1 << 20

# Maps each byte to its word-shape character. Non-ASCII bytes are treated as lowercase letters.
BYTE_SHAPE_TABLE = np.arange(256, dtype=np.uint8)
BYTE_SHAPE_TABLE[ord("A") : ord("Z") + 1] = ord("A")
BYTE_SHAPE_TABLE[ord("a") : ord("z") + 1] = BYTE_SHAPE_TABLE[128:] = ord("a")
BYTE_SHAPE_TABLE[ord("0") : ord("9") + 1] = ord("9")


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused, so each allocator would otherwise stay at its peak size."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    with suppress(AttributeError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def iter_batches(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string, binary or list array, each about `RUN_BYTES` or one oversized value.

    Struct arrays are sized by their first field.
    """
    payload = values.field(0) if pa.types.is_struct(values.type) else values
    is_list = pa.types.is_list(payload.type) or pa.types.is_large_list(payload.type)
    lengths = (
        (pc.list_value_length if is_list else pc.binary_length)(payload)
        .fill_null(0)
        .to_numpy()
    )
    offsets = lengths_to_offsets(lengths.astype(np.int64) * (8 if is_list else 1) + 1)
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + RUN_BYTES, "right")) - 1,
        )
        yield values.slice(start, stop - start)
        start = stop


def iter_text_windows(
    texts: pa.Array, find_split: Callable[[pa.Array], int] | None = None
) -> Iterator[pa.Array]:
    """Yield a batch unchanged or, if it is a single long string, in consecutive windows of about `RUN_BYTES`.

    `find_split` returns the last byte offset at which a window may end, or 0 to retry with double the window size.
    """
    data, _ = flatten_bytes(texts)
    start, size = 0, RUN_BYTES
    while len(texts) == 1 and start + size < len(data):
        window = slice_text(data, start, size)
        if length := (
            find_split(window) if find_split else len(flatten_bytes(window)[0])
        ):
            yield slice_text(data, start, length)
        start = start + length
        size = RUN_BYTES if length else 2 * size
    if not start or start < len(data):
        yield slice_text(data, start, size) if start else texts


def slice_text(data: np.ndarray, start: int, size: int) -> pa.Array:
    """Return a zero-copy slice of `size` bytes, extended to a UTF-8 character boundary, as a one-string array."""
    end = min(start + size, len(data))
    while end < len(data) and data[end] & 0xC0 == 0x80:
        end += 1
    return unflatten_bytes(data[start:end], np.array([0, end - start])).view(
        pa.large_string()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and each value's offset into them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from concatenated bytes and offsets. This is the inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings, and each string's offset into them."""
    data, _ = flatten_bytes(texts)
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    return codes, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def map_code_points(
    codes: np.ndarray, func: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Map code points through `func`, which is called once with an array of the distinct characters."""
    counts = np.bincount(codes)
    distinct_codes = np.flatnonzero(counts)
    mapped = func(pa.array([chr(code) for code in distinct_codes], pa.string()))
    lookup_table = np.zeros(len(counts), mapped.dtype)
    lookup_table[distinct_codes] = mapped
    return lookup_table.take(codes)


def to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)


def hash_values(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each value."""
    encoded = values.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(
    tokens: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of all texts, and each text's offset into them.

    A non-empty text with fewer than `n` tokens yields a single hash.
    """
    counts = np.diff(offsets)
    remaining = np.repeat(offsets[1:], counts) - np.arange(len(tokens))
    hashes = np.full(len(tokens), n, np.uint64)
    for shift in range(n):
        hashes = np.where(
            remaining > shift, splitmix64(hashes ^ np.roll(tokens, -shift)), hashes
        )
    is_ngram_start = remaining >= n
    is_ngram_start[offsets[:-1][counts > 0]] = True
    return hashes[is_ngram_start], lengths_to_offsets(
        np.where(counts > 0, np.maximum(counts - n + 1, 1), 0)
    )


def get_word_shapes(words: pa.Array) -> pa.Array:
    """Map uppercase letters to `A`, lowercase letters to `a` and digits to `9`, then collapse repeated characters."""
    data, offsets = flatten_bytes(words)
    char_classes = BYTE_SHAPE_TABLE.take(data)
    is_run_start = np.ones(len(char_classes) + 1, bool)
    is_run_start[1:-1] = char_classes[1:] != char_classes[:-1]
    is_run_start[offsets] = True
    return unflatten_bytes(
        char_classes[is_run_start[:-1]], lengths_to_offsets(is_run_start[:-1])[offsets]
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, split on ASCII whitespace."""

    values: pa.Array
    starts: np.ndarray  # byte offset of each word in the concatenated texts
    offsets: np.ndarray  # offset of each text in `values`

    @classmethod
    def of(cls, texts: pa.Array, standalone_mask: np.ndarray | None = None) -> Words:
        """Tokenize `texts` into words. Each byte flagged in `standalone_mask` becomes a separate word."""
        data, text_offsets = flatten_bytes(texts)
        non_space = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        joinable = (
            non_space if standalone_mask is None else non_space & ~standalone_mask
        )
        continues_word[1:-1] = joinable[1:] & joinable[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(non_space & ~continues_word[:-1])
        ends = np.flatnonzero(non_space & ~continues_word[1:])
        return cls(
            unflatten_bytes(data[non_space], lengths_to_offsets(ends - starts + 1)),
            starts,
            np.searchsorted(starts, text_offsets),
        )
