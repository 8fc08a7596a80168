"""Detect PII using regular expressions for fixed-format kinds and a conditional random field (CRF) for the rest.

The CRF tags the tokens of each line. Quotes, brackets and separators are tokens too, which isolates the value in
`KEY=value` and in JSON. Features cover a token and two neighbours on each side: their shapes and lengths, their word
classes from `pii_words`, and the tokens themselves if they are frequent in the training data.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.llm.arrays import (
    RUN_BYTES,
    BYTE_SHAPE_TABLE,
    Words,
    to_numpy_mask,
    flatten_bytes,
    hash_values,
    splitmix64,
    offsets_to_parent_indices,
    get_word_shapes,
    slice_text,
)
from airstrata.llm.crf import Crf, train
from airstrata.llm.frames import sanitize_text, with_derived_columns
from airstrata.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from airstrata.llm.pii_words import SECRET_SUFFIXES, WORD_CLASSES

Span = tuple[str, int, int]

_CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)
# Tokens on each side that affect a token's features. The extra one determines whether the outermost neighbour is repeated.
_CONTEXT_RADIUS = max(_CONTEXT_OFFSETS) + 1
_LENGTH_BINS = (2, 3, 4, 5, 6, 8, 10, 11, 12, 13, 16, 20)
_MIN_ATTRIBUTE_COUNT = 8
# Reserved feature ids for out-of-vocabulary attributes, line boundaries, and consecutive repeated tokens.
_UNKNOWN, _EDGE, _ECHO, _RESERVED = range(4)
_SPANS_SCHEMA = "spans: array<struct<kind: string, start: int, end: int>>"

_IS_STANDALONE_BYTE = np.isin(np.arange(256), list(b"=:,;\"'`()[]{}<>?&|"))
# One bit each for uppercase letters, other letters, digits and everything else.
_CHAR_CLASS_BITS = np.select(
    [BYTE_SHAPE_TABLE == ord(shape) for shape in "Aa9"], [1, 2, 4], 8
).astype(np.uint8)


@dataclass(frozen=True)
class Tagger:
    """CRF tagger with BIO labels: the kind at index k uses 2k + 1 for a span's first token and 2k + 2 for the rest."""

    kinds: tuple[str, ...]
    classes: dict[str, int]  # lowercase word -> class id
    attributes: np.ndarray  # attribute hashes, sorted ascending
    crf: Crf

    def spans(self, texts: pa.Array, window_bytes: int = RUN_BYTES) -> list[list[Span]]:
        """Return each text's tagged spans as code point offsets, excluding surrounding punctuation."""
        data, _ = flatten_bytes(texts)
        if not self.kinds:
            return [[] for _ in range(len(texts))]
        if len(texts) == 1 and len(data) > window_bytes:
            return [list(self._in_windows(data, window_bytes))]
        tokens = _TokenizedTexts(texts, self.classes)
        crf, features = self._applied_to(tokens)
        return self._spans_of(tokens, crf.decode(features, tokens.opens))

    def _applied_to(self, tokens: _TokenizedTexts) -> tuple[Crf, np.ndarray]:
        bundles, features = tokens.features(self.attributes)
        return self.crf.bundled(bundles), features

    def _in_windows(self, data: np.ndarray, window_bytes: int) -> Iterator[Span]:
        """Tag one long text in windows, yielding the same spans as a single pass.

        The text is split after tokens that end a line or are outside any span on every best path. Each window starts a
        few tokens before the split point, and those tokens are context only. A window with no split point is doubled.
        """
        byte_offset = char_offset = context_len = 0
        window_size = window_bytes
        while True:
            tokens, is_last = _TokenizedTexts(
                slice_text(data, byte_offset, window_size), self.classes
            ), byte_offset + window_size >= len(data)
            crf, features = self._applied_to(tokens)
            is_outside = crf.surely_outside(
                crf.scores(features[:, : -_CONTEXT_RADIUS - 1])
            )
            split_points = (
                np.flatnonzero(is_outside | tokens.opens[1:-_CONTEXT_RADIUS]) + 1
            )
            end = len(tokens.opens) if is_last else split_points.max(initial=0)
            if not is_last and end <= _CONTEXT_RADIUS:
                window_size *= 2
                continue
            labels, is_sequence_start = (
                np.zeros(len(tokens.opens), np.int64),
                tokens.opens[context_len:end].copy(),
            )
            is_sequence_start[:1] = True
            labels[context_len:end] = crf.decode(
                features[:, context_len:end], is_sequence_start
            )
            yield from (
                (kind, char_offset + span_start, char_offset + span_end)
                for kind, span_start, span_end in self._spans_of(tokens, labels)[0]
            )
            if is_last:
                return
            step = int(tokens.words.starts[end - _CONTEXT_RADIUS])
            char_offset += int(
                np.count_nonzero(
                    (data[byte_offset : byte_offset + step] & 0xC0) != 0x80
                )
            )
            byte_offset = byte_offset + step
            window_size = window_bytes
            context_len = _CONTEXT_RADIUS

    def _spans_of(
        self, tokens: _TokenizedTexts, labels: np.ndarray
    ) -> list[list[Span]]:
        spans_by_text = [[] for _ in tokens.words.offsets[1:]]
        kind_ids = (labels - 1) // 2
        is_continuation = (
            (labels % 2 == 0) & (kind_ids == np.roll(kind_ids, 1)) & ~tokens.opens
        )
        first_indices = np.flatnonzero((labels > 0) & ~is_continuation)
        last_indices = np.flatnonzero((labels > 0) & ~np.roll(is_continuation, -1))
        starts = tokens.bounds(first_indices)[0]
        ends = tokens.bounds(last_indices)[1]
        for first, last, start, end in zip(
            first_indices.tolist(),
            last_indices.tolist(),
            starts.tolist(),
            ends.tolist(),
        ):
            first_token, last_token = (
                tokens.words.values[idx].as_py().decode() for idx in (first, last)
            )
            start += len(first_token) - len(first_token.lstrip("\"'[<{*"))
            end -= len(last_token) - len(
                last_token.rstrip(string.punctuation).removesuffix("'s")
            )
            if start < end:
                spans_by_text[tokens.owner[first]].append(
                    (self.kinds[kind_ids[first]], start, end)
                )
        return spans_by_text


def fit_tagger(
    labelled_df: DataFrame,
    *,
    word_classes: Mapping[str, str] = WORD_CLASSES,
    max_bytes: int = 1 << 20,
) -> Tagger:
    """Train a tagger on labelled data in the format of `pii_examples.generate_training_examples`.

    Raises `ValueError` if the texts total more than `max_bytes`. `word_classes` groups lowercase words that play the
    same role, such as given names. Each token is labelled with the kind of a span it overlaps. Null texts, null spans
    and spans with null fields are ignored. Training data with no spans produces a tagger that detects nothing.
    """
    training_df = labelled_df.select(
        sanitize_text("text").alias("text"), "spans"
    ).filter("text != ''")
    if (training_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0) > max_bytes:
        raise ValueError(f"the labelled texts exceed {max_bytes} bytes")
    classes = {
        word: class_id
        for class_id, words in enumerate(word_classes.values())
        for word in words.split()
    }
    return _train_tagger(training_df.toArrow().sort_by("text"), classes)


def detect_pii(
    docs: DataFrame, tagger: Tagger, *, text_column: str = "text"
) -> DataFrame:
    """Add a `spans` column with the `kind`, `start` and exclusive `end`, in code points, of the PII in each full text.

    Includes every `pii_patterns` span, plus tagger spans of any length that do not overlap one. Spans are sorted by
    kind (pattern kinds first, then the rest alphabetically) and then by start. Null and empty texts have no spans, and
    identical texts have identical spans. Long texts are tagged in windows, which does not affect the result.
    """
    return with_derived_columns(
        docs,
        sanitize_text(text_column),
        lambda texts: [detect_pii_batch(texts, tagger)],
        _SPANS_SCHEMA,
    )


def detect_pii_batch(texts: pa.Array, tagger: Tagger) -> list[list[Span]]:
    """Compute the `detect_pii` spans for an in-memory batch of texts."""
    kind_order = {
        kind: idx
        for idx, kind in enumerate(dict.fromkeys([*PATTERN_KINDS, *tagger.kinds]))
    }
    spans_by_text = []
    for tagger_spans, text in zip(tagger.spans(texts), texts.to_pylist()):
        spans = find_pattern_spans(text)
        if tagger_spans:
            pattern_mask = np.zeros(len(text), bool)
            for _, start, end in spans:
                pattern_mask[start:end] = True
            spans += [
                (kind, start, end)
                for kind, start, end in tagger_spans
                if not pattern_mask[start:end].any()
            ]
        spans_by_text.append(
            sorted(spans, key=lambda span: (kind_order[span[0]], span[1]))
        )
    return spans_by_text


def _train_tagger(table: pa.Table, classes: dict[str, int]) -> Tagger:
    annotations = [
        (row, span["kind"], span["start"], span["end"])
        for row, spans in enumerate(table["spans"].to_pylist())
        for span in spans or []
        if span and None not in span.values()
    ]
    kinds = tuple(sorted({kind for _, kind, _, _ in annotations}))
    tokens = _TokenizedTexts(table["text"].combine_chunks(), classes)
    if not kinds or not len(tokens.opens):
        return Tagger(
            (), classes, np.empty(0, np.uint64), Crf(np.zeros((0, 1)), np.zeros((1, 1)))
        )

    labels = np.zeros(len(tokens.opens), np.int64)
    starts, ends = tokens.bounds(np.arange(len(labels)))
    for row, kind, start, end in annotations:
        row_tokens = np.arange(*tokens.words.offsets[row : row + 2])
        span_tokens = row_tokens[
            (starts[row_tokens] < end) & (ends[row_tokens] > start)
        ]
        labels[span_tokens] = 2 * kinds.index(kind) + 2
        labels[span_tokens[:1]] -= 1

    unique_attributes, counts = np.unique(
        tokens.attributes[:, tokens.which], return_counts=True
    )
    attributes = unique_attributes[counts >= _MIN_ATTRIBUTE_COUNT]
    shape = (len(_CONTEXT_OFFSETS) * (len(attributes) + _RESERVED), 2 * len(kinds) + 1)
    return Tagger(
        kinds,
        classes,
        attributes,
        train(*tokens.features(attributes), tokens.opens, labels, shape),
    )


class _TokenizedTexts:
    """A tokenized batch of texts, with the attribute hashes of each distinct token for feature extraction."""

    def __init__(self, texts: pa.Array, classes: dict[str, int]):
        data, self._bounds = flatten_bytes(texts)
        self._continuing = np.flatnonzero((data & 0xC0) == 0x80)
        self.words = Words.of(texts, _find_standalone_bytes(data, self._bounds))
        self.owner = offsets_to_parent_indices(self.words.offsets)
        is_line_start = np.zeros(len(self.words.values) + 1, bool)
        is_line_start[self.words.offsets] = True
        is_line_start[
            np.searchsorted(self.words.starts, np.flatnonzero(data == ord("\n")))
        ] = True
        self.opens = is_line_start[:-1]

        encoded = self.words.values.dictionary_encode()
        self.which = encoded.indices.to_numpy()
        self.attributes = _hash_token_attributes(encoded.dictionary, classes)

    def features(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return feature bundles (columns of co-occurring feature ids) and each token's bundle index per context offset."""
        vocab_idx = np.searchsorted(vocabulary, self.attributes)
        feature_ids = np.where(
            np.append(vocabulary, np.uint64(0))[vocab_idx] == self.attributes,
            vocab_idx + _RESERVED,
            _UNKNOWN,
        )
        feature_ids = np.column_stack(
            [feature_ids, np.tile([_ECHO, _EDGE], (len(feature_ids), 1))]
        )
        # Deduplicate the columns, since most tokens differ only in out-of-vocabulary attributes.
        num_features = len(vocabulary) + _RESERVED
        keys = splitmix64(
            (feature_ids + num_features * np.arange(len(feature_ids))[:, None]).astype(
                np.uint64
            )
        ).sum(axis=0)
        _, unique_idx, bundle_ids = np.unique(
            keys, return_index=True, return_inverse=True
        )

        is_repeat = (self.which == np.roll(self.which, 1)) & ~self.opens
        # Pad between lines so that a token's context never crosses a line boundary.
        positions = np.arange(len(self.opens)) + _CONTEXT_RADIUS * np.cumsum(self.opens)
        padded = np.full(
            positions.max(initial=0) + _CONTEXT_RADIUS + 1, bundle_ids[-1], np.int32
        )
        padded[positions] = bundle_ids[
            np.where(is_repeat | np.roll(is_repeat, -1), -2, self.which)
        ]
        bundles = np.concatenate(
            [
                feature_ids[:, unique_idx] + n * num_features
                for n in range(len(_CONTEXT_OFFSETS))
            ],
            axis=1,
        )
        return bundles, np.stack(
            [
                padded.take(positions + offset) + n * len(unique_idx)
                for n, offset in enumerate(_CONTEXT_OFFSETS)
            ]
        )

    def bounds(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the given tokens within their texts, in code points."""
        byte_offsets = np.stack(
            [self.words.starts[indices], self._bounds[self.owner[indices]]]
        )
        starts = np.subtract(
            *(byte_offsets - np.searchsorted(self._continuing, byte_offsets))
        )
        return (
            starts,
            starts
            + pc.utf8_length(
                self.words.values.take(indices).view(pa.large_string())
            ).to_numpy(),
        )


def _find_standalone_bytes(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of single-byte delimiter tokens, excluding apostrophes between two letters of the same text."""
    is_standalone = _IS_STANDALONE_BYTE.take(data)
    inner_apostrophes = np.setdiff1d(
        np.flatnonzero(data == ord("'")),
        np.concatenate([text_offsets, text_offsets - 1]),
    )
    is_standalone[inner_apostrophes] = (
        _CHAR_CLASS_BITS[data[inner_apostrophes - 1]] & 3 == 0
    ) | (_CHAR_CLASS_BITS[data[inner_apostrophes + 1]] & 3 == 0)
    return is_standalone


def _hash_token_attributes(tokens: pa.Array, classes: dict[str, int]) -> np.ndarray:
    """Return a matrix of attribute hashes with one column per token."""
    raw_tokens = tokens.view(pa.large_string())
    trimmed = pc.ascii_trim(raw_tokens, string.punctuation)
    trimmed = pc.if_else(pc.equal(trimmed, ""), raw_tokens, trimmed)
    lowercased, (data, offsets) = pc.ascii_lower(trimmed), flatten_bytes(trimmed)
    length_bin = np.searchsorted(_LENGTH_BINS, np.diff(offsets), "right").astype(
        np.uint64
    )
    # Keys and codes mix letters and digits at random, so only the prefix of a long word shape is informative.
    word_shapes = get_word_shapes(trimmed)
    shape, short_shape = (
        hash_values(pc.binary_slice(word_shapes, 0, prefix_len))
        for prefix_len in (5, 2)
    )
    char_classes = np.bitwise_or.reduceat(
        _CHAR_CLASS_BITS.take(data), offsets[:-1]
    ).astype(np.uint64)
    ends_sentence = to_numpy_mask(
        pc.match_substring_regex(raw_tokens, r"[.!][[:punct:]]*$")
    ).astype(np.uint64)

    lexicon_idx = (
        pc.index_in(lowercased, pa.array(classes, pa.large_string()))
        .fill_null(-1)
        .to_numpy()
    )
    has_secret_suffix = to_numpy_mask(
        pc.match_substring_regex(lowercased, f"(?:{'|'.join(SECRET_SUFFIXES)})$")
    )
    word_class = np.where(
        lexicon_idx < 0,
        has_secret_suffix,
        np.array([*classes.values(), 0])[lexicon_idx] + 2,
    ).astype(np.uint64)
    attributes = [
        shape,
        shape + length_bin,
        char_classes,
        char_classes + (length_bin << 4),
        hash_values(lowercased),
    ]
    attributes += [word_class, 2 * word_class + ends_sentence, short_shape + word_class]
    return np.stack(
        [
            splitmix64(splitmix64(attribute) + np.uint64(salt))
            for salt, attribute in enumerate(attributes, start=1)
        ]
    )
