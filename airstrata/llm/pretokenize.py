r"""Vectorised pre-tokenisation for byte-level BPE: the standard split pattern, using array operations instead of a regex.

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

With lookahead encoded in the character classes, the pattern is a finite automaton with eight states, and each character
is a state transition function. Function composition is associative, so a prefix scan computes the state at every
position in a logarithmic number of array passes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airstrata.llm.arrays import (
    code_points,
    unflatten_bytes,
    to_numpy_mask,
    flatten_bytes,
    map_code_points,
)

# Character classes. Whitespace directly before a non-whitespace character is LEAD if it is a space and LONE otherwise.
# SHORT and LONG are apostrophes that start a one-letter and a two-letter contraction, respectively.
_LETTER, _NUMBER, _OTHER, _BLANK, _LEAD, _LONE, _SHORT, _LONG = _CLASSES = range(8)
# Automaton states. The last two track how many letters of a contraction remain.
_BETWEEN, _LETTERS, _NUMBERS, _OTHERS, _BLANKS, _LED, _ONE_MORE, _TWO_MORE = _STATES = (
    range(8)
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Arrow treats these separators as whitespace, but Unicode's White_Space property excludes them.
_NON_WHITESPACE_CONTROLS = ("\x1c", "\x1d", "\x1e", "\x1f")


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether the character starts a new piece."""
    if state in (_ONE_MORE, _TWO_MORE):
        return (_BETWEEN if state == _ONE_MORE else _ONE_MORE), False
    if char_class in (_LEAD, _LONE):
        return (_LED if char_class == _LEAD else _BETWEEN), True
    if char_class in (_SHORT, _LONG) and state not in (_OTHERS, _LED):
        return (_ONE_MORE if char_class == _SHORT else _TWO_MORE), True
    next_state = {_LETTER: _LETTERS, _NUMBER: _NUMBERS, _BLANK: _BLANKS}.get(
        char_class, _OTHERS
    )
    return next_state, state not in (next_state, _LED)


def _build_transition_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign an id to every transition function that a sequence of characters can compose to.

    Returns the function id of each character class, both mid-text and at the start of a text; the composition table;
    and the state that each function reaches from the initial state.
    """
    mid_text_fns = [
        tuple(_transition(state, char_class)[0] for state in _STATES)
        for char_class in _CLASSES
    ]
    base_fns = mid_text_fns + [(fn[_BETWEEN],) * len(_STATES) for fn in mid_text_fns]
    all_fns = list(dict.fromkeys(base_fns))

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    for fn in all_fns:
        all_fns += [
            new_fn
            for new_fn in dict.fromkeys(compose(fn, base) for base in base_fns)
            if new_fn not in all_fns
        ]
    fn_ids = {fn: index for index, fn in enumerate(all_fns)}
    compositions = [
        [fn_ids[compose(first, second)] for second in all_fns] for first in all_fns
    ]
    end_states = [fn[_BETWEEN] for fn in all_fns]
    return (
        np.uint16([fn_ids[base] for base in base_fns]).reshape(2, -1),
        np.uint16(compositions),
        np.uint8(end_states),
    )


_FUNCTION, _COMPOSED, _REACHED = _build_transition_tables()
_STARTS_PIECE = np.array(
    [
        [_transition(state, char_class)[1] for char_class in _CLASSES]
        for state in _STATES
    ]
)


def find_piece_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets of all pieces in the concatenated texts, and each text's offset into those pieces."""
    data, byte_offsets = flatten_bytes(texts)
    codes, char_offsets = code_points(texts)
    char_classes = _classify_characters(codes, char_offsets)
    text_starts = char_offsets[:-1][np.diff(char_offsets) > 0]

    fn_ids = _FUNCTION[0].take(char_classes)
    fn_ids[text_starts] = _FUNCTION[1].take(char_classes[text_starts])
    prev_states = np.roll(_REACHED.take(_scan(fn_ids)), 1)
    prev_states[text_starts] = _BETWEEN
    piece_starts = np.flatnonzero((data & 0xC0) != 0x80)[
        _STARTS_PIECE[prev_states, char_classes]
    ]
    return np.append(piece_starts, len(data)), np.searchsorted(
        piece_starts, byte_offsets
    )


def last_cut(text_prefix: pa.Array) -> int:
    """Return the last byte offset at which a text with this prefix can be split without changing a piece, or 0 if none.

    The last two pieces may still change (e.g. `'l` can become `'ll`), and whitespace pieces depend on what follows.
    """
    piece_offsets, _ = find_piece_offsets(text_prefix)
    pieces = unflatten_bytes(flatten_bytes(text_prefix)[0], piece_offsets).view(
        pa.large_string()
    )[:-2]
    return int(
        piece_offsets[1:-2][~to_numpy_mask(pc.utf8_is_space(pieces))].max(initial=0)
    )


def _scan(fn_ids: np.ndarray) -> np.ndarray:
    """Compute an inclusive prefix scan: compose adjacent pairs, scan them recursively, then fill in the gaps."""
    if len(fn_ids) < 2:
        return fn_ids
    prefixes = fn_ids.copy()
    prefixes[1::2] = _scan(_COMPOSED[fn_ids[:-1:2], fn_ids[1::2]])
    prefixes[2::2] = _COMPOSED[prefixes[1:-1:2], fn_ids[2::2]]
    return prefixes


def _get_base_char_classes(characters: pa.Array) -> np.ndarray:
    is_whitespace = to_numpy_mask(pc.utf8_is_space(characters)) & ~to_numpy_mask(
        pc.is_in(characters, pa.array(_NON_WHITESPACE_CONTROLS))
    )
    masks = [
        to_numpy_mask(pc.utf8_is_alpha(characters)),
        to_numpy_mask(pc.utf8_is_numeric(characters)),
        is_whitespace,
    ]
    return np.select(masks, [_LETTER, _NUMBER, _BLANK], _OTHER).astype(np.uint8)


def _classify_characters(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    char_classes = map_code_points(codes, _get_base_char_classes)
    ends_whitespace_run = (char_classes == _BLANK) & np.roll(char_classes != _BLANK, -1)
    ends_whitespace_run[offsets[1:][np.diff(offsets) > 0] - 1] = False
    char_classes[ends_whitespace_run] = np.where(
        codes[ends_whitespace_run] == ord(" "), _LEAD, _LONE
    )

    apostrophes = np.flatnonzero(codes == ord("'"))
    remaining_chars = (
        offsets[np.searchsorted(offsets, apostrophes, "right")] - apostrophes - 1
    )
    for suffix in _CONTRACTIONS:
        matches = apostrophes[remaining_chars >= len(suffix)]
        for distance, letter in enumerate(suffix, start=1):
            matches = matches[codes[matches + distance] == ord(letter)]
        char_classes[matches] = _SHORT if len(suffix) == 1 else _LONG
    return char_classes
