"""A compressed set of positions with rank and select, laid out like a Roaring bitmap (Lemire et al., 2016).

Positions that differ only in their low 16 bits share a container, stored in the smallest of three encodings: a sorted
array, a bitmap, or run-length encoding. Cumulative cardinalities route each query to its container, which resolves it
locally. All queries take and return arrays.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from airstrata.llm.arrays import lengths_to_offsets

CHUNK_SIZE = 1 << 16


class ArrayContainer:
    def __init__(self, mask: np.ndarray):
        self._values = np.flatnonzero(mask).astype(np.uint16)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._values, positions)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self._values[ranks].astype(np.int64)


class BitmapContainer:
    def __init__(self, mask: np.ndarray):
        packed = np.packbits(mask, bitorder="little")
        self._words = np.pad(packed, (0, CHUNK_SIZE // 8 - len(packed))).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))[:-1].astype(
            np.uint16
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word, bit = np.divmod(positions, 64)
        low_bits_mask = (np.uint64(1) << bit.astype(np.uint64)) - np.uint64(1)
        return self._before[word].astype(np.int64) + np.bitwise_count(
            self._words[word] & low_bits_mask
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self._before, ranks, "right") - 1
        bits = np.unpackbits(
            self._words[word].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        return 64 * word + (
            bits.cumsum(axis=1, dtype=np.int8) <= (ranks - self._before[word])[:, None]
        ).sum(axis=1)


class RunContainer:
    def __init__(self, mask: np.ndarray):
        boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        self._starts = boundaries[::2].astype(np.uint16)
        self._before = lengths_to_offsets(boundaries[1::2] - boundaries[::2]).astype(
            np.int32
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        run = np.maximum(np.searchsorted(self._starts, positions, "right") - 1, 0)
        return np.clip(
            self._before[run] + positions - self._starts[run], 0, self._before[run + 1]
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self._before, ranks, "right") - 1
        return self._starts[run] + ranks - self._before[run]


class RoaringBitmap:
    """A compressed bitmap built from boolean membership masks, each covering `CHUNK_SIZE` positions."""

    def __init__(self, chunks: Iterable[np.ndarray]):
        self.containers, cardinalities = {}, []
        for key, mask in enumerate(chunks):
            count = np.count_nonzero(mask)
            n_runs = np.count_nonzero(mask[1:] > mask[:-1]) + mask[0]
            byte_sizes = {
                ArrayContainer: 2 * count,
                BitmapContainer: CHUNK_SIZE // 8,
                RunContainer: 6 * n_runs,
            }
            if count:
                self.containers[key] = min(byte_sizes, key=byte_sizes.get)(mask)
            cardinalities.append(count)
        self._before = lengths_to_offsets(cardinalities)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position. Positions must lie within the input chunks."""
        keys, low_bits = np.divmod(positions, CHUNK_SIZE)
        ranks = self._before[keys]
        for key in self.containers.keys() & set(keys.tolist()):
            ranks[keys == key] += self.containers[key].rank(low_bits[keys == key])
        return ranks

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit at each zero-based rank."""
        keys = np.searchsorted(self._before, ranks, "right") - 1
        positions = keys * CHUNK_SIZE
        for key in set(keys.tolist()):
            positions[keys == key] += self.containers[key].select(
                ranks[keys == key] - self._before[key]
            )
        return positions
