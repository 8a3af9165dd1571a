"""Vectorised word splitting and hashing over Arrow text columns.

A text column's characters lie in one buffer, so whole batches are split and
hashed with a few numpy passes instead of a Python step per word. Words are
runs of anything but ASCII white space; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` odd 64-bit values, the same on every machine."""
    step = np.uint64(0x9E3779B97F4A7C15)
    with np.errstate(over="ignore"):
        return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 20)) * step) | np.uint64(1)


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = constants(256, 1)
_BYTE[65:91] = _BYTE[97:123]
_BASE = int(constants(1, 2)[0]) | 5
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers and their inverses modulo 2**64, up to ``n``."""
    if len(_POWERS[0]) < n:
        size = max(n, PIECE_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.multiply.accumulate(steps)
    return _POWERS[0], _POWERS[1]


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes in one array and each text's offsets in it
    (one more than texts). Null texts are empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, ends, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(ends, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def pieces(offsets: np.ndarray, most: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of at most ``most`` bytes, or of one longer text."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, side="right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def word_bounds(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and stops; ``gap`` marks the bytes between words."""
    inside = ~gap[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    ends = offsets[1:][offsets[1:] > 0] - 1
    first[begins] = inside[begins]
    last[ends] = inside[ends]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


class Spans:
    """Hashes of any spans of a byte array, from one running sum."""

    def __init__(self, data: np.ndarray, values: np.ndarray = _BYTE):
        power, self.inverse = _powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * power[:len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((self.sums[stops] - self.sums[starts]) * self.inverse[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, in order, and each text's bounds in it."""
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts, stops = word_bounds(data, offsets)
    return Spans(data).hashes(starts, stops), np.searchsorted(starts, offsets)


def texts_words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per piece of the column: its first row, word hashes and bounds."""
    data, offsets = flat_text(column)
    for i, j in pieces(offsets):
        own = offsets[i:j + 1]
        yield i, *word_hashes(data[own[0]:own[-1]], own - own[0])


class SortedHash:
    """Rows found by 64-bit key: the keys' hashes in sorted order, and where
    the hashes of each leading bit pattern begin."""

    def __init__(self, keys: np.ndarray):
        hashes = mix(keys.astype(np.uint64))
        self.order = np.argsort(hashes)
        self.hashes = np.append(hashes[self.order], np.uint64(0xFFFFFFFFFFFFFFFF))
        bits = max(1, len(keys).bit_length() + 1)
        self.shift = np.uint64(64 - bits)
        self.starts = np.searchsorted(hashes[self.order], np.arange(1 << bits, dtype=np.uint64) << self.shift)

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """Each key's row in the original order, or -1."""
        wanted = mix(keys)
        at = self.starts[wanted >> self.shift]
        behind = np.flatnonzero(self.hashes[at] < wanted)
        while len(behind):
            at[behind] += 1
            behind = behind[self.hashes[at[behind]] < wanted[behind]]
        found = self.hashes[at] == wanted
        found &= at < len(self.order)
        out = np.full(len(keys), -1, np.int64)
        out[found] = self.order[at[found]]
        return out


def firsts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])


class Tally:
    """Counts of 64-bit keys, handed on whenever they fill a bounded space."""

    def __init__(self, most: int = 1_000_000):
        self.most, self.parts, self.held = most, [], 0

    def add(self, keys: np.ndarray) -> None:
        keys = np.sort(keys)
        new = firsts(keys)
        self.parts.append((keys[new], np.diff(np.append(new, len(keys)))))
        self.held += len(new)

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.parts:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        keys, counts = (np.concatenate(x) for x in zip(*self.parts))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        new = firsts(keys)
        counts = np.add.reduceat(counts, new) if len(new) else counts
        self.parts, self.held = [(keys[new], counts)], len(new)
        return self.parts[0]

    def full(self) -> tuple[np.ndarray, np.ndarray] | None:
        """The counts, which are then forgotten, if they are too many to hold."""
        if self.held > 2 * self.most and len(self.merged()[0]) > self.most:
            return self.emptied()
        return None

    def emptied(self) -> tuple[np.ndarray, np.ndarray]:
        out = self.merged()
        self.parts, self.held = [], 0
        return out
