"""Vectorised word, line and n-gram hashing over Arrow text columns.

Word rules used here split only at ASCII bytes, so they can be applied to the
UTF-8 bytes of a whole batch at once. A run of bytes hashes to
``sum(T[byte] * B**position)`` modulo 2**64, taken from one running sum, and is
then mixed; equal runs hash equally wherever they stand.

Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes that ``[^\x20\x09-\x0D]+`` accepts.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes that ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+`` accepts once A-Z are lower-cased.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Texts are worked on in slices of about this many bytes, which bounds memory: the arrays for one take about fifty times as much.
SLICE_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(20240229).integers(1, 2**63, 256, np.uint64)
_FOLDED = _BYTES.copy()
_FOLDED[0x41:0x5B] = _BYTES[0x61:0x7B]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser, so that every bit depends on all others."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


@dataclass
class Texts:
    """Consecutive texts of a batch: their bytes, end to end, and where each begins and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the flagged bytes each text has."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def code_points(self) -> np.ndarray:
        """True where a code point begins."""
        return (self.data & 0xC0) != 0x80

    def hasher(self, folded: bool = False):
        """A function that hashes byte runs given by starts and ends; ``folded`` ignores the case of A-Z."""
        up, _ = _power(len(self.data) + 1)
        running = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((_FOLDED if folded else _BYTES)[self.data] * up[: len(self.data)], out=running[1:], dtype=np.uint64)

        def hashes(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            _, down = _power(len(self.data) + 1)
            return mix((running[ends] - running[starts]) * down[starts] + (ends - starts).astype(np.uint64))

        return hashes

    def words(self, accepted: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of each longest run of accepted bytes."""
        inside = accepted[self.data]
        cut = np.zeros(len(inside) + 1, bool)
        cut[self.offsets] = True
        before = np.concatenate([[False], inside[:-1]]) & ~cut[:-1] if len(inside) else inside
        after = np.concatenate([inside[1:], [False]]) & ~cut[1:] if len(inside) else inside
        starts = np.flatnonzero(inside & ~before)
        return starts, np.flatnonzero(inside & ~after) + 1, self.text_of(starts)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of each line between newlines (an empty text has one empty line)."""
        breaks = np.flatnonzero(self.data == 0x0A)
        owner = self.text_of(breaks)
        starts = np.concatenate([self.offsets[:-1], breaks + 1])
        ends = np.concatenate([breaks, self.offsets[1:]])
        texts = np.arange(len(self))
        order = np.argsort(np.concatenate([texts, owner]), kind="stable")
        return starts[order], ends[np.argsort(np.concatenate([owner, texts]), kind="stable")], np.concatenate([texts, owner])[order]

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Number of the text that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow column in slices of at most ``limit`` bytes, or one text if it is longer."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, len(column))
        yield Texts(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def ngrams(hashes: np.ndarray, texts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``n`` words within one text, and the number of its first word."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    size = len(hashes) - n + 1
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out = mix(out + hashes[k : k + size])
    same = np.flatnonzero(texts[:size] == texts[n - 1 :])
    return out[same], same
