"""Words of whole Arrow batches as flat NumPy arrays of 64-bit hashes.

A word is a run of characters other than space and the control characters tab to carriage return.
Words are hashed straight from the UTF-8 buffer of the batch with a polynomial over prefix sums, so
no Python string is made per word. Equal words have equal hashes in every task of every run. Such polynomials
collide for certain very long words, so words of 512 bytes or more get a cryptographic digest instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_CHUNK = 1 << 18
_LONG = 512


class Words(NamedTuple):
    """Word hashes of consecutive texts; text i owns the words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that close inputs give unrelated outputs."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_BYTE_VALUE = _BYTE_VALUE.copy()
_LOWER_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False

_IS_MARK = np.isin(np.arange(256), [44, 46])
_IS_LETTER = np.isin(np.arange(256) | 32, np.arange(97, 123)) & (np.arange(256) < 128)


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(count, _BASE, dtype=np.uint64)
    down = np.full(count, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class WordHasher:
    """Hashes the words of text columns; keeps the power tables between batches.

    ``lower`` reads A to Z as lower case. ``cut_marks`` makes a full stop or comma that closes a word of
    Latin letters a word of its own, which leaves fewer different words.
    """

    def __init__(self, lower: bool = False, cut_marks: bool = False):
        self._cut_marks = cut_marks
        self._lower = lower
        self._values = _LOWER_BYTE_VALUE if lower else _BYTE_VALUE
        self._up, self._down = _powers(_CHUNK)

    def batches(self, texts: pa.Array) -> Iterator[tuple[int, Words]]:
        """Runs of whole texts of about a quarter of a megabyte, each with the index of its first text."""
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset :][: len(texts) + 1]
        data = texts.buffers()[2]
        data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
        at = 0
        while at < len(texts):
            upto = int(np.searchsorted(offsets, offsets[at] + _CHUNK, side="right")) - 1
            upto = min(max(upto, at + 1), len(texts))
            yield at, self._words(data[offsets[at] : offsets[upto]], offsets[at : upto + 1] - offsets[at])
            at = upto

    def _words(self, data: np.ndarray, bounds: np.ndarray) -> Words:
        if len(data) >= len(self._up):
            self._up, self._down = _powers(len(data) + 1)
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = _IN_WORD[data]
        begins = inside[1:] & ~inside[:-1]
        finishes = inside[:-1] & ~inside[1:]
        edges = bounds[(bounds > 0) & (bounds < len(data))]
        edges = edges[inside[edges] & inside[edges + 1]]
        begins[edges] = finishes[edges] = True
        if self._cut_marks and len(data):
            marks = 1 + np.flatnonzero(_IS_MARK[data[1:]] & _IS_LETTER[data[:-1]] & ~inside[3:][: len(data) - 1])
            begins[marks] = finishes[marks] = True
        starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self._values[data] * self._up[: len(data)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * self._down[starts])
        for i in np.flatnonzero(ends - starts >= _LONG).tolist():
            word = data[starts[i] : ends[i]].tobytes()
            digest = hashlib.blake2b(word.lower() if self._lower else word, digest_size=8)
            hashes[i] = int.from_bytes(digest.digest(), "little")
        return Words(hashes, starts, ends, np.searchsorted(starts, bounds), data)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive values, by its start."""
    count = max(len(hashes) - width + 1, 0)
    total = np.full(count, width, dtype=np.uint64)
    for k in range(width):
        total *= np.uint64(_BASE)
        total += hashes[k : k + count]
    return mix(total)
