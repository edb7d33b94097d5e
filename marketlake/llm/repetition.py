"""Stretches of a text that repeat the same few words over and over, found in every text exactly.

A run has a period q: its words are equal to those q places on. To find the runs, pairs of words q apart are
probed on a grid for every q. The grid is so wide that each long run is still hit, which makes the number of
probes a harmonic sum. From a hit the run is extended both ways by asking how far two places of the text agree.
For that only the suffixes at the places of a difference cover are sorted: any two places reach two sorted ones
after the same few words, which are compared one by one, and a range minimum over the common prefixes of
neighbours in the sorted order answers the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.llm.splitting import runs_of_texts, split_words

# Every number modulo 31 is the difference of two of these.
_COVER, _STEP = np.array([1, 5, 11, 24, 25, 27]), 31
_TEXT_WORDS = 250_000
_PROBES = 1_000_000
_RUNS = "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, text: string>"


class Agreement:
    """How many words two places of a text have in common from there on.

    The text is an array of positive numbers whose last one occurs nowhere else.
    """

    def __init__(self, text: np.ndarray):
        self._text = text
        gap = (_COVER[None, :] - _COVER[:, None]) % _STEP
        self._first = np.zeros(_STEP, np.int64)  # by difference: the cover's member to move the first place to
        self._first[gap] = _COVER[:, None]
        places = np.flatnonzero(np.isin(np.arange(len(text)) % _STEP, _COVER))
        self._number = np.full(len(text) + 1, len(places))
        self._number[places] = np.arange(len(places))
        levels = self._sort(places)
        order = np.argsort(levels[-1])
        self._rank = np.empty(len(places), np.int64)
        self._rank[order] = np.arange(len(places))
        self._common = [self._neighbours(places[order], levels)]
        while 2 << (len(self._common) - 1) <= len(places):
            last, half = self._common[-1], 1 << (len(self._common) - 1)
            self._common.append(np.minimum(last[:-half], last[half:]))

    def _sort(self, places: np.ndarray) -> list[np.ndarray]:
        """Ranks of the places by their first 31, 62, 124, ... words until no two are equal.

        The last rank of each level, 0, stands for places after the text.
        """
        bits = int(self._text.max()).bit_length()
        padded = np.concatenate([self._text, np.zeros(_STEP, np.int64)])
        keys = []
        for begin in range(0, _STEP, 63 // bits):
            key = np.zeros(len(places), np.int64)
            for k in range(begin, min(begin + 63 // bits, _STEP)):
                key = key << bits | padded[places + k]
            keys.append(key)
        levels, reach = [], _STEP
        while True:
            order = np.lexsort(keys[::-1])
            new = np.zeros(len(places), bool)
            for key in keys:
                new[1:] |= key[order[1:]] != key[order[:-1]]
            rank = np.zeros(len(places) + 1, np.int64)
            rank[order] = 1 + np.cumsum(new)
            levels.append(rank[:-1])
            if not len(places) or rank.max() == len(places):
                return levels
            keys = [rank[:-1], rank[self._number[np.minimum(places + reach, len(self._text))]]]
            reach *= 2

    def _neighbours(self, places: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Common words of each place with the one before it in sorted order; 0 for the first."""
        a, b = places[:-1].copy(), places[1:].copy()
        end = len(self._text)
        for level in range(len(levels) - 1, -1, -1):
            rank = np.append(levels[level], -1)
            x, y = self._number[np.minimum(a, end)], self._number[np.minimum(b, end)]
            equal = (rank[x] == rank[y]) & (x != y)
            a, b = a + equal * (_STEP << level), b + equal * (_STEP << level)
        a, _ = self._step(a, b, np.full(len(a), _STEP))
        return np.concatenate([[0], a - places[:-1]])[: len(places)]

    def _step(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places moved on by up to ``most`` equal words, and which went all the way."""
        a, whole, lane = a.copy(), most == 0, np.flatnonzero(most)
        shift = b - a
        for k in range(1, _STEP + 1):
            lane = lane[self._text[a[lane]] == self._text[a[lane] + shift[lane]]]
            if not len(lane):
                break
            a[lane] += 1
            done = most[lane] == k
            whole[lane[done]] = True
            lane = lane[~done]
        return a, whole

    def words(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common words from places ``a`` and ``b`` on, where no ``a`` equals its ``b``."""
        moved, whole = self._step(a, b, (self._first[(b - a) % _STEP] - a) % _STEP)
        found, at = moved - a, np.flatnonzero(whole)
        x, y = self._rank[self._number[moved[at]]], self._rank[self._number[(moved + b - a)[at]]]
        low, high = np.minimum(x, y) + 1, np.maximum(x, y) + 1
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level).tolist():
            here = level == k
            least = np.minimum(self._common[k][low[here]], self._common[k][high[here] - (1 << k)])
            found[at[here]] += least
        return found


def find_runs(text: np.ndarray, longest: int, least_repeats: int, least_words: int) -> np.ndarray:
    """Start, length and period of all runs, by start and period; ``text`` begins and ends with unique numbers.

    ``longest`` bounds the length of a run.
    """
    ahead, behind = Agreement(text), Agreement(text[::-1].copy())
    size, found, period = len(text), [np.zeros((3, 0), np.int64)], 1
    while period <= longest // least_repeats:
        # A run agrees with itself one period on for this many words in a row.
        periods = np.arange(period, min(longest // least_repeats, period + max(1, _PROBES * period // size)) + 1)
        grid = periods * (least_repeats - 1)
        counts = -(-size // grid)
        q, ends = np.repeat(periods, counts), np.cumsum(counts)
        at = (np.arange(ends[-1]) - np.repeat(ends - counts, counts)) * np.repeat(grid, counts)
        inside = at + q < size
        at, q = at[inside], q[inside]
        hit = text[at] == text[at + q]
        at, q = at[hit], q[hit]
        before = behind.words(size - at - q, size - at)
        length = before + ahead.words(at, at + q) + q
        long = length >= np.maximum(least_words, least_repeats * q)
        found.append(np.stack([at - before, length, q])[:, long])
        period = int(periods[-1]) + 1
    runs = np.concatenate(found, axis=1)
    runs = runs[:, np.lexsort([runs[2], runs[1], runs[0]])]
    # The same stretch is also found by multiples of its period.
    new = np.ones(runs.shape[1], bool)
    new[1:] = (runs[:2, 1:] != runs[:2, :-1]).any(axis=0)
    runs = runs[:, new]
    return runs[:, np.lexsort([runs[2], runs[0]])]


def _collapsed(words: pa.Array, bounds: np.ndarray, least_repeats: int, least_words: int) -> pa.StructArray:
    sizes = np.diff(bounds)
    codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1
    ends = np.arange(len(bounds)) + bounds  # a unique number before, between and after the texts
    text = np.zeros(len(codes) + len(bounds), np.int64)
    inside = np.ones(len(text), bool)
    inside[ends] = False
    text[inside] = codes
    text[ends] = codes.max(initial=0) + 1 + np.arange(len(bounds))
    start, length, period = find_runs(text, int(sizes.max(initial=0)), least_repeats, least_words)
    owner = np.searchsorted(ends, start) - 1
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change[:-1])[inside] == 0
    before = np.concatenate([[0], np.cumsum(kept)])[bounds]
    texts = pc.binary_join(pa.LargeListArray.from_arrays(before, words.filter(pa.array(kept))), pa.scalar(" ", words.type))
    each = pa.StructArray.from_arrays([start - ends[owner] - 1, length, period], names=["start", "length", "period"])
    runs = pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(bounds))).astype(np.int32), each)
    return pa.StructArray.from_arrays([pa.array(sizes), runs, texts.cast(pa.string())], names=["n_words", "runs", "text"])


def without_repetition(text: Column, least_repeats: int = 4, least_words: int = 6) -> Column:
    """Column ``struct<n_words, runs, text>``: the runs of the whole text, and the text with each run once.

    A run is a stretch of consecutive words that has a smallest period, repeats it at least ``least_repeats``
    times, has at least ``least_words`` words and cannot be extended. ``runs`` holds ``start`` (word number from
    0), ``length`` and ``period`` in words, by start and period. A word is dropped if any run contains it after
    the run's first period; the kept words are joined by one space. Null, empty and blank texts have no words,
    no runs and an empty ``text``. Only the text itself matters, so repeated rows get equal results.
    """
    if least_repeats < 2:
        raise ValueError("a run repeats at least twice")

    @F.arrow_udf(_RUNS)
    def collapsed(texts: pa.Array) -> pa.Array:
        words, bounds = split_words(texts)
        parts = []
        for a, b in runs_of_texts(bounds, _TEXT_WORDS):
            some = words.slice(bounds[a], bounds[b] - bounds[a])
            parts.append(_collapsed(some, bounds[a : b + 1] - bounds[a], least_repeats, least_words))
        return pa.concat_arrays(parts)

    return collapsed.asNondeterministic()(text.cast("string"))  # so that the work is not repeated by later filters
