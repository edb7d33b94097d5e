"""Benchmark passages in training documents, found with an FM-index per shard of documents.

Each shard's words are indexed once: a wavelet matrix over their Burrows-Wheeler transform. All test phrases
are searched backwards side by side, which gives the range of sorted suffixes that begin with each. Every
sixteenth place of the text is kept with its suffix; the others walk to one of them, which tells where a
phrase stands. Overlapping occurrences are merged into spans.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.passages import FMIndex
from marketlake.llm.splitting import PLAIN_WORDS, runs_of_texts, split_words
from marketlake.llm.steps import stored

_SHARD_WORDS = 2_000_000
_BLOCK_PHRASES = 200_000
_SAMPLED = 16
_FOUND = "struct<n_words: long, spans: array<struct<start: long, end: long>>, items: array<string>>"


class PhraseIndex(FMIndex):
    """An FM-index that also tells where phrases stand."""

    def __init__(self, text: np.ndarray):
        super().__init__(text, len(text))

    def _sorted_suffixes(self, text: np.ndarray, longest: int) -> np.ndarray:
        """All suffixes in order; keeps the places of the sampled ones."""
        bits = int(text.max()).bit_length()
        done = 63 // bits
        padded = np.concatenate([text, np.zeros(done, np.int64)])
        rank = np.zeros(len(text), np.int64)
        for k in range(done):  # the first sort reads several words at once
            rank = rank << bits | padded[k : k + len(text)]
        while True:
            order = np.argsort(rank, kind="stable")
            ranked = rank[order]
            new = np.concatenate([[0], ranked[1:] != ranked[:-1]])
            if done >= longest or new.sum() == len(text) - 1:
                break
            rank = np.empty(len(text), np.int64)
            rank[order] = np.cumsum(new)
            after = np.zeros(len(text), np.int64)
            after[: len(text) - done] = rank[done:] + 1
            rank = rank * (len(text) + 1) + after
            done *= 2
        self._kept = order % _SAMPLED == 0
        self._place = order[self._kept]
        self._kept_before = np.cumsum(self._kept) - self._kept
        return order

    def count(self, phrases: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that begin with each phrase, given as rows of words and their numbers of words."""
        known = phrases.max(axis=1, initial=0) < len(self._shift)
        low, high = np.zeros(len(sizes), np.int64), np.where(known, self.size, 0)
        for k in range(1, phrases.shape[1] + 1):
            lane = np.flatnonzero((sizes >= k) & (high > low))
            low[lane], high[lane] = self.extend(phrases[lane, sizes[lane] - k], low[lane], high[lane])
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Places in the text where the given sorted suffixes begin."""
        places, at, lane, steps = np.zeros(len(suffixes), np.int64), suffixes.copy(), np.arange(len(suffixes)), 0
        while len(lane):
            kept = self._kept[at]
            places[lane[kept]] = self._place[self._kept_before[at[kept]]] + steps
            lane, at, steps = lane[~kept], at[~kept], steps + 1
            at = self._word_before(at)
        return places

    def _word_before(self, at: np.ndarray) -> np.ndarray:
        """The suffixes that begin one word earlier."""
        symbols = np.zeros(len(at), np.int64)
        for bits, ones, zeros in zip(self._bits, self._ones, self._zeros):
            word, bit = at >> 6, (at & 63).astype(np.uint64)
            count = ones[word] + np.bitwise_count(bits[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            one = (bits[word] >> bit & np.uint64(1)).astype(bool)
            at = np.where(one, zeros + count, at - count)
            symbols = symbols << 1 | one
        return at + self._shift[symbols]


class Phrases:
    """Distinct test phrases as rows of word numbers, with the items that each is from."""

    def __init__(self, items: list[str | None], phrases: list[str]):
        distinct, which = np.unique(np.array(phrases, dtype=object), return_inverse=True)
        words, bounds = split_words(pa.array(distinct, pa.large_string()))
        coded = words.dictionary_encode()
        self.vocabulary = coded.dictionary
        self.sizes = np.diff(bounds)
        self.words = np.zeros((len(distinct), int(self.sizes.max(initial=0))), np.int64)
        self.words[np.arange(self.words.shape[1]) < self.sizes[:, None]] = coded.indices.to_numpy() + 1
        order = np.argsort(which, kind="stable")
        self.items = np.array(items, dtype=object)[order]
        self.first_item = np.searchsorted(which[order], np.arange(len(distinct) + 1))

    def items_of(self, phrases: np.ndarray) -> list[str]:
        found = {x for p in phrases.tolist() for x in self.items[self.first_item[p] : self.first_item[p + 1]]}
        return sorted(found - {None})

    def search(self, words: pa.Array, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, first word, last word + 1 and phrase of every occurrence in the texts of a shard."""
        codes = pc.fill_null(pc.add(pc.index_in(words, self.vocabulary), 1), 0).to_numpy(zero_copy_only=False)
        # No phrase goes on over a word that no phrase has, so such words only part the text.
        text = np.zeros(len(codes) + len(bounds), np.int64)
        places = np.arange(len(codes)) + np.repeat(np.arange(1, len(bounds)), np.diff(bounds))
        text[places] = codes
        zero = np.flatnonzero(text == 0)
        short = np.diff(zero) <= self.sizes.min(initial=len(text))
        keep = np.repeat(~short, np.diff(zero))
        origin = np.append(np.flatnonzero(keep), len(text) - 1)
        if len(origin) == 1:
            return (np.zeros(0, np.int64),) * 4
        index = PhraseIndex(text[origin])
        low, high = index.count(self.words, self.sizes)
        counts = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(counts)), counts)
        suffixes = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts - low, counts)
        at = origin[index.locate(suffixes)]
        owner = np.searchsorted(bounds + np.arange(len(bounds)), at, side="right") - 1
        first = at - owner - 1
        return owner, first - bounds[owner], first - bounds[owner] + self.sizes[phrase], phrase


def _merged(first: np.ndarray, end: np.ndarray) -> list[dict]:
    order = np.argsort(first, kind="stable")
    first, reach = first[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.concatenate([[True], first[1:] > reach[:-1]]))
    return [{"start": a, "end": b} for a, b in zip(first[new].tolist(), reach[np.append(new[1:], len(first)) - 1].tolist())]


def _occurrences(documents: DataFrame, phrases: Phrases, text: str) -> Column:
    shared = documents.sparkSession.sparkContext.broadcast(phrases)  # at most _BLOCK_PHRASES phrases

    @F.arrow_udf(_FOUND)
    def found(texts: pa.Array) -> pa.Array:
        words, bounds = split_words(texts, PLAIN_WORDS)
        rows = [{"n_words": n, "spans": [], "items": []} for n in np.diff(bounds).tolist()]
        for a, b in runs_of_texts(bounds, _SHARD_WORDS):
            some = words.slice(bounds[a], bounds[b] - bounds[a])
            owner, first, end, phrase = shared.value.search(some, bounds[a : b + 1] - bounds[a])
            order = np.argsort(owner, kind="stable")
            cuts = np.flatnonzero(np.diff(owner[order])) + 1
            for part in np.split(order, cuts) if len(order) else []:
                row = rows[a + int(owner[part[0]])]
                row["spans"] = _merged(first[part], end[part])
                row["items"] = shared.value.items_of(np.unique(phrase[part]))
        kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string()))])
        return pa.array(rows, kind)

    return found.asNondeterministic()(F.col(text).cast("string"))


def _joined(left: Column, right: Column) -> Column:
    """Both findings of one text as one, with touching spans merged."""
    start = F.struct(F.array().cast("array<struct<start: long, end: long>>").alias("done"), F.lit(None).cast("struct<start: long, end: long>").alias("open"))
    put = lambda state: F.when(state["open"].isNull(), state["done"]).otherwise(F.concat(state["done"], F.array(state["open"])))
    grow = lambda state, span: F.when(
        state["open"]["end"] >= span["start"],
        F.struct(state["done"].alias("done"), F.struct(state["open"]["start"].alias("start"), F.greatest(state["open"]["end"], span["end"]).alias("end")).alias("open")),
    ).otherwise(F.struct(put(state).alias("done"), span.alias("open")))
    spans = F.aggregate(F.array_sort(F.concat(left["spans"], right["spans"])), start, grow, put)
    items = F.array_sort(F.array_union(left["items"], right["items"]))
    return F.struct(left["n_words"].alias("n_words"), spans.alias("spans"), items.alias("items"))


def benchmark_phrases(benchmark: DataFrame, width: int, item_id: str, text: str) -> DataFrame:
    """Every window of ``width`` words of every item, as ``item`` and ``phrase``; all words of a shorter item."""

    def cut(batches):
        for batch in batches:
            words, bounds = split_words(batch.column(1), PLAIN_WORDS)
            for item, a, b in zip(batch.column(0), bounds.tolist(), bounds[1:].tolist()):
                own = words.slice(a, b - a).to_pylist()
                found = sorted({" ".join(own[i : i + width]) for i in range(max(1, len(own) - width + 1))} - {""})
                yield pa.RecordBatch.from_arrays([pa.array([item.as_py()] * len(found), pa.string()), pa.array(found, pa.string())], names=["item", "phrase"])

    return benchmark.select(F.col(item_id).cast("string"), F.col(text).cast("string")).mapInArrow(cut, "item string, phrase string")


def benchmark_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """``documents`` with column ``leaked``: where passages of ``benchmark`` stand in each text.

    Words are runs of letters, digits and characters beyond ASCII, with A to Z in lower case. A phrase is a window
    of ``width`` words of an item, or the whole of a shorter one. ``leaked`` holds ``n_words``, ``spans`` (first
    word and last word + 1 of the merged occurrences, to be removed from training) and ``items`` (ids of the items
    with an occurring phrase, sorted as text; items without an id are not listed). Null and empty texts have no
    words; items without words and an empty benchmark match nothing. All rows and columns of ``documents`` stay,
    but an earlier column ``leaked`` is replaced.

    The phrases are searched in blocks of bounded size, however large the benchmark is.
    """
    phrases = stored(benchmark_phrases(benchmark, width, item_id, item_text))
    blocks = max(1, -(-phrases.count() // _BLOCK_PHRASES))
    rows = documents.select(F.struct(F.lit(0).alias("_0"), *documents.drop("leaked").columns).alias("row"), F.col(text).alias("text"))
    for k in range(blocks):
        block = phrases.filter(F.pmod(F.xxhash64("item", "phrase"), F.lit(blocks)) == k).toArrow()
        searched = Phrases(block.column("item").to_pylist(), block.column("phrase").to_pylist())
        found = _occurrences(documents, searched, "text")
        if "leaked" in rows.columns:
            both = stored(rows.withColumn("more", found))
            rows = both.select("row", "text", _joined(F.col("leaked"), F.col("more")).alias("leaked"))
        else:
            rows = rows.withColumn("leaked", found)
    return rows.select("row.*", "leaked").drop("_0")
