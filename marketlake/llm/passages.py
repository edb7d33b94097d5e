"""Removing passages that occur more than once in a corpus, found with FM-indexes.

Every window of words belongs to the smallest hash among its inner word runs, its anchor. Equal windows
have equal anchors, so the corpus is cut into segments of windows with one anchor and the segments are
dealt to shards by it; a segment whose anchor no other has is shipped only if a window repeats within
it. Each shard builds a compressed index of its segments, a wavelet matrix over their Burrows-Wheeler transform, and
streams them through it: backward search keeps the range of places where the words read so far occur and
gives the stretches that occur at least twice.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.steps import stored
from marketlake.llm.words import WordHasher, mix, windows

_RUN = 8
_PROBE = 4
_SHARD_WORDS = 1_000_000
_CROWD = 256


class FMIndex:
    """Counts word sequences in a text of small integers; 0 separates the parts of the text."""

    def __init__(self, text: np.ndarray, longest: int):
        self.size, self.levels = len(text), max(1, int(text.max()).bit_length())
        order = self._sorted_suffixes(text, longest)
        column = text[order - 1]
        self._bits, self._ones, self._zeros = [], [], []
        for level in reversed(range(self.levels)):
            bit = column >> level & 1
            padded = np.zeros(len(bit) // 64 * 64 + 64, dtype=np.uint8)
            padded[: len(bit)] = bit
            packed = np.packbits(padded, bitorder="little").view(np.uint64)
            counts = np.bitwise_count(packed).astype(np.int64)
            self._bits.append(packed)
            self._ones.append(np.cumsum(counts) - counts)
            self._zeros.append(len(bit) - int(bit.sum()))
            column = np.concatenate([column[bit == 0], column[bit == 1]])
        symbols = np.arange(int(text.max()) + 1)
        totals = np.bincount(text, minlength=len(symbols))
        self._shift = np.cumsum(totals) - totals - self._follow(symbols, np.zeros(len(symbols), np.int64))

    @staticmethod
    def _sorted_suffixes(text: np.ndarray, longest: int) -> np.ndarray:
        """Suffixes in the order of their first ``longest`` symbols at least."""
        rank, size, done = text.astype(np.int64), len(text), 1
        while True:
            order = np.argsort(rank, kind="stable")
            if done >= longest:
                return order
            ranked = rank[order]
            rank = np.empty(size, np.int64)
            rank[order] = np.cumsum(np.concatenate([[0], ranked[1:] != ranked[:-1]]))
            rank = rank * (size + 1) + np.concatenate([rank[done:] + 1, np.zeros(min(done, size), np.int64)])
            done *= 2

    def _follow(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, (bits, ones, zeros) in enumerate(zip(self._bits, self._ones, self._zeros)):
            word = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            count = ones[word] + np.bitwise_count(bits[word] & below)
            at = np.where(symbols >> (self.levels - 1 - level) & 1, zeros + count, at - count)
        return at

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the sequences that put one more symbol before those of the given ranges."""
        ends = self._follow(np.concatenate([symbols, symbols]), np.concatenate([low, high]))
        low, high = np.split(ends, 2)
        return low + self._shift[symbols], high + self._shift[symbols]


def repeated_windows(index: FMIndex, text: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """For each part ``text[start:end]`` a bit mask of its windows that occur twice or more in the index.

    All parts are searched side by side, from their last window to the first. A window is first probed by
    its leading words. If it occurs twice, the search goes on to the left as long as that holds, which
    settles all windows it passes. A sequence that occurs once settles every window around it.
    """
    masks = np.zeros(len(starts), dtype=np.int64)
    lane = np.arange(len(starts))
    at = ends - width  # first word of the window in question
    upto = at + _PROBE  # end of the words under search
    place = upto.copy()  # first word read so far
    low, high = np.zeros(len(lane), np.int64), np.full(len(lane), index.size, np.int64)
    while len(lane):
        place -= 1
        low, high = index.extend(text[place], low, high)
        twice = high - low >= 2
        whole = upto - at == width
        settled = twice & whole & (place <= at)
        masks[lane[settled]] |= np.int64(1) << (place - starts[lane])[settled]
        probed = twice & ~whole & (place == at)
        # After a miss the next window is the one before it that does not hold the missed words.
        at = np.where(twice, at, np.where(place < at, place, upto - 1 - width))
        again = probed | ~twice
        upto = np.where(again, at + np.where(probed, width, _PROBE), upto)
        place = np.where(again, upto, place)
        low, high = np.where(again, 0, low), np.where(again, index.size, high)
        going = (at >= starts[lane]) & (place > starts[lane])
        lane, at, upto, place, low, high = (x[going] for x in (lane, at, upto, place, low, high))
    return masks


def _segments(hashes: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, first window and number of windows of each segment of a text.

    The last array tells whether a window occurs twice within the segment.
    """
    runs, inner = windows(hashes, _RUN), width - _RUN + 1
    anchor, reach = runs, 1
    while reach < inner:  # smallest of more and more runs, by overlapping halves
        step = min(reach, inner - reach)
        anchor, reach = np.minimum(anchor[:-step], anchor[step:]), reach + step
    at = np.arange(len(anchor))
    changed = np.concatenate([[True], anchor[1:] != anchor[:-1]])
    begun = np.maximum.accumulate(np.where(changed, at, 0))
    first = np.flatnonzero((at - begun) % inner == 0)
    count = np.diff(first, append=len(anchor))
    whole = windows(hashes, width)  # the first and the last window cover a segment
    content = mix(mix(whole[first]) + whole[first + count - 1] + count.astype(np.uint64))
    order, segment = np.argsort(whole, kind="stable"), np.repeat(np.arange(len(first)), count)
    ranked, within = whole[order], segment[order]
    repeats = np.zeros(len(first), dtype=bool)
    repeats[within[1:][(ranked[1:] == ranked[:-1]) & (within[1:] == within[:-1])]] = True
    return anchor[first], content, first, count, repeats


def _texts(column: pa.Array, hasher: WordHasher):
    """Word hashes of each text of a column."""
    for _, words in hasher.batches(column):
        for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
            yield words.hashes[a:b]


def _batch(schema: str, *columns) -> pa.RecordBatch:
    names = [field.split()[0] for field in schema.split(", ")]
    arrays = [x.view(np.int64) if isinstance(x, np.ndarray) and x.dtype == np.uint64 else x for x in columns]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], names=names)


_SEGMENT = "anchor long, content long, row_id long, text_key long, first long, count long, repeats boolean"
_PIECE = "anchor long, content long, copies long, words array<bigint>, window long, bit long"
_MASK = "content long, mask long"


def _cut(width: int):
    def cut(batches):
        hasher = WordHasher()
        for batch in batches:
            ids, keys = (batch.column(i).to_numpy() for i in range(2))
            for i, hashes in enumerate(_texts(batch.column(2), hasher)):
                if len(hashes) >= width:
                    anchor, content, first, count, repeats = _segments(hashes, width)
                    row = np.full((2, len(first)), [[ids[i]], [keys[i]]])
                    yield _batch(_SEGMENT, anchor, content, *row, first, count, repeats)

    return cut


def _shared(batches):
    """Rows that repeat or share their anchor with the row before or after, from rows sorted by anchor."""
    held, before = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        anchor = table.column(0).to_numpy()
        same = np.concatenate([[before is not None and before == anchor[0]], anchor[1:] == anchor[:-1]])
        repeats = table.column("repeats").to_numpy()
        keep = (same | np.append(same[1:], False) | repeats)[:-1]
        yield from table.slice(0, len(anchor) - 1).filter(pa.array(keep)).to_batches()
        held = table.slice(len(anchor) - 1).to_batches()[0]
        before = anchor[-2] if len(anchor) > 1 else before
    if held is not None and (held.column("repeats")[0].as_py() or before == held.column(0)[0].as_py()):
        yield held


def _pieces(width: int):
    """Words of the wanted segments; those of a crowded anchor as the hashes of their windows."""

    def pieces(batches):
        hasher = WordHasher()
        for batch in batches:
            wanted = batch.column(1).to_pylist()
            for segments, hashes in zip(wanted, _texts(batch.column(0), hasher)):
                rows = []
                for x in segments:
                    words = hashes[x["first"] : x["first"] + x["count"] + width - 1]
                    row = {"anchor": x["anchor"], "content": x["content"], "copies": x["copies"]}
                    if x["kinds"] <= _CROWD:
                        rows.append(row | {"words": words.view(np.int64)})
                    else:
                        found = windows(words, width).view(np.int64).tolist()
                        rows += [row | {"window": w, "bit": 1 << i} for i, w in enumerate(found)]
                names = [field.split()[0] for field in _PIECE.split(", ")]
                kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())] + [pa.int64()] * 2
                columns = [pa.array([row.get(n) for row in rows], k) for n, k in zip(names, kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return pieces


def _search(width: int):
    """Builds an index for each run of whole anchors of about a million words and searches it."""

    def found(parts: list[pa.Table]) -> pa.RecordBatch:
        table = pa.concat_tables(parts).combine_chunks()
        words, copies = table.column("words").combine_chunks(), table.column("copies").to_numpy()
        sizes = np.array([len(x) for x in words])
        _, symbols = np.unique(words.flatten().to_numpy(), return_inverse=True)
        ends = np.cumsum(sizes + 1) - 1
        text = np.zeros(ends[-1] + 1, dtype=np.int64)
        inside = np.ones(len(text), dtype=bool)
        inside[ends] = False
        text[inside] = symbols + 1
        once = copies == 1
        again = [text[a : b + 1] for a, b in zip((ends - sizes)[~once], ends[~once])]
        index = FMIndex(np.concatenate([text, *again]), 2 * width)
        masks = repeated_windows(index, text, (ends - sizes)[once], ends[once], width)
        return _batch(_MASK, table.column("content").to_numpy()[once], masks)

    def search(batches):
        parts, held = [], 0
        for batch in batches:
            table = pa.Table.from_batches([batch])
            while table.num_rows:
                anchor = table.column("anchor").to_numpy()
                if held < _SHARD_WORDS:
                    some = 1 + (_SHARD_WORDS - held) // (2 * width)
                    part, table = table.slice(0, some), table.slice(some)
                elif parts[-1].column("anchor")[-1].as_py() == anchor[0]:
                    some = int(np.searchsorted(anchor, anchor[0], side="right"))
                    part, table = table.slice(0, some), table.slice(some)
                else:
                    yield found(parts)
                    parts, held = [], 0
                    continue
                parts.append(part)
                held += part.num_rows * 2 * width
        if parts:
            yield found(parts)

    return search


def repeated_spans(documents: DataFrame, width: int = 35, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Windows of ``width`` words that occur more than once in the corpus, the same text included.

    Returns ``text_key`` (``xxhash64`` of the text) with ``firsts`` and ``masks``: bit j of a mask stands
    for the window that begins at word ``first + j``. Texts without such a window are absent. Repeated
    rows count as occurrences; null and short texts have no windows.
    """
    if not 2 * _RUN < width < 64 + _RUN - 1:
        raise ValueError("width must lie between 17 and 70 words")
    key = F.xxhash64(F.col(text).cast("string"))
    texts = documents.select(
        F.coalesce(F.col(doc_id).cast("long"), key).alias("row_id"), key.alias("text_key"), F.col(text).cast("string").alias("text")
    ).filter("text is not null")
    cut = texts.mapInArrow(_cut(width), _SEGMENT).repartition("anchor").sortWithinPartitions("anchor")
    shared = stored(cut.mapInArrow(_shared, _SEGMENT))
    sample = F.min(F.struct("row_id", "text_key", "first", "count")).alias("sample")
    contents = stored(shared.groupBy("anchor", "content").agg(F.count("*").alias("copies"), sample, F.first("repeats").alias("repeats")))
    kinds = contents.groupBy(F.col("anchor").alias("of")).agg(F.count("*").alias("kinds"), F.max("repeats").alias("within"))
    kinds = kinds.filter("kinds > 1 or within").select("of", "kinds")
    wanted = F.struct("anchor", "content", "copies", "kinds", "sample.first", "sample.count")
    mixed = (
        contents.join(kinds, F.col("anchor") == F.col("of"))
        .groupBy(F.col("sample.row_id").alias("id"), F.col("sample.text_key").alias("key"))
        .agg(F.collect_list(wanted).alias("wanted"))
    )
    sources = texts.join(mixed, (F.col("row_id") == F.col("id")) & (F.col("text_key") == F.col("key")))
    pieces = stored(sources.select("text", "wanted").mapInArrow(_pieces(width), _PIECE))
    sharded = pieces.filter("words is not null").select("anchor", "content", "copies", "words")
    searched = sharded.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_search(width), _MASK)
    crowded = pieces.filter("window is not null").select("content", "copies", "window", "bit")
    often = crowded.groupBy(F.col("window").alias("w")).agg(F.sum("copies").alias("n")).filter("n > 1").select("w")
    counted = crowded.join(often, F.col("window") == F.col("w")).groupBy("content").agg(F.bit_or("bit").alias("mask"))
    copied = contents.filter("copies > 1").select("content", F.lit(-1).cast("long").alias("mask"))
    masks = searched.filter("mask != 0").union(counted).union(copied).groupBy(F.col("content").alias("c")).agg(F.bit_or("mask").alias("mask"))
    places = shared.select("text_key", "first", "count", "content").distinct()
    within = F.expr("mask & (shiftleft(1L, cast(count as int)) - 1)").alias("mask")
    spans = places.join(masks, F.col("content") == F.col("c")).select("text_key", F.struct("first", within).alias("span"))
    spans = spans.groupBy("text_key").agg(F.collect_list("span").alias("spans"))
    return spans.select("text_key", F.col("spans.first").alias("firsts"), F.col("spans.mask").alias("masks"))


def remove_repeated_passages(
    documents: DataFrame, width: int = 35, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``documents`` with column ``cleaned``: the text without any word of a repeated window.

    ``cleaned`` holds ``text`` (the kept words joined by one space), ``n_words`` and ``n_removed``. Windows
    are judged on the input, so all occurrences of a passage go. A null or empty text has no words. All
    rows and other columns stay as they are, except that an earlier column ``cleaned`` is replaced.
    """

    @F.pandas_udf("text string, n_words long, n_removed long")
    def without(texts: pd.Series, firsts: pd.Series, masks: pd.Series) -> pd.DataFrame:
        rows = []
        for value, starts, bits in zip(texts, firsts, masks):
            words = (value or "").encode("utf-8").split()  # splits at ASCII white space only
            kept = words
            if starts is not None:
                change = np.zeros(len(words) + 1, dtype=np.int64)
                at, bit = np.nonzero(np.asarray(bits)[:, None] >> np.arange(63) & 1)
                begins = np.asarray(starts)[at] + bit
                np.add.at(change, begins, 1)
                np.add.at(change, begins + width, -1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            rows.append((b" ".join(kept).decode("utf-8"), len(words), len(words) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    spans = repeated_spans(documents, width, doc_id, text)
    key = F.xxhash64(F.col(text).cast("string"))
    rows = documents.select(F.struct(F.lit(0).alias("_0"), *documents.drop("cleaned").columns).alias("row"), key.alias("key"), F.col(text).cast("string").alias("value"))
    joined = rows.join(spans, F.col("key") == F.col("text_key"), "left")
    once = without.asNondeterministic()  # later filters on the column must not repeat the work
    return joined.select("row.*", once("value", "firsts", "masks").alias("cleaned")).drop("_0")
