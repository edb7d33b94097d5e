"""Packing tokenised documents into training sequences of a fixed window.

Minimum bin slack: the remaining pieces of a task are a multiset of lengths, and each window takes
the sub-multiset whose sum comes closest to the window. A bitset holds the reachable sums (bit s is
set when some pieces add up to s); the states before each length are kept, so the counts are read
back from the best sum. When many pieces have the same lengths, one solution fills many windows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tokenize import word_encoder

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)


def fullest_window(counts: dict[int, int], window: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum is as close to ``window`` as can be.

    ``counts`` maps length to pieces available. The longest piece is always taken, so every call
    makes progress on the pieces that are hardest to place.
    """
    longest = max(counts)
    room = window - longest
    fits = (1 << (room + 1)) - 1
    reach, before = 1, []
    for length in sorted((n for n in counts if n <= room or n == longest), reverse=True):
        left = counts[length] - (length == longest)
        take = 1
        while left > 0 and length * take <= room:
            take = min(take, left)
            before.append((length, take, reach))
            reach |= reach << (length * take) & fits
            left -= take
            take *= 2
        if reach >> room & 1:
            break
    total = reach.bit_length() - 1
    chosen: dict[int, int] = defaultdict(int)
    chosen[longest] = 1
    for length, take, earlier in reversed(before):
        if not earlier >> total & 1:
            total -= length * take
            chosen[length] += take
    return chosen


class Packer:
    """Deals pieces of documents to windows; holds at most ``pool`` unplaced pieces."""

    def __init__(self, window: int, pool: int, first_sequence: int):
        self.window, self.pool, self.sequence = window, pool, first_sequence
        self.waiting: dict[int, list] = defaultdict(list)
        self.held = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        """Whole windows of a long document go out at once; its rest waits for company."""
        whole = len(ids) - len(ids) % self.window
        for start in range(0, whole, self.window):
            yield from self._place([(doc_id, start, ids[start : start + self.window], len(ids))])
        if whole < len(ids):
            self.waiting[len(ids) - whole].append((doc_id, whole, ids[whole:], len(ids)))
            self.held += 1
        if self.held >= self.pool:
            yield from self._fill(self.pool // 2)

    def finish(self) -> Iterator[tuple]:
        """Place everything left. What no longer fills a window is cut into powers of two."""
        yield from self._fill(0)

    def _fill(self, keep: int) -> Iterator[tuple]:
        while self.held > keep:
            counts = {length: len(pieces) for length, pieces in self.waiting.items()}
            chosen = fullest_window(counts, self.window)
            slack = self.window - sum(length * n for length, n in chosen.items())
            repeats = min(counts[length] // n for length, n in chosen.items()) if slack == 0 else 1
            for _ in range(max(1, min(repeats, self.held - keep))):
                window = [self._take(length) for length, n in chosen.items() for _ in range(n)]
                if slack and self.waiting:
                    doc_id, start, ids, total = self._take(min(self.waiting))
                    window.append((doc_id, start, ids[:slack], total))
                    self.waiting[len(ids) - slack].append((doc_id, start + slack, ids[slack:], total))
                    self.held += 1
                    slack = 0
                yield from self._place(window) if slack == 0 else self._place_tail(window)

    def _take(self, length: int) -> tuple:
        pieces = self.waiting[length]
        piece = pieces.pop()
        if not pieces:
            del self.waiting[length]
        self.held -= 1
        return piece

    def _place_tail(self, window: list[tuple]) -> Iterator[tuple]:
        left = sum(len(piece[2]) for piece in window)
        while left:
            size = 1 << (left.bit_length() - 1)
            part, room = [], size
            while room:
                doc_id, start, ids, total = window.pop()
                part.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    window.append((doc_id, start + room, ids[room:], total))
                room -= len(part[-1][2])
            yield from self._place(part)
            left -= size

    def _place(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in pieces:
            yield doc_id, start, ids, total, self.sequence, offset
            offset += len(ids)
        self.sequence += 1


def _to_batch(pieces: list[tuple]) -> pa.RecordBatch:
    doc_ids, starts, ids, totals, sequences, offsets = zip(*pieces)
    lengths = [len(x) for x in ids]
    tokens = pa.array([x.tobytes() for x in ids], pa.binary())
    columns = [doc_ids, starts, lengths, tokens, totals, sequences, offsets]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.int64()] * 3 + [None] + [pa.int64()] * 3
    return pa.RecordBatch.from_arrays(
        [x if kind is None else pa.array(x, kind) for x, kind in zip(columns, kinds)], names=names
    )


def pack(
    documents: DataFrame,
    vocabulary: str,
    end_id: int = 1,
    window: int = 2048,
    doc_id: str = "doc_id",
    text: str = "text",
    pool: int = 8192,
) -> DataFrame:
    """Tokenise every document, end it with ``end_id`` and pack all tokens into sequences.

    ``vocabulary`` is the text of a ``tokenizers`` file. Returns one row per piece: the document, the
    piece's start in it, its token ids as little-endian unsigned 32-bit integers, the document's token count, the sequence and the piece's
    place there. Each token lies in exactly one piece. Sequences hold ``window`` tokens, or a smaller
    power of two for the last tokens of a task, so none needs padding. A null text counts as empty, a
    null id stays null, repeated rows are packed each on its own, an empty table gives no rows and
    other columns are ignored. A task keeps at most ``pool`` unplaced pieces.
    """
    encode = word_encoder(documents.sparkSession, vocabulary)

    def packed(batches):
        packer = Packer(window, pool, TaskContext.get().partitionId() << 33)
        out, tokens = [], 0
        for batch in batches:
            for key, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                for piece in packer.add(key, np.append(ids, np.uint32(end_id))):
                    out.append(piece)
                    tokens += len(piece[2])
                if tokens > 2_000_000:
                    yield _to_batch(out)
                    out, tokens = [], 0
        out.extend(packer.finish())
        if out:
            yield _to_batch(out)

    rows = documents.select(F.col(doc_id).cast("long"), F.col(text))
    return rows.mapInArrow(packed, PIECES)
