"""Byte-level BPE encoding with a finite-state transducer, and streaming decoding.

The encoding of a text's prefix ends in one token, and two tokens may stand side by side when merging
their bytes leaves them apart. So the encoder need not search for merges: it reads one byte at a time,
and its state is the longest part just read that a token may begin with. A state knows the tokens that
can end there; the one that may stand beside the token before it is the right one. States and their
transitions are worked out when first taken and then only looked up, and there are never more than the
vocabulary has beginnings of tokens. A token is emitted once every place where a longer token might
still begin leads back to it, which takes no more lookahead than a few tokens.
"""

from __future__ import annotations

import base64
import codecs
import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PAIRS = 500_000
_SETTLED_BYTES = 1 << 12
_PIECES = 250_000
_CHUNK = 1 << 16
_NEVER = 1 << 62


def read_ranks(lines: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one base64 token and its rank a line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines.splitlines())}


class _State:
    """The part just ``read`` and the tokens that end with it, longest first, each with its length."""

    __slots__ = ("moves", "read", "tokens")

    def __init__(self, read: bytes, tokens: list[tuple[int, int]]):
        self.read, self.tokens, self.moves = read, tokens, {}


class MergeTransducer:
    """Encodes byte strings exactly as repeated lowest-rank merging does."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._beginnings = {token[:n] for token in ranks for n in range(1, len(token) + 1)}
        self._edges: dict[tuple, list | None] = {}
        self._apart: dict[tuple[int | None, int], bool] = {}
        self._start = _State(b"", [])
        self._states = {b"": self._start}

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two parts whose merge makes ``token``; None if merging its bytes never makes it."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranked = [self.ranks.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
            lowest = min(ranked)
            if lowest == _NEVER:
                return None
            at = ranked.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 else (token, token)

    def _edge(self, token: bytes, side: int) -> list[tuple[int, bytes]] | None:
        """What stands at one edge of ``token`` while it is built: each part, and when it is merged on."""
        key = (token, side)
        if key not in self._edges:
            steps, part, until = [], token, _NEVER
            while part is not None:
                steps.append((until, part))
                halves = self._halves(part)
                if halves is None:
                    steps = None
                    break
                until = self.ranks[part]
                part = halves[side] if len(part) > 1 else None
            self._edges[key] = steps and steps[::-1]
        return self._edges[key]

    def _follows(self, before: bytes | None, token: bytes) -> bool:
        """Whether ``token`` stays whole and apart from the token before it."""
        right = self._edge(token, 0)
        if right is None or before is None:
            return right is not None
        left = self._edge(before, 1)
        i = j = 0
        while True:
            (left_until, a), (right_until, b) = left[i], right[j]
            across = self.ranks.get(a + b, _NEVER)
            if across < left_until and across <= right_until and across != _NEVER:
                return False
            if left_until == right_until == _NEVER:
                return True
            if left_until <= right_until:
                i += 1
            else:
                j += 1

    def _move(self, state: _State, byte: int) -> _State:
        read = state.read + bytes((byte,))
        while read not in self._beginnings:
            read = read[1:]
        if read not in self._states:
            ends = [read[i:] for i in range(len(read))]
            tokens = [(self.ranks[x], len(x)) for x in ends if x in self.ranks and self._edge(x, 0)]
            self._states[read] = _State(read, tokens)
        state.moves[byte] = self._states[read]
        return state.moves[byte]

    def _may_follow(self, pair: tuple[int | None, int]) -> bool:
        if len(self._apart) > _PAIRS:
            self._apart.clear()
        before, token = pair
        found = self._apart[pair] = self._follows(self._tokens.get(before), self._tokens[token])
        return found

    def _path(self, last: list[int | None], end: int) -> list[int]:
        """The tokens up to the place ``end``, each found from the one after it."""
        out = []
        while end:
            out.append(last[end])
            end -= len(self._tokens[last[end]])
        return out[::-1]

    def _settled(self, last: list[int | None], open_bytes: int) -> int:
        """The latest place to which all places in the last ``open_bytes`` bytes lead back."""
        places = set(range(len(last) - 1 - open_bytes, len(last)))
        while len(places) > 1:
            latest = max(places)
            places.remove(latest)
            places.add(latest - len(self._tokens[last[latest]]))
        return places.pop()

    def encode(self, data: bytes) -> list[int]:
        if data in self.ranks:
            return [self.ranks[data]]
        apart, state, out = self._apart, self._start, []
        last: list[int | None] = [None]  # the token that ends at each place not yet settled
        for byte in data:
            state = state.moves.get(byte) or self._move(state, byte)
            for token, size in state.tokens:
                pair = last[-size], token
                found = apart.get(pair)
                if found or (found is None and self._may_follow(pair)):
                    last.append(token)
                    break
            if not len(last) % _SETTLED_BYTES:
                place = self._settled(last, len(state.read))
                out += self._path(last, place)
                del last[:place]
        return out + self._path(last, len(last) - 1)


class TextEncoder:
    """Encodes texts piece by piece; remembers the ids of frequent pieces."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self._machine = MergeTransducer(ranks)
        self._pieces = regex.compile(pattern)
        self._known: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        pieces = self._pieces.findall(text)
        found = list(map(self._known.get, pieces))
        if None in found:
            for i in [i for i, ids in enumerate(found) if ids is None]:
                found[i] = self._new(pieces[i])
        return np.frombuffer(b"".join(found), dtype=np.int32)

    def _new(self, piece: str) -> bytes:
        if piece not in self._known:
            if len(self._known) > _PIECES:
                self._known.clear()
            ids = self._machine.encode(piece.encode("utf-8"))
            self._known[piece] = np.array(ids, dtype=np.int32).tobytes()
        return self._known[piece]


def decode_stream(ids: np.ndarray, tokens: list[bytes]) -> Iterator[str]:
    """Text of a stream of ids, part by part; characters may be split between tokens and parts."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for at in range(0, len(ids), _CHUNK):
        yield machine.decode(b"".join(map(tokens.__getitem__, ids[at : at + _CHUNK].tolist())))
    yield machine.decode(b"", final=True)


def encode_documents(
    documents: DataFrame,
    ranks: str,
    pattern: str = SPLIT_PATTERN,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Per document its ``doc_id`` and the token ``ids`` of its whole text, without special tokens.

    ``ranks`` is the text of a rank file that holds every single byte. A null or empty text has no
    ids, a null id stays null, repeated rows are encoded each on its own, an empty table gives no
    rows and other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast({"ranks": ranks})

    def encoded(batches):
        state = shared.value
        if "encoder" not in state:
            gc.set_threshold(1_000_000, 20, 100)  # the machine's many live objects are no garbage
            state["encoder"] = TextEncoder(read_ranks(state["ranks"]), pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [state["encoder"].encode(x.as_py() or "") for x in part.column(1)]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], names=["doc_id", "ids"])

    rows = documents.select(F.col(doc_id).cast("long"), F.col(text).cast("string"))
    return rows.mapInArrow(encoded, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the decoded ``text``.

    Bytes that are no valid UTF-8 become replacement characters. Null ids decode to an empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast({"ranks": ranks})

    def decoded(batches):
        state = shared.value
        if "tokens" not in state:
            found = read_ranks(state["ranks"])
            state["tokens"] = [b""] * (max(found.values()) + 1)
            for token, rank in found.items():
                state["tokens"][rank] = token
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = part.column(1)
                flat, ends = ids.flatten().to_numpy(), np.cumsum([0, *(len(x or ()) for x in ids)])
                texts = ["".join(decode_stream(flat[a:b], state["tokens"])) for a, b in zip(ends, ends[1:])]
                columns = [*part.columns, pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids array<int>, text string")
