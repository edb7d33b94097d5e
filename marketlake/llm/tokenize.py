"""Token ids of texts under a word-level vocabulary of the ``tokenizers`` library."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import SparkSession

from marketlake.llm.words import WordHasher, Words

_CACHED_WORDS = 400_000
# How these vocabularies cut a word into parts before merging: suffixes, letters, digits, the rest.
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class _WordIds:
    """Token ids of words, remembered between texts under the hash of the word.

    All ids lie in one array; ``_at`` tells where those of a word begin and ``_count`` how many there
    are, by the word's number. ``_known`` holds the hashes in order and ``_number`` the number of each.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True
        entries = self._tokenizer.get_vocab(with_added_tokens=False)
        self._ends_part = np.zeros(max(entries.values()) + 1, dtype=bool)
        self._ends_part[[i for entry, i in entries.items() if entry.endswith("</w>")]] = True
        self._hasher = WordHasher(lower=True, cut_marks=True)
        self._reset()

    def _reset(self) -> None:
        self._known, self._number = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._at, self._count = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self._ids, self._used = np.zeros(1 << 18, np.uint32), 0

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text."""
        for _, words in self._hasher.batches(texts):
            keys, first, word = np.unique(words.hashes, return_index=True, return_inverse=True)
            numbers = self._numbers(keys, first, words)[word]
            counts = self._count[numbers]
            ends = np.concatenate([[0], np.cumsum(counts)])
            shift = np.repeat(self._at[numbers] - ends[:-1], counts)
            ids = self._ids[shift + np.arange(ends[-1])]
            bounds = ends[words.first].tolist()
            yield from (ids[a:b] for a, b in zip(bounds, bounds[1:]))

    def _numbers(self, keys: np.ndarray, first: np.ndarray, words: Words) -> np.ndarray:
        if len(self._known) > _CACHED_WORDS:
            self._reset()
        place = np.searchsorted(self._known, keys)
        new = np.ones(len(keys), dtype=bool)
        inside = place < len(self._known)
        new[inside] = self._known[place[inside]] != keys[inside]
        if new.any():
            data, at = words.data.tobytes(), first[new]
            spans = zip(words.starts[at].tolist(), words.ends[at].tolist())
            ids, counts = self._new([data[a:b].decode("utf-8") for a, b in spans])
            known = len(self._known)
            self._at = _with(self._at, known, self._used + np.cumsum(counts) - counts)
            self._count = _with(self._count, known, counts)
            self._ids = _with(self._ids, self._used, ids)
            self._used += len(ids)
            self._known = np.insert(self._known, place[new], keys[new])
            self._number = np.insert(self._number, place[new], np.arange(known, known + len(counts)))
            place = np.searchsorted(self._known, keys)
        return self._number[place]

    def _new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row and the number of each: encoded as one text, cut after their parts."""
        ids = self._encoded(" ".join(words))
        parts = np.array([1 if word.isalpha() else self._parts(word) for word in words])
        ends = np.concatenate([[0], np.flatnonzero(self._ends_part[ids]) + 1])
        if len(ends) - 1 == parts.sum():
            return ids, np.diff(ends[np.cumsum(parts)], prepend=0)
        each = [self._encoded(word) for word in words]
        return np.concatenate(each), np.array([len(x) for x in each])

    def _encoded(self, text: str) -> np.ndarray:
        found = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found[0].ids, dtype=np.uint32)

    @staticmethod
    def _parts(word: str) -> int:
        return len(_PARTS.findall(unicodedata.normalize("NFC", word).lower()))


def _with(values: np.ndarray, at: int, added: np.ndarray) -> np.ndarray:
    """``values`` with ``added`` from ``at`` on, in a larger array when there is no room."""
    if at + len(added) > len(values):
        values = np.concatenate([values[:at], np.zeros(at + 2 * len(added), values.dtype)])
    values[at : at + len(added)] = added
    return values


def word_encoder(
    spark: SparkSession, vocabulary: str
) -> Callable[[pa.Array], Iterator[np.ndarray]]:
    """A function for tasks that turns a text column into arrays of token ids, without special tokens.

    Fits vocabularies that ignore case, split at white space and drop it, so that a word has the same
    ids in every text. Each worker process keeps the ids of the words it has met: the broadcast object
    that holds the vocabulary lives as long as the process, and so does the cache inside it.
    """
    shared = spark.sparkContext.broadcast({"vocabulary": vocabulary})

    def encode(texts: pa.Array) -> Iterator[np.ndarray]:
        state = shared.value
        if "ids" not in state:
            state["ids"] = _WordIds(state["vocabulary"])
        return state["ids"].encode(texts)

    return encode
