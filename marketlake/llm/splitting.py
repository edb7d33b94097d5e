"""Words of text columns as Arrow arrays, cut without making a Python string per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A to Z in lower case; every other ASCII character that is neither a letter nor a digit becomes a space.
PLAIN_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def split_words(texts: pa.Array, table: bytes | None = None) -> tuple[pa.Array, np.ndarray]:
    """All words of a text column in a row, and where the words of each text begin and end.

    Words are parted by space and the control characters tab to carriage return. ``table`` first replaces
    single bytes, as ``bytes.translate`` does. Null texts have no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if table:
        texts = pa.concat_arrays([texts])
        offsets, data = texts.buffers()[1:]
        changed = pa.py_buffer((data.to_pybytes() if data else b"").translate(table))
        texts = pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, changed], offset=texts.offset)
    lists = pc.ascii_split_whitespace(texts)
    words, sizes = lists.flatten(), pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    full = pc.not_equal(pc.binary_length(words), 0)  # white space at either end leaves an empty word
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    return words.filter(full), before[np.concatenate([[0], np.cumsum(sizes)])]


def runs_of_texts(bounds: np.ndarray, most_words: int) -> Iterator[tuple[int, int]]:
    """Runs of whole texts with at most ``most_words`` words together; a longer text stands alone."""
    at, last = 0, len(bounds) - 1
    while at < last:
        upto = int(np.searchsorted(bounds, bounds[at] + most_words, side="right")) - 1
        upto = min(max(upto, at + 1), last)
        yield at, upto
        at = upto
