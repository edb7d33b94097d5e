"""Language identification by words, with character n-grams for words never seen before.

A known word scores its log frequency in each language. An unknown word falls back to the longest
n-grams that are known, and from those to shorter ones, so every word with a letter says something.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
_LONGEST = 4
_CACHED_WORDS = 150_000


def sampled(labelled: DataFrame, key: str, most_rows: int) -> DataFrame:
    """About ``most_rows`` rows chosen by a hash of ``key``, or all of them if there are fewer."""
    share = min(1.0, most_rows / max(1, labelled.count()))
    return labelled.filter(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < int(share * (1 << 30)))


def fit(
    documents: DataFrame,
    most_documents: int = 20_000,
    most_words: int = 60_000,
    most_ngrams: int = 60_000,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
) -> dict:
    """Word and n-gram frequencies per language, learned from labelled documents.

    Counts over a sample of about ``most_documents`` documents and keeps the most frequent
    ``most_words`` words and ``most_ngrams`` n-grams, which bounds the model. Rows without text or
    language are left out. Without any labelled row the model knows no language and every text is
    undetermined.
    """
    known = documents.select(
        F.col(doc_id).alias("id"), F.lower(F.col(text)).alias("text"), F.col(lang).cast("string").alias("lang")
    ).filter("text is not null and lang is not null")
    words = (
        sampled(known, "id", most_documents)
        .select("lang", F.explode(F.regexp_extract_all("text", F.lit(r"(\p{L}+)"), 1)).alias("part"))
        .groupBy("lang", "part")
        .agg(F.count("*").alias("n"))
    ).persist()
    padded = F.concat(F.lit("<"), "part", F.lit(">"))
    sizes = F.explode(F.sequence(F.lit(1), F.lit(_LONGEST)))
    starts = F.sequence(F.lit(1), F.length("word") - F.col("size") + 1)
    grams = (
        words.select("lang", "n", padded.alias("word"))
        .select("lang", "n", "word", sizes.alias("size"))
        .filter("length(word) >= size")
        .select("lang", "n", F.explode(F.transform(starts, lambda i: F.substring("word", i, F.col("size")))).alias("part"))
        .groupBy("lang", "part")
        .agg(F.sum("n").alias("n"))
    )
    totals = {row["lang"]: row["n"] for row in words.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    model = {"languages": sorted(totals)}
    total = np.array([totals[x] for x in model["languages"]], dtype=float)
    for name, counts, most in (("words", words, most_words), ("ngrams", grams, most_ngrams)):
        by_part = counts.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("n"), F.sum("n").alias("all"))
        parts, seen = {}, []
        for row in by_part.orderBy(F.desc("all"), "part").limit(most).toLocalIterator():
            parts[row["part"]] = len(parts)
            seen.append(np.array([row["n"].get(x, 0) for x in model["languages"]], dtype=np.float32))
        scores = np.log((np.array(seen, dtype=float).reshape(-1, len(total)) + 0.5) / total) if seen else np.zeros((0, len(total)))
        scores -= scores.max(axis=1, keepdims=True, initial=-np.inf)
        model[name] = parts, scores.astype(np.float32)
    words.unpersist()
    return model


class Identifier:
    """Scores texts under a fitted model; remembers the scores of words."""

    def __init__(self, model: dict):
        self.languages = model["languages"]
        self._words, self._word_scores = model["words"]
        self._ngrams, self._ngram_scores = model["ngrams"]
        self._letter, self._word = regex.compile(r"\p{L}"), regex.compile(r"\p{L}+")
        self._reset()

    def _reset(self) -> None:
        self._at: dict[str, int] = {}
        self._scores = np.zeros((1024, len(self.languages) + 1), dtype=np.float32)  # last: how far the word is known

    def _unseen(self, word: str) -> np.ndarray:
        padded, found, at = f"<{word}>", [], 0
        while at < len(padded):
            for size in range(min(_LONGEST, len(padded) - at), 0, -1):
                if (known := self._ngrams.get(padded[at : at + size])) is not None:
                    found.append(known)
                    break
            at += size
        return self._ngram_scores[found].sum(axis=0) / 2

    def _known_part(self, word: str) -> float:
        padded = f"<{word}>"
        size = min(_LONGEST, len(padded))
        count = len(padded) - size + 1
        return sum(padded[i : i + size] in self._ngrams for i in range(count)) / count / 2

    def _index(self, word: str) -> int:
        at = self._at[word] = len(self._at)
        if at >= len(self._scores):
            self._scores = np.concatenate([self._scores, np.zeros_like(self._scores)])
        known = self._words.get(word)
        self._scores[at, :-1] = self._unseen(word) if known is None else self._word_scores[known]
        self._scores[at, -1] = self._known_part(word) if known is None else 1
        return at

    def identify(self, text: str | None) -> tuple[str, float, float]:
        if not text or not self.languages or not self._letter.search(text):
            return UNDETERMINED, 0.0, 0.0
        if len(self._at) > _CACHED_WORDS:
            self._reset()
        words = self._word.findall(text.lower())
        found = list(map(self._at.get, words))
        if None in found:
            found = [self._at[w] if w in self._at else self._index(w) for w in words]
        *total, known = self._scores[found].sum(axis=0, dtype=float)
        total = np.array(total)
        chances = np.exp(total - total.max())
        return self.languages[int(total.argmax())], float(1 / chances.sum()), float(known / len(words))


def identify(documents: DataFrame, model: dict, text: str = "text") -> Column:
    """Column ``struct<lang, score, known>`` for the whole text: the likeliest language and its probability.

    ``known`` tells how far the model knows the text at all, from 0 to 1: the mean over its words of 1 for a
    known word, else half the share of the word's longest n-grams that are known. A text that is null or has
    no letter is ``und`` with score and ``known`` 0. Equal scores go to the language that
    sorts first. No other column is read.
    """
    shared = documents.sparkSession.sparkContext.broadcast({"model": model})

    @F.arrow_udf("struct<lang: string, score: double, known: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        state = shared.value
        if "identifier" not in state:
            state["identifier"] = Identifier(state["model"])
        found = [state["identifier"].identify(x.as_py()) for x in texts]
        langs, scores, known = zip(*found) if found else ((), (), ())
        columns = [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(known, pa.float64())]
        return pa.StructArray.from_arrays(columns, names=["lang", "score", "known"])

    return predicted(F.col(text).cast("string"))
