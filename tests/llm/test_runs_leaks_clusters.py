"""Periodic runs, benchmark passages and k-means clusters against plain brute force, on small built rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import clustering, contamination, repetition


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end - at + q >= max(6, 4 * q):
                found.setdefault((at, end - at + q), q)
            at = end + 1
    return sorted(((start, length, q) for (start, length), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_comparing_all_periods(spark):
    draw = random.Random(1)
    texts = [None, "", " \n\t", "one", "a " * 5, " a" * 6, "é\x85é " * 9, "x" * 70000]
    for _ in range(250):  # invented words; half of the texts repeat themselves from somewhere on
        kinds, words = draw.choice([1, 2, 3, 30]), []
        start, period = draw.randrange(60), draw.randint(1, 12)
        for i in range(draw.choice([3, 10, 60, 300])):
            words.append(words[i - period] if i >= start + period and kinds > 2 else f"w{draw.randrange(kinds)}")
        texts.append("\n".join(words))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = rows.select("doc_id", "text", repetition.without_repetition(F.col("text")).alias("found")).collect()
    assert len(found) == len(texts)
    for row in found:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", row["text"] or "") if w]
        runs = _runs(words)
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert [tuple(r) for r in row["found"]["runs"]] == runs
        assert row["found"]["text"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert row["found"]["n_words"] == len(words)


def test_runs_in_an_empty_table_and_of_one_period(spark):
    empty = spark.createDataFrame([], "text string")
    assert empty.select(repetition.without_repetition(F.col("text"))).count() == 0
    with pytest.raises(ValueError):
        repetition.without_repetition(F.col("text"), least_repeats=1)


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text: str | None) -> list[str]:
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def _leaks(text: str | None, items: list[tuple], width: int) -> tuple[int, set[int], list[str]]:
    words, hit, hits = _words(text), set(), set()
    for item, item_text in items:
        own = _words(item_text)
        for i in range(max(1, len(own) - width + 1)):
            window = own[i : i + width]
            for at in range(len(words) - len(window) + 1):
                if window and words[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    hits.add(item)
    return len(words), hit, sorted(str(x) for x in hits if x is not None)


@pytest.mark.parametrize("block", [200_000, 40])
def test_leaks_equal_comparing_all_windows(spark, monkeypatch, block):
    monkeypatch.setattr(contamination, "_BLOCK_PHRASES", block)
    monkeypatch.setattr(contamination, "_SHARD_WORDS", 300)
    draw = random.Random(2)
    vocabulary = [f"W{i}é" for i in range(8)] + [f"v{i}" for i in range(60)]  # invented words
    text = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    items = [(i, text(draw.choice([2, 5, 9, 10, 25]))) for i in range(20)]
    documents = []
    for i in range(80):
        words = text(draw.choice([0, 4, 30, 90]))
        for _ in range(draw.randrange(3)):
            item = draw.choice(items)[1]
            start, at = draw.randrange(len(item)), draw.randrange(len(words) + 1)
            words[at:at] = item[start : start + draw.randint(5, 25)]
        documents.append((i, draw.choice([" ", "-", ", "]).join(words), "x", 1))
    documents += [(90, None, "x", 1), (91, "", None, 1), (91, "", None, 1), (92, "?! --", "x", 1)]
    items = [(i, " ".join(words)) for i, words in items] + [(30, None), (31, ""), (None, "v1 v2 v3"), (3, "v4 v5 v6"), (3, "v4 v5 v6")]
    found = contamination.benchmark_spans(
        spark.createDataFrame(documents, "doc_id long, text string, row string, leaks int").repartition(2),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in found) == sorted((d[0], d[1] or "") for d in documents)
    for row in found:
        spans = [range(a, b) for a, b in row["leaked"]["spans"]]
        assert all(a.stop < b.start for a, b in zip(spans, spans[1:]))
        assert (row["leaked"]["n_words"], {i for s in spans for i in s}, row["leaked"]["items"]) == _leaks(row["text"], items, 10)


def test_an_empty_benchmark_leaks_nothing(spark):
    documents = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination.benchmark_spans(documents, none).select("leaked.n_words", F.size("leaked.spans")).first() == (3, 0)
    assert contamination.benchmark_spans(documents.limit(0), documents.withColumnRenamed("doc_id", "item_id")).count() == 0


def _clustered(rows: list[tuple], count: int, rounds: int, size: int) -> dict:
    kept = {i: [int(np.floor(64 * float(x))) for x in v] for i, v in rows if v and len(v) == size and all(x is not None and np.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:count]
    centroids = [kept[i] for i in first]
    squared = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for step in range(rounds + 1):
        nearest = {i: min(range(len(centroids)), key=lambda c: squared(v, centroids[c])) for i, v in kept.items()}
        for c in range(len(centroids)) if step < rounds else ():
            own = [kept[i] for i in kept if nearest[i] == c]
            centroids[c] = [sum(column) // len(own) for column in zip(*own)] if own else centroids[c]
    return {i: (c, squared(kept[i], centroids[c]), centroids[c]) for i, c in nearest.items()}


@pytest.mark.parametrize("seed", range(3))
def test_clusters_equal_comparing_all_distances(spark, seed):
    draw = np.random.default_rng(seed)
    centres = draw.standard_normal((5, 4)) * 3
    rows = [(i, (centres[i % 5] + draw.standard_normal(4) * [0.1, 1][i % 2]).round(1).tolist()) for i in range(400)]
    rows += [(500, None), (501, []), (502, [1.0] * 3), (503, [float("nan")] * 4), (504, [float("inf")] * 4), (505, [None] * 4), (506, [0.0] * 4), (507, [0.0] * 4)]
    table = spark.createDataFrame([(*row, 7) for row in rows], "vec_id long, embedding array<double>, cluster int").repartition(3)
    found = clustering.clusters(table, count=6, rounds=4, size=4).collect()
    expected = _clustered(rows, 6, 4, 4)
    assert {r["vec_id"]: (r["cluster"], r["distance"], r["centroid"]) for r in found} == expected
    assert {r["inertia"] for r in found} == {sum(d for _, d, _ in expected.values())}
    for r in found:
        assert r["cluster_inertia"] == sum(d for c, d, _ in expected.values() if c == r["cluster"])


def test_fewer_vectors_than_clusters(spark):
    rows = [(1, [0.5, 1.0]), (1, [0.5, 1.0]), (2, [3.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert {r["distance"] for r in clustering.clusters(table, size=2).collect()} == {0}
    assert clustering.clusters(table.limit(0), size=2).count() == 0


def test_a_moved_centroid_never_comes_closer_than_the_bound():
    draw = np.random.default_rng(1)
    for _ in range(200):
        before = draw.standard_normal((4, 3)) * 5
        after = before + draw.standard_normal((4, 3)) * draw.choice([0.1, 3])
        radius = draw.random(4) * 4
        bound = clustering.approach(before, after, radius)
        for cluster in range(4):
            away = draw.standard_normal((300, 3))
            x = before[cluster] + away / np.linalg.norm(away, axis=1)[:, None] * radius[cluster] * draw.random((300, 1)) ** 0.1
            gain = np.linalg.norm(x[:, None] - before, axis=2) - np.linalg.norm(x[:, None] - after, axis=2)
            assert (gain.max(axis=0) <= bound[cluster] + 1e-9).all()
        assert (bound <= np.linalg.norm(after - before, axis=1) + 1e-9).all()
