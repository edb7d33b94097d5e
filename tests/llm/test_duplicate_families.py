"""Near-duplicate groups in families that are cut into blocks, against a comparison of all pairs."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlake.llm import graph, jaccard
from marketlake.llm.words import WordHasher


def _shingles(text: str, width: int) -> set:
    words = text.lower().split()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if len(words) >= width else {tuple(words)} if words else set()


def _smallest_reached(sets: dict[int, set], share: int) -> dict[int, int]:
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if sets[a] and 100 * both >= share * (len(sets[a]) + len(sets[b]) - both) and least[a] > least[b]:
                    least[a], changed = least[b], True
    return least


@pytest.mark.parametrize("crowd", [4, 128])
def test_families_of_many_blocks_equal_comparing_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(jaccard, "_BLOCK_ROWS", 8)
    monkeypatch.setattr(jaccard, "_VISITORS", 2)
    monkeypatch.setattr(jaccard, "_CROWD", crowd)
    # Invented words: copies with a few changes, chains of copies of copies, and texts with half a page in common.
    pick = random.Random(5)
    new = lambda n: [f"w{pick.randrange(10**6)}" for _ in range(n)]
    pages, page, half = [], new(120), new(60)
    for _ in range(40):
        copy = list(page)
        copy[pick.randrange(120)] = new(1)[0]
        pages.append(copy)
    for _ in range(30):
        page = list(page)
        page[pick.randrange(120)] = new(1)[0]
        pages.append(page)
    pages += [half + new(60) for _ in range(40)] + [new(3), new(3), ["only"], ["only"], []]
    pick.shuffle(pages)
    texts = {i: " ".join(words) for i, words in enumerate(pages)}
    found = jaccard.jaccard_components(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), width=5, share=80)
    expected = _smallest_reached({i: _shingles(text, 5) for i, text in texts.items()}, 80)
    assert {row["doc_id"]: row["component_id"] for row in found.collect()} == expected


def test_long_words_that_fool_polynomial_hashes_differ():
    turns = [bin(i).count("1") % 2 for i in range(1024)]
    words = ["".join("ab"[t] for t in turns), "".join("ba"[t] for t in turns)]
    for lower in (False, True):
        (_, found), = WordHasher(lower=lower).batches(pa.array([" ".join(words), words[0].upper()]))
        assert found.hashes[0] != found.hashes[1]
        assert (found.hashes[0] == found.hashes[2]) == lower


def test_sets_of_a_slice_are_counted_against_its_first_only():
    # Slice, node and needed slices; slices and repeated nodes go on in the next batch.
    rows = [(1, 3, 1), (2, 4, 2), (2, 4, 2), (2, 5, 1), (2, 5, 1), (2, 6, 3), (3, 4, 2), (3, 4, 2), (3, 9, 1), (4, 1, 1)]
    expected = [(2, 4, 2, 4, 2), (2, 5, 1, 4, 2), (2, 6, 3, 4, 3), (3, 4, 2, 4, 2), (3, 9, 1, 4, 2)]
    for size in range(1, len(rows) + 1):
        parts = [rows[at : at + size] for at in range(0, len(rows), size)]
        batches = [pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*part)], names=["slice", "node", "needed"]) for part in parts]
        found = [tuple(row.values()) for batch in jaccard._shared_slices(batches) for row in batch.to_pylist()]
        assert sorted(found) == expected


def test_texts_with_common_slices_are_linked_without_pairing_them_all(spark):
    slices = spark.range(3).crossJoin(spark.range(1, 301).withColumnRenamed("id", "node"))
    own = spark.range(10, 160).selectExpr("id", "explode(array(2 * id - 19, 2 * id - 18)) as node")  # one slice per two nodes
    rows = slices.union(own).selectExpr("id as slice", "node")
    joined = jaccard._met(rows.withColumn("needed", F.lit(3)))
    assert joined.count() <= rows.count()
    assert {tuple(row) for row in graph.components(joined).collect()} == {(node, 1) for node in range(1, 301)}
    pairs = jaccard._met(rows.withColumn("needed", F.lit(4)))
    assert {tuple(row) for row in pairs.collect()} == {(node, node + 1) for node in range(1, 301, 2)}
    assert jaccard._met(rows.withColumn("needed", F.lit(5))).isEmpty()


def test_texts_are_chosen_by_the_marks_of_their_ids(spark):
    texts = spark.range(-1000, 1000).selectExpr("id as doc_id", "'words' as text")
    ids = spark.range(-1000, 1000, 10).selectExpr("id as first_id")
    found = [row["doc_id"] for row in jaccard._likely(texts, ids).collect()]
    assert set(range(-1000, 1000, 10)) <= set(found) and len(found) < 210


def test_few_links_are_joined_without_rounds(spark, monkeypatch):
    kept, stored = [], graph.stored
    monkeypatch.setattr(graph, "stored", lambda df: kept.append(df) or stored(df))
    chain = spark.range(300).selectExpr("id as u", "id + 1 as v").repartition(8)
    expected = {(node, 0) for node in range(301)}
    assert {tuple(row) for row in graph.components(chain).collect()} == expected
    assert len(kept) == 2
    monkeypatch.setattr(graph, "_AT_ONCE", 10)
    assert {tuple(row) for row in graph.components(chain).collect()} == expected
    assert len(kept) > 4
