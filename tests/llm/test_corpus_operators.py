"""Corpus operators against brute force, exact round trips and held-out labels, on small built rows."""

from __future__ import annotations

import io
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from marketlake.llm import (
    bpe,
    embeddings,
    jaccard,
    jobs,
    language,
    licenses,
    packing,
    passages,
    quality,
    toxicity,
    warc,
)

# Made-up words; the texts below are invented for these tests.
WORDS = [a + b + c for a in ("ba", "ko", "ti") for b in ("ra", "mu", "se", "li") for c in ("n", "st", "da", "ö")]
SCHEMA = "doc_id long, text string, row string, key long, node long"


def _text(seed: int, count: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=count))


@pytest.fixture(scope="module")
def texts():
    base = _text(1, 120).split()
    rows = [(None, _text(90, 50)), (1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "ONE two"), (6, _text(2, 9000))]
    rows += [(10 + i, " ".join(base[: 20 * i] + [f"w{i}"] + base[20 * i + 1 :])) for i in range(5)]
    rows += [(20, " ".join(base)), (21, " ".join(base)), (21, " ".join(base)), (30, "a\x1cb\x85c 😀 don't 1²"), (31, "x" * 70000)]
    rows += [(40 + i, _text(3 + i, 60) + " " + _text(77, 50) + " " + _text(30 + i, 40)) for i in range(4)]
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Odd texts with extra columns whose names operators also use inside."""
    return spark.createDataFrame([(*row, "r", 7, 8) for row in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_places_every_token_once(documents, texts, empty):
    vocabulary = jobs.vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    pieces = packing.pack(documents, vocabulary).collect()
    found = Counter()
    for piece in pieces:
        found[piece.doc_id] += piece.length
        assert len(piece.ids) == 4 * piece.length
    wanted = Counter()
    whole = {}
    for doc_id, text in texts:
        whole[doc_id] = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        wanted[doc_id] += len(whole[doc_id])
    assert found == wanted
    for piece in pieces:
        ids = np.frombuffer(piece.ids, dtype="<u4").tolist()
        assert ids == whole[piece.doc_id][piece.start : piece.start + piece.length]
    sequences: dict[int, list] = {}
    for piece in pieces:
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == 2048 or at & (at - 1) == 0
    assert packing.pack(empty, vocabulary).count() == 0


def test_fullest_window_matches_all_subsets():
    draw = random.Random(5)
    for _ in range(50):
        lengths = [draw.randint(1, 30) for _ in range(8)]
        chosen = packing.fullest_window(dict(Counter(lengths)), 40)
        assert all(Counter(lengths)[n] >= k for n, k in chosen.items())
        rest = sorted(lengths)[:-1]
        sums = {sum(x for i, x in enumerate(rest) if mask >> i & 1) for mask in range(1 << 7)}
        best = max(s + max(lengths) for s in sums if s + max(lengths) <= 40)
        assert sum(n * k for n, k in chosen.items()) == best


def test_bpe_equals_tiktoken_and_decodes_back(documents, texts, empty):
    ranks = jobs.vocabulary("byte_bpe_multi_50k.tiktoken")
    reference = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(ranks), special_tokens={}
    )
    rows = bpe.decode_documents(bpe.encode_documents(documents, ranks), ranks).collect()
    found = sorted((row.doc_id or 0, row.text, row.ids) for row in rows)
    assert found == sorted((i or 0, t or "", reference.encode_ordinary(t or "")) for i, t in texts)
    assert bpe.encode_documents(empty, ranks).count() == 0


def test_transducer_equals_merging_on_random_bytes():
    ranks = bpe.read_ranks(jobs.vocabulary("byte_bpe_multi_50k.tiktoken"))
    reference = tiktoken.Encoding("test", pat_str=r".+", mergeable_ranks=ranks, special_tokens={})
    machine, draw, tokens = bpe.MergeTransducer(ranks), random.Random(3), list(ranks)
    for _ in range(3000):
        data = b"".join(draw.choices(tokens, k=draw.randint(1, 4)))[:60]
        assert machine.encode(data) == reference._core_bpe.encode_single_piece(data)


def _components(count: int, linked) -> list[int]:
    root = list(range(count))
    for a in range(count):
        for b in range(a):
            if root[a] != root[b] and linked(a, b):
                root = [min(root[a], root[b]) if x in (root[a], root[b]) else x for x in root]
    return root


def test_jaccard_components_equal_brute_force(spark, documents, texts, empty):
    rows = [row for row in texts if row[0] is not None]
    base = _text(8, 80).split()
    for i in range(60):  # near copies on both sides of the threshold
        copy, draw = base.copy(), random.Random(i)
        for at in draw.sample(range(80), draw.randint(0, 6)):
            copy[at] = f"e{draw.randint(0, 5)}"
        rows.append((100 + i, " ".join(copy[draw.randint(0, 4) :])))
    sets = []
    for _, text in rows:
        words = (text or "").lower().encode().split()
        grams = {tuple(words[i : i + 4]) for i in range(len(words) - 3)}
        sets.append(grams or ({tuple(words)} if words else set()))
    linked = lambda a, b: sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    roots = _components(len(rows), linked)
    least = {root: min(rows[i][0] for i in range(len(rows)) if roots[i] == root) for root in roots}
    wanted = sorted((row[0], len(s), least[root]) for row, s, root in zip(rows, sets, roots))
    found = jaccard.jaccard_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == wanted
    assert jaccard.jaccard_components(documents).count() == len(texts)
    assert jaccard.jaccard_components(empty).count() == 0


def test_embedding_links_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((6, 32))
    vectors = [centres[i % 6] + 0.12 * draw.standard_normal(32) for i in range(90)]
    rows = [(i, [float(x) for x in v], i % 3, "x") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31]
    rows += [(200 + i, v, 0, "x") for i, v in enumerate(odd)] + [(300, rows[0][1], None, "x"), (301, rows[0][1], 0, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, node string")
    found = {row.vec_id: row for row in embeddings.near_duplicates(table).collect()}
    usable = [row for row in rows if row[0] < 200 or row[0] == 301]
    unit = np.array([row[1] for row in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([row[2] for row in usable])
    close = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])
    true = close.sum(axis=1) - 1
    links = np.array([found[row[0]].n_links for row in usable])
    assert (links <= true).all() and links.sum() >= 0.95 * true.sum() > 0
    assert all(found[i].n_links == 0 and found[i].kept for i in [*range(200, 206), 300])
    assert embeddings.near_duplicates(table.limit(0)).count() == 0


def test_repeated_passages_equal_brute_force(documents, texts, empty):
    split = [(text or "").encode().split() for _, text in texts]
    seen = Counter(tuple(words[i : i + 35]) for words in split for i in range(len(words) - 34))
    wanted = []
    for (doc_id, _), words in zip(texts, split):
        cut = {i + j for i in range(len(words) - 34) if seen[tuple(words[i : i + 35])] > 1 for j in range(35)}
        kept = b" ".join(word for i, word in enumerate(words) if i not in cut).decode()
        wanted.append((doc_id or 0, len(words), len(cut), kept))
    rows = passages.remove_repeated_passages(documents).collect()
    found = [(r.doc_id or 0, r.cleaned.n_words, r.cleaned.n_removed, r.cleaned.text) for r in rows]
    assert sorted(found) == sorted(wanted)
    assert sum(row[2] for row in found) > 0 and rows[0].key == 7
    assert passages.remove_repeated_passages(empty).count() == 0


def test_passages_that_repeat_only_within_themselves(spark):
    rows = [(n, " ".join([f"w{n}"] * n)) for n in range(35, 64)]
    rows += [(100 + n, " ".join(f"p{n}x{i % n}" for i in range(35 + n))) for n in range(2, 28)]
    found = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.cleaned.n_removed for r in found} == {i: len(text.split()) if i > 35 else 0 for i, text in rows}


def test_crowded_anchors_are_counted_by_window(spark, monkeypatch):
    monkeypatch.setattr(passages, "_CROWD", 2)
    shared = _text(50, 45)
    own = lambda i, side: " ".join(f"{side}{i}x{j}" for j in range(40))
    rows = [(i, f"{own(i, 'a')} {shared} {own(i, 'b')}") for i in range(6)]
    found = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {row.cleaned.n_removed for row in found.collect()} == {45}


def test_quality_counts_and_rules(spark, documents, texts, empty):
    for row in quality.statistics(documents).filter("doc_id is not null").collect():
        options = [text or "" for doc_id, text in texts if doc_id == row.doc_id]
        words = options[0].encode().split()
        seen = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        inside = {i + j for i in range(len(words) - 4) if seen[tuple(words[i : i + 5])] > 1 for j in range(5)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(inside))
        assert row.word_chars == sum(len(word.decode()) for word in words)
    rows = [(i, _text(i, 40) if i % 2 else _text(i, 40).replace(" ", "## ")) for i in range(120)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 80)] + [(90, None)], "doc_id long, quality int")
    rules = quality.learn(table, labels)
    broken = quality.statistics(table).select("doc_id", quality.verdict(rules).alias("rule")).collect()
    assert all((row.rule > 0) == (row.doc_id % 2 == 0) for row in broken)
    assert quality.learn(table, labels.limit(0)) == [] and quality.statistics(empty).count() == 0


def test_license_phrases_and_notices(spark, documents, texts, empty):
    rows = [
        (1, "Zu mit und.\nReleased under the MIT License.\nunder the mit license"),
        (2, "text\nThis work is licensed under the GNU General Public License, version 3.\nmore"),
        (3, "mit license the under general public work"),
        (4, None),
    ]
    found = {r.doc_id: r for r in licenses.license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert tuple(found[1])[2:7] == (2, 4, 8, "mit", "mit")
    assert tuple(found[2])[2:7] == (0, None, None, "", "gpl-3") and found[2].score == 1.0
    assert found[3].labels == "" and tuple(found[4]) == (4, 0, 0, None, None, "", "", 0.0)
    assert licenses.license_scan(documents).count() == len(texts) and licenses.license_scan(empty).count() == 0


def test_wrapped_license_notices(spark):
    rows = [
        ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and"),
        ("bsd", " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted"),
        ("mpl-2", "# This Source Code Form is subject to the terms of the Mozilla Public\r\n# License, v. 2.0. If a copy"),
        ("gpl-3", "This work is licensed under the\nGNU General Public License, version 3.\nThe program has 2 parts."),
        ("", "Permission is granted.\n" + "Free software of any person is hereby\n" + _text(5, 30) + "\nobtaining a copy to this charge"),
    ]
    rows += [(label, _text(i, 11 * i) + "\n" + "\n".join(text.split())) for i, (label, text, _) in enumerate(licenses.NOTICES)]
    table = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {row.doc_id: row for row in licenses.license_scan(table).collect()}
    assert [found[i].labels for i in range(5)] == [label for label, _ in rows[:5]]
    assert all(label in found[i].labels.split(",") and found[i].score == 1.0 for i, (label, _) in enumerate(rows) if label)


def test_archives_give_back_every_page(spark, tmp_path):
    rows = [(i, f"http://a/{i}", f"<p>{_text(i // 2, 30)}é</p>", 1) for i in range(40)]
    rows += [(-3, None, None, 1), (50, "u\r\nX: y", "", 1), (None, "u", "lost", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, records int")
    archives = warc.write_archives(pages.repartition(2), f"file://{tmp_path}/a").cache()
    found = {row.page_id: row for row in warc.read_archives(archives).collect()}
    assert len(found) == 42
    for page_id, _, html, _ in rows[:-1]:
        row, target = found[page_id], 50 if not html else page_id | 1
        assert row.payload_bytes == len((html or "").encode())
        assert row.refers_to == (None if target == page_id else target)
        stored = row if row.refers_to is None else found[row.refers_to]
        assert stored.record_type == "response" and bytes(stored.payload).decode() == (html or "")
    assert warc.write_archives(pages.limit(0), f"file://{tmp_path}/b").count() == 0


def test_archive_stream_keeps_order():
    records, out = [os.urandom(n) for n in (0, 1, 70_000, 3)], io.BytesIO()
    assert warc.write_archive(out, iter(records)) == 4
    assert list(warc.read_archive(io.BytesIO(out.getvalue()))) == records


def test_language_and_toxicity_on_held_out_rows(spark, documents):
    sounds = {"aa": ("lor", "min", "tak"), "bb": ("ösch", "umpf", "eit")}
    word = lambda draw, lang: "".join(draw.choices(sounds[lang], k=2)) + draw.choice("abc")
    rows = []
    for i in range(200):  # invented languages; the insult is a placeholder word
        draw, lang = random.Random(i), "aa" if i % 3 else "bb"
        words = [word(draw, lang) for _ in range(30)] + ["you", "zurgel"] * (i % 4 == 0)
        rows.append((i, " ".join(words), lang, int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    train, test = table.filter("doc_id < 150"), table.filter("doc_id >= 150")
    found = test.select("lang", language.identify(test, language.fit(train)).alias("found")).collect()
    assert all(row.lang == row.found.lang for row in found)
    odd = documents.select("doc_id", language.identify(documents, language.fit(train)).alias("found")).collect()
    assert {row.doc_id for row in odd if row.found.lang == "und"} == {1, 2, 3}
    model = toxicity.fit(train, train.select("doc_id", "toxic"))
    scores = test.select("toxic", toxicity.toxicity(test, model).alias("score")).collect()
    assert all((row.score >= 0.5) == bool(row.toxic) for row in scores)
    low = documents.select(toxicity.toxicity(documents, model).alias("score")).agg(F.max("score"), F.count("score")).first()
    assert low[0] < 0.5 and low[1] == documents.count()
    assert language.fit(train.limit(0))["languages"] == []


def test_clause_grammar_marks_target_negation_and_report():
    assert toxicity.clause_charges(list("y.i")) == ["iy."]
    assert toxicity.clause_charges(list("n.i")) == ["i.n"]
    assert toxicity.clause_charges(list("r..i")) == ["i.r"]
    assert toxicity.clause_charges(list("......i")) == ["i.."]
