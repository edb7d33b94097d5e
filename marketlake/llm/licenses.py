"""License notices in texts: exact phrases, and stretches that contain most of a known notice.

A text matches a notice if some run of as many words as the notice has contains at least ``threshold`` of its
distinct words and the few phrases that tell it from similar notices. Line breaks play no part, as notices are often
wrapped. Runs are looked for within overlapping stretches of twice the longest notice. The stretches that can hold
one are found exactly, without comparing every stretch with every notice: the notices' words are ordered by how
many documents have them, rarest first. To reach the threshold a stretch must share one of the notice's first few
words, which makes an equality join; stretches with too few words, or whose shared word comes too late to leave
room for enough others, are dropped before the sets are compared.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.steps import stored

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a license by themselves, as words in a row.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Wording that common licenses ask to be placed in covered works, with the phrases that tell it from others.
_GPL = "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"
_LGPL = _GPL.replace("GNU General", "GNU Lesser General")
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", []),
    ("apache-2", "Licensed under the Apache License, Version 2.0", []),
    ("apache-2", "You may not use this file except in compliance with the License", []),
    ("gpl-2", "This program is licensed under the GNU General Public License, version 2", ["gnu general", "version 2"]),
    ("gpl-2", f"This program is free software; {_GPL}; either version 2 of the License", ["gnu general", "version 2"]),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3", ["gnu general", "version 3"]),
    ("gpl-3", f"This program is free software: {_GPL}, either version 3 of the License", ["gnu general", "version 3"]),
    ("lgpl", "This library is licensed under the GNU Lesser General Public License", ["gnu lesser"]),
    ("lgpl", f"This library is free software; {_LGPL}", ["gnu lesser"]),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", []),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", []),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", ["attribution 4"]),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution ShareAlike 4.0 International License", ["attribution sharealike"]),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related rights to this work", []),
]
Notices = list[tuple[str, str, list[str]]]


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"({WORD})"), 1)


def _literals(words: list[str]) -> Column:
    return F.array(*map(F.lit, words)) if words else F.array().cast("array<string>")


def _notice_words(notices: Notices) -> list[tuple[int, str, list[str]]]:
    return [(i, label, sorted(set(re.findall(WORD, text.lower())))) for i, (label, text, _) in enumerate(notices)]


def _lengths(notices: Notices) -> list[int]:
    return [len(re.findall(WORD, text.lower())) for _, text, _ in notices]


def _best_run() -> Column:
    """Most distinct words of a notice in any run of its length that has all its telling phrases."""
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("stretch") - F.col("length") + 1))

    def shared(start: Column) -> Column:
        run = F.slice("stretch", start, F.col("length"))
        row = F.concat(F.lit(" "), F.array_join(run, " "), F.lit(" "))
        told = F.forall("telling", lambda phrase: F.contains(row, F.concat(F.lit(" "), phrase, F.lit(" "))))
        return F.when(told, F.size(F.array_intersect("notice_words", run))).otherwise(0)

    return F.array_max(F.transform(starts, shared))


def _needed(words: list[str], threshold: float) -> int:
    return math.ceil(threshold * len(words) - 1e-9)


def matched_blocks(
    texts: DataFrame, notices: Notices = NOTICES, threshold: float = 0.9
) -> DataFrame:
    """Every stretch of ``texts`` with a run that contains at least ``threshold`` of a notice's words.

    ``texts`` has ``key``, ``text`` (lower case; null where no notice can match) and ``present``, the
    words of notices that the text has. Returns ``key``, ``label`` and ``containment`` per matching
    stretch and notice.
    """
    spark, notice_words, lengths = texts.sparkSession, _notice_words(notices), _lengths(notices)
    counted = texts.select(F.explode("present").alias("word")).groupBy("word").count()
    found = {row["word"]: row["count"] for row in counted.collect()}  # at most the notices' words
    vocabulary = {word for _, _, words in notice_words for word in words}
    ordered = sorted(vocabulary, key=lambda word: (found.get(word, 0), word))
    rank = {word: i for i, word in enumerate(ordered)}
    heads = []
    for number, label, words in notice_words:
        words, needed = sorted(words, key=rank.get), _needed(words, threshold)
        for at, word in enumerate(words[: len(words) - needed + 1]):
            heads.append((word, label, words, notices[number][2], lengths[number], needed, len(words) - at - 1))
    schema = "head string, label string, notice_words array<string>, telling array<string>, length int, needed int, later int"
    templates = spark.createDataFrame(heads, schema)
    kept, reach = texts.filter("text is not null"), max(lengths, default=1)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words")), F.lit(reach))
    stretches = kept.select("key", _words(F.col("text")).alias("words")).select(
        "key", F.explode(F.transform(starts, lambda i: F.slice("words", i, 2 * reach))).alias("stretch")
    )
    least = min((needed for *_, needed, _ in heads), default=0)
    blocks = (
        stretches.select("key", "stretch", F.array_intersect(_literals(ordered), "stretch").alias("block_words"))
        .filter(F.size("block_words") >= least)
        .select("key", "stretch", "block_words", F.posexplode("block_words").alias("at", "word"))
    )
    room = F.least(F.size("block_words") - F.col("at") - 1, F.col("later"))
    shared = F.size(F.array_intersect("notice_words", "block_words"))
    return (
        blocks.join(F.broadcast(templates), F.col("word") == F.col("head"))  # a few rows per notice
        .filter((F.size("block_words") >= F.col("needed")) & (room + 1 + F.col("at") >= F.col("needed")))
        .withColumn("shared", shared)
        .filter("shared >= needed")
        .select("key", "label", "needed", _best_run().alias("shared"), F.size("notice_words").alias("size"))
        .filter("shared >= needed")
        .select("key", "label", (F.col("shared") / F.col("size")).alias("containment"))
    )


def _places(phrase: str) -> Column:
    """Word positions at which the words of ``phrase`` stand in a row."""
    parts = phrase.split()

    def stands(i: Column) -> Column:
        return reduce(and_, (F.get("words", i + k).eqNullSafe(F.lit(part)) for k, part in enumerate(parts)))

    has_all = reduce(and_, (F.array_contains("present", part) for part in parts))
    starts = F.filter(F.sequence(F.lit(0), F.size("words") - 1), stands)
    return F.when(has_all, starts).otherwise(F.array().cast("array<int>"))


def license_scan(
    documents: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: Notices = NOTICES,
    threshold: float = 0.9,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """License phrases and notices of every whole text, one row per row of ``documents``.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of all phrases), ``first_word`` and
    ``last_word`` (their smallest and largest start), ``base_labels``, ``labels`` (with those of
    matching notices) and ``score`` (1 for a phrase, else the best share of a notice found in a block).
    A null or empty text has no words, no labels and score 0; a null id stays null; repeated rows get
    equal results and other columns are ignored. Texts are read once; only the few that could hold a
    notice are kept for the block search.
    """
    sets = [words for _, _, words in _notice_words(notices)]
    vocabulary = sorted({word for words in [*sets, *map(str.split, phrases)] for word in words})
    lower = F.lower(F.coalesce(F.col(text).cast("string"), F.lit("")))
    texts = documents.select(F.col(doc_id).cast("long").alias("doc_id"), lower.alias("text"))
    texts = texts.withColumn("words", _words(F.col("text")))
    texts = texts.withColumn("present", F.array_intersect("words", _literals(vocabulary)))
    enough = [F.size(F.array_intersect("present", _literals(x))) >= _needed(x, threshold) for x in sets]
    rows = stored(
        texts.select(
            F.monotonically_increasing_id().alias("key"),
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.array(*map(_places, phrases)).alias("places"),
            "present",
            F.when(reduce(or_, enough, F.lit(False)), F.col("text")).alias("text"),
        )
    )
    blocks = matched_blocks(rows, notices, threshold).groupBy(F.col("key").alias("block_key"))
    blocks = blocks.agg(F.collect_set("label").alias("more"), F.max("containment").alias("best"))
    names = F.transform("places", lambda found, i: F.when(F.size(found) > 0, F.get(_literals([*phrases.values()]), i)))
    base = rows.select("key", "doc_id", "n_words", F.flatten("places").alias("places"), F.array_compact(names).alias("names"))
    listed = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    return base.join(blocks, F.col("key") == F.col("block_key"), "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        listed(F.col("names")).alias("base_labels"),
        listed(F.concat("names", F.coalesce("more", _literals([])))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )
