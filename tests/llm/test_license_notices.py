"""License notices as files carry them, similar notices told apart, and words that only look like a notice."""

from __future__ import annotations

from marketlake.llm import licenses

GPL = """This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {kind}General Public License as published by
 * the Free Software Foundation, either version {version} of the License, or
 * (at your option) any later version."""


def test_standard_headers_are_told_apart(spark):
    mit = licenses.NOTICES[0][1].split()
    rows = [
        (1, GPL.format(kind="", version="3"), "gpl-3"),
        (2, GPL.format(kind="", version="2"), "gpl-2"),
        (3, GPL.format(kind="Lesser ", version="3"), "lgpl"),
        (4, "This work is licensed under the GNU General Public License, version 2", "gpl-2"),
        (5, "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "cc-by-sa"),
        # Made-up text that has all words of a notice, far from each other on one line.
        (6, " ".join(f"{word} " + "lorem ipsum dolor " * 9 for word in mit), ""),
        (7, "word " * 500 + " ".join(mit) + " word" * 500, "mit"),
    ]
    table = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    found = {row["doc_id"]: row["labels"] for row in licenses.license_scan(table).collect()}
    assert found == {doc_id: labels for doc_id, _, labels in rows}
