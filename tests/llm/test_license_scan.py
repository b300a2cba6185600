"""Licence scan against plain Python (all texts are made up for the tests)."""

from __future__ import annotations

import random
import re

from tarmac.llm.license_scan import NOTICES, PHRASES, scan_licenses


def _texts() -> list[str | None]:
    rnd = random.Random(6)
    words = ["gnu", "general", "public", "license", "apache", "cc", "by", "mit", "GNU", "License,", "é", "x1", "nc", "\n", "CC-BY"]
    texts: list[str | None] = [None, "", " \t", "license", "General Public License", "the end of gnu", "general public license", "MIT\x00License"]
    texts += [" ".join(rnd.choices(words, k=rnd.randint(1, 60))) for _ in range(150)]
    return texts + [" ".join(rnd.choices(["plain", "words", "only"], k=50_000)) + " Apache License", "MIT License", "MIT License"]


def test_phrases_are_found_at_all_their_places(spark):
    texts, expected = _texts(), []
    for i, t in enumerate(texts):
        w = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", "".join(c.lower() if c < "\x80" else c for c in t or ""))
        found = [(at, label) for phrase, label in PHRASES.items() for at in range(len(w)) if w[at : at + len(phrase.split())] == phrase.split()]
        at = [a for a, _ in found]
        expected.append((i, len(w), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found}))))
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, labels int").repartition(3)
    rows = sorted(scan_licenses(documents).collect())
    assert [tuple(r)[:6] for r in rows] == expected
    for r in rows:
        assert set(filter(None, r["base_labels"].split(","))) <= set(filter(None, r["labels"].split(",")))
        assert 0 <= r["score"] <= 1 and (r["score"] > 0) == bool(r["labels"])
    assert scan_licenses(documents.limit(0)).count() == 0


def test_notices_are_found_with_small_changes(spark):
    apache, mit = (next(t for label, t, _ in NOTICES if label == x and len(t) > 60) for x in ("apache", "mit"))
    texts = [
        f"Some words before. {mit}, including",
        mit.replace("person obtaining", "body getting"),
        mit.replace("free of charge", "for a fee"),
        " ".join(reversed(mit.split())),
        " ".join(apache.split()[2:]),
        "Licensed under CC BY-NC 4.0.",
        *["unrelated text about free software and a person"] * 20,
    ]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["labels"] for r in rows] == ["mit", "mit", "", "", "apache", "cc-by,cc-by-nc"] + [""] * 20
    assert rows[0]["places"][0]["word"] == 3 and 0.7 < rows[1]["score"] < 1 and rows[0]["n_base"] == 0
