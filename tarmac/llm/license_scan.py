"""Find licence notices in files by the rare words they are made of.

Notices and short phrases are templates. An index holds the places of each
template's rarest words, as the whole corpus counts them. In a file only these
words are looked up; each one says where its template would start, and starts on
which enough of them agree are verified: a phrase must stand there word by word,
a notice must hold most of its words at their places, and its key phrases.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.files import slices
from tarmac.llm.letters import letter_table, translate
from tarmac.llm.words import word_hashes

#: Short phrases and the licence that each one names.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: More exact or further licences: label, text of the notice, key phrases that must stand in it.
NOTICES = [
    ("gpl-3", "gnu general public license version 3", ["version 3"]),
    ("gpl-2", "gnu general public license version 2", ["version 2"]),
    ("lgpl", "gnu lesser general public license", ["lesser general public license"]),
    ("agpl", "gnu affero general public license", ["affero general public license"]),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation", ["free software", "general public license"]),
    ("apache-2", "apache license version 2 0", ["version 2 0"]),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
               "http://www.apache.org/licenses/LICENSE-2.0", ["apache org licenses"]),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction", ["free of charge", "without restriction"]),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies", ["with or without fee"]),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met", ["source and binary forms", "with or without modification"]),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ["mozilla public license"]),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License", ["creative commons attribution"]),
    ("cc-by-nc", "cc by nc", ["cc by nc"]),
    ("cc-by-sa", "cc by sa", ["cc by sa"]),
    ("cc-by-nd", "cc by nd", ["cc by nd"]),
]

RARE_WORDS = 8  # of each template that the index holds
AGREEING = 0.5  # of them that must lie at their places
COVERED = 0.75  # of a notice's words, weighted by rarity, that must lie at their places
SHIFT = 3  # words by which a key phrase may be off its place

_LETTERS = letter_table("".join(chr(c) for c in range(128) if not chr(c).isalnum()))


def _hashes(text: str) -> np.ndarray:
    return word_hashes(translate(pa.array([text]), _LETTERS))[0]


@dataclass
class Template:
    """A phrase or notice as word hashes, with the words to look up and the phrases to verify."""

    label: str
    words: np.ndarray
    weights: np.ndarray
    rare: np.ndarray
    phrases: list[tuple[int, np.ndarray]]
    exact: bool

    @property
    def needed(self) -> int:
        return len(self.rare) if self.exact else math.ceil(AGREEING * len(self.rare))


def license_words() -> np.ndarray:
    """Hashes of all words of all templates, ascending."""
    return np.unique(np.concatenate([_hashes(t) for t in [*PHRASES, *(text for _, text, _ in NOTICES)]]))


def document_frequencies(documents: DataFrame) -> dict[int, int]:
    """In how many documents each licence word occurs: one row per word of the templates."""
    known = license_words()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(known) + 1, np.int64)
        for batch in slices(batches, "text"):
            words, firsts = word_hashes(translate(batch["text"], _LETTERS))
            place = np.minimum(np.searchsorted(known, words), len(known) - 1)
            hit = np.flatnonzero(known[place] == words)
            text = np.searchsorted(firsts, hit, "right")
            found[:-1] += np.bincount(np.unique(text * len(known) + place[hit]) % len(known), minlength=len(known))
            found[-1] += batch.num_rows
        yield pa.RecordBatch.from_pydict({"word": np.arange(len(known) + 1), "n": found})

    rows = documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = dict(map(tuple, rows))
    return {int(h): counts.get(i, 0) for i, h in enumerate(known)} | {-1: counts.get(len(known), 0)}


def build_index(frequencies: dict[int, int]) -> list[Template]:
    """The templates, with their rarest words by the given document frequencies (under -1: all documents)."""
    total, templates = frequencies[-1], []
    for label, text, keys, exact in [*((lab, p, [p], True) for p, lab in PHRASES.items()), *((*n, False) for n in NOTICES)]:
        words = _hashes(text)
        weights = np.array([math.log((total + 1) / (frequencies[int(w)] + 1)) + 0.1 for w in words])
        phrases = []
        for key in map(_hashes, keys):
            at = next(i for i in range(len(words)) if np.array_equal(words[i : i + len(key)], key))
            phrases.append((at, key))
        rarest = np.argsort(-weights, kind="stable")[: 1 if exact else RARE_WORDS]
        templates.append(Template(label, words, weights / weights.sum(), rarest, phrases, exact))
    return templates


def find_template(template: Template, words: np.ndarray, text: np.ndarray, places: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the template starts: text, place among all ``words``, and the share of the template found there.

    ``text`` numbers the text of each word; ``places`` has those of the indexed words.
    A notice whose first words are cut off starts before its text.
    """
    found = [places[int(template.words[q])] for q in template.rare]
    # Postings agree if they lead to the same start in the same text.
    starts = np.concatenate([p - q for p, q in zip(found, template.rare, strict=True)])
    pairs, votes = np.unique(np.stack([text[np.concatenate(found)], starts]), axis=1, return_counts=True)
    own, starts = pairs[:, votes >= template.needed]

    def stand(at: int, run: np.ndarray) -> np.ndarray:
        """Which words of ``run`` lie at their places when it starts ``at`` words into the template."""
        spread = starts[:, None] + at + np.arange(len(run))
        inside = np.clip(spread, 0, len(words) - 1)
        return (words[inside] == run) & (spread == inside) & (text[inside] == own[:, None])

    same = stand(0, template.words)
    good = same.all(axis=1) if template.exact else same @ template.weights >= COVERED
    if not template.exact:
        for at, key in template.phrases:
            good &= np.any([stand(at + shift, key).all(axis=1) for shift in range(-SHIFT, SHIFT + 1)], axis=0)
    return own[good], starts[good], np.minimum(1, same[good] @ template.weights)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licences named in each text, one row per row of ``documents``.

    Words are runs of letters, digits and characters beyond ASCII; A to Z count as
    a to z. Returns doc_id, n_words, n_base (places of the short phrases),
    first_word and last_word (the first and last of their starts, from 0; null
    without one), base_labels (of the phrases), labels (of notices, too), score
    (the largest share found of an accepted template, 0 without one) and places
    (label and start of each). A null or empty text has no words and no labels.
    Repeated rows are repeated in the result, other columns are ignored, and an
    empty table gives no rows.
    """
    templates = build_index(document_frequencies(documents))
    indexed = np.unique(np.concatenate([t.words[t.rare] for t in templates]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, firsts = word_hashes(translate(batch["text"], _LETTERS))
            rows = [{"base": [], "base_labels": set(), "labels": set(), "score": 0.0, "places": []} for _ in range(batch.num_rows)]
            hits = np.flatnonzero(np.isin(words, indexed))
            places = {int(w): hits[words[hits] == w] for w in indexed}
            text = np.repeat(np.arange(batch.num_rows), np.diff(firsts))
            for template in templates if len(hits) else []:
                for i, start, share in zip(*(x.tolist() for x in find_template(template, words, text, places)), strict=True):
                    row, place = rows[i], max(0, start - int(firsts[i]))
                    row["labels"].add(template.label)
                    row["places"].append({"label": template.label, "word": place})
                    row["score"] = max(row["score"], share)
                    if template.exact:
                        row["base_labels"].add(template.label)
                        row["base"].append(place)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(np.diff(firsts), pa.int64()),
                    pa.array([len(r["base"]) for r in rows], pa.int64()),
                    pa.array([min(r["base"], default=None) for r in rows], pa.int64()),
                    pa.array([max(r["base"], default=None) for r in rows], pa.int64()),
                    pa.array([",".join(sorted(r["base_labels"])) for r in rows]),
                    pa.array([",".join(sorted(r["labels"])) for r in rows]),
                    pa.array([r["score"] for r in rows], pa.float64()),
                    pa.array([r["places"] for r in rows], pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
                ],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "places"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, places array<struct<label:string,word:long>>",
    )


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the licences that they name."""
    from tarmac.llm.inputs import table

    return scan_licenses(table(spark, data_dir, "documents"))
