"""Phrase mining against plain Python (all texts are made up for the tests)."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tarmac.llm import phrases
from tarmac.llm.phrases import Trie, mine_phrases


def _expected(rows, least, top):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if c < "\x80" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", text):
            w = re.findall("[^ \t]+", piece)
            n[lang] += len(w)
            f[lang].update(tuple(w[i : i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
    out = []
    for lang, count in f.items():
        kept = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {(p[i : i + k], a) for p, a in kept.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)}
        scored = []
        for p, a in kept.items():
            if (p, a) not in inside:
                score, k = min((1000 * a * n[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, n[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("most", [1_000_000, 40])
def test_phrases(spark, monkeypatch, most):
    monkeypatch.setattr(phrases, "MOST_PHRASES", most)
    monkeypatch.setattr(phrases, "_WORDS_AT_ONCE", 500)
    rnd = random.Random(5)
    words = ["a", "B", "ça", "d", "New York", "new\tyork city", "e,", "f.", "the", "x\ny", "\xa0", "of the", "one two three four five six", *map(str, range(40))]
    rows = [(rnd.choice(["en", "de", None, "und"]), " ".join(rnd.choices(words, k=rnd.randint(0, 60)))) for _ in range(300)]
    rows += [("en", None), ("en", ""), ("en", " \n"), ("xx", "few words"), (None, "the " * 3000)] + rows[:9]
    documents = spark.createDataFrame([(t, lang, "x") for lang, t in rows], "text string, lang string, phrase string").repartition(5)
    for top in (20, 10_000):
        assert sorted(map(tuple, mine_phrases(documents, 12, top).collect())) == _expected(rows, 12, top)


def test_no_phrases(spark):
    nothing = spark.createDataFrame([], "text string, lang string")
    assert mine_phrases(nothing).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert mine_phrases(nothing).count() == 0


def test_trie_holds_its_phrases_only():
    rnd = np.random.default_rng(3)
    pairs = np.unique(np.concatenate([rnd.integers(1, 300, (4000, 2)), np.stack([np.full(299, 7), np.arange(1, 300)], axis=1)]), axis=0)
    triples = np.unique(np.column_stack([pairs[rnd.integers(0, len(pairs), 3000)], rnd.integers(1, 300, 3000)]), axis=0)
    trie = Trie([pairs, triples], 300)
    every = np.stack(np.meshgrid(np.arange(301), np.arange(301)), axis=-1).reshape(-1, 2)
    states = trie.step(every[:, 0], every[:, 1])
    assert {tuple(p) for p in every[states > 0]} == {tuple(p) for p in pairs} and len(set(states[states > 0])) == len(pairs)
    known = {tuple(t) for t in triples}
    tried = np.concatenate([triples, np.column_stack([pairs, rnd.integers(1, 300, len(pairs))])])
    found = trie.step(trie.step(tried[:, 0], tried[:, 1]), tried[:, 2]) > 0
    assert found.tolist() == [tuple(t) in known for t in tried]


def test_trie_stays_small_when_many_words_follow_one():
    n = 20_000
    pairs = np.concatenate([np.stack([np.full(n, word), np.arange(1, n + 1)], axis=1) for word in range(1, 11)])
    trie = Trie([pairs], n)
    assert sum(a.nbytes for a in vars(trie).values() if isinstance(a, np.ndarray)) <= 16 * len(pairs)
    assert (trie.step(pairs[:, 0], pairs[:, 1]) > 0).all()
