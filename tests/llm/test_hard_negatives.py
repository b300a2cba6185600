"""Hard negatives against plain Python over small tables with odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import hard_negatives
from tarmac.llm.hard_negatives import Block, merged, mine_hard_negatives, open_pairs, segments

SCHEMA = "vec_id long, label int, embedding array<float>, score int"


def _expected(rows, is_anchor):
    sound = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in rows if label is not None and v}
    out = []
    for a in filter(is_anchor, sound):
        label, anchor = sound[a]
        scored = sorted((-sum(x * y for x, y in zip(anchor, v, strict=True)), i, lab) for i, (lab, v) in sound.items() if i != a)
        for s, p, _ in [x for x in scored if x[2] == label][:5]:
            near = [(t, i) for t, i, lab in scored if lab != label and -50 * s <= -100 * t <= -95 * s]
            out += [(a, p, rank, i, -s, -t) for rank, (t, i) in enumerate(near[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [7, 64])
def test_hard_negatives(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "BLOCK", 50)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 8)
    rnd = np.random.default_rng(size)
    centres = rnd.normal(size=(6, size))
    vectors = (centres[rnd.integers(0, 6, 500)] + 0.6 * rnd.normal(size=(500, size))).astype(np.float32)
    vectors[300:340] = vectors[7]  # ties
    labels = [0 if x < 5 else int(x) for x in rnd.integers(0, 9, 500)] + [77]
    rows = [(i, labels[i], v.tolist()) for i, v in enumerate(vectors)] + [(500, 77, vectors[0].tolist())]
    rows += [(600, None, vectors[1].tolist())]
    odd = [(700, 1, None), (710, 1, []), (720, 1, [float("nan")] * size), (730, 1, [float("inf")] * size), (740, 1, [None] * size), (750, 1, [1.0]), (None, 1, vectors[1].tolist())]
    df = spark.createDataFrame([(*r, 1) for r in rows + odd + rows[:20]], SCHEMA).repartition(4)
    found = mine_hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == _expected(rows, lambda i: i % 10 == 0)
    assert mine_hard_negatives(df.limit(0), F.lit(True)).count() == 0


def test_segments_bound_scores():
    rnd = np.random.default_rng(2)
    drift = np.cumsum(rnd.normal(size=(60, 50)), axis=1) * 20
    levels = [segments(drift)]
    levels.insert(0, merged(*levels[0]))
    block = Block(np.arange(60), drift, levels, np.zeros((60, 0)))
    scores = drift @ drift.T
    low, high = np.quantile(scores, [0.9, 0.95], axis=1)
    is_open = open_pairs(block, block, low, high)
    assert is_open[(scores >= low[:, None]) & (scores <= high[:, None])].all()
    assert is_open.mean() < 0.5
