"""Reusable operators against brute-force Python on small inputs built here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from tarmac.operators.filters import drop_flagged, filter_flagged
from tarmac.operators.numbering import number_rows
from tarmac.operators.schema import conform_schema, fill_numeric_nulls
from tarmac.operators.sequence import ordered_window, previous_value, running_sum, sequence_number, value_at_other_order


def test_number_rows_is_contiguous_in_order(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 50), f"k{i:04d}") for i in range(2000)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(13)
    got = number_rows(df, [F.col("a"), F.col("b")], out="pos").collect()
    expected = {b: i + 1 for i, (a, b) in enumerate(sorted(rows))}
    assert sorted(r["pos"] for r in got) == list(range(1, 2001))
    assert all(expected[r["b"]] == r["pos"] for r in got)


def test_number_rows_from_zero_and_empty(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "a int")
    assert [r["p"] for r in number_rows(df, ["a"], out="p", start=0).orderBy("a").collect()] == [0, 1, 2]
    assert number_rows(df.where("a > 9"), ["a"]).count() == 0


def test_flag_filters(spark):
    df = spark.createDataFrame([(0, 0), (1, 0), (0, 1), (None, 0), (0, None)], "c int, d int")
    assert drop_flagged(df, ["c", "d"]).count() == 1
    assert filter_flagged(df, "c").count() == 1


def test_conform_schema_and_fill(spark):
    raw = spark.createDataFrame([(" 12.00 ", " ab ", "x"), ("NA", None, "y")], "n string, s string, extra string")
    typed = conform_schema(raw, [("n", "int"), ("s", "string")])
    assert typed.columns == ["n", "s"]
    assert [tuple(r) for r in typed.collect()] == [(12, "ab"), (None, None)]
    filled = fill_numeric_nulls(typed, 0)
    assert [tuple(r) for r in filled.collect()] == [(12, "ab"), (0, None)]
    with pytest.raises(ValueError):
        conform_schema(raw, [("missing", "int")])


def test_sequence_windows_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["d1", "d2"]), rng.randint(0, 30), i, rng.randint(0, 9)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, t int, rid int, v int").repartition(7)
    w = ordered_window(["g"], ["t", "rid"])
    got = df.select(
        "rid",
        sequence_number(w).alias("pos"),
        running_sum("v", w).alias("cum"),
        running_sum("v", w, include_current=False).alias("prior"),
        previous_value("v", w).alias("prev"),
    ).collect()
    expected = {}
    for g in ("d1", "d2"):
        seq = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        total = 0
        for k, r in enumerate(seq):
            expected[r[2]] = (k + 1, total + r[3], total, seq[k - 1][3] if k else 0)
            total += r[3]
    assert {r["rid"]: (r["pos"], r["cum"], r["prior"], r["prev"]) for r in got} == expected


def test_value_at_other_order_matches_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for g in range(5):
        n = rng.randint(1, 12)
        perm = list(range(1, n + 1))
        rng.shuffle(perm)
        rows += [(g, k + 1, perm[k], rng.randint(0, 1)) for k in range(n)]
    df = spark.createDataFrame(rows, "g int, a int, b int, v int")
    got = value_at_other_order(df, ["g"], "a", "b", "v", "out").collect()
    by_b = {(g, b): v for g, a, b, v in rows}
    expected = {(g, a): by_b.get((g, a - 1), 0) for g, a, b, v in rows}
    assert {(r["g"], r["a"]): r["out"] for r in got} == expected
    assert len(got) == len(rows)
