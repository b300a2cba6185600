"""Column functions: lenient typing, lookups and clock arithmetic, on small inputs built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac.functions.casting import lenient_int, lenient_long, strict_date
from tarmac.functions.lookups import (
    HOLIDAY_DAYS_2016,
    STATE_NAMES,
    TIME_BLOCK_CODES,
    delay_group_code,
    holiday_flag,
    recode,
    state_name,
    time_block_code,
)

# (text, expected 32-bit value) under the lenient rule.
LENIENT_CASES = [
    ("5", 5),
    ("-5.00", -5),
    ("1199.00", 1199),
    ("  1234  ", 1234),
    ("0630", 630),
    ("-3.9", -3),
    ("3.9", 3),
    ("+7", 7),
    (".5", 0),
    ("-.5", 0),
    ("5.", 5),
    (".", 0),
    ("-0.0", 0),
    ("NA", None),
    ("12d", None),
    ("1e3", None),
    ("1.2.3", None),
    ("", None),
    ("   ", None),
    ("-", None),
    ("+", None),
    ("\t5", None),
    ("5\n", None),
    ("5\n.00", None),
    ("5 .00", None),
    ("5\x7f", None),
    ("1.00.00", None),
    ("-.00", 0),
    ("12:00", None),
    ("--5", None),
    ("2147483648.00", None),
    ("2147483647", 2147483647),
    ("-2147483648", -2147483648),
    ("2147483648", None),
    ("99999999999999999999", None),
    (None, None),
]


def _typed(spark, fn):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(LENIENT_CASES)], "i int, t string")
    return {r["i"]: r["v"] for r in df.select("i", fn(F.col("t")).alias("v")).collect()}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_int_rule(spark, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = _typed(spark, lenient_int)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    for i, (text, expected) in enumerate(LENIENT_CASES):
        assert got[i] == expected, (text, got[i], expected)


def test_lenient_long_reads_beyond_32_bits(spark):
    df = spark.createDataFrame([("2147483648.7",), ("-9223372036854775808",), ("9223372036854775808",)], "t string")
    assert [r[0] for r in df.select(lenient_long("t")).collect()] == [2147483648, -9223372036854775808, None]


def test_strict_date(spark):
    df = spark.createDataFrame([(" 2016-02-29 ",), ("2016-02-30",), ("2016-2-1",), ("x",), (None,)], "t string")
    got = [r[0] for r in df.select(strict_date("t").cast("string")).collect()]
    assert got == ["2016-02-29", None, None, None, None]


def test_state_name_every_entry_and_misses(spark):
    rows = [(k,) for k in STATE_NAMES] + [("ZZ",), ("ca",), (None,)]
    df = spark.createDataFrame(rows, "abbr string")
    got = [r[0] for r in df.select(state_name("abbr")).collect()]
    assert got == [*STATE_NAMES.values(), None, None, None]
    assert len(STATE_NAMES) == 67


def test_holiday_flag(spark):
    assert len(HOLIDAY_DAYS_2016) == 72
    assert "2016-05-01" in HOLIDAY_DAYS_2016 and "2016-05-02" not in HOLIDAY_DAYS_2016
    days = [("2016-01-01",), ("2016-01-06",), ("2016-07-06",), ("2016-11-28",), ("x",), (None,)]
    df = spark.createDataFrame(days, "d string")
    assert [r[0] for r in df.select(holiday_flag("d")).collect()] == [1, 0, 1, 1, 0, 0]


def test_time_block_codes(spark):
    labels = list(TIME_BLOCK_CODES)
    assert labels[0] == "0001-0559" and labels[1] == "0600-0659" and labels[-1] == "2300-2359"
    rows = [(b,) for b in labels] + [("0000-0059",), (" 0600-0659",), (None,)]
    df = spark.createDataFrame(rows, "b string")
    assert [r[0] for r in df.select(time_block_code("b")).collect()] == [*range(19), None, None, None]


def test_delay_group_codes(spark):
    df = spark.createDataFrame([(g,) for g in [-2, -1, 0, 5, 12, 13, -3, None]], "g int")
    assert [r[0] for r in df.select(delay_group_code("g")).collect()] == [14, 13, 0, 5, 12, None, None, None]


def test_recode_default(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    assert [r[0] for r in df.select(recode("k", {"a": 1}, default=-1)).collect()] == [1, -1, -1]
