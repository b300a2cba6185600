"""Daily sequences are dealt out over all shuffle partitions (the lines are made up for the tests)."""

from __future__ import annotations

import pytest

from tarmac.operators.schema import conform_schema
from tarmac.plans import audits, features, revisions
from tarmac.sources.ontime import INTEGER_SOURCE_COLUMNS, SOURCE_COLUMNS, raw_schema

QUERIES = [
    "previous_leg_departure_late_as_written", "flight_number_running_delays", "carrier_flight_sequences",
    "flight_features", "prior_only_running_delays", "dedupe_loaded_lines",
]


@pytest.mark.parametrize("query", QUERIES)
def test_sequences_stay_dealt_out(spark, tmp_path, query):
    known = dict.fromkeys(INTEGER_SOURCE_COLUMNS, "0") | {"FL_DATE": "2016-01-05", "UNIQUE_CARRIER": "AA", "src_file": "a.csv"}
    known |= {"DEP_TIME_BLK": "0600-0659", "ARR_TIME_BLK": "0700-0759"}
    names = raw_schema().names
    lines = [tuple((known | {"FL_NUM": str(n), "src_line": n}).get(c) for c in names) for n in range(50)]
    spark.createDataFrame(lines, raw_schema()).write.parquet(f"{tmp_path}/ontime_raw.parquet")
    rows = getattr(features, query, None) or getattr(audits, query)
    rows = rows(spark, str(tmp_path))
    assert rows.count() == 50
    assert rows.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_wide_schemas_are_not_typed_in_one_generated_method(spark):
    line = {"MONTH": " 5.00 ", "FL_NUM": "-3.9", "DISTANCE": "12d"}
    raw = spark.createDataFrame([tuple(line.get(c) for c in raw_schema().names)], raw_schema())
    typed = conform_schema(raw, SOURCE_COLUMNS)
    assert typed.select("MONTH", "FL_NUM", "DISTANCE").first() == (5, -3, None)
    projections = [p for p in typed._jdf.queryExecution().executedPlan().toString().splitlines() if "Project [" in p]
    assert projections and not any("*(" in p for p in projections)


@pytest.mark.parametrize("query", ["merge_leg_revisions", "leg_revision_history"])
def test_revised_legs_are_dealt_out_without_other_columns(spark, sf0001, query):
    fields = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        plan = getattr(revisions, query)(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.debug.maxToStringFields", fields)
    steps = "".join(line for line in plan.splitlines() if "Relation [" not in line)
    assert "WEATHER_DELAY" in steps and "TAXI_OUT" not in steps
