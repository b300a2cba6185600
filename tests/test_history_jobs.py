"""Connections, late rates, revision history, utilization and drift against reference SQL and plain Python over small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators.ranges import range_join
from tarmac.plans import aircraft, connections, drift, features, late_rates, reports, revisions
from tests.compare import assert_same_rows

CASES = [
    ("missed_connections_by_hub", connections.missed_connections_by_hub, connections.MISSED_CONNECTIONS_BY_HUB_SQL),
    ("historical_late_rates", late_rates.historical_late_rates, late_rates.HISTORICAL_LATE_RATES_SQL),
    ("leg_revision_history", revisions.leg_revision_history, revisions.LEG_REVISION_HISTORY_SQL),
    ("aircraft_daily_utilization", aircraft.aircraft_daily_utilization, aircraft.AIRCRAFT_DAILY_UTILIZATION_SQL),
    ("weather_delay_share", reports.weather_delay_share_by_airport, reports.WEATHER_DELAY_SHARE_BY_AIRPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, odd_dir, name, job, sql):
    for folder in (sf001, odd_dir):
        assert assert_same_rows(job(spark, folder), sql, folder) > 0


def test_range_join(spark):
    rnd = random.Random(1)
    ranges = [(rnd.choice("ab"), i, low := rnd.randint(-50, 50), low + rnd.randint(-3, 40)) for i in range(80)] + [("a", 90, None, 5), (None, 91, 0, 9)]
    points = [(rnd.choice("ab"), i, rnd.randint(-60, 60)) for i in range(80)] + [("a", 90, None), (None, 91, 3)]
    found = range_join(
        spark.createDataFrame(ranges, "k string, r int, low int, high int"), spark.createDataFrame(points, "k string, p int, at int"), ["k"], "low", "high", "at", 10
    )
    expected = [(r, p) for k, r, low, high in ranges for q, p, at in points if k and k == q and None not in (low, at) and low <= at <= high]
    assert sorted(tuple(x) for x in found.select("r", "p").collect()) == sorted(expected)


def test_connections_of_a_busy_hub(spark):
    rnd = random.Random(2)
    clock = lambda: rnd.randint(0, 23) * 100 + rnd.randint(0, 59)
    legs = [("2016-01-01", rnd.choice(["AA", None]), rnd.choice([1, 2, 0]), rnd.choice([1, 2, 3, 0]), clock(), clock(), rnd.randint(-20, 90), rnd.randint(-20, 90)) for _ in range(400)]
    minutes = lambda t: t // 100 * 60 + t % 100
    expected = {}
    for _, c, origin, dest, dep, arr, _, late in legs:
        for _, c2, origin2, dest2, dep2, _, late2, _ in legs:
            gap = minutes(dep2) - minutes(arr)
            if c and c == c2 and dest == origin2 != 0 and dest2 != origin and arr >= dep and 30 <= gap <= 180:
                n, missed = expected.get((dest, c), (0, 0))
                expected[dest, c] = n + 1, missed + (gap + late2 - late < 30)
    columns = "FL_DATE string, UNIQUE_CARRIER string, ORIGIN_AIRPORT_ID int, DEST_AIRPORT_ID int, CRS_DEP_TIME int, CRS_ARR_TIME int, DEP_DELAY int, ARR_DELAY int"
    found = connections.count_connections(spark.createDataFrame(legs, columns)).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in found} == expected and len(expected) == 2


def test_rates_use_the_28_days_before_only(spark):
    start = dt.date(2016, 2, 1)
    # Flown on days 0, 1, 28, 29 and 60; late on days 0 and 29.
    days = [(0, 1), (0, 0), (1, 0), (28, 0), (29, 1), (60, 0)]
    rows = [(start + dt.timedelta(d), "AA", None, 1, 2, late) for d, late in days]
    legs = spark.createDataFrame(rows, "day date, UNIQUE_CARRIER string, TAIL_NUM string, ORIGIN_AIRPORT_ID int, DEST_AIRPORT_ID int, ARR_DEL15 int")
    found = late_rates.with_late_rates(legs).orderBy("day").collect()
    assert [(r["carrier_late_rate"], r["route_flights"]) for r in found] == [(None, 0), (None, 0), (1 / 2, 2), (1 / 3, 3), (0, 2), (None, 0)]
    assert all(r["tail_late_rate"] is None for r in found)


def test_one_version_is_valid_at_any_time(spark, sf0001):
    history = revisions.leg_revision_history(spark, sf0001).cache()
    merged = revisions.merge_leg_revisions(spark, sf0001)
    last = history.where("valid_to is null").drop("version", "valid_from", "valid_to")
    assert last.exceptAll(merged.select(last.columns)).count() == 0 and last.count() == merged.count()
    assert history.where("version > 2").count() > 0
    for time in [r[0] for r in history.where("version > 1").select("valid_from").distinct().orderBy(F.xxhash64("valid_from")).limit(3).collect()]:
        known = revisions.legs_as_known_at(history, F.lit(time))
        assert known.count() == merged.count() == known.select("src_file", "src_line").distinct().count()
    assert revisions.legs_as_known_at(history, "1999-01-01").where("version != 1").count() == 0


def test_idle_days_have_zeros(spark):
    day = lambda n: dt.date(2016, 2, 27) + dt.timedelta(n)
    flown = [("N1", day(0), 60), ("N1", day(0), None), ("N1", day(3), 90), ("n1", day(1), None)]
    found = aircraft.daily_utilization(spark.createDataFrame(flown, "TAIL_NUM string, FL_DATE date, CRS_ELAPSED_TIME int"))
    expected = [("N1", day(0), 2, 60), ("N1", day(1), 0, 0), ("N1", day(2), 0, 0), ("N1", day(3), 1, 90), ("n1", day(1), 1, 0)]
    assert sorted(map(tuple, found.collect())) == expected


def test_drift_quantiles_are_close_in_rank(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        summary = drift.feature_drift_by_month(spark, folder).cache()
        assert_same_rows(summary.drop(*drift.QUANTILES), drift.FEATURE_MEANS_BY_MONTH_SQL, folder)
        rows = features.flight_features(spark, folder).toPandas()
        values = {month: own for month, own in rows.groupby("MONTH")}
        assert summary.count() == 40 * len(values)
        for r in summary.collect():
            ordered = np.sort(values[r["MONTH"]][r["feature"]].to_numpy())
            for name, q in drift.QUANTILES.items():
                first, last = np.searchsorted(ordered, r[name]) + 1, np.searchsorted(ordered, r[name], "right")
                place = np.ceil(q * len(ordered))
                assert first <= last and first - 0.01 * len(ordered) <= place <= last + 0.01 * len(ordered)
