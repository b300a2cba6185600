"""Recent late-arrival rates of a leg's carrier, aircraft, airports and route, as model inputs.

Only earlier days count, so a rate never knows the outcome of its own leg. Legs are
first counted per value and day; frames over calendar days then run on these few
rows, and each leg looks its day up. A busy carrier is thus never one task's work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.casting import strict_date
from tarmac.plans.cleaning import CLEAN_FLIGHTS_SQL, clean_lines
from tarmac.sources.ontime import LINE_ID, read_raw_lines

DAYS = 28
#: What has a rate, and the columns that tell its values apart.
RATED = {
    "carrier": ["UNIQUE_CARRIER"],
    "tail": ["TAIL_NUM"],
    "origin": ["ORIGIN_AIRPORT_ID"],
    "dest": ["DEST_AIRPORT_ID"],
    "route": ["ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID"],
}


def trailing_counts(legs: DataFrame, keys: Sequence[str], days: int = DAYS) -> DataFrame:
    """For each value of ``keys`` and each ``day`` it flew: legs and late legs of the ``days`` days before.

    Days without a leg still count as days. Without any earlier leg ``legs`` is 0
    and ``late`` NULL.
    """
    daily = legs.groupBy(*keys, "day").agg(F.count(F.lit(1)).alias("legs"), F.count_if(F.col("ARR_DEL15") == 1).alias("late"))
    before = Window.partitionBy(*keys).orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    return daily.select(*keys, "day", F.coalesce(F.sum("legs").over(before), F.lit(0)).alias("legs"), F.sum("late").over(before).alias("late"))


def with_late_rates(legs: DataFrame, days: int = DAYS) -> DataFrame:
    """``legs`` (with a date column ``day``) and the late rates of the ``days`` days before each.

    A rate over no legs is NULL, and so is the rate of an unknown carrier or aircraft.
    ``route_flights`` counts the legs behind the rate of the route.
    """
    for name, keys in RATED.items():
        counts = trailing_counts(legs, keys, days)
        rates = counts.select(*keys, "day", (F.col("late") / F.nullif(F.col("legs"), F.lit(0))).alias(f"{name}_late_rate"), *(["legs"] if name == "route" else []))
        legs = legs.join(rates, [*keys, "day"], "left")
    return legs.withColumnRenamed("legs", "route_flights")


def historical_late_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rates of the four weeks before each clean leg of 2016."""
    clean = clean_lines(read_raw_lines(spark, data_dir)).withColumn("day", strict_date("FL_DATE")).where(F.year("day") == 2016)
    legs = clean.select(*LINE_ID, "day", "UNIQUE_CARRIER", "TAIL_NUM", "ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID", "ARR_DEL15")
    return with_late_rates(legs).select(*LINE_ID, *[f"{name}_late_rate" for name in RATED], "route_flights")


# --- reference SQL (DuckDB dialect) ---------------------------------------------


def _rates_sql() -> str:
    rates, joins = [], []
    for name, keys in RATED.items():
        same = " AND ".join(f"b.{k} = a.{k}" for k in keys)
        joins.append(
            f"{name} AS (SELECT a.{', a.'.join(keys)}, a.day, count(b.day) AS n, count(*) FILTER (WHERE b.ARR_DEL15 = 1) AS late "
            f"FROM (SELECT DISTINCT {', '.join(keys)}, day FROM legs) a LEFT JOIN legs b ON {same} AND b.day BETWEEN a.day - 28 AND a.day - 1 "
            f"GROUP BY {', '.join(f'a.{k}' for k in keys)}, a.day)"
        )
        rates.append(f"{name}.late / nullif({name}.n, 0) AS {name}_late_rate")
    tables = " ".join(f"LEFT JOIN {n} ON {' AND '.join(f'{n}.{k} = legs.{k}' for k in [*keys, 'day'])}" for n, keys in RATED.items())
    return (
        f"WITH legs AS (SELECT *, TRY_CAST(FL_DATE AS DATE) AS day FROM ({CLEAN_FLIGHTS_SQL}) "
        "WHERE regexp_full_match(FL_DATE, '2016-[0-9]{2}-[0-9]{2}') AND TRY_CAST(FL_DATE AS DATE) IS NOT NULL),\n"
        + ",\n".join(joins)
        + f"\nSELECT legs.src_file, legs.src_line, {', '.join(rates)}, route.n AS route_flights FROM legs {tables}"
    )


HISTORICAL_LATE_RATES_SQL = _rates_sql()
