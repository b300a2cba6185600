"""Same-day connections between legs of one carrier, and how many of them delays break.

Passengers can change from one leg to another of the same carrier that leaves the
same airport 30 to 180 minutes after the first was to arrive. With the actual
delays the change fails if fewer than 30 minutes are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.filters import drop_flagged
from tarmac.operators.ranges import range_join
from tarmac.operators.schema import conform_schema, fill_numeric_nulls
from tarmac.plans.audits import DEDUPE_LOADED_LINES_SQL, newest_deliveries
from tarmac.plans.cleaning import CANCEL_FLAGS, CLEAN_FLIGHTS_SQL
from tarmac.sources.ontime import LINE_ID, read_raw_lines

SHORTEST = 30
LONGEST = 180
_INTEGERS = ["ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID", "CRS_DEP_TIME", "CRS_ARR_TIME", "DEP_DELAY", "ARR_DELAY"]


def _minutes(hhmm: str) -> Column:
    """Minutes since midnight of an hhmm number; 2400 stays behind 2359."""
    return F.expr(f"({hhmm} div 100) * 60 + {hhmm} % 100")


def connecting_legs(raw: DataFrame) -> DataFrame:
    """The newest delivery of every clean leg, with only what connections need."""
    names = ["FL_DATE", "UNIQUE_CARRIER", "FL_NUM", *_INTEGERS, *CANCEL_FLAGS]
    newest = newest_deliveries(raw.select(*names, *LINE_ID, "ingested_at"))
    types = [(c, "string") for c in names[:2]] + [(c, "int") for c in [*_INTEGERS, *CANCEL_FLAGS]]
    return fill_numeric_nulls(drop_flagged(conform_schema(newest, types), CANCEL_FLAGS), 0, columns=_INTEGERS)


def count_connections(legs: DataFrame, shortest: int = SHORTEST, longest: int = LONGEST) -> DataFrame:
    """Connections and missed connections per airport and carrier.

    Legs without a date or carrier connect to nothing, nor does a leg to an unknown
    airport (0) or one that lands the next day. A way back is no connection.
    """
    day = ["FL_DATE", "UNIQUE_CARRIER", "airport_id"]
    lands = _minutes("CRS_ARR_TIME")
    arriving = legs.where("DEST_AIRPORT_ID != 0 and CRS_ARR_TIME >= CRS_DEP_TIME").select(
        *day[:2],
        F.col("DEST_AIRPORT_ID").alias("airport_id"),
        F.col("ORIGIN_AIRPORT_ID").alias("comes_from"),
        (lands + shortest).alias("earliest"),
        (lands + longest).alias("latest"),
        (lands + F.col("ARR_DELAY")).alias("landed"),
    )
    leaves = _minutes("CRS_DEP_TIME")
    leaving = legs.select(
        *day[:2],
        F.col("ORIGIN_AIRPORT_ID").alias("airport_id"),
        F.col("DEST_AIRPORT_ID").alias("goes_to"),
        leaves.alias("leaves"),
        (leaves + F.col("DEP_DELAY")).alias("left"),
    )
    pairs = range_join(arriving, leaving, day, "earliest", "latest", "leaves", longest - shortest)
    counted = pairs.where("comes_from != goes_to").groupBy("airport_id", "UNIQUE_CARRIER").agg(
        F.count(F.lit(1)).alias("connections"), F.count_if(F.col("left") - F.col("landed") < shortest).alias("missed")
    )
    return counted.withColumn("missed_share", F.col("missed") / F.col("connections"))


def missed_connections_by_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports and carriers by the share of same-day connections that delays broke."""
    return count_connections(connecting_legs(read_raw_lines(spark, data_dir)))


# --- reference SQL (DuckDB dialect) ---------------------------------------------

CLEAN_NEWEST_SQL = f"""WITH newest AS ({DEDUPE_LOADED_LINES_SQL})
SELECT * FROM ({CLEAN_FLIGHTS_SQL.replace("FROM ontime_raw", "FROM newest")})"""

MISSED_CONNECTIONS_BY_HUB_SQL = f"""WITH legs AS (
  SELECT *, (CRS_DEP_TIME // 100) * 60 + CRS_DEP_TIME % 100 AS dep, (CRS_ARR_TIME // 100) * 60 + CRS_ARR_TIME % 100 AS arr
  FROM ({CLEAN_NEWEST_SQL})),
pairs AS (
  SELECT b.ORIGIN_AIRPORT_ID AS airport_id, b.UNIQUE_CARRIER, b.dep - a.arr AS gap, b.DEP_DELAY - a.ARR_DELAY AS shift
  FROM legs a JOIN legs b ON a.FL_DATE = b.FL_DATE AND a.UNIQUE_CARRIER = b.UNIQUE_CARRIER
    AND a.DEST_AIRPORT_ID = b.ORIGIN_AIRPORT_ID AND a.DEST_AIRPORT_ID <> 0
  WHERE b.DEST_AIRPORT_ID <> a.ORIGIN_AIRPORT_ID AND a.CRS_ARR_TIME >= a.CRS_DEP_TIME AND b.dep - a.arr BETWEEN 30 AND 180)
SELECT airport_id, UNIQUE_CARRIER, count(*) AS connections, count(*) FILTER (WHERE gap + shift < 30) AS missed,
  count(*) FILTER (WHERE gap + shift < 30) / count(*) AS missed_share
FROM pairs GROUP BY 1, 2"""
