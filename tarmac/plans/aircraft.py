"""Per-aircraft daily sequences: rotations, ground times and chains of late legs.

An aircraft's day is the set of clean legs sharing (date, tail number), ordered
by scheduled departure, then the line id. All three jobs shuffle once on
(date, tail); windows that refine that key reuse the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.casting import lenient_int, strict_date
from tarmac.functions.clock import minute_of_day
from tarmac.plans.audits import newest_deliveries
from tarmac.plans.cleaning import clean_lines
from tarmac.sources.ontime import LINE_ID, read_raw_lines

DAY = ["FL_DATE", "TAIL_NUM"]


def _aircraft_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    legs = clean_lines(read_raw_lines(spark, data_dir))
    return legs.where(F.col("FL_DATE").isNotNull() & F.col("TAIL_NUM").isNotNull())


def _day_order() -> list:
    return [F.col("CRS_DEP_TIME"), *[F.col(c) for c in LINE_ID]]


def daily_rotations(legs: DataFrame) -> DataFrame:
    """One row per (date, tail): legs, airports in flown order, distance, broken links.

    The legs of an aircraft-day are collected once as a sorted array (partial
    aggregation per task), and the airport chain and broken links are read off
    that array with higher-order functions -- no second pass or self-join.
    """
    leg = F.struct(
        F.col("CRS_DEP_TIME").alias("t"),
        F.col("src_file").alias("f"),
        F.col("src_line").alias("l"),
        F.col("ORIGIN_AIRPORT_ID").alias("o"),
        F.col("DEST_AIRPORT_ID").alias("d"),
    )
    days = legs.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("legs"),
        F.array_sort(F.collect_list(leg)).alias("__seq"),
        F.sum("DISTANCE").cast("long").alias("total_distance"),
    )
    seq = F.col("__seq")
    origins = F.transform(seq, lambda x: x["o"])
    last_dest = F.element_at(seq, -1)["d"]
    n = F.size(seq)
    links = F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1)))
    broken = F.size(
        F.filter(links, lambda i: (i < n) & (F.element_at(seq, i)["d"] != F.element_at(seq, i + 1)["o"]))
    )
    return days.select(
        *DAY,
        "legs",
        F.concat(origins, F.array(last_dest)).cast("array<int>").alias("airports"),
        "total_distance",
        broken.cast("long").alias("broken_links"),
    )


def aircraft_daily_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each aircraft's airports flown per day, with leg count, distance and broken links."""
    return daily_rotations(_aircraft_legs(spark, data_dir))


def aircraft_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled ground minutes between each leg and the aircraft's next leg the same day."""
    legs = _aircraft_legs(spark, data_dir)
    w = Window.partitionBy(*DAY).orderBy(*_day_order())
    nxt = legs.select(
        *LINE_ID,
        "CRS_ARR_TIME",
        "DEST_AIRPORT_ID",
        F.lead("src_file").over(w).alias("next_src_file"),
        F.lead("src_line").over(w).alias("next_src_line"),
        F.lead("CRS_DEP_TIME").over(w).alias("__next_dep"),
        F.lead("ORIGIN_AIRPORT_ID").over(w).alias("__next_origin"),
        F.lead(F.lit(1)).over(w).alias("__has_next"),
    )
    ground = F.pmod(minute_of_day("__next_dep") - minute_of_day("CRS_ARR_TIME"), F.lit(1440)).cast("int")
    return nxt.where(F.col("__has_next").isNotNull()).select(
        *LINE_ID,
        "next_src_file",
        "next_src_line",
        ground.alias("ground_minutes"),
        (F.col("DEST_AIRPORT_ID") == F.col("__next_origin")).alias("same_airport"),
    )


def late_chains(legs: DataFrame) -> DataFrame:
    """Rows inside runs of consecutive late arrivals of an aircraft-day, with each run's root.

    Gaps and islands: a running count of on-time legs is constant along a run
    of late legs, so it labels the run; the run is then a refinement of the
    (date, tail) partitioning and needs no further shuffle.
    """
    w = Window.partitionBy(*DAY).orderBy(*_day_order())
    late = F.col("ARR_DEL15") == 1
    labelled = legs.select(
        *DAY,
        *LINE_ID,
        "CRS_DEP_TIME",
        late.alias("__late"),
        F.sum(F.when(late, 0).otherwise(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("__run"),
    ).where(F.col("__late"))
    run = Window.partitionBy(*DAY, "__run").orderBy(*_day_order())
    whole = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return labelled.select(
        *LINE_ID,
        F.first("src_file").over(whole).alias("root_src_file"),
        F.first("src_line").over(whole).alias("root_src_line"),
        F.row_number().over(run).cast("int").alias("position"),
        F.count(F.lit(1)).over(whole).cast("int").alias("run_length"),
    )


def late_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each late arrival traced to the first leg of its aircraft's unbroken run of late legs."""
    return late_chains(_aircraft_legs(spark, data_dir))


def daily_utilization(flown: DataFrame) -> DataFrame:
    """Legs and scheduled block minutes per aircraft and calendar day, idle days included.

    ``flown`` has TAIL_NUM, FL_DATE (a date) and CRS_ELAPSED_TIME. An aircraft's days
    run from its first to its last leg. Only the few rows per aircraft and day are
    put in order; each then stands for the idle days that follow it, too.
    """
    days = flown.groupBy("TAIL_NUM", "FL_DATE").agg(
        F.count(F.lit(1)).alias("legs"), F.coalesce(F.sum("CRS_ELAPSED_TIME"), F.lit(0)).alias("block_minutes")
    )
    following = F.lead("FL_DATE").over(Window.partitionBy("TAIL_NUM").orderBy("FL_DATE"))
    until = F.coalesce(F.date_sub(following, 1), "FL_DATE")
    spread = days.withColumn("__until", until).withColumn("__day", F.explode(F.sequence("FL_DATE", "__until")))
    flew = F.col("__day") == F.col("FL_DATE")
    return spread.select("TAIL_NUM", F.col("__day").alias("FL_DATE"), *[F.when(flew, F.col(c)).otherwise(0).alias(c) for c in ("legs", "block_minutes")])


def aircraft_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each aircraft flew on every day of 2016 from its first to its last leg."""
    raw = read_raw_lines(spark, data_dir)
    key = ["FL_DATE", "UNIQUE_CARRIER", "FL_NUM", "ORIGIN_AIRPORT_ID"]
    newest = newest_deliveries(raw.select(*key, "TAIL_NUM", "CANCELLED", "CRS_ELAPSED_TIME", *LINE_ID, "ingested_at"))
    typed = newest.where(lenient_int("CANCELLED") == 0).select(
        F.trim("TAIL_NUM").alias("TAIL_NUM"), strict_date("FL_DATE").alias("FL_DATE"), lenient_int("CRS_ELAPSED_TIME").alias("CRS_ELAPSED_TIME")
    )
    return daily_utilization(typed.where((F.col("TAIL_NUM") != "") & (F.year("FL_DATE") == 2016)))


# --- reference SQL (DuckDB dialect) ---------------------------------------------


def _from_aircraft_legs(extra: str = "") -> str:
    from tarmac.plans.cleaning import CLEAN_FLIGHTS_SQL

    return (
        f"WITH clean AS ({CLEAN_FLIGHTS_SQL}), "
        f"legs AS (SELECT * FROM clean WHERE FL_DATE IS NOT NULL AND TAIL_NUM IS NOT NULL){extra}\n"
    )


_DAY_WINDOW = "PARTITION BY FL_DATE, TAIL_NUM ORDER BY CRS_DEP_TIME, src_file, src_line"

AIRCRAFT_TURNAROUND_SQL = _from_aircraft_legs(
    ", n AS (SELECT src_file, src_line, CRS_ARR_TIME, DEST_AIRPORT_ID, "
    f"lead(src_file) OVER ({_DAY_WINDOW}) AS next_src_file, lead(src_line) OVER ({_DAY_WINDOW}) AS next_src_line, "
    f"lead(CRS_DEP_TIME) OVER ({_DAY_WINDOW}) AS nd, lead(ORIGIN_AIRPORT_ID) OVER ({_DAY_WINDOW}) AS no, "
    f"lead(1) OVER ({_DAY_WINDOW}) AS has_next FROM legs)"
) + (
    "SELECT src_file, src_line, next_src_file, next_src_line, "
    "CAST(((((nd // 100) * 60 + nd % 100) - ((CRS_ARR_TIME // 100) * 60 + CRS_ARR_TIME % 100)) % 1440 + 1440) "
    "% 1440 AS INTEGER) AS ground_minutes, DEST_AIRPORT_ID = no AS same_airport FROM n WHERE has_next IS NOT NULL"
)

LATE_CHAIN_ROOTS_SQL = _from_aircraft_legs(
    f", r AS (SELECT *, sum(CASE WHEN ARR_DEL15 = 1 THEN 0 ELSE 1 END) OVER ({_DAY_WINDOW} ROWS BETWEEN "
    "UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM legs), l AS (SELECT * FROM r WHERE ARR_DEL15 = 1)"
) + (
    "SELECT src_file, src_line, "
    "first(src_file) OVER (PARTITION BY FL_DATE, TAIL_NUM, run ORDER BY CRS_DEP_TIME, src_file, src_line "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS root_src_file, "
    "first(src_line) OVER (PARTITION BY FL_DATE, TAIL_NUM, run ORDER BY CRS_DEP_TIME, src_file, src_line "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS root_src_line, "
    "CAST(row_number() OVER (PARTITION BY FL_DATE, TAIL_NUM, run ORDER BY CRS_DEP_TIME, src_file, src_line) "
    "AS INTEGER) AS position, "
    "CAST(count(*) OVER (PARTITION BY FL_DATE, TAIL_NUM, run) AS INTEGER) AS run_length FROM l"
)

AIRCRAFT_DAILY_ROTATION_SQL = _from_aircraft_legs(
    f", o AS (SELECT *, row_number() OVER ({_DAY_WINDOW}) AS k, "
    f"lead(ORIGIN_AIRPORT_ID) OVER ({_DAY_WINDOW}) AS next_origin FROM legs)"
) + (
    "SELECT FL_DATE, TAIL_NUM, count(*) AS legs, "
    "list_concat(list(ORIGIN_AIRPORT_ID ORDER BY k), [arg_max(DEST_AIRPORT_ID, k)]) AS airports, "
    "CAST(sum(DISTANCE) AS BIGINT) AS total_distance, "
    "count(*) FILTER (WHERE next_origin IS NOT NULL AND next_origin <> DEST_AIRPORT_ID) AS broken_links "
    "FROM o GROUP BY FL_DATE, TAIL_NUM"
)


def _utilization_sql() -> str:
    from tarmac.plans.audits import DEDUPE_LOADED_LINES_SQL, _sql_int

    return f"""WITH newest AS ({DEDUPE_LOADED_LINES_SQL}),
flown AS (SELECT trim(TAIL_NUM, ' ') AS TAIL_NUM, TRY_CAST(trim(FL_DATE, ' ') AS DATE) AS day, {_sql_int('CRS_ELAPSED_TIME')} AS minutes
  FROM newest WHERE {_sql_int('CANCELLED')} = 0 AND regexp_full_match(trim(FL_DATE, ' '), '2016-[0-9]{{2}}-[0-9]{{2}}')),
legs AS (SELECT * FROM flown WHERE TAIL_NUM <> '' AND day IS NOT NULL),
days AS (SELECT TAIL_NUM, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM legs GROUP BY TAIL_NUM)
SELECT TAIL_NUM, day AS FL_DATE, count(legs.day) AS legs, CAST(coalesce(sum(minutes), 0) AS BIGINT) AS block_minutes
FROM days LEFT JOIN legs USING (TAIL_NUM, day) GROUP BY ALL"""


AIRCRAFT_DAILY_UTILIZATION_SQL = _utilization_sql()
