"""Reports over raw lines, clean legs and feature rows.

Every report is one aggregation with map-side partial aggregation, so a hot
airport or carrier costs one partial row per task rather than a skewed shuffle
partition. Rankings keep only the requested top rows per group, and global
lists are numbered with the distributed numbering operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.casting import lenient_int
from tarmac.functions.clock import clock_difference, elapsed_minutes, minute_of_day
from tarmac.functions.lookups import delay_group_code, holiday_flag, state_name, time_block_code
from tarmac.operators.numbering import number_rows
from tarmac.plans.cleaning import clean_lines
from tarmac.operators.sequence import ordered_window, previous_value
from tarmac.plans.features import feature_legs, flight_arrival_order, flight_features
from tarmac.sources.ontime import LINE_ID, read_raw_lines


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lines(read_raw_lines(spark, data_dir))


def _mean(col: str | F.Column) -> F.Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.avg(c.cast("double"))


# --- lists and dictionaries of the raw lines --------------------------------


def origin_state_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct origin state names before cleaning, numbered in ascending order, NULL first."""
    names = read_raw_lines(spark, data_dir).select(F.trim("ORIGIN_STATE_NM").alias("ORIGIN_STATE_NM")).distinct()
    numbered = number_rows(names, [F.col("ORIGIN_STATE_NM").asc_nulls_first()])
    return numbered.select(F.col("position").cast("int").alias("position"), "ORIGIN_STATE_NM")


def departure_block_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct departure blocks of clean legs, numbered in ascending order, NULL first."""
    blocks = _clean(spark, data_dir).select("DEP_TIME_BLK").distinct()
    numbered = number_rows(blocks, [F.col("DEP_TIME_BLK").asc_nulls_first()])
    return numbered.select(F.col("position").cast("int").alias("position"), "DEP_TIME_BLK")


def destination_state_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each destination state code of the raw lines with its state name and line count."""
    codes = read_raw_lines(spark, data_dir).select(F.trim("DEST_STATE_ABR").alias("DEST_STATE_ABR"))
    counted = codes.groupBy("DEST_STATE_ABR").agg(F.count(F.lit(1)).alias("lines"))
    return counted.select("DEST_STATE_ABR", state_name("DEST_STATE_ABR").alias("DEST_STATE_NM"), "lines")


def holiday_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight date text of the raw lines, its holiday-period flag and line count."""
    dates = read_raw_lines(spark, data_dir).select(F.trim("FL_DATE").alias("FL_DATE"))
    counted = dates.groupBy("FL_DATE").agg(F.count(F.lit(1)).alias("lines"))
    return counted.select("FL_DATE", holiday_flag("FL_DATE").alias("HOLIDAYS"), "lines")


def time_block_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every time-block text seen on either side with its ordinal code (NULL if not a block)."""
    raw = read_raw_lines(spark, data_dir)
    blocks = raw.select(F.explode(F.array(F.trim("DEP_TIME_BLK"), F.trim("ARR_TIME_BLK"))).alias("block"))
    distinct = blocks.where(F.col("block").isNotNull()).distinct()
    return distinct.select("block", time_block_code("block").alias("block_code"))


def delay_group_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delay class seen on either side with its non-negative model code."""
    raw = read_raw_lines(spark, data_dir)
    groups = raw.select(
        F.explode(F.array(lenient_int("DEP_DELAY_GROUP"), lenient_int("ARR_DELAY_GROUP"))).alias("delay_group")
    )
    distinct = groups.where(F.col("delay_group").isNotNull()).distinct()
    return distinct.select("delay_group", delay_group_code("delay_group").alias("group_code"))


# --- per-leg derived values ---------------------------------------------------


def clock_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled and actual durations as plain differences of hhmm numbers."""
    return _clean(spark, data_dir).select(
        *LINE_ID,
        clock_difference("CRS_ARR_TIME", "CRS_DEP_TIME").alias("CRS_ELAPSED_TIME_numero"),
        clock_difference("ARR_TIME", "DEP_TIME").alias("ACTUAL_ELAPSED_TIME_numero"),
    )


def elapsed_minutes_true(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled and actual durations in real minutes, wrapped past midnight."""
    return _clean(spark, data_dir).select(
        *LINE_ID,
        elapsed_minutes("CRS_ARR_TIME", "CRS_DEP_TIME").alias("crs_minutes"),
        elapsed_minutes("ARR_TIME", "DEP_TIME").alias("actual_minutes"),
    )


# --- airport, carrier and route statistics ------------------------------------


def airport_daily_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and mean delays per date and airport, both directions in one pass."""
    legs = _clean(spark, data_dir).where(F.col("FL_DATE").isNotNull())
    sides = legs.select(
        "FL_DATE",
        F.explode(
            F.array(
                F.struct(
                    F.col("ORIGIN_AIRPORT_ID").alias("airport_id"),
                    F.lit(1).alias("dep"),
                    F.col("DEP_DELAY_NEW").alias("dep_delay"),
                    F.lit(None).cast("int").alias("arr_delay"),
                ),
                F.struct(
                    F.col("DEST_AIRPORT_ID").alias("airport_id"),
                    F.lit(0).alias("dep"),
                    F.lit(None).cast("int").alias("dep_delay"),
                    F.col("ARR_DELAY_NEW").alias("arr_delay"),
                ),
            )
        ).alias("s"),
    ).select("FL_DATE", "s.*")
    return sides.groupBy("FL_DATE", "airport_id").agg(
        F.sum("dep").cast("long").alias("departures"),
        F.sum(1 - F.col("dep")).cast("long").alias("arrivals"),
        _mean("dep_delay").alias("mean_dep_delay"),
        _mean("arr_delay").alias("mean_arr_delay"),
    )


def airport_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, late share and mean departure delay per origin airport and departure block."""
    legs = _clean(spark, data_dir).where(F.col("DEP_TIME_BLK").isNotNull())
    return legs.groupBy("ORIGIN_AIRPORT_ID", "DEP_TIME_BLK").agg(
        F.count(F.lit(1)).alias("flights"),
        _mean("DEP_DEL15").alias("late_share"),
        _mean("DEP_DELAY_NEW").alias("mean_dep_delay"),
    )


def carrier_monthly_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, on-time share and mean signed arrival delay per carrier and month."""
    return (
        _clean(spark, data_dir)
        .groupBy("UNIQUE_CARRIER", "MONTH")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            _mean((F.col("ARR_DEL15") == 0).cast("int")).alias("on_time_share"),
            _mean("ARR_DELAY").alias("mean_arr_delay"),
        )
    )


def route_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, mean arrival delay, late share and worst delay per origin-destination route."""
    return (
        _clean(spark, data_dir)
        .groupBy("ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            _mean("ARR_DELAY").alias("mean_arr_delay"),
            _mean("ARR_DEL15").alias("late_share"),
            F.max("ARR_DELAY_NEW").cast("int").alias("max_arr_delay"),
        )
    )


def route_block_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled versus actual gate-to-gate minutes per route (schedule padding)."""
    legs = _clean(spark, data_dir).select(
        "ORIGIN_AIRPORT_ID",
        "DEST_AIRPORT_ID",
        F.pmod(minute_of_day("CRS_ARR_TIME") - minute_of_day("CRS_DEP_TIME"), F.lit(1440)).alias("sched"),
        F.pmod(minute_of_day("ARR_TIME") - minute_of_day("DEP_TIME"), F.lit(1440)).alias("actual"),
    )
    stats = legs.groupBy("ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID").agg(
        F.count(F.lit(1)).alias("flights"), _mean("sched").alias("mean_scheduled"), _mean("actual").alias("mean_actual")
    )
    return stats.withColumn("mean_padding", F.col("mean_scheduled") - F.col("mean_actual"))


def holiday_delay_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, mean delays and late share on holiday-period days versus other days."""
    legs = feature_legs(clean_lines(read_raw_lines(spark, data_dir)))
    return (
        legs.groupBy("HOLIDAYS")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            _mean("ARR_DELAY_NEW").alias("mean_arr_delay"),
            _mean("ARR_DEL15").alias("late_share"),
            _mean("DEP_DELAY_NEW").alias("mean_dep_delay"),
        )
    )


def delay_propagation_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a leg is late after its flight number's previous leg was late (or on time).

    The previous-leg flag is the feature table's, computed over the legs that
    become feature rows with the one window it needs (a single exchange on date
    and flight number); copies of a line carry equal values, so their order
    among themselves does not change the counts.
    """
    legs = feature_legs(clean_lines(read_raw_lines(spark, data_dir)))
    by_arrival = ordered_window(["FL_DATE", "FL_NUM"], flight_arrival_order())
    flagged = legs.withColumn("ARR_DELAY_FNUMBER_BEFORE", previous_value("ARR_DEL15", by_arrival))
    after_late = F.col("ARR_DELAY_FNUMBER_BEFORE") == 1
    after_on_time = F.col("ARR_DELAY_FNUMBER_BEFORE") == 0
    return flagged.groupBy("UNIQUE_CARRIER").agg(
        F.count_if(after_late).alias("after_late"),
        _mean(F.when(after_late, F.col("ARR_DEL15"))).alias("late_after_late"),
        F.count_if(after_on_time).alias("after_on_time"),
        _mean(F.when(after_on_time, F.col("ARR_DEL15"))).alias("late_after_on_time"),
    )


def top_delayed_routes(spark: SparkSession, data_dir: str, min_flights: int = 20, top: int = 10) -> DataFrame:
    """The routes with the highest mean arrival delay among routes with at least ``min_flights``.

    The top rows are taken per task and merged (no global sort of all routes).
    """
    routes = (
        _clean(spark, data_dir)
        .groupBy("ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID")
        .agg(F.count(F.lit(1)).alias("flights"), _mean("ARR_DELAY_NEW").alias("mean_arr_delay"))
        .where(F.col("flights") >= min_flights)
    )
    order = [F.col("mean_arr_delay").desc(), F.col("ORIGIN_AIRPORT_ID").asc(), F.col("DEST_AIRPORT_ID").asc()]
    best = routes.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID", "flights", "mean_arr_delay")


def worst_days_per_airport(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """For each origin airport, the dates with the largest total departure delay."""
    daily = (
        _clean(spark, data_dir)
        .where(F.col("FL_DATE").isNotNull())
        .groupBy("ORIGIN_AIRPORT_ID", "FL_DATE")
        .agg(F.sum("DEP_DELAY_NEW").cast("long").alias("total_dep_delay"))
    )
    w = Window.partitionBy("ORIGIN_AIRPORT_ID").orderBy(F.col("total_dep_delay").desc(), F.col("FL_DATE").asc())
    ranked = daily.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("ORIGIN_AIRPORT_ID", "rank", "FL_DATE", "total_dep_delay")


def delay_cube_carrier_month_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay totals over every subset of (carrier, month, origin state), with a level bitmask."""
    cube = (
        _clean(spark, data_dir)
        .cube("UNIQUE_CARRIER", "MONTH", "ORIGIN_STATE_NM")
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.count(F.lit(1)).alias("flights"),
            F.sum("ARR_DELAY_NEW").cast("long").alias("arr_delay_total"),
        )
    )
    return cube.select("level", "UNIQUE_CARRIER", "MONTH", "ORIGIN_STATE_NM", "flights", "arr_delay_total")


def delay_quantiles_by_airport(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile signed departure delay per origin airport.

    Each task keeps a mergeable quantile summary per airport, so a hub costs no
    more than a small airport; rank error is at most ``flights / accuracy``.
    """
    stats = (
        _clean(spark, data_dir)
        .groupBy("ORIGIN_AIRPORT_ID")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.percentile_approx("DEP_DELAY", [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
    )
    return stats.select(
        "ORIGIN_AIRPORT_ID",
        "flights",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def distinct_aircraft_per_carrier_approx(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct tail numbers per carrier with a mergeable HLL sketch.

    The sketch counts small sets exactly (its list mode) and keeps a relative
    error near 1% for large ones at ``lg_k`` 14.
    """
    return (
        _clean(spark, data_dir)
        .groupBy("UNIQUE_CARRIER")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.hll_sketch_estimate(F.hll_sketch_agg("TAIL_NUM", lg_k)).cast("long").alias("aircraft"),
        )
    )


def weather_delay_share_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of arrival delay minutes reported as weather delay, per destination and month.

    The share divides two sums, so long delays weigh more; it may exceed 1 where more
    weather minutes are reported than delay, and is NULL without any delay.
    """
    summed = _clean(spark, data_dir).groupBy("DEST_AIRPORT_ID", "MONTH").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("ARR_DELAY_NEW").alias("arr_delay_minutes"),
        F.sum("WEATHER_DELAY").alias("weather_minutes"),
    )
    return summed.withColumn("weather_share", F.col("weather_minutes") / F.nullif(F.col("arr_delay_minutes"), F.lit(0)))


# --- reference SQL (DuckDB dialect) -------------------------------------------


def _from_clean(extra: str = "") -> str:
    from tarmac.plans.cleaning import CLEAN_FLIGHTS_SQL

    return f"WITH clean AS ({CLEAN_FLIGHTS_SQL}){extra}\n"


def _from_features() -> str:
    from tarmac.plans.features import FLIGHT_FEATURES_SQL

    return f"WITH f AS ({FLIGHT_FEATURES_SQL})\n"


def _sql_minutes(expr: str) -> str:
    return f"((({expr}) // 100) * 60 + ({expr}) % 100) % 1440"


ORIGIN_STATE_LIST_SQL = """WITH d AS (SELECT DISTINCT trim(ORIGIN_STATE_NM, ' ') AS ORIGIN_STATE_NM FROM ontime_raw)
SELECT CAST(row_number() OVER (ORDER BY ORIGIN_STATE_NM NULLS FIRST) AS INTEGER) AS position, ORIGIN_STATE_NM FROM d"""

DEPARTURE_BLOCK_LIST_SQL = _from_clean(", d AS (SELECT DISTINCT DEP_TIME_BLK FROM clean)") + (
    "SELECT CAST(row_number() OVER (ORDER BY DEP_TIME_BLK NULLS FIRST) AS INTEGER) AS position, DEP_TIME_BLK FROM d"
)


def _destination_state_names_sql() -> str:
    from tarmac.plans.cleaning import _sql_state_name

    return (
        "SELECT trim(DEST_STATE_ABR, ' ') AS DEST_STATE_ABR, "
        f"{_sql_state_name("trim(DEST_STATE_ABR, ' ')")} AS DEST_STATE_NM, "
        "count(*) AS lines FROM ontime_raw GROUP BY 1"
    )


DESTINATION_STATE_NAMES_SQL = _destination_state_names_sql()


def _holiday_days_sql() -> str:
    from tarmac.plans.features import _sql_holiday

    return (
        "SELECT trim(FL_DATE, ' ') AS FL_DATE, "
        f"{_sql_holiday("trim(FL_DATE, ' ')")} AS HOLIDAYS, "
        "count(*) AS lines FROM ontime_raw GROUP BY 1"
    )


HOLIDAY_DAYS_SQL = _holiday_days_sql()


def _time_block_codes_sql() -> str:
    from tarmac.plans.model_table import _sql_block

    return (
        "WITH b AS (SELECT trim(DEP_TIME_BLK, ' ') AS block FROM ontime_raw "
        "UNION SELECT trim(ARR_TIME_BLK, ' ') FROM ontime_raw) "
        f"SELECT block, CAST({_sql_block('block')} AS INTEGER) AS block_code FROM b WHERE block IS NOT NULL"
    )


TIME_BLOCK_CODES_SQL = _time_block_codes_sql()


def _delay_group_codes_sql() -> str:
    from tarmac.plans.cleaning import _sql_lenient_int
    from tarmac.plans.model_table import _sql_group

    return (
        f"WITH g AS (SELECT {_sql_lenient_int('DEP_DELAY_GROUP')} AS delay_group FROM ontime_raw "
        f"UNION SELECT {_sql_lenient_int('ARR_DELAY_GROUP')} FROM ontime_raw) "
        f"SELECT delay_group, CAST({_sql_group('delay_group')} AS INTEGER) AS group_code "
        "FROM g WHERE delay_group IS NOT NULL"
    )


DELAY_GROUP_CODES_SQL = _delay_group_codes_sql()

CLOCK_DIFFERENCES_SQL = _from_clean() + (
    "SELECT src_file, src_line, CAST(CRS_ARR_TIME - CRS_DEP_TIME AS INTEGER) AS CRS_ELAPSED_TIME_numero, "
    "CAST(ARR_TIME - DEP_TIME AS INTEGER) AS ACTUAL_ELAPSED_TIME_numero FROM clean"
)


def _strict_minutes(expr: str) -> str:
    return f"CASE WHEN {expr} >= 0 AND {expr} % 100 <= 59 AND {expr} // 100 <= 24 THEN {_sql_minutes(expr)} END"


ELAPSED_MINUTES_TRUE_SQL = _from_clean() + (
    "SELECT src_file, src_line, "
    f"CAST((({_strict_minutes('CRS_ARR_TIME')} - {_strict_minutes('CRS_DEP_TIME')}) % 1440 + 1440) % 1440 AS INTEGER)"
    " AS crs_minutes, "
    f"CAST((({_strict_minutes('ARR_TIME')} - {_strict_minutes('DEP_TIME')}) % 1440 + 1440) % 1440 AS INTEGER)"
    " AS actual_minutes FROM clean"
)

AIRPORT_DAILY_CONGESTION_SQL = _from_clean(
    ", sides AS (SELECT FL_DATE, ORIGIN_AIRPORT_ID AS airport_id, 1 AS dep, DEP_DELAY_NEW AS dd, NULL AS ad "
    "FROM clean WHERE FL_DATE IS NOT NULL UNION ALL SELECT FL_DATE, DEST_AIRPORT_ID, 0, NULL, ARR_DELAY_NEW "
    "FROM clean WHERE FL_DATE IS NOT NULL)"
) + (
    "SELECT FL_DATE, airport_id, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(1 - dep) AS BIGINT) AS arrivals, "
    "avg(CAST(dd AS DOUBLE)) AS mean_dep_delay, avg(CAST(ad AS DOUBLE)) AS mean_arr_delay FROM sides GROUP BY 1, 2"
)

AIRPORT_HOURLY_PROFILE_SQL = _from_clean() + (
    "SELECT ORIGIN_AIRPORT_ID, DEP_TIME_BLK, count(*) AS flights, avg(CAST(DEP_DEL15 AS DOUBLE)) AS late_share, "
    "avg(CAST(DEP_DELAY_NEW AS DOUBLE)) AS mean_dep_delay FROM clean WHERE DEP_TIME_BLK IS NOT NULL GROUP BY 1, 2"
)

CARRIER_MONTHLY_ON_TIME_SQL = _from_clean() + (
    "SELECT UNIQUE_CARRIER, MONTH, count(*) AS flights, avg(CASE WHEN ARR_DEL15 = 0 THEN 1.0 ELSE 0.0 END) "
    "AS on_time_share, avg(CAST(ARR_DELAY AS DOUBLE)) AS mean_arr_delay FROM clean GROUP BY 1, 2"
)

ROUTE_DELAY_STATS_SQL = _from_clean() + (
    "SELECT ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID, count(*) AS flights, avg(CAST(ARR_DELAY AS DOUBLE)) AS mean_arr_delay, "
    "avg(CAST(ARR_DEL15 AS DOUBLE)) AS late_share, CAST(max(ARR_DELAY_NEW) AS INTEGER) AS max_arr_delay "
    "FROM clean GROUP BY 1, 2"
)

ROUTE_BLOCK_TIME_STATS_SQL = _from_clean(
    ", m AS (SELECT ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID, "
    f"(({_sql_minutes('CRS_ARR_TIME')} - {_sql_minutes('CRS_DEP_TIME')}) % 1440 + 1440) % 1440 AS s, "
    f"(({_sql_minutes('ARR_TIME')} - {_sql_minutes('DEP_TIME')}) % 1440 + 1440) % 1440 AS a FROM clean)"
) + (
    "SELECT ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID, count(*) AS flights, avg(CAST(s AS DOUBLE)) AS mean_scheduled, "
    "avg(CAST(a AS DOUBLE)) AS mean_actual, avg(CAST(s AS DOUBLE)) - avg(CAST(a AS DOUBLE)) AS mean_padding "
    "FROM m GROUP BY 1, 2"
)

HOLIDAY_DELAY_COMPARISON_SQL = _from_features() + (
    "SELECT HOLIDAYS, count(*) AS flights, avg(CAST(ARR_DELAY_NEW AS DOUBLE)) AS mean_arr_delay, "
    "avg(CAST(ARR_DEL15 AS DOUBLE)) AS late_share, avg(CAST(DEP_DELAY_NEW AS DOUBLE)) AS mean_dep_delay "
    "FROM f GROUP BY 1"
)

DELAY_PROPAGATION_BY_CARRIER_SQL = _from_features() + (
    "SELECT UNIQUE_CARRIER, count(*) FILTER (WHERE ARR_DELAY_FNUMBER_BEFORE = 1) AS after_late, "
    "avg(CAST(ARR_DEL15 AS DOUBLE)) FILTER (WHERE ARR_DELAY_FNUMBER_BEFORE = 1) AS late_after_late, "
    "count(*) FILTER (WHERE ARR_DELAY_FNUMBER_BEFORE = 0) AS after_on_time, "
    "avg(CAST(ARR_DEL15 AS DOUBLE)) FILTER (WHERE ARR_DELAY_FNUMBER_BEFORE = 0) AS late_after_on_time "
    "FROM f GROUP BY 1"
)

TOP_DELAYED_ROUTES_SQL = _from_clean(
    ", r AS (SELECT ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID, count(*) AS flights, "
    "avg(CAST(ARR_DELAY_NEW AS DOUBLE)) AS mean_arr_delay FROM clean GROUP BY 1, 2 HAVING count(*) >= 20), "
    "k AS (SELECT CAST(row_number() OVER (ORDER BY mean_arr_delay DESC, ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID) "
    "AS INTEGER) AS rank, * FROM r)"
) + "SELECT rank, ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID, flights, mean_arr_delay FROM k WHERE rank <= 10"

WORST_DAYS_PER_AIRPORT_SQL = _from_clean(
    ", d AS (SELECT ORIGIN_AIRPORT_ID, FL_DATE, CAST(sum(DEP_DELAY_NEW) AS BIGINT) AS total_dep_delay "
    "FROM clean WHERE FL_DATE IS NOT NULL GROUP BY 1, 2), "
    "k AS (SELECT *, CAST(row_number() OVER (PARTITION BY ORIGIN_AIRPORT_ID ORDER BY total_dep_delay DESC, FL_DATE) "
    "AS INTEGER) AS rank FROM d)"
) + "SELECT ORIGIN_AIRPORT_ID, rank, FL_DATE, total_dep_delay FROM k WHERE rank <= 3"

DELAY_CUBE_CARRIER_MONTH_STATE_SQL = _from_clean() + (
    "SELECT CAST(grouping(UNIQUE_CARRIER) * 4 + grouping(MONTH) * 2 + grouping(ORIGIN_STATE_NM) AS INTEGER) AS level, "
    "UNIQUE_CARRIER, MONTH, ORIGIN_STATE_NM, count(*) AS flights, CAST(sum(ARR_DELAY_NEW) AS BIGINT) AS "
    "arr_delay_total FROM clean GROUP BY CUBE (UNIQUE_CARRIER, MONTH, ORIGIN_STATE_NM)"
)

WEATHER_DELAY_SHARE_BY_AIRPORT_SQL = _from_clean() + """SELECT DEST_AIRPORT_ID, MONTH, count(*) AS flights,
  CAST(sum(ARR_DELAY_NEW) AS BIGINT) AS arr_delay_minutes, CAST(sum(WEATHER_DELAY) AS BIGINT) AS weather_minutes,
  sum(WEATHER_DELAY) / nullif(sum(ARR_DELAY_NEW), 0) AS weather_share
FROM clean GROUP BY 1, 2"""
