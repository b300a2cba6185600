"""Holiday, congestion and daily sequence features of clean legs.

Row losses are staged as the feature table has always had them: legs without a
date go first; the two daily counts see all remaining legs; legs without a
departure block go next (after the hourly origin count), then legs without an
arrival block (after the hourly destination count). Sequence features see only
the survivors.

The plan needs three shuffles, each feeding every feature of its key:

1. on (date, origin): daily and hourly origin counts, departure queue position
   and running departure delay;
2. on (date, destination): daily and hourly destination counts, arrival queue
   position and running arrival delay;
3. on (date, flight number): the four flight-number sequence features.

Windows that refine a key (adding the block, or the survivor flag) reuse the
exchange of the coarser key, so no other shuffle is planned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.lookups import holiday_flag
from tarmac.operators.counts import group_counts, window_count
from tarmac.operators.numbering import number_rows
from tarmac.operators.sequence import (
    deal_sequences,
    ordered_window,
    previous_value,
    running_sum,
    sequence_number,
    value_at_other_order,
)
from tarmac.plans.cleaning import clean_lines
from tarmac.sources.ontime import LINE_ID, SOURCE_COLUMN_NAMES, read_raw_lines

DATE = "FL_DATE"
ORIGIN = "ORIGIN_AIRPORT_ID"
DEST = "DEST_AIRPORT_ID"

COUNT_COLUMNS = [
    "N_FLIGHTS_DAY_ORIGIN",
    "N_FLIGHTS_DAY_DEST",
    "N_FLIGHTS_HOUR_ORIGIN",
    "N_FLIGHTS_HOUR_DEST",
]
SEQUENCE_COLUMNS = [
    "ORDER_FLIGHT_ORIGIN",
    "DEP_DELAY_CUM",
    "ORDER_FLIGHT_DEST",
    "ARR_DELAY_CUM",
    "ARR_DELAY_FNUMBER_BEFORE",
    "CUM_ARR_FNUMBER_DELAY",
    "DEP_DELAY_FNUMBER_BEFORE",
    "CUM_DEP_FNUMBER_DELAY",
]
FEATURE_BASE_COLUMNS = [c for c in SOURCE_COLUMN_NAMES if c not in ("CANCELLED", "DIVERTED")]
FEATURE_COLUMNS = [*LINE_ID, *FEATURE_BASE_COLUMNS, "DEST_STATE_NM", "HOLIDAYS", *COUNT_COLUMNS, *SEQUENCE_COLUMNS]


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def departure_order(row_id: Sequence[str] = tuple(LINE_ID)) -> list[Column]:
    """Order of an airport's departures: scheduled departure, then the row id."""
    return _cols(["CRS_DEP_TIME", *row_id])


def arrival_order(row_id: Sequence[str] = tuple(LINE_ID)) -> list[Column]:
    """Order of an airport's arrivals: scheduled arrival, origin, scheduled departure, row id."""
    return _cols(["CRS_ARR_TIME", ORIGIN, "CRS_DEP_TIME", *row_id])


def flight_arrival_order(row_id: Sequence[str] = tuple(LINE_ID)) -> list[Column]:
    """Order of a flight number's legs by arrival (ties as the arrival sort leaves them)."""
    return _cols(["CRS_ARR_TIME", DEST, ORIGIN, "CRS_DEP_TIME", *row_id])


def flight_departure_order(row_id: Sequence[str] = tuple(LINE_ID)) -> list[Column]:
    """Order of a flight number's legs by departure (ties as the arrival sort leaves them)."""
    return _cols(["CRS_DEP_TIME", "CRS_ARR_TIME", DEST, ORIGIN, *row_id])


def copy_number(w) -> Column:
    """Number, from 1, of a row among the rows tied with it on every order key of ``w``.

    Copies of one raw line tie on the row id; numbering them once and using the
    number as the final tie-breaker of later orderings makes every sequence
    place the copies consistently, without any extra shuffle.
    """
    return (F.row_number().over(w) - F.rank().over(w) + 1).cast("int")


def with_flight_sequences(
    df: DataFrame,
    flight_key: Sequence[str] = ("FL_NUM",),
    row_id: Sequence[str] = tuple(LINE_ID),
    *,
    departure_flag: str = "as_written",
    include_current: bool = True,
    names: Sequence[str] = (
        "ARR_DELAY_FNUMBER_BEFORE",
        "CUM_ARR_FNUMBER_DELAY",
        "DEP_DELAY_FNUMBER_BEFORE",
        "CUM_DEP_FNUMBER_DELAY",
    ),
) -> DataFrame:
    """Add the four flight-number sequence features over (date, ``flight_key``).

    ``departure_flag`` ``'as_written'`` gives the k-th leg by departure the
    late-departure flag of the (k-1)-th leg by arrival, as the feature table has
    always computed it; ``'intended'`` gives it the previous leg by departure.
    """
    prev_arr, cum_arr, prev_dep, cum_dep = names
    part = [DATE, *flight_key]
    by_arrival = ordered_window(part, flight_arrival_order(row_id))
    if "__copy" not in row_id:
        df = df.withColumn("__copy", copy_number(by_arrival))
        row_id = (*row_id, "__copy")
    by_departure = ordered_window(part, flight_departure_order(row_id))
    # All that follows the arrivals comes first, so that each order is sorted once
    # and copies stay in the order in which they were numbered.
    seq = df.withColumn(prev_arr, previous_value("ARR_DEL15", by_arrival)).withColumn(
        cum_arr, running_sum("ARR_DELAY_NEW", by_arrival, include_current=include_current)
    )
    if departure_flag == "as_written":
        seq = seq.withColumn("__arr_pos", sequence_number(by_arrival))
    seq = seq.withColumn(cum_dep, running_sum("DEP_DELAY_NEW", by_departure, include_current=include_current))
    if departure_flag == "intended":
        return seq.withColumn(prev_dep, previous_value("DEP_DEL15", by_departure))
    if departure_flag != "as_written":
        raise ValueError("departure_flag must be 'as_written' or 'intended'")
    seq = seq.withColumn("__dep_pos", sequence_number(by_departure))
    mixed = value_at_other_order(seq, part, "__dep_pos", "__arr_pos", "DEP_DEL15", prev_dep)
    return mixed.drop("__arr_pos", "__dep_pos")


def has_feature_row() -> Column:
    """Whether a clean leg becomes a feature row: it has a flight date and both time blocks.

    The staged row losses of :func:`build_flight_features` are plain filters,
    so jobs that need only which legs survive (dictionary fits, per-row
    summaries) apply this predicate instead of computing the sequences.
    """
    return F.col(DATE).isNotNull() & F.col("DEP_TIME_BLK").isNotNull() & F.col("ARR_TIME_BLK").isNotNull()


def feature_legs(clean: DataFrame, holidays: Sequence[str] | None = None) -> DataFrame:
    """The clean legs that become feature rows, with their holiday flag; no shuffle."""
    flag = holiday_flag(DATE) if holidays is None else holiday_flag(DATE, holidays)
    return clean.where(has_feature_row()).withColumn("HOLIDAYS", flag)


def build_flight_features(
    clean: DataFrame,
    *,
    row_id: Sequence[str] = tuple(LINE_ID),
    flight_key: Sequence[str] = ("FL_NUM",),
    departure_flag: str = "as_written",
    holidays: Sequence[str] | None = None,
) -> DataFrame:
    """Feature rows from clean legs, with the staged row losses (see module doc)."""
    flag = holiday_flag(DATE) if holidays is None else holiday_flag(DATE, holidays)
    dated = clean.where(F.col(DATE).isNotNull()).withColumn("HOLIDAYS", flag)
    has_dep_block = F.col("DEP_TIME_BLK").isNotNull()
    survivor = has_dep_block & F.col("ARR_TIME_BLK").isNotNull()

    # Survivors sort first inside each (date, airport) sequence, so positions
    # and running sums over the survivors share one sort with the daily count
    # of all dated legs (a whole-sequence frame of the same window).
    first = F.col("__survivor").desc()
    everything = (Window.unboundedPreceding, Window.unboundedFollowing)

    # Stage 1 -- one exchange on (date, origin).
    by_origin = ordered_window([DATE, ORIGIN], [first, *departure_order(row_id)])
    stage1 = (
        deal_sequences(dated.withColumn("__survivor", survivor), [DATE, ORIGIN])
        .withColumn("__copy", copy_number(by_origin))
        .withColumn("N_FLIGHTS_DAY_ORIGIN", F.count(F.lit(1)).over(by_origin.rowsBetween(*everything)).cast("int"))
        .withColumn("N_FLIGHTS_HOUR_ORIGIN", window_count([DATE, ORIGIN, "DEP_TIME_BLK"]).cast("int"))
        .withColumn("ORDER_FLIGHT_ORIGIN", sequence_number(by_origin))
        .withColumn("DEP_DELAY_CUM", running_sum("DEP_DELAY_NEW", by_origin))
    )
    # Stage 2 -- one exchange on (date, destination); the hourly count only sees
    # legs that kept their departure block.
    # From here on the copy number breaks the last ties, so the k-th copy of a
    # line takes the k-th place among its copies in every sequence.
    row_id = (*row_id, "__copy")
    by_dest = ordered_window([DATE, DEST], [first, *arrival_order(row_id)])
    stage2 = (
        deal_sequences(stage1, [DATE, DEST])
        .withColumn("N_FLIGHTS_DAY_DEST", F.count(F.lit(1)).over(by_dest.rowsBetween(*everything)).cast("int"))
        .withColumn(
            "N_FLIGHTS_HOUR_DEST",
            window_count([DATE, DEST, "ARR_TIME_BLK"], F.col("DEP_TIME_BLK")).cast("int"),
        )
        .withColumn("ORDER_FLIGHT_DEST", sequence_number(by_dest))
        .withColumn("ARR_DELAY_CUM", running_sum("ARR_DELAY_NEW", by_dest))
        .where(F.col("__survivor"))
    )
    # Stage 3 -- one exchange on (date, flight number).
    stage3 = with_flight_sequences(deal_sequences(stage2, [DATE, *flight_key]), flight_key, row_id, departure_flag=departure_flag)
    return stage3.select(*FEATURE_COLUMNS)


def features_from_raw(raw: DataFrame, **options) -> DataFrame:
    """Feature rows straight from raw lines."""
    return build_flight_features(clean_lines(raw), **options)


def flight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table of the raw lines: clean legs plus holiday, count and sequence features."""
    return features_from_raw(read_raw_lines(spark, data_dir))


# --- single features over all dated clean legs (no block-based losses) -------


def dated_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean legs with a flight date."""
    return clean_lines(read_raw_lines(spark, data_dir)).where(F.col(DATE).isNotNull())


def flights_per_day_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per date and origin airport."""
    return group_counts(dated_clean(spark, data_dir), [DATE, ORIGIN], "N_FLIGHTS_DAY_ORIGIN", drop_null_keys=False)


def flights_per_day_dest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per date and destination airport."""
    return group_counts(dated_clean(spark, data_dir), [DATE, DEST], "N_FLIGHTS_DAY_DEST", drop_null_keys=False)


def flights_per_hour_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per date, origin airport and departure block (legs without a block left out)."""
    legs = dated_clean(spark, data_dir).where(F.col("DEP_TIME_BLK").isNotNull())
    return group_counts(legs, [DATE, ORIGIN, "DEP_TIME_BLK"], "N_FLIGHTS_HOUR_ORIGIN", drop_null_keys=False)


def flights_per_hour_dest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per date, destination airport and arrival block (legs without a block left out)."""
    legs = dated_clean(spark, data_dir).where(F.col("ARR_TIME_BLK").isNotNull())
    return group_counts(legs, [DATE, DEST, "ARR_TIME_BLK"], "N_FLIGHTS_HOUR_DEST", drop_null_keys=False)


def departure_queue_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each departure's place in its origin airport's queue of the day."""
    w = ordered_window([DATE, ORIGIN], departure_order())
    return dated_clean(spark, data_dir).select(*LINE_ID, sequence_number(w).alias("ORDER_FLIGHT_ORIGIN"))


def arrival_queue_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arrival's place in its destination airport's queue of the day."""
    w = ordered_window([DATE, DEST], arrival_order())
    return dated_clean(spark, data_dir).select(*LINE_ID, sequence_number(w).alias("ORDER_FLIGHT_DEST"))


def running_departure_delay_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running departure delay at the origin airport through the day, this leg included."""
    w = ordered_window([DATE, ORIGIN], departure_order())
    return dated_clean(spark, data_dir).select(*LINE_ID, running_sum("DEP_DELAY_NEW", w).alias("DEP_DELAY_CUM"))


def running_arrival_delay_dest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running arrival delay at the destination airport through the day, this leg included."""
    w = ordered_window([DATE, DEST], arrival_order())
    return dated_clean(spark, data_dir).select(*LINE_ID, running_sum("ARR_DELAY_NEW", w).alias("ARR_DELAY_CUM"))


def previous_leg_arrival_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arrival flag of the flight number's previous leg that day (0 on the first)."""
    w = ordered_window([DATE, "FL_NUM"], flight_arrival_order())
    return dated_clean(spark, data_dir).select(
        *LINE_ID, previous_value("ARR_DEL15", w).alias("ARR_DELAY_FNUMBER_BEFORE")
    )


def previous_leg_departure_late_intended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-departure flag of the flight number's previous leg by departure (0 on the first)."""
    w = ordered_window([DATE, "FL_NUM"], flight_departure_order())
    return dated_clean(spark, data_dir).select(
        *LINE_ID, previous_value("DEP_DEL15", w).alias("DEP_DELAY_FNUMBER_BEFORE")
    )


def previous_leg_departure_late_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k-th leg by departure takes the late-departure flag of the (k-1)-th leg by arrival."""
    part = [DATE, "FL_NUM"]
    legs = dated_clean(spark, data_dir).select(
        *LINE_ID, DATE, "FL_NUM", "CRS_DEP_TIME", "CRS_ARR_TIME", DEST, ORIGIN, "DEP_DEL15"
    )
    by_arrival = ordered_window(part, flight_arrival_order())
    legs = deal_sequences(legs, part).withColumn("__copy", copy_number(by_arrival))
    by_departure = ordered_window(part, flight_departure_order((*LINE_ID, "__copy")))
    seq = legs.withColumn("__arr_pos", sequence_number(by_arrival)).withColumn("__dep_pos", sequence_number(by_departure))
    mixed = value_at_other_order(seq, part, "__dep_pos", "__arr_pos", "DEP_DEL15", "DEP_DELAY_FNUMBER_BEFORE")
    return mixed.select(*LINE_ID, "DEP_DELAY_FNUMBER_BEFORE")


def flight_number_running_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running arrival and departure delay along each flight number's legs of the day."""
    part = [DATE, "FL_NUM"]
    legs = dated_clean(spark, data_dir).select(
        *LINE_ID, DATE, "FL_NUM", "CRS_DEP_TIME", "CRS_ARR_TIME", DEST, ORIGIN, "ARR_DELAY_NEW", "DEP_DELAY_NEW"
    )
    by_arrival = ordered_window(part, flight_arrival_order())
    legs = deal_sequences(legs, part).withColumn("__copy", copy_number(by_arrival))
    legs = legs.withColumn("CUM_ARR_FNUMBER_DELAY", running_sum("ARR_DELAY_NEW", by_arrival))
    by_departure = ordered_window(part, flight_departure_order((*LINE_ID, "__copy")))
    return legs.select(
        *LINE_ID, "CUM_ARR_FNUMBER_DELAY", running_sum("DEP_DELAY_NEW", by_departure).alias("CUM_DEP_FNUMBER_DELAY")
    )


def carrier_flight_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight-number sequence features keyed by carrier and number, so airlines never share one."""
    legs = dated_clean(spark, data_dir).select(
        *LINE_ID, DATE, "UNIQUE_CARRIER", "FL_NUM", "CRS_DEP_TIME", "CRS_ARR_TIME", DEST, ORIGIN,
        "ARR_DEL15", "ARR_DELAY_NEW", "DEP_DEL15", "DEP_DELAY_NEW",
    )
    seq = with_flight_sequences(
        deal_sequences(legs, [DATE, "UNIQUE_CARRIER", "FL_NUM"]),
        flight_key=("UNIQUE_CARRIER", "FL_NUM"),
        departure_flag="intended",
        names=("prev_arr_late", "cum_arr_delay", "prev_dep_late", "cum_dep_delay"),
    )
    return seq.select(*LINE_ID, "prev_arr_late", "cum_arr_delay", "prev_dep_late", "cum_dep_delay")


def prior_only_running_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running delays over strictly earlier legs only, so no feature contains the leg's own delay."""
    needed = [*LINE_ID, DATE, ORIGIN, DEST, "FL_NUM", "CRS_DEP_TIME", "CRS_ARR_TIME", "DEP_DELAY_NEW", "ARR_DELAY_NEW"]
    legs = feature_legs(clean_lines(read_raw_lines(spark, data_dir))).select(*needed)
    by_origin = ordered_window([DATE, ORIGIN], departure_order())
    row_id, flight = (*LINE_ID, "__copy"), [DATE, "FL_NUM"]

    def prior(delay: str, keys: Sequence[str], order: Sequence[Column]) -> Column:
        return running_sum(delay, ordered_window(keys, order), include_current=False)

    legs = deal_sequences(legs, [DATE, ORIGIN]).withColumn("__copy", copy_number(by_origin))
    legs = legs.withColumn("DEP_DELAY_CUM_PRIOR", prior("DEP_DELAY_NEW", [DATE, ORIGIN], departure_order(row_id)))
    legs = deal_sequences(legs, [DATE, DEST])
    legs = legs.withColumn("ARR_DELAY_CUM_PRIOR", prior("ARR_DELAY_NEW", [DATE, DEST], arrival_order(row_id)))
    return deal_sequences(legs, flight).select(
        *LINE_ID,
        "DEP_DELAY_CUM_PRIOR",
        "ARR_DELAY_CUM_PRIOR",
        prior("ARR_DELAY_NEW", flight, flight_arrival_order(row_id)).alias("CUM_ARR_FNUMBER_DELAY_PRIOR"),
        prior("DEP_DELAY_NEW", flight, flight_departure_order(row_id)).alias("CUM_DEP_FNUMBER_DELAY_PRIOR"),
    )


def departures_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows numbered in (date, origin id as text, scheduled departure, row id) order."""
    legs = feature_legs(clean_lines(read_raw_lines(spark, data_dir)))
    feats = legs.select(*LINE_ID, DATE, ORIGIN, "CRS_DEP_TIME")
    order = [F.col(DATE), F.col(ORIGIN).cast("string"), F.col("CRS_DEP_TIME"), *_cols(LINE_ID)]
    numbered = number_rows(feats, order, out="position")
    return numbered.select("position", *LINE_ID, DATE, ORIGIN, "CRS_DEP_TIME")


# --- reference SQL (DuckDB dialect) ----------------------------------------


def _sql_holiday(expr: str) -> str:
    from tarmac.functions.lookups import HOLIDAY_DAYS_2016

    days = ", ".join(f"'{d}'" for d in HOLIDAY_DAYS_2016)
    return f"CASE WHEN {expr} IN ({days}) THEN 1 ELSE 0 END"


def _sql_from_clean() -> str:
    from tarmac.plans.cleaning import CLEAN_FLIGHTS_SQL

    return (
        f"clean AS ({CLEAN_FLIGHTS_SQL}),\n"
        "dated AS (SELECT *, row_number() OVER (PARTITION BY src_file, src_line) AS copy_no "
        "FROM clean WHERE FL_DATE IS NOT NULL)"
    )


_ORIG = "PARTITION BY FL_DATE, ORIGIN_AIRPORT_ID ORDER BY CRS_DEP_TIME, src_file, src_line, copy_no"
_DEST = (
    "PARTITION BY FL_DATE, DEST_AIRPORT_ID "
    "ORDER BY CRS_ARR_TIME, ORIGIN_AIRPORT_ID, CRS_DEP_TIME, src_file, src_line, copy_no"
)
_FARR = (
    "PARTITION BY FL_DATE, FL_NUM "
    "ORDER BY CRS_ARR_TIME, DEST_AIRPORT_ID, ORIGIN_AIRPORT_ID, CRS_DEP_TIME, src_file, src_line, copy_no"
)
_FDEP = (
    "PARTITION BY FL_DATE, FL_NUM "
    "ORDER BY CRS_DEP_TIME, CRS_ARR_TIME, DEST_AIRPORT_ID, ORIGIN_AIRPORT_ID, src_file, src_line, copy_no"
)
_RUN = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

FLIGHT_FEATURES_SQL = f"""WITH {_sql_from_clean()},
a34 AS (
  SELECT *, {_sql_holiday('FL_DATE')} AS HOLIDAYS,
    CAST(count(*) OVER (PARTITION BY FL_DATE, ORIGIN_AIRPORT_ID) AS INTEGER) AS N_FLIGHTS_DAY_ORIGIN,
    CAST(count(*) OVER (PARTITION BY FL_DATE, DEST_AIRPORT_ID) AS INTEGER) AS N_FLIGHTS_DAY_DEST
  FROM dated),
a5 AS (
  SELECT *, CAST(count(*) OVER (PARTITION BY FL_DATE, ORIGIN_AIRPORT_ID, DEP_TIME_BLK) AS INTEGER)
    AS N_FLIGHTS_HOUR_ORIGIN
  FROM a34 WHERE DEP_TIME_BLK IS NOT NULL),
a6 AS (
  SELECT *, CAST(count(*) OVER (PARTITION BY FL_DATE, DEST_AIRPORT_ID, ARR_TIME_BLK) AS INTEGER)
    AS N_FLIGHTS_HOUR_DEST
  FROM a5 WHERE ARR_TIME_BLK IS NOT NULL),
w AS (
  SELECT *,
    CAST(row_number() OVER ({_ORIG}) AS INTEGER) AS ORDER_FLIGHT_ORIGIN,
    CAST(sum(DEP_DELAY_NEW) OVER ({_ORIG} {_RUN}) AS INTEGER) AS DEP_DELAY_CUM,
    CAST(row_number() OVER ({_DEST}) AS INTEGER) AS ORDER_FLIGHT_DEST,
    CAST(sum(ARR_DELAY_NEW) OVER ({_DEST} {_RUN}) AS INTEGER) AS ARR_DELAY_CUM,
    CAST(coalesce(lag(ARR_DEL15) OVER ({_FARR}), 0) AS INTEGER) AS ARR_DELAY_FNUMBER_BEFORE,
    CAST(sum(ARR_DELAY_NEW) OVER ({_FARR} {_RUN}) AS INTEGER) AS CUM_ARR_FNUMBER_DELAY,
    CAST(sum(DEP_DELAY_NEW) OVER ({_FDEP} {_RUN}) AS INTEGER) AS CUM_DEP_FNUMBER_DELAY,
    row_number() OVER ({_FARR}) AS arr_pos,
    row_number() OVER ({_FDEP}) AS dep_pos
  FROM a6)
SELECT p.src_file, p.src_line, {", ".join("p." + c for c in FEATURE_BASE_COLUMNS)}, p.DEST_STATE_NM,
  p.HOLIDAYS, p.N_FLIGHTS_DAY_ORIGIN, p.N_FLIGHTS_DAY_DEST, p.N_FLIGHTS_HOUR_ORIGIN, p.N_FLIGHTS_HOUR_DEST,
  p.ORDER_FLIGHT_ORIGIN, p.DEP_DELAY_CUM, p.ORDER_FLIGHT_DEST, p.ARR_DELAY_CUM,
  p.ARR_DELAY_FNUMBER_BEFORE, p.CUM_ARR_FNUMBER_DELAY,
  CAST(coalesce(q.DEP_DEL15, 0) AS INTEGER) AS DEP_DELAY_FNUMBER_BEFORE, p.CUM_DEP_FNUMBER_DELAY
FROM w p LEFT JOIN w q
  ON q.FL_DATE = p.FL_DATE AND q.FL_NUM = p.FL_NUM AND q.arr_pos = p.dep_pos - 1"""

FLIGHTS_PER_DAY_ORIGIN_SQL = f"""WITH {_sql_from_clean()}
SELECT FL_DATE, ORIGIN_AIRPORT_ID, count(*) AS N_FLIGHTS_DAY_ORIGIN FROM dated GROUP BY ALL"""

FLIGHTS_PER_DAY_DEST_SQL = f"""WITH {_sql_from_clean()}
SELECT FL_DATE, DEST_AIRPORT_ID, count(*) AS N_FLIGHTS_DAY_DEST FROM dated GROUP BY ALL"""

FLIGHTS_PER_HOUR_ORIGIN_SQL = f"""WITH {_sql_from_clean()}
SELECT FL_DATE, ORIGIN_AIRPORT_ID, DEP_TIME_BLK, count(*) AS N_FLIGHTS_HOUR_ORIGIN
FROM dated WHERE DEP_TIME_BLK IS NOT NULL GROUP BY ALL"""

FLIGHTS_PER_HOUR_DEST_SQL = f"""WITH {_sql_from_clean()}
SELECT FL_DATE, DEST_AIRPORT_ID, ARR_TIME_BLK, count(*) AS N_FLIGHTS_HOUR_DEST
FROM dated WHERE ARR_TIME_BLK IS NOT NULL GROUP BY ALL"""

DEPARTURE_QUEUE_POSITION_SQL = f"""WITH {_sql_from_clean()}
SELECT src_file, src_line, CAST(row_number() OVER ({_ORIG}) AS INTEGER) AS ORDER_FLIGHT_ORIGIN FROM dated"""

ARRIVAL_QUEUE_POSITION_SQL = f"""WITH {_sql_from_clean()}
SELECT src_file, src_line, CAST(row_number() OVER ({_DEST}) AS INTEGER) AS ORDER_FLIGHT_DEST FROM dated"""

RUNNING_DEPARTURE_DELAY_ORIGIN_SQL = f"""WITH {_sql_from_clean()}
SELECT src_file, src_line, CAST(sum(DEP_DELAY_NEW) OVER ({_ORIG} {_RUN}) AS INTEGER) AS DEP_DELAY_CUM
FROM dated"""

RUNNING_ARRIVAL_DELAY_DEST_SQL = f"""WITH {_sql_from_clean()}
SELECT src_file, src_line, CAST(sum(ARR_DELAY_NEW) OVER ({_DEST} {_RUN}) AS INTEGER) AS ARR_DELAY_CUM
FROM dated"""

PREVIOUS_LEG_ARRIVAL_LATE_SQL = f"""WITH {_sql_from_clean()}
SELECT src_file, src_line,
  CAST(coalesce(lag(ARR_DEL15) OVER ({_FARR}), 0) AS INTEGER) AS ARR_DELAY_FNUMBER_BEFORE
FROM dated"""

PREVIOUS_LEG_DEPARTURE_LATE_INTENDED_SQL = f"""WITH {_sql_from_clean()}
SELECT src_file, src_line,
  CAST(coalesce(lag(DEP_DEL15) OVER ({_FDEP}), 0) AS INTEGER) AS DEP_DELAY_FNUMBER_BEFORE
FROM dated"""

PREVIOUS_LEG_DEPARTURE_LATE_AS_WRITTEN_SQL = f"""WITH {_sql_from_clean()},
pos AS (SELECT *, row_number() OVER ({_FARR}) AS arr_pos, row_number() OVER ({_FDEP}) AS dep_pos FROM dated)
SELECT p.src_file, p.src_line, CAST(coalesce(q.DEP_DEL15, 0) AS INTEGER) AS DEP_DELAY_FNUMBER_BEFORE
FROM pos p LEFT JOIN pos q ON q.FL_DATE = p.FL_DATE AND q.FL_NUM = p.FL_NUM AND q.arr_pos = p.dep_pos - 1"""

FLIGHT_NUMBER_RUNNING_DELAYS_SQL = f"""WITH {_sql_from_clean()}
SELECT src_file, src_line,
  CAST(sum(ARR_DELAY_NEW) OVER ({_FARR} {_RUN}) AS INTEGER) AS CUM_ARR_FNUMBER_DELAY,
  CAST(sum(DEP_DELAY_NEW) OVER ({_FDEP} {_RUN}) AS INTEGER) AS CUM_DEP_FNUMBER_DELAY
FROM dated"""

_CFARR = _FARR.replace("PARTITION BY FL_DATE, FL_NUM", "PARTITION BY FL_DATE, UNIQUE_CARRIER, FL_NUM")
_CFDEP = _FDEP.replace("PARTITION BY FL_DATE, FL_NUM", "PARTITION BY FL_DATE, UNIQUE_CARRIER, FL_NUM")

CARRIER_FLIGHT_SEQUENCES_SQL = f"""WITH {_sql_from_clean()}
SELECT src_file, src_line,
  CAST(coalesce(lag(ARR_DEL15) OVER ({_CFARR}), 0) AS INTEGER) AS prev_arr_late,
  CAST(sum(ARR_DELAY_NEW) OVER ({_CFARR} {_RUN}) AS INTEGER) AS cum_arr_delay,
  CAST(coalesce(lag(DEP_DEL15) OVER ({_CFDEP}), 0) AS INTEGER) AS prev_dep_late,
  CAST(sum(DEP_DELAY_NEW) OVER ({_CFDEP} {_RUN}) AS INTEGER) AS cum_dep_delay
FROM dated"""

PRIOR_ONLY_RUNNING_DELAYS_SQL = f"""WITH f AS ({FLIGHT_FEATURES_SQL})
SELECT src_file, src_line,
  CAST(DEP_DELAY_CUM - DEP_DELAY_NEW AS INTEGER) AS DEP_DELAY_CUM_PRIOR,
  CAST(ARR_DELAY_CUM - ARR_DELAY_NEW AS INTEGER) AS ARR_DELAY_CUM_PRIOR,
  CAST(CUM_ARR_FNUMBER_DELAY - ARR_DELAY_NEW AS INTEGER) AS CUM_ARR_FNUMBER_DELAY_PRIOR,
  CAST(CUM_DEP_FNUMBER_DELAY - DEP_DELAY_NEW AS INTEGER) AS CUM_DEP_FNUMBER_DELAY_PRIOR
FROM f"""

DEPARTURES_SORTED_SQL = f"""WITH f AS ({FLIGHT_FEATURES_SQL})
SELECT row_number() OVER (ORDER BY FL_DATE, CAST(ORIGIN_AIRPORT_ID AS VARCHAR), CRS_DEP_TIME, src_file, src_line)
    AS position,
  src_file, src_line, FL_DATE, ORIGIN_AIRPORT_ID, CRS_DEP_TIME
FROM f"""
