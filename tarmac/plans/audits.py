"""Data-quality audits of the raw lines: duplicates, redeliveries, bad lines and references.

Raw lines may be loaded twice (identical copies sharing ``src_file, src_line``)
and a leg may be delivered again in a later or resubmitted file. Every audit
here works from aggregates with map-side partial aggregation: copies and hot
keys collapse inside each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.casting import lenient_int, strict_date
from tarmac.functions.lookups import STATE_NAMES, time_block_labels
from tarmac.operators.sequence import deal_sequences
from tarmac.plans.cleaning import clean_lines
from tarmac.sources.ontime import (
    INTEGER_SOURCE_COLUMNS,
    LINE_ID,
    RAW_TEXT_COLUMNS,
    SOURCE_COLUMN_NAMES,
    read_airports,
    read_carriers,
    read_raw_lines,
    read_revisions,
)

# Fixed reference tables (airport master, carrier history) are broadcast only
# up to this many rows; beyond it they are joined with a shuffle.
BROADCAST_ROW_LIMIT = 1_000_000


def _bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` when a count proves it small; otherwise leave the join to a shuffle."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def typed_leg_key(prefix: str = "") -> list[Column]:
    """Leg key of raw lines: trimmed date text, trimmed carrier, lenient flight number and origin id."""
    return [
        F.trim("FL_DATE").alias(f"{prefix}FL_DATE"),
        F.trim("UNIQUE_CARRIER").alias(f"{prefix}UNIQUE_CARRIER"),
        lenient_int("FL_NUM").alias(f"{prefix}FL_NUM"),
        lenient_int("ORIGIN_AIRPORT_ID").alias(f"{prefix}ORIGIN_AIRPORT_ID"),
    ]


# --- duplicates and redeliveries ------------------------------------------------


def newest_deliveries(raw: DataFrame) -> DataFrame:
    """One row per line id, keeping only the newest delivery of each fully keyed leg.

    Newest means latest ``ingested_at``, then larger ``src_file``, then larger
    ``src_line``. Lines with a NULL key part are all kept (once per line id).
    Lines are dealt out by leg before they are sorted, so that each is sorted once,
    in a share that fits in memory, and not also in the task that reads it.
    """
    legs = typed_leg_key("__k_")
    keys = ["__k_FL_DATE", "__k_UNIQUE_CARRIER", "__k_FL_NUM", "__k_ORIGIN_AIRPORT_ID"]
    keyed = raw.select(*legs, *raw.columns)
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    # A line without a full key has its own id in place of the key.
    line = [F.when(~complete, F.col(c)).alias(f"__k_{c}") for c in LINE_ID]
    rank = ["ingested_at", *LINE_ID]
    row = F.struct(*rank, *[c for c in raw.columns if c not in rank]).alias("__row")
    keyed = keyed.select(*[F.when(complete, F.col(k)).alias(k) for k in keys], *line, row)
    keys += [f"__k_{c}" for c in LINE_ID]
    newest = deal_sequences(keyed, keys).groupBy(*keys).agg(F.max("__row").alias("__row"))
    return newest.select(*[F.col("__row").getField(c).alias(c) for c in raw.columns])


def dedupe_loaded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines without repeated loads, keeping only the newest delivery of each leg."""
    return newest_deliveries(read_raw_lines(spark, data_dir))


def conflicting_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs delivered in two or more distinct lines, with the source columns that disagree.

    A column differs when its trimmed text (NULL counting as a value) is not the
    same on all lines: either two non-NULL texts differ (min != max) or NULL and
    non-NULL are mixed. Legs delivered more than once are found first with a
    narrow hash aggregation of (leg key, line id); only their lines, a small
    share of all lines, go through the wide comparison.
    """
    raw = read_raw_lines(spark, data_dir)
    leg = ["FL_DATE", "UNIQUE_CARRIER", "FL_NUM", "ORIGIN_AIRPORT_ID"]
    names = sorted(SOURCE_COLUMN_NAMES)
    keyed = raw.select(
        *[F.trim(c).alias(c) for c in leg], *LINE_ID, *[F.trim(c).alias(f"__v_{c}") for c in names]
    ).where(F.col("FL_DATE").isNotNull() & F.col("UNIQUE_CARRIER").isNotNull()
            & F.col("FL_NUM").isNotNull() & F.col("ORIGIN_AIRPORT_ID").isNotNull())
    repeated = (
        keyed.select(*leg, *LINE_ID)
        .groupBy(*leg)
        .agg(F.count_distinct(*[F.col(c) for c in LINE_ID]).alias("lines"))
        .where(F.col("lines") >= 2)
    )
    lines = keyed.join(_bounded_broadcast(repeated), leg, "inner")
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in names:
        v = F.col(f"__v_{c}")
        aggs += [F.min(v).alias(f"__min_{c}"), F.max(v).alias(f"__max_{c}"), F.count(v).alias(f"__n_{c}")]
    grouped = lines.groupBy(*leg, "lines").agg(*aggs)
    differs = []
    for c in names:
        n = F.col(f"__n_{c}")
        mixed_null = (n > 0) & (n < F.col("__rows"))
        differs.append(F.when((F.col(f"__min_{c}") != F.col(f"__max_{c}")) | mixed_null, F.lit(c)))
    return grouped.select(*leg, "lines", F.array_compact(F.array(*differs)).alias("differing_columns"))


def late_lines_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight month: distinct lines, lines that came in a later month's file, resubmitted lines."""
    raw = read_raw_lines(spark, data_dir)
    lines = raw.select(
        lenient_int("MONTH").alias("MONTH"),
        *LINE_ID,
        F.regexp_extract("src_file", r"2016-([0-9]{2})", 1).alias("__file_month"),
        "ingested_at",
    )
    # Copies of a line are identical, so collapsing by line id keeps one of each.
    distinct = lines.groupBy(*LINE_ID).agg(
        F.first("MONTH").alias("MONTH"), F.first("__file_month").alias("__fm"), F.first("ingested_at").alias("ts")
    )
    file_month = F.when(F.col("__fm") != "", F.col("__fm").cast("int"))
    return distinct.groupBy("MONTH").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(file_month > F.col("MONTH")).alias("late_lines"),
        F.count_if(F.col("src_file").endswith("-resubmitted.csv")).alias("resubmitted_lines"),
        F.max("ts").alias("last_ingested_at"),
    )


# --- typing audits and quarantine ------------------------------------------------


def cast_failures_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per integer source column: present values and values the lenient typing could not read."""
    raw = read_raw_lines(spark, data_dir)
    aggs = []
    for c in INTEGER_SOURCE_COLUMNS:
        present = F.col(c).isNotNull()
        aggs += [
            F.count_if(present).alias(f"p_{c}"),
            F.count_if(present & lenient_int(c).isNull()).alias(f"f_{c}"),
        ]
    totals = raw.agg(*aggs)
    pairs = ", ".join(f"'{c}', p_{c}, f_{c}" for c in INTEGER_SOURCE_COLUMNS)
    return totals.selectExpr(f"stack({len(INTEGER_SOURCE_COLUMNS)}, {pairs}) AS (column_name, present, failed)")


QUARANTINE_REASONS = ["bad_block", "bad_date", "bad_number", "bad_state", "missing_key"]
_REQUIRED_KEY_COLUMNS = [
    "FL_NUM",
    "ORIGIN_AIRPORT_ID",
    "DEST_AIRPORT_ID",
    "CRS_DEP_TIME",
    "CRS_ARR_TIME",
    "CANCELLED",
    "DIVERTED",
]


def line_problems(raw: DataFrame, year: int = 2016) -> Column:
    """Sorted array of the rules a raw line breaks (empty when the line is valid)."""
    date = strict_date("FL_DATE")
    bad_date = date.isNull() | (F.year(date) != year)
    missing_key = F.lit(False)
    for c in _REQUIRED_KEY_COLUMNS:
        t = F.trim(c)
        missing_key = missing_key | t.isNull() | (t == "")
    bad_number = F.lit(False)
    for c in INTEGER_SOURCE_COLUMNS:
        bad_number = bad_number | (F.col(c).isNotNull() & lenient_int(c).isNull())
    labels = time_block_labels()
    bad_block = F.lit(False)
    for c in ("DEP_TIME_BLK", "ARR_TIME_BLK"):
        t = F.trim(c)
        bad_block = bad_block | t.isNull() | ~t.isin(labels)
    state = F.trim("DEST_STATE_ABR")
    bad_state = state.isNull() | ~state.isin(list(STATE_NAMES))
    flags = {
        "bad_block": bad_block,
        "bad_date": bad_date,
        "bad_number": bad_number,
        "bad_state": bad_state,
        "missing_key": missing_key,
    }
    return F.array_compact(F.array(*[F.when(flags[name], F.lit(name)) for name in QUARANTINE_REASONS]))


def split_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid raw lines, quarantine of bad line ids with their reasons)."""
    checked = raw.withColumn("__reasons", line_problems(raw))
    valid = checked.where(F.size("__reasons") == 0).drop("__reasons")
    bad = checked.where(F.size("__reasons") > 0).select(*LINE_ID, F.col("__reasons").alias("reasons"))
    # Copies of one line break the same rules; keep one row per line id.
    return valid, bad.dropDuplicates(LINE_ID)


def quarantine_and_clean(raw: DataFrame, quarantine_path: str, mode: str = "errorifexists") -> DataFrame:
    """Write bad lines with their reasons to ``quarantine_path``; return clean legs of the other lines.

    The quarantine folder must be new unless the caller passes another save mode.
    """
    valid, bad = split_lines(raw)
    bad.write.mode(mode).parquet(quarantine_path)
    return clean_lines(valid)


def quarantine_invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that break a validity rule, once per line id, with the sorted list of reasons."""
    return split_lines(read_raw_lines(spark, data_dir))[1]


# --- reference data ------------------------------------------------------------


def airport_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts per side and status of the airport ids, markets and states against the master."""
    raw = read_raw_lines(spark, data_dir)
    airports = _bounded_broadcast(
        read_airports(spark, data_dir).select(
            F.col("airport_id").cast("long").alias("__id"),
            F.col("city_market_id").cast("long").alias("__market"),
            F.col("state_name").alias("__state_name"),
            F.col("state_abr").alias("__state_abr"),
        )
    )
    sides = raw.select(
        F.explode(
            F.array(
                F.struct(
                    F.lit("origin").alias("side"),
                    lenient_int("ORIGIN_AIRPORT_ID").cast("long").alias("id"),
                    lenient_int("ORIGIN_CITY_MARKET_ID").cast("long").alias("market"),
                    F.trim("ORIGIN_STATE_NM").alias("state"),
                ),
                F.struct(
                    F.lit("dest").alias("side"),
                    lenient_int("DEST_AIRPORT_ID").cast("long").alias("id"),
                    lenient_int("DEST_CITY_MARKET_ID").cast("long").alias("market"),
                    F.trim("DEST_STATE_ABR").alias("state"),
                ),
            )
        ).alias("s")
    ).select("s.*")
    joined = sides.join(airports, F.col("id") == F.col("__id"), "left")
    expected_state = F.when(F.col("side") == "origin", F.col("__state_name")).otherwise(F.col("__state_abr"))
    status = (
        F.when(F.col("__id").isNull(), F.lit("unknown_airport"))
        .when(F.col("market").isNull() | (F.col("market") != F.col("__market")), F.lit("market_mismatch"))
        .when(F.col("state").isNull() | (F.col("state") != expected_state), F.lit("state_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return joined.groupBy("side", status.alias("status")).agg(F.count(F.lit(1)).alias("lines"))


def carriers_valid_in(carriers: DataFrame, year: int) -> DataFrame:
    """One carrier per code: the holder of the code in ``year`` (largest first year if several)."""
    holding = carriers.where(
        (F.col("first_year") <= year) & (F.col("last_year").isNull() | (F.col("last_year") >= year))
    )
    return holding.groupBy("carrier_code").agg(
        F.max_by("carrier_name", F.col("first_year")).alias("carrier_name")
    )


def legs_with_carrier_names(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """Clean legs with the name of the carrier that held their code in ``year``."""
    legs = clean_lines(read_raw_lines(spark, data_dir))
    names = _bounded_broadcast(carriers_valid_in(read_carriers(spark, data_dir), year))
    joined = legs.join(names, legs["UNIQUE_CARRIER"] == names["carrier_code"], "left")
    return joined.select(*LINE_ID, "UNIQUE_CARRIER", "carrier_name")


def orphan_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revision messages whose leg key matches no leg of the raw lines."""
    raw = read_raw_lines(spark, data_dir)
    keys = raw.select(
        strict_date("FL_DATE").alias("FL_DATE"),
        F.trim("UNIQUE_CARRIER").alias("UNIQUE_CARRIER"),
        lenient_int("FL_NUM").alias("FL_NUM"),
        lenient_int("ORIGIN_AIRPORT_ID").cast("long").alias("ORIGIN_AIRPORT_ID"),
    ).dropna()
    revisions = read_revisions(spark, data_dir)
    cols = ["revision_id", "FL_DATE", "UNIQUE_CARRIER", "FL_NUM", "ORIGIN_AIRPORT_ID", "revised_at"]
    on = ["FL_DATE", "UNIQUE_CARRIER", "FL_NUM", "ORIGIN_AIRPORT_ID"]
    return revisions.select(*cols).join(keys.distinct(), on, "left_anti").select(*cols)


__all__ = ["RAW_TEXT_COLUMNS", "newest_deliveries", "split_lines"]


# --- reference SQL (DuckDB dialect) ---------------------------------------------


def _sql_int(expr: str) -> str:
    from tarmac.plans.cleaning import _sql_lenient_int

    return _sql_lenient_int(expr)


def _sql_strict_date(expr: str) -> str:
    t = f"trim({expr}, ' ')"
    return f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({t} AS DATE) END"


_RAW_COLS = ", ".join([*RAW_TEXT_COLUMNS, "src_file", "src_line", "ingested_at"])

DEDUPE_LOADED_LINES_SQL = f"""WITH lines AS (SELECT DISTINCT {_RAW_COLS} FROM ontime_raw),
k AS (SELECT *, trim(FL_DATE, ' ') AS k1, trim(UNIQUE_CARRIER, ' ') AS k2, {_sql_int('FL_NUM')} AS k3,
  {_sql_int('ORIGIN_AIRPORT_ID')} AS k4 FROM lines),
r AS (SELECT *, row_number() OVER (PARTITION BY k1, k2, k3, k4
  ORDER BY ingested_at DESC, src_file DESC, src_line DESC) AS rn FROM k)
SELECT {_RAW_COLS} FROM r
WHERE rn = 1 OR k1 IS NULL OR k2 IS NULL OR k3 IS NULL OR k4 IS NULL"""


def _conflicting_sql() -> str:
    names = sorted(SOURCE_COLUMN_NAMES)
    checks = ", ".join(
        f"CASE WHEN count(DISTINCT coalesce(trim({c}, ' '), chr(0) || 'null')) > 1 THEN '{c}' END" for c in names
    )
    return f"""WITH lines AS (SELECT DISTINCT * FROM ontime_raw)
SELECT trim(FL_DATE, ' ') AS FL_DATE, trim(UNIQUE_CARRIER, ' ') AS UNIQUE_CARRIER, trim(FL_NUM, ' ') AS FL_NUM,
  trim(ORIGIN_AIRPORT_ID, ' ') AS ORIGIN_AIRPORT_ID, count(*) AS lines,
  list_filter([{checks}], lambda x: x IS NOT NULL) AS differing_columns
FROM lines
WHERE FL_DATE IS NOT NULL AND UNIQUE_CARRIER IS NOT NULL AND FL_NUM IS NOT NULL AND ORIGIN_AIRPORT_ID IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2"""


CONFLICTING_REDELIVERIES_SQL = _conflicting_sql()

LATE_LINES_BY_MONTH_SQL = f"""WITH lines AS (SELECT DISTINCT MONTH, src_file, src_line, ingested_at FROM ontime_raw),
t AS (SELECT {_sql_int('MONTH')} AS m, TRY_CAST(regexp_extract(src_file, '2016-([0-9]{{2}})', 1) AS INTEGER) AS fm,
  src_file, ingested_at FROM lines)
SELECT m AS MONTH, count(*) AS lines, count(*) FILTER (WHERE fm > m) AS late_lines,
  count(*) FILTER (WHERE src_file LIKE '%-resubmitted.csv') AS resubmitted_lines, max(ingested_at) AS last_ingested_at
FROM t GROUP BY 1"""

CAST_FAILURES_BY_COLUMN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS present, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({_sql_int(c)}) IS NULL) AS failed FROM ontime_raw"
    for c in INTEGER_SOURCE_COLUMNS
)


def _quarantine_sql() -> str:
    from tarmac.plans.cleaning import _sql_lenient_int

    labels = ", ".join(f"'{b}'" for b in time_block_labels())
    states = ", ".join(f"'{s}'" for s in STATE_NAMES)
    missing = " OR ".join(f"trim({c}, ' ') IS NULL OR trim({c}, ' ') = ''" for c in _REQUIRED_KEY_COLUMNS)
    bad_number = " OR ".join(f"({c} IS NOT NULL AND ({_sql_lenient_int(c)}) IS NULL)" for c in INTEGER_SOURCE_COLUMNS)
    date = _sql_strict_date("FL_DATE")
    return f"""WITH lines AS (SELECT DISTINCT * FROM ontime_raw),
r AS (SELECT src_file, src_line, list_filter([
  CASE WHEN trim(DEP_TIME_BLK, ' ') IS NULL OR trim(DEP_TIME_BLK, ' ') NOT IN ({labels})
         OR trim(ARR_TIME_BLK, ' ') IS NULL OR trim(ARR_TIME_BLK, ' ') NOT IN ({labels}) THEN 'bad_block' END,
  CASE WHEN ({date}) IS NULL OR year({date}) <> 2016 THEN 'bad_date' END,
  CASE WHEN {bad_number} THEN 'bad_number' END,
  CASE WHEN trim(DEST_STATE_ABR, ' ') IS NULL OR trim(DEST_STATE_ABR, ' ') NOT IN ({states}) THEN 'bad_state' END,
  CASE WHEN {missing} THEN 'missing_key' END], lambda x: x IS NOT NULL) AS reasons FROM lines)
SELECT src_file, src_line, reasons FROM r WHERE len(reasons) > 0"""


QUARANTINE_INVALID_LINES_SQL = _quarantine_sql()

AIRPORT_REFERENCE_CHECK_SQL = f"""WITH s AS (
  SELECT 'origin' AS side, {_sql_int('ORIGIN_AIRPORT_ID')} AS id, {_sql_int('ORIGIN_CITY_MARKET_ID')} AS market,
    trim(ORIGIN_STATE_NM, ' ') AS state FROM ontime_raw
  UNION ALL
  SELECT 'dest', {_sql_int('DEST_AIRPORT_ID')}, {_sql_int('DEST_CITY_MARKET_ID')}, trim(DEST_STATE_ABR, ' ')
  FROM ontime_raw)
SELECT side, CASE WHEN a.airport_id IS NULL THEN 'unknown_airport'
  WHEN s.market IS NULL OR s.market <> a.city_market_id THEN 'market_mismatch'
  WHEN s.state IS NULL OR s.state <> (CASE WHEN side = 'origin' THEN a.state_name ELSE a.state_abr END)
    THEN 'state_mismatch' ELSE 'ok' END AS status, count(*) AS lines
FROM s LEFT JOIN airports a ON s.id = a.airport_id GROUP BY 1, 2"""


def _carrier_names_sql() -> str:
    from tarmac.plans.cleaning import CLEAN_FLIGHTS_SQL

    return f"""WITH clean AS ({CLEAN_FLIGHTS_SQL}),
c AS (SELECT carrier_code, arg_max(carrier_name, first_year) AS carrier_name FROM carriers
  WHERE first_year <= 2016 AND (last_year IS NULL OR last_year >= 2016) GROUP BY 1)
SELECT src_file, src_line, UNIQUE_CARRIER, c.carrier_name FROM clean LEFT JOIN c ON UNIQUE_CARRIER = c.carrier_code"""


LEGS_WITH_CARRIER_NAMES_SQL = _carrier_names_sql()

ORPHAN_REVISIONS_SQL = f"""WITH k AS (SELECT DISTINCT {_sql_strict_date('FL_DATE')} AS d, trim(UNIQUE_CARRIER, ' ') AS c,
  {_sql_int('FL_NUM')} AS n, {_sql_int('ORIGIN_AIRPORT_ID')} AS o FROM ontime_raw)
SELECT revision_id, FL_DATE, UNIQUE_CARRIER, FL_NUM, ORIGIN_AIRPORT_ID, revised_at FROM ontime_revisions r
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.d = r.FL_DATE AND k.c = r.UNIQUE_CARRIER AND k.n = r.FL_NUM
  AND k.o = r.ORIGIN_AIRPORT_ID)"""
