"""Typing and cleaning of raw on-time lines.

``type_lines`` conforms the raw text to the fixed 37-column schema (trim, then
lenient integer typing) without dropping anything. ``clean_lines`` then drops
cancelled and diverted legs -- and legs whose flags are unknown, because the
filter runs before the fill -- zero-fills the integer columns and adds the full
destination state name. Both are single projections and filters: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.lookups import state_name
from tarmac.operators.filters import drop_flagged
from tarmac.operators.schema import conform_schema, fill_numeric_nulls
from tarmac.sources.ontime import (
    INTEGER_SOURCE_COLUMNS,
    LINE_ID,
    SOURCE_COLUMNS,
    read_raw_lines,
)

CANCEL_FLAGS = ["CANCELLED", "DIVERTED"]


def type_lines(raw: DataFrame, keep: tuple[str, ...] = tuple(LINE_ID)) -> DataFrame:
    """Raw lines conformed to the typed source schema; every line kept, nothing filled."""
    return conform_schema(raw, SOURCE_COLUMNS, keep=keep)


def clean_typed(typed: DataFrame) -> DataFrame:
    """Drop cancelled, diverted and unknown-flag legs, zero-fill integers, add ``DEST_STATE_NM``."""
    kept = drop_flagged(typed, CANCEL_FLAGS)
    filled = fill_numeric_nulls(kept, 0, columns=INTEGER_SOURCE_COLUMNS)
    return filled.withColumn("DEST_STATE_NM", state_name("DEST_STATE_ABR"))


def clean_lines(raw: DataFrame) -> DataFrame:
    """Typed and cleaned legs from raw lines (see :func:`clean_typed`)."""
    return clean_typed(type_lines(raw))


def typed_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line conformed to the 37-column typed schema, with its line id."""
    return type_lines(read_raw_lines(spark, data_dir))


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean legs of the raw lines: typed, filtered, zero-filled, with the destination state name."""
    return clean_lines(read_raw_lines(spark, data_dir))


def ingest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, cancelled and diverted line counts before cleaning, in one pass."""
    flags = conform_schema(read_raw_lines(spark, data_dir), [("CANCELLED", "int"), ("DIVERTED", "int")])
    return flags.agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.count_if(F.col("CANCELLED") == 1).alias("cancelled_flights"),
        F.count_if(F.col("DIVERTED") == 1).alias("diverted_flights"),
    )


def _flagged_legs(spark: SparkSession, data_dir: str, flag: str) -> DataFrame:
    typed = conform_schema(
        read_raw_lines(spark, data_dir),
        [
            (flag, "int"),
            ("FL_DATE", "string"),
            ("UNIQUE_CARRIER", "string"),
            ("FL_NUM", "int"),
            ("ORIGIN_AIRPORT_ID", "int"),
            ("DEST_AIRPORT_ID", "int"),
        ],
        keep=LINE_ID,
    )
    return typed.where(F.col(flag) == 1).select(
        *LINE_ID, "FL_DATE", "UNIQUE_CARRIER", "FL_NUM", "ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID"
    )


def cancelled_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs flagged cancelled in the raw lines (each line, duplicates included)."""
    return _flagged_legs(spark, data_dir, "CANCELLED")


def diverted_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs flagged diverted in the raw lines (each line, duplicates included)."""
    return _flagged_legs(spark, data_dir, "DIVERTED")


# --- reference SQL (DuckDB dialect) ----------------------------------------
# Independent statements of what the jobs above return, over the tables
# registered as views under their names; the tests compare both engines.


def _sql_trim(expr: str) -> str:
    return f"trim({expr}, ' ')"


def _sql_lenient_int(expr: str) -> str:
    t = _sql_trim(expr)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]*)') "
        f"THEN TRY_CAST(regexp_replace({t}, '^([+-]?)([0-9]*)(?:[.][0-9]*)?$', '\\10\\2') AS INTEGER) END"
    )


def _sql_typed_columns() -> str:
    parts = []
    for name, kind in SOURCE_COLUMNS:
        expr = _sql_lenient_int(name) if kind == "int" else _sql_trim(name)
        parts.append(f"{expr} AS {name}")
    return ",\n  ".join(parts)


def _sql_state_name(expr: str) -> str:
    from tarmac.functions.lookups import STATE_NAMES

    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in STATE_NAMES.items())
    return f"CASE {expr} {cases} END"


TYPED_LEGS_SQL = f"SELECT src_file, src_line,\n  {_sql_typed_columns()}\nFROM ontime_raw"

_FILLED = ",\n  ".join(
    f"coalesce({name}, 0) AS {name}" if kind == "int" else name for name, kind in SOURCE_COLUMNS
)

CLEAN_FLIGHTS_SQL = f"""WITH typed AS ({TYPED_LEGS_SQL})
SELECT src_file, src_line,
  {_FILLED},
  {_sql_state_name('DEST_STATE_ABR')} AS DEST_STATE_NM
FROM typed
WHERE CANCELLED IS NOT NULL AND CANCELLED <> 1 AND DIVERTED IS NOT NULL AND DIVERTED <> 1"""

INGEST_PROFILE_SQL = f"""WITH typed AS ({TYPED_LEGS_SQL})
SELECT count(*) AS total_flights,
  count(*) FILTER (WHERE CANCELLED = 1) AS cancelled_flights,
  count(*) FILTER (WHERE DIVERTED = 1) AS diverted_flights
FROM typed"""

_FLAGGED_SQL = """WITH typed AS ({typed})
SELECT src_file, src_line, FL_DATE, UNIQUE_CARRIER, FL_NUM, ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID
FROM typed WHERE {flag} = 1"""

CANCELLED_LEGS_SQL = _FLAGGED_SQL.format(typed=TYPED_LEGS_SQL, flag="CANCELLED")
DIVERTED_LEGS_SQL = _FLAGGED_SQL.format(typed=TYPED_LEGS_SQL, flag="DIVERTED")
