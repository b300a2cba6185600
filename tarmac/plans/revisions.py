"""Merging the revision feed into the typed leg table, field by field.

A revision names a leg by (date, carrier, flight number, origin id) and carries
new values for some fields (NULL means unchanged). For each field, the value of
the latest revision that sets it wins (``revised_at``, then the larger
``revision_id``), whatever order the messages arrived in; a message sent twice
changes nothing more. Revisions are first reduced to one row per leg key with
partial aggregation, then joined to the legs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.casting import lenient_int
from tarmac.plans.audits import newest_deliveries
from tarmac.sources.ontime import LINE_ID, read_raw_lines, read_revisions

REVISED_FIELDS = ["DEP_TIME", "DEP_DELAY", "ARR_TIME", "ARR_DELAY", "CANCELLED", "DIVERTED", "WEATHER_DELAY"]
REVISION_KEY = ["FL_DATE", "UNIQUE_CARRIER", "FL_NUM", "ORIGIN_AIRPORT_ID"]
MERGED_COLUMNS = [
    *LINE_ID,
    "FL_DATE", "UNIQUE_CARRIER", "FL_NUM", "ORIGIN_AIRPORT_ID",
    "DEP_TIME", "DEP_DELAY", "DEP_DELAY_NEW", "DEP_DEL15", "DEP_DELAY_GROUP",
    "ARR_TIME", "ARR_DELAY", "ARR_DELAY_NEW", "ARR_DEL15", "ARR_DELAY_GROUP",
    "CANCELLED", "DIVERTED", "WEATHER_DELAY", "last_revised_at",
]
_LEG_INT_COLUMNS = [
    "FL_NUM", "ORIGIN_AIRPORT_ID",
    "DEP_TIME", "DEP_DELAY", "DEP_DELAY_NEW", "DEP_DEL15", "DEP_DELAY_GROUP",
    "ARR_TIME", "ARR_DELAY", "ARR_DELAY_NEW", "ARR_DEL15", "ARR_DELAY_GROUP",
    "CANCELLED", "DIVERTED", "WEATHER_DELAY",
]


def typed_legs_for_merge(lines: DataFrame) -> DataFrame:
    """The leg table the revisions update: line id, leg key (date typed) and revisable fields."""
    return lines.select(
        *LINE_ID,
        F.trim("FL_DATE").try_cast("date").alias("FL_DATE"),
        F.trim("UNIQUE_CARRIER").alias("UNIQUE_CARRIER"),
        *[lenient_int(c).alias(c) for c in _LEG_INT_COLUMNS],
        F.lit(None).cast("timestamp").alias("last_revised_at"),
    )


def current_legs(raw: DataFrame) -> DataFrame:
    """The typed legs of the newest deliveries.

    Only the columns of the leg table are dealt out, less than half of a raw line.
    """
    used = {"ingested_at", *LINE_ID, "FL_DATE", "UNIQUE_CARRIER", *_LEG_INT_COLUMNS}
    return typed_legs_for_merge(newest_deliveries(raw.select(*[c for c in raw.columns if c in used])))


def _by_leg(revisions: DataFrame) -> DataFrame:
    """Revisions with their leg key typed like that of the leg table."""
    return revisions.select(
        F.col("FL_DATE").cast("date").alias("FL_DATE"),
        F.col("UNIQUE_CARRIER"),
        F.col("FL_NUM").cast("int").alias("FL_NUM"),
        F.col("ORIGIN_AIRPORT_ID").cast("long").alias("ORIGIN_AIRPORT_ID"),
        "revised_at",
        "revision_id",
        *REVISED_FIELDS,
    )


def _last_set(field: str, *order: str) -> Column:
    """The value of the revision that sets ``field`` last in ``order``."""
    setting = F.when(F.col(field).isNotNull(), F.struct(*order, F.col(field).cast("int").alias("v")))
    return F.max(setting).getField("v").alias(f"__new_{field}")


def latest_field_values(revisions: DataFrame) -> DataFrame:
    """One row per revised leg key: for each field the value of the latest revision that sets it."""
    fields = [_last_set(field, "revised_at", "revision_id") for field in REVISED_FIELDS]
    return _by_leg(revisions).groupBy(*REVISION_KEY).agg(F.max("revised_at").alias("__revised_at"), *fields)


def field_value_history(revisions: DataFrame) -> DataFrame:
    """One row per revised leg key and version, with the field values known by then.

    Version 1 is the leg as delivered: it revises nothing and has no ``valid_from``.
    """
    steps = _by_leg(revisions).groupBy(*REVISION_KEY, "revised_at").agg(*[_last_set(f, "revision_id") for f in REVISED_FIELDS])
    in_time = Window.partitionBy(*REVISION_KEY).orderBy("revised_at")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = [F.last(f"__new_{f}", ignorenulls=True).over(so_far).alias(f"__new_{f}") for f in REVISED_FIELDS]
    versions = steps.select(
        *REVISION_KEY,
        (F.row_number().over(in_time) + 1).alias("version"),
        F.col("revised_at").alias("valid_from"),
        F.lead("revised_at").over(in_time).alias("valid_to"),
        *known,
    )
    revised = F.struct("version", "valid_from", "valid_to", *[f"__new_{f}" for f in REVISED_FIELDS])
    delivered = F.struct(
        F.lit(1).alias("version"),
        F.lit(None).cast("timestamp").alias("valid_from"),
        F.col("valid_from").alias("valid_to"),
        *[F.lit(None).cast("int").alias(f"__new_{f}") for f in REVISED_FIELDS],
    )
    both = F.when(F.col("version") == 2, F.array(delivered, revised)).otherwise(F.array(revised))
    return versions.select(*REVISION_KEY, F.explode(both).alias("__v")).select(*REVISION_KEY, "__v.*")


def _delay_class(delay: Column) -> Column:
    return F.least(F.lit(12), F.greatest(F.lit(-2), F.floor(delay / 15))).cast("int")


def _join_revised(legs: DataFrame, revised: DataFrame) -> DataFrame:
    """Every leg with the revised values of its key, if there are any."""
    return legs.withColumn("__origin", F.col("ORIGIN_AIRPORT_ID").cast("long")).join(
        revised,
        (legs["FL_DATE"] == revised["FL_DATE"])
        & (legs["UNIQUE_CARRIER"] == revised["UNIQUE_CARRIER"])
        & (legs["FL_NUM"] == revised["FL_NUM"])
        & (F.col("__origin") == revised["ORIGIN_AIRPORT_ID"]),
        "left",
    )


def _revised_columns(legs: DataFrame) -> dict[str, Column]:
    """The leg's columns with revised values put in; derived delay columns follow a new delay."""
    out = {c: legs[c] for c in MERGED_COLUMNS}
    for field in REVISED_FIELDS:
        out[field] = F.coalesce(F.col(f"__new_{field}"), legs[field]).cast("int")
    for side in ("DEP", "ARR"):
        new_delay = F.col(f"__new_{side}_DELAY")
        delay = out[f"{side}_DELAY"]
        derived = {
            "DELAY_NEW": F.greatest(delay, F.lit(0)),
            "DEL15": (delay >= 15).cast("int"),
            "DELAY_GROUP": _delay_class(delay),
        }
        for name, value in derived.items():
            column = f"{side}_{name}"
            out[column] = F.when(new_delay.isNotNull(), value).otherwise(legs[column]).cast("int")
    return out


def apply_revisions(legs: DataFrame, revisions: DataFrame) -> DataFrame:
    """Legs with the latest revised value of each field; derived delay columns follow a new delay."""
    joined = _join_revised(legs, latest_field_values(revisions))
    out = _revised_columns(legs) | {"last_revised_at": F.greatest(legs["last_revised_at"], F.col("__revised_at"))}
    return joined.select(*[out[c].alias(c) for c in MERGED_COLUMNS])


def revision_history(legs: DataFrame, revisions: DataFrame) -> DataFrame:
    """Every past state of each leg, with the time from (inclusive) and to which it was valid.

    Each time at which revisions of a leg were issued starts a version, even if
    nothing changes; the first version is the leg as delivered and has no start. At
    any time exactly one version of a leg is valid, and the last one is what
    :func:`apply_revisions` gives. Revisions that match no leg give no row.
    """
    joined, out = _join_revised(legs, field_value_history(revisions)), _revised_columns(legs)
    return joined.select(
        *LINE_ID,
        F.coalesce("version", F.lit(1)).alias("version"),
        "valid_from",
        "valid_to",
        *[out[c].alias(c) for c in MERGED_COLUMNS if c not in (*LINE_ID, "last_revised_at")],
    )


def legs_as_known_at(history: DataFrame, time: Column | str) -> DataFrame:
    """The leg table as it was known at ``time`` (text or a column)."""
    at = F.lit(time).cast("timestamp") if isinstance(time, str) else time
    started = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return history.where(started & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def merge_leg_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated, typed leg table with every revision of the feed applied."""
    legs = current_legs(read_raw_lines(spark, data_dir))
    return apply_revisions(legs, read_revisions(spark, data_dir))


def leg_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past state of the deduplicated, typed legs under the revision feed."""
    legs = current_legs(read_raw_lines(spark, data_dir))
    return revision_history(legs, read_revisions(spark, data_dir))


# --- reference SQL (DuckDB dialect) ---------------------------------------------


def _merge_sql(history: bool = False) -> str:
    from tarmac.plans.audits import DEDUPE_LOADED_LINES_SQL, _sql_int

    typed = ", ".join(f"{_sql_int(c)} AS {c}" for c in _LEG_INT_COLUMNS)
    latest = ", ".join(
        f"arg_max({f}, struct_pack(a := revised_at, b := revision_id)) FILTER (WHERE {f} IS NOT NULL) AS n_{f}"
        for f in REVISED_FIELDS
    )
    fields = {f: f"coalesce(r.n_{f}, l.{f})" for f in REVISED_FIELDS}

    def side(s: str) -> str:
        d = fields[f"{s}_DELAY"]
        return (
            f"CASE WHEN r.n_{s}_DELAY IS NOT NULL THEN greatest({d}, 0) ELSE l.{s}_DELAY_NEW END AS {s}_DELAY_NEW, "
            f"CASE WHEN r.n_{s}_DELAY IS NOT NULL THEN CAST({d} >= 15 AS INTEGER) ELSE l.{s}_DEL15 END AS {s}_DEL15, "
            f"CASE WHEN r.n_{s}_DELAY IS NOT NULL THEN CAST(least(12, greatest(-2, floor({d} / 15))) AS INTEGER) "
            f"ELSE l.{s}_DELAY_GROUP END AS {s}_DELAY_GROUP"
        )

    group, source, version = "FL_DATE, UNIQUE_CARRIER, FL_NUM, ORIGIN_AIRPORT_ID", "ontime_revisions", ""
    if history:
        # Every version sees all revisions up to its start; the first one, without a start, sees none.
        source = (
            f"(SELECT DISTINCT {group}, unnest([NULL, revised_at]) AS valid_from FROM ontime_revisions) v "
            f"LEFT JOIN ontime_revisions USING ({group})"
        )
        latest = latest.replace("IS NOT NULL)", "IS NOT NULL AND revised_at <= valid_from)")
        group += ", valid_from"
        order = "OVER (PARTITION BY l.src_file, l.src_line ORDER BY r.valid_from NULLS FIRST)"
        version = f"CAST(row_number() {order} AS INTEGER) AS version, r.valid_from, lead(r.valid_from) {order} AS valid_to, "
    return f"""WITH d AS ({DEDUPE_LOADED_LINES_SQL}),
l AS (SELECT src_file, src_line, TRY_CAST(trim(FL_DATE, ' ') AS DATE) AS FL_DATE,
  trim(UNIQUE_CARRIER, ' ') AS UNIQUE_CARRIER, {typed} FROM d),
r AS (SELECT {group}, max(revised_at) AS last_revised_at, {latest}
  FROM {source} GROUP BY ALL)
SELECT l.src_file, l.src_line, {version}l.FL_DATE, l.UNIQUE_CARRIER, l.FL_NUM, l.ORIGIN_AIRPORT_ID,
  CAST({fields['DEP_TIME']} AS INTEGER) AS DEP_TIME, CAST({fields['DEP_DELAY']} AS INTEGER) AS DEP_DELAY, {side('DEP')},
  CAST({fields['ARR_TIME']} AS INTEGER) AS ARR_TIME, CAST({fields['ARR_DELAY']} AS INTEGER) AS ARR_DELAY, {side('ARR')},
  CAST({fields['CANCELLED']} AS INTEGER) AS CANCELLED, CAST({fields['DIVERTED']} AS INTEGER) AS DIVERTED,
  CAST({fields['WEATHER_DELAY']} AS INTEGER) AS WEATHER_DELAY{'' if history else ', r.last_revised_at'}
FROM l LEFT JOIN r ON l.FL_DATE = r.FL_DATE AND l.UNIQUE_CARRIER = r.UNIQUE_CARRIER AND l.FL_NUM = r.FL_NUM
  AND l.ORIGIN_AIRPORT_ID = r.ORIGIN_AIRPORT_ID"""


MERGE_LEG_REVISIONS_SQL = _merge_sql()
LEG_REVISION_HISTORY_SQL = _merge_sql(history=True)
