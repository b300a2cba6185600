"""Readers for the on-time tables and the fixed 37-column source schema."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.session import checkpoint_dir

# The 37 source columns the preparation reads, in the order of the typed
# schema, with their target types. Extra raw columns are ignored; a missing one
# is an error when the schema is applied.
SOURCE_COLUMNS: list[tuple[str, str]] = [
    ("MONTH", "int"),
    ("DAY_OF_MONTH", "int"),
    ("FL_DATE", "string"),
    ("DAY_OF_WEEK", "int"),
    ("UNIQUE_CARRIER", "string"),
    ("TAIL_NUM", "string"),
    ("FL_NUM", "int"),
    ("ORIGIN_AIRPORT_ID", "int"),
    ("ORIGIN_CITY_MARKET_ID", "int"),
    ("ORIGIN_STATE_NM", "string"),
    ("DEST_AIRPORT_ID", "int"),
    ("DEST_CITY_MARKET_ID", "int"),
    ("DEST_STATE_ABR", "string"),
    ("CRS_DEP_TIME", "int"),
    ("DEP_TIME", "int"),
    ("DEP_DELAY", "int"),
    ("DEP_DELAY_NEW", "int"),
    ("DEP_DEL15", "int"),
    ("DEP_DELAY_GROUP", "int"),
    ("DEP_TIME_BLK", "string"),
    ("TAXI_OUT", "int"),
    ("WHEELS_OFF", "int"),
    ("TAXI_IN", "int"),
    ("CRS_ARR_TIME", "int"),
    ("ARR_TIME", "int"),
    ("ARR_DELAY", "int"),
    ("ARR_DELAY_NEW", "int"),
    ("ARR_DEL15", "int"),
    ("ARR_DELAY_GROUP", "int"),
    ("ARR_TIME_BLK", "string"),
    ("CANCELLED", "int"),
    ("DIVERTED", "int"),
    ("CRS_ELAPSED_TIME", "int"),
    ("ACTUAL_ELAPSED_TIME", "int"),
    ("DISTANCE", "int"),
    ("DISTANCE_GROUP", "int"),
    ("WEATHER_DELAY", "int"),
]

SOURCE_COLUMN_NAMES: list[str] = [name for name, _ in SOURCE_COLUMNS]
INTEGER_SOURCE_COLUMNS: list[str] = [name for name, kind in SOURCE_COLUMNS if kind == "int"]
STRING_SOURCE_COLUMNS: list[str] = [name for name, kind in SOURCE_COLUMNS if kind == "string"]

# Identity of a raw line: the file it came from and its line number there.
LINE_ID: list[str] = ["src_file", "src_line"]

# The key of a flight leg in the files and in the revision feed.
LEG_KEY: list[str] = ["FL_DATE", "UNIQUE_CARRIER", "FL_NUM", "ORIGIN_AIRPORT_ID"]

# Every raw column of the monthly files, all text, in file order.
RAW_TEXT_COLUMNS: list[str] = [
    "YEAR", "MONTH", "DAY_OF_MONTH", "FL_DATE", "DAY_OF_WEEK", "UNIQUE_CARRIER", "TAIL_NUM",
    "FL_NUM", "ORIGIN_AIRPORT_ID", "ORIGIN_CITY_MARKET_ID", "ORIGIN", "ORIGIN_CITY_NAME",
    "ORIGIN_STATE_NM", "DEST_AIRPORT_ID", "DEST_CITY_MARKET_ID", "DEST", "DEST_CITY_NAME",
    "DEST_STATE_ABR", "CRS_DEP_TIME", "DEP_TIME", "DEP_DELAY", "DEP_DELAY_NEW", "DEP_DEL15",
    "DEP_DELAY_GROUP", "DEP_TIME_BLK", "TAXI_OUT", "WHEELS_OFF", "TAXI_IN", "CRS_ARR_TIME",
    "ARR_TIME", "ARR_DELAY", "ARR_DELAY_NEW", "ARR_DEL15", "ARR_DELAY_GROUP", "ARR_TIME_BLK",
    "CANCELLED", "DIVERTED", "CRS_ELAPSED_TIME", "ACTUAL_ELAPSED_TIME", "DISTANCE",
    "DISTANCE_GROUP", "WEATHER_DELAY",
]


def raw_schema() -> T.StructType:
    """Schema of the raw line table: every file column as text plus line provenance."""
    fields = [T.StructField(name, T.StringType(), True) for name in RAW_TEXT_COLUMNS]
    fields += [
        T.StructField("src_file", T.StringType(), True),
        T.StructField("src_line", T.LongType(), True),
        T.StructField("ingested_at", T.TimestampType(), True),
    ]
    return T.StructType(fields)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def spread_splits(df: DataFrame, key: list[str]) -> DataFrame:
    """Spread an input that arrives in fewer splits than the session has task slots.

    A month of lines can come as one file with a single row group, which Parquet
    cannot split; every per-line expression (trimming and typing some thirty
    text fields) would then run in one task. Such an input is hash-partitioned
    on ``key`` across the slots. An input large enough to matter arrives in at
    least as many splits as there are slots and is read as is, with no shuffle.
    Filters and column pruning still reach the scan below the exchange.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots, *key)


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw on-time lines (``ontime_raw``), spread over the task slots when under-split."""
    return spread_splits(read_table(spark, data_dir, "ontime_raw"), LINE_ID)


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed feed of later leg corrections (``ontime_revisions``)."""
    return read_table(spark, data_dir, "ontime_revisions")


def read_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport master (``airports``)."""
    return read_table(spark, data_dir, "airports")


def read_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier code history (``carriers``)."""
    return read_table(spark, data_dir, "carriers")


# Splits of text files are few per file (one per block), so the per-split
# line counts are broadcast up to this many splits and joined with a shuffle beyond.
MAX_BROADCAST_SPLITS = 1_000_000
# Each different header line adds a branch to the parsing; more than these point to files without a header.
MAX_HEADERS = 100


def read_csv_lines(spark: SparkSession, path: str, columns: list[str] | None = None, sep: str = ",") -> DataFrame:
    """On-time CSV files as raw lines: every column text, an empty field NULL, plus provenance.

    ``src_file`` is the file's path and ``src_line`` the line number in it (the
    header is line 1), computed without reading any file in one task: each
    split's lines are numbered in place, and a small table of line counts per
    split (one row per split) gives every split its offset in its file.
    ``ingested_at`` is the file's modification time. ``columns`` (by default those
    of the monthly file) are found by their names in each file's own header, so
    files may order them differently and hold others; a file that lacks one fails.
    Blank lines are numbered but give no row. A quoted field may not span lines: a
    line that ends inside quotes fails, too.
    """
    names = list(columns or RAW_TEXT_COLUMNS)
    text = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.col("_metadata.file_modification_time").alias("ingested_at"),
        F.monotonically_increasing_id().alias("__mid"),
    )
    blocks = text.groupBy("src_file", "__block").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"), F.min_by("value", "__mid").alias("__line")
    )
    earlier = Window.partitionBy("src_file").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    header = F.first("__line").over(Window.partitionBy("src_file").orderBy("__block"))
    offsets = blocks.select(
        "src_file",
        "__block",
        "__first",
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"),
        F.regexp_replace(header, "^\ufeff", "").alias("__header"),
    )
    checkpoint_dir(spark)
    offsets = offsets.checkpoint()
    headers = [r["__header"] for r in offsets.select("__header").distinct().limit(MAX_HEADERS + 1).collect()]
    if len(headers) > MAX_HEADERS:
        raise ValueError(f"more than {MAX_HEADERS} different header lines under {path}")
    if offsets.limit(MAX_BROADCAST_SPLITS + 1).count() <= MAX_BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    numbered = text.join(offsets, ["src_file", "__block"]).withColumn(
        "src_line", (F.col("__before") + F.col("__mid") - F.col("__first") + 1).cast("long")
    )
    options = {"sep": sep, "quote": "\"", "escape": "\"", "nullValue": "", "mode": "PERMISSIVE"}
    fields = F.lit(None).cast(T.StructType([T.StructField(n, T.StringType()) for n in names]))
    for line in headers:
        found = [name.strip() for name in next(csv.reader([line], delimiter=sep), [])]
        missing = [n for n in names if n not in found]
        if missing:
            raise ValueError(f"a file under {path} has no column {', '.join(missing)}")
        schema = ", ".join(f"c{i} string" for i in range(len(found)))
        parsed = F.from_csv("value", schema, options)
        places = [(n, f"c{found.index(n)}") for n in names]
        # Inside transform the parsed line has a name, so it is parsed once and not once per column.
        chosen = F.transform(F.array(parsed), lambda row: F.struct(*[row[c].alias(n) for n, c in places]))
        fields = F.when(F.col("__header") == line, chosen[0]).otherwise(fields)
    open_quote = F.length(F.regexp_replace("value", '[^"]', "")) % 2 == 1
    where = F.concat_ws(":", "src_file", "src_line")
    checked = F.when(open_quote, F.raise_error(F.concat(F.lit("a quoted field spans lines at "), where))).otherwise(fields)
    lines = numbered.where((F.col("src_line") > 1) & (F.trim("value") != ""))
    lines = lines.select(checked.alias("__f"), "src_file", "src_line", "ingested_at")
    return lines.select(*[F.col("__f").getField(n).alias(n) for n in names], "src_file", "src_line", "ingested_at")
