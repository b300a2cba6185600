"""How the features of the delay models differ from month to month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.plans.features import FLIGHT_FEATURES_SQL, flight_features

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
TRAINING_MONTHS = (1, 10)
_ACCURACY = 1000  # a quantile's rank is off by at most one in so many rows


def drift_by_month(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mean and quantiles of each of ``columns`` by MONTH, beside the mean over the training months.

    All columns are summarised in one pass: a task keeps a sum and a quantile sketch
    for each column and month, and only these are shuffled. The few summaries are
    then turned into one row per feature and month. Quantiles are values that occur.
    """
    shares = F.array(*[F.lit(q) for q in QUANTILES.values()])
    summaries = [
        F.struct(
            F.lit(c).alias("feature"),
            F.sum(F.col(c).cast("long")).alias("total"),
            F.count(c).alias("n"),
            F.percentile_approx(c, shares, F.lit(_ACCURACY)).alias("q"),
        )
        for c in columns
    ]
    months = features.groupBy("MONTH").agg(F.count(F.lit(1)).alias("flights"), F.array(*summaries).alias("all"))
    rows = months.select("MONTH", "flights", F.inline("all"))
    training = F.col("MONTH").between(*TRAINING_MONTHS)
    total, n = (F.sum(F.when(training, F.col(c))).over(Window.partitionBy("feature")) for c in ("total", "n"))
    return rows.select(
        "feature",
        "MONTH",
        "flights",
        (F.col("total") / F.nullif(F.col("n"), F.lit(0))).alias("mean"),
        (total / F.nullif(n, F.lit(0))).alias("train_mean"),
        *[F.col("q")[i].alias(name) for i, name in enumerate(QUANTILES)],
    )


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly summaries of all whole-number features of the feature table."""
    features = flight_features(spark, data_dir)
    return drift_by_month(features, [c for c, kind in features.dtypes if kind == "int" and c != "MONTH"])


# --- reference SQL (DuckDB dialect) ---------------------------------------------

#: The exact part: everything but the quantiles.
FEATURE_MEANS_BY_MONTH_SQL = f"""WITH f AS (SELECT MONTH AS m, * EXCLUDE (MONTH, src_file, src_line, FL_DATE, UNIQUE_CARRIER, TAIL_NUM,
  ORIGIN_STATE_NM, DEST_STATE_ABR, DEST_STATE_NM, DEP_TIME_BLK, ARR_TIME_BLK) FROM ({FLIGHT_FEATURES_SQL})),
long AS (UNPIVOT f ON COLUMNS(* EXCLUDE m) INTO NAME feature VALUE v),
train AS (SELECT feature, sum(v) / count(*) AS train_mean FROM long WHERE m BETWEEN 1 AND 10 GROUP BY 1)
SELECT feature, m AS MONTH, flights, sum(v) / count(*) AS mean, any_value(train_mean) AS train_mean
FROM long JOIN (SELECT m, count(*) AS flights FROM f GROUP BY 1) USING (m) LEFT JOIN train USING (feature) GROUP BY ALL"""
