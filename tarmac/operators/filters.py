"""Row filters on 0/1 flag columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_flagged(df: DataFrame, flag: str) -> DataFrame:
    """Keep rows whose flag equals 1."""
    return df.where(F.col(flag) == 1)


def drop_flagged(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Drop rows whose flag is 1 or NULL; only rows where every flag is known and not 1 stay."""
    cond = F.lit(True)
    for flag in flags:
        cond = cond & F.col(flag).isNotNull() & (F.col(flag) != 1)
    return df.where(cond)
