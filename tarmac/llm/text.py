"""Column expressions for text: white space is the space and the characters 9 to 13."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_space(text: Column) -> Column:
    """The text (null: empty) with every run of white space replaced by one space."""
    # Single spaces, by far the most common case, need no replacing.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def word_count(text: Column) -> Column:
    """Number of words, which white space separates (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
