"""Joining rows whose value lies in a range of another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def range_join(ranges: DataFrame, points: DataFrame, on: Sequence[str], low: str, high: str, point: str, width: int) -> DataFrame:
    """Pairs with equal ``on`` columns where ``point`` lies from ``low`` to ``high``, both inclusive.

    Points are dealt to buckets of ``width``, and a range to every bucket that it
    touches, so Spark joins on equal buckets and a busy key is spread over them.
    A width near the usual length of a range keeps both copies and vain pairs few.
    Ranges with a NULL end, or whose ends are reversed, meet nothing. Apart from
    ``on`` the two tables must not share column names.
    """
    first, last = (F.floor(F.col(end) / width) for end in (low, high))
    dealt = ranges.where(F.col(low) <= F.col(high)).withColumn("__bucket", F.explode(F.sequence(first, last)))
    held = points.withColumn("__bucket", F.floor(F.col(point) / width))
    inside = F.col(point).between(F.col(low), F.col(high))
    return dealt.join(held, [*on, "__bucket"]).where(inside).drop("__bucket")
