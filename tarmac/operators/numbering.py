"""Contiguous numbering of rows in a total order, without funnelling rows into one task.

``row_number()`` over a window with no partition keys moves every row into a
single task. Here the rows are range-partitioned and sorted by the order keys
(a distributed sort), each row records its partition and its place in it, the
result is checkpointed so those places are fixed, and a tiny table of partition
sizes (one row per partition, a proven bound) gives each partition its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import checkpoint_dir

# monotonically_increasing_id() puts the partition index above bit 33 and the
# record number inside the partition below it.
_PARTITION_SHIFT = 33
_RECORD_MASK = (1 << _PARTITION_SHIFT) - 1


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    out: str = "position",
    start: int = 1,
) -> DataFrame:
    """Add ``out``: the row's place, from ``start``, in the total order ``order_by``.

    ``order_by`` must make the order total up to rows that are interchangeable.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    columns = df.columns
    placed = df.orderBy(*order_by).withColumn("__mid", F.monotonically_increasing_id())
    frozen = placed.checkpoint(eager=True)
    pid = F.shiftright(F.col("__mid"), _PARTITION_SHIFT)
    sizes = frozen.groupBy(pid.alias("__pid")).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    joined = frozen.join(F.broadcast(offsets), pid == F.col("__pid"))
    position = F.col("__offset") + F.col("__mid").bitwiseAND(F.lit(_RECORD_MASK)) + F.lit(start)
    return joined.select(position.cast("long").alias(out), *columns)
