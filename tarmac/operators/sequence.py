"""Daily sequence features as window functions.

A *sequence* is the set of rows sharing some partition keys (for flights always
including the date, so a sequence resets every day), walked in a total order.
All operators here use ROWS frames: tied rows get distinct positions and
distinct running sums, as a row-by-row walk would. The caller supplies the
tie-breakers that make the order total.

Rows sharing the partition keys meet in one task, so every partition key list
here includes the date: a sequence is one airport's or one flight number's
traffic of one day, which physical capacity bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def deal_sequences(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Deal whole sequences to all of the session's shuffle partitions, which stay apart.

    Adaptive execution would merge partitions by their compressed size, and sorting
    rows takes many times that memory. Windows over the same keys need no other shuffle.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_by)


def ordered_window(partition_by: Sequence[str | Column], order_by: Sequence[str | Column]) -> WindowSpec:
    """A window partitioned by ``partition_by`` and ordered ascending by ``order_by``."""
    return Window.partitionBy(*partition_by).orderBy(*order_by)


def running_frame(w: WindowSpec) -> WindowSpec:
    """ROWS frame from the first row of the sequence up to and including the current row."""
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def sequence_number(w: WindowSpec) -> Column:
    """Position of the row in its sequence, from 1."""
    return F.row_number().over(w).cast("int")


def running_sum(value: str | Column, w: WindowSpec, *, include_current: bool = True) -> Column:
    """Running total of ``value`` along the sequence.

    With ``include_current`` False the frame ends one row earlier and the first
    row gets 0, so the feature uses only earlier rows.
    """
    v = F.col(value) if isinstance(value, str) else value
    if include_current:
        return F.sum(v).over(running_frame(w)).cast("int")
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(v).over(prior), F.lit(0)).cast("int")


def previous_value(value: str | Column, w: WindowSpec, default: int = 0) -> Column:
    """``value`` of the row just before in the sequence; ``default`` on the first row."""
    v = F.col(value) if isinstance(value, str) else value
    return F.lag(v, 1, default).over(w).cast("int")


def value_at_other_order(
    df: DataFrame,
    partition_by: Sequence[str],
    position_col: str,
    source_position_col: str,
    value_col: str,
    out: str,
    offset: int = 1,
    default: int = 0,
) -> DataFrame:
    """For each row at ``position_col`` = k, take ``value_col`` of the row of the same
    sequence whose ``source_position_col`` is k - ``offset``; ``default`` when there is none.

    The two positions come from two different orderings of one sequence, so this
    is a permuted lookup rather than a lag. It is computed in O(n log n) without
    materialising whole sequences: every row emits a *provider* record (its
    source position and value) and a *consumer* record (the position it needs);
    one sort per sequence puts each consumer right after its provider. The
    records are generated in place, so the existing partitioning on
    ``partition_by`` is kept and no shuffle is added.
    """
    kind = "__kind"
    slot = "__slot"
    carried = "__carried"
    row = F.struct(*[F.col(c) for c in df.columns])
    row_type = df.select(row.alias("r")).schema["r"].dataType
    records = F.array(
        F.struct(
            F.col(source_position_col).cast("long").alias(slot),
            F.lit(0).alias(kind),
            F.col(value_col).cast("int").alias(carried),
            F.lit(None).cast(row_type).alias("__row"),
        ),
        F.struct(
            (F.col(position_col) - offset).cast("long").alias(slot),
            F.lit(1).alias(kind),
            F.lit(None).cast("int").alias(carried),
            row.alias("__row"),
        ),
    )
    exploded = df.select(*partition_by, F.explode(records).alias("__rec")).select(
        *partition_by, "__rec.*"
    )
    w = Window.partitionBy(*partition_by).orderBy(slot, kind)
    # The latest provider at or before this record; a consumer takes it only
    # when the provider sits exactly at the wanted slot.
    found = F.last(
        F.when(F.col(kind) == 0, F.struct(F.col(slot).alias("s"), F.col(carried).alias("v"))),
        ignorenulls=True,
    ).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = exploded.withColumn("__found", found).where(F.col(kind) == 1)
    value = F.when(F.col("__found.s") == F.col(slot), F.col("__found.v"))
    return matched.select("__row.*", F.coalesce(value, F.lit(default)).cast("int").alias(out))
