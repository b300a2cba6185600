"""Applying a fixed schema to text columns by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.casting import lenient_int, lenient_long


def typed_column(name: str, kind: str) -> Column:
    """Trim a text column and type it leniently as ``int``, ``bigint`` or ``string``."""
    trimmed = F.trim(F.col(name).cast("string"))
    if kind == "int":
        return lenient_int(trimmed, trimmed=True).alias(name)
    if kind == "bigint":
        return lenient_long(trimmed, trimmed=True).alias(name)
    if kind == "string":
        return trimmed.alias(name)
    raise ValueError(f"unsupported column type {kind!r} for {name}")


def conform_schema(
    df: DataFrame,
    columns: Sequence[tuple[str, str]],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Pick ``columns`` by name, trimmed and typed, after the untouched ``keep`` columns.

    One projection; Catalyst prunes the raw columns that are not read. A
    missing column is an error, extra columns are ignored.

    The first integer column is typed inside ``transform``. With it Spark generates a
    method for every few columns; otherwise all of a wide schema goes into a single
    one, too large for the JVM to compile, and each line would be interpreted.
    """
    present = set(df.columns)
    missing = [name for name, _ in columns if name not in present]
    missing += [name for name in keep if name not in present]
    if missing:
        raise ValueError(f"input lacks required columns: {missing}")
    typed = {n: typed_column(n, t) for n, t in columns}
    first = next((n for n, t in columns if t == "int"), None)
    if first:
        text = F.array(F.col(first).cast("string"))
        typed[first] = F.transform(text, lambda value: lenient_int(value))[0].alias(first)
    return df.select(*[F.col(k) for k in keep], *typed.values())


def fill_numeric_nulls(df: DataFrame, value: int = 0, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NULL with ``value`` in numeric columns (all of them by default); strings stay NULL."""
    numeric = {"int", "bigint", "smallint", "tinyint", "double", "float"}
    targets = [c for c, t in df.dtypes if t in numeric] if columns is None else list(columns)
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(value).cast(t)).alias(c) if c in targets else F.col(c)
            for c, t in df.dtypes
        ]
    )
