"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["ontime_raw", "ontime_revisions", "airports", "carriers"]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bool):
        return int(value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _keyed(cols, rows, key):
    idx = [cols.index(k) for k in key]
    groups: dict = {}
    for r in rows:
        groups.setdefault(tuple(r[i] for i in idx), []).append(r)
    out = Counter()
    for k, members in groups.items():
        if len(members) == 1:
            out[("row", members[0])] += 1
        else:
            # Copies of one line are interchangeable: compare them column by column.
            columns = tuple(tuple(sorted((m[j] for m in members), key=repr)) for j in range(len(cols)))
            out[("copies", k, columns)] += 1
    return out


def assert_same_rows(df, sql: str, data_dir: str, *, check_names: bool = True, line_key=None) -> int:
    """Assert the Spark DataFrame and the DuckDB query return the same multiset of rows.

    Rows sharing ``line_key`` (copies of one raw line) are compared column by
    column, since such copies are interchangeable.
    """
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, data_dir)
    if check_names:
        assert s_cols == d_cols, f"columns differ:\n spark {s_cols}\n duck  {d_cols}"
    s_norm = [tuple(_norm(v) for v in r) for r in s_rows]
    d_norm = [tuple(_norm(v) for v in r) for r in d_rows]
    if line_key and all(k in s_cols for k in line_key) and all(k in d_cols for k in line_key):
        s = _keyed(s_cols, s_norm, line_key)
        d = _keyed(d_cols, d_norm, line_key)
    else:
        s, d = Counter(s_norm), Counter(d_norm)
    if s != d:
        only_s = list((s - d).items())[:3]
        only_d = list((d - s).items())[:3]
        raise AssertionError(
            f"rows differ: spark {len(s_rows)} duck {len(d_rows)}\n"
            f" only in spark: {only_s}\n only in duck: {only_d}"
        )
    return len(s_rows)
