"""Versioned tables, batch logs, CSV export and restartable streams, in fresh scratch folders."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from tarmac.plans.graph import pagerank
from tarmac.sources.tables import BatchLog, VersionedTable, upsert


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="tarmac-test-")


def test_versioned_table_publishes_without_deleting(spark):
    root = os.path.join(_scratch(), "t")
    table = VersionedTable(spark, root)
    assert table.read() is None
    v0 = table.commit(spark.createDataFrame([(1,)], "a int"))
    v1 = table.commit(spark.createDataFrame([(2,), (3,)], "a int"))
    assert (v0, v1) == (0, 1)
    assert sorted(r["a"] for r in table.read().collect()) == [2, 3]
    assert [r["a"] for r in table.read(0).collect()] == [1]
    # Committing an existing version again is a no-op.
    assert table.commit(spark.createDataFrame([(9,)], "a int"), version=1) == 1
    assert sorted(r["a"] for r in table.read().collect()) == [2, 3]


def test_batch_log_is_idempotent_per_batch(spark):
    log = BatchLog(spark, os.path.join(_scratch(), "log"))
    log.append(spark.createDataFrame([(1, "x")], "a int, d string"), 0, days=["x"])
    log.append(spark.createDataFrame([(2, "y")], "a int, d string"), 1, days=["y"])
    log.append(spark.createDataFrame([(99, "y")], "a int, d string"), 1, days=["y"])
    rows = sorted((r["a"], r[BatchLog.BATCH]) for r in log.read().collect())
    assert rows == [(1, 0), (2, 1)]
    assert log.commits()[1]["days"] == ["y"]
    assert [r["a"] for r in log.read([1]).collect()] == [2]


def test_upsert_replaces_by_key(spark):
    current = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    changes = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    assert sorted(tuple(r) for r in upsert(current, changes, ["k"]).collect()) == [(1, "a"), (2, "B"), (3, "C")]


def _split_raw_by_month(sf_dir: str, folder: str, months: list[str]) -> None:
    """Land one Parquet file per flight month, as monthly files arrive."""
    raw = pq.read_table(os.path.join(sf_dir, "ontime_raw.parquet"))
    os.makedirs(folder, exist_ok=True)
    trimmed = pc.utf8_trim(raw["MONTH"], " ")
    for month in months:
        part = raw.filter(pc.equal(trimmed, month))
        pq.write_table(part, os.path.join(folder, f"ontime_raw_m{int(month):02d}.parquet"), coerce_timestamps="us")


def test_pagerank_matches_dense_power_iteration(spark):
    # A small made-up route graph with a dangling node (4) and an isolated pair.
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 2.0), (3, 1, 1.0), (3, 4, 1.0), (5, 6, 2.0), (6, 5, 1.0)]
    df = spark.createDataFrame(edges, "src int, dst int, weight double")
    got = {r["node"]: r["score"] for r in pagerank(df).collect()}
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[index[v], index[u]] += w
    out = m.sum(axis=0)
    for j in range(n):
        m[:, j] = m[:, j] / out[j] if out[j] > 0 else 1.0 / n
    google = 0.85 * m + 0.15 / n
    x = np.full(n, 1.0 / n)
    for _ in range(2000):
        x = google @ x
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - x[index[v]]) < 1e-9


def test_csv_lines_round_trip_with_line_numbers(spark, sf0001):
    import csv

    from tarmac.sources.ontime import RAW_TEXT_COLUMNS, read_csv_lines

    rows = pq.read_table(os.path.join(sf0001, "ontime_raw.parquet")).select(RAW_TEXT_COLUMNS).to_pylist()
    folder = os.path.join(_scratch(), "csv")
    os.makedirs(folder)
    halves = {"m1.csv": rows[: len(rows) // 2], "m2.csv": rows[len(rows) // 2:]}
    for name, part in halves.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            writer = csv.writer(fh)
            writer.writerow(RAW_TEXT_COLUMNS)
            for r in part:
                writer.writerow(["" if r[c] is None else r[c] for c in RAW_TEXT_COLUMNS])
    got = read_csv_lines(spark, folder).collect()
    assert len(got) == len(rows)
    for name, part in halves.items():
        lines = sorted((r for r in got if r["src_file"].endswith(name)), key=lambda r: r["src_line"])
        assert [r["src_line"] for r in lines] == list(range(2, len(part) + 2))
        for r, original in zip(lines, part):
            assert all(r[c] == (original[c] or None) for c in RAW_TEXT_COLUMNS)


def test_saved_work_lies_outside_the_folder_of_the_session(spark):
    from tarmac.session import CHECKPOINT_CONF, checkpoint_dir, kept_dir

    configured = spark.conf.get(CHECKPOINT_CONF, None)
    base = configured.rstrip("/") if configured else checkpoint_dir(spark)
    assert kept_dir(spark, "job") == f"{base}/tarmac/job"


def _csv_folder(tmp_path, **files: str) -> str:
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_text(text)
    return str(tmp_path)


def test_csv_columns_are_found_by_header_name(spark, tmp_path):
    from tarmac.sources.ontime import read_csv_lines

    folder = _csv_folder(tmp_path, one='B,A\nb1,"a,1"\n\nb2,\n', two="A,X,B\na3,x,b3\n\n")
    rows = read_csv_lines(spark, folder, ["A", "B"]).collect()
    assert sorted((r["src_file"][-7:], r["src_line"], r["A"], r["B"]) for r in rows if r["A"]) == [
        ("one.csv", 2, "a,1", "b1"),
        ("two.csv", 2, "a3", "b3"),
    ]
    assert [(r["src_line"], r["B"]) for r in rows if not r["A"]] == [(4, "b2")]


def test_csv_without_a_column_or_with_a_broken_line_fails(spark, tmp_path):
    from tarmac.sources.ontime import read_csv_lines

    folder = _csv_folder(tmp_path, one='A,B\na,"b\nc"\n')
    with pytest.raises(ValueError, match="no column C"):
        read_csv_lines(spark, folder, ["A", "C"])
    with pytest.raises(Exception, match="spans lines"):
        read_csv_lines(spark, folder, ["A", "B"]).collect()
