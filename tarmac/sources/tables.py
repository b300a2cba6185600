"""Versioned Parquet tables: atomic replacement without deleting anything.

Each version of a table is written to a fresh folder; a version becomes
visible only when a small commit file naming that folder is renamed into the
table's ``_commits`` folder (an atomic rename on HDFS and POSIX stores). Readers
take the highest committed version, so a reader never sees a partial write or
rows of two runs, and a writer that dies mid-way leaves the previous version in
place. Committing the same version number twice is a no-op, which makes
micro-batch upserts keyed by batch id idempotent on replay.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from tarmac.session import list_names, path_exists, read_text_file, write_text_file

_COMMITS = "_commits"


class VersionedTable:
    """A table at ``root`` whose versions are published by commit files.

    Versions are Parquet by default; ``fmt='csv'`` with writer ``options``
    (header, null text) publishes text exports the same way.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", options: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.options = dict(options or {})

    def _commit_names(self) -> list[str]:
        return [n for n in list_names(self.spark, f"{self.root}/{_COMMITS}") if not n.endswith(".tmp")]

    def latest_version(self) -> int | None:
        """Number of the newest committed version, or None for an empty table."""
        names = self._commit_names()
        return int(names[-1]) if names else None

    def has_version(self, version: int) -> bool:
        return path_exists(self.spark, f"{self.root}/{_COMMITS}/{version:020d}")

    def folder(self, version: int | None = None) -> str | None:
        """Path of the files of a committed version (the newest by default)."""
        version = self.latest_version() if version is None else version
        if version is None:
            return None
        name = read_text_file(self.spark, f"{self.root}/{_COMMITS}/{version:020d}")
        return f"{self.root}/{name.strip()}"

    def read(self, version: int | None = None) -> DataFrame | None:
        """The rows of a committed Parquet version (the newest by default), or None if there is none."""
        path = self.folder(version)
        return None if path is None else self.spark.read.parquet(path)

    def commit(self, df: DataFrame, version: int | None = None, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as a new version and publish it; returns the version number.

        Without ``version`` the next number after the newest is used. When the
        given version is already committed nothing is written.
        """
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        if self.has_version(version):
            return version
        folder = f"data-{version:020d}-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists").format(self.fmt).options(**self.options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(f"{self.root}/{folder}")
        write_text_file(self.spark, f"{self.root}/{_COMMITS}/{version:020d}", folder)
        return version


class BatchLog:
    """Append-only table of micro-batch outputs, each visible once its commit file exists.

    A batch is written to a fresh attempt folder ``data/__batch=<id>/__attempt=<a..>``
    and then published by a commit file naming the attempt, with optional
    metadata. A replayed batch whose commit exists writes nothing; an attempt
    that died before its commit is never read. Nothing is overwritten or deleted.
    """

    BATCH = "__batch"
    ATTEMPT = "__attempt"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commit_path(self, batch_id: int) -> str:
        return f"{self.root}/{_COMMITS}/{batch_id:020d}"

    def commits(self) -> dict[int, dict]:
        """Committed batch ids with their commit records (attempt name and metadata)."""
        records = {}
        for name in list_names(self.spark, f"{self.root}/{_COMMITS}"):
            if name.endswith(".tmp"):
                continue
            records[int(name)] = json.loads(read_text_file(self.spark, f"{self.root}/{_COMMITS}/{name}"))
        return records

    def is_committed(self, batch_id: int) -> bool:
        return path_exists(self.spark, self._commit_path(batch_id))

    def append(self, df: DataFrame, batch_id: int, partition_by: list[str] | None = None, **metadata) -> None:
        """Write ``df`` as batch ``batch_id`` and commit it, unless that batch is committed already."""
        if self.is_committed(batch_id):
            return
        attempt = f"a{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/data/{self.BATCH}={batch_id}/{self.ATTEMPT}={attempt}")
        record = json.dumps({"attempt": attempt, **metadata})
        write_text_file(self.spark, self._commit_path(batch_id), record)

    def read(self, batch_ids=None) -> DataFrame | None:
        """Rows of the committed batches (all, or those of ``batch_ids``), with a ``__batch`` column."""
        commits = self.commits()
        chosen = sorted(commits if batch_ids is None else set(batch_ids) & set(commits))
        if not chosen:
            return None
        base = f"{self.root}/data"
        paths = [f"{base}/{self.BATCH}={b}/{self.ATTEMPT}={commits[b]['attempt']}" for b in chosen]
        return self.spark.read.option("basePath", base).parquet(*paths).drop(self.ATTEMPT)


def upsert(current: DataFrame | None, changes: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``current`` whose key is not in ``changes``, plus all of ``changes``."""
    if current is None:
        return changes
    kept = current.join(changes.select(*key).distinct(), key, "left_anti")
    return kept.unionByName(changes)
