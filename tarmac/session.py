"""Session-level helpers: the shared work folder used for checkpoints and saved stages.

Jobs that cut lineage or save intermediate tables write under the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that setting must point
at shared storage; only a local-mode session without it gets a private folder,
so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering it with the context if needed.

    Reads ``spark.checkpoint.dir`` (or a folder already set on the context). If
    neither is set, a local-mode session gets a fresh private folder; a cluster
    session raises, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage visible to all executors"
            )
        configured = tempfile.mkdtemp(prefix="tarmac-checkpoint-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint location for a job's saved tables."""
    base = checkpoint_dir(spark)
    return "/".join([base, "tarmac", *[p.strip("/") for p in parts]])


def kept_dir(spark: SparkSession, *parts: str) -> str:
    """As :func:`work_dir`, but the same folder in every session with the same setting.

    Spark adds a new folder to ``spark.checkpoint.dir`` for each session; work to
    be resumed later must lie outside it.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    base = configured.rstrip("/") if configured else checkpoint_dir(spark)
    return "/".join([base, "tarmac", *[p.strip("/") for p in parts]])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under :func:`work_dir` (one per call)."""
    return work_dir(spark, *parts, uuid.uuid4().hex)


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop ``FileSystem`` and ``Path`` objects for ``path`` (works for any cluster store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster store."""
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file atomically: a temporary sibling renamed into place.

    The target must not exist yet; nothing is ever overwritten or deleted.
    """
    fs, jpath = hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, jpath):
        raise OSError(f"could not publish {path}")


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file, or None when it does not exist."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local folder can be used with ``os`` functions."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder on the cluster store (empty when it does not exist)."""
    fs, jpath = hadoop_fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(jpath))
