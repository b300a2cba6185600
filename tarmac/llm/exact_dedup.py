"""Find exact copies of documents as they arrive, however far apart they arrive.

A stream keeps one state row per text digest, without expiry and on the
executors' disks: how many documents had it, the smallest ``doc_id`` among them
and the file that holds that one. Counts are combined before the shuffle, so a
text that a third of all documents share costs no more than others. Texts that
met the same digest are then compared byte by byte.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.llm.files import saved
from tarmac.llm.text import one_space
from tarmac.session import fresh_dir
from tarmac.sources.tables import BatchLog

_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Every partition has a store of its own; disk reserved ahead would exceed what small ones hold.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@contextmanager
def _state_on_disk(spark: SparkSession):
    """A query takes its settings when it starts; the session's own values come back after that."""
    before = {name: spark.conf.get(name, None) for name in _ON_DISK}
    for name, value in _ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def sha256(text):
    return F.sha2(text, 256)


def start_copy_groups(stream: DataFrame, log: BatchLog, checkpoint_path: str, digest=sha256) -> StreamingQuery:
    """Keep, per digest of the normalised text, group_size, keep_id and the file of the kept document.

    Every micro-batch appends the groups it changed to ``log``. A stopped query
    goes on from ``checkpoint_path`` without counting a document twice.
    """
    groups = (
        stream.select("doc_id", digest(one_space(F.col("text"))).alias("digest"), F.col("_metadata.file_path").alias("file"))
        .groupBy("digest")
        .agg(F.count(F.lit(1)).alias("group_size"), F.min(F.struct("doc_id", "file")).alias("kept"), F.min("doc_id").alias("keep_id"))
        .select("digest", "group_size", "keep_id", F.col("kept.file").alias("file"))
    )
    writer = groups.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
    with _state_on_disk(stream.sparkSession):
        return writer.foreachBatch(lambda batch, n: log.append(batch, n)).trigger(availableNow=True).start()


def current_groups(log: BatchLog) -> DataFrame | None:
    """The newest state of every digest, or None before the first micro-batch."""
    rows = log.read()
    if rows is None or len(log.commits()) == 1:
        return rows
    return rows.groupBy("digest").agg(F.max_by(F.struct("group_size", "keep_id", "file"), BatchLog.BATCH).alias("s")).select("digest", "s.*")


def resolve_copies(documents: DataFrame, groups: DataFrame, digest=sha256) -> DataFrame:
    """Say of every document which one of its copies stays.

    Texts are equal when they are the same after every run of white space becomes
    one space; a null text is empty. The smallest ``doc_id`` stays, and of rows
    that repeat it one. Texts that share a digest but not their bytes are
    separate groups. An empty table gives no rows; other columns are ignored.
    Returns doc_id, keep_id, group_size, kept and text_sha256.
    """
    text = one_space(F.col("text"))
    hashed = documents.select("doc_id", text.alias("text"), digest(text).alias("digest"))
    shared = groups.where("group_size > 1").select("digest")
    exact = saved(
        hashed.join(shared, "digest", "left_semi")
        .groupBy("digest", "text")
        .agg(F.count(F.lit(1)).alias("group_size"), F.min("doc_id").alias("keep_id")),
        "copies",
    )
    clashes = exact.groupBy("digest").count().where("count > 1").select("digest")
    rows = documents.select("doc_id", digest(text).alias("digest"), sha256(text).alias("text_sha256"))
    state = groups.select("digest", "keep_id", "group_size")
    if not clashes.isEmpty():
        exact = exact.join(clashes, "digest").select("digest", sha256(F.col("text")).alias("text_sha256"), "keep_id", "group_size")
        told = rows.join(exact, ["digest", "text_sha256"])
        found = rows.join(clashes, "digest", "left_anti").join(state, "digest").unionByName(told)
    else:
        found = rows.join(state, "digest")
    same = [F.col(c) for c in ("doc_id", "keep_id", "group_size", "text_sha256")]
    repeated = found.groupBy(*same).count().withColumn("nth", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)
    return repeated.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents streamed through the copy groups, each with the copy that stays."""
    path = f"{data_dir}/documents.parquet"
    documents = spark.read.parquet(path)
    base = fresh_dir(spark, "exact_copies")
    log = BatchLog(spark, f"{base}/groups")
    # As a pattern, here one that matches nothing else, the path may be one file or a folder of files.
    stream = spark.readStream.schema(documents.schema).parquet(f"{path[:-1]}[{path[-1]}]")
    query = start_copy_groups(stream, log, f"{base}/checkpoint")
    query.awaitTermination()
    groups = current_groups(log)
    if groups is None:
        groups = spark.createDataFrame([], "digest string, group_size long, keep_id long, file string")
    return resolve_copies(documents, groups)
