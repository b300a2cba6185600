"""Binary files that tasks write to, and read from, the storage all executors share.

A task writes a file under a name of its own and returns it as a row. The rows
that Spark commits are the list of valid files, so what a lost or repeated task
attempt leaves behind is never read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tarmac.session import fresh_dir


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri) if ":" in uri else f"file://{uri}")


def new_file(folder: str, suffix: str):
    """The name and the output stream of a new file for this task."""
    where, path = _open(folder)
    where.create_dir(path, recursive=True)
    name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", where.open_output_stream(f"{path}/{name}", compression=None)


def open_file(uri: str) -> pa.NativeFile:
    """A file of the shared storage, for reading at any place."""
    where, path = _open(uri)
    return where.open_input_file(path)


def saved(df: DataFrame, *name: str) -> DataFrame:
    """The rows written once as Parquet to shared storage, and read from there."""
    path = fresh_dir(df.sparkSession, *name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_file_per_task(files: DataFrame) -> DataFrame:
    """Deal a short list of files out evenly, so that each is read by its own task."""
    return files.coalesce(1).repartition(max(1, files.count()))


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Batches again, cut so that ``column`` holds about ``most_bytes`` or a single row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for row, n in enumerate(sizes):
            if held and held + n > most_bytes:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += n
        if start < batch.num_rows:
            yield batch.slice(start)
