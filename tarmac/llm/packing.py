"""Pack tokenized documents into sequences of a fixed length with little waste.

Documents of the same length are interchangeable, so the search for good
combinations works on the number of pieces of each length, which is a short
table however large the corpus is. Per sequence it takes the longest piece left
and finds, by a subset-sum table kept as the bits of one integer, the lengths
that fill the rest best; the combination is used as often as the counts allow.
Spark then gives every piece its place by its rank among pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.files import saved, slices
from tarmac.llm.tokens import encoder

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


def fullest_combination(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """Which lengths, and how many of each, fill a sequence best; the longest one is always in it."""
    longest = max(counts)
    room = capacity - longest
    reached, all_bits, steps = 1, (1 << room + 1) - 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, take = min(counts[length] - (length == longest), room // length), 1
        while left > 0:
            n = min(take, left)
            steps.append((length, n, reached))
            reached |= reached << length * n & all_bits
            left, take = left - n, take * 2
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, {longest: 1}
    for length, n, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + n
            total -= length * n
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """How often to use which combination, until no piece is left."""
    counts, plan = dict(counts), []
    while counts:
        chosen = fullest_combination(counts, capacity)
        times = min(counts[length] // n for length, n in chosen.items())
        plan.append((times, chosen))
        for length, n in chosen.items():
            counts[length] -= times * n
            if not counts[length]:
                del counts[length]
    return plan


def cut_documents(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` ids of every document; only the first may be shorter than that.

    ``nth`` numbers the pieces of a length within ``part``, the task that made them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = encoder(tokenizer).encode, TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in slices(batches, "text"):
            ids, counts = encode(batch["text"])
            ids, counts = np.insert(ids, np.cumsum(counts), end_id).astype("<u4"), counts + 1
            pieces = -(-counts // capacity)
            first = counts - (pieces - 1) * capacity
            number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.where(number == 0, np.repeat(first, pieces), capacity)
            begin = np.cumsum(length) - length
            order = np.argsort(length, kind="stable")
            run = np.searchsorted(length[order], length[order])
            nth = np.empty(len(length), np.int64)
            nth[order] = np.arange(len(length)) - run
            nth += seen[length]
            seen += np.bincount(length, minlength=capacity + 1)
            docs = batch["doc_id"].take(pa.array(np.repeat(np.arange(len(counts)), pieces)))
            crcs = [zlib.crc32(ids[a : a + n]) for a, n in zip(begin, length, strict=True)]
            starts = begin - np.repeat(np.cumsum(counts) - counts, pieces)
            yield pa.RecordBatch.from_arrays(
                [docs, *map(pa.array, (number.astype(np.int32), starts, length)), pa.array(crcs, pa.int64()), pa.array(np.full(len(length), part, np.int32)), pa.array(nth)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` ids.

    A null or empty text is only its end id. Repeated rows are packed as often as
    they come, and an empty table gives no rows. Other columns are ignored.
    Returns per piece: doc_id, piece, start (ids of the document before it),
    length, ids_crc32, sequence_id and offset (its place in the sequence).
    """
    pieces = saved(cut_documents(documents, tokenizer, end_id, capacity), "pieces")
    by_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    # At most `capacity` rows come to the driver, whatever the size of the corpus.
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs, given, sequence = [], dict.fromkeys(counts, 0), 0
    for times, chosen in plan_sequences(counts, capacity):
        offset = 0
        for length, n in chosen.items():
            runs.append((length, given[length], sequence, n, offset))
            given[length] += times * n
            offset += length * n
        sequence += times
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    keys = (table[:, 0] << 48) + table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            run = table[np.searchsorted(keys, (length << 48) + rank, side="right") - 1]
            full, nth = np.divmod(rank - run[:, 1], run[:, 3])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(run[:, 2] + full), pa.array(run[:, 4] + nth * length)],
                [*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = by_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    ranked = pieces.join(base, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("base") + F.col("nth")).alias("rank")
    )
    return ranked.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def packed_documents(spark, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids, with the end id 0 after each."""
    from tarmac.llm.inputs import table, tokenizer_file

    return pack_documents(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
