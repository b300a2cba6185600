"""Remove passages that occur in an earlier document, wherever they start.

A passage is 13 consecutive words or more. Sorting every suffix of a corpus would
move its text many times over, so suffixes are split by prefix and pruned first:

* In every window of 13 words, the run of five words with the smallest hash is
  its anchor. Equal windows have equal anchors, and neighbouring windows mostly
  share one, so there are about a fifth as many anchors as words.
* Windows whose anchor occurs in one document only can't repeat and drop out.
* The rest are grouped by anchor, as suffixes are by a prefix. Where an anchor is
  too frequent for one group, its windows are grouped by the hash of all their words,
  so that equal windows still meet but the others spread over tasks. Groups are read in
  batches of bounded size; equal stretches of text are kept once. Sorting the
  suffixes of a batch gives the nodes of their suffix tree: neighbours with 13
  words in common hang below the same deep node, whose smallest document keeps
  the passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.files import saved, slices
from tarmac.llm.words import run_hashes, word_hashes

WINDOW = 13
ANCHOR = 5
_BATCH_ROWS = 100_000  # also the most stretches that are grouped by their anchor alone


def _anchors(words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The windows that lie within one text: their first words and their anchors."""
    least, width, total = run_hashes(words, ANCHOR), 1, WINDOW - ANCHOR + 1
    while width < total:
        step = min(width, total - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    lengths = np.maximum(np.diff(firsts) - WINDOW + 1, 0)
    starts = np.repeat(firsts[:-1] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
    return starts, least[starts].view(np.int64)


def _stretches(starts: np.ndarray, anchors: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Where a new stretch begins: consecutive windows of a text with one anchor, as many as can share one place of it."""
    new = (np.diff(starts, prepend=-9) != 1) | (np.diff(anchors, prepend=0) != 0) | (np.diff(text, prepend=-1) != 0)
    at = np.arange(len(starts))
    return np.flatnonzero((at - np.maximum.accumulate(np.where(new, at, 0))) % (WINDOW - ANCHOR + 1) == 0)


def document_anchors(documents: DataFrame) -> DataFrame:
    """Per document: doc, the digest of its words, and its anchors."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, firsts = word_hashes(batch["text"])
            starts, anchors = _anchors(words, firsts)
            text = np.searchsorted(firsts, starts, side="right") - 1
            new = _stretches(starts, anchors, text)
            offsets = np.searchsorted(text[new], np.arange(batch.num_rows + 1)).astype(np.int32)
            digests = [hashlib.blake2b(words[a:b].tobytes(), digest_size=16).digest() for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(anchors[new]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(digests, pa.binary()), lists], ["doc", "digest", "anchors"])

    return documents.where("doc_id is not null").mapInArrow(read, "doc long, digest binary, anchors array<long>")


def _repeated_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of text whose windows share an anchor that other documents have too; single windows for frequent anchors."""
    for batch in slices(batches, "text"):
        words, firsts = word_hashes(batch["text"])
        starts, anchors = _anchors(words, firsts)
        ends = np.cumsum(np.maximum(np.diff(firsts) - WINDOW + 1, 0))
        kept, frequent, begin = [np.zeros(0, np.int64)], np.zeros(len(anchors), bool), 0
        for end, shared, often in zip(ends, batch["shared"], batch["frequent"], strict=True):
            kept.append(begin + np.flatnonzero(np.isin(anchors[begin:end], shared.values.to_numpy())))
            if len(often):
                frequent[begin:end] = np.isin(anchors[begin:end], often.values.to_numpy())
            begin = end
        kept = np.concatenate(kept)
        if not len(kept):
            continue
        starts, anchors, frequent = starts[kept], anchors[kept], frequent[kept]
        text = np.searchsorted(firsts, starts, side="right") - 1
        new = np.union1d(_stretches(starts, anchors, text), np.flatnonzero(frequent))
        further = np.zeros(len(new), np.int64)
        if frequent.any():
            further = np.where(frequent[new], run_hashes(words, WINDOW)[starts[new]].view(np.int64), 0)
        first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1] + WINDOW
        short = (words >> np.uint64(32)).astype("<u4")
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors[new]), pa.array(further), batch["doc_id"].take(pa.array(text[new])), pa.array((first - firsts[text[new]]).astype(np.int32)), pa.array([short[a:b].tobytes() for a, b in zip(first, last, strict=True)], pa.binary())],
            ["anchor", "further", "doc", "at", "words"],
        )


def earlier_windows(texts: list[bytes], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each window of each text occurs in a text of a smaller document; and the windows per text.

    The windows are sorted as suffixes are; a neighbour that agrees in all words
    belongs to the same node of the suffix tree.
    """
    words = np.frombuffer(b"".join(texts), "<u4")
    sizes = np.array([len(t) // 4 for t in texts])
    counts = sizes - WINDOW + 1
    starts = np.repeat(np.cumsum(sizes) - sizes - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    suffixes = np.lib.stride_tricks.sliding_window_view(words, WINDOW)[starts]
    order = np.lexsort(suffixes.T[::-1])
    node = np.flatnonzero(np.append(True, (suffixes[order[1:]] != suffixes[order[:-1]]).any(axis=1)))
    doc = np.repeat(docs, counts)
    least = np.repeat(np.minimum.reduceat(doc[order], node), np.diff(np.append(node, len(order))))
    earlier = np.empty(len(order), bool)
    earlier[order] = least < doc[order]
    return earlier, counts


def _search_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of windows that occur in a smaller document, from stretches sorted by group (anchor and further), words and doc."""
    held: list[tuple[int, int, bytes]] = []
    last_group, last_words = None, None
    schema = pa.schema([("doc", pa.int64()), ("places", pa.binary())])

    def search() -> pa.RecordBatch:
        earlier, counts = earlier_windows([x[2] for x in held], np.array([x[0] for x in held]))
        rows, begin = [], 0
        for (doc, at, _), n in zip(held, counts, strict=True):
            found = np.flatnonzero(earlier[begin : begin + n])
            begin += n
            if len(found):
                rows.append((doc, (found + at).astype("<i4").tobytes()))
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], schema=schema)

    for batch in batches:
        docs, places = [], []
        for *group, doc, at, words in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if group != last_group and len(held) >= _BATCH_ROWS:
                yield search()
                held.clear()
            if group == last_group and words == last_words and doc > held[-1][0]:
                # The same stretch came with a smaller document: all its windows did.
                docs.append(doc)
                places.append(np.arange(at, at + len(words) // 4 - WINDOW + 1, dtype="<i4").tobytes())
                continue
            last_group, last_words = group, words
            held.append((doc, at, words))
        yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(places, pa.binary())], schema=schema)
    if held:
        yield search()


def grouped_stretches(documents: DataFrame, anchors: DataFrame, most: int) -> DataFrame:
    """Stretches that may repeat: anchor, further, doc, at and words. Equal windows have equal anchor and further.

    ``further`` is 0, or a hash of the whole window for anchors of more than ``most`` stretches.
    """
    same = Window.partitionBy("anchor")
    found = anchors.select("doc", F.explode("anchors").alias("anchor"))
    found = found.select("doc", "anchor", F.min("doc").over(same).alias("low"), F.max("doc").over(same).alias("high"), F.count("doc").over(same).alias("n"))
    frequent = F.collect_set(F.when(F.col("n") > most, F.col("anchor")))
    shared = found.where("low != high").groupBy("doc").agg(F.collect_set("anchor").alias("shared"), frequent.alias("frequent"))
    shared = shared.withColumnRenamed("doc", "doc_id")
    return documents.join(shared, "doc_id").mapInArrow(_repeated_stretches, "anchor long, further long, doc long, at int, words binary")


def remove_repeated_passages(documents: DataFrame, most_stretches: int = _BATCH_ROWS) -> DataFrame:
    """Every document without the words of passages that start in a smaller ``doc_id`` too.

    Words are what white space separates; the text is judged as it came, not as
    other removals leave it. A null text has no words, and texts of fewer than 13
    words keep theirs, as do rows without an id. Rows that repeat an id must repeat
    its text, and keep the same words. An empty table gives no rows; other columns
    are ignored. Anchors of more than ``most_stretches`` are split over tasks, which
    doesn't change the result. Returns doc_id, n_words, n_removed, kept_sha256 and kept_text.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    anchors = saved(document_anchors(documents), "anchors")
    first = anchors.groupBy("digest").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = anchors.select("digest", "doc").join(first, "digest")
    copies = saved(copies.where("doc != first").select("doc").distinct(), "copies")
    stretches = grouped_stretches(documents, anchors.join(copies, "doc", "left_anti"), most_stretches)
    sorted_groups = stretches.repartition("anchor", "further").sortWithinPartitions("anchor", "further", "words", "doc")
    places = sorted_groups.mapInArrow(_search_groups, "doc long, places binary").groupBy("doc").agg(F.collect_list("places").alias("places"))
    removed = saved(places.unionByName(copies.withColumn("places", F.lit(None).cast("array<binary>"))).withColumn("copy", F.col("places").isNull()), "removed")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = {"n_words": [], "n_removed": [], "kept_sha256": [], "kept_text": []}
            for text, places, copy in zip(batch["text"].to_pylist(), batch["places"].to_pylist(), batch["copy"].to_pylist(), strict=True):
                words = (text or "").encode().split()  # bytes split at just the six characters of white space
                kept = words
                if copy:
                    kept = words if len(words) < WINDOW else []
                elif places:
                    change = np.zeros(len(words) + 1, np.int64)
                    starts = np.unique(np.frombuffer(b"".join(places), "<i4"))
                    change[starts] += 1
                    change[starts + WINDOW] -= 1
                    kept = list(compress(words, np.cumsum(change[:-1]) == 0))
                joined = b" ".join(kept)
                for name, value in zip(rows, (len(words), len(words) - len(kept), hashlib.sha256(joined).hexdigest(), joined.decode()), strict=True):
                    rows[name].append(value)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, rows.values())], ["doc_id", *rows])

    joined = documents.join(removed.withColumnRenamed("doc", "doc_id"), "doc_id", "left").select("doc_id", "text", "places", "copy")
    return joined.mapInArrow(clean, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with what is left of each after removing repeated passages."""
    from tarmac.llm.inputs import table

    return remove_repeated_passages(table(spark, data_dir, "documents")).drop("kept_text")
