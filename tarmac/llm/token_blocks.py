"""Write token ids as compact binary files, and read them back.

A file is a run of 64-bit little-endian words. Ids lie in blocks of 1024. A
block stores its smallest id, the differences from it in as many bits as most of
them need, and the high bits of the rest in a list of exceptions. The width is
the one, among those that fixed percentiles of the differences need, that makes
the block smallest. The end of the file holds the place of every block and the
id and length of every document, so any span of ids can be read alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.files import new_file, one_file_per_task, open_file, saved, slices
from tarmac.llm.tokens import encoder, gather
from tarmac.session import fresh_dir

BLOCK = 1024
_LANES = BLOCK // 64
_AT_ONCE = 256  # blocks that are packed or read together
_RANKS = [BLOCK // 2 - 1, BLOCK * 3 // 4 - 1, BLOCK * 9 // 10 - 1, BLOCK * 98 // 100 - 1, BLOCK - 1]
_MAGIC = int.from_bytes(b"TIDBLK01", "little")


def _bits(values: np.ndarray) -> np.ndarray:
    """Bits that each value below 2**32 needs, 1 at least."""
    return np.maximum(np.frexp(values.astype(np.float64))[1], 1)


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of whole rows of 1024 ids as 64-bit words, and the words of each block."""
    blocks = ids.reshape(-1, BLOCK).astype(np.uint64)
    low = blocks.min(axis=1)
    blocks = blocks - low[:, None]
    widths = _bits(np.partition(blocks, _RANKS, axis=1)[:, _RANKS])
    needs = _bits(blocks)
    beyond = np.stack([(needs > widths[:, [i]]).sum(axis=1) for i in range(len(_RANKS))], axis=1)
    best = np.argmin(widths * _LANES + beyond, axis=1)[:, None]
    width = np.take_along_axis(widths, best, 1)[:, 0]
    odd = np.take_along_axis(beyond, best, 1)[:, 0]
    sizes = 1 + width * _LANES + odd
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), np.uint64)
    out[starts] = low | width.astype(np.uint64) << np.uint64(32) | odd.astype(np.uint64) << np.uint64(40)
    for b in np.unique(width):
        own = np.flatnonzero(width == b)
        kept = (blocks[own] & np.uint64((1 << int(b)) - 1)).reshape(len(own), 64, _LANES)
        words = np.zeros((len(own), int(b), _LANES), np.uint64)
        for i in range(64):
            at, shift = divmod(i * int(b), 64)
            words[:, at] |= kept[:, i] << np.uint64(shift)
            if shift + b > 64:
                words[:, at + 1] |= kept[:, i] >> np.uint64(64 - shift)
        out[(starts[own] + 1)[:, None] + np.arange(b * _LANES)] = words.reshape(len(own), -1)
    row, place = np.nonzero(needs > width[:, None])
    high = blocks[row, place] >> width[row].astype(np.uint64)
    nth = np.arange(len(row)) - (np.cumsum(odd) - odd)[row]
    out[(starts + 1 + width * _LANES)[row] + nth] = place.astype(np.uint64) << np.uint64(32) | high
    return out, sizes


def unpack(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that begin at ``starts``."""
    heads = words[starts]
    width = (heads >> np.uint64(32) & np.uint64(255)).astype(np.int64)
    odd = (heads >> np.uint64(40)).astype(np.int64)
    out = np.empty((len(starts), BLOCK), np.uint64)
    for b in np.unique(width):
        own = np.flatnonzero(width == b)
        packed = words[(starts[own] + 1)[:, None] + np.arange(b * _LANES)].reshape(len(own), int(b), _LANES)
        ids = np.empty((len(own), 64, _LANES), np.uint64)
        for i in range(64):
            at, shift = divmod(i * int(b), 64)
            ids[:, i] = packed[:, at] >> np.uint64(shift)
            if shift + b > 64:
                ids[:, i] |= packed[:, at + 1] << np.uint64(64 - shift)
        out[own] = (ids & np.uint64((1 << int(b)) - 1)).reshape(len(own), BLOCK)
    row = np.repeat(np.arange(len(starts)), odd)
    listed = gather(words, starts + 1 + width * _LANES, odd)
    out[row, (listed >> np.uint64(32)).astype(np.int64)] |= (listed & np.uint64(0xFFFFFFFF)) << width[row].astype(np.uint64)
    return (out + (heads & np.uint64(0xFFFFFFFF))[:, None]).astype(np.uint32).ravel()


class TokenFileWriter:
    """Write one file of token ids, document after document."""

    def __init__(self, stream):
        self.stream, self.waiting, self.held = stream, [], 0
        self.sizes, self.doc_ids, self.known, self.lengths = [], [], [], []
        stream.write(np.array([_MAGIC], "<u8").tobytes())

    def add(self, doc_ids: list[int | None], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.doc_ids.extend(d or 0 for d in doc_ids)
        self.known.extend(d is not None for d in doc_ids)
        self.lengths.append(lengths)
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= BLOCK * _AT_ONCE:
            self._flush(self.held // BLOCK * BLOCK)

    def _flush(self, n: int) -> None:
        ids = np.concatenate(self.waiting)
        for at in range(0, n, BLOCK * _AT_ONCE):
            words, sizes = pack(ids[at : min(n, at + BLOCK * _AT_ONCE)])
            self.stream.write(words.astype("<u8").tobytes())
            self.sizes.append(sizes)
        self.waiting, self.held = [ids[n:]], len(ids) - n

    def close(self) -> int:
        """Finish the file; returns how many ids it holds."""
        if self.held:
            last = self.waiting[-1][-1:] if len(self.waiting[-1]) else np.concatenate(self.waiting)[-1:]
            self.waiting.append(np.repeat(last, -self.held % BLOCK))
            self.held += -self.held % BLOCK
            self._flush(self.held)
        sizes = np.concatenate([np.zeros(0, np.int64), *self.sizes])
        lengths = np.concatenate([np.zeros(0, np.int64), *self.lengths]).astype("<i8")
        starts = (1 + np.cumsum(sizes) - sizes).astype("<i8")
        docs = np.array(self.doc_ids, "<i8")
        for part in (starts, docs, np.array(self.known, "<i8"), lengths, np.array([len(starts), len(docs)], "<i8")):
            self.stream.write(part.tobytes())
        self.stream.close()
        return int(lengths.sum())


class TokenFile:
    """Read a file of token ids: all of it in order, or any span."""

    def __init__(self, file: pa.NativeFile):
        self.file, end = file, file.size() // 8
        blocks, docs = self._words(end - 2, 2).astype(np.int64)
        at = end - 2 - 3 * docs - blocks
        self.starts = np.append(self._words(at, blocks).astype(np.int64), at)
        self.doc_ids, self.known, self.lengths = self._words(at + blocks, 3 * docs).astype(np.int64).reshape(3, -1)

    def _words(self, at: int, n: int) -> np.ndarray:
        self.file.seek(int(at) * 8)
        return np.frombuffer(self.file.read(int(n) * 8), "<u8")

    def span(self, start: int, n: int) -> np.ndarray:
        """``n`` ids from ``start``, counted from the first id of the file."""
        if n <= 0:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK, (start + n - 1) // BLOCK + 1
        words = self._words(self.starts[first], self.starts[last] - self.starts[first])
        return unpack(words, self.starts[first:last] - self.starts[first])[start - first * BLOCK :][:n]


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Encode every text and write the ids in ascending order of ``doc_id``.

    Each text is followed by ``end_id``; a null or empty text is only that id.
    Documents without an id come first, and repeated rows are written as often
    as they come. Other columns are ignored. Returns the files, one row each:
    part (their order), path, start (ids in earlier files) and n_ids.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer, path = encoder(tokenizer).encode, None, ""
        for batch in slices(batches, "text"):
            if writer is None:
                path, stream = new_file(folder, ".tokens")
                writer = TokenFileWriter(stream)
            ids, counts = encode(batch["text"])
            writer.add(batch["doc_id"].to_pylist(), np.insert(ids, np.cumsum(counts), end_id), counts + 1)
        if writer:
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_ids": [writer.close()]})

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = saved(ordered.mapInArrow(write, "part long, path string, n_ids long"), "token_files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_index(files: DataFrame) -> DataFrame:
    """Per document of the files: doc_id, start (ids before it), n_tokens and the crc32 of its ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                with open_file(path) as stream:
                    file = TokenFile(stream)
                    ends = np.cumsum(file.lengths)
                    crcs, at, n, ids = [], 0, 0, np.zeros(0, np.uint32)
                    for first, last in zip(ends - file.lengths, ends, strict=True):
                        crc = 0
                        while first < last:
                            if first >= at + n:
                                at, n = int(first), int(min(ends[-1] - first, BLOCK * _AT_ONCE))
                                ids = file.span(at, n).astype("<u4", copy=False)
                            crc = zlib.crc32(ids[first - at : last - at], crc)
                            first = min(last, at + n)
                        crcs.append(crc)
                    for i in range(0, len(crcs), 10_000):
                        rows = slice(i, i + 10_000)
                        doc_ids = pa.array(file.doc_ids[rows], mask=file.known[rows] == 0)
                        yield pa.RecordBatch.from_arrays(
                            [doc_ids, pa.array((start + ends - file.lengths)[rows]), pa.array(file.lengths[rows]), pa.array(crcs[rows], pa.int64())],
                            ["doc_id", "start", "n_tokens", "ids_crc32"],
                        )

    return one_file_per_task(files).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark, data_dir: str) -> DataFrame:
    """All documents written as token files and read back, with the end id 2 after each."""
    from tarmac.llm.inputs import table, tokenizer_file

    files = write_token_files(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 2, fresh_dir(spark, "tokens"))
    return read_token_index(files)
