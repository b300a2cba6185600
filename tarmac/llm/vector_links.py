"""Link embeddings whose cosine is high, through an inverted multi-index.

Each half of a vector has its own codebook; the pairs of codes form a grid of
cells. Every vector is looked up in the cells nearest to it, in the order of a
multi-sequence traversal, and compared exactly with what lies there. How many
cells a lookup visits is measured: sampled vectors are compared with all others,
and the traversal goes as far as the target recall of their links needs.

Equal vectors are looked up once. Cells are cut into blocks of bounded size, and
a task compares two blocks; it returns counts and a spanning forest, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.files import saved

TRAINING_ROWS = 20_000  # the codebooks are fitted on at most this many vectors
SAMPLED_QUERIES = 500  # the traversal is measured with at most this many
PER_CELL = 256
BLOCK = 1024
_ROWS = "cell_1 int, cell_2 int, role int, id long, copies long, embedding array<float>"


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    rows = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(rows: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (rows * rows).sum(axis=1)[:, None] + (codes * codes).sum(axis=1) - 2 * rows @ codes.T


class MultiIndex:
    """Codebooks of the two halves of a vector."""

    def __init__(self, sample: np.ndarray, size: int, rounds: int = 10):
        self.half = sample.shape[1] // 2
        self.codebooks = []
        for part in (sample[:, : self.half], sample[:, self.half :]):
            codes = part[np.random.default_rng(3).permutation(len(part))[:size]]
            for _ in range(rounds):
                nearest = _distances(part, codes).argmin(axis=1)
                sums = np.zeros_like(codes)
                np.add.at(sums, nearest, part)
                n = np.bincount(nearest, minlength=len(codes))[:, None]
                codes = np.where(n > 0, sums / np.maximum(n, 1), codes)
            self.codebooks.append(codes)

    def distances(self, rows: np.ndarray) -> list[np.ndarray]:
        return [_distances(rows[:, : self.half], self.codebooks[0]), _distances(rows[:, self.half :], self.codebooks[1])]

    def cells(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([d.argmin(axis=1) for d in self.distances(rows)], axis=1)

    def traverse(self, rows: np.ndarray, n_cells: int) -> np.ndarray:
        """The nearest cells of each row, nearest first: an array (row, n, 2)."""
        near, order = [], []
        for d in self.distances(rows):
            order.append(np.argsort(d, axis=1))
            near.append(np.take_along_axis(d, order[-1], 1))
        # Before the cell at places (i, j) come all (i + 1) * (j + 1) - 1 cells below it.
        i, j = np.array([(i, j) for i in range(near[0].shape[1]) for j in range(near[1].shape[1]) if (i + 1) * (j + 1) <= n_cells]).T
        best = np.argsort(near[0][:, i] + near[1][:, j], axis=1, kind="stable")[:, :n_cells]
        return np.stack([np.take_along_axis(order[0], i[best], 1), np.take_along_axis(order[1], j[best], 1)], axis=2)


def cells_to_visit(vectors: DataFrame, index: MultiIndex, queries: np.ndarray, cosine: float, recall: float) -> int:
    """How far lookups must go to find the share ``recall`` of the links of sampled vectors."""

    def ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch["embedding"])
            query, row = np.nonzero((similar := queries @ rows.T) * (similar < 1 - 1e-12) >= cosine)
            cells, found = index.cells(rows), []
            for q in np.unique(query):
                first, second = (d[0] for d in index.distances(queries[q : q + 1]))
                own = cells[row[query == q]]
                grid = np.sort((first[:, None] + second).ravel())
                found.append(np.searchsorted(grid, first[own[:, 0]] + second[own[:, 1]] - 1e-12) + 1)
            if found:
                yield pa.RecordBatch.from_pydict({"rank": np.concatenate(found)})

    # One row per rank: at most as many as there are cells.
    counts = sorted(map(tuple, vectors.select("embedding").mapInArrow(ranks, "rank long").groupBy("rank").count().collect()))
    if not counts:
        return 8
    reached = np.cumsum([n for _, n in counts])
    return max(4, counts[int(np.searchsorted(reached, recall * reached[-1]))][0])


def link_vectors(vectors: DataFrame, cosine: float = 0.95, recall: float = 0.999) -> DataFrame:
    """Links and groups of vectors whose cosine is at least ``cosine``.

    A vector that is null, empty, zero, of another length than most, or that holds
    a null or a value that isn't finite is linked with nothing. Other columns are
    ignored, and an empty table gives no rows. Returns vec_id, n_links (other
    vectors linked directly), component_id (the smallest vec_id that links lead
    to) and kept (whether that is the vector itself).
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    valid = vectors.where(sound)
    common = valid.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    alone = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if common is None:
        return alone
    valid = valid.where(F.size("embedding") == common["n"])
    unique = saved(valid.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    count = unique.count()
    sample = unique.orderBy(F.xxhash64("id")).limit(TRAINING_ROWS).select("embedding").toArrow()
    sample = _matrix(sample["embedding"].combine_chunks())
    index = MultiIndex(sample, int(np.clip((count / PER_CELL) ** 0.5, 1, 1024)))
    visits = cells_to_visit(unique, index, sample[:SAMPLED_QUERIES], cosine, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = _matrix(part["embedding"])
                seen = index.traverse(rows, visits)
                for role, cells in ((0, index.cells(rows)[:, None]), (1, seen)):
                    own = part.take(pa.array(np.repeat(np.arange(len(rows)), cells.shape[1])))
                    cells = cells.reshape(-1, 2).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(cells[:, 0]), pa.array(cells[:, 1]), pa.array(np.full(len(cells), role, np.int32)), own["id"], own["copies"], own["embedding"]],
                        ["cell_1", "cell_2", "role", "id", "copies", "embedding"],
                    )

    placed = saved(unique.select("id", "copies", "embedding").mapInArrow(place, _ROWS), "cells")
    cell = ["cell_1", "cell_2"]
    blocks = placed.groupBy(*cell).agg(*[F.ceil(F.count(F.when(F.col("role") == r, 1)) / BLOCK).cast("int").alias(f"n_{r}") for r in (0, 1)]).where("n_0 > 0 and n_1 > 0")
    placed = placed.join(blocks, cell)
    own = F.pmod(F.xxhash64("id"), F.when(F.col("role") == 0, F.col("n_0")).otherwise(F.col("n_1"))).cast("int")
    every = F.sequence(F.lit(0), F.when(F.col("role") == 0, F.col("n_1")).otherwise(F.col("n_0")) - 1)
    dealt = placed.withColumns({"own": own, "other": F.explode(every)}).withColumns(
        {"block_0": F.when(F.col("role") == 0, F.col("own")).otherwise(F.col("other")), "block_1": F.when(F.col("role") == 0, F.col("other")).otherwise(F.col("own"))}
    )

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        role = group["role"].to_numpy()
        held, asked = (group.filter(pa.array(role == r)) for r in (0, 1))
        empty = pa.table({"id": pa.array([], pa.int64()), "found": pa.array([], pa.int64()), "link": pa.array([], pa.int64())})
        if not len(held) or not len(asked):
            return empty
        rows, queries = (_matrix(t["embedding"].combine_chunks()) for t in (held, asked))
        linked = queries @ rows.T >= cosine
        ids, asking = held["id"].to_numpy(), asked["id"].to_numpy()
        linked |= asking[:, None] == ids
        label, before = ids.copy(), None
        while before is None or (label != before).any():
            before = label
            low = np.where(linked, label, np.iinfo(np.int64).max).min(axis=1)
            label = np.minimum(label, np.where(linked, low[:, None], np.iinfo(np.int64).max).min(axis=0))
        low = np.where(linked, label, np.iinfo(np.int64).max).min(axis=1)
        some, moved = linked.any(axis=1), label != ids
        found = linked.astype(np.int64) @ held["copies"].to_numpy()
        return pa.table({
            "id": np.concatenate([asking[some], ids[moved]]),
            "found": np.concatenate([found[some], np.zeros(moved.sum(), np.int64)]),
            "link": np.concatenate([low[some], label[moved]]),
        })

    dealt = dealt.select(*cell, "block_0", "block_1", "role", "id", "copies", "embedding")
    found = saved(dealt.groupBy(*cell, "block_0", "block_1").applyInArrow(compare, "id long, found long, link long"), "found")
    counts = found.groupBy("id").agg(F.sum("found").alias("found"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("link").alias("b")))
    per_vector = unique.join(counts, "id").join(groups, "id", "left").select(
        "embedding", (F.col("found") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    linked = valid.join(per_vector, "embedding").select("vec_id", "n_links", "component_id")
    rest = vectors.where(~F.coalesce(sound & (F.size("embedding") == common["n"]), F.lit(False)))
    rest = rest.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(rest).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings with their links and groups."""
    from tarmac.llm.inputs import table

    return link_vectors(table(spark, data_dir, "embeddings"))
