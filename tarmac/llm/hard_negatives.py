"""Find hard negatives: vectors of another label that come close to an anchor's positives.

Vectors lie in blocks of one label. A task takes pairs of an anchor block and a
vector block and keeps the best scores so far, so scores are never rows. Blocks
hold the mean and the deviation of every short segment of their vectors. The
product of two means, plus or minus that of two deviations, bounds what a segment
adds to a score. Neighbouring segments are merged for a first, coarse bound;
what it leaves open is refined step by step, and only the rest is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.files import saved

BLOCK = 4096  # vectors
ANCHORS = 512  # in a block of anchors
POSITIVES = 5
NEGATIVES = 3
SEGMENT = 2  # components of the shortest segments
MOST_NORM = 2.0**52  # squared; up to it scores of whole numbers are exact in double precision
_FEW = 0.03  # below this share of open pairs, they are scored one by one
_BLOCK_TYPE = "label long, ids array<long>, vectors binary, means binary, deviations binary, marks binary"


@dataclass
class Block:
    """Vectors of one label, their segments from coarse to fine, and numbers that go with each (``marks``)."""

    ids: np.ndarray
    vectors: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]
    marks: np.ndarray


def segments(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, both as lengths: their products add up to inner products."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % SEGMENT)))
    parts = padded.reshape(len(vectors), -1, SEGMENT)
    means = parts.mean(axis=2)
    return means * SEGMENT**0.5, np.sqrt(((parts - means[:, :, None]) ** 2).sum(axis=2))


def merged(means: np.ndarray, deviations: np.ndarray, n: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The same of segments ``n`` times as long."""
    extra = ((0, 0), (0, -means.shape[1] % n))
    means, deviations = (np.pad(x, extra).reshape(len(x), -1, n) for x in (means, deviations))
    total = means.mean(axis=2)
    spread = ((means - total[:, :, None]) ** 2 + deviations**2).sum(axis=2)
    return total * n**0.5, np.sqrt(spread)


def open_pairs(anchors: Block, block: Block, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which pairs may have a score from ``low`` to ``high`` (both per anchor)."""
    is_open = np.ones((len(anchors.ids), len(block.ids)), bool)
    for (mean_a, deviation_a), (mean_b, deviation_b) in zip(anchors.levels, block.levels, strict=True):
        middle, off = mean_a @ mean_b.T, deviation_a @ deviation_b.T
        off += 1e-4 * (np.abs(middle) + off + 1)  # for rounding in single precision
        is_open &= (middle + off >= low[:, None]) & (middle - off <= high[:, None])
        if not is_open.any():
            break
    return is_open


def exact_scores(anchors: Block, block: Block, is_open: np.ndarray) -> np.ndarray:
    """Inner products of the open pairs, minus infinity for the others."""
    if is_open.mean() > _FEW:
        return np.where(is_open, anchors.vectors @ block.vectors.T, -np.inf)
    scores = np.full(is_open.shape, -np.inf)
    a, b = np.nonzero(is_open)
    scores[a, b] = np.einsum("ij,ij->i", anchors.vectors[a], block.vectors[b])
    return scores


def best(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best rows of each group: high scores first, then small ids."""
    order = np.lexsort((ids, -scores, groups))
    first = np.searchsorted(groups[order], groups[order])
    return order[np.arange(len(order)) - first < k]


class Leaders:
    """The ``k`` best partners found so far for each anchor of a block and each of its score ranges."""

    def __init__(self, n: int, k: int):
        self.n, self.k = n, k
        self.groups, self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def least(self) -> np.ndarray:
        """What a partner must score at least to be among the best."""
        full = np.bincount(self.groups, minlength=self.n) >= self.k
        least = np.full(self.n, np.inf)
        np.minimum.at(least, self.groups, self.scores)
        return np.where(full, least, -np.inf)

    def add(self, groups: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in the partners of ``groups`` (rows of ``scores``) that are not minus infinity."""
        if scores.shape[1] > self.k:
            # Only what reaches a row's k-th best score can count.
            last = np.partition(scores, -self.k, axis=1)[:, -self.k]
            scores = np.where(scores >= last[:, None], scores, -np.inf)
        a, b = np.nonzero(scores > -np.inf)
        found = [np.concatenate(x) for x in ((self.groups, groups[a]), (self.scores, scores[a, b]), (self.ids, ids[b]))]
        keep = best(*found, self.k)
        self.groups, self.scores, self.ids = (x[keep] for x in found)


def in_blocks(vectors: DataFrame, size: int, marks: list[str] | None = None) -> DataFrame:
    """Rows of vec_id, label and vector as blocks of about ``size`` with equal labels."""
    counts = vectors.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / size).alias("__blocks"))
    dealt = vectors.join(counts, "label").withColumn("__block", F.pmod(F.xxhash64("vec_id"), "__blocks"))

    def build(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, rows = np.unique(group["vec_id"].to_numpy(), return_index=True)
        values = group["vector"].combine_chunks().flatten().to_numpy().reshape(group.num_rows, -1)[rows]
        extra = np.column_stack([group[m].to_numpy()[rows] for m in marks or []] or [np.zeros((len(ids), 0))])
        data = [values, *(x.astype(np.float32) for x in segments(values)), extra.astype(np.float64)]
        return pa.table({
            "label": pa.array([group["label"][0].as_py()], pa.int64()),
            "ids": pa.array([ids], pa.list_(pa.int64())),
            **{name: pa.array([x.tobytes()], pa.binary()) for name, x in zip(("vectors", "means", "deviations", "marks"), data, strict=True)},
        })

    rows = dealt.select("label", "__block", "vec_id", "vector", *(marks or []))
    return saved(rows.groupBy("label", "__block").applyInArrow(build, _BLOCK_TYPE), "vector_blocks")


def _read(row: dict, side: str) -> Block:
    ids = np.array(row[f"ids_{side}"], np.int64)
    vectors, marks = (np.frombuffer(row[f"{x}_{side}"], np.float64).reshape(len(ids), -1) for x in ("vectors", "marks"))
    levels = [tuple(np.frombuffer(row[f"{x}_{side}"], np.float32).reshape(len(ids), -1) for x in ("means", "deviations"))]
    while levels[0][0].shape[1] > 4:
        levels.insert(0, merged(*levels[0]))
    return Block(ids, vectors, levels, marks)


def _partners(anchors: DataFrame, blocks: DataFrame, same_label: bool, k: int, ranges: int) -> DataFrame:
    """The best partners within each score range of each anchor: anchor_id, nth range, partner_id, score.

    The marks of an anchor are its ranges' lower ends, then their upper ends.
    """
    a, b = (df.select(*[F.col(c).alias(f"{c}_{side}") for c in df.columns]) for df, side in ((anchors, "a"), (blocks, "b")))
    # Written without an equality, by which Spark would gather all blocks of a label in one task.
    pairs = (F.col("label_a") <= F.col("label_b")) & (F.col("label_a") >= F.col("label_b"))
    tasks = 2 * blocks.sparkSession.sparkContext.defaultParallelism
    joined = b.repartition(tasks).join(a, pairs if same_label else ~pairs)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, tuple[np.ndarray, Leaders]] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                row = {name: column[0].as_py() for name, column in zip(batch.schema.names, batch.slice(row, 1).columns, strict=True)}
                left, right = _read(row, "a"), _read(row, "b")
                n = len(left.ids)
                _, leaders = found.setdefault((row["label_a"], int(left.ids[0])), (left.ids, Leaders(n * ranges, k)))
                low = np.maximum(left.marks[:, :ranges], leaders.least().reshape(n, ranges))
                high = left.marks[:, ranges:]
                is_open = open_pairs(left, right, low.min(axis=1), high.max(axis=1)) & (left.ids[:, None] != right.ids)
                scores = exact_scores(left, right, is_open)
                for nth in range(ranges):
                    inside = (scores >= low[:, nth, None]) & (scores <= high[:, nth, None])
                    some = np.flatnonzero(inside.any(axis=1))
                    leaders.add(some * ranges + nth, np.where(inside[some], scores[some], -np.inf), right.ids)
        for ids, leaders in found.values():
            yield pa.RecordBatch.from_pydict({
                "anchor_id": ids[leaders.groups // ranges],
                "nth": leaders.groups % ranges,
                "partner_id": leaders.ids,
                "score": leaders.scores.astype(np.int64),
            })

    rows = joined.mapInArrow(search, "anchor_id long, nth long, partner_id long, score long")
    order = Window.partitionBy("anchor_id", "nth").orderBy(F.desc("score"), "partner_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and each of its positives, the best vectors of other labels below the positive.

    ``vectors`` has vec_id, label (whole numbers) and embedding; scores are inner
    products of components times 256, rounded down. An anchor's positives are its
    five best others of its label. A negative scores from ``low`` to ``high`` percent
    of the positive. Equal scores go by the smaller id.

    Rows take no part if vec_id, label or embedding is null, if a component is null
    or not finite, if the length differs from most, or if components are beyond some
    200,000, where scores would no longer be exact. Rows that repeat id and label
    count once. Other columns are ignored; an empty table gives no rows. Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * 256).cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 1e9)) & (F.size("embedding") > 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding", is_anchor.alias("anchor"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound)
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is not None:
        rows = rows.where(F.size("embedding") == common["n"])
    rows = rows.select("vec_id", "label", "anchor", whole.alias("vector"))
    rows = rows.where(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x) <= MOST_NORM)
    blocks = in_blocks(rows, BLOCK)

    anchors = rows.where("anchor").withColumns({"low": F.lit(float("-inf")), "high": F.lit(float("inf"))})
    positives = _partners(in_blocks(anchors, ANCHORS, ["low", "high"]), blocks, True, POSITIVES, 1)
    positives = saved(positives.select("anchor_id", (F.col("rank") - 1).cast("long").alias("nth"), F.col("partner_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # Whole numbers, since large scores times a percentage would be rounded as doubles.
    ranged = positives.withColumns({
        "low": F.expr(f"-((-positive_score * {low} - pmod(-positive_score * {low}, 100)) div 100)"),
        "high": F.expr(f"(positive_score * {high} - pmod(positive_score * {high}, 100)) div 100"),
    })
    ends = {}
    for end, empty in (("low", float("inf")), ("high", float("-inf"))):  # where there are fewer positives
        for nth in range(POSITIVES):
            ends[f"{end}_{nth}"] = F.coalesce(F.max(F.when(F.col("nth") == nth, F.col(end))).cast("double"), F.lit(empty))
    ranges = ranged.groupBy(F.col("anchor_id").alias("vec_id")).agg(*[c.alias(name) for name, c in ends.items()])
    anchors = rows.where("anchor").join(ranges, "vec_id")
    negatives = _partners(in_blocks(anchors, ANCHORS, list(ends)), blocks, False, NEGATIVES, POSITIVES)
    return negatives.join(positives, ["anchor_id", "nth"]).select(
        "anchor_id", "positive_id", "rank", F.col("partner_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding; every seventh has the next label, as if mislabelled."""
    from tarmac.llm.inputs import table

    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(table(spark, data_dir, "embeddings").withColumn("label", label), F.col("vec_id") % 50 == 0)
