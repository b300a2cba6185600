"""Link documents whose sets of word shingles are similar (Jaccard).

Similar sets share shingles among the first ones of each set when all sets are
sorted alike, rare shingles first. Each document chooses how many it must share
(``need``): its prefix grows by one shingle for every further one that it asks
for, which pays where shingles of the prefix are common. Two documents are
compared if they share as many as the less demanding of them asks for.

Documents with equal sets count once. Of each shingle, every document is first
compared with one pivot only; after that only pairs that are not connected yet
are left. Most of these are ruled out by what each document shares with anyone,
and with the hub of a group, so neither near copies nor documents around a common
passage become all their pairs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.files import saved, slices
from tarmac.llm.words import run_hashes, word_hashes

WORDS = 5
PERCENT = 75
MOST_NEEDED = 8
_CELL_BITS = 23  # of the count table, whose size is the same for any corpus
_CELLS = 1 << _CELL_BITS
_PARTS = 64
_CROWDED = 16  # sets that hold a shingle; up to here all of them may meet
_PLACES = 64


def shingle_sets(texts: pa.Array, n: int = WORDS) -> Iterator[np.ndarray]:
    """Per text the hashes of its runs of ``n`` words; a shorter text is one run, an empty one none."""
    words, firsts = word_hashes(texts, lower=True)
    runs = run_hashes(words, n)
    for first, last in zip(firsts[:-1], firsts[1:], strict=True):
        yield runs[first : last - n + 1] if last - first >= n else run_hashes(words[first:last], max(1, last - first))


def _cells(runs: np.ndarray) -> np.ndarray:
    return (runs >> np.uint64(64 - _CELL_BITS)).astype(np.int64)


def shingle_counts(documents: DataFrame) -> np.ndarray:
    """How many shingles of the corpus fall into each of 2**23 cells of their hash.

    A shingle stands out as common once it occurs clearly more often than an average
    cell is filled, so few cells would hide those of all but the largest groups.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(_CELLS, np.int32)
        for batch in slices(batches, "text"):
            np.add.at(cells, _cells(np.concatenate(list(shingle_sets(batch["text"])))), 1)
        parts = [zlib.compress(p.tobytes(), 1) for p in cells.reshape(_PARTS, -1)]
        yield pa.RecordBatch.from_pydict({"part": list(range(_PARTS)), "cells": parts})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, cells in zip(batch["part"].to_pylist(), batch["cells"].to_pylist(), strict=True):
                sums[part] = sums.get(part, np.int64(0)) + np.frombuffer(zlib.decompress(cells), np.int32)
        parts = [zlib.compress(s.tobytes(), 1) for s in sums.values()]
        yield pa.RecordBatch.from_pydict({"part": list(sums), "cells": parts}, pa.schema([("part", pa.int64()), ("cells", pa.binary())]))

    schema = "part long, cells binary"
    rows = documents.select("text").mapInArrow(count, schema).repartition(_PARTS, "part").mapInArrow(add, schema).collect()
    found = {r["part"]: np.frombuffer(zlib.decompress(r["cells"]), np.int64) for r in rows}
    return np.concatenate([found.get(part, np.zeros(_CELLS // _PARTS, np.int64)) for part in range(_PARTS)])


def choose_prefix(common: np.ndarray, percent: int = PERCENT, most: int = MOST_NEEDED) -> tuple[int, int]:
    """How many shingles of a sorted set to look up, and how many of them a partner must share.

    ``common`` has for each shingle the number of documents expected to share it.
    A lookup costs 1; a shared shingle costs the documents that it leads to, of
    which at most one in ``need`` shares enough.
    """
    n = len(common)
    overlap = -(-percent * n // 100)
    needs = np.arange(1, min(most, overlap) + 1)
    lengths = n - overlap + needs
    cost = lengths + np.concatenate([[0], np.cumsum(common)])[lengths] / needs
    best = int(np.argmin(cost))
    return int(lengths[best]), int(needs[best])


def document_prefixes(documents: DataFrame, counts: np.ndarray) -> DataFrame:
    """Per document: doc_id, n_shingles, set_id (equal for equal sets), need and the prefix."""
    mean = counts.mean()
    above = np.maximum(counts - mean - 6 * np.sqrt(mean + 1), 0)
    level = np.ceil(np.log2(above + 1)).astype(np.uint8)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = {"n_shingles": [], "set_id": [], "need": [], "prefix": []}
            for runs in shingle_sets(batch["text"]):
                # The level in front sorts common shingles last, in the same order everywhere.
                levels = level[_cells(runs)].astype(np.uint64)
                keys = np.unique(levels << np.uint64(57) | runs & np.uint64((1 << 57) - 1)).astype(np.int64)
                length, need = choose_prefix(2.0 ** (keys >> 57) - 1) if len(keys) else (0, 1)
                rows["n_shingles"].append(len(keys))
                rows["set_id"].append(int(np.add.reduce(run_hashes(keys.view(np.uint64), 1)).view(np.int64)) if len(keys) else None)
                rows["need"].append(need)
                rows["prefix"].append(keys[:length])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(rows["n_shingles"], pa.int64()), pa.array(rows["set_id"], pa.int64()), pa.array(rows["need"], pa.int32()), pa.array(rows["prefix"], pa.list_(pa.int64()))],
                ["doc_id", *rows],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        prefixes, "doc_id long, n_shingles long, set_id long, need int, prefix array<long>"
    )


def set_texts(members: DataFrame, sets: DataFrame, documents: DataFrame) -> DataFrame:
    """One text of each of the sets in ``members`` (set_id), saved: set_id, text."""
    used = sets.join(members.select("set_id").distinct(), "set_id").select("doc_id", "set_id")
    return saved(documents.join(used, "doc_id").select("set_id", "text").dropDuplicates(["set_id"]), "texts")


def overlaps(pairs: DataFrame, texts: DataFrame, percent: int = PERCENT) -> DataFrame:
    """How many shingles the sets of each pair (a, b) share, and whether these are ``percent`` of all or more.

    ``places`` tells where in the text of a they stand: their number in each of its ``_PLACES`` equal parts.
    """
    left = texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known, part = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in slices(batches, "text_a"):
            shared, similar = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, bool)
            places = np.zeros((batch.num_rows, _PLACES), np.int32)
            texts_a = batch["text_a"]
            for i, (a, runs) in enumerate(zip(batch["a"].to_pylist(), shingle_sets(batch["text_b"]), strict=True)):
                if a != last:
                    whole = next(shingle_sets(texts_a.slice(i, 1)))
                    known, firsts = np.unique(whole, return_index=True)
                    last, part = a, firsts * _PLACES // max(1, len(whole))
                other = np.unique(runs)
                places[i] = np.bincount(part[np.isin(known, other, assume_unique=True)], minlength=_PLACES)
                shared[i] = places[i].sum()
                similar[i] = 100 * shared[i] >= percent * (len(known) + len(other) - shared[i])
            ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * _PLACES)
            found = [pa.array(shared), pa.array(similar), pa.ListArray.from_arrays(ends, pa.array(places.ravel()))]
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], *found], ["a", "b", "overlap", "similar", "places"])

    schema = "a long, b long, overlap long, similar boolean, places array<int>"
    return pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b").mapInArrow(compare, schema)


def own_shingles(texts: DataFrame) -> DataFrame:
    """How many shingles of each set are in no other set of ``texts``: set_id, own; sets without any are left out."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [np.unique(runs).view(np.int64) for runs in shingle_sets(batch["text"])]
            ids = np.repeat(batch["set_id"].to_numpy(), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(found))], ["set_id", "shingle"])

    held = texts.mapInArrow(shingles, "set_id long, shingle long")
    held = held.groupBy("shingle").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"))
    return held.where("set_id = last").groupBy("set_id").agg(F.count(F.lit(1)).alias("own"))


def _of_several_groups(placed: DataFrame) -> DataFrame:
    """Rows (set_id, shingle, group, ...) of shingles that more than one group holds.

    Added are the largest group as ``main`` and the number of ``holders`` of the shingle.
    """
    sizes = placed.groupBy("shingle", "group").count()
    main = sizes.groupBy("shingle").agg(F.max_by("group", F.struct("count", "group")).alias("main"), F.count(F.lit(1)).alias("n"), F.sum("count").alias("holders"))
    return placed.join(main.where("n > 1").drop("n"), "shingle")


def unconnected_pairs(placed: DataFrame, sets: DataFrame, documents: DataFrame, percent: int = PERCENT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pairs of sets in different groups that can still be similar, and links found on the way.

    ``placed`` has the prefix shingles of each set and its group. All holders of a
    rare shingle meet, at most ``_CROWDED`` of them; their pairs come first, with the
    number of shingles that they ``shared``. Those of crowded shingles could be any
    number, so two bounds, both exact, rule pairs out before they are formed; what
    is left comes second. What no other set of the crowd holds is shared with none of
    them, which leaves most sets without a partner there. And each set is compared
    with the hub of the groups that it meets, which also connects most of them: two
    sets share at most what both have beside the hub, and in each part of the hub's
    text no more than either has of it. Near copies that were changed in different
    places thus never become a pair.
    """
    # Similar sets are of the same class of size or of neighbouring ones; they meet in that of the larger set.
    classes = F.floor(F.log("n_shingles") / F.log(F.lit(100 / percent))).cast("int")
    placed = placed.join(sets.select("set_id", classes.alias("class")), "set_id")
    placed = placed.withColumn("cell", F.explode(F.array("class", F.col("class") + 1)))
    placed = placed.select("set_id", "group", "cell", F.xxhash64("shingle", "cell").alias("shingle"), (F.col("class") == F.col("cell")).alias("larger"))
    placed = saved(_of_several_groups(placed), "placed")
    few = placed.where(F.col("holders") <= _CROWDED).select("shingle", "set_id", "group", "larger")
    few = few.join(few.withColumnsRenamed({c: f"{c}_x" for c in ("set_id", "group", "larger")}), "shingle")
    few = few.where("group != group_x and set_id > set_id_x and (larger or larger_x)")
    few = few.groupBy(F.col("set_id_x").alias("a"), F.col("set_id").alias("b")).agg(F.count(F.lit(1)).alias("shared"))

    crowd = placed.where(F.col("holders") > _CROWDED).drop("main", "holders")
    texts = set_texts(crowd, sets, documents)
    own = saved(own_shingles(texts), "own")
    size = sets.select("set_id", "n_shingles", "doc_id").join(own, "set_id", "left")
    size = size.withColumn("common", F.col("n_shingles") - F.coalesce("own", F.lit(0))).drop("own")
    open_sets = crowd.join(size.where(100 * F.col("common") >= percent * F.col("n_shingles")), "set_id")
    met = saved(_of_several_groups(open_sets).drop("shingle", "holders").distinct(), "met")
    most_common = F.struct(F.col("common") / F.col("n_shingles"), -F.col("doc_id"), "set_id")
    hubs = met.groupBy(F.col("group").alias("main")).agg(F.max_by("set_id", most_common).alias("hub"))
    met = met.join(hubs, "main")
    seen = saved(overlaps(met.select(F.col("hub").alias("a"), F.col("set_id").alias("b")).distinct(), texts, percent), "hubs")
    near = met.join(seen.withColumnsRenamed({"a": "hub", "b": "set_id"}), ["hub", "set_id"])
    # One set that is similar to the hub connects its whole group.
    connected = near.where("similar").select("group", "main", F.col("main").alias("joined")).distinct()
    rows = near.join(connected, ["group", "main"], "left").select(
        "main", "cell", "set_id", "n_shingles", "larger", "places",
        F.coalesce("joined", "group").alias("group"),
        F.col("overlap").alias("of_hub"),
        F.greatest(F.col("common") - F.col("overlap"), F.lit(0)).alias("beside"),
    )
    rows = saved(rows, "rows")
    others = rows.where("group != main").withColumnsRenamed({c: f"{c}_x" for c in rows.columns if c not in ("main", "cell")})
    both = F.col("n_shingles") + F.col("n_shingles_x")
    beside = F.least("beside", "beside_x")
    of_hub = F.aggregate(F.zip_with("places", "places_x", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
    close = 100 * F.least("n_shingles", "n_shingles_x") >= percent * F.greatest("n_shingles", "n_shingles_x")
    meet = others.join(rows, ["main", "cell"]).where("group != group_x and (group = main or set_id > set_id_x) and (larger or larger_x)")
    # The first bound is the weaker one, but cheap.
    for most in (F.least("of_hub", "of_hub_x") + beside, of_hub + beside):
        meet = meet.where(close & ((100 + percent) * most >= percent * both))
    crowded = meet.select(F.least("set_id", "set_id_x").alias("a"), F.greatest("set_id", "set_id_x").alias("b")).distinct()
    return few, crowded, seen.where("similar and a != b").select("a", "b")


def _promising(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the counted pairs (a, b, shared) that can still be similar.

    What two sets share lies in both prefixes, or in the rest of the set whose
    prefix ends first; even if all of that rest were shared, it must suffice.
    """
    a, b = (sets.select(F.col("set_id").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in ("n_shingles", "need", "rest")]) for x in "ab")
    enough = F.col("shared") >= F.least("need_a", "need_b")
    most = F.col("shared") + F.greatest("rest_a", "rest_b")
    both = F.col("n_shingles_a") + F.col("n_shingles_b")
    close = 100 * F.least("n_shingles_a", "n_shingles_b") >= percent * F.greatest("n_shingles_a", "n_shingles_b")
    return pairs.join(a, "a").join(b, "b").where(enough & close & (most * (100 + percent) >= percent * both)).select("a", "b")


def similar_documents(documents: DataFrame) -> DataFrame:
    """Groups of documents that chains of similar pairs connect.

    Words are compared without regard to the case of A to Z. A text of fewer than
    five words is one shingle; one without words, or null, is linked with nothing.
    Repeated rows are documents with equal sets. An empty table gives no rows and
    other columns are ignored. Returns doc_id, n_shingles and component_id, the
    smallest ``doc_id`` that links lead to.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = saved(document_prefixes(documents, shingle_counts(documents)), "prefixes")
    sets = rows.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"),
        F.first("n_shingles").alias("n_shingles"),
        F.first("need").alias("need"),
        F.first(F.col("n_shingles") - F.size("prefix")).alias("rest"),
    )
    sets = saved(sets, "sets")
    same = Window.partitionBy("shingle")
    found = rows.select("set_id", F.explode("prefix").alias("shingle"))
    found = found.select("set_id", "shingle", F.min("set_id").over(same).alias("pivot"), F.max("set_id").over(same).alias("last"))
    shared = saved(found.where("pivot != last").select("set_id", "shingle", "pivot").distinct(), "shared")

    first = shared.where("set_id != pivot").groupBy(F.col("pivot").alias("a"), F.col("set_id").alias("b")).agg(F.count(F.lit(1)).alias("shared"))
    tried = saved(_promising(first, sets, PERCENT), "tried")
    ends = tried.select(F.col("a").alias("set_id")).union(tried.select("b"))
    links = saved(overlaps(tried, set_texts(ends, sets, documents)).where("similar").select("a", "b"), "links")
    groups = connected_components(links)

    # Pairs of one group need no further look.
    placed = shared.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left")
    placed = placed.select("set_id", "shingle", F.coalesce("component", "set_id").alias("group"))
    few, crowded, hub_links = unconnected_pairs(placed, sets, documents)
    rest = _promising(few, sets, PERCENT).union(crowded).distinct()
    rest = saved(rest.join(tried, ["a", "b"], "left_anti"), "tried")
    ends = rest.select(F.col("a").alias("set_id")).union(rest.select("b"))
    more = overlaps(rest, set_texts(ends, sets, documents)).where("similar").select("a", "b")
    more = saved(more.union(hub_links), "links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))
    groups = groups.withColumnRenamed("id", "set_id")
    placed = sets.select("set_id", "doc_id").join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    placed = placed.join(smallest, "component").select("set_id", "component_id")
    return rows.join(placed, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the group of similar documents that each belongs to."""
    from tarmac.llm.inputs import table

    return similar_documents(table(spark, data_dir, "documents"))
