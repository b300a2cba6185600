"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.files import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id that each id of ``edges`` (a, b) can reach: id, component.

    Every round links each id's larger neighbours, then its smaller ones, to the
    smallest id among them, until nothing changes. Neighbours are never gathered
    in one place: a minimum per id is joined back to the edges. Ids without an
    edge, or with edges to themselves only, are not in the result.
    """
    pairs = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    pairs, before = saved(pairs, "edges"), None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        large = saved(large, "edges")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        small = small.select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        links = large.groupBy("u").agg(F.min("v").alias("v"))
        pairs = saved(small.unionByName(links).where("u != v").distinct(), "edges")
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    nodes = pairs.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return nodes.unionByName(pairs.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
