"""Airport importance in the route network: a damped random-walk (PageRank) score.

Edges are routes weighted by their number of clean legs, aggregated on the
cluster. The score vector has one entry per airport, a bound fixed by the
airport network rather than by the data volume, so each power iteration
broadcasts it (after checking its size) to the edge table and aggregates the
contributions by destination. Lineage is cut with a reliable checkpoint every
few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.cleaning import clean_lines
from tarmac.session import checkpoint_dir
from tarmac.sources.ontime import read_raw_lines

# The score vector is broadcast up to this many nodes.
MAX_BROADCAST_NODES = 5_000_000


def route_edges(legs: DataFrame) -> DataFrame:
    """Weighted directed edges (src, dst, weight) from leg rows."""
    return legs.groupBy(
        F.col("ORIGIN_AIRPORT_ID").alias("src"), F.col("DEST_AIRPORT_ID").alias("dst")
    ).agg(F.count(F.lit(1)).cast("double").alias("weight"))


def pagerank(
    edges: DataFrame,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_iterations: int = 300,
    check_every: int = 5,
) -> DataFrame:
    """Scores (node, score) solving score = (1-d)/N + d * (walk along weights + dangling mass / N).

    Iterates until the L1 change over a check interval is below ``tolerance``.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    edges = edges.checkpoint(eager=True)
    nodes = (
        edges.select(F.col("src").alias("node"))
        .union(edges.select(F.col("dst").alias("node")))
        .distinct()
        .checkpoint(eager=True)
    )
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("score", F.lit(None).cast("double"))
    # Beyond the bound the score vector is joined to the edges with a shuffle.
    small = n <= MAX_BROADCAST_NODES
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    transitions = (
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("weight") / F.col("out")).alias("p"))
        .checkpoint(eager=True)
    )
    # The teleport term and the mass of dangling nodes reach all nodes alike, so
    # they only scale the scores: leave the latter out, and divide by the sum at the end.
    start = (1 - damping) / n
    scores = nodes.select("node", F.lit(start).alias("score"))
    for _ in range(0, max_iterations, check_every):
        previous = scores
        for _ in range(check_every):
            spread = F.broadcast(scores) if small else scores
            walk = (
                transitions.join(spread, transitions["src"] == spread["node"])
                .groupBy("dst")
                .agg(F.sum(F.col("p") * F.col("score")).alias("inflow"))
            )
            scores = nodes.join(walk, nodes["node"] == walk["dst"], "left").select(
                "node", (F.lit(damping) * F.coalesce("inflow", F.lit(0.0)) + F.lit(start)).alias("score")
            )
        scores = scores.checkpoint(eager=True)
        change, total = (
            scores.join(previous.withColumnRenamed("score", "old"), "node")
            .agg(F.sum(F.abs(F.col("score") - F.col("old"))), F.sum("score"))
            .first()
        )
        if change < tolerance * total:
            return scores.select("node", (F.col("score") / F.lit(total)).alias("score"))
    raise RuntimeError(f"the scores still changed by {change} after {max_iterations} iterations")


def airport_hub_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank score of every airport of the clean legs' route network."""
    legs = clean_lines(read_raw_lines(spark, data_dir))
    scores = pagerank(route_edges(legs))
    return scores.select(F.col("node").cast("int").alias("airport_id"), "score")
