"""Mix sources to target weights by whole documents.

Each source has a target number of words. A source that must give more words
than it has gives certain whole copies of every document first; what is left of
its target is sampled. Documents are ranked by random odds divided by their
inclusion odds (Pareto order sampling), and the first ones that fill the target
are taken. Ranks are cut into 65,536 fixed ranges, so that only the range where a
source's target ends is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.files import saved
from tarmac.llm.text import word_count
from tarmac.operators.numbering import number_rows

RANGES = 1 << 16


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), total: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words each source should give, from its ``source`` and ``size`` rows.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``total`` times all words. None gives more than ``most`` times its own words;
    what it can't give is shared by the others, by weight. Returns source,
    source_size and target.
    """
    if total > most:
        raise ValueError("the sources can't give that many words")
    summed = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.pmod(F.col("place"), F.lit(len(weights))).cast("int")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1)
    sources = number_rows(summed, [F.col("source").isNull(), F.col("source")], "place", 0)
    sources = saved(sources.select("source", "source_size", weight.alias("weight")), "sources")
    whole = sources.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, F.lit(False)
    while True:
        given = sources.agg(F.sum(F.when(full, F.col("source_size") * most)), F.sum(F.when(~full, F.col("weight")))).first()
        now = (whole * total - (given[0] or 0)) / given[1] if given[1] else share
        if now <= share:
            break
        share, full = now, F.col("weight") * now >= F.col("source_size") * most
    return sources.select("source", "source_size", F.when(full, F.col("source_size") * most).otherwise(F.col("weight") * share).alias("target"))


def take_documents(sizes: DataFrame, targets: DataFrame, seed: int = 17) -> DataFrame:
    """How many copies of each document the mix takes.

    ``sizes`` has doc_id, source, size and, if documents of a source should differ
    in their chance, ``preference`` (times the usual inclusion odds; null: 1). The
    last document that would pass the target is left out, and the one whose size
    fits the gap best is taken instead. The same rows give the same sample.
    """
    if "preference" not in sizes.columns:
        sizes = sizes.withColumn("preference", F.lit(1.0))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumns({"certain": F.floor(ratio), "chance": ratio - F.floor(ratio)})
    targets = targets.withColumn("rest", F.col("target") - F.col("certain") * F.col("source_size")).withColumnRenamed("source", "__source")
    chance = F.least(F.greatest(F.col("chance"), F.lit(1e-9)), F.lit(1 - 1e-9))
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    odds = draw / (1 - draw) / (chance / (1 - chance) * F.greatest(F.coalesce("preference", F.lit(1.0)), F.lit(1e-9)))
    ranked = sizes.join(targets, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    ranked = ranked.withColumn("rank", odds / (1 + odds)).withColumn("range", F.floor(F.col("rank") * RANGES))
    key = F.coalesce(F.concat(F.lit("s"), "source"), F.lit(""))
    ranked = saved(ranked.withColumn("key", key), "ranked")

    upto = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranked.groupBy("key", "range").agg(F.sum("size").alias("words"), F.first("rest").alias("limit"))
    ranges = ranges.withColumn("before", F.coalesce(F.sum("words").over(upto), F.lit(0)))
    ends = ranges.where("before < limit").groupBy("key").agg(
        F.max("range").alias("last"), F.max_by("before", "range").alias("before")
    )
    ranked = ranked.join(ends, "key", "left")
    within = Window.partitionBy("key").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    edge = ranked.where("range = last").withColumn("taken", F.col("before") + F.sum("size").over(within) <= F.col("rest"))
    others = ranked.where("last is null or range != last").withColumn("taken", F.coalesce(F.col("range") < F.col("last"), F.lit(False)))
    chosen = saved(others.unionByName(edge), "chosen")

    gaps = chosen.groupBy("key").agg((F.first("rest") - F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0))).alias("gap"))
    left = chosen.where("not taken and size > 0").join(gaps, "key").where("size < 2 * gap")
    fit = left.groupBy("key").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "rank", "doc_id")).getField("doc_id").alias("fit"))
    taken = F.col("taken") | F.coalesce(F.col("doc_id") == F.col("fit"), F.lit(False))
    return chosen.join(fit, "key", "left").select(
        "doc_id", "source", "size", "source_size", "target", (F.col("certain") + taken.cast("long")).alias("copies")
    )


def mix_sources(documents: DataFrame) -> DataFrame:
    """Mix documents to the default weights.

    A null or empty text has no words and is taken only with certain copies; null
    is a source of its own; an empty table gives no rows. Returns doc_id, size,
    source_size, target (of the source), taken (words the mix takes), source and
    copies.
    """
    sizes = saved(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    mixed = take_documents(sizes, source_targets(sizes))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the words that the mix takes of them."""
    from tarmac.llm.inputs import table

    return mix_sources(table(spark, data_dir, "documents"))
