"""Delete later copies of runs of lines that repeat across a corpus.

Every line becomes the rank of its text among all repeated lines, and a corpus
the sequence of those ranks. Prefix doubling sorts its suffixes: from the ranks
of runs of n lines follow those of 2n, as pairs of ranks one run apart. Lines
that occur once drop out at the start, since no repeated run holds them.

Suffixes that agree in their first lines form an interval of the sorted suffixes.
A run counts as a copy when it has enough words. Two kinds of runs together cover
every maximal repeat from its first line to its last: the shortest that starts at
a line, and the shortest of two lines or more that ends at one. (What the run from
the start of a repeat doesn't reach has enough words before it in the repeat.) All
but the first of equal runs in the order of the corpus are deleted. No such run has
more lines than the words it needs, so doubling stops there.

Only DataFrame functions are used, so the work stays in Spark's own operators.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.files import saved
from tarmac.llm.text import word_count
from tarmac.operators.numbering import number_rows

_DOC = ["doc", "digest"]


def _ranked(runs: DataFrame, key: list[str]) -> DataFrame:
    """The rows whose ``key`` occurs more than once, with its rank in sorted order in place of it."""
    repeated = runs.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*key)
    return runs.join(number_rows(repeated, key, "place"), key).drop(*key).withColumnRenamed("place", "rank")


def _ahead(column: str, n: int) -> Column:
    """The value ``n`` lines further on in the document, if no line up to there dropped out."""
    order = Window.partitionBy(*_DOC).orderBy("at")
    return F.when(F.lead("at", n).over(order) == F.col("at") + n, F.lead(column, n).over(order))


def corpus_lines(documents: DataFrame, most_words: int) -> DataFrame:
    """Lines that aren't blank: doc, digest (of the whole text), at, line (its number with blank ones), hashes and words."""
    lines = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line"), F.trim(x).alias("text")))
    lines = F.filter(lines, lambda x: x["text"] != "")
    rows = documents.select(F.col("doc_id").alias("doc"), F.xxhash64("text").alias("digest"), F.posexplode(lines).alias("at", "x"))
    words = F.least(word_count(F.col("x.text")), F.lit(most_words)).cast("int")
    return rows.select(*_DOC, "at", "x.line", words.alias("words"), F.xxhash64("x.text").alias("hash_1"), F.hash("x.text").alias("hash_2"))


def later_copies(documents: DataFrame, min_words: int) -> DataFrame:
    """Runs of lines that occurred before: doc, digest, line and last (numbers of the run's lines)."""
    rows = _ranked(saved(corpus_lines(documents, min_words), "lines"), ["hash_1", "hash_2"])
    rows = rows.dropDuplicates([*_DOC, "at"])
    # From each line, runs of `length` lines and more, up to the longest that is the shortest to end where it does.
    words, rest, length = F.col("words"), F.lit(0), F.when(F.col("words") >= min_words, 1)
    lasts = [F.when(words >= min_words, F.col("line"))]
    for n in range(1, min_words + (min_words == 1)):
        before, words, rest = words, words + _ahead("words", n), rest + _ahead("words", n)
        length = F.coalesce(length, F.when(words >= min_words, n + 1))
        wanted = (words >= min_words) & (F.lit(n == 1) | (before < min_words) | (rest < min_words))
        lasts.append(F.when(wanted, _ahead("line", n)))
    rows = saved(rows.select(*_DOC, "at", "line", "rank", length.alias("length"), F.array_compact(F.array(*lasts)).alias("lasts")), "runs")

    runs, size, most = [], 1, max(2, min_words)
    while True:
        # A run of up to twice the size is known by the ranks of its first and of its last `size` lines.
        ends = [
            F.struct(F.lit(n).alias("length"), _ahead("rank", n - size).alias("end"), F.get("lasts", n - F.col("length")).alias("last"))
            for n in range(size, min(2 * size, most + 1))
        ]
        found = rows.select(*_DOC, "at", "line", "rank", F.array(*ends).alias("ends"))
        runs.append(found.select(*_DOC, "at", "line", "rank", F.inline("ends")).where("end is not null and last is not null"))
        if 2 * size > most:
            break
        pairs = rows.withColumn("next", _ahead("rank", size)).where("next is not null")
        rows = saved(_ranked(pairs.withColumnRenamed("rank", "begin"), ["begin", "next"]), "runs")
        size *= 2
    found = reduce(DataFrame.unionByName, runs)
    place, interval = F.struct(*_DOC, "at"), ["length", "rank", "end"]
    first = found.groupBy(*interval).agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return found.join(first, interval).where(place > F.col("first")).select(*_DOC, "line", "last")


def delete_repeated_lines(documents: DataFrame, min_words: int = 4) -> DataFrame:
    """Documents without the later copies of repeated runs of ``min_words`` words or more.

    Documents are ordered by ``doc_id``, null first. Lines are equal apart from
    spaces around them; blank lines count for nothing, but go with a run around
    them. Rows with the same id and text keep the same lines. A null text stays
    null, a text of copies only becomes empty, and an empty table gives no rows.
    All columns are kept, ``n_chars`` follows the new text, and ``lines_removed``
    is added.
    """
    removed = later_copies(documents.select("doc_id", "text"), min_words)
    removed = removed.select(*[F.col(c).alias(f"__{c}") for c in _DOC], F.explode(F.sequence("line", "last")).alias("__line"))
    removed = removed.groupBy("__doc", "__digest").agg(F.collect_set("__line").alias("__removed"))
    same = F.col("doc_id").eqNullSafe(F.col("__doc")) & (F.xxhash64("text") == F.col("__digest"))
    left = F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("__removed", i))
    text = F.when(F.col("__removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    changed = documents.join(removed, same, "left").withColumns({"text": text, "lines_removed": F.coalesce(F.size("__removed"), F.lit(0))})
    if "n_chars" in documents.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return changed.select(*documents.columns, "lines_removed")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without later copies of repeated lines."""
    from tarmac.llm.inputs import table

    return delete_repeated_lines(table(spark, data_dir, "documents"))
