"""Mine phrases whose words keep company: they occur together more often than apart.

Texts become numbers of their frequent words once. Phrases then grow by a word at
a time. A trie of the frequent phrases so far is broadcast, in eight bytes a phrase; numpy
moves the states of all text positions through it, level by level. Where a state
stands on a frequent phrase and a frequent word follows, the two are a candidate:
no longer phrase can be frequent unless its beginning is. Each task counts its
candidates, and Spark sums the counts.

Candidates are read off the texts, as far more pairs of frequent words could be
formed than ever occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.files import saved, slices
from tarmac.llm.letters import letter_table, translate

LONGEST = 5
MOST_PHRASES = 1_000_000  # in a trie; a pass over the words serves so many
_WORDS_AT_ONCE = 1 << 19
_ROWS_AT_ONCE = 1 << 16
_BREAKS = ".,;:!?\n\v\f\r"
_PIECES = letter_table("\t", _BREAKS)
_WORDS = letter_table("\t" + _BREAKS)


def _pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words one after another (some empty), and the number of the piece that each lies in."""
    # A piece may go on only within its text.
    pieces = pc.list_flatten(pc.split_pattern(translate(texts, _PIECES), "\n"))
    words = pc.split_pattern(pieces, " ")
    return pc.list_flatten(words), np.repeat(np.arange(len(pieces)), pc.list_value_length(words).to_numpy())


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    for batch in slices(batches, "text", 1 << 21):
        for lang in batch["lang"].unique().to_pylist():
            yield lang, batch["text"].filter(pc.equal(batch["lang"], lang))


def word_counts(documents: DataFrame) -> DataFrame:
    """How often each word occurs in the texts of each language: lang, word, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _by_language(batches):
            found = pc.value_counts(pc.list_flatten(pc.split_pattern(translate(texts, _WORDS), " ")))
            found = found.filter(pc.not_equal(found.field("values"), ""))
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(found)), found.field("values").cast(pa.string()), found.field("counts")], ["lang", "word", "n"]
            )

    return documents.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


class Trie:
    """A trie of phrases, given as rows of word numbers from 1, in eight bytes a phrase.

    The state of a single word is its number. ``edges`` holds each longer phrase as
    the state of its beginning and its last word, in ascending order; its place there,
    after the single words, is its own state.
    """

    def __init__(self, phrases: list[np.ndarray], n_words: int):
        self.n_words, self.edges = n_words, np.zeros(0, np.int64)
        for rows in phrases:  # of two words, of three and so on, so that all states of a length follow the shorter ones'
            states = rows[:, 0].astype(np.int64)
            for depth in range(1, rows.shape[1] - 1):
                states = self.step(states, rows[:, depth])
            self.edges = np.concatenate([self.edges, np.unique(states << 32 | rows[:, -1])])

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The states that ``words`` lead to, 0 where no phrase goes on."""
        if not len(self.edges):
            return np.zeros(len(states), np.int64)
        edges = states.astype(np.int64) << 32 | words
        at = np.minimum(np.searchsorted(self.edges, edges), len(self.edges) - 1)
        return np.where((states > 0) & (words > 0) & (self.edges[at] == edges), at + self.n_words + 1, 0)


def numbered_words(documents: DataFrame, words: dict[str, pa.Array]) -> DataFrame:
    """The texts as numbers of their frequent words, with 0 for what no phrase can hold: lang, ids (32-bit)."""
    known = documents.sparkSession.sparkContext.broadcast(words)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _by_language(batches):
            if lang not in known.value:
                continue
            found, piece = _pieces(texts)
            found = found.dictionary_encode()
            codes = pc.fill_null(pc.index_in(found.dictionary, known.value[lang]), -1).to_numpy() + 1
            codes = np.where(pc.equal(found.dictionary, "").to_numpy(zero_copy_only=False), -1, codes)[found.indices.to_numpy()]
            ids = np.zeros(len(codes) + (piece[-1] + 1 if len(piece) else 0), np.int32)
            ids[np.arange(len(codes)) + piece] = codes
            ids = ids[ids >= 0]
            ids = ids[(ids > 0) | (np.concatenate([[1], ids[:-1]]) > 0)]
            yield pa.RecordBatch.from_pydict({"lang": [lang], "ids": pa.array([ids.tobytes()], pa.binary())})

    return saved(documents.mapInArrow(number, "lang string, ids binary"), "numbered")


def longer_phrases(numbered: DataFrame, tries: dict[str, Trie], length: int, least: int) -> DataFrame:
    """Phrases of ``length`` words that start with one of the tries' and occur ``least`` times: lang, phrase, a."""
    held = numbered.sparkSession.sparkContext.broadcast(tries)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[np.ndarray]] = {}

        def candidates(lang: str) -> Iterator[pa.RecordBatch]:
            ids = np.concatenate([*waiting.pop(lang), np.zeros(length, np.int32)])
            at = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
            states = ids[at]
            for depth in range(1, length - 1):
                states = held.value[lang].step(states, ids[at + depth])
                at, states = at[states > 0], states[states > 0]
            last = ids[at + length - 1]
            at, key = at[last > 0], states[last > 0].astype(np.int64) << 32 | last[last > 0]
            _, first, n = np.unique(key, return_index=True, return_counts=True)
            for row in range(0, len(n), _ROWS_AT_ONCE):
                rows = slice(row, row + _ROWS_AT_ONCE)
                phrases = ids[at[first[rows]][:, None] + np.arange(length)].astype(">i4").tobytes()
                phrases = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * length), len(n[rows]), [None, pa.py_buffer(phrases)])
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(phrases)), phrases.cast(pa.binary()), pa.array(n[rows], pa.int64())], ["lang", "phrase", "a"])

        for batch in batches:
            for lang, ids in zip(batch["lang"].to_pylist(), batch["ids"], strict=True):
                if lang in held.value:
                    waiting.setdefault(lang, []).extend([np.frombuffer(ids.as_buffer(), np.int32), np.zeros(1, np.int32)])
                    if sum(map(len, waiting[lang])) > _WORDS_AT_ONCE:
                        yield from candidates(lang)
        for lang in list(waiting):
            yield from candidates(lang)

    counted = numbered.mapInArrow(count, "lang string, phrase binary, a long")
    return counted.groupBy("lang", "phrase").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def _rows(phrases: pa.ChunkedArray, length: int) -> np.ndarray:
    """The word numbers of phrases of ``length`` words, a row each."""
    fixed = phrases.combine_chunks().cast(pa.binary(4 * length))
    data = np.frombuffer(fixed.buffers()[1], ">i4") if len(fixed) else np.zeros(0, ">i4")
    return data[length * fixed.offset :][: length * len(fixed)].reshape(-1, length)


def _tries(phrases: DataFrame, words: dict[str, pa.Array], longest: int, part: int, parts: int) -> dict[str, Trie]:
    """Tries of one of ``parts`` shares of the phrases, which are dealt by their first word."""
    chosen = phrases.where(F.pmod(F.xxhash64("lang", F.substring("phrase", 1, 4)), F.lit(parts)) == part)
    rows, tries = chosen.select("lang", "phrase").toArrow(), {}
    for lang in rows["lang"].unique().to_pylist():
        own = rows["phrase"].filter(pc.equal(rows["lang"], lang))
        sizes = pc.binary_length(own)
        levels = [_rows(own.filter(pc.equal(sizes, 4 * n)), n) for n in range(2, longest + 1)]
        tries[lang] = Trie(levels, len(words[lang]))
    return tries


def _single_words(frequent: DataFrame, words: dict[str, pa.Array]) -> DataFrame:
    """The frequent words as phrases of one word: lang, phrase, a."""
    known = frequent.sparkSession.sparkContext.broadcast(words)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                own = batch.filter(pc.equal(batch["lang"], lang))
                numbers = pc.index_in(own["word"].cast(pa.large_string()), known.value[lang]).to_numpy() + 1
                phrases = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4), len(own), [None, pa.py_buffer(numbers.astype(">i4").tobytes())])
                yield pa.RecordBatch.from_arrays([own["lang"], phrases.cast(pa.binary()), own["n"]], ["lang", "phrase", "a"])

    return saved(frequent.mapInArrow(number, "lang string, phrase binary, a long"), "phrases")


def frequent_phrases(documents: DataFrame, counts: DataFrame, least: int) -> tuple[DataFrame, dict[str, pa.Array]]:
    """Phrases of one to five words that occur ``least`` times, and the frequent words of each language.

    Returns rows of lang, phrase (the words' numbers, four bytes each) and a (its count).
    """
    # Words that occur so often are at most one in ``least`` of all words, and far fewer in real texts.
    frequent = counts.where(F.col("n") >= least)
    rows = frequent.select("lang", "word").toArrow()
    words = {lang: rows["word"].filter(pc.equal(rows["lang"], lang)).combine_chunks().cast(pa.large_string()) for lang in rows["lang"].unique().to_pylist()}
    del rows
    found = _single_words(frequent, words)
    numbered, longer = numbered_words(documents, words), None
    for length in range(2, LONGEST + 1):
        parts = 1 if longer is None else -(-longer.count() // MOST_PHRASES)
        for part in range(parts):
            tries = {lang: None for lang in words} if longer is None else _tries(longer, words, length - 1, part, parts)
            new = saved(longer_phrases(numbered, tries, length, least), "phrases")
            found, longer = found.union(new), new if longer is None else longer.union(new)
    return found, words


def _spelled(phrases: DataFrame, words: dict[str, pa.Array]) -> DataFrame:
    """The phrases in words, with their other columns."""
    known = phrases.sparkSession.sparkContext.broadcast(words)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                own = batch.filter(pc.equal(batch["lang"], lang))
                numbers = np.frombuffer(b"".join(own["phrase"].to_pylist()), ">i4").astype(np.int64) - 1
                ends = np.concatenate([[0], np.cumsum(pc.binary_length(own["phrase"]).to_numpy() // 4)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), known.value[lang].take(pa.array(numbers)).cast(pa.string()))
                yield own.set_column(own.schema.get_field_index("phrase"), "phrase", pc.binary_join(lists, " "))

    types = [f"{name} {'string' if name == 'phrase' else kind}" for name, kind in phrases.dtypes]
    return phrases.mapInArrow(spell, ", ".join(types))


def mine_phrases(documents: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to five words of each language by how much their parts attract each other.

    Letters A to Z are lower-cased. A phrase lies within a piece, which ends at one
    of ``.,;:!?`` or a line break. Its score is 1000 * a * n / (l * r), rounded down: a
    counts the phrase, n all words of the language, l and r the two parts of the
    cut with the lowest score. Phrases that occur fewer than ``least`` times, or only
    within one longer phrase, are left out.

    A null text counts as empty, a null language as ``und``. Repeated rows count as
    often as they occur, other columns are ignored, and an empty table gives no rows.
    Returns lang, rank (from 1), phrase, a, l, r, n and score.
    """
    documents = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = saved(word_counts(documents), "word_counts")
    phrases, words = frequent_phrases(documents, counts, least)
    size = F.length("phrase")
    cut = phrases.where(size > 4).select("*", F.explode(F.sequence(F.lit(1), F.expr("length(phrase) div 4 - 1"))).alias("k"))
    cut = cut.withColumns({"left": F.expr("substring(phrase, 1, 4 * k)"), "right": F.expr("substring(phrase, 4 * k + 1)")})
    for side, count in (("left", "l"), ("right", "r")):
        cut = cut.join(phrases.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    cut = cut.join(counts.groupBy("lang").agg(F.sum("n").alias("n")), "lang")
    # Products of counts may pass 64 bits.
    score = F.expr("(cast(1000 * a as decimal(19, 0)) * cast(n as decimal(18, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    lowest = cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # A phrase within a longer one as frequent is also within one that is a single word longer.
    longer = phrases.where(size > 8)
    inner = [longer.select("lang", part.alias("phrase"), "a") for part in (F.expr("substring(phrase, 5)"), F.expr("substring(phrase, 1, length(phrase) - 4)"))]
    own = lowest.join(inner[0].union(inner[1]), ["lang", "phrase", "a"], "left_anti")
    own = _spelled(own.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"), words)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading phrases of all documents, by language."""
    from tarmac.llm.inputs import table

    return mine_phrases(table(spark, data_dir, "documents"))
