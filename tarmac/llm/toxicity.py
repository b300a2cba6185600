"""Score documents for toxicity with a support vector machine on a string kernel.

The kernel compares words by the subsequences of three letters that they share
and discounts gaps, so an insult with letters inserted, dropped or spaced out
stays close to the plain one. The beginnings and ends of words are compared with a
few landmarks, the words and stems that labelled documents tie most to toxicity (a
Nyström approximation); so an insult is found with any ending, in any language
that the labels cover. A passage adds up what its words say, since one that only
resembles an insult proves little, and a document is as toxic as its worst passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.files import saved, slices
from tarmac.llm.tokens import forget_encoders

TRAINING_ROWS = 6_000  # documents of each label that the model is fitted on, at most
LANDMARKS = 32  # telling ones, and as many harmless ones
LEAST_TOLD = 1 / 30  # of what the most telling landmark tells
LEAST_RATIO = 3  # a landmark is so many times as common in toxic documents
PASSAGE = 512  # words; half of them also lie in the next passage
REPEATED = 3  # times that the same evidence counts in a passage
SHORTEST_STEM = 4
ROUNDS = 5
DECAY = 0.5  # of a letter that a shared subsequence spans
NEAR = 0.3  # below this similarity a word says nothing
_EXTRA = 2  # letters by which the compared end of a word is longer than the landmark
_MOST_WORDS = 600_000  # kept by a worker
_MISSING = 0.4  # share of a landmark's letters; a word that lacks more can't be near it
_MARKS = re.compile(r"[\W_]+")


def _codes(words: list[str], width: int) -> np.ndarray:
    """Words as rows of code points, 0 after their end."""
    return np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width)


def _letters(codes: np.ndarray) -> np.ndarray:
    """The set of letters of each word as bits."""
    bits = np.uint64(1) << (codes & 63).astype(np.uint64)
    return np.bitwise_or.reduce(np.where(codes > 0, bits, np.uint64(0)), axis=-1)


def subsequence_kernel(left: np.ndarray, right: np.ndarray, order: int = 3) -> np.ndarray:
    """Weighted number of common subsequences of ``order`` letters.

    ``left`` and ``right`` are code points (..., length) whose other dimensions
    broadcast. A shared subsequence weighs ``DECAY`` to the number of letters it
    spans in both words.
    """
    shape = np.broadcast_shapes(left.shape[:-1], right.shape[:-1])
    n, total = right.shape[-1], np.zeros(shape, np.float32)
    # at[i][b]: subsequences of i letters in what was read of `left` and the first b letters of `right`
    at = [np.ones((n + 1, *shape), np.float32)] + [np.zeros((n + 1, *shape), np.float32) for _ in range(order - 1)]
    for a in range(left.shape[-1]):
        letter = left[..., a]
        same = [((letter == right[..., b]) & (letter != 0)).astype(np.float32) * np.float32(DECAY**2) for b in range(n)]
        for b in range(n):
            total += same[b] * at[order - 1][b]
        for i in range(order - 1, 0, -1):
            run = np.zeros(shape, np.float32)
            at[i] *= np.float32(DECAY)
            for b in range(n):
                run = run * np.float32(DECAY) + same[b] * at[i - 1][b]
                at[i][b + 1] += run
    return total


@dataclass
class ToxicityModel:
    """Landmarks, the telling ones first, and the weights of a word's similarity to them."""

    landmarks: list[str]
    telling: int | None = None
    weights: np.ndarray | None = None
    bias: float = 0.0
    scale: tuple[float, float] = (1.0, 0.0)
    known: dict = field(default_factory=dict, repr=False)
    rows: list = field(default_factory=list, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"known": {}, "rows": []}

    def similarities(self, words: list[str], first: int | None = None) -> np.ndarray:
        """Squared kernel of each word's closer end and (of the ``first``) landmarks, 1 for equal ones."""
        marks, column = self.landmarks[:first], pa.array(words, pa.string())
        out = np.zeros((len(words), len(marks)), np.float32)
        for size in set(map(len, marks)):
            own, width = [i for i, m in enumerate(marks) if len(m) == size], size + _EXTRA
            codes = _codes([marks[i] for i in own], size)
            norm = np.sqrt(subsequence_kernel(codes, codes))
            # Few words begin or end in a way of their own.
            ends = pa.chunked_array([pc.utf8_slice_codeunits(column, 0, width), pc.utf8_slice_codeunits(column, -width)])
            ends = ends.combine_chunks().dictionary_encode()
            pieces = _codes(ends.dictionary.to_pylist(), width)
            close = np.zeros((len(pieces), len(own)), np.float32)
            letters = _letters(codes)
            lacking = np.bitwise_count(letters & ~_letters(pieces)[:, None])
            piece, mark = np.nonzero(lacking <= _MISSING * np.bitwise_count(letters))
            for part in np.array_split(np.arange(len(piece)), len(piece) // 16384 + 1):
                left, right = pieces[piece[part]], codes[mark[part]]
                own_norm = np.sqrt(subsequence_kernel(left, left))
                close[piece[part], mark[part]] = subsequence_kernel(left, right) / np.maximum(own_norm * norm[mark[part]], 1e-12)
            out[:, own] = close[ends.indices.to_numpy().reshape(2, -1)].max(axis=0) ** 2
        return out

    def _learn(self, tokens: list[str]) -> None:
        """Remember the place of each token's similarities (-1: near no telling one)."""
        if len(self.known) > _MOST_WORDS:
            self.known.clear()
            self.rows.clear()
        new = [t for t in tokens if t not in self.known]
        words = [_MARKS.sub("", t) for t in new]
        unique = list(dict.fromkeys(words))
        # Only what looks like a telling word, which few words do, is compared with the harmless ones.
        near = np.flatnonzero(self.similarities(unique, self.telling).max(axis=1, initial=0) >= NEAR)
        close = self.similarities([unique[i] for i in near])
        place = {unique[i]: len(self.rows) + n for n, i in enumerate(near)}
        self.rows.extend(np.where(close >= NEAR, close, 0))
        self.known.update((t, place.get(w, -1)) for t, w in zip(new, words, strict=True))

    def passages(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Passages with words near a landmark: their text's number and what their words' similarities add up to."""
        texts = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))
        texts = pc.replace_substring_regex(texts, r"[\t-\r]", " ")
        # Letters that are spaced out are one word.
        spaced = pc.match_substring_regex(texts, r"(^| )\pL \pL \pL \pL( |$)")
        if pc.any(spaced).as_py():
            joined = [_join_letters(t) if s else t for t, s in zip(texts.to_pylist(), spaced.to_pylist(), strict=True)]
            texts = pa.array(joined, pa.large_string())
        split = pc.split_pattern(texts, " ")
        tokens = pc.list_flatten(split).dictionary_encode()
        names = tokens.dictionary.to_pylist()
        self._learn(names)
        place = np.fromiter((self.known[t] for t in names), np.int64, len(names))[tokens.indices.to_numpy()]
        near = np.flatnonzero(place >= 0)
        sizes = pc.list_value_length(split).to_numpy()
        text = np.repeat(np.arange(len(texts)), sizes)[near]
        nth = near - (np.cumsum(sizes) - sizes)[text]
        half = PASSAGE // 2
        # Every word lies in the passage that begins in its half, and in the one before.
        own = np.concatenate([np.stack([text, nth // half + ahead]) for ahead in (0, 1)], axis=1)
        found, passage = np.unique(own, axis=1, return_inverse=True)
        said = np.zeros((found.shape[1], len(self.landmarks)))
        rows = np.array([self.rows[i] for i in place[near]], np.float64).reshape(-1, len(self.landmarks))
        np.add.at(said, passage, np.concatenate([rows, rows]))
        return found[0], np.minimum(said, REPEATED)

    def score(self, texts: pa.Array) -> np.ndarray:
        """The chance, from 0 to 1, that a text is labelled toxic."""
        worst = np.full(len(texts), self.bias)
        text, said = self.passages(texts)
        np.maximum.at(worst, text, said @ self.weights + self.bias)
        return 1 / (1 + np.exp(-(self.scale[0] * worst + self.scale[1])))


def _join_letters(text: str) -> str:
    """Runs of four or more single letters as one word."""
    out: list[str] = []
    run: list[str] = []
    for word in [*text.split(" "), ""]:
        if len(word) == 1 and word.isalpha():
            run.append(word)
            continue
        out.extend(["".join(run)] if len(run) > 3 else run)
        run = []
        out.append(word)
    return " ".join(out[:-1])


def choose_landmarks(labelled: DataFrame, most: int = LANDMARKS) -> tuple[list[str], list[str]]:
    """Words and stems to compare with: those that tell most about toxicity, and harmless words that look like them.

    A stem stands for all words that begin with it, and is taken where it tells more
    than each of them. The harmless words are the most frequent of their kind.
    """
    clean = F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " ")
    words = labelled.select("toxic", F.explode(F.array_distinct(F.split(clean, " "))).alias("word")).where("length(word) between 3 and 24")
    n = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    bad, good = max(1, n.get(1, 0)), max(1, n.get(0, 0))
    counts = saved(words.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")), "words")
    told = F.col("bad") * F.ln((F.col("bad") + 0.5) / (bad + 1) / ((F.col("good") + 0.5) / (good + 1)))
    lengths = F.sequence(F.least(F.length("word"), F.lit(SHORTEST_STEM)), F.length("word"))
    stems = counts.select("bad", "good", "word", F.explode(lengths).alias("length")).groupBy(F.expr("left(word, length)").alias("stem"))
    stems = stems.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).where("bad >= 3").select("stem", "bad", "good", told.alias("told"))
    telling: list[str] = []
    # The longest of equally telling stems comes first; the shorter and longer ones say the same.
    common = (F.col("bad") + 0.5) / (bad + 1) >= LEAST_RATIO * (F.col("good") + 0.5) / (good + 1)
    ranked = stems.where(common).select("stem", "told").orderBy(F.desc("told"), F.desc(F.length("stem")), "stem").limit(100 * most).collect()
    for stem, tells in ranked:
        related = any(stem.startswith(t) or t.startswith(stem) for t in telling)
        if not related and len(telling) < most and tells >= LEAST_TOLD * ranked[0]["told"]:
            telling.append(stem)
    if not telling:
        return [], []
    model = ToxicityModel(telling)

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = model.similarities(batch["word"].to_pylist()).max(axis=1)
            yield batch.filter(pa.array(close >= NEAR))

    begins = F.lit(False)
    for stem in telling:
        begins |= F.col("word").startswith(stem)
    harmless = counts.where((F.col("good") > 0) & (told <= 0) & ~begins).select("word", "good").mapInArrow(alike, "word string, good long")
    return telling, [r["word"] for r in harmless.orderBy(F.desc("good"), "word").limit(most).collect()]


def _fit_machine(rows: np.ndarray, labels: np.ndarray, strength: float = 1e-3) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss, both labels weighing alike (Newton steps)."""
    sign = np.where(labels == 1, 1.0, -1.0)
    share = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (labels == 0).sum()))
    rows = np.column_stack([rows, np.ones(len(rows))])
    keep = np.diag(np.append(np.full(rows.shape[1] - 1, strength), 1e-9))
    weights = np.zeros(rows.shape[1])
    for step in range(50):
        inside = (sign * (rows @ weights) < 1) * share
        new = np.linalg.solve((rows * inside[:, None]).T @ rows + keep, rows.T @ (inside * sign))
        if np.allclose(new, weights, atol=1e-9):
            break
        weights = (weights + new) / 2 if step > 25 else new
    return weights[:-1], float(weights[-1])


def _fit_scale(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into chances (logistic, by Newton steps)."""
    x, at = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (p - labels) + 1e-3 * at
        at = at - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
    return float(at[0]), float(at[1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit the model on labelled documents, at most ``rows`` of each label.

    ``labels`` has doc_id and toxic (0 or 1; other values are left out). Each
    document trains with its worst passage, which the model of the round before
    picks: first the one with most telling words, then whatever is taken for
    toxic by mistake. Without toxic examples every text scores 0.
    """
    chosen = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    parts = [chosen.where(F.col("toxic") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for v in (0, 1)]
    labelled = saved(documents.select("doc_id", "text").join(F.broadcast(parts[0].union(parts[1])), "doc_id").select("text", "toxic"), "labelled")
    telling, harmless = choose_landmarks(labelled)
    if not telling:
        return ToxicityModel([" "], None, np.zeros(1), -30.0)
    landmarks = telling + harmless
    first = np.append(np.ones(len(telling)), np.zeros(len(harmless)))
    model = ToxicityModel(landmarks, len(telling), first)

    def worst_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        for batch in slices(batches, "text"):
            text, said = model.passages(batch["text"])
            worst = np.zeros((batch.num_rows, len(landmarks)), np.float32)
            order = np.argsort(said @ model.weights, kind="stable")
            worst[text[order]] = said[order]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(list(worst), pa.list_(pa.float32()))], ["toxic", "near"])

    # The Nyström map makes inner products of words follow the kernel.
    values, vectors = np.linalg.eigh(model.similarities(landmarks).astype(np.float64))
    mapping = vectors / np.sqrt(np.maximum(values, 1e-3))
    seen, labels_seen = np.zeros((0, len(landmarks))), np.zeros(0, np.int64)
    for step in range(ROUNDS):
        # At most 2 * rows short vectors: of each document its worst passage by the model so far.
        sample = labelled.mapInArrow(worst_passages, "toxic int, near array<float>").toArrow()
        near = np.array(sample["near"].combine_chunks().flatten(), np.float64).reshape(-1, len(landmarks))
        toxic = sample["toxic"].to_numpy()
        order = np.lexsort((*near.T, toxic))
        near, toxic = near[order], toxic[order]
        if step == ROUNDS - 1:
            break
        seen, labels_seen = np.concatenate([seen, near]), np.concatenate([labels_seen, toxic])
        weights, model.bias = _fit_machine(seen @ mapping, labels_seen)
        model.weights = mapping @ weights
    model.scale = _fit_scale(near @ model.weights + model.bias, toxic)
    return model


def score_documents(documents: DataFrame, model: ToxicityModel, out: str = "score") -> DataFrame:
    """All columns of ``documents`` and the toxicity of ``text`` as ``out``; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts):
        forget_encoders()
        held = texts.fillna("")
        sizes = held.str.len().cumsum() // (4 << 20)
        scores = [model.score(pa.array(part, pa.string())) for _, part in held.groupby(sizes)]
        return texts.__class__(np.concatenate([np.zeros(0), *scores]))

    return documents.withColumn(out, score("text"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: a third of them by the checksum of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their toxicity, learnt from the labels that aren't held out."""
    from tarmac.llm.inputs import table

    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = fit_toxicity(documents, labels.where(~held_out(F.col("doc_id"))))
    scored = score_documents(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
