"""The corpus jobs against plain Python over small tables with odd rows (all texts are made up for the tests)."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tarmac.llm import exact_dedup, line_dedup, mixing, ngram_join, packing, substring_dedup, token_blocks, toxicity, vector_links, warc
from tarmac.llm.components import connected_components
from tarmac.llm.words import run_hashes, word_hashes
from tarmac.session import fresh_dir
from tarmac.sources.tables import BatchLog

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, shared int"


def _texts() -> list[str | None]:
    rnd = random.Random(4)
    words = ["".join(rnd.choices("abcdefgh", k=rnd.randint(1, 7))) for _ in range(400)]
    passage = " ".join(rnd.choices(words, k=60))
    texts: list[str | None] = [None, "", " \n\t ", "one", "One", "one two three", passage]
    for _ in range(40):
        lines = [" ".join(rnd.choices(words, k=rnd.randint(1, 30))) for _ in range(rnd.randint(1, 6))]
        texts.append("\n".join(lines))
    texts += [f"{passage}\n{t}" for t in texts[10:14]] + texts[10:20]
    texts += [t.replace(" ", "  ", 1) + " end" for t in texts[20:28]] + [" ".join(rnd.choices(words, k=30_000))]
    return texts


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None, ("b", "a", None)[i % 3], len(t or ""), "x", 1) for i, t in enumerate(texts)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def _groups(n: int, linked) -> list[int]:
    label = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_components(spark):
    edges = [(9, 8), (8, 7), (7, 1), (4, 4), (5, 6), (6, 5), (30, 20), (20, 9)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {1: 1, 7: 1, 8: 1, 9: 1, 20: 1, 30: 1, 5: 5, 6: 5}


def test_similar_documents(documents, nothing, texts):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()})
    label = _groups(len(sets), lambda i, j: sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]))
    assert _rows(ngram_join.similar_documents(documents)) == sorted(((i, len(s), label[i]) for i, s in enumerate(sets)), key=repr)
    assert ngram_join.similar_documents(nothing).count() == 0


def test_crowds_of_similar_documents(spark):
    """Many copies with more or fewer changes, some of which are similar only to each other (made up for the test)."""
    rnd = random.Random(8)
    base, changed = [f"w{i}" for i in range(120)], []
    for n in range(90):
        copy = list(changed[-1] if n % 9 == 8 else base)
        for _ in range(n % 9 % 8):
            copy[rnd.randrange(120)] = f"x{rnd.randrange(10**6)}"
        changed.append(copy[: 120 - n % 5 * 8])
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in changed]
    label = _groups(len(sets), lambda i, j: 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]))
    assert 5 < len(set(label)) < 80
    documents = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(changed)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in ngram_join.similar_documents(documents).collect()}
    assert found == dict(enumerate(label))


def test_changes_in_different_places_make_no_pairs(spark, monkeypatch):
    """240 copies of a text, each with words of its own in other places (made up for the test)."""
    rnd = random.Random(3)
    texts, form_pairs, formed = [], ngram_join.unconnected_pairs, []
    for n in range(240):
        copy = [f"w{i}" for i in range(150)]
        for place in rnd.sample(range(5, 140), n % 3 + 2):
            copy[place] = f"x{n}_{place}"
        texts.append(" ".join(copy[: 150 - n % 7]))

    def count_pairs(*args):
        *pairs, links = form_pairs(*args)
        formed.extend(p.count() for p in pairs)
        return *pairs, links

    monkeypatch.setattr(ngram_join, "unconnected_pairs", count_pairs)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert ngram_join.similar_documents(documents).select("component_id").distinct().count() == 73
    assert 0 < sum(formed) < 10 * len(texts)


def test_prefix_grows_where_shingles_are_common():
    assert ngram_join.choose_prefix(np.zeros(100)) == (26, 1)
    length, need = ngram_join.choose_prefix(np.full(100, 1000.0))
    assert need > 1 and length == 25 + need


def test_repeated_passages(documents, nothing, texts):
    first, expected = {}, []
    for i, t in enumerate(texts):
        w = (t or "").split()
        gone = [False] * len(w)
        for a in range(len(w) - 12):
            if first.setdefault(tuple(w[a : a + 13]), i) < i:
                gone[a : a + 13] = [True] * 13
        kept = " ".join(x for x, g in zip(w, gone, strict=True) if not g)
        expected.append((i, len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    assert _rows(substring_dedup.remove_repeated_passages(documents)) == sorted(expected, key=repr)
    assert substring_dedup.remove_repeated_passages(nothing).count() == 0


def test_frequent_anchors_are_split(spark):
    rnd = random.Random(8)
    other = lambda n=8: " ".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    # The phrase with the smallest hash is the anchor of all windows around it.
    phrase = min((other(5) for _ in range(5000)), key=lambda x: run_hashes(word_hashes(pa.array([x]))[0], 5)[0])
    texts = [f"{other()} {phrase} {other()}" for _ in range(300)] + ["a " * 60, "a " * 50 + "b"]
    texts += [f"{t} end" for t in texts[:20]]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    stretches = substring_dedup.grouped_stretches(documents, substring_dedup.document_anchors(documents), most=25)
    sizes = stretches.groupBy("anchor", "further").agg(F.countDistinct("words").alias("n"))
    assert sizes.agg(F.max("n")).first()[0] <= 25 and stretches.where("further != 0").count() > 300
    split = substring_dedup.remove_repeated_passages(documents, most_stretches=25)
    assert _rows(split) == _rows(substring_dedup.remove_repeated_passages(documents))
    assert split.where("n_removed > 0").count() >= 21


def test_repeated_lines(spark, nothing):
    rows = [(1, "a b c d\nx\n\ny z"), (2, "x\ny z\nnew\na b c d"), (3, "x\n\ny z\na b c d"), (4, None), (5, ""), (6, "x\nother")]
    found = line_dedup.delete_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_words=3)
    assert _rows(found) == [(1, rows[0][1], 0), (2, "new", 3), (3, "", 4), (4, None, 0), (5, "", 0), (6, "x\nother", 0)]
    assert line_dedup.delete_repeated_lines(nothing).count() == 0


@pytest.mark.parametrize("min_words", [4, 6])
def test_repeated_lines_go_to_the_last_line_of_a_run(spark, min_words):
    rnd = random.Random(min_words)
    known = ["a b c d", "The End", "x", "y z", "one two three", "", "", "k l m n o p q"]
    texts = ["a b c d\n\nThe End"] * 2 + ["\n".join(rnd.choices(known, k=rnd.randint(1, 9))) for _ in range(40)]
    lines = [(i, at, x) for i, t in enumerate(texts) for at, x in enumerate(t.split("\n")) if x]
    seen, gone = set(), defaultdict(set)
    for a, (doc, first, _) in enumerate(lines):
        runs = [lines[a:b] for b in range(a + 1, len(lines) + 1) if lines[b - 1][0] == doc]
        runs = [(tuple(x for *_, x in run), run[-1][1]) for run in runs if sum(len(x.split()) for *_, x in run) >= min_words]
        for run, last in runs:
            if run in seen:
                gone[doc].update(range(first, last + 1))
        seen.update(run for run, _ in runs)
    expected = [(i, "\n".join(x for at, x in enumerate(t.split("\n")) if at not in gone[i]), len(gone[i])) for i, t in enumerate(texts)]
    found = line_dedup.delete_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), min_words)
    assert _rows(found) == sorted(expected, key=repr)
    assert expected[1][1] == ""


def test_exact_copies_over_two_runs_and_with_clashing_digests(spark, documents, texts):
    base = fresh_dir(spark, "test")
    log = BatchLog(spark, f"{base}/groups")
    short = lambda text: F.substring(F.sha2(text, 256), 1, 1)  # so that different texts clash
    for part in (documents.where("doc_id % 2 = 1"), documents.where("doc_id % 2 = 0")):
        part.write.mode("append").parquet(f"{base}/in")
        stream = spark.readStream.schema(documents.schema).parquet(f"{base}/in")
        exact_dedup.start_copy_groups(stream, log, f"{base}/checkpoint", short).awaitTermination()
    members = defaultdict(list)
    for i, t in enumerate(texts):
        members[" ".join(("|" + (t or "") + "|").split())].append(i)
    expected = [(i, m[0], len(m), i == m[0]) for m in members.values() for i in m]
    found = exact_dedup.resolve_copies(documents, exact_dedup.current_groups(log), short)
    assert _rows(found, "doc_id", "keep_id", "group_size", "kept") == sorted(expected, key=repr)


def test_archives_keep_every_payload(spark):
    long, other = "WARC/1.1\r\n\r\n é" * 100, "y" * 1000
    pages = [(1, "http://a/\r\nX: 1", long), (5, None, long), (3, "u", long), (-2, "u", None), (7, "u", "x"), (8, "u", "x"), (None, "u", other), (9, "u", other)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    records = warc.read_archives(warc.write_archives(warc.mark_revisits(df), fresh_dir(spark, "warc")))
    assert {r["page_id"]: bytes(r["payload"]).decode() for r in records.where("record_type = 'response'").collect()} == {5: long, -2: "", 7: "x", 8: "x", None: other, 9: other}
    found = {r[0]: tuple(r[1:]) for r in warc.resolve_revisits(records).collect()}
    sha = hashlib.sha1(long.encode()).hexdigest()
    assert found[1] == found[3] == (len(long.encode()), sha, "revisit", 5)
    assert found[5] == (len(long.encode()), sha, "response", None)


def test_token_blocks_round_trip():
    rnd = np.random.default_rng(2)
    ids = np.concatenate([rnd.integers(0, 9, 5000), rnd.integers(0, 1 << 32, 5000), np.full(3000, 7), rnd.zipf(1.3, 1336) % 50_000])
    words, sizes = token_blocks.pack(ids.astype(np.uint32))
    assert (token_blocks.unpack(words, np.cumsum(sizes) - sizes) == ids).all()


def test_token_files_and_packing(spark, documents, nothing, texts):
    from tokenizers import Tokenizer

    tokenizer, at, expected = Tokenizer.from_file(_tokenizer("word_bpe_49k.json")), 0, []
    for i, t in enumerate(texts):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((i, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    files = token_blocks.write_token_files(documents, _tokenizer("word_bpe_49k.json"), 2, fresh_dir(spark, "tokens"))
    assert _rows(token_blocks.read_token_index(files)) == sorted(expected, key=repr)

    rows = packing.pack_documents(documents, _tokenizer("byte_bpe_50k.json"), capacity=256).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert {r["doc_id"] for r in rows} == set(range(len(texts)))
    assert len(sequences) <= 1.02 * sum(r["length"] for r in rows) / 256 + 1
    assert packing.pack_documents(nothing, _tokenizer("byte_bpe_50k.json")).count() == 0


def test_mix_meets_its_targets(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["s1", "s2", "é", None]), rnd.randint(0, 200)) for i in range(3000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    targets = mixing.source_targets(sizes)
    found = mixing.take_documents(sizes, targets).collect()
    assert sorted(map(tuple, mixing.take_documents(sizes, targets).collect()), key=repr) == sorted(map(tuple, found), key=repr)
    taken = defaultdict(int)
    for r in found:
        assert 0 <= r["copies"] <= 2
        taken[r["source"]] += r["copies"] * r["size"]
    for source, size, target in targets.collect():
        assert target <= 2 * size and abs(taken[source] - target) < 0.01 * target


def test_linked_vectors_are_found(spark):
    rnd = np.random.default_rng(1)
    base = rnd.normal(size=(300, 16))
    near = base[:150] + rnd.normal(size=(150, 16)) * 0.05
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, near, base[:20]]).astype(np.float32))]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [1.0]), (1004, [None] * 16), (1005, [])]
    found = {r["vec_id"]: r for r in vector_links.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    got = np.array([found[i]["n_links"] for i in range(len(rows))])
    assert (got <= links).all() and got.sum() >= 0.9 * links.sum()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, _ in odd)


def test_toxicity_on_held_out_labels(spark, sf001):
    documents, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.fit_toxicity(documents, labels.where(~toxicity.held_out(F.col("doc_id"))))
    scored = toxicity.score_documents(documents, model).join(labels, "doc_id").where(toxicity.held_out(F.col("doc_id"))).toPandas()
    assert ((scored["score"] >= 0) & (scored["score"] <= 1)).all()
    assert (scored[scored["toxic"] == 0]["score"] >= 0.7).mean() < 0.03
    assert scored[scored["toxic"] == 1]["score"].mean() > 3 * scored[scored["toxic"] == 0]["score"].mean()
