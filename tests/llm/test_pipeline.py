"""The corpus pipeline over small made-up tables with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tarmac.llm.exact_dedup import exact_copies
from tarmac.session import fresh_dir

SCHEMA = "doc_id long, text string, lang string, source string, extra int"


def _rows():
    rnd = random.Random(3)
    rows = [(i, " ".join(str(rnd.randint(0, 9999)) for _ in range(60)), "en", ("a", None)[i % 2], i) for i in range(40)]
    rows += [(100 + i, f"{rows[i][1]} more", "en", "b", 0) for i in range(5)]
    rows += [(None, f"no id {rnd.random()} here at all {i}", None, "a", 0) for i in range(3)]
    return rows + rows[:6] + [rows[-1], (200, None, None, None, None), (201, "", "en", "a", 1), (202, " \n", "en", "a", 1)]


@pytest.fixture(scope="module")
def folder(spark):
    path = fresh_dir(spark, "test")
    spark.createDataFrame(_rows(), SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(0, 0)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_clean_documents_once(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_near_copies(spark, docs, folder)
    assert kept.columns == docs.columns
    ids = sorted((r["doc_id"] for r in kept.collect() if r["doc_id"] is not None))
    assert ids == [*range(40), 200, 201, 202] and kept.where("doc_id is null").count() == 3
    mixed = corpus_pipeline.mix(spark, kept, folder)
    assert mixed.columns == docs.columns and mixed.groupBy("doc_id", "text").count().where("count > 2").isEmpty()
    assert sorted(mixed.collect(), key=repr) == sorted(corpus_pipeline.mix(spark, kept, folder).collect(), key=repr)


def test_run(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert found.where("doc_id is null").count() > 0 and found.where("doc_id between 100 and 104").isEmpty()
    empty = fresh_dir(spark, "test")
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0


def test_exact_copies_read_only_their_own_table(spark, folder):
    path = fresh_dir(spark, "test")
    spark.createDataFrame([(5, "same"), (6, "same")], "doc_id long, text string").coalesce(1).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, "same")], "doc_id long, text string").write.parquet(f"{path}/documents.parquet.old")
    assert sorted(r[:4] for r in exact_copies(spark, path).collect()) == [(5, 5, 2, True), (6, 5, 2, False)]
