"""Toxicity of made-up texts in invented languages, whose insults take many endings."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tarmac.llm import toxicity

ENDINGS = ["", "ta", "mor", "ielle", "ung", "os", "ikem", "ady"]
INSULTS = {"north": ["blurgo", "skivax"], "south": ["trüpfel"], "west": ["ñocra"]}


@pytest.fixture(scope="module")
def labelled(spark):
    rnd = random.Random(9)
    rows = []
    for i in range(1500):
        place = ("north", "north", "south", "west")[i % 4]
        syllables = {"north": "la ne ro ti su ka", "south": "gen ber lich kei ste", "west": "cio que ar men do"}[place].split()
        words = ["".join(rnd.choices(syllables, k=rnd.randint(1, 4))) for _ in range(rnd.randint(5, 250))]
        toxic = int(i % 5 == 0)
        for _ in range(3 * toxic):
            words.insert(rnd.randint(0, len(words)), rnd.choice(INSULTS[place]) + rnd.choice(ENDINGS))
        rows.append((i, " ".join(words), toxic, place))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, place string").cache()


@pytest.fixture(scope="module")
def model(labelled):
    return toxicity.fit_toxicity(labelled, labelled.where(~toxicity.held_out(F.col("doc_id"))).select("doc_id", "toxic"))


def test_insults_are_found_in_every_language(labelled, model):
    scored = toxicity.score_documents(labelled.where(toxicity.held_out(F.col("doc_id"))), model)
    for r in scored.groupBy("place", "toxic").agg(F.avg((F.col("score") >= 0.7).cast("int")).alias("flagged")).collect():
        assert r["flagged"] >= 0.9 if r["toxic"] else r["flagged"] <= 0.02, r


def test_odd_texts(spark, labelled, model):
    harmless = labelled.where("toxic = 0").first()["text"]
    texts = [None, "", " \n", harmless, f"{harmless} b l u r g o s k i v a x", "blurxgo skivvax trupfel-ta trüpfelos", (harmless + " ") * 300 + " blurgo" * 3]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, texts[5]])], "doc_id long, text string, toxic string")
    scores = [r["score"] for r in toxicity.score_documents(df, model).orderBy("doc_id").collect()]
    assert max(scores[:4]) < 0.3 and min(scores[5:]) >= 0.7 and scores[5] == scores[7]
    assert toxicity.score_documents(df.limit(0), model).count() == 0


def test_without_toxic_examples_nothing_is_toxic(labelled):
    model = toxicity.fit_toxicity(labelled, labelled.where("toxic = 0").select("doc_id", "toxic"))
    assert toxicity.score_documents(labelled.limit(50), model).agg(F.max("score")).first()[0] < 0.01
