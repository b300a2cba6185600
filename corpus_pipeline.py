"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before left and returns them with
the same columns; the last returns the places of their pieces in the sequences.
Between stages the documents are written to shared storage, so a stage can be
repeated without the ones before it.

A null text counts as empty and a null source as a source of its own. Repeated rows
are one document from the stage of near copies on; documents without an id are told
apart by their text. An empty table gives no rows, and further columns are kept up
to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.files import saved
from tarmac.llm.inputs import table, tokenizer_file
from tarmac.llm.line_dedup import delete_repeated_lines
from tarmac.llm.mixing import mix_sources
from tarmac.llm.ngram_join import similar_documents
from tarmac.llm.packing import pack_documents
from tarmac.llm.toxicity import fit_toxicity, held_out, score_documents

TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.7 for toxicity."""
    labels = table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    return score_documents(docs, fit_toxicity(docs, labels), "__score").where(F.col("__score") < TOXIC).drop("__score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without later copies of lines."""
    return delete_repeated_lines(docs).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones, that with the smallest id, and one of repeated rows."""
    groups = similar_documents(docs)
    kept = docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    # Usually there are no repeated ids, and no text needs to be shuffled.
    repeated = docs.groupBy("doc_id").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; those without words are left out."""
    # Ids may be missing, so the text takes part in the key.
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", "text"))
    copies = mix_sources(keyed.select(F.col("__key").alias("doc_id"), "source", "text")).where("copies > 0 and size > 0")
    copies = copies.select(F.col("doc_id").alias("__key"), F.col("copies").alias("__copies"))
    repeated = keyed.join(copies, "__key").withColumn("__nth", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int"))))
    return repeated.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "pipeline", name.replace(" ", "_"))
    return docs
