"""From raw documents to packed training sequences.

Each stage takes (spark, docs, location) and returns a DataFrame, which ``run`` writes and
reads again as the next stage's docs.  All stages but the last return the columns of
``documents``, extra ones included, whatever their names.

An empty table stays one.  Rows that repeat a doc_id are each judged by their own text, so
equal rows share their fate until near duplicates leave one of them.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm.packing import pack_documents
from tallyboard.llm.quality import keep_good_documents
from tallyboard.llm.repeats import remove_repeats
from tallyboard.llm.similar import similar_documents, with_set_ids
from tallyboard.llm.staging import staged
from tallyboard.llm.tokens import tokenizer_json
from tallyboard.llm.toxicity import score_documents


def on_texts(stage):
    """Give a stage doc_id and text, with the other columns in a struct, so that their names
    never meet those the stage adds.  It returns these columns again."""

    @functools.wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
        others = [c for c in docs.columns if c not in ("doc_id", "text")]
        packed = F.struct(*(F.col(f"`{c}`") for c in others)) if others else F.lit(None)
        done = stage(spark, docs.select("doc_id", "text", packed.alias("others")), location)
        return done.select(*(F.col("others")[c].alias(c) if c in others else F.col(c) for c in docs.columns))

    return run


@on_texts
def quality_rules(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that a quality rule rejects; null, empty and very short texts are."""
    return keep_good_documents(docs)


@on_texts
def toxicity(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, by a model learned from labels.  A
    null or empty text is not toxic."""
    labels = spark.read.parquet(f"{location}/labels.parquet")
    return score_documents(docs, labels).where("toxicity < 0.5")


@on_texts
def near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group that shares 80 percent of
    its five-word shingles, and one of rows that are repeated.  Texts that share a doc_id are
    judged each on its own.  A text without words is like no other."""
    found = similar_documents(docs, percent=80, size=5)
    copies = found.where("doc_id != component_id OR set_id != component_set").select("doc_id", "set_id").distinct()
    kept = with_set_ids(docs, size=5).join(copies, ["doc_id", "set_id"], "left_anti")
    return kept.dropDuplicates(["doc_id", "set_id"])


@on_texts
def cut_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return remove_repeats(docs).withColumn("text", text)


def repeated_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Cut runs of 13 words and more that an earlier document has; other texts, null and empty
    ones included, stay as they are.  n_chars becomes the length of what is left."""
    return cut_passages(spark, docs, location).withColumn("n_chars", F.length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Pack what is left into sequences of 2,048 tokens.  A null or empty text is only its end
    token."""
    return pack_documents(docs, tokenizer_json("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxicity),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the documents of a location; returns the packed pieces."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, location), name.replace(" ", "-"))
    return docs
