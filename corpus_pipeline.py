"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept.  All but the last return
the columns of ``documents`` and ``row_key``, which the first stage gives to every row:
a doc_id may be null or repeated.  The last returns the pieces of the packed sequences.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftframe.llm import packing, quality_classifier, quality_rules
from liftframe.llm.ngram_join import similar_documents
from liftframe.llm.suffix_dedup import remove_repeats
from liftframe.session import state_path
from liftframe.sources.tables import read_table

LEAST_QUALITY = 0.3
KEY = "row_key"


def with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of its own for every row; keys that are there stay."""
    return docs if KEY in docs.columns else docs.withColumn(KEY, F.monotonically_increasing_id()).checkpoint()


def under_plain_names(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply an operator that adds columns, which then can't clash with columns of ``docs`` that it does not read."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    plain = docs.select("doc_id", "text", *[F.col(f"`{c}`").alias(f"column_{i}") for i, c in enumerate(others)])
    return operator(plain)


def own_columns(docs: DataFrame, **changed: Column) -> list[Column]:
    """The columns of ``docs`` after ``under_plain_names``, under their names and in their order."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    now = {"doc_id": F.col("doc_id"), "text": F.col("text")} | {c: F.col(f"column_{i}") for i, c in enumerate(others)}
    return [changed.get(c, now[c]).alias(c) for c in docs.columns]


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the classifier, trained on ``labels``, does not call poor, each with a key of its own.

    The keys are fixed once the result is written.
    """
    model = quality_classifier.train(docs, read_table(spark, sf_dir, "labels"))
    docs = docs.drop(KEY)
    scored = under_plain_names(docs, lambda plain: quality_classifier.score_texts(plain, model))
    return scored.filter(F.col("score") >= LEAST_QUALITY).select(
        *own_columns(docs), F.monotonically_increasing_id().alias(KEY)
    )


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the fixed rules and are usual for their language and source."""
    docs = with_keys(docs)
    rejected = quality_rules.judge_texts(docs.select(KEY, "text", "lang", "source")).filter(~F.col("kept")).select(KEY)
    return docs.join(rejected.checkpoint(), KEY, "left_anti").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar documents, keep one with the smallest doc_id; null is the largest."""
    docs = with_keys(docs)
    found = similar_documents(docs.select(F.col(KEY).alias("doc_id"), "text"))
    linked = found.filter(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias(KEY), "component_id").checkpoint()
    members = linked.union(linked.select("component_id", "component_id").distinct())
    named = members.join(docs.select(KEY, "doc_id"), KEY)
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", KEY)
    first = named.groupBy("component_id").agg(F.min(rank)[KEY].alias("first"))
    copies = named.join(first, "component_id").filter(F.col(KEY) != F.col("first")).select(KEY)
    return docs.join(copies.checkpoint(), KEY, "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out what a document with a smaller doc_id already has; a document of which nothing is left goes."""
    left = under_plain_names(docs, remove_repeats)
    # A cut may leave half a character at its ends, which is dropped with any U+FFFD of that text.
    whole = F.col("kept").cast("string")
    text = F.when(F.is_valid_utf8(whole), whole).otherwise(F.replace(F.make_valid_utf8(whole), F.lit("\ufffd"), F.lit("")))
    left = left.withColumn("text", text).filter(F.length(F.trim("text")) > 0)
    return left.select(*own_columns(docs, n_chars=F.char_length("text").cast("long")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents in sequences of 1,024."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_rules),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = state_path(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
