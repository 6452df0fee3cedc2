"""Corpus jobs over a dataset folder: each applies one operator to its whole table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftframe.llm import byte_bpe, packing, quality_classifier, quality_rules, warc
from liftframe.llm.collocations import mine_collocations
from liftframe.llm.maxent_lm import score_documents
from liftframe.llm.ngram_join import similar_documents
from liftframe.llm.passage_dedup import shared_passages
from liftframe.llm.personal_data import KINDS, find_personal_data
from liftframe.llm.quality_classifier import held_out
from liftframe.llm.suffix_dedup import remove_repeats
from liftframe.session import state_path
from liftframe.sources.tables import read_table


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ngram_join(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the size of its shingle set and its group of similar documents."""
    return similar_documents(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per piece of a document, its place in the packed training sequences."""
    file = _tokenizer_file("byte_bpe_50k.json", tokenizers)
    return packing.pack_documents(read_table(spark, folder, "documents"), file, with_ids=False)


def bpe_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document, its number of tokens, and digests of its ids and of the text decoded from them."""
    file = _tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers)
    encoded = byte_bpe.encode_texts(read_table(spark, folder, "documents"), file)
    return byte_bpe.digests(byte_bpe.decode_ids(encoded, file))


def _page_id(record_id: str) -> Column:
    return F.nullif(F.regexp_extract(record_id, r"(-?\d+)>$", 1), F.lit("")).cast("long")


def warc_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, read them back, and describe each capture."""
    archive = state_path(spark, f"warc-{uuid.uuid4().hex}")
    warc.write_archives(read_table(spark, folder, "pages"), archive)
    captures = warc.assemble_captures(warc.read_archives(spark, archive))
    length = F.regexp_extract(F.col("metadata.payload").cast("string"), r"payload-length: (\d+)", 1).cast("long")
    return captures.select(
        _page_id("response.record_id").alias("page_id"),
        F.when(F.col("response.record_type") == "revisit", length)
        .otherwise(F.col("response.payload_bytes"))
        .alias("payload_bytes"),
        F.substring_index("response.payload_digest", ":", -1).alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        _page_id("response.refers_to").alias("refers_to"),
    )


def adaptive_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its text measures, whether fixed rules reject it, and whether it is kept."""
    judged = quality_rules.judge_texts(read_table(spark, folder, "documents"))
    names = [part.split()[0] for part in quality_rules.MEASURES.split(", ")]
    return judged.select("doc_id", *names, "kept")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the probability that it is of good quality; a fifth of the labels is held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").filter(~held_out("doc_id", 5))
    model = quality_classifier.train(documents, labels)
    return quality_classifier.score_texts(documents, model).select(
        "doc_id",
        held_out("doc_id", 5).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def exact_repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it repeats documents with smaller ids, and a digest of the rest."""
    left = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document and passage that it shares with others, the cluster and the document that keeps it."""
    return shared_passages(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its log10 probability under a model of nine tenths of the documents."""
    documents = read_table(spark, folder, "documents")
    scores = score_documents(documents, ~held_out("doc_id", 10))
    return scores.select("doc_id", held_out("doc_id", 10).alias("held_out"), *scores.columns[1:])


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Per language, the 2,000 phrases whose words belong together most."""
    return mine_collocations(read_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much personal data of each kind patterns find, and all spans as ``kind:start:end``."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_personal_data(read_table(spark, folder, "documents"))
    written = F.filter("spans", lambda s: s["by_pattern"])
    return found.select(
        "doc_id",
        *[F.size(F.filter(written, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(written).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
