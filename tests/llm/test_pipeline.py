import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import KEY


def test_rows_without_an_id_of_their_own_are_judged_one_by_one(spark, texts):
    prose = [t for _, t in texts[:6]]
    copy = prose[0] + " end"
    rows = [(None, prose[0]), (None, prose[1]), (7, prose[2]), (7, prose[3]), (2, copy), (None, "too short"), (9, prose[4])]
    docs = spark.createDataFrame([(i, t, "en", "s", k) for k, (i, t) in enumerate(rows)], f"doc_id long, text string, lang string, source string, {KEY} long")
    passed = corpus_pipeline.apply_rules(spark, docs, "")
    assert {r[KEY] for r in passed.collect()} == {0, 1, 2, 3, 4, 6}
    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert {r[KEY] for r in left.collect()} == {1, 2, 3, 4, 5, 6}
    assert left.columns == docs.columns


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_all_stages_on_odd_rows_with_clashing_columns(spark, texts, tmp_path):
    extra = ["score", "order", "part", "kept", "n_bytes", "n_words"]
    rows = [(i, t, "en", None if k % 9 else "s", len(t or ""), *[k] * len(extra)) for k, (i, t) in enumerate(texts)]
    names = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} long" for c in extra)
    docs = spark.createDataFrame(rows, names)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = docs.dropna(subset=["doc_id"]).dropDuplicates(["doc_id"])
    labels.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).write.parquet(str(tmp_path / "labels.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, str(tmp_path)).checkpoint()
        assert kept.drop(KEY).columns == docs.columns and 0 < kept.count() <= before.count()
        assert kept.filter("score <> `order`").count() == 0
    assert kept.filter("n_chars <> char_length(text)").count() == 0
    pieces = corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    assert {r.doc_id for r in pieces} == {r.doc_id for r in kept.collect()}
