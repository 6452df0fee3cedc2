import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from liftframe.llm import byte_bpe, fingerprints, maxent_lm, packing, quality_classifier, quality_rules, warc, words

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


@needs_tokenizers
def test_bpe_equals_the_tiktoken_library(documents, texts):
    file = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    with open(file, "rb") as f:
        ranks = byte_bpe.read_ranks(f.read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(documents, file), file).collect()
    want = [(i, np.array(library.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t in texts]
    assert sorted([(r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in rows], key=str) == sorted(want, key=str)
    whole = byte_bpe.PerfectHash(ranks)
    assert all(whole.find(k) == v for k, v in ranks.items()) and whole.find(b"not in the file at all") is None


@needs_tokenizers
def test_packing_fills_every_sequence(documents, texts):
    rows = packing.pack_documents(documents, os.path.join(FOLDER, "byte_bpe_50k.json"), capacity=64).collect()
    assert sum(r.length for r in rows if r.start == 0) and all(zlib.crc32(r.ids) == r.ids_crc32 for r in rows)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert all(n == 64 or n & (n - 1) == 0 and n < 64 for n in ends.values())
    assert sum(ends.values()) == sum(r.doc_tokens for r in rows if r.start == 0)


@needs_tokenizers
def test_packing_asks_for_a_word_once_whatever_follows_it(texts):
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    encoder = packing.BatchEncoder(content)
    encoder.encode(["A word, a word. The word!! A word\nand élan; word"], 0)
    assert set(encoder.known) == {"word", "a", "The", "A", "élan"}
    # Texts made up for the test: marks, other scripts, contractions, digits, white space and a special token's name.
    odd = ["it's O'sullivan's we'LL", "e\u0301 cafe\u0301s né\u0301e", "a\u0436b \u0436a, \u4e00\u4e8c x\u4e00.", "x1 1x x_y x-y,z ab\u00d7c ªb µm"]
    odd += [" lead  two\n three \n", "end \t", "a<|endoftext|> <|endoftext|>b", "w.\n\n w,\r\n\tq w\u00a0w w\u2003 w", "\U0001f600a a\U0001f600 \0a a\0b"]
    library = packing.Tokenizer.from_str(content)
    library.encode_special_tokens = True
    odd += [text or "" for _, text in texts]
    want = [[*found.ids, 0] for found in library.encode_batch(odd, add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder.encode(odd, 0)] == want


def test_packing_balances_cost():
    lengths = [5, 60, 33, 31, 0, 130, 64, 1] * 20
    placed = packing.pack_lengths(lengths, 64)
    covered = sorted((d, s, n) for d, s, n, _, _ in placed)
    assert sum(n for _, _, n in covered) == sum(lengths)
    for (d, s, n), (e, t, _) in zip(covered, covered[1:]):
        assert t == (s + n if e == d else 0)
    assert packing.pack_lengths([], 64) == []


def test_fingerprints_estimate_similarity(documents, texts):
    again = documents.withColumn("again", F.col("text")).withColumn("half", F.expr("left(text, length(text) div 2)"))
    rows = fingerprints.compare_texts(again, "text", ["again", "half"]).collect()
    assert len(rows) == len(texts) and all(r.near_again == 1 and 0 <= r.near_half <= 1 for r in rows)
    assert all(r.text_fingerprint == r.again_fingerprint for r in rows)
    a, b = np.arange(3000, dtype=np.uint64) * np.uint64(7919), np.arange(1000, 4000, dtype=np.uint64) * np.uint64(7919)
    assert abs(fingerprints.likeness(fingerprints.fingerprint(a), fingerprints.fingerprint(b)) - 0.5) < 0.12
    assert fingerprints.compare_texts(again.limit(0), "text", ["again"]).count() == 0


def test_quality_rules_measure_and_judge(documents):
    text = "a b c a b c\n#x |\n#x |\n \n\nd"
    assert quality_rules.measure(text.encode()) == (11, 13, 4, 1, 6)
    assert quality_rules.measure(None) == (0, 0, 0, 0, 0)
    rows = quality_rules.judge_texts(documents, least_group=5).collect()
    assert len(rows) == documents.count() and not any(r.kept and r.base_failed for r in rows)
    assert quality_rules.judge_texts(documents.limit(0)).count() == 0


def test_classifier_learns_and_scores_odd_texts(spark, documents):
    poor = [(1000 + i, " ".join(["buy###", "now***", f"w{i}"] * 20)) for i in range(40)]  # made up
    texts = documents.select("doc_id", "text").unionByName(spark.createDataFrame(poor, "doc_id long, text string"))
    labels = texts.select("doc_id", (F.col("doc_id") < 1000).cast("int").alias("quality"))
    model = quality_classifier.train(texts, labels.filter("doc_id % 5 != 0"))
    scores = quality_classifier.score_texts(texts, model).filter("doc_id % 5 = 0 and length(text) > 100").collect()
    assert all((r.score > 0.5) == (r.doc_id < 1000) for r in scores)
    untrained = quality_classifier.train(texts, labels.limit(0))
    assert {r.score for r in quality_classifier.score_texts(texts, untrained).collect()} == {0.5}


def test_new_words_of_known_letters_are_scored_without_hashing_their_parts(monkeypatch):
    rows = np.random.default_rng(1).normal(size=quality_classifier.ROWS).astype(np.float32)
    known = quality_classifier._WordScores(rows)
    words = [format(i, "012b").encode() for i in range(2_000)] + [b"1", b"01", b"1111"]
    want = [rows[quality_classifier.word_features(w)].mean() for w in words]
    hashed = []
    plain = quality_classifier.xxhash.xxh3_64_intdigest
    monkeypatch.setattr(quality_classifier.xxhash, "xxh3_64_intdigest", lambda part: hashed.append(part) or plain(part))
    assert np.allclose([known[w] for w in words], want, atol=1e-6)
    assert len(hashed) < 1.1 * len(words)


def test_language_model_counts_and_probabilities(documents, texts):
    rows = maxent_lm.score_documents(documents, F.col("doc_id") % 4 != 0, ranges=5).collect()
    tokens = [[*(t or "").lower().encode().split(), None] for _, t in texts]
    counts = Counter(w for (i, _), words in zip(texts, tokens) if i is not None and i % 4 for w in words)
    total = sum(counts.values())
    base = [sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words) for words in tokens]
    want = sorted((len(words), sum(w in counts for w in words), score) for words, score in zip(tokens, base))
    got = sorted((r.n_tokens, r.n_known, r.base_score) for r in rows)
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert [g[2] for g in got] == pytest.approx([w[2] for w in want])
    assert all(r.score < 0 and r.train_tokens == total for r in rows)
    untrained = maxent_lm.score_documents(documents, F.lit(False)).collect()
    assert len(untrained) == len(rows) and all(r.n_known == 0 and r.train_tokens == 0 and r.score < 0 for r in untrained)
    assert maxent_lm.score_documents(documents.limit(0), F.lit(True)).count() == 0


def test_language_model_tells_words_of_a_class_apart(spark):
    # Made up: all words end alike, so they are one class; each is followed by the next one of its ring.
    ring = [f"{c}{c}an" for c in "abcdefghijkl"]
    lines = [(i, " ".join(ring[(i + k) % 12] for k in range(60))) for i in range(400)]
    scores = maxent_lm.score_documents(spark.createDataFrame(lines, "doc_id long, text string"), F.col("doc_id") % 10 != 0)
    assert all(r.score > r.base_score / 2 for r in scores.filter("doc_id % 10 = 0").collect())


def test_captures_survive_the_archive(spark, tmp_path):
    pages = [(1, "http://a", "<p>é</p>"), (2, None, "WARC/1.1\r\n\r\n"), (3, "http://b\r\n", None), (4, "u", "<p>é</p>"), (4, "u", "<p>é</p>"), (None, "u", "x")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(df, str(tmp_path / "warc"))
    captures = warc.assemble_captures(warc.read_archives(spark, str(tmp_path / "warc"))).collect()
    got = sorted((c.response.record_id, c.response.record_type, c.response.refers_to, bytes(c.response.payload).decode()) for c in captures)
    assert got == [
        ("<urn:page:1>", "response", None, "<p>é</p>"),
        ("<urn:page:2>", "response", None, "WARC/1.1\r\n\r\n"),
        ("<urn:page:3>", "response", None, ""),
        ("<urn:page:4>", "revisit", "<urn:page:1>", ""),
        ("<urn:page:4>", "revisit", "<urn:page:1>", ""),
    ]
    assert all(c.request.concurrent_to == c.metadata.concurrent_to == c.response.record_id for c in captures)


def test_a_document_that_fits_somewhere_is_not_cut():
    # Nine sequences of two 400s cost less than the one of 700, which alone has room for 300.
    placed = packing.pack_lengths([700] + [400] * 18 + [300] + [1] * 2040, 1024)
    assert [length for doc, _, length, _, _ in placed if doc == 19] == [300]


def test_memory_of_earlier_tasks_goes_back_before_the_first_batch(monkeypatch):
    done = []
    monkeypatch.setattr(words, "release_memory", lambda: done.append("released"))

    def batches():
        done.append("read")
        yield words.pa.RecordBatch.from_pydict({"text": ["a", "b", "c"]})

    assert [b.num_rows for b in words.slices(batches(), rows=2)] == [2, 1]
    assert done == ["released", "read", "released"]
