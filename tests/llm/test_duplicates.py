import collections
import pickle
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from liftframe.llm import components, passage_dedup
from liftframe.llm.components import connected_components, roots
from liftframe.llm.id_filter import id_filter, may_have
from liftframe.llm.ngram_join import common_cells, similar_documents
from liftframe.llm.passage_dedup import Shingles, links_in_lists, shared_passages
from liftframe.llm.postings import block_pairs
from liftframe.llm.suffix_dedup import IndexFamily, covered, remove_repeats
from liftframe.llm.words import shingle_set, word_hashes


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1001), (5, 5), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "src long, dst long").repartition(7)).collect()}
    assert got == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000}
    assert roots(np.array([3, 1]), np.array([1, 0]), 5).tolist() == [0, 0, 2, 0, 4]


def test_only_links_between_stars_take_further_passes(spark, monkeypatch):
    # 2,000 pairs, and two chains whose ends are in other tasks than their middles.
    links = [(10 * i, 10 * i + 1) for i in range(100, 2100)] + [(i, i + 1) for i in range(40)] + [(i, i + 1) for i in range(50, 90)]
    passed = []
    stars = components._stars
    monkeypatch.setattr(components, "_stars", lambda rows, larger_only: passed.append(rows.count()) or stars(rows, larger_only))
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "src long, dst long").repartition(7)).collect()}
    pairs = {10 * i + k: 10 * i for i in range(100, 2100) for k in (0, 1)}
    assert got == pairs | {i: 0 for i in range(41)} | {i: 50 for i in range(50, 91)}
    assert max(passed, default=0) <= 80


def brute_groups(texts, percent=75):
    sets = [shingles(t) for _, t in texts]
    top = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                top = [top[j] if t == top[i] else t for t in top] if top[i] != top[j] else top
    low = collections.defaultdict(list)
    for t, (doc, _) in zip(top, texts):
        low[t].append(doc)
    rows = [(doc, len(s), min((d for d in low[t] if d is not None), default=None)) for t, s, (doc, _) in zip(top, sets, texts)]
    return sorted(rows, key=str)


def test_similar_documents_equal_all_pairs(documents, texts):
    want = brute_groups(texts)
    for blocks in ({}, {"block_nodes": 2, "block_shingles": 300}):
        got = [tuple(r) for r in similar_documents(documents, **blocks).collect()]
        assert sorted(got, key=str) == want
    assert similar_documents(documents.limit(0)).count() == 0


def test_index_family_keeps_few_levels():
    family = IndexFamily()
    for i in range(64):
        family.add(np.arange(i * 10, i * 10 + 10, dtype=np.uint64))
    assert len(family.levels) <= 7 and family.scan(np.array([5, 639, 640], np.uint64)).tolist() == [True, True, False]


def test_repeats_equal_brute_force(documents, texts):
    first = {}
    order = lambda doc: (1 << 63) - 1 if doc is None else doc
    for doc, text in texts:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first[data[i : i + 50]] = min(order(doc), first.get(data[i : i + 50], order(doc)))
    want = []
    for doc, text in texts:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < order(doc):
                gone[i : i + 50] = [True] * 50
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        want.append((doc, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    for rows in (9, 1000):
        found = remove_repeats(documents, rows_per_batch=rows, ranges=5)
        got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()]
        assert sorted(got, key=str) == sorted(want, key=str)
    assert {"lang", "source", "n_shingles"} <= set(found.columns)


def test_an_empty_text_does_not_hide_the_start_of_the_next(spark):
    passage = "the same fifty bytes stand in two of the documents"
    rows = [(0, ""), (1, passage), (2, None), (3, passage)]
    assert len(passage) == 50
    for size in (2, 4):
        found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), rows_per_batch=size, ranges=3)
        assert {r.doc_id: r.n_removed for r in found.collect()} == {0: 0, 1: 0, 2: 0, 3: 50}


def test_pasted_passages_are_found(documents, texts):
    found = collections.defaultdict(set)
    for r in shared_passages(documents).collect():
        found[r.doc_id].add(r.first_doc_id)
    assert all(38 in found[d] for d in (38, 39, 40, 41))  # the documents with the passage
    assert not set(found) & set(range(9, 30))  # documents of their own
    assert shared_passages(documents.limit(0)).count() == 0


def test_paragraphs_do_not_depend_on_the_texts_around_them():
    texts = [None, b"", b"a b c", *(" ".join(str(k * i % 97) for i in range(n)).encode() for k, n in enumerate((17, 18, 19, 50, 51, 52, 400), 3)), None]
    number, *together = passage_dedup.describe(texts)
    assert np.bincount(number)[4:].min() > 0 and len(together[0]) == len(number)
    for i, text in enumerate(texts):
        _, *alone = passage_dedup.describe([text])
        assert all((a[number == i] == b).all() for a, b in zip(together, alone))


def test_hashed_words_do_not_stay_in_memory():
    tracemalloc.start()
    try:
        assert len(word_hashes([b"word%d" % i for i in range(50_000)])) == 50_000
        assert tracemalloc.get_traced_memory()[0] < 100_000
    finally:
        tracemalloc.stop()


def test_bytes_in_matches_are_covered():
    starts = np.zeros(40, bool)
    starts[[2, 4, 9, 15, 35]] = True
    assert np.flatnonzero(covered(starts, 5)).tolist() == [*range(2, 14), *range(15, 20), *range(35, 40)]
    assert not covered(starts[:2], 5).any() and not len(covered(starts[:0], 5))


def test_all_alike_paragraphs_of_a_band_are_linked():
    rng = np.random.default_rng(3)
    for size in (4, 90):
        rows = rng.integers(0, 1 << 16, (size, 14))
        rows[3] = np.r_[rows[1][:13], 5]  # alike, with others between them
        rows[2, 1:] = rows[2, 0]
        shingles = Shingles(np.sort(rows.astype(np.uint16), axis=1), 75)
        left, right = links_in_lists(np.zeros(size, np.int64), shingles)
        assert list(zip(left.tolist(), right.tolist())) == [(1, 3)]
    parts = [set(p.tolist()) for p in block_pairs(np.arange(50), 8)]
    assert max(map(len, parts)) <= 8 and all(any({a, b} <= p for p in parts) for a in range(50) for b in range(a))


def test_passages_of_repeated_words_are_found(spark):
    refrain = "row row row your boat " * 12
    rows = [(1, f"one song begins here {refrain}"), (2, f"and another one goes on with {refrain}"), (3, "nothing of it here " + "la " * 9)]
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.first_doc_id, r.removed) for r in found} == {(1, 1, False), (2, 1, True)}


def test_the_whole_shared_span_is_returned(spark):
    words = lambda name, n: [f"{name}{i}" for i in range(n)]
    passage = words("p", 120)
    edited = [*passage[:60], "changed", *passage[61:]]
    rows = [(1, words("a", 30) + passage + words("b", 9)), (2, words("c", 7) + passage), (3, edited + words("d", 40))]
    found = shared_passages(spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string"))
    got = {(r.doc_id, r.start, r.n_words, r.first_doc_id, r.removed) for r in found.collect()}
    assert got == {(1, 30, 120, 1, False), (2, 7, 120, 1, True), (3, 0, 120, 1, True)}


def test_common_cells_are_few_and_give_the_count_of_each_shingle(spark):
    # Made-up texts: one phrase that all have, and words of their own.
    rows = [(f"the same five words here {i} a{i} b{i} c{i} d{i}",) for i in range(60)]
    cells = common_cells(spark.createDataFrame(rows, "text string").select(F.col("text").cast("binary")), 5)
    assert len(cells.at) == 1 and cells.counts.tolist() == [60]
    assert len(pickle.dumps(cells)) < 1_000
    phrase, other = shingle_set(b"the same five words here"), shingle_set(b"a1 b1 c1 d1 e1")
    assert cells.of(np.concatenate([phrase, other])).tolist() == [60, 0]


def test_id_filter_lets_all_its_ids_through_and_few_others(spark):
    ids = spark.range(5_000).select(F.xxhash64("id").alias("id"))
    others = spark.range(5_000, 25_000).select(F.xxhash64("id").alias("id"))
    table = id_filter(ids)
    assert may_have(table, np.array([r.id for r in ids.collect()])).all()
    assert may_have(table, np.array([r.id for r in others.collect()])).mean() < 0.05
    assert not id_filter(ids.limit(0)).any()


def test_only_texts_with_shared_passages_are_sent_on(spark, monkeypatch):
    # Made-up words: documents 0 and 1 share a passage, the others nothing.
    shared = [f"s{i}" for i in range(80)]
    rows = [(n, " ".join((shared if n < 2 else []) + [f"w{n}x{i}" for i in range(60)])) for n in range(40)]
    filters = []
    monkeypatch.setattr(passage_dedup, "id_filter", lambda ids: filters.append(ids.count()) or id_filter(ids))
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == {0, 1} and filters == [2]
