"""Find passages that documents share, edited ones included, by MinHash banding.

A passage may be pasted into the middle of a line, so lines are no help in finding it.
Paragraphs are cut by content instead: of every 34 places where one could start, the
place whose first words have the lowest hash starts a paragraph of 18 words.  A shared
passage of more than 50 words therefore brings the same paragraph to each document.

Each paragraph has a MinHash signature in bands.  Paragraphs that agree in a band are
compared by the Jaccard similarity of their shingles, unless others connect them already.
Those that are alike form clusters, and each cluster stays in the document with the
smallest id.

Paragraphs only seed the passages: from each one, the text is compared with that of the
document that keeps it, in both directions and across small edits, as far as they agree.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftframe.llm import postings
from liftframe.llm.components import connected_components
from liftframe.llm.id_filter import id_filter, may_have
from liftframe.llm.suffix_dedup import sliding_least, spread
from liftframe.llm.words import SHINGLE_WORDS, mix, sequence_shingles, slices, split_words, word_hashes
from liftframe.session import state_path

PARAGRAPH_WORDS = 18
PASSAGE_WORDS = 51
BANDS = 4
ROWS_PER_BAND = 2  # 4 bands of 2 let 96 % of the pairs at a similarity of 0.75 meet, and all equal ones
BLOCK_NODES = 20_000  # paragraphs of one band that are compared in one list; more are split into pairs of blocks
SMALL_LIST = 32
EDIT_WORDS = 3  # words of either text that an edit inside a passage may take
_AT_ONCE = 4_096  # paragraphs whose hashes fit into a processor's cache
_LOW = np.uint64(0xFFFFFFFF)


def word_table(texts: Iterable[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of the texts, one text after the other, and how many words each has."""
    hashes = [word_hashes(split_words(t)) for t in texts]
    return np.concatenate([np.zeros(0, np.uint64), *hashes]), np.array([len(h) for h in hashes], np.int64)


def paragraph_starts(shingles: np.ndarray, counts: np.ndarray, words: int, choices: int) -> np.ndarray:
    """Where paragraphs of ``words`` words start, for texts of ``counts`` words that follow each other.

    Of any ``choices`` neighbouring places of a text, or of all if it has fewer, the lowest hash is one.
    """
    places = np.maximum(counts - words + 1, 0)
    firsts = (np.cumsum(counts) - counts)[places > 0]
    places = places[places > 0]
    if not len(places):
        return firsts
    at = spread(firsts, places)
    ranked = (mix(shingles[at] + np.uint64(1)) & ~_LOW) | np.arange(len(at), dtype=np.uint64)
    firsts = np.cumsum(places) - places
    chosen = np.zeros(len(at), bool)
    few = places < choices
    chosen[np.minimum.reduceat(ranked, firsts)[few] & _LOW] = True
    if not few.all():
        windows = spread(firsts[~few], places[~few] - choices + 1)
        chosen[sliding_least(ranked, choices)[windows] & _LOW] = True
    return at[chosen]


def describe(
    texts: Iterable[bytes | None], bands: int = BANDS, words: int = PARAGRAPH_WORDS, passage: int = PASSAGE_WORDS
) -> tuple[np.ndarray, ...]:
    """The paragraphs of all texts: text number, start, name, shingle hashes cut to 16 bits, and band keys.

    Paragraphs with the same distinct shingles have the same name.
    """
    hashes, counts = word_table(texts)
    shingles = sequence_shingles(hashes)
    at = paragraph_starts(shingles, counts, words, passage - words + 1)
    ends = np.cumsum(counts)
    text = np.searchsorted(ends, at, "right")
    width = words - SHINGLE_WORDS + 1
    names, cut, keys = np.zeros(len(at), np.int64), np.zeros((len(at), width), np.uint16), np.zeros((len(at), bands), np.uint64)
    for begin in range(0, len(at), _AT_ONCE):
        own = slice(begin, begin + _AT_ONCE)
        inside = np.sort(shingles[at[own, None] + np.arange(width)], axis=1)
        new = np.ones(inside.shape, bool)
        new[:, 1:] = inside[:, 1:] != inside[:, :-1]
        name = np.where(new, mix(inside ^ np.uint64(0x9E3779B97F4A7C15)), np.uint64(0)).sum(1, dtype=np.uint64)
        names[own], cut[own] = mix(name).astype(np.int64), inside >> np.uint64(48)
        for band in range(bands):
            key = np.full(len(inside), band, np.uint64)
            for row in range(ROWS_PER_BAND):
                seed = np.uint64(0xD1B54A32D192ED03 * (band * ROWS_PER_BAND + row + 1) & 0xFFFFFFFFFFFFFFFF)
                key = mix(key + mix(inside ^ seed).min(1))
            keys[own, band] = key
    return text, at - (ends - counts)[text], names, cut, keys


def _paragraphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        text, starts, nodes, shingles, _ = describe(batch["text"].to_pylist(), 0)
        width = shingles.itemsize * shingles.shape[1]
        ends = pa.py_buffer(np.arange(0, width * len(text) + 1, width, dtype=np.int32))
        yield pa.RecordBatch.from_pydict(
            {
                **{c: batch[c].take(pa.array(text)) for c in ("doc_id", "text_id")},
                "start": starts,
                "node": nodes,
                "shingles": pa.Array.from_buffers(pa.binary(), len(text), [None, ends, pa.py_buffer(shingles)]),
            }
        )


def _bands(ranges: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, _, nodes, _, keys = describe(batch["text"].to_pylist())
            yield postings.pack(keys.ravel(), np.repeat(nodes, BANDS), ranges)

    return run


class Shingles:
    """Shingle sets of paragraphs, for comparing many pairs at once."""

    def __init__(self, rows: np.ndarray, percent: int):
        self.rows, self.percent = rows, percent
        self.new = np.ones(rows.shape, bool)  # rows are sorted; a repeated shingle counts once
        self.new[:, 1:] = rows[:, 1:] != rows[:, :-1]
        self.sizes = self.new.sum(1)
        self.bits = np.bitwise_or.reduce(np.uint64(1) << (rows & 63).astype(np.uint64), axis=1)

    def alike(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Which of the pairs have ``percent`` percent of their union in common."""
        total = self.sizes[left] + self.sizes[right]
        least = -(-self.percent * total // (100 + self.percent))  # shingles that they must share
        a, b = self.bits[left], self.bits[right]
        near = (np.bitwise_count(a & ~b) <= self.sizes[left] - least) & (np.bitwise_count(b & ~a) <= self.sizes[right] - least)
        maybe = np.flatnonzero(near)
        for begin in range(0, len(maybe), 100_000):
            at = maybe[begin : begin + 100_000]
            own, other = np.broadcast_to(left, near.shape)[at], right[at]
            shared = np.zeros(len(at), np.int64)
            for k in range(self.rows.shape[1]):
                shared += self.new[own, k] & (self.rows[other] == self.rows[own, k : k + 1]).any(1)
            near[at] = shared >= least[at]
        return near


def links_in_lists(lists: np.ndarray, shingles: Shingles) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs that connect all rows of a list which are alike, directly or through others; ``lists`` is sorted."""
    starts = np.flatnonzero(np.r_[True, lists[1:] != lists[:-1]])
    sizes = np.diff(np.r_[starts, len(lists)])
    small = np.flatnonzero(np.repeat(sizes <= SMALL_LIST, sizes))
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for step in range(1, min(SMALL_LIST, len(small))):
        first = np.flatnonzero(lists[small[step:]] == lists[small[:-step]])
        if not len(first):
            break
        a, b = small[first], small[first + step]
        near = shingles.alike(a, b)
        left.append(a[near])
        right.append(b[near])
    for start, size in zip(starts[sizes > SMALL_LIST].tolist(), sizes[sizes > SMALL_LIST].tolist()):
        rest, reached = np.arange(start, start + size), []
        while len(rest):
            if not reached:
                reached, rest = [int(rest[0])], rest[1:]
            here = reached.pop()
            near = shingles.alike(np.array([here]), rest)
            found = rest[near]
            left.append(np.full(len(found), here))
            right.append(found)
            reached.extend(found.tolist())
            rest = rest[~near]
    return np.concatenate(left), np.concatenate(right)


def _alike(percent: int):
    """Links between the nodes of each list that are alike; the rows come sorted by list."""

    def links(table: pa.Table) -> pa.RecordBatch:
        rows = np.frombuffer(b"".join(table["shingles"].to_pylist()), np.uint16).reshape(table.num_rows, -1)
        nodes = np.asarray(table["node"])
        src, dst = links_in_lists(np.asarray(table["list"]), Shingles(rows, percent))
        return pa.RecordBatch.from_pydict({"src": nodes[src], "dst": nodes[dst]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # rows of lists that may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = np.asarray(batch["list"])
            cut = int(np.searchsorted(lists, lists[-1]))
            if cut or (held and held[-1]["list"][-1] != batch["list"][0]):
                yield links(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield links(pa.Table.from_batches(held))

    return run


def _same(a: np.ndarray, b: np.ndarray) -> int:
    """How many words at the start of both are equal."""
    most, at, step = min(len(a), len(b)), 0, 64
    while at < most:
        end = min(at + step, most)
        differ = a[at:end] != b[at:end]
        if differ.any():
            return at + int(differ.argmax())
        at, step = end, 2 * step
    return most


_EDITS = sorted(((i, j) for i in range(EDIT_WORDS + 1) for j in range(EDIT_WORDS + 1) if i or j), key=lambda e: (sum(e), abs(e[0] - e[1])))


def reach(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """Stretches ``(start in a, start in b, length)`` on which both agree, from their start on, with small edits between."""
    i = j = 0
    runs = []
    while True:
        length = _same(a[i:], b[j:])
        runs.append((i, j, length))
        i, j = i + length, j + length
        for x, y in _EDITS:
            after = a[i + x : i + x + SHINGLE_WORDS]
            if len(after) == SHINGLE_WORDS and after.tobytes() == b[j + y : j + y + SHINGLE_WORDS].tobytes():
                i, j = i + x, j + y
                break
        else:
            return runs


def shared_spans(a: np.ndarray, b: np.ndarray, seeds: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """Spans ``(start, end, start in b, end in b, cluster)`` around paragraphs ``(start, start in b, cluster)`` of two texts."""
    spans, done = [], {}
    for start, other, cluster in sorted(set(seeds)):
        end, other_end = start + PARAGRAPH_WORDS, other + PARAGRAPH_WORDS
        if done.get(start - other, 0) >= end:
            continue  # an earlier span has all of it
        inside = {b[k : k + SHINGLE_WORDS].tobytes(): k for k in range(other_end - SHINGLE_WORDS, other - 1, -1)}
        at = next((k for k in range(start, end - SHINGLE_WORDS + 1) if a[k : k + SHINGLE_WORDS].tobytes() in inside), None)
        if at is None:  # alike only through other paragraphs
            spans.append((start, end, other, other_end, cluster))
            continue
        there = inside[a[at : at + SHINGLE_WORDS].tobytes()]
        right, left = reach(a[at:], b[there:]), reach(a[:at][::-1], b[:there][::-1])
        for i, j, length in right:
            done[at + i - there - j] = at + i + length
        (i, j, more), (x, y, less) = right[-1], left[-1]
        spans.append(
            (min(start, at - x - less), max(end, at + i + more), min(other, there - y - less), max(other_end, there + j + more), cluster)
        )
    return spans


def join_spans(spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """``(start, end, cluster)`` in order, those that touch made one."""
    joined: list[tuple[int, int, int]] = []
    for start, end, cluster in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]), joined[-1][2])
        else:
            joined.append((start, end, cluster))
    return joined


def _words(needed):
    """The word hashes of the texts whose ``id`` passes the filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch = batch.filter(pa.array(may_have(needed.value, np.asarray(batch["id"]))))
            words = [word_hashes(split_words(t.as_py())).astype(np.uint32).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "text_id": batch["text_id"], "words": pa.array(words, pa.binary())})

    return run


_SPANS = "doc_id long, text_id long, start long, end long, cluster long, first_doc_id long, removed boolean"


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spans of each document that go, and those of the document that keeps them."""
    for batch in slices(batches, 500):  # every row has a span
        rows = []
        for row in range(batch.num_rows):
            doc, text, first, first_text = (batch[c][row].as_py() for c in ("doc_id", "text_id", "first_doc_id", "first_text"))
            seeds = list(zip(*(batch[c][row].as_py() for c in ("starts", "others", "clusters"))))
            if doc == first:
                own = join_spans([(s, s + PARAGRAPH_WORDS, c) for s, _, c in seeds])
                rows += [(doc, text, s, e, c, first, False) for s, e, c in own]
                continue
            a, b = (np.frombuffer(batch[c][row].as_py(), np.uint32) for c in ("words", "first_words"))
            spans = shared_spans(a, b, seeds)
            rows += [(doc, text, s, e, c, first, True) for s, e, c in join_spans([(s[0], s[1], s[4]) for s in spans])]
            rows += [(first, first_text, s, e, c, first, False) for s, e, c in join_spans([s[2:] for s in spans])]
        names = [c.split()[0] for c in _SPANS.split(", ")]
        yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows))))


def _join_kept(table: pa.Table) -> pa.Table:
    spans = join_spans(list(zip(*(table[c].to_pylist() for c in ("start", "end", "cluster")))))
    start, end, cluster = zip(*spans)
    same = {c: [table[c][0].as_py()] * len(spans) for c in ("doc_id", "text_id", "first_doc_id", "removed")}
    columns = same | {"start": start, "end": end, "cluster": cluster}
    return pa.table({c.split()[0]: columns[c.split()[0]] for c in _SPANS.split(", ")})


def shared_passages(
    documents: DataFrame, percent: int = 75, ranges: int = 64, block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """One row for each passage of a document that another document has too.

    ``doc_id``, ``start`` and ``n_words`` say where it is, in words of the whole text;
    ``first_doc_id`` is the smallest doc_id that has it, and ``removed`` is true in all
    other documents; ``cluster`` names the group of like paragraphs that it was found by.
    Paragraphs are alike when their five-word shingles are ``percent`` percent the same.
    Texts that are null or have fewer than 18 words have no paragraphs, nor do rows
    without a doc_id.  Documents without shared passages do not appear.  Rows with the
    same doc_id and text count once, and other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.xxhash64("text").alias("text_id"), F.col("text").cast("binary").alias("text")
    )
    packed = texts.select("text").mapInArrow(_bands(ranges), postings.PACKED)
    # In columns the ids pack well, as they follow the texts.
    path = state_path(spark, f"paragraphs-{uuid.uuid4().hex}")
    texts.mapInArrow(_paragraphs, "doc_id long, text_id long, start long, node long, shingles binary").write.parquet(path)
    paragraphs = spark.read.parquet(path)
    sets = paragraphs.groupBy("node").agg(F.first("shingles").alias("shingles"))
    lists = postings.shared_lists(packed, block_nodes).join(sets, "node").select("list", "node", "shingles")
    alike = lists.repartition("list").sortWithinPartitions("list").mapInArrow(_alike(percent), "src long, dst long")
    clusters = connected_components(alike)
    cut = paragraphs.select("doc_id", "text_id", "start", "node")
    found = (
        cut.groupBy("node")
        .agg(F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest"))
        .join(clusters, "node", "left")
        .filter("component is not null or lowest < highest")
        .select("node", F.coalesce("component", "node").alias("cluster"))
    )
    placed = cut.join(found, "node").select("doc_id", "text_id", "start", "cluster").checkpoint()
    shared = (
        placed.groupBy("cluster")
        .agg(F.min(F.struct("doc_id", "text_id", "start")).alias("first"), F.max("doc_id").alias("last"))
        .filter(F.col("first.doc_id") < F.col("last"))
        .select("cluster", F.col("first.doc_id").alias("first_doc_id"), F.col("first.text_id").alias("first_text"), F.col("first.start").alias("other"))
    )
    pairs = (
        placed.join(shared, "cluster")
        .groupBy("doc_id", "text_id", "first_doc_id", "first_text")
        .agg(F.collect_list(F.struct("start", "other", "cluster")).alias("seeds"))
        .select("doc_id", "text_id", "first_doc_id", "first_text", *(F.col(f"seeds.{a}").alias(b) for a, b in (("start", "starts"), ("other", "others"), ("cluster", "clusters"))))
        .checkpoint()
    )
    other = pairs.filter(F.col("doc_id") != F.col("first_doc_id"))
    text_key = F.xxhash64("doc_id", "text_id").alias("id")
    needed = other.select(text_key).union(other.select(F.xxhash64("first_doc_id", "first_text"))).distinct()
    words = (  # the joins below drop what the filter lets through in vain
        texts.select("*", text_key)
        .mapInArrow(_words(spark.sparkContext.broadcast(id_filter(needed))), "doc_id long, text_id long, words binary")
        .dropDuplicates(["doc_id", "text_id"])
        .checkpoint()
    )
    firsts = words.toDF("first_doc_id", "first_text", "first_words")
    spans = (
        pairs.join(words, ["doc_id", "text_id"], "left")
        .join(firsts, ["first_doc_id", "first_text"], "left")
        .mapInArrow(_extend, _SPANS)
        .checkpoint()
    )
    kept = spans.filter(~F.col("removed")).groupBy("doc_id", "text_id", "start", "end", "first_doc_id", "removed").agg(F.min("cluster").alias("cluster"))
    kept = kept.groupBy("doc_id", "text_id").applyInArrow(_join_kept, _SPANS)
    return spans.filter("removed").unionByName(kept).select(
        "doc_id", "start", (F.col("end") - F.col("start")).alias("n_words"), "cluster", "first_doc_id", "removed"
    )
