"""Remove passages that a document with a smaller doc_id already has, byte for byte.

Documents come in batches, ascending in doc_id.  The suffixes of a batch, cut to the
length of a match, are sorted and scanned against an index of all earlier batches, a
family of sorted levels of which two of equal size are merged.  The index is dealt to
tasks by key, so every task keeps the family for its part of the suffixes.

Most suffixes occur once.  To spare them the shuffle, every suffix is filed under an
anchor, the short string within it with the lowest hash.  Equal suffixes have equal
anchors, so a first exchange of anchors, 4 bytes each, tells which suffixes may have an
equal elsewhere, and only their text is sent.  A suffix is the same as another if its
64-bit hash is.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftframe.llm.ranges import range_of
from liftframe.llm.words import distinct, mix, release_memory
from liftframe.session import state_path

MATCH = 50
GRAM = 24
CHUNK = 1 << 19  # bytes that are hashed at once
_BASE = 0x9E3779B97F4A7C15
_LOW = np.uint64(0xFFFFFFFF)


def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position, by doubling."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    power, width, total, have = data.astype(np.uint64) + np.uint64(1), 1, None, 0
    while True:
        if length & width:
            if total is None:
                total = power
            else:  # what is there so far, then the next ``width`` bytes
                n = len(data) - have - width + 1
                total = total[:n] * np.uint64(pow(_BASE, width, 1 << 64)) + power[have : have + n]
            have += width
        if have == length:
            return mix(total)
        power = power[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + power[width:]
        width *= 2


def sliding_least(values: np.ndarray, window: int) -> np.ndarray:
    width = 1
    while width * 2 <= window:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (window - width)], values[window - width :]) if window > width else values


class Batch:
    """The texts of a batch, one after the other, and the runs of suffixes that share an anchor."""

    def __init__(self, texts: list[bytes], match: int):
        self.match = match
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64) if texts else np.zeros(0, np.int64)
        first, last, key = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        begin = doc = 0
        while doc < len(texts):
            stop = max(doc + 1, int(np.searchsorted(self.ends, begin + CHUNK, "right")))
            end = int(self.ends[stop - 1])
            for out, part in zip((first, last, key), self._runs(begin, end, self.ends[doc:stop] - begin)):
                out.append(part)
            begin, doc = end, stop
        self.first, self.last, self.key = map(np.concatenate, (first, last, key))
        self.doc = np.searchsorted(self.ends, self.first, "right")

    def _runs(self, begin: int, end: int, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        grams = gram_hashes(self.data[begin:end], GRAM)
        if end - begin < self.match:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
        ranked = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
        anchor = (sliding_least(ranked, self.match - GRAM + 1) & _LOW).astype(np.int64)
        inside = np.ones(end - begin + 1, bool)
        for shift in range(1, self.match):  # suffixes that would run into the next text
            at = ends - shift
            inside[at[at >= 0]] = False
        starts = np.flatnonzero(inside[: len(anchor)])
        if not len(starts):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
        own = anchor[starts]
        cuts = np.flatnonzero((own[1:] != own[:-1]) | (starts[1:] != starts[:-1] + 1)) + 1
        head, tail = np.r_[0, cuts], np.r_[cuts, len(starts)] - 1
        return starts[head] + begin, starts[tail] + begin, grams[own[head]]

    def contents(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The text of the runs, one after the other, and the length of each."""
        length = self.last[runs] - self.first[runs] + self.match
        return self.data[spread(self.first[runs], length)], length


def spread(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``length`` numbers counting up from each ``first``."""
    before = np.cumsum(length) - length
    return np.arange(int(length.sum())) + np.repeat(first - before, length)


def suffix_hashes(data: np.ndarray, length: np.ndarray, match: int) -> np.ndarray:
    """Hashes of the suffixes of runs whose text is in ``data``, in order."""
    return gram_hashes(data, match)[spread(np.cumsum(length) - length, length - match + 1)] if len(length) else np.zeros(0, np.uint64)


class IndexFamily:
    """Sorted levels of suffixes; each is at least twice as large as the one after it."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def scan(self, suffixes: np.ndarray) -> np.ndarray:
        """Which of the sorted suffixes some level has."""
        found = np.zeros(len(suffixes), bool)
        for level in self.levels:
            at = np.searchsorted(level, suffixes)
            at[at == len(level)] = 0
            found |= level[at] == suffixes
        return found

    def add(self, suffixes: np.ndarray) -> None:
        if not len(suffixes):
            return
        self.levels.append(suffixes)
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            merged = np.concatenate([self.levels.pop(), self.levels.pop()])
            merged.sort(kind="stable")
            self.levels.append(distinct(merged))


def _owner(keys: np.ndarray, ranges: int) -> np.ndarray:
    return (((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)).astype(np.int64)


def _short(keys: np.ndarray) -> np.ndarray:
    """Bits of the anchors that their ranges do not tell."""
    return (keys & _LOW).astype(np.uint32)


def _texts(table: pa.Table) -> tuple[pa.Table, list[bytes]]:
    table = table.sort_by([("order", "ascending"), ("text", "ascending")])
    return table, [t or b"" for t in table["text"].to_pylist()]


def _file_anchors(match: int, ranges: int):
    def run(table: pa.Table) -> pa.Table:
        release_memory()  # what the group before needed
        batch = Batch(_texts(table)[1], match)
        owner, short = _owner(batch.key, ranges), _short(batch.key)
        rows = [(r, np.unique(short[owner == r]).tobytes()) for r in np.unique(owner).tolist()]
        return pa.table(
            {
                "part": pa.array([table["part"][0].as_py()] * len(rows), pa.int32()),
                "range": pa.array([r for r, _ in rows], pa.int32()),
                "anchors": pa.array([a for _, a in rows], pa.binary()),
            }
        )

    return run


def _shared_anchors(table: pa.Table) -> pa.Table:
    """For each batch, a bit for each of its anchors: whether another batch has it."""
    lists = [np.frombuffer(a, np.uint32) for a in table["anchors"].to_pylist()]
    together = np.concatenate(lists)
    together.sort()
    shared = distinct(together[1:][together[1:] == together[:-1]])
    bits = [np.packbits(np.isin(own, shared, assume_unique=True)).tobytes() for own in lists]
    return pa.table({"part": table["part"], "range": table["range"], "bits": pa.array(bits, pa.binary())})


def _contested(batch: Batch, bits: pa.Table, ranges: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """By range: the runs whose anchors other batches have, and for each the first run with its text."""
    owner, short = _owner(batch.key, ranges), _short(batch.key)
    order = np.argsort(owner, kind="stable")
    cuts = np.searchsorted(owner[order], np.arange(ranges + 1))
    for number, packed in sorted(zip(bits["range"].to_pylist(), bits["bits"].to_pylist())):
        runs = order[cuts[number] : cuts[number + 1]]
        anchors = np.unique(short[runs])
        shared = anchors[np.unpackbits(np.frombuffer(packed, np.uint8), count=len(anchors)).astype(bool)]
        runs = runs[np.isin(short[runs], shared)]
        if len(runs):
            data, length = batch.contents(runs)
            ends = np.cumsum(length)
            names: dict[bytes, int] = {}
            raw = data.tobytes()
            same = [names.setdefault(raw[e - n : e], i) for i, (e, n) in enumerate(zip(ends.tolist(), length.tolist()))]
            yield number, runs, np.array(same)


def _send_contested(match: int, ranges: int):
    def run(texts: pa.Table, bits: pa.Table) -> pa.Table:
        release_memory()  # what the group before needed
        rows = []
        if texts.num_rows and bits.num_rows:
            batch = Batch(_texts(texts)[1], match)
            for number, runs, same in _contested(batch, bits, ranges):
                data, length = batch.contents(runs[same == np.arange(len(same))])
                rows.append((texts["part"][0].as_py(), number, data.tobytes(), length.astype(np.uint16).tobytes()))
        names, kinds = ("part", "range", "data", "lengths"), (pa.int32(), pa.int32(), pa.binary(), pa.binary())
        return pa.table({n: pa.array([r[i] for r in rows], k) for i, (n, k) in enumerate(zip(names, kinds))})

    return run


def _scan_levels(match: int):
    """Batch by batch, a bit for each suffix: whether an earlier batch has it."""

    def run(table: pa.Table) -> pa.Table:
        release_memory()  # what the group before needed
        table = table.sort_by("part")
        family, bits = IndexFamily(), []
        for data, lengths in zip(table["data"], table["lengths"]):
            length = np.frombuffer(lengths.as_py(), np.uint16).astype(np.int64)
            hashes = suffix_hashes(np.frombuffer(data.as_py(), np.uint8), length, match)
            suffixes, at = np.unique(hashes, return_inverse=True)
            bits.append(np.packbits(family.scan(suffixes)[at]).tobytes())
            family.add(suffixes)
        return pa.table({"part": table["part"], "range": table["range"], "found": pa.array(bits, pa.binary())})

    return run


def _earlier_in_batch(batch: Batch, order: np.ndarray) -> np.ndarray:
    """Starts of the suffixes that a text of the batch with a smaller doc_id has."""
    by_key = np.argsort(batch.key, kind="stable")
    key, owner = batch.key[by_key], order[batch.doc[by_key]]
    groups = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, np.int64)
    if not len(groups):
        return groups
    mixed = np.minimum.reduceat(owner, groups) != np.maximum.reduceat(owner, groups)
    runs = by_key[np.repeat(mixed, np.diff(np.r_[groups, len(key)]))]
    found = [np.zeros(0, np.int64)]
    pieces = max(1, len(runs) // 50_000)
    slot = batch.key[runs] % np.uint64(pieces)
    for piece in range(pieces):
        own = runs[slot == piece]
        data, length = batch.contents(own)
        suffix = suffix_hashes(data, length, batch.match)
        count = length - batch.match + 1
        start, doc = spread(batch.first[own], count), np.repeat(order[batch.doc[own]], count)
        _, at = np.unique(suffix, return_inverse=True)
        least = np.full(int(at.max()) + 1 if len(at) else 0, np.iinfo(np.int64).max)
        np.minimum.at(least, at, doc)
        found.append(start[doc > least[at]])
    return np.concatenate(found)


def covered(starts: np.ndarray, match: int) -> np.ndarray:
    """Which bytes lie in a string of ``match`` bytes that starts at a true place; a byte or two of memory for each."""
    at = np.flatnonzero(starts)
    apart = np.flatnonzero(np.diff(at) > match)
    steps = np.zeros(len(starts) + 1, np.int8)
    if len(at):
        steps[at[np.r_[0, apart + 1]]] = 1
        steps[at[np.r_[apart, len(at) - 1]] + match] = -1
    return np.cumsum(steps[:-1], dtype=np.int8).view(bool)


def _remove(match: int, ranges: int, others: list[str]):
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        release_memory()  # what the group before needed
        texts, data = _texts(texts)
        batch = Batch(data, match)
        starts = np.zeros(len(batch.data), bool)  # of the suffixes that go
        starts[_earlier_in_batch(batch, np.asarray(texts["order"]))] = True
        if answers.num_rows:
            found = dict(zip(answers["range"].to_pylist(), answers["found"].to_pylist()))
            for number, runs, same in _contested(batch, answers.select(["range", "bits"]), ranges):
                sent = np.flatnonzero(same == np.arange(len(same)))
                count = batch.last[runs] - batch.first[runs] + 1
                bits = np.unpackbits(np.frombuffer(found[number], np.uint8), count=int(count[sent].sum())).astype(bool)
                begins = np.zeros(len(runs), np.int64)
                begins[sent] = np.cumsum(count[sent]) - count[sent]
                starts[spread(batch.first[runs], count)[bits[spread(begins[same], count)]]] = True
        gone = covered(starts, match)
        kept, removed, spans, begin = [], [], [], 0
        for text, end in zip(data, batch.ends.tolist()):
            own = gone[begin:end]
            removed.append(int(own.sum()))
            spans.append(int((own[1:] & ~own[:-1]).sum() + own[:1].sum()) if removed[-1] else 0)
            kept.append(batch.data[begin:end][~own].tobytes() if removed[-1] else text)
            begin = end
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                **{name: texts[name] for name in others},
                "n_bytes": pa.array([len(t) for t in data], pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(spans, pa.int64()),
                "kept": pa.array(kept, pa.binary()),
            }
        )

    return run


def remove_repeats(
    documents: DataFrame, match: int = MATCH, rows_per_batch: int = 2_500, ranges: int | None = None
) -> DataFrame:
    """Every row with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining bytes, for its text.

    A byte goes if a string of ``match`` bytes around it, 32 to 200, also starts in a
    document with a smaller doc_id.  Matches are looked up in the texts as given and do
    not cross documents.  Removal may cut a UTF-8 character.  Null texts are empty; rows
    with equal doc_ids never remove from each other; null doc_ids count as the largest.
    Other columns stay, but for those named like the new ones.
    """
    spark = documents.sparkSession
    part, parts = range_of(documents, rows_per_batch)
    ranges = ranges or max(200, 4 * parts)
    name = f"batches_{uuid.uuid4().hex}"
    taken = {"doc_id", "text", "order", "part", "n_bytes", "n_removed", "n_spans", "kept"}
    others = [f for f in documents.schema.fields if f.name.lower() not in taken]
    # Bucketed by batch, the texts meet their answers without a shuffle.
    documents.select(
        "doc_id",
        *[F.col(f"`{f.name}`") for f in others],
        F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("order"),
        F.col("text").cast("binary").alias("text"),
        part.cast("int").alias("part"),
    ).write.bucketBy(min(parts, 1_000), "part").option("path", state_path(spark, name)).saveAsTable(name)
    texts = spark.table(name)

    bare = texts.select("order", "text", "part")
    anchors = bare.groupBy("part").applyInArrow(_file_anchors(match, ranges), "part int, range int, anchors binary")
    bits = anchors.groupBy("range").applyInArrow(_shared_anchors, "part int, range int, bits binary").checkpoint()
    sent = bare.groupBy("part").cogroup(bits.groupBy("part")).applyInArrow(
        _send_contested(match, ranges), "part int, range int, data binary, lengths binary"
    )
    found = sent.groupBy("range").applyInArrow(_scan_levels(match), "part int, range int, found binary")
    answers = bits.join(found, ["part", "range"]).checkpoint()
    schema = ", ".join(
        ["doc_id long", *(f"`{f.name}` {f.dataType.simpleString()}" for f in others)]
        + ["n_bytes long, n_removed long, n_spans long, kept binary"]
    )
    return texts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        _remove(match, ranges, [f.name for f in others]), schema
    )
