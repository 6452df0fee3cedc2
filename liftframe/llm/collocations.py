"""Mine phrases whose words occur together far more often than apart.

Each task counts in a HAT-trie: a shallow trie over word numbers, with hash containers
of phrases below it.  A container that grows too large bursts into one for each second
word.  When the trie is full, its largest subtrees are written out whole, each as a
sorted run with the totals of its inner nodes, and counting goes on.  Spark brings the
runs with the same first and last words together to be merged; only phrases that are
frequent in the whole corpus go further.  Runs hold 64-bit hashes of words, and two frequent words with
the same hash end the job with an error rather than with wrong counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftframe.llm.words import mix, release_memory, slices
from liftframe.session import require_checkpoint_dir

_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_LOWER_AND_END = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + _PIECE_ENDS, b"abcdefghijklmnopqrstuvwxyz" + b"." * len(_PIECE_ENDS)
)
_BLOCK_BYTES = 1 << 21
_BITS = 21  # of a word number; three fit into a signed 64-bit key
_SECOND, _FIRST = _BITS, 2 * _BITS
_MOST_KNOWN_WORDS = 400_000
_BRANCHES = 1_024
_LAST = (1 << _BITS) - 1
_RUN_SCHEMA = pa.schema(
    [("lang", pa.string()), ("part", pa.int32())]
    + [(name, pa.binary()) for name in ("hashes", "numbers", "counts", "words")]
)
_MERGED_NAMES = ["lang", "first", "second", "third", "n", "word"]


class Vocabulary(dict):
    """Words numbered from 1 as they appear; 0 ends a piece."""

    def __init__(self):
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


class PhraseTrie:
    """Occurrences of every window of three words, fewer at the end of a piece.

    A phrase of one or two words is an inner node: its count is the sum over its subtree.
    At first, ``_BRANCHES`` containers share all first words.  One that bursts gives each
    first word a container of its own, and one of those a container to each second word.
    """

    def __init__(self, container_size: int = 20_000):
        self.container_size = container_size
        self.containers: dict[int, dict[int, int]] = {}
        self.burst_branches = np.zeros(0, np.int64)
        self.burst_words = np.zeros(0, np.int64)
        self.size = 0

    def add(self, words: np.ndarray) -> None:
        """Count the windows of a sequence of word numbers."""
        padded = np.r_[words, 0, 0]
        first, second, third = padded[:-2], padded[1:-1], padded[2:]
        third = np.where(second > 0, third, 0)
        windows = ((first << _FIRST) | (second << _SECOND) | third)[first > 0]
        keys, counts = np.unique(windows, return_counts=True)
        self._insert(keys, counts)

    def _nodes(self, keys: np.ndarray) -> np.ndarray:
        """The node whose container holds each phrase; branches have negative numbers."""
        first = keys >> _FIRST
        branch = first % _BRANCHES
        own = np.where(np.isin(first, self.burst_words), keys >> _SECOND, first << _BITS)
        return np.where(np.isin(branch, self.burst_branches), own, branch - _BRANCHES)

    def _insert(self, keys: np.ndarray, counts: np.ndarray) -> None:
        if not len(keys):
            return
        nodes = self._nodes(keys)
        order = np.argsort(nodes, kind="stable")
        nodes = nodes[order]
        starts = np.flatnonzero(np.r_[True, nodes[1:] != nodes[:-1]])
        at, full = [*starts.tolist(), len(keys)], []
        phrases, times = keys[order].tolist(), counts[order].tolist()
        for node, start, end in zip(nodes[starts].tolist(), at, at[1:]):
            container = self.containers.setdefault(node, {})
            before, known = len(container), container.get
            for phrase, n in zip(phrases[start:end], times[start:end]):
                container[phrase] = known(phrase, 0) + n
            self.size += len(container) - before
            if len(container) > self.container_size and (node < 0 or node >> _BITS not in self.burst_words):
                full.append(node)
        for node in full:
            if node < 0:
                self.burst_branches = np.append(self.burst_branches, node + _BRANCHES)
            else:
                self.burst_words = np.append(self.burst_words, node >> _BITS)
            self._insert(*self._take([node]))

    def _take(self, nodes: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Remove the containers of some nodes; their phrases, sorted, and counts."""
        taken = [self.containers.pop(node) for node in nodes]
        size = sum(map(len, taken))
        self.size -= size
        keys = np.fromiter((k for c in taken for k in c), np.int64, size)
        counts = np.fromiter((n for c in taken for n in c.values()), np.int64, size)
        order = np.argsort(keys)
        return keys[order], counts[order]

    def spill(self, leave: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Take out the largest subtrees until at most ``leave`` phrases stay; a sorted run."""
        chosen, left = [], self.size
        for node in sorted(self.containers, key=lambda node: -len(self.containers[node])):
            if left <= leave:
                break
            chosen.append(node)
            left -= len(self.containers[node])
        return self._take(chosen)


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Totals of sorted keys that may repeat."""
    if not len(keys):
        return keys, counts
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[starts], np.add.reduceat(counts, starts)


def _subtrees(keys: np.ndarray, counts: np.ndarray, phrases: int = 300_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A run in shorter ones of about ``phrases``, so that what is made of each stays small."""
    for begin in range(0, len(keys), phrases):
        yield keys[begin : begin + phrases], counts[begin : begin + phrases]


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs, after one byte that says how many."""
    kind = np.min_scalar_type(values.max())
    return bytes([kind.itemsize]) + values.astype(kind).tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"u{packed[0]}", offset=1)


def _runs(lang: str, keys: np.ndarray, counts: np.ndarray, words: list[bytes], side: int) -> pa.RecordBatch:
    """A sorted run and the totals of the nodes above its phrases, dealt by first and last word.

    The first word chooses one of ``side`` groups of partitions and the last word the
    partition in it, since the phrases that begin with a frequent word may fill many.
    Each part has the hashes of its words once, and phrases as three numbers of those.
    """
    triple = keys & _LAST > 0
    pairs, singles = _sums(keys >> _SECOND << _SECOND, counts), _sums(keys >> _FIRST << _FIRST, counts)
    inner = pairs[0] >> _SECOND & _LAST > 0
    parts = [(keys[triple], counts[triple]), (pairs[0][inner], pairs[1][inner]), singles]
    keys = np.concatenate([k for k, _ in parts] + [np.zeros(1, np.int64)])
    counts = np.concatenate([n for _, n in parts] + [counts.sum(keepdims=True)])
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    hashes[0] = 0
    first, second, last = (keys >> shift & _LAST for shift in (_FIRST, _SECOND, 0))
    last = np.where(last > 0, last, np.where(second > 0, second, first))
    owner = (hashes % np.uint64(side)).astype(np.int64)[first] * side + (mix(hashes) % np.uint64(side)).astype(np.int64)[last]
    order = np.lexsort((keys, owner))
    owner, keys, counts = owner[order], keys[order], counts[order]
    numbers = np.stack([keys >> shift & _LAST for shift in (_FIRST, _SECOND, 0)])
    starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]).tolist()
    rows = []
    for start, end in zip(starts, [*starts[1:], len(owner)]):
        own = numbers[:, start:end]
        single = own[0, (own[1] == 0) & (own[0] > 0)]
        used, places = np.unique(own, return_inverse=True)
        packed = hashes[used].tobytes(), _packed(places.ravel()), _packed(counts[start:end])
        rows.append((lang, int(owner[start]), *packed, b" ".join([words[i] for i in single.tolist()])))
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _RUN_SCHEMA)], schema=_RUN_SCHEMA)


def _merge(table: pa.Table, least_count: int) -> pa.Table:
    """Add up the runs of one partition and keep the frequent phrases."""
    packed = zip(table["hashes"].to_pylist(), table["numbers"].to_pylist())
    runs = [np.frombuffer(hashes, np.uint64)[_unpacked(numbers)].reshape(3, -1) for hashes, numbers in packed]
    first, second, third = np.concatenate(runs, axis=1)
    del runs
    counts = np.concatenate([_unpacked(c) for c in table["counts"].to_pylist()], dtype=np.int64)
    words = b" ".join([w for w in table["words"].to_pylist() if w]).split()
    spelled = np.full(len(first), -1)
    spelled[(second == 0) & (first > 0)] = np.arange(len(words))
    order = np.lexsort((third, second, first))
    first, second, third, spelled = first[order], second[order], third[order], spelled[order]
    change = (first[1:] != first[:-1]) | (second[1:] != second[:-1]) | (third[1:] != third[:-1])
    starts = np.flatnonzero(np.r_[True, change])
    totals = np.add.reduceat(counts[order], starts)
    ends = np.r_[starts[1:], len(first)]
    keep = (totals >= least_count) | (first[starts] == 0)
    names = []
    for start, end in zip(starts[keep].tolist(), ends[keep].tolist()):
        same = {words[i] for i in spelled[start:end].tolist() if i >= 0}
        if len(same) > 1:
            raise ValueError(f"two words have the same hash: {same}")
        names.append(same.pop().decode() if same else None)
    found = [x[starts[keep]].view(np.int64) for x in (first, second, third)]
    lang = pa.repeat(table["lang"][0], len(names))
    return pa.table([lang, *map(pa.array, found), pa.array(totals[keep]), pa.array(names, pa.string())], names=_MERGED_NAMES)


def _blocks(texts: list[bytes], block_bytes: int = _BLOCK_BYTES) -> Iterator[bytes]:
    """The texts with every piece end written as a full stop, in blocks cut there."""
    joined = b".".join(texts).translate(_LOWER_AND_END)
    begin = 0
    while begin < len(joined):
        end = joined.find(b".", begin + block_bytes)
        end = len(joined) if end < 0 else end
        yield joined[begin:end]
        begin = end


def count_phrases(
    documents: DataFrame, least_count: int, most_phrases: int = 1_000_000, part_bytes: int = 3 << 20
) -> DataFrame:
    """``(lang, first, second, third, n)``: the frequent phrases of one to three words.

    Missing words are null; a row without words counts all words of its language.  A task
    counts at most about ``most_phrases`` phrases at a time, and the runs of about
    ``part_bytes`` of text are merged together.
    """
    texts = documents.select(
        F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")
    )
    size = texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    side = max(4, math.isqrt(size // part_bytes) + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, tries = Vocabulary(), {}

        def written(leave: int) -> Iterator[pa.RecordBatch]:
            words = list(vocabulary)
            for lang, trie in tries.items():
                if trie.size > leave:
                    for keys, counts in _subtrees(*trie.spill(leave)):
                        yield _runs(lang, keys, counts, words, side)

        for batch in slices(batches):
            by_lang: dict[str, list[bytes]] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                if text:
                    by_lang.setdefault(lang, []).append(text)
            for lang in by_lang:
                for block in _blocks(by_lang[lang]):
                    words = block.replace(b".", b" . ").split()
                    numbers = np.fromiter(map(vocabulary.__getitem__, words), np.int64, len(words))
                    tries.setdefault(lang, PhraseTrie()).add(numbers)
                    if len(vocabulary) > _MOST_KNOWN_WORDS:
                        yield from written(0)
                        vocabulary, tries = Vocabulary(), {}
                    elif sum(trie.size for trie in tries.values()) > most_phrases:
                        yield from written(most_phrases // (2 * len(tries)))
        yield from written(0)
        vocabulary, tries = Vocabulary(), {}
        release_memory()

    def merge(table: pa.Table) -> pa.Table:
        found = _merge(table, least_count)
        release_memory()
        return found

    merged = (
        texts.mapInArrow(run, "lang string, part int, hashes binary, numbers binary, counts binary, words binary")
        .groupBy("lang", "part")
        .applyInArrow(merge, "lang string, first long, second long, third long, n long, word string")
        .checkpoint()
    )
    words = merged.filter("word is not null").select("lang", "first", "word")
    for name in ("first", "second", "third"):
        spelled = words.select("lang", F.col("first").alias(name), F.col("word").alias(f"{name}_word"))
        merged = merged.join(spelled, ["lang", name], "left")
    return merged.select("lang", *[F.col(f"{name}_word").alias(name) for name in ("first", "second", "third")], "n")


def _phrase(*words: str) -> Column:
    return F.concat_ws(" ", *words)


def mine_collocations(
    documents: DataFrame, least_count: int = 10, absorbed_percent: int = 50, most: int = 2_000
) -> DataFrame:
    """The ``most`` best phrases of two or three words of each language, best first.

    Texts are lower-cased (A-Z), cut into pieces at ``. , ; : ! ?`` and line ends, and the
    pieces into words at spaces and tabs.  A phrase needs ``a >= least_count`` occurrences.
    Cut in two, with ``l`` and ``r`` occurrences of its parts, it scores ``a * a / (l * r)``
    in whole millionths, at the cut where that is least.  A pair is dropped if a frequent
    phrase of three words that contains it has ``absorbed_percent`` of its occurrences.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score``.  Equal scores rank by ``a``, then by phrase.  Null texts are
    empty, a null language is ``und``, and repeated rows count each time.  Counts of up to
    10 ** 16 are exact.  Only ``text`` and ``lang`` are read.
    """
    require_checkpoint_dir(documents.sparkSession)
    merged = count_phrases(documents, least_count).withColumn("phrase", _phrase("first", "second", "third")).checkpoint()
    counts = merged.select("lang", "phrase", "n")
    phrases = merged.filter("second is not null").withColumnRenamed("n", "a")
    triples = phrases.filter("third is not null")

    def cut(whole: DataFrame, k: int, left: Column, right: Column) -> DataFrame:
        return whole.select("lang", "phrase", "a", F.lit(k).alias("k"), left.alias("left"), right.alias("right"))

    cuts = (
        cut(phrases, 1, F.col("first"), _phrase("second", "third"))
        .unionByName(cut(triples, 2, _phrase("first", "second"), F.col("third")))
        .join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    )
    exact = {name: F.col(name).cast("decimal(20,0)") for name in ("a", "l", "r")}
    scored = cuts.select(
        "*", (F.lit(1_000_000).cast("decimal(7,0)") * exact["a"] * exact["a"]).alias("top"), (exact["l"] * exact["r"]).alias("bottom")
    ).withColumn("score", F.expr("top div bottom"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inside = (
        triples.select("lang", "a", F.explode(F.array(_phrase("first", "second"), _phrase("second", "third"))).alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = merged.filter("first is null").select("lang", "n")
    return (
        lowest.join(inside, ["lang", "phrase"], "left")
        .filter(F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a")))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        .withColumn("rank", F.row_number().over(order).cast("long"))
        .filter(F.col("rank") <= most)
        .join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
