"""Language-model scores from a hashed maximum-entropy model.

The probability of a word is that of its class, given the words before it, times that
of the word within its class, given the same words.  Classes are the most common word
endings; the end of a text is a class of its own.  Both factors are softmaxes over
hashed features: the word before, the ones two and three back (skips), and the last two
together.  The most frequent words of a class have a place of their own in the second
softmax; the others share places by their hash, and have their plain share of the place.
Tasks train on their own documents, and their weight changes are averaged.

Texts are split once, into a table of word names that all later passes read.  Word counts
are exact for any vocabulary.  They are summed in ranges of word hashes.  The most
frequent words, a fixed number of them, are looked up where the text is scored; the other
words of a text are sent to the range that has their counts.  The feature tables grow with
the cube root of the training tokens, so that they can always be broadcast.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftframe.llm.words import mix, slices, split_words
from liftframe.session import require_checkpoint_dir, state_path

CLASSES = 32
OWN_PLACES, PLACES = 16, 32  # of a class, for single frequent words and in all
TOP_WORDS = 1 << 18
TOKENS_PER_RANGE = 20_000_000
STEP_TOKENS = 4096
ADDED = 0.1  # count that every word has beyond its own
_MEMO_ENTRIES, _MEMO_BYTES = 400_000, 64
_HELD_WORDS = 1 << 20
_SLICE = 1 << 16  # weights that are averaged together
_ENDING = np.uint64(0xFFFF)
END = np.uint64(0)  # the word that ends a text; no word has this name


class _Names(dict):
    """Word to its name: 48 bits of its hash, then its last two bytes."""

    def __missing__(self, word: bytes) -> int:
        value = (xxhash.xxh3_64_intdigest(word) | 1 << 63) & ~0xFFFF | int.from_bytes(word[-2:], "big")
        if len(word) <= _MEMO_BYTES:
            if len(self) >= _MEMO_ENTRIES:
                self.clear()
            self[word] = value
        return value


_NAMES = _Names()


def text_names(text: bytes | None) -> np.ndarray:
    words = split_words(text)
    names = np.empty(len(words) + 1, np.uint64)
    names[:-1] = np.fromiter(map(_NAMES.__getitem__, words), np.uint64, len(words))
    names[-1] = END
    return names


def _name_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        named = [text_names(t.as_py()) for t in batch["text"]]
        columns = [batch["doc_id"], batch["lesson"], pa.array(map(len, named), pa.int64()), pa.array([n.tobytes() for n in named], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lesson", "n_tokens", "names"])


def _joined(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The word names of all texts of a batch, and where each text starts."""
    sizes = batch["n_tokens"].to_numpy(zero_copy_only=False)
    return np.frombuffer(b"".join(batch["names"].to_pylist()), np.uint64), np.cumsum(sizes) - sizes


def _ranges_of(names: np.ndarray, ranges: int) -> np.ndarray:
    return (mix(names) % np.uint64(ranges)).astype(np.int64)


def _by_range(names: np.ndarray, values: np.ndarray, ranges: int, column: str) -> dict[str, pa.Array]:
    """Names and a value of each, packed into one row for each range."""
    owner = _ranges_of(names, ranges)
    order = np.argsort(owner, kind="stable")
    own, cuts = np.unique(owner[order], return_index=True)
    parts = np.split(order, cuts[1:]) if len(own) else []
    return {
        "range": pa.array(own, pa.int32()),
        "names": pa.array([names[p].tobytes() for p in parts], pa.binary()),
        column: pa.array([values[p].tobytes() for p in parts], pa.binary()),
    }


def _sum_counts(names: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(names, return_inverse=True)
    return found, np.bincount(at, counts, len(found)).astype(np.int64)


def _count_words(ranges: int):
    """Word counts of a task, by range; they leave whenever many distinct words have come together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in slices(batches):
            more, times = np.unique(np.frombuffer(b"".join(batch["names"].to_pylist()), np.uint64), return_counts=True)
            names, counts = _sum_counts(np.r_[names, more], np.r_[counts, times])
            if len(names) > _HELD_WORDS:
                yield pa.RecordBatch.from_pydict(_by_range(names, counts, ranges, "counts"))
                names, counts = names[:0], counts[:0]
        yield pa.RecordBatch.from_pydict(_by_range(names, counts, ranges, "counts"))

    return run


def _merge_counts(table: pa.Table) -> pa.Table:
    names, counts = _sum_counts(
        np.frombuffer(b"".join(table["names"].to_pylist()), np.uint64),
        np.frombuffer(b"".join(table["counts"].to_pylist()), np.int64),
    )
    return pa.table({"range": table["range"][:1], "names": pa.array([names.tobytes()]), "counts": pa.array([counts.tobytes()])})


def _each_range(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in slices(batches):
        for names, counts in zip(batch["names"], batch["counts"]):
            yield np.frombuffer(names.as_py(), np.uint64), np.frombuffer(counts.as_py(), np.int64)


def _endings_of(names: np.ndarray) -> np.ndarray:
    return (names & _ENDING).astype(np.int64)


def _size_of(counts: np.ndarray) -> np.ndarray:
    """Counts on a logarithmic scale that ends below 2,048."""
    return (np.log2(counts) * 32).astype(np.int64)


def _shared_places(names: np.ndarray) -> np.ndarray:
    return OWN_PLACES + ((mix(names) >> np.uint64(40)) % np.uint64(PLACES - OWN_PLACES)).astype(np.int64)


def _sum_at(counted: DataFrame, measure, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens and distinct words by the number, below ``length``, that ``measure`` gives each word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, words = np.zeros(length), np.zeros(length, np.int64)
        for names, counts in _each_range(batches):
            real = names != END
            at = measure(names[real], counts[real])
            tokens += np.bincount(at, counts[real], length)
            words += np.bincount(at, minlength=length)
        used = np.flatnonzero(words)
        yield pa.RecordBatch.from_pydict({"at": used, "tokens": tokens[used].astype(np.int64), "words": words[used]})

    sums = counted.mapInArrow(run, "at long, tokens long, words long").groupBy("at").agg(F.sum("tokens"), F.sum("words")).collect()
    total = np.zeros((2, length), np.int64)
    for at, tokens, words in sums:
        total[:, at] = tokens, words
    return total[0], total[1]


@dataclass
class Vocabulary:
    """What training and scoring need to know of all training texts; its size does not grow with them."""

    texts: int
    class_of: np.ndarray  # by ending
    place_tokens: np.ndarray  # by class and place
    place_words: np.ndarray
    top_names: np.ndarray
    top_counts: np.ndarray
    top_places: np.ndarray  # -1 where a word shares its place

    @property
    def tokens(self) -> int:
        return self.texts + int(self.place_tokens.sum())

    @property
    def words(self) -> int:
        return min(self.texts, 1) + int(self.place_words.sum())

    def classes(self, names: np.ndarray) -> np.ndarray:
        return np.where(names == END, 0, self.class_of[_endings_of(names)])

    def look_up(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each name's count, 0 if it is not among the frequent ones, and its place in its class."""
        if not len(self.top_names):
            return np.zeros(len(names), np.int64), _shared_places(names)
        at = np.minimum(np.searchsorted(self.top_names, names), len(self.top_names) - 1)
        here = self.top_names[at] == names
        place = np.where(here, self.top_places[at], -1)
        return np.where(here, self.top_counts[at], 0), np.where(place < 0, _shared_places(names), place)

    def expected(self) -> tuple[np.ndarray, np.ndarray]:
        """Logarithms of the shares of classes, and of places within classes, whatever the words before."""
        classes = np.r_[self.texts, self.place_tokens[1:].sum(1)] + 1.0
        places = self.place_tokens + 0.5
        return np.log(classes / classes.sum()).astype(np.float32), np.log(places / places.sum(1, keepdims=True)).astype(np.float32)


def read_vocabulary(counted: DataFrame, texts: int, top_words: int = TOP_WORDS) -> Vocabulary:
    endings, _ = _sum_at(counted, lambda names, _: _endings_of(names), 1 << 16)
    common = np.argsort(-endings, kind="stable")[: CLASSES - 2]
    class_of = np.ones(1 << 16, np.int64)
    class_of[common] = np.arange(2, CLASSES)
    _, sizes = _sum_at(counted, lambda _, counts: _size_of(counts), 1 << 11)
    least = int(np.argmax(np.cumsum(sizes[::-1])[::-1] <= top_words))

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, counts in _each_range(batches):
            keep = (_size_of(counts) >= least) & (names != END)
            yield pa.RecordBatch.from_pydict({"names": [names[keep].tobytes()], "counts": [counts[keep].tobytes()]})

    rows = counted.mapInArrow(frequent, "names binary, counts binary").collect()
    top = np.frombuffer(b"".join(r.names for r in rows), np.uint64)
    order = np.argsort(top)
    top, count = top[order], np.frombuffer(b"".join(r.counts for r in rows), np.int64)[order]

    place_of = lambda names, _: class_of[_endings_of(names)] * PLACES + _shared_places(names)
    tokens, words = _sum_at(counted, place_of, CLASSES * PLACES)
    group = class_of[_endings_of(top)]
    order = np.lexsort((top, -count, group))
    rank = np.arange(len(top)) - np.searchsorted(group[order], group[order])
    own, place = order[rank < OWN_PLACES], np.full(len(top), -1)
    place[own] = rank[rank < OWN_PLACES]
    for total, part in ((tokens, count[own]), (words, np.ones(len(own), np.int64))):
        np.subtract.at(total, place_of(top[own], None), part)
        np.add.at(total, group[own] * PLACES + place[own], part)
    if texts:  # the end of a text is looked up like a word
        top, count, place = np.r_[END, top], np.r_[texts, count], np.r_[-1, place]
    return Vocabulary(texts, class_of, tokens.reshape(CLASSES, PLACES), words.reshape(CLASSES, PLACES), top, count, place)


def features(names: np.ndarray, starts: np.ndarray, bits: int) -> np.ndarray:
    """Rows of each token's context in a table of 2 ** ``bits``; a text begins without any."""
    before = []
    place = np.arange(len(names)) - np.repeat(starts, np.diff(np.r_[starts, len(names)]))
    for back in (1, 2, 3):
        word = np.zeros(len(names), np.uint64)
        word[back:] = names[:-back] if back < len(names) else names[:0]
        before.append(np.where(place >= back, word, np.uint64(0)))
    one, two, three = before
    keys = [one + np.uint64(1), two + np.uint64(2), three + np.uint64(3), mix(one + np.uint64(4)) + two]
    return np.stack([(mix(key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64) for key in keys], 1)


def within_class(rows: np.ndarray, classes: np.ndarray, bits: int) -> np.ndarray:
    """Rows of the same contexts for the words of a class."""
    return (rows + classes[:, None] * 40503) & ((1 << bits) - 1)


def softmax(weights: np.ndarray, rows: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Shares for each row of features; without any weights they are the expected ones."""
    logits = np.take(weights, rows[:, 0], axis=0)
    logits += expected
    for k in range(1, rows.shape[1]):
        logits += np.take(weights, rows[:, k], axis=0)
    np.clip(logits, -80, 80, out=logits)
    np.exp(logits, out=logits)
    logits /= (logits @ np.ones(logits.shape[1], np.float32))[:, None]
    return logits


def train_on(weights: np.ndarray, history: np.ndarray, rows: np.ndarray, expected: np.ndarray, target: np.ndarray, rate: float) -> None:
    """One gradient step in place, each row's step shrinking with what it has seen."""
    slope = softmax(weights, rows, expected)
    slope[np.arange(len(rows)), target] -= 1
    flat = rows.ravel()
    order = np.argsort(flat.astype(np.uint16), kind="stable")  # numbers of 16 bits are sorted by counting
    if len(weights) > 1 << 16:
        order = order[np.argsort((flat[order] >> 16).astype(np.uint16), kind="stable")]
    cuts = np.flatnonzero(np.diff(flat[order], prepend=-1))
    used, size = flat[order[cuts]], np.diff(cuts, append=len(order))
    total, repeated = np.take(slope, order[cuts] // rows.shape[1], axis=0), size > 1
    if repeated.any():
        tokens = order[np.repeat(repeated, size)] // rows.shape[1]
        pairs = np.take(slope.view(np.complex64), tokens, axis=0)  # two numbers are added at a time
        total[repeated] = np.add.reduceat(pairs, np.cumsum(size[repeated]) - size[repeated], axis=0).view(np.float32)
    history[used] += np.einsum("ij,ij->i", total, total)
    total *= (-rate / np.sqrt(history[used]))[:, None]
    total += np.take(weights, used, axis=0)
    whole_row = np.dtype((np.void, weights.itemsize * weights.shape[1]))
    weights.view(whole_row)[used] = total.view(whole_row)


def _known_words(known: Vocabulary, names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class, count and place of every token, each distinct word being looked up once."""
    found, at = np.unique(names, return_inverse=True)
    counts, places = known.look_up(found)
    return known.classes(found)[at], counts[at], places[at]


def table_bits(tokens: int) -> int:
    """The feature tables have 64 rows for the cube root of the tokens, rounded up to a power of two."""
    return int(np.ceil(np.log2(64 * max(tokens, 1) ** (1 / 3))))


def _average(table: pa.Table) -> pa.Table:
    """The mean of weight changes, by the tokens behind them."""
    tokens = table["tokens"].to_pylist()
    total = sum(np.frombuffer(c.as_py(), np.float16).astype(np.float64) * n for c, n in zip(table["change"], tokens))
    mean = (total / max(1, sum(tokens))).astype(np.float16)
    return pa.table({"slice": table["slice"][:1], "team": table["team"][:1], "tokens": [sum(tokens)], "change": pa.array([mean.tobytes()])})


def fit(lessons: DataFrame, vocabulary: Vocabulary, passes: int = 1, rate: float = 0.6) -> np.ndarray:
    """The tables of both softmaxes after ``passes`` over all training texts.

    ``lessons`` has the word names of the texts.  A task gets at least four times as much
    text as its tables hold, so that averaging costs less than reading.
    """
    bits = table_bits(vocabulary.tokens)
    weights = np.zeros((2, 1 << bits, CLASSES), np.float32)
    lessons = lessons.select("n_tokens", "names").coalesce(max(1, vocabulary.tokens // weights.size))
    for _ in range(passes):
        state = lessons.sparkSession.sparkContext.broadcast((weights, vocabulary))

        def run(batches: Iterator[pa.RecordBatch], state=state) -> Iterator[pa.RecordBatch]:
            begin, known = state.value
            own, history, seen = begin.copy(), np.ones(begin.shape[:2], np.float32), 0
            by_class, by_place = known.expected()
            for batch in slices(batches):
                names, starts = _joined(batch)
                rows = features(names, starts, bits)
                classes, _, places = _known_words(known, names)
                for i in range(0, len(names), STEP_TOKENS):
                    part, group = rows[i : i + STEP_TOKENS], classes[i : i + STEP_TOKENS]
                    train_on(own[0], history[0], part, by_class, group, rate)
                    word = group > 0
                    if word.any():
                        part, group, target = part[word], group[word], places[i : i + STEP_TOKENS][word]
                        train_on(own[1], history[1], within_class(part, group, bits), by_place[group], target, rate)
                seen += len(names)
            own -= begin
            changes = own.reshape(-1, min(_SLICE, own.size)).astype(np.float16)
            for i, change in enumerate(changes if seen else []):
                team = TaskContext.get().partitionId() // 64
                yield pa.RecordBatch.from_pydict({"slice": [i], "team": [team], "tokens": [seen], "change": [change.tobytes()]})

        schema = "slice long, team long, tokens long, change binary"
        teams = lessons.mapInArrow(run, schema).groupBy("slice", "team").applyInArrow(_average, schema)
        changes = teams.groupBy("slice").applyInArrow(_average, schema).orderBy("slice").collect()
        if changes:
            weights = weights + np.frombuffer(b"".join(c.change for c in changes), np.float16).reshape(weights.shape)
    return weights


_SCORED = "row long, doc_id long, n_tokens long, n_known long, counts_log double, model_log double, range int, names binary, rows binary"


def _score(state, ranges: int):
    """A row for each text, and the words whose counts are elsewhere, packed by range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, known = state.value
        bits = weights.shape[1].bit_length() - 1
        next_row = TaskContext.get().partitionId() << 33
        by_class, by_place = known.expected()
        shared = np.log10(known.place_tokens + ADDED * (known.place_words + 1))
        columns = [c.split() for c in _SCORED.split(", ")]
        kinds = {"long": pa.int64(), "double": pa.float64(), "int": pa.int32(), "binary": pa.binary()}
        for batch in slices(batches):
            names, starts = _joined(batch)
            rows = features(names, starts, bits)
            classes, counts, places = _known_words(known, names)
            chosen = np.empty(len(names), np.float32)
            for i in range(0, len(names), 512):
                part, group, place = rows[i : i + 512], classes[i : i + 512], places[i : i + 512]
                each = np.arange(len(part))
                word = softmax(weights[1], within_class(part, group, bits), by_place[group])[each, place]
                chosen[i : i + 512] = softmax(weights[0], part, by_class)[each, group] * np.where(group > 0, word, 1)
            logs = np.log10(counts + ADDED)
            alone = (places < OWN_PLACES) | (classes == 0)
            # The log of a word's count is added to this later, so it must cancel where a word has a place of its own.
            model = np.log10(np.maximum(chosen, 1e-30)).astype(np.float64) - np.where(alone, logs, shared[classes, places])
            here = counts > 0
            logs[~here] = 0
            sums = [np.add.reduceat(v, starts) for v in (here.astype(np.int64), logs, model)]
            each = [next_row + np.arange(batch.num_rows), batch["doc_id"], batch["n_tokens"], *sums]
            blank = [pa.nulls(batch.num_rows, kinds[k]) for _, k in columns[6:]]
            yield pa.RecordBatch.from_arrays([*(a if isinstance(a, pa.Array) else pa.array(a) for a in each), *blank], [n for n, _ in columns])
            row_of = next_row + np.repeat(np.arange(batch.num_rows), np.diff(np.r_[starts, len(names)]))
            packed = _by_range(names[~here], row_of[~here], ranges, "rows")
            yield pa.RecordBatch.from_pydict({n: pa.nulls(len(packed["range"]), kinds[k]) for n, k in columns[:6]} | packed)
            next_row += batch.num_rows

    return run


def _look_up(asked: pa.Table, counted: pa.Table) -> pa.Table:
    """For each text, the logarithms of the counts of its words of this range, summed."""
    names = np.frombuffer(b"".join(asked["names"].to_pylist()), np.uint64)
    rows = np.frombuffer(b"".join(asked["rows"].to_pylist()), np.int64)
    known = np.frombuffer(b"".join(counted["names"].to_pylist()), np.uint64)
    counts = np.frombuffer(b"".join(counted["counts"].to_pylist()), np.int64)
    found = np.zeros(len(names), np.int64)
    if len(known):
        at = np.searchsorted(known, names)
        at[at == len(known)] = 0
        found = np.where(known[at] == names, counts[at], 0)
    texts, at = np.unique(rows, return_inverse=True)
    return pa.table(
        {
            "row": texts,
            "known": np.bincount(at, found > 0, len(texts)).astype(np.int64),
            "log": np.bincount(at, np.log10(found + ADDED), len(texts)).astype(np.float64),
        }
    )


def score_documents(documents: DataFrame, lesson: Column, ranges: int | None = None, passes: int = 1) -> DataFrame:
    """Score every text of ``documents`` with a model of those for which ``lesson`` holds.

    Returns ``doc_id``; ``n_tokens``, the words and one end; ``n_known``, those that occur
    in training; ``train_tokens``; ``base_score``, the log10 probability under word counts
    alone, 0.1 being added to each; and ``score``, the model's.  A null or empty text is
    its end.  Without training texts all words are unknown.  Every row gives a row; other
    columns are ignored.  Counts are summed in ``ranges`` parts, by default more for more text.
    """
    spark = documents.sparkSession
    require_checkpoint_dir(spark)
    path = state_path(spark, f"word-names-{uuid.uuid4().hex}")
    texts = documents.select("doc_id", F.coalesce(lesson, F.lit(False)).alias("lesson"), F.col("text").cast("binary").alias("text"))
    texts.mapInArrow(_name_words, "doc_id long, lesson boolean, n_tokens long, names binary").write.parquet(path)
    named = spark.read.parquet(path)
    lessons = named.filter("lesson")
    n_texts, tokens = lessons.agg(F.count("*"), F.coalesce(F.sum("n_tokens"), F.lit(0))).first()
    ranges = ranges or max(64, tokens // TOKENS_PER_RANGE)
    counted = (
        lessons.select("names")
        .mapInArrow(_count_words(ranges), "range int, names binary, counts binary")
        .groupBy("range")
        .applyInArrow(_merge_counts, "range int, names binary, counts binary")
        .checkpoint()
    )
    vocabulary = read_vocabulary(counted, n_texts)
    state = spark.sparkContext.broadcast((fit(lessons, vocabulary, passes), vocabulary))
    scored = named.select("doc_id", "n_tokens", "names").mapInArrow(_score(state, ranges), _SCORED).checkpoint()
    asked = scored.filter(F.col("range").isNotNull()).select("range", "names", "rows")
    rest = (
        asked.groupBy("range")
        .cogroup(counted.groupBy("range"))
        .applyInArrow(_look_up, "row long, known long, log double")
        .groupBy("row")
        .agg(F.sum("known").alias("known"), F.sum("log").alias("log"))
    )
    words = vocabulary.words
    logs = F.col("counts_log") + F.coalesce("log", F.lit(0.0))
    return (
        scored.filter(F.col("row").isNotNull())
        .join(rest, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            (logs - F.col("n_tokens") * F.lit(float(np.log10(tokens + ADDED * (words + 1))))).alias("base_score"),
            (logs + F.col("model_log")).alias("score"),
        )
    )
