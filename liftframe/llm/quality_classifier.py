"""Quality classifier on subword embeddings.

A word is itself and its character n-grams, all hashed to one table of learned
vectors.  A document is the average of its words, and a softmax layer on top gives
the probability of each label.  Training is stochastic gradient descent in numpy on a
bounded sample of the labelled documents.  The label depends on the vectors only
through a sum, so scoring needs one number for each table row, whatever the text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftframe.llm.words import slices

ROWS = 1 << 16
SIZE = 8
GRAMS = (3, 4)
AGAIN = b"\0 again"
SAMPLE_ROWS = 3_000
_MEMO_ENTRIES = 200_000


@dataclass(frozen=True)
class QualityModel:
    """``rows[i]`` is what table row i adds to the log-odds of label 1."""

    rows: np.ndarray
    bias: float


def tokens(text: bytes | None) -> list[bytes]:
    """The words, and one marker for each word that only repeats the word before it."""
    words = text.split() if text else []
    return words + [AGAIN] * sum(map(eq, words, words[1:]))


def word_parts(word: bytes) -> set[bytes]:
    """The word with its ends marked, and its n-grams."""
    marked = b"<" + word + b">"
    return {marked} | {marked[i : i + n] for n in GRAMS for i in range(len(marked) - n + 1)}


def word_features(word: bytes) -> np.ndarray:
    """Table rows of a word's parts."""
    parts = word_parts(word)
    return np.fromiter((xxhash.xxh3_64_intdigest(p) % ROWS for p in parts), np.int64, len(parts))


def _document_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of a text and their weights, which add up to 1."""
    counts = Counter(tokens(text.encode("utf-8")))
    total = sum(counts.values())
    rows = [word_features(w) for w in counts]
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.float32)
    weights = np.concatenate([np.full(len(r), c / (total * len(r))) for r, c in zip(rows, counts.values())])
    found, at = np.unique(np.concatenate(rows), return_inverse=True)
    return found, np.bincount(at, weights).astype(np.float32)


def fit(texts: list[str], labels: list[int], epochs: int = 5, rate: float = 10.0, seed: int = 7) -> QualityModel:
    """Train on texts labelled 0 or 1; without texts every score is one half."""
    if not texts:
        return QualityModel(np.zeros(ROWS, np.float32), 0.0)
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / SIZE, 1 / SIZE, (ROWS, SIZE)).astype(np.float32)
    top = np.zeros((SIZE, 2), np.float32)
    bias = np.zeros(2, np.float32)
    features = [_document_features(t) for t in texts]
    steps, done = epochs * len(texts), 0
    for _ in range(epochs):
        for i in random.permutation(len(texts)):
            rows, weights = features[i]
            now = rate * (1 - done / steps)
            done += 1
            own = vectors[rows]
            hidden = weights @ own
            logits = hidden @ top + bias
            share = np.exp(logits - logits.max())
            share /= share.sum()
            share[labels[i]] -= 1
            vectors[rows] = own - now * weights[:, None] * (top @ share)
            top -= 0.01 * now * np.outer(hidden, share)
            bias -= 0.001 * now * share
    return QualityModel((vectors @ (top[:, 1] - top[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on the texts of at most ``sample_rows`` labelled documents, chosen by a hash of doc_id.

    Rows with a null doc_id, label or text are left out; of a doc_id that is labelled
    more than once, one label counts.
    """
    chosen = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    rows = documents.select("doc_id", "text").dropna().join(chosen, "doc_id").select("doc_id", "text", "label").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text))
    return fit([r.text for r in rows], [r.label for r in rows])


class _PartScores(dict):
    """Part of a word to the value of its table row; only n-grams are kept, and emptied when full."""

    def __init__(self, rows: np.ndarray):
        super().__init__()
        self.rows = rows

    def __missing__(self, part: bytes) -> float:
        value = float(self.rows[xxhash.xxh3_64_intdigest(part) % ROWS])
        if len(part) <= max(GRAMS):
            if len(self) >= _MEMO_ENTRIES:
                self.clear()
            self[part] = value
        return value


class _WordScores(dict):
    """Word to the mean of its table rows; emptied when full.

    New words come up in every text, but nearly all of their n-grams are known.
    """

    def __init__(self, rows: np.ndarray):
        super().__init__()
        self.parts = _PartScores(rows)

    def __missing__(self, word: bytes) -> float:
        if len(self) >= _MEMO_ENTRIES:
            self.clear()
        parts = word_parts(word)
        values = np.fromiter(map(self.parts.__getitem__, parts), np.float32, len(parts))
        value = self[word] = float(np.add.reduce(values) / len(parts))
        return value


def score_texts(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, to the columns of ``documents``.

    Only the text is read.  Null texts and texts without words get the score of no
    evidence, the model's bias.  A column of that name is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    documents = documents.drop("score")
    schema = documents.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known = _WordScores(model.rows)
        for batch in slices(batches):
            odds = np.full(batch.num_rows, model.bias)
            for i, text in enumerate(batch["text"].cast(pa.binary())):
                if words := tokens(text.as_py()):
                    odds[i] += np.fromiter(map(known.__getitem__, words), np.float64, len(words)).mean()
            yield batch.append_column("score", pa.array(1 / (1 + np.exp(-odds))))

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    return documents.mapInArrow(run, columns + ", score double")


def held_out(doc_id: str, folds: int) -> Column:
    """Whether a document belongs to the fold that is kept out of training."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds == 0
