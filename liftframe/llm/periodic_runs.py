"""Find stretches of text that repeat themselves, and write each once.

A run is a stretch of consecutive words with a smallest period q: words q apart are
equal, and no neighbouring word continues the stretch.  It counts if it has at least
``LEAST_WORDS`` words and ``LEAST_TURNS`` periods.

Every word of such a run occurs ``LEAST_TURNS`` times or more in it.  So a word that
is rarer than that within a segment lies in no run, and splits the segment; this goes
on until no segment has a rare word.  Ordinary prose falls apart at once.  In what is
left, the lag from each window of words to its next copy is scanned: a run of period q
is a stretch of windows whose lag is q.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftframe.llm.words import slices

LEAST_WORDS = 6
LEAST_TURNS = 4
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RUN_TYPE = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def frequent_segments(ids: np.ndarray) -> list[np.ndarray]:
    """Positions of the stretches in which every word occurs ``LEAST_TURNS`` times or more."""
    found, open_positions = [], np.arange(len(ids))
    base = int(ids.max()) + 1 if len(ids) else 1
    while len(open_positions):
        segment = np.cumsum(np.diff(open_positions, prepend=open_positions[0]) > 1)
        _, at, counts = np.unique(segment * base + ids[open_positions], return_inverse=True, return_counts=True)
        rare = counts[at] < LEAST_TURNS
        split = np.zeros(segment[-1] + 1, bool)
        split[segment[rare]] = True
        stable = ~split[segment]
        done = open_positions[stable]
        found += np.split(done, np.flatnonzero(np.diff(done) > 1) + 1) if len(done) else []
        open_positions = open_positions[~stable & ~rare]
    return [positions for positions in found if len(positions) >= LEAST_WORDS]


def scan_lags(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of the runs in one segment.

    Windows of w words show the periods above w / 2 and up to w: inside such a run, the
    next copy of a window is exactly one period away.  Windows double until no period
    could fit, so a segment of n words costs log n sorts.
    """
    n, width, names, found = len(ids), 1, ids, []
    while n >= LEAST_TURNS * (width // 2 + 1) and len(names):
        order = np.argsort(names, kind="stable")
        changes = np.diff(names[order]) != 0
        lags = np.zeros(len(names), np.int64)
        lags[order[:-1][~changes]] = np.diff(order)[~changes]
        if not lags.any():
            break
        at = np.flatnonzero((lags > width // 2) & (lags <= width))
        if len(at):
            first = np.flatnonzero(np.r_[True, (np.diff(at) > 1) | (np.diff(lags[at]) != 0)])
            start, last, period = at[first], at[np.r_[first[1:], len(at)] - 1], lags[at[first]]
            length = last - start + width + period
            full = length >= np.maximum(LEAST_WORDS, LEAST_TURNS * period)
            found += zip(start[full].tolist(), length[full].tolist(), period[full].tolist())
        ranks = np.empty(len(names), np.int64)
        ranks[order] = np.r_[0, np.cumsum(changes)]
        names = ranks[: max(0, len(ranks) - width)] * len(ranks) + ranks[width:]
        width *= 2
    return found


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start, then period."""
    if len(words) < LEAST_WORDS:
        return []
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    if len(numbers) > len(words) - LEAST_TURNS + 1:
        return []
    return sorted(
        (int(positions[0]) + start, length, period)
        for positions in frequent_segments(ids)
        for start, length, period in scan_lags(ids[positions])
    )


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without those that any run has after its first period."""
    if not runs:
        return b" ".join(words)
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(keep).tolist()])


def collapse_texts(documents: DataFrame) -> DataFrame:
    """Replace ``text`` by ``runs`` and ``collapsed``, the text with each run written once.

    A word is a maximal run of characters other than the space and U+0009 to U+000D; case
    counts.  ``runs`` is an array of ``start`` (word number), ``length`` and ``period``, in
    that order.  Null texts and texts without words have no runs, and collapse to the empty
    text.  Every row is judged by itself, repeated ones too.  Other columns stay, but for
    those named ``runs`` or ``collapsed``, which are replaced.
    """
    kept = [f for f in documents.schema.fields if f.name not in ("text", "runs", "collapsed")]
    schema = T.StructType(
        [*kept, T.StructField("runs", T.ArrayType(_RUN_TYPE)), T.StructField("collapsed", T.StringType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs, collapsed = [], []
            for text in batch["text"]:
                words = (text.as_py() or b"").split()
                found = find_runs(words)
                runs.append([dict(zip(("start", "length", "period"), one)) for one in found])
                collapsed.append(collapse(words, found))
            made = [pa.array(runs, pa.list_(_RUN)), pa.array(collapsed, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), *made], schema.names)

    return documents.select(*[F.col(f"`{f.name}`") for f in kept], F.col("text").cast("binary").alias("text")).mapInArrow(
        run, schema
    )
