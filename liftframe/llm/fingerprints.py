"""Document fingerprints by one-permutation MinHash.

Every shingle is hashed once.  The hash says which bin the shingle falls into and
how it ranks there, and each bin keeps its lowest rank.  An empty bin copies a full
one that a hash of its own number picks, which is the same for all documents
(optimal densification).  A fingerprint stores a few low bits of each bin, and the
likeness of two fingerprints is corrected for bits that agree by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftframe.llm.words import mix, shingle_set, slices

BINS = 256
BITS = 8
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


@lru_cache(maxsize=4)
def _donors(bins: int) -> np.ndarray:
    """For each attempt and bin, the bin to copy from."""
    attempts = np.arange(1, 33, dtype=np.uint64)[:, None]
    own = np.arange(bins, dtype=np.uint64)[None, :]
    return (mix(attempts * np.uint64(0xA0761D6478BD642F) + own + np.uint64(1)) % np.uint64(bins)).astype(np.int64)


def fingerprint(shingles: np.ndarray, bins: int = BINS, bits: int = BITS) -> bytes:
    """The packed low-order bits of each bin's minimum; all zero for an empty set."""
    if not len(shingles):
        return bytes(bins * bits // 8)
    mixed = mix(shingles + np.uint64(0x9E3779B97F4A7C15))
    low = np.full(bins, _EMPTY)
    np.minimum.at(low, (mixed % np.uint64(bins)).astype(np.int64), mixed)
    full = low != _EMPTY
    out = low.copy()
    empty = np.flatnonzero(~full)
    for donors in _donors(bins):
        if not len(empty):
            break
        found = full[donors[empty]]
        out[empty[found]] = low[donors[empty[found]]]
        empty = empty[~found]
    if len(empty):
        out[empty] = low[full].min()
    values = (mix(out) & np.uint64((1 << bits) - 1)).astype(np.uint16)
    return np.packbits((values[:, None] >> np.arange(bits, dtype=np.uint16)) & 1).tobytes()


def likeness(a: bytes, b: bytes, bins: int = BINS, bits: int = BITS) -> float:
    """Estimated Jaccard similarity, 0 to 1: the share of equal bins less those equal by chance."""
    if a == b:
        return 1.0
    differ = (np.frombuffer(a, np.uint8) ^ np.frombuffer(b, np.uint8)) != 0
    if bits != 8:
        differ = np.unpackbits(np.frombuffer(a, np.uint8) ^ np.frombuffer(b, np.uint8)).reshape(bins, bits).any(1)
    chance = 1 / (1 << bits)
    return float(max(0.0, (1 - differ.mean() - chance) / (1 - chance)))


def compare_texts(texts: DataFrame, column: str, others: list[str], bins: int = BINS, bits: int = BITS) -> DataFrame:
    """Fingerprint text columns and compare the first with the others.

    Adds ``<name>_fingerprint``, a hex string, for every text column and ``near_<name>``,
    0 to 1, for the others.  Equal texts have equal fingerprints.  Null texts and texts
    without words have the fingerprint of the empty set, which is like itself only.  The
    texts are dropped; other columns stay.
    """
    columns = [column, *others]
    kept = [f for f in texts.schema.fields if f.name not in columns]
    schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
        + [f"`{c}_fingerprint` string" for c in columns]
        + [f"`near_{c}` double" for c in others]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            known: dict[bytes | None, bytes] = {}

            def of(text: bytes | None) -> bytes:
                if text not in known:
                    known[text] = fingerprint(shingle_set(text), bins, bits)
                return known[text]

            made = {c: [of(t.as_py()) for t in batch[c]] for c in columns}
            out = {f.name: batch[f.name] for f in kept}
            out |= {f"{c}_fingerprint": pa.array([f.hex() for f in made[c]], pa.string()) for c in columns}
            out |= {
                f"near_{c}": pa.array([likeness(a, b, bins, bits) for a, b in zip(made[column], made[c])], pa.float64())
                for c in others
            }
            yield pa.RecordBatch.from_pydict(out)

    binary = texts.select(*[F.col(f.name) for f in kept], *[F.col(c).cast("binary").alias(c) for c in columns])
    return binary.mapInArrow(run, schema)
