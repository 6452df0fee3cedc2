"""A compact filter of ids, which spares the rows that a join would drop their shuffle.

Each id sets one bit of a table.  The filter lets every id through that it was made from,
and a few others, so an exact join must follow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

LEAST_BITS = 1 << 16
MOST_BITS = 1 << 27  # 16 MB, however many ids there are; with more than 100 million it lets most rows through
SLICES = 16


def _places(ids: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    at = ids.astype(np.int64) & (bits - 1)
    return at >> 3, (1 << (at & 7)).astype(np.uint8)


def _set_bits(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(bits // 8, np.uint8)
        for batch in batches:
            np.bitwise_or.at(table, *_places(np.asarray(batch["id"]), bits))
        parts = {i: part for i, part in enumerate(np.split(table, SLICES)) if part.any()}
        yield pa.RecordBatch.from_pydict(
            {"slice": pa.array(parts, pa.int32()), "bits": pa.array([p.tobytes() for p in parts.values()], pa.binary())}
        )

    return run


def _join_bits(key: tuple, tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for table in tables:
        for part in table["bits"]:
            total = total | np.frombuffer(part.as_py(), np.uint8)
    yield pa.RecordBatch.from_pydict({"slice": pa.array([key[0].as_py()], pa.int32()), "bits": pa.array([total.tobytes()], pa.binary())})


def id_filter(ids: DataFrame) -> np.ndarray:
    """The filter for ``id``, a column of 64-bit hashes without nulls."""
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << (32 * ids.count()).bit_length()))
    parts = ids.select("id").mapInArrow(_set_bits(bits), "slice int, bits binary")
    table = np.zeros((SLICES, bits // 8 // SLICES), np.uint8)
    for row in parts.groupBy("slice").applyInArrow(_join_bits, "slice int, bits binary").collect():
        table[row.slice] = np.frombuffer(row.bits, np.uint8)
    return table.ravel()


def may_have(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which of the ids pass the filter."""
    at, bit = _places(ids, 8 * len(table))
    return (table[at] & bit) != 0
