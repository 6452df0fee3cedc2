"""Find rows that share keys: packed key postings, dealt to tasks by key range.

Each input batch sends one row per key range, which holds its sorted keys and
their nodes as packed 64-bit integers.  That costs 16 bytes a posting instead of
a whole shuffled row, and repeated postings of a batch are dropped before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

PACKED = "range int, keys binary, nodes binary"
MEMBERS = "list long, node long"


def distinct_pairs(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (key, node) pairs in order of key, then node."""
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    keep = np.ones(len(keys), bool)
    keep[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
    return keys[keep], nodes[keep]


def pack(keys: np.ndarray, nodes: np.ndarray, ranges: int) -> pa.RecordBatch:
    """One row per key range that has postings."""
    keys, nodes = distinct_pairs(keys.astype(np.uint64), nodes.astype(np.int64))
    owner = ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    cuts = np.searchsorted(owner, np.arange(ranges + 1, dtype=np.uint64))
    full = np.flatnonzero(np.diff(cuts))
    return pa.RecordBatch.from_pydict(
        {
            "range": pa.array(full, pa.int32()),
            "keys": pa.array([keys[cuts[i] : cuts[i + 1]].tobytes() for i in full], pa.binary()),
            "nodes": pa.array([nodes[cuts[i] : cuts[i + 1]].tobytes() for i in full], pa.binary()),
        }
    )


def block_pairs(nodes: np.ndarray, block_nodes: int | None) -> list[np.ndarray]:
    """The nodes, or if there are more than ``block_nodes``, each pair of blocks of them, so that all pairs still meet."""
    if not block_nodes or len(nodes) <= block_nodes:
        return [nodes]
    blocks = np.array_split(nodes, max(2, -(-2 * len(nodes) // block_nodes)))
    return [np.concatenate([a, b]) for i, a in enumerate(blocks) for b in blocks[i + 1 :]]


def _members(table: pa.Table, block_nodes: int | None) -> pa.Table:
    keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64)
    nodes = np.frombuffer(b"".join(table["nodes"].to_pylist()), np.int64)
    keys, nodes = distinct_pairs(keys, nodes)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    ends = np.r_[starts[1:], len(keys)]
    shared = ends - starts > 1
    found: dict[int, np.ndarray] = {}
    for start, end in zip(starts[shared].tolist(), ends[shared].tolist()):
        for part in block_pairs(nodes[start:end], block_nodes):
            found[xxhash.xxh3_64_intdigest(part.tobytes())] = part
    names = np.fromiter(found, np.uint64, len(found)).astype(np.int64)
    sizes = np.fromiter(map(len, found.values()), np.int64, len(found))
    return pa.table({"list": np.repeat(names, sizes), "node": np.concatenate([*found.values(), np.zeros(0, np.int64)])})


def shared_lists(packed: DataFrame, block_nodes: int | None = None) -> DataFrame:
    """``(list, node)``: the node lists of the keys that two nodes or more share.

    Lists that many keys have in common are returned once: ``list`` is a hash of
    the members.  A list of more than ``block_nodes`` comes in parts; any two of its
    nodes are together in one of them.
    """
    return packed.groupBy("range").applyInArrow(lambda table: _members(table, block_nodes), MEMBERS).distinct()
