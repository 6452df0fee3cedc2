"""Similarity join of documents on their word shingles, by an R-tree over count vectors.

1. Each text becomes its set of distinct five-word shingles; equal sets are one node.
2. A node is filed under enough of its shingles that two nodes which are alike
   share one of them.  Any order of the shingles that all tasks agree on will do;
   counts over all documents put common ones last, so that stock phrases bring few
   nodes together.
3. The nodes of a shared shingle are points in an R-tree of shingle counts.  Its
   bound on the overlap leaves the nodes that may be alike.
4. Sets that stay connected are compared exactly, again through a tree.

No step emits all pairs of a group: a node that has been reached leaves its tree,
so links grow with the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftframe.llm import postings
from liftframe.llm.components import connected_components
from liftframe.llm.count_tree import count_vector, forest
from liftframe.llm.words import SHINGLE_WORDS, mix, shingle_set, slices
from liftframe.session import require_checkpoint_dir

CELL_BITS = 22  # hash ranges in which the shingles of all documents are counted
BLOCK_NODES = 20_000  # nodes of one shingle that meet in one list; more are split into pairs of blocks
BLOCK_SHINGLES = 2_000_000  # shingles of one group that are compared in one task, likewise
POSTINGS_PER_RANGE = 500_000


def _node(shingles: np.ndarray) -> int:
    """A name for a shingle set: a signed 64-bit hash of its members."""
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes()))))


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set(text, size) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "node": pa.array([_node(s) if len(s) else None for s in sets], pa.int64()),
                    "counts": pa.array([count_vector(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                }
            )

    return run


def _cell_counts(size: int):
    """How many documents of a task have a shingle in each cell, in 16 slices."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << CELL_BITS, np.int32)
        for batch in slices(batches):
            sets = [shingle_set(text, size) for text in batch["text"].to_pylist()]
            np.add.at(cells, (np.concatenate(sets) >> np.uint64(64 - CELL_BITS)).astype(np.int64), 1)
        for i, part in enumerate(np.split(cells, 16)):
            part = np.minimum(part, np.iinfo(np.uint16).max).astype(np.uint16)
            yield pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int32()), "cells": [part.tobytes()]})

    return run


def _add_cells(table: pa.Table) -> pa.Table:
    total = 0
    for part in table["cells"]:
        total = total + np.frombuffer(part.as_py(), np.uint16).astype(np.uint32)
    return pa.table({"slice": table["slice"][:1], "cells": pa.array([total.tobytes()], pa.binary())})


@dataclass(frozen=True)
class CommonCells:
    """The hash cells whose shingles are common, ascending, and how many documents have shingles there."""

    at: np.ndarray
    counts: np.ndarray

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """The count of each shingle's cell; 0 where it is not common."""
        cells = (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)
        if not len(self.at):
            return np.zeros(len(cells), np.int64)
        place = np.minimum(np.searchsorted(self.at, cells), len(self.at) - 1)
        return np.where(self.at[place] == cells, self.counts[place], 0)


def common_cells(documents: DataFrame, size: int) -> CommonCells:
    """The cells with more documents than rare shingles alone explain.

    They are chosen from 2 ** 22 counts however many documents there are.  Tasks get only the chosen ones,
    which are few: each worker process holds a copy.
    """
    parts = (
        documents.mapInArrow(_cell_counts(size), "slice int, cells binary")
        .groupBy("slice")
        .applyInArrow(_add_cells, "slice int, cells binary")
        .orderBy("slice")
        .collect()
    )
    if not parts:
        return CommonCells(np.zeros(0, np.int64), np.zeros(0, np.int64))
    cells = np.concatenate([np.frombuffer(s.cells, np.uint32) for s in parts])
    usual = float(np.median(cells))
    at = np.flatnonzero(cells > usual + 4 * usual**0.5 + 8)
    return CommonCells(at, cells[at].astype(np.int64))


def filing_shingles(shingles: np.ndarray, cells: CommonCells, percent: int) -> np.ndarray:
    """The first shingles, rare cells first, of which two sets that are alike must share one."""
    n = len(shingles)
    kept = n - -(-percent * n // 100) + 1
    order = np.argsort(cells.of(shingles), kind="stable")
    return shingles[order[:kept]]


def block_keys(keys: np.ndarray, node: int, blocks: np.ndarray) -> np.ndarray:
    """For keys with several blocks of nodes, one key for each pair of blocks that the node's block is in."""
    many = blocks > 1
    if not many.any():
        return keys
    out = [keys[~many]]
    for key, count in zip(keys[many], blocks[many].tolist()):
        own = node % count
        other = np.arange(count)
        pair = (np.minimum(own, other) * count + np.maximum(own, other) + 1).astype(np.uint64)
        out.append(mix(key + mix(pair)))
    return np.concatenate(out)


def _file(size: int, percent: int, cells, ranges: int, block_nodes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = cells.value
        for batch in slices(batches):
            keys, nodes, seen = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], set()
            for text in batch["text"].to_pylist():
                shingles = shingle_set(text, size)
                if not len(shingles) or (node := _node(shingles)) in seen:
                    continue
                seen.add(node)
                own = filing_shingles(shingles, common, percent)
                own = block_keys(own, node, common.of(own) // block_nodes + 1)
                keys.append(own)
                nodes.append(np.full(len(own), node))
            yield postings.pack(np.concatenate(keys), np.concatenate(nodes), ranges)

    return run


def _near_in_lists(percent: int):
    """Links between the nodes of each list that the tree cannot tell apart."""

    def run(table: pa.Table) -> pa.Table:
        lists = np.asarray(table["list"])
        order = np.argsort(lists, kind="stable")
        lists, nodes, sizes = lists[order], np.asarray(table["node"])[order], np.asarray(table["n_shingles"])[order]
        counts = table["counts"].to_pylist()
        links = set()
        for rows in np.split(np.arange(len(lists)), np.flatnonzero(np.diff(lists)) + 1):
            vectors = [np.frombuffer(counts[order[i]], np.uint8) for i in rows]
            links.update((int(nodes[rows[a]]), int(nodes[rows[b]])) for a, b in forest(vectors, sizes[rows], percent))
        pairs = np.array(sorted(links), np.int64).reshape(-1, 2)
        return pa.table({"src": pairs[:, 0], "dst": pairs[:, 1]})

    return run


def _alike_in_group(size: int, percent: int):
    """Exact links between the texts of a group."""

    def run(table: pa.Table) -> pa.Table:
        sets, nodes = [], []
        for text, node in zip(table["text"].to_pylist(), table["node"].to_pylist()):
            shingles = shingle_set(text, size)
            if _node(shingles) == node:  # a repeated doc_id may bring another text
                sets.append(shingles)
                nodes.append(node)

        def verify(here: int, others: np.ndarray) -> np.ndarray:
            own, alike = sets[here], np.zeros(len(others), bool)
            for i, other in enumerate(others.tolist()):
                theirs = sets[other]
                at = np.searchsorted(own, theirs)
                at[at == len(own)] = 0
                shared = int((own[at] == theirs).sum())
                alike[i] = 100 * shared >= percent * (len(own) + len(theirs) - shared)
            return alike

        lengths = np.array([len(s) for s in sets], np.int64)
        links = [(nodes[a], nodes[b]) for a, b in forest([count_vector(s) for s in sets], lengths, percent, verify)]
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"src": pairs[:, 0], "dst": pairs[:, 1]})

    return run


def similar_documents(
    documents: DataFrame,
    percent: int = 75,
    shingle_words: int = SHINGLE_WORDS,
    block_nodes: int = BLOCK_NODES,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``n_shingles``, ``component_id``.

    Documents link when their shingle sets have ``percent`` percent of their union
    in common; ``component_id`` is the smallest doc_id that links reach.  A text
    with fewer than five words is one shingle.  A null text and a text without
    words have no shingles and link with nothing.  Rows with a null doc_id are
    kept and take part; their component is null if nothing else is in it.
    Repeated rows give repeated rows.  Other columns are ignored.
    """
    spark = documents.sparkSession
    require_checkpoint_dir(spark)
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    described = texts.mapInArrow(
        _describe(shingle_words), "doc_id long, n_shingles long, node long, counts binary"
    ).checkpoint()
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    ranges = max(64, total * (100 - percent) // 100 // POSTINGS_PER_RANGE)
    cells = spark.sparkContext.broadcast(common_cells(texts.select("text"), shingle_words))

    nodes = described.filter(F.col("node").isNotNull()).groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("counts").alias("counts")
    )
    packed = texts.select("text").mapInArrow(
        _file(shingle_words, percent, cells, ranges, block_nodes), postings.PACKED
    )
    lists = postings.shared_lists(packed)
    near = (
        lists.join(nodes.select("node", "n_shingles", "counts"), "node")
        .groupBy(F.pmod("list", F.lit(ranges)).alias("part"))
        .applyInArrow(_near_in_lists(percent), "src long, dst long")
    )
    groups = connected_components(near).withColumnRenamed("component", "near")

    members = groups.join(nodes.select("node", "doc_id", "n_shingles"), "node")
    blocks = members.groupBy("near").agg((F.sum("n_shingles") / block_shingles + 1).cast("int").alias("blocks"))
    own = F.pmod("node", "blocks").cast("int")
    dealt = members.join(blocks, "near").select(
        "doc_id",
        "node",
        "near",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.col("blocks") - 1),
                lambda other: F.struct(F.least(own, other).alias("a"), F.greatest(own, other).alias("b")),
            )
        ).alias("block"),
    ).checkpoint()
    alike = (
        dealt.join(texts.withColumnRenamed("doc_id", "id"), F.col("doc_id").eqNullSafe(F.col("id")))
        .groupBy("near", "block")
        .applyInArrow(_alike_in_group(shingle_words, percent), "src long, dst long")
    )
    linked = connected_components(alike)
    named = linked.join(nodes.select("node", "doc_id"), "node")
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    member_of = linked.join(smallest, "component").select("node", "smallest")
    alone = nodes.select("node", F.col("doc_id").alias("first"))
    return (
        described.select("doc_id", "n_shingles", "node")
        .join(alone, "node", "left")
        .join(member_of, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("smallest", "first", "doc_id").alias("component_id"))
    )
