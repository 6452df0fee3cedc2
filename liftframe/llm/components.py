"""Connected components of a link table, with shuffles that stay linear in its rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftframe.session import require_checkpoint_dir


LOCAL_LINKS = 1_000_000


def roots(left: np.ndarray, right: np.ndarray, count: int) -> np.ndarray:
    """For nodes 0 to ``count - 1`` and links between them, each node's smallest reachable node."""
    parent = np.arange(count)
    while True:
        a, b = parent[left], parent[right]
        if (a == b).all():
            return parent
        low = np.minimum(a, b)
        np.minimum.at(parent, a, low)
        np.minimum.at(parent, b, low)
        while (parent[parent] != parent).any():
            parent = parent[parent]


def _contract(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    nodes, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    top = roots(at[: len(left)], at[len(left) :], len(nodes))
    moved = top != np.arange(len(nodes))
    return nodes[moved], nodes[top[moved]]


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace up to a million links of a task by one from every node to the smallest it reaches."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for batch in batches:
        held.append((np.asarray(batch["src"]), np.asarray(batch["dst"])))
        size += batch.num_rows
        if size >= LOCAL_LINKS:
            src, dst = _contract(*map(np.concatenate, zip(*held)))
            yield pa.RecordBatch.from_pydict({"src": src, "dst": dst})
            held, size = [], 0
    if held:
        src, dst = _contract(*map(np.concatenate, zip(*held)))
        yield pa.RecordBatch.from_pydict({"src": src, "dst": dst})


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point each node's neighbours at the smallest node of its neighbourhood.

    With ``larger_only`` the larger neighbours are moved, else the node and its
    smaller ones.  The smallest neighbour is a combinable aggregate that is
    joined back, so a node with very many links never becomes one group.
    """
    if larger_only:
        near = links.select("src", "dst").union(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    else:
        near = links
    low = near.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
    joined = near.join(low, "src")
    if larger_only:
        moved = joined.filter(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    else:
        moved = joined.select(F.col("dst").alias("src"), F.col("low").alias("dst")).union(
            low.select("src", F.col("low").alias("dst"))
        )
    return moved.filter(F.col("src") != F.col("dst")).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link, and that to a node without a link of its own."""
    rows, sources = links.agg(F.count("*"), F.count_distinct("src")).first()
    tops = links.select(F.col("dst").alias("src")).distinct()
    return rows == sources and links.join(tops, "src", "left_semi").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(src, dst)``, two long columns.

    ``component`` is the smallest node reachable.  Links with a null end and
    links of a node to itself are ignored; nodes without other links do not
    appear.  Most nodes belong to one star after the first pass.  Only what links
    the stars with each other, which is little, goes through further passes.  Each
    is checkpointed to the shared folder, so its plan stays short and a lost
    executor costs one pass.
    """
    require_checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).filter(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))
    )
    stars = links.mapInArrow(_local_stars, "src long, dst long").distinct().checkpoint()
    near = stars.union(stars.select("dst", "dst").distinct()).toDF("node", "near")
    tops = near.groupBy("node").agg(F.min("near").alias("top"), F.max("near").alias("last")).checkpoint()
    between = (
        near.join(tops.filter("top < last"), "node")
        .filter("near != top")
        .select(F.col("near").alias("src"), F.col("top").alias("dst"))
        .mapInArrow(_local_stars, "src long, dst long")
        .distinct()
        .checkpoint()
    )
    while not _settled(between):
        between = _stars(_stars(between, True), False).mapInArrow(_local_stars, "src long, dst long").distinct().checkpoint()
    moved = between.toDF("top", "component")
    return tops.join(moved, "top", "left").select("node", F.coalesce("component", "top").alias("component")).checkpoint()
