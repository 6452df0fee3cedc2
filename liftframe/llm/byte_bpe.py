"""Byte-level BPE encoding and decoding with a rank file.

A text is cut by a pattern into pre-tokens, and each pre-token is encoded by
itself.  A minimal perfect hash finds those that are a vocabulary entry as a
whole; the others start as single bytes in a linked list, and a heap gives the
neighbours to merge next, lowest rank first.
"""

from __future__ import annotations

import base64
import heapq
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftframe.llm.words import slices

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_MEMO_ENTRIES = 250_000
# A space between two other white-space characters lies inside a pre-token.
_INNER_SPACE = re.compile(r"\s \s").search


def cut_at_spaces(text: str) -> list[str] | None:
    """A text cut at its spaces, where a pre-token begins before each; None if one does not.

    All parts but the first had a space before them.  Each can then be encoded by
    itself, and a part that comes back needs no second look.
    """
    return None if _INNER_SPACE(text) else text.split(" ")


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The entries of a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class PerfectHash:
    """Minimal perfect hash: as many slots as keys, and one seed for each bucket of keys."""

    def __init__(self, ranks: dict[bytes, int]):
        self.size = n = len(ranks)
        buckets: list[list[bytes]] = [[] for _ in range(n)]
        for key in ranks:
            buckets[xxhash.xxh3_64_intdigest(key) % n].append(key)
        self.seeds = [0] * n
        self.keys: list[bytes | None] = [None] * n
        self.ids = [0] * n
        alone = []
        for at in sorted(range(n), key=lambda i: -len(buckets[i])):
            keys = buckets[at]
            if len(keys) < 2:
                if keys:
                    alone.append(at)
                continue
            seed = 1
            while len(set(slots := [xxhash.xxh3_64_intdigest(k, seed) % n for k in keys])) < len(keys) or any(
                self.keys[s] is not None for s in slots
            ):
                seed += 1
            self.seeds[at] = seed
            for key, slot in zip(keys, slots):
                self.keys[slot], self.ids[slot] = key, ranks[key]
        free = (i for i in range(n) if self.keys[i] is None)
        for at, slot in zip(alone, free):  # a bucket of one key names its slot
            self.seeds[at] = -slot - 1
            self.keys[slot], self.ids[slot] = buckets[at][0], ranks[buckets[at][0]]

    def find(self, key: bytes) -> int | None:
        if not self.size:
            return None
        seed = self.seeds[xxhash.xxh3_64_intdigest(key) % self.size]
        slot = -seed - 1 if seed < 0 else xxhash.xxh3_64_intdigest(key, seed) % self.size
        return self.ids[slot] if self.keys[slot] == key else None


def merge_bytes(token: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge neighbouring pieces, lowest rank and then leftmost first, until no pair has a rank.

    A piece is the bytes from its start to the start of the piece after it.  A
    heap entry holds the rank of a pair and the start of its left piece; it is
    stale if the pair that starts there has another rank by now.
    """
    n = len(token)
    after = list(range(1, n + 2))
    before = list(range(-1, n))
    rank_of = ranks.get
    pair = [rank_of(token[i : i + 2], -1) for i in range(n - 1)]
    pair.append(-1)
    heap = [r << 32 | i for i, r in enumerate(pair) if r >= 0]
    heapq.heapify(heap)
    pop, push = heapq.heappop, heapq.heappush
    while heap:
        entry = pop(heap)
        i = entry & 0xFFFFFFFF
        if pair[i] != entry >> 32:
            continue
        j = after[i]
        k = after[i] = after[j]
        pair[j] = pair[i] = -1
        if k < n:
            before[k] = i
            if (r := rank_of(token[i : after[k]], -1)) >= 0:
                pair[i] = r
                push(heap, r << 32 | i)
        if (h := before[i]) >= 0:
            pair[h] = r = rank_of(token[h:k], -1)
            if r >= 0:
                push(heap, r << 32 | h)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[token[i : after[i]]])
        i = after[i]
    return ids


class PackedIds(dict):
    """Pre-token to its ids as packed little-endian 32-bit integers; emptied when full."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.whole = PerfectHash(ranks)

    def __missing__(self, token: str) -> bytes:
        if len(self) >= _MEMO_ENTRIES:
            self.clear()
        data = token.encode("utf-8")
        found = self.whole.find(data)
        ids = [found] if found is not None else merge_bytes(data, self.ranks)
        value = self[token] = struct.pack(f"<{len(ids)}I", *ids)
        return value


class SpacedIds(dict):
    """Part of a text to the packed ids of a space and that part; emptied when full."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, part: str) -> bytes:
        if len(self) >= _MEMO_ENTRIES:
            self.clear()
        value = self[part] = self.encode(" " + part)
        return value


class ByteBpe:
    def __init__(self, rank_file: bytes):
        self.ranks = read_ranks(rank_file)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.packed = PackedIds(self.ranks)
        self.spaced = SpacedIds(self.encode_run)
        self.pieces = {rank: token for token, rank in self.ranks.items()}

    def encode_run(self, text: str) -> bytes:
        return b"".join(map(self.packed.__getitem__, self.split(text)))

    def encode(self, text: str | None) -> bytes:
        parts = cut_at_spaces(text) if text else [""]
        if parts is None:
            return self.encode_run(text)
        return self.encode_run(parts[0]) + b"".join(map(self.spaced.__getitem__, parts[1:]))

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())) if ids else b""


_LOADED: dict[int, ByteBpe] = {}


def _codec(rank_file) -> ByteBpe:
    """One codec for each worker process."""
    key = hash(rank_file.value)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = ByteBpe(rank_file.value)
    return _LOADED[key]


def _broadcast_file(documents: DataFrame, path: str):
    with open(path, "rb") as file:
        return documents.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(documents: DataFrame, rank_file: str) -> DataFrame:
    """``(doc_id, ids)``: each text's token ids, packed as little-endian unsigned 32-bit integers.

    A null text and an empty text have no ids.  Texts of any length are encoded
    whole; special tokens are ordinary text.  Other columns are ignored, and
    repeated rows and null doc_ids are kept.
    """
    content = _broadcast_file(documents, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(content)
        for batch in slices(batches):
            ids = [codec.encode(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "ids": pa.array(ids, pa.binary())})

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """The columns ``doc_id`` and ``ids`` and the bytes that the ids stand for, ``decoded``; none for null ids.

    An id that the file does not have ends the job.
    """
    content = _broadcast_file(encoded, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(content)
        for batch in slices(batches):
            texts = [codec.decode(ids) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], "ids": batch["ids"], "decoded": pa.array(texts, pa.binary())}
            )

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")


def digests(decoded: DataFrame) -> DataFrame:
    """Per document the number of tokens and the SHA-256 of its packed ids and of its decoded bytes."""
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
