"""Pack tokenised documents into training sequences of equal attention cost.

The cost of a piece of n tokens is ``linear * n + quadratic * n ** 2``.  Pieces are
taken longest first, and each goes to the sequence that costs least so far and has
room.  Only a piece that no sequence can hold is cut, to fill the cheapest.

Each batch of rows packs by itself, so no shuffle is needed and memory is bounded.
Its tokens fill whole sequences; the rest goes to sequences whose lengths are powers
of two, which need no padding either.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from liftframe.llm.byte_bpe import cut_at_spaces
from liftframe.llm.words import slices

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
_MEMO_ENTRIES = 300_000
# Letters that every version of Unicode knows; a pre-token ends where ASCII follows that is no letter.
_WORD = re.compile(r"[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+").match
_SPACE = "\u0120"  # how vocabularies of byte-level BPE write the space


class _PartIds(dict):
    """Ids of a space and the part of a text after it, as bytes; looked up, and found when missing.

    Parts are remembered in two halves: when the newer one is full it becomes the older,
    and what comes back moves to the new one.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.tokenizer = tokenizer
        self.merge = tokenizer.model.tokenize
        self.spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        cut = tokenizer.pre_tokenizer
        self.cuts_words = tokenizer.normalizer is None and isinstance(cut, ByteLevel) and cut.use_regex
        self.rest = lru_cache(maxsize=_MEMO_ENTRIES // 20)(self.ask)

    def ask(self, text: str) -> bytes:
        (found,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array("I", found.ids).tobytes()

    def __missing__(self, part: str) -> bytes:
        word = self.cuts_words and _WORD(part)
        end = word.end() if word else 0
        if end and end < len(part) and part[end].isascii():
            return self[part[:end]] + self.rest(part[end:])
        ids = self.older.get(part)
        if ids is None and 0 < end == len(part):  # a word of letters is one pre-token, which needs no search for others
            spelled = _SPACE + part if part.isascii() else self.spell(" " + part)[0][0]
            ids = array("I", [token.id for token in self.merge(spelled)]).tobytes()
        elif ids is None:
            ids = self.ask(" " + part)
        if len(self) >= _MEMO_ENTRIES // 2:
            self.older = dict(self)
            self.clear()
        self[part] = ids
        return ids


class BatchEncoder:
    """Token ids of texts, asked from the tokenizer once for each distinct part between spaces.

    Byte-level BPE never merges across the start of a word with its space, so the ids
    of a text are those of its parts in turn.
    """

    def __init__(self, tokenizer: str):
        found = Tokenizer.from_str(tokenizer)
        found.encode_special_tokens = True  # their strings in a text are ordinary text
        self.known = _PartIds(found)

    def encode(self, texts: list[str | None], end_id: int) -> list[np.ndarray]:
        """The ids of each text, then ``end_id``; a null text is empty."""
        end, find, ask = array("I", [end_id]).tobytes(), self.known.__getitem__, self.known.ask
        ids = []
        for text in texts:
            # The first part has no space before it; a text that cannot be cut is asked for whole.
            head, *parts = cut_at_spaces(text or "") or [text]
            ids.append(np.frombuffer(b"".join([ask(head), *map(find, parts), end]), "<u4"))
        return ids


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> BatchEncoder:
    """One encoder for each worker process; Spark's tasks already use all cores."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return BatchEncoder(tokenizer)


def piece_cost(length: int, linear: float, quadratic: float) -> float:
    return linear * length + quadratic * length * length


def pack_lengths(
    lengths: list[int], capacity: int, linear: float = 1.0, quadratic: float = 0.001
) -> list[tuple[int, int, int, int, int]]:
    """Place documents of these lengths: ``(document, start, length, sequence, offset)`` for each piece.

    Every sequence is filled.  All have ``capacity`` tokens but the last ones, which
    are shorter and have different powers of two.
    """
    placed, sequence, tails = [], 0, []
    for doc, length in enumerate(lengths):
        whole = length // capacity
        for i in range(whole):
            placed.append((doc, i * capacity, capacity, sequence, 0))
            sequence += 1
        if length % capacity:
            tails.append((length % capacity, doc, whole * capacity))
    tails.sort(key=lambda t: (-t[0], t[1]))
    full, rest = divmod(sum(t[0] for t in tails), capacity)
    costs, room, left = np.zeros(full), np.full(full, capacity), full * capacity
    last = [(sequence + full + i, 1 << bit) for i, bit in enumerate(b for b in range(rest.bit_length()) if rest >> b & 1)]
    used = 0

    for length, doc, start in tails:
        while length and left:
            fits = np.flatnonzero(room >= length)
            if not len(fits):
                fits = np.flatnonzero(room)
            at = int(fits[costs[fits].argmin()])
            part = min(length, int(room[at]))
            placed.append((doc, start, part, sequence + at, capacity - int(room[at])))
            costs[at] += piece_cost(part, linear, quadratic)
            room[at] -= part
            length, start, left = length - part, start + part, left - part
        while length:  # all whole sequences are full
            at, room = last[-1]
            part = min(length, room - used)
            placed.append((doc, start, part, at, used))
            used += part
            if used == room:
                last.pop()
                used = 0
            length, start = length - part, start + part
    return placed


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    end_id: int = 0,
    linear: float = 1.0,
    quadratic: float = 0.001,
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece of a document: where it starts, its length, and its sequence and offset there.

    ``tokenizer_file`` is the JSON file of a byte-level BPE tokenizer.  Each document is
    followed by ``end_id``, so a null or empty text is that one token.  ``ids_crc32`` is
    the CRC-32 of the piece's ids as little-endian unsigned 32-bit integers, and
    ``with_ids`` adds those bytes as ``ids``.  Repeated rows are packed as often as they
    occur; null doc_ids are kept; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, next_sequence = _encoder(content.value), TaskContext.get().partitionId() << 33
        for batch in slices(batches):
            ids = encoder.encode(batch["text"].to_pylist(), end_id)
            placed = pack_lengths([len(i) for i in ids], capacity, linear, quadratic)
            if not placed:
                continue
            doc, start, length, sequence, offset = (np.array(c, np.int64) for c in zip(*placed))
            parts = [ids[d][s : s + n].tobytes() for d, s, n, _, _ in placed]
            columns = {
                "doc_id": batch["doc_id"].take(pa.array(doc)),
                "start": start,
                "length": length,
                "ids_crc32": pa.array(map(zlib.crc32, parts), pa.int64()),
                "doc_tokens": np.array([len(i) for i in ids], np.int64)[doc],
                "sequence_id": next_sequence + sequence,
                "offset": offset,
            }
            if with_ids:
                columns["ids"] = pa.array(parts, pa.binary())
            next_sequence += int(sequence.max()) + 1
            yield pa.RecordBatch.from_pydict(columns)

    return documents.select("doc_id", "text").mapInArrow(run, PIECES + ", ids binary" * with_ids)
