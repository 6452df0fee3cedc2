"""Find personal data: e-mail and IP addresses, payment cards and phone numbers.

Fixed patterns find what is written in full.  A skip-chain conditional random field then
judges the other numbers and names of the same document.  Its nodes are the mentions of a
document in order.  Neighbours share potentials, and so do distant mentions with the same
text or the same last digits.  Loopy message passing carries the label of a number in full
to where it is repeated without its country code, or of an address to its bare name.

The field learns from the documents themselves.  What the patterns find is labelled, what
they reject is not personal, and bare forms of the finds serve as examples of both: linked
to the full form they are personal, alone they are not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftframe.llm.words import slices
from liftframe.session import require_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
SAMPLE_ROWS = 2_000
FEATURES = 1 << 12
NEIGHBOUR, SIMILAR, EQUAL = range(3)
LINKS = 3

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, so each run is read once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![\w.@+(-])\(?[0-9]++(?:[ ().-]{1,2}[0-9]++)*+(?![\w@])")
_NAME = re.compile(r"(?<![\w.%+@-])[A-Za-z0-9]++(?:[._%+-][A-Za-z0-9]++)++(?![\w@])")
_MARKED = re.compile(r"[0-9@]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_DIGITS = re.compile(r"[0-9]+")
_EDGE = 24  # characters beside a mention that are searched for a neighbouring word


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start, domain = done + len(before.rstrip(_LOCAL)), _DOMAIN.match(text, at + 1)
        done = at + 1
        if domain and start < at:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", at + 1)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of what the fixed patterns find, in order; positions in code points."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) < 4 and int(p or 0) < 256 for p in parts):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() < 40 and 12 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _hash(value: str) -> int:
    return xxhash.xxh3_64_intdigest(value.encode("utf-8", "surrogatepass")) >> 1


def _features(mention: str, before: str, after: str) -> list[int]:
    """Numbers of what is known of a mention: its form, and the words beside it."""
    digits = _NOT_DIGIT.sub("", mention)
    form = _DIGITS.sub(lambda m: str(len(m[0])), mention) if "@" not in mention and digits else "name"
    known = [f"form {form}", f"digits {min(len(digits), 20)}", f"before {before}", f"after {after}"]
    if 12 <= len(digits) <= 19:
        known.append(f"luhn {passes_luhn(digits)}")
    return [_hash(k) % FEATURES for k in known]


@dataclass
class Mention:
    start: int
    end: int
    label: int  # a kind, or OTHER if no pattern found it
    whole: int  # equal for equal mentions
    part: int  # equal for similar ones
    features: list[int]
    bare: list[int]  # features of the same mention without its country code or domain


def _keys(mention: str) -> tuple[int, int, str]:
    """Hashes of a mention's content and of the part that its short forms share; the short form."""
    if "@" in mention:
        name = mention.partition("@")[0].lower()
        return _hash(mention.lower()), _hash(name), name
    digits = _NOT_DIGIT.sub("", mention)
    if len(digits) >= 7:
        return _hash(digits), _hash(digits[-7:]), mention.lstrip("+0123456789").lstrip(" .-") or digits[-10:]
    return _hash(mention.lower()), _hash(mention.lower()), mention


def mentions(text: str | None) -> list[Mention]:
    """What the patterns find in a text, and the other numbers and names that could be personal."""
    if not text or not _MARKED.search(text):
        return []
    spans = pattern_spans(text)
    names = {text[a:b].partition("@")[0].lower() for a, kind, b in spans if kind == 0}
    open_spans = [
        (m.start(), OTHER, m.end())
        for m in _NUMBER.finditer(text)
        if m.end() - m.start() >= 7 and 7 <= len(_NOT_DIGIT.sub("", m[0])) <= 19
    ]
    if names:
        open_spans += [(m.start(), OTHER, m.end()) for m in _NAME.finditer(text) if m[0].lower() in names]
    found, free, at = [], 0, 0
    for start, kind, end in sorted(spans + open_spans):
        while at < len(spans) and spans[at][2] <= start:
            at += 1
        if kind == OTHER and (start < free or any(a < end and start < b for a, _, b in spans[at : at + 4])):
            continue
        free = max(free, end)
        mention = text[start:end]
        before = text[max(0, start - _EDGE) : start].lower().split()[-1:]
        after = text[end : end + _EDGE].lower().split()[:1]
        words = " ".join(before).strip(".,:;()"), " ".join(after).strip(".,:;()")
        whole, part, bare = _keys(mention)
        found.append(Mention(start, end, kind, whole, part, _features(mention, *words), _features(bare, *words)))
    return found


@dataclass
class Field:
    """Weights of the random field: of features, and of the labels of linked mentions."""

    unary: np.ndarray  # FEATURES x labels
    links: np.ndarray  # LINKS x labels x labels


def _links(starts: list[int], whole: np.ndarray, part: np.ndarray) -> np.ndarray:
    """``(left, right, link)`` between mentions of the same document; ``starts`` are the documents' first mentions.

    Of many mentions with the same text, each is linked to the one before it, so the
    links are as many as the mentions.
    """
    document = np.zeros(len(whole), np.int64)
    document[starts] = 1
    document = np.cumsum(document)
    at = np.arange(len(whole) - 1)
    inside = document[1:] == document[:-1] if len(whole) else np.zeros(0, bool)
    found = [np.column_stack([at, at + 1, np.full(len(at), NEIGHBOUR)])[inside]] if len(at) else []
    for keys, link in ((part, SIMILAR), (whole, EQUAL)):
        order = np.lexsort((np.arange(len(keys)), keys, document))
        left, right = order[:-1], order[1:]
        same = (keys[left] == keys[right]) & (document[left] == document[right])
        found.append(np.column_stack([left, right, np.full(len(left), link)])[same])
    return np.concatenate(found).astype(np.int64)


def _scores(field: Field, features: list[list[int]]) -> np.ndarray:
    owner = np.repeat(np.arange(len(features)), [len(f) for f in features])
    rows = field.unary[np.concatenate([np.asarray(f, np.int64) for f in features])]
    return np.stack([np.bincount(owner, rows[:, k], len(features)) for k in range(OTHER + 1)], 1)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def infer(field: Field, features: list[list[int]], labels: np.ndarray, links: np.ndarray, turns: int = 12) -> np.ndarray:
    """Probabilities of each mention's label by loopy belief propagation; known labels are fixed."""
    own = _scores(field, features)
    fixed = labels != OTHER
    own[fixed] = -50.0
    own[fixed, labels[fixed]] = 0.0
    if len(links):
        source, target = np.r_[links[:, 0], links[:, 1]], np.r_[links[:, 1], links[:, 0]]
        weights = field.links[links[:, 2]]
        potential = np.exp(np.concatenate([weights, weights.transpose(0, 2, 1)]))
        back = np.r_[np.arange(len(links)) + len(links), np.arange(len(links))]
        messages = np.zeros((len(source), OTHER + 1))
        belief = own
        for _ in range(turns):
            leaving = _softmax(belief[source] - messages[back])
            fresh = np.log(np.einsum("ei,eij->ej", leaving, potential))
            messages = 0.5 * messages + 0.5 * (fresh - fresh.max(1, keepdims=True))
            belief = own + np.stack([np.bincount(target, messages[:, k], len(own)) for k in range(OTHER + 1)], 1)
        own = belief
    return _softmax(own)


def fit(documents: list[list[Mention]], steps: int = 300, rate: float = 0.5, decay: float = 1e-4) -> Field:
    """Learn the weights by pseudo-likelihood: each label given those it is linked to.

    A mention that no pattern finds, but that is like one found in the same document, has
    no known label and is left out.
    """
    field = Field(np.zeros((FEATURES, OTHER + 1)), np.zeros((LINKS, OTHER + 1, OTHER + 1)))
    found = [{m.part for m in d if m.label != OTHER} for d in documents]
    documents = [[m for m in d if m.label != OTHER or m.part not in parts] for d, parts in zip(documents, found)]
    known = [m for d in documents for m in d]
    if not known:
        field.unary[:, OTHER] = 1.0
        return field
    starts = np.cumsum([0, *[len(d) for d in documents if d]])[:-1].tolist()
    links = _links(starts, np.array([m.whole for m in known]), np.array([m.part for m in known]))
    full = [i for i, m in enumerate(known) if m.label != OTHER]
    features = [m.features for m in known] + [known[i].bare for i in full for _ in range(3)]
    labels = [m.label for m in known] + [y for i in full for y in (known[i].label, OTHER, OTHER)]
    bare = len(known) + 3 * np.arange(len(full))
    linked = np.column_stack([full, bare, np.full(len(full), SIMILAR)]).reshape(-1, 3).astype(np.int64)
    links = np.concatenate([links, linked])
    labels = np.array(labels)
    truth = np.eye(OTHER + 1)[labels]
    owner = np.repeat(np.arange(len(features)), [len(f) for f in features])
    rows = np.concatenate(features).astype(np.int64)
    left, right, link = links.T
    speed = [np.full_like(field.unary, 1e-6), np.full_like(field.links, 1e-6)]
    for _ in range(steps):
        odds = _scores(field, features)
        np.add.at(odds, right, field.links[link, labels[left]])
        np.add.at(odds, left, field.links[link, :, labels[right]])
        error = (_softmax(odds) - truth) / len(labels)
        slope = [decay * field.unary, decay * field.links]
        np.add.at(slope[0], rows, error[owner])
        np.add.at(slope[1], (link, labels[left]), error[right])
        np.add.at(slope[1].transpose(0, 2, 1), (link, labels[right]), error[left])
        for weights, by, total in zip((field.unary, field.links), slope, speed):
            total += by**2
            weights -= rate * by / np.sqrt(total)
    return field


_MENTION = "start int, end int, label int, whole long, part long, features array<int>, bare array<int>"
_MENTION_ARROW = pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("label", pa.int32()), ("whole", pa.int64()), ("part", pa.int64())]
    + [("features", pa.list_(pa.int32())), ("bare", pa.list_(pa.int32()))]
)
_SPAN_ARROW = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())])
_SPAN_TYPE = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]
    + [T.StructField("by_pattern", T.BooleanType())]
)


def _added_columns(batch: pa.RecordBatch, kept: list[str], name: str, made: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*(batch[c] for c in kept), made], [*kept, name])


def find_mentions(documents: DataFrame, column: str) -> DataFrame:
    """Replace ``text`` by an array of its mentions, which holds positions and hashes but no text."""
    kept = [f for f in documents.schema.fields if f.name not in ("text", column)]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [[vars(m) for m in mentions(text.as_py())] for text in batch["text"]]
            yield _added_columns(batch, names, column, pa.array(found, pa.list_(_MENTION_ARROW)))

    mention = T.ArrayType(T._parse_datatype_string(_MENTION))
    return documents.select(*[F.col(f"`{c}`") for c in names], "text").mapInArrow(
        run, T.StructType([*kept, T.StructField(column, mention)])
    )


def label_mentions(documents: list[list[Mention]], field: Field, least: float = 0.5) -> list[list[dict]]:
    """The spans of each document: all that patterns found, and what the field takes for personal."""
    known = [m for d in documents for m in d]
    best, sure = np.zeros(0, np.int64), np.zeros(0)
    if known:
        starts = np.cumsum([0, *[len(d) for d in documents if d]])[:-1].tolist()
        links = _links(starts, np.array([m.whole for m in known]), np.array([m.part for m in known]))
        shares = infer(field, [m.features for m in known], np.array([m.label for m in known]), links)
        best, sure = shares.argmax(1), shares.max(1)
    found, at = [], 0
    for document in documents:
        spans = []
        for m, label, share in zip(document, best[at:].tolist(), sure[at:].tolist()):
            if label != OTHER and (share >= least or m.label != OTHER):
                spans.append({"kind": KINDS[label], "start": m.start, "end": m.end, "by_pattern": m.label != OTHER})
        at += len(document)
        found.append(spans)
    return found


def find_personal_data(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Replace ``text`` by ``spans``: kind, start, end (in code points, exclusive) and whether a pattern found it.

    Spans are ordered by start, then by kind as in ``KINDS``; those of different kinds may
    overlap if patterns found them.  The field is fitted to at most ``sample_rows``
    documents with mentions, chosen by a hash of these; all documents are searched.  Null
    and empty texts have no spans, repeated rows get equal ones, and other columns stay,
    but for one named ``spans``, which is replaced.
    """
    require_checkpoint_dir(documents.sparkSession)
    kept = [f for f in documents.schema.fields if f.name not in ("text", "spans")]
    names = [f.name for f in kept]
    found = find_mentions(documents.drop("spans"), "spans").checkpoint()
    chosen = found.filter(F.size("spans") > 0).select("spans").orderBy(F.xxhash64("spans")).limit(sample_rows).collect()
    field = fit([[Mention(**m.asDict()) for m in row.spans] for row in chosen])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            documents = [[Mention(**m) for m in d] for d in batch["spans"].to_pylist()]
            yield _added_columns(batch, names, "spans", pa.array(label_mentions(documents, field), pa.list_(_SPAN_ARROW)))

    return found.mapInArrow(run, T.StructType([*kept, T.StructField("spans", T.ArrayType(_SPAN_TYPE))]))
