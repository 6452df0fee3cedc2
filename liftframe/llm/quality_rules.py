"""Quality rules whose cutoffs come from the documents themselves.

Each text is measured once.  For every language and source, mergeable quantile
sketches of the measures give that group's usual range, and a document is rejected
when a measure lies far outside it.  Two fixed rules hold everywhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftframe.llm.words import slices
from liftframe.session import require_checkpoint_dir

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"
)
WINDOW_WORDS = 3
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\r\x0b\x0c"
_INNER_LINE = re.compile(rb"[^\n]+")


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """How many words lie in a window of that many words which the text has twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    keys, base = ids[:n].copy(), len(numbers) + 1
    for k in range(1, window):
        if base ** (k + 1) >= 1 << 62:  # number the windows so far anew, so that they fit
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * base + ids[k : k + n]
    _, at, counts = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = counts[at] > 1
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, np.flatnonzero(repeated), 1)
    np.add.at(covered, np.flatnonzero(repeated) + window, -1)
    return int((np.cumsum(covered) > 0).sum())


def measure(text: bytes | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of a UTF-8 text."""
    text = text or b""
    words = text.split()
    raw = np.frombuffer(b"".join(words), np.uint8)
    chars = int(((raw & 0xC0) != 0x80).sum())
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in _INNER_LINE.findall(text) if line.strip(_SPACES)]
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words)


def measure_texts(documents: DataFrame) -> DataFrame:
    """The measures of every text beside the other columns; null texts have no words."""
    kept = [f for f in documents.schema.fields if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([measure(t.as_py()) for t in batch["text"]], np.int64).reshape(-1, 5)
            failed = (found[:, 0] < LEAST_WORDS) | (100 * found[:, 4] > MOST_REPEATED_PERCENT * found[:, 0])
            names = [part.split()[0] for part in MEASURES.split(", ")]
            yield pa.RecordBatch.from_arrays(
                [batch[f.name] for f in kept] + [pa.array(c) for c in (*found.T, failed)], [f.name for f in kept] + names
            )

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [MEASURES])
    return documents.withColumn("text", F.col("text").cast("binary")).select(*[f.name for f in kept], "text").mapInArrow(run, schema)


# The rates that are compared with those of like documents: numerator, and the least
# distance from the median at which a rate counts as unusual.
RATES = {
    "symbols": ("n_symbols", 0.1),
    "repeats": ("n_repeat_words", 0.25),
    "lines": ("n_dup_lines", 0.02),
    "length": ("word_chars", 1.5),
}
SPREAD = 4.0  # quartile distances beyond the quartile
LEAST_GROUP = 200  # smaller groups are judged with their language, or with all documents


def _limits(sketches: DataFrame) -> list:
    """Columns with the range of each rate that a merged sketch calls usual."""
    found = []
    for name, (_, margin) in RATES.items():
        low, middle, high = (
            F.kll_sketch_get_quantile_double(f"{name}_sketch", F.lit(rank)) for rank in (0.25, 0.5, 0.75)
        )
        found += [
            F.greatest(high + SPREAD * (high - low), middle + margin).alias(f"{name}_most"),
            F.least(low - SPREAD * (high - low), middle - margin).alias(f"{name}_least"),
        ]
    return found


def usual_ranges(measured: DataFrame, least_group: int = LEAST_GROUP) -> DataFrame:
    """Per ``lang`` and ``source``, nulls being values of their own, the usual range of each rate.

    Only documents that pass the fixed rules are sketched.  The sketches of a language,
    and of all documents, are merged from those of its sources.
    """
    rates = measured.filter(~F.col("base_failed")).select(
        "lang", "source", *[(F.col(top) / F.col("n_words")).alias(name) for name, (top, _) in RATES.items()]
    )
    own = (
        rates.groupBy("lang", "source")
        .agg(F.count("*").alias("size"), *[F.kll_sketch_agg_double(name).alias(f"{name}_sketch") for name in RATES])
        .checkpoint()
    )
    merged = [F.sum("size").alias("size"), *[F.kll_merge_agg_double(f"{n}_sketch").alias(f"{n}_sketch") for n in RATES]]
    limits = [f"{name}_{end}" for name in RATES for end in ("most", "least")]

    def struct(sketches: DataFrame, name: str, *keys: str) -> DataFrame:
        return sketches.select(*keys, F.struct("size", *_limits(sketches)).alias(name))

    by_lang = struct(own.groupBy("lang").agg(*merged), "by_lang", "lang").withColumnRenamed("lang", "l")
    by_all = struct(own.agg(*merged).filter(F.col("size") > 0), "by_all")
    chosen = F.when(F.col("own.size") >= least_group, F.col("own")).when(
        F.col("by_lang.size") >= least_group, F.col("by_lang")
    ).otherwise(F.col("by_all"))
    return (
        struct(own, "own", "lang", "source")
        .join(by_lang, F.col("lang").eqNullSafe(F.col("l")))
        .join(by_all)
        .withColumn("chosen", chosen)
        .select("lang", "source", *[F.col(f"chosen.{c}").alias(c) for c in limits])
    )


def judge_texts(documents: DataFrame, least_group: int = LEAST_GROUP) -> DataFrame:
    """Every row of ``documents`` without its text, with its measures, ``base_failed`` and ``kept``.

    ``kept`` is false for documents that fail a fixed rule (fewer than 50 words, or more
    than half of the words in repeated windows) and for those whose rates lie outside
    the usual range of their language and source.  Null texts have no words and fail.
    Null languages and sources form groups of their own.  Columns of the input must not
    be named like the measures; they are dropped if they are.
    """
    require_checkpoint_dir(documents.sparkSession)
    names = [part.split()[0] for part in MEASURES.split(", ")]
    measured = measure_texts(documents.drop(*names, "kept")).checkpoint()
    ranges = usual_ranges(measured, least_group).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    usual = F.lit(True)
    for name, (top, _) in RATES.items():
        rate = F.col(top) / F.col("n_words")
        usual = usual & (rate <= F.col(f"{name}_most")) & (rate >= F.col(f"{name}_least"))
    joined = measured.join(
        ranges, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left"
    )
    kept = F.when(F.col("base_failed"), False).otherwise(F.coalesce(usual, F.lit(True)))
    return joined.select(*measured.columns, kept.alias("kept"))
