"""Deal documents to ranges of doc_id that hold about equally many rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_of(documents: DataFrame, rows_per_range: int, most_ranges: int = 4_000) -> tuple[Column, int]:
    """The number of a row's range, ascending with doc_id, and how many ranges there are.

    Rows with equal doc_ids share a range; null doc_ids count as the largest.
    """
    ids = documents.select("doc_id")
    ranges = max(1, min(most_ranges, ids.count() // rows_per_range))
    shares = [i / ranges for i in range(1, ranges)]
    cuts = ids.dropna().approxQuantile("doc_id", shares, 1 / (10 * ranges)) if shares else []
    bounds = sorted({int(c) for c in cuts})
    if not bounds:
        return F.lit(0), 1
    at = F.size(F.filter(F.lit(bounds), lambda bound: bound <= F.col("doc_id")))
    return F.when(F.col("doc_id").isNull(), len(bounds)).otherwise(at), len(bounds) + 1
