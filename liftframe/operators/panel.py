"""Paired control/test series: completeness, period flags and row order.

A *panel* has key columns ``K``, a ``date`` (DATE or TIMESTAMP_NTZ) and the two
arms ``control`` and ``test``.  A *design* has one row per key with the four
inclusive period bounds, ``alpha`` and optionally the selected ``methods``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ALPHA = 0.05
ROW_ORDER = ("date", "control", "test")


def spread_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deal rows to all shuffle partitions by key.

    For small rows that take long to work on: adaptive execution would put many of them
    into one task, since it goes by their bytes.  A number that is given stays as it is.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on key columns with null-safe equality, so a null key is a group like any other.

    The result has the left side's columns followed by the right side's non-key columns.
    """
    keys = list(keys)
    r = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_rk_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    if how in ("left_semi", "semi", "left_anti", "anti"):
        return joined
    return joined.drop(*[f"_rk_{k}" for k in keys])


def drop_incomplete(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows with a date, a control and a test value; other columns are dropped."""
    return panel.select(*keys, "date", "control", "test").dropna(subset=["date", "control", "test"])


def series_window(keys: Sequence[str]) -> Window:
    """Rows of one series in date order, ties broken by control then test."""
    return Window.partitionBy(*keys).orderBy(*ROW_ORDER)


def growing_window(keys: Sequence[str]) -> Window:
    """The expanding row frame: the first row of the series up to the current row."""
    return series_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def order_series(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number each series' rows from 0 by date; duplicates stay and gaps are not filled."""
    return panel.withColumn("row_index", (F.row_number().over(series_window(keys)) - 1).cast("long"))


def alpha_or_default(alpha: Column) -> Column:
    """The experiment's alpha; null means the default 0.05."""
    return F.coalesce(alpha.cast("double"), F.lit(DEFAULT_ALPHA))


def split_periods(panel: DataFrame, design: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flag every panel row as in the pre-period, the experiment period, both or neither.

    Both periods are inclusive at both ends and independent, so overlapping periods
    put a row in both; swapped or empty periods flag nothing.  The design's other
    columns (alpha, methods, status) ride along for the later stages.
    """
    flagged = join_keys(panel, design, keys, "inner")
    d = F.col("date")
    return flagged.withColumn(
        "in_pre", F.coalesce((d >= F.col("pre_start")) & (d <= F.col("pre_end")), F.lit(False))
    ).withColumn("in_exp", F.coalesce((d >= F.col("exp_start")) & (d <= F.col("exp_end")), F.lit(False)))
