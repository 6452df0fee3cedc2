"""The day-by-day table behind each method's chart, its significant runs and axis ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftframe.functions.estimates import significance_state
from liftframe.operators.cumulative import cumulative_statistics
from liftframe.operators.lift import with_daily_lift
from liftframe.operators.panel import join_keys

TIMELINE_COLUMNS = [
    "method", "row_index", "date", "control", "test", "counterfactual", "pct_dev", "p_value",
    "ci_lower", "ci_upper", "ci_lower_pct", "ci_upper_pct", "estimate", "effect_size", "power",
    "is_significant", "date_str", "sig_state",
]

CHUNK_ROWS = 100_000  # rows of one series that are searched for runs together


def timeline(flagged: DataFrame, keys: Sequence[str], methods_ok: DataFrame | None = None) -> DataFrame:
    """Per key, method and panel row: series, counterfactual, lift and cumulative statistics.

    ``methods_ok`` (``K, method``) restricts the output to methods that ran without
    error; it holds one row per key and method, so the semi-join is cheap.  Rows
    outside the experiment period, and its first row, carry null statistics.
    """
    df = cumulative_statistics(flagged, keys)
    if methods_ok is not None:
        df = join_keys(df, methods_ok.select(*keys, "method"), [*keys, "method"], "left_semi")
    df = with_daily_lift(df)
    return df.select(
        *keys,
        "method",
        "row_index",
        F.col("date").cast("date").alias("date"),
        "control",
        "test",
        "counterfactual",
        "pct_dev",
        "p_value",
        "ci_lower",
        "ci_upper",
        "ci_lower_pct",
        "ci_upper_pct",
        "estimate",
        "effect_size",
        "power",
        "is_significant",
        F.date_format(F.col("date"), "yyyy-MM-dd").alias("date_str"),
        significance_state(F.col("p_value"), F.col("alpha")).alias("sig_state"),
    )


def flag_significance(tl: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per timeline row, the significance flag and state."""
    return tl.select(*keys, "method", "row_index", "is_significant", "sig_state")


def significance_runs(tl: DataFrame, keys: Sequence[str], chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Maximal runs of consecutive significant rows per key and method, in row order.

    Gaps and islands: the running count of not-significant rows is constant within
    a run, so grouping significant rows by it yields the runs.  A missing calendar
    day does not break a run; a not-significant row does.

    Rows are counted in chunks of ``chunk_rows``, so a long series can be spread over
    tasks.  Only runs that touch the border of a chunk, two at most in each, are then
    put together per series.  ``row_index`` must number a series' rows without gaps.
    """
    series = [*keys, "method"]
    so_far = (Window.unboundedPreceding, Window.currentRow)
    in_chunk = Window.partitionBy(*series, "_chunk").orderBy("row_index").rowsBetween(*so_far)
    marked = tl.select(
        *series, "row_index", "date", "is_significant", F.floor(F.col("row_index") / chunk_rows).alias("_chunk")
    ).withColumn("_run", F.sum((~F.col("is_significant")).cast("long")).over(in_chunk))
    pieces = (
        marked.filter(F.col("is_significant"))
        .groupBy(*series, "_chunk", "_run")
        .agg(
            F.min("row_index").alias("_first"),
            F.max("row_index").alias("_last"),
            F.min_by("date", "row_index").alias("_start"),
            F.max_by("date", "row_index").alias("_end"),
            F.count(F.lit(1)).alias("_rows"),
        )
    )
    at_border = (F.col("_first") % chunk_rows == 0) | ((F.col("_last") + 1) % chunk_rows == 0)
    pieces = pieces.withColumn("_part", F.when(at_border, F.lit(-1)).otherwise(F.col("_chunk")))
    in_part = Window.partitionBy(*series, "_part").orderBy("_first")
    goes_on = F.coalesce(F.lag("_last").over(in_part) + 1 == F.col("_first"), F.lit(False))
    return (
        pieces.withColumn("_new", (~goes_on).cast("long"))
        .withColumn("_run", F.sum("_new").over(in_part.rowsBetween(*so_far)))
        .groupBy(*series, "_part", "_run")
        .agg(
            F.min_by("_start", "_first").alias("run_start"),
            F.max_by("_end", "_first").alias("run_end"),
            F.sum("_rows").alias("n_rows"),
        )
        .select(*series, F.col("run_start").cast("date"), F.col("run_end").cast("date"), "n_rows")
    )


def series_extent(tl: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and method: range of both arms, and of daily lift with its valid interval."""
    both = F.col("ci_lower_pct").isNotNull() & F.col("ci_upper_pct").isNotNull()
    bounds = [F.when(both, F.col("ci_lower_pct")), F.when(both, F.col("ci_upper_pct"))]
    lo = F.least(F.col("pct_dev"), *bounds)
    hi = F.greatest(F.col("pct_dev"), *bounds)
    return tl.groupBy(*keys, "method").agg(
        F.min(F.least("control", "test")).alias("min_value"),
        F.max(F.greatest("control", "test")).alias("max_value"),
        F.min(lo).alias("min_lift"),
        F.max(hi).alias("max_lift"),
    )
