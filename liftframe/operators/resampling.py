"""Single-donor synthetic control tested against a bootstrap of pre-period gaps.

The counterfactual is the control series itself (one donor, weight one, no
fitting).  The null distribution is a bootstrap: each replicate is the mean of
``n1`` draws with replacement from the ``n0`` pre-period differences.

Draws are reproducible and independent of partitioning and of other series: the
zero-based index of draw ``d`` of replicate ``r`` is ``xxhash64(seed, key, r, d)``
modulo ``n0``, computed from the columns without building strings.

The pre-period differences are stored as arrays of at most ``BLOCK`` rows.  The
replicates of a key are spread over tasks before their draws are made; up to
``BLOCK`` draws share one row for each array that they fall in, which meets that
array in a join and leaves as one partial sum.  No row grows with a series, and
short and long series take the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftframe.functions.estimates import cohen_d
from liftframe.operators.panel import join_keys, series_window, spread_keys

REPLICATES = 1000
SEED = 42
BLOCK = 4096  # most differences, and most draws, in one row


def synthetic_series(flagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Experiment-period rows with the synthetic counterfactual (the control value) and test."""
    return flagged.filter(F.col("in_exp")).select(*keys, "date", F.col("control").alias("synthetic"), "test")


def _draws(sizes: DataFrame, keys: Sequence[str], replicates: int, seed: int, block: int) -> DataFrame:
    """``K, n1, replicate, chunk, places``: where up to ``block`` draws fall in one array of differences."""
    spread = spread_keys(
        sizes.select(*keys, "n0", F.col("n1").cast("int").alias("n1"), F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate")),
        [*keys, "replicate"],
    )
    blocks = spread.select("*", F.explode(F.sequence(F.lit(1), F.col("n1"), F.lit(block))).alias("first"))
    draws = F.sequence(F.col("first"), F.least(F.col("first") + F.lit(block - 1), F.col("n1")))
    hashed = [F.lit(seed), *[F.col(k) for k in keys], F.col("replicate")]
    picked = blocks.select(
        *keys, "n0", "n1", "replicate", F.transform(draws, lambda d: F.pmod(F.xxhash64(*hashed, d), F.col("n0"))).alias("rows")
    )
    single = F.col("n0") <= block  # all draws fall in the one array there is
    chunks = F.array_distinct(F.transform("rows", lambda r: F.floor(r / block)))
    by_chunk = picked.select("*", F.explode(F.when(single, F.array(F.lit(0).cast("long"))).otherwise(chunks)).alias("chunk"))
    here = F.transform(F.filter("rows", lambda r: F.floor(r / block) == F.col("chunk")), lambda r: r % block)
    places = F.when(single, F.col("rows")).otherwise(here).cast("array<int>")
    return by_chunk.select(*keys, "n1", "replicate", "chunk", places.alias("places"))


def _difference_arrays(flagged: DataFrame, keys: Sequence[str], block: int) -> DataFrame:
    """``K, chunk, diffs``: the pre-period differences in series order, ``block`` to an array."""
    numbered = flagged.filter(F.col("in_pre")).select(
        *keys,
        (F.row_number().over(series_window(keys)) - 1).cast("long").alias("row"),
        (F.col("test") - F.col("control")).alias("diff"),
    )
    return (
        numbered.groupBy(*keys, F.floor(F.col("row") / block).alias("chunk"))
        .agg(F.array_sort(F.collect_list(F.struct("row", "diff"))).alias("_rows"))
        .select(*keys, "chunk", F.transform("_rows", lambda r: r["diff"]).alias("diffs"))
    )


def bootstrap_null(
    flagged: DataFrame,
    moments: DataFrame,
    keys: Sequence[str],
    replicates: int = REPLICATES,
    seed: int = SEED,
    block: int = BLOCK,
) -> DataFrame:
    """Per key with both periods non-empty, ``replicates`` resampled means of pre-period differences.

    Returns ``K, replicate, effect``.  ``block`` changes how the work is cut, not which
    rows are drawn.  Sums of integer data are exact, so integer data gives exact ties in
    the tail test.
    """
    sizes = moments.filter((F.col("n0") > 0) & (F.col("n1") > 0)).select(*keys, "n0", "n1")
    arrays = _difference_arrays(flagged, keys, block)
    met = join_keys(_draws(sizes, keys, replicates, seed, block), arrays, [*keys, "chunk"], "inner")
    total = F.aggregate("places", F.lit(0.0), lambda acc, at: acc + F.element_at("diffs", at + 1))
    return (
        met.select(*keys, "n1", "replicate", total.alias("_part"))
        .groupBy(*keys, "replicate", "n1")
        .agg(F.sum("_part").alias("_sum"))
        .select(*keys, "replicate", (F.col("_sum") / F.col("n1")).alias("effect"))
    )


def _linear_percentile(sorted_arr, q):
    """Linearly interpolated percentile of a sorted, non-empty array at fraction ``q``."""
    n = F.size(sorted_arr)
    pos = q * (n - 1)
    lo = F.floor(pos).cast("int")
    frac = pos - lo
    a = F.element_at(sorted_arr, lo + 1)
    b = F.coalesce(F.try_element_at(sorted_arr, lo + 2), a)
    return a + frac * (b - a)


def synthetic_control_frame(
    flagged: DataFrame,
    moments: DataFrame,
    keys: Sequence[str],
    replicates: int = REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Stage-one synthetic-control results (interval and p from the bootstrap).

    The p-value is the share of replicates with ``|effect| >= |estimate|`` and the
    interval is the linear ``alpha/2`` and ``1 - alpha/2`` percentiles of the
    replicates.  The band describes the pre-period gap, so it need not contain
    the estimate.  The replicate list per key is bounded by ``replicates``.
    """
    null = bootstrap_null(flagged, moments, keys, replicates, seed)
    dist = null.groupBy(*keys).agg(F.sort_array(F.collect_list("effect")).alias("_effects"))
    both = moments.filter((F.col("n0") > 0) & (F.col("n1") > 0))
    est = F.col("m_t1") - F.col("m_c1")
    joined = join_keys(both, dist, keys, "left")
    share = F.size(F.filter(F.col("_effects"), lambda e: F.abs(e) >= F.abs(est))) / F.size(F.col("_effects"))
    return joined.select(
        *keys,
        "alpha",
        F.lit("synthetic").alias("method"),
        est.alias("estimate"),
        share.cast("double").alias("p_value"),
        _linear_percentile(F.col("_effects"), F.col("alpha") / 2).alias("ci_lower"),
        _linear_percentile(F.col("_effects"), F.lit(1.0) - F.col("alpha") / 2).alias("ci_upper"),
        F.lit(None).cast("double").alias("ci_se"),
        F.lit(None).cast("long").alias("ci_df"),
        cohen_d(est, F.col("s_c0"), F.col("s_t0")).alias("effect_size"),
        F.col("n1").alias("power_n"),
    )
