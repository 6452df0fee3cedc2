"""Statistics recomputed on each growing prefix of the experiment period, in one window pass.

Prefix ``k`` is the first ``k`` experiment-period rows in series order.  The
running moments are window aggregates over the expanding row frame (one pass
after the sort, not a rescan per prefix), and the pre-period baseline is a window
aggregate over the whole key; both windows share one shuffle on the keys.
Each panel row then yields one row per method through ``inline``, so the four
methods are derived from the same window output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftframe.functions.dist import attach_critical_values, with_observed_power
from liftframe.functions.estimates import (
    METHOD_ORDER,
    did_parts,
    raw_gap_parts,
    significant,
    ttest_parts,
)
from liftframe.operators.moments import baseline_ratio_column, steady_avg
from liftframe.operators.panel import growing_window, series_window

STAT_COLUMNS = ["estimate", "p_value", "ci_lower", "ci_upper", "effect_size", "power"]


def running_moments(flagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add row_index, prefix length k, running experiment moments and whole pre-period moments."""
    wc = growing_window(keys)
    wall = Window.partitionBy(*keys)
    inside = F.col("in_exp")
    pre = F.col("in_pre")
    c1, t1 = F.when(inside, F.col("control")), F.when(inside, F.col("test"))
    c0, t0 = F.when(pre, F.col("control")), F.when(pre, F.col("test"))
    return flagged.select(
        "*",
        (F.row_number().over(series_window(keys)) - 1).cast("long").alias("row_index"),
        F.sum(inside.cast("long")).over(wc).alias("k"),
        steady_avg(c1, wc).alias("cm_c"),
        steady_avg(t1, wc).alias("cm_t"),
        F.var_samp(c1).over(wc).alias("cs_c"),
        F.var_samp(t1).over(wc).alias("cs_t"),
        F.var_pop(c1).over(wc).alias("cp_c"),
        F.var_pop(t1).over(wc).alias("cp_t"),
        F.var_samp(F.when(inside, F.col("test") - F.col("control"))).over(wc).alias("cs_d"),
        F.count_if(pre).over(wall).alias("n0"),
        steady_avg(c0, wall).alias("m_c0"),
        steady_avg(t0, wall).alias("m_t0"),
        F.var_samp(c0).over(wall).alias("s_c0"),
        F.var_samp(t0).over(wall).alias("s_t0"),
    )


def cumulative_moments(flagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per experiment-period row with k >= 2: prefix moments of both arms and of their difference."""
    df = running_moments(flagged, keys)
    return df.filter(F.col("in_exp") & (F.col("k") >= 2)).select(
        *keys,
        "row_index",
        "k",
        F.col("cm_c").alias("m_c"),
        F.col("cm_t").alias("m_t"),
        F.col("cs_c").alias("s_c"),
        F.col("cs_t").alias("s_t"),
        F.col("cp_c").alias("p_c"),
        F.col("cp_t").alias("p_t"),
        F.col("cs_d").alias("s_diff"),
    )


def _method_struct(method: str, parts: dict, evaluated):
    def pick(name, cast="double"):
        return F.when(evaluated, parts[name]).cast(cast).alias(name)

    return F.struct(
        F.lit(method).alias("method"),
        pick("estimate"),
        pick("p_value"),
        pick("ci_se"),
        pick("ci_df", "long"),
        pick("effect_size"),
        pick("power_n", "long"),
    )


def cumulative_statistics(flagged: DataFrame, keys: Sequence[str], methods: Sequence[str] = METHOD_ORDER) -> DataFrame:
    """Every panel row once per method, with that method's cumulative statistics or nulls.

    Statistics are set only on experiment-period rows with ``k >= 2``:

    * did: DiD on the whole pre-period and prefix k; power at n = k; null unless se > 0.
    * ttest: the baseline-adjusted t-test on the prefix, with no se guard.
    * synthetic and bayesian: the raw prefix gap with an unpaired p and a paired
      interval (no resampling and no posterior); null unless se > 0.

    Output keeps ``date``, ``control``, ``test``, ``in_exp``, ``k``, ``alpha``,
    ``rho`` and ``counterfactual`` for the lift columns.
    """
    df = running_moments(flagged, keys)
    base = {
        "n0": F.col("n0"), "m_c0": F.col("m_c0"), "m_t0": F.col("m_t0"),
        "s_c0": F.col("s_c0"), "s_t0": F.col("s_t0"),
        "n1": F.col("k"), "m_c1": F.col("cm_c"), "m_t1": F.col("cm_t"),
        "s_c1": F.col("cs_c"), "s_t1": F.col("cs_t"), "p_c1": F.col("cp_c"), "p_t1": F.col("cp_t"),
    }
    prefix = F.col("in_exp") & (F.col("k") >= 2)
    with_pre = prefix & (F.col("n0") > 0)
    did = did_parts(base)
    did_ok = with_pre & (did["se"] > 0)
    did = {**did, "power_n": F.col("k")}
    tt = {**ttest_parts(base), "power_n": F.col("k")}
    raw = raw_gap_parts(F.col("k"), F.col("cm_c"), F.col("cm_t"), F.col("cs_c"), F.col("cs_t"), F.col("cs_d"))
    structs = {
        "did": _method_struct("did", did, did_ok),
        "synthetic": _method_struct("synthetic", raw, prefix),
        "ttest": _method_struct("ttest", tt, with_pre),
        "bayesian": _method_struct("bayesian", raw, prefix),
    }
    rho = F.when(F.col("n0") > 0, baseline_ratio_column())
    carried = [c for c in df.columns if c in (*keys, "date", "control", "test", "in_pre", "in_exp", "alpha", "methods")]
    long = df.select(
        *carried,
        "row_index",
        "k",
        rho.alias("rho"),
        F.inline(F.array(*[structs[m] for m in methods])),
    ).withColumn("counterfactual", F.col("control") * F.col("rho"))
    long = attach_critical_values(long, "ci_df", "alpha", tq="_tq", z="_z")
    half = F.col("_tq") * F.col("ci_se")
    long = long.withColumn("ci_lower", F.col("estimate") - half).withColumn("ci_upper", F.col("estimate") + half)
    long = with_observed_power(long, "effect_size", F.col("power_n"), "_z")
    return long.withColumn("is_significant", significant(F.col("p_value"), F.col("alpha"))).drop(
        "_tq", "_z", "ci_se", "ci_df", "power_n"
    )


def cumulative_method(flagged: DataFrame, keys: Sequence[str], method: str, need_pre: bool) -> DataFrame:
    """One method's cumulative rows: experiment-period rows with k >= 2 (and a pre-period if needed)."""
    df = cumulative_statistics(flagged, keys, [method])
    cond = F.col("in_exp") & (F.col("k") >= 2)
    if need_pre:
        cond = cond & F.col("rho").isNotNull()
    return df.filter(cond).select(*keys, "row_index", "k", *STAT_COLUMNS)


def align_timeline(flagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each method's cumulative statistics placed on every panel row; other rows carry nulls."""
    return cumulative_statistics(flagged, keys).select(
        *keys, "method", "row_index", *STAT_COLUMNS, "is_significant"
    )
