"""Closed-form whole-period estimators over a moments row per key.

``did`` and ``ttest_adjusted`` are column expressions over :func:`period_moments`;
no data is rescanned.  Intervals need the Student-t quantile, which is computed
once per distinct (degrees of freedom, alpha) and joined back, and power needs
the normal quantile of alpha, computed the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftframe.functions.dist import attach_critical_values, with_observed_power
from liftframe.functions.estimates import (
    cohen_d,
    did_parts,
    equal_variance_t_p,
    equal_variance_t_statistic,
    significant,
    ttest_parts,
)
from liftframe.operators.moments import moment_columns
from liftframe.operators.panel import join_keys

RESULT_COLUMNS = [
    "estimate", "p_value", "ci_lower", "ci_upper", "effect_size", "power", "significant",
]


def finish_intervals(df: DataFrame, power_n: str = "power_n") -> DataFrame:
    """Turn ``ci_se``/``ci_df`` into interval bounds and ``effect_size``/``power_n`` into power.

    Rows that already carry bounds (resampling, posterior) keep them: the t quantile
    is applied only where ``ci_se`` is set.
    """
    df = attach_critical_values(df, "ci_df", "alpha", tq="_tq", z="_z")
    half = F.col("_tq") * F.col("ci_se")
    lower = F.when(F.col("ci_se").isNotNull(), F.col("estimate") - half).otherwise(F.col("ci_lower"))
    upper = F.when(F.col("ci_se").isNotNull(), F.col("estimate") + half).otherwise(F.col("ci_upper"))
    df = df.withColumn("ci_lower", lower).withColumn("ci_upper", upper)
    df = with_observed_power(df, "effect_size", F.col(power_n), "_z")
    return df.withColumn("significant", significant(F.col("p_value"), F.col("alpha"))).drop(
        "_tq", "_z", "ci_se", "ci_df", power_n
    )


def _null_double() -> Column:
    return F.lit(None).cast("double")


def did_frame(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stage-one DiD columns (before quantiles) for keys with both periods non-empty."""
    m = moment_columns()
    parts = did_parts(m)
    return moments.filter((F.col("n0") > 0) & (F.col("n1") > 0)).select(
        *keys,
        "alpha",
        F.lit("did").alias("method"),
        parts["estimate"].alias("estimate"),
        parts["se"].alias("se"),
        parts["v"].alias("v"),
        parts["p_value"].alias("p_value"),
        _null_double().alias("ci_lower"),
        _null_double().alias("ci_upper"),
        parts["ci_se"].alias("ci_se"),
        parts["ci_df"].alias("ci_df"),
        parts["effect_size"].alias("effect_size"),
        F.least(F.col("n0"), F.col("n1")).alias("power_n"),
        parts["pre_diff"].alias("pre_diff"),
        parts["exp_diff"].alias("exp_diff"),
    )


def did(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Difference-in-differences per key: gap change with a Welch-style se, interval, d and power."""
    return finish_intervals(did_frame(moments, keys))


def ttest_frame(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stage-one baseline-adjusted t-test columns for keys with both periods non-empty."""
    parts = ttest_parts(moment_columns())
    return moments.filter((F.col("n0") > 0) & (F.col("n1") > 0)).select(
        *keys,
        "alpha",
        F.lit("ttest").alias("method"),
        parts["estimate"].alias("estimate"),
        parts["p_value"].alias("p_value"),
        _null_double().alias("ci_lower"),
        _null_double().alias("ci_upper"),
        parts["ci_se"].alias("ci_se"),
        parts["ci_df"].alias("ci_df"),
        parts["effect_size"].alias("effect_size"),
        F.col("n1").alias("power_n"),
    )


def ttest_adjusted(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Baseline-adjusted t-test per key; the estimate equals DiD's."""
    return finish_intervals(ttest_frame(moments, keys))


def two_sample_ttest(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Equal-variance two-sample t-test of test against control, per key and period with n >= 2."""
    rows = []
    for period, sfx in (("pre", "0"), ("exp", "1")):
        n = F.col(f"n{sfx}")
        diff = F.col(f"m_t{sfx}") - F.col(f"m_c{sfx}")
        rows.append(
            moments.filter(n >= 2).select(
                *keys,
                F.lit(period).alias("period"),
                equal_variance_t_statistic(diff, F.col(f"s_t{sfx}"), F.col(f"s_c{sfx}"), n).alias("statistic"),
                (2 * n - 2).cast("long").alias("df"),
                equal_variance_t_p(diff, F.col(f"s_t{sfx}"), F.col(f"s_c{sfx}"), n).alias("p_value"),
            )
        )
    return rows[0].unionByName(rows[1])


def effect_sizes(moments: DataFrame, keys: Sequence[str], bayes_estimate: DataFrame) -> DataFrame:
    """Cohen's d per key and method.

    DiD, synthetic and t-test pool the pre-period sample variances; the Bayesian
    method pools population variances.  ``bayes_estimate`` holds ``K, estimate``.
    """
    m = moment_columns()
    both = moments.filter((F.col("n0") > 0) & (F.col("n1") > 0))
    did_est = did_parts(m)["estimate"]
    syn_est = F.col("m_t1") - F.col("m_c1")
    closed = both.select(
        *keys,
        F.inline(
            F.array(
                F.struct(F.lit("did").alias("method"), cohen_d(did_est, m["s_c0"], m["s_t0"]).alias("effect_size")),
                F.struct(F.lit("synthetic").alias("method"), cohen_d(syn_est, m["s_c0"], m["s_t0"]).alias("effect_size")),
                F.struct(F.lit("ttest").alias("method"), cohen_d(did_est, m["s_c0"], m["s_t0"]).alias("effect_size")),
            )
        ),
    )
    bayes = join_keys(both, bayes_estimate, keys, "left").select(
        *keys,
        F.lit("bayesian").alias("method"),
        cohen_d(F.col("estimate"), F.col("p_c0"), F.col("p_t0")).alias("effect_size"),
    )
    return closed.unionByName(bayes)
