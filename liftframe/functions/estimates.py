"""Estimator formulas as column expressions over moment columns.

Each builder takes the moments of an experiment (or of a growing prefix of its
experiment period) as Columns and returns Columns, so the same formula serves the
whole-period aggregate and the cumulative window pass.

Notation: ``m`` is a mean, ``s`` a sample variance (divisor n - 1), ``p`` a
population variance (divisor n); suffix ``c``/``t`` is the arm and ``0``/``1``
the pre-period and experiment period.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from liftframe.functions.dist import t_two_sided_p

# Output labels of the four methods, in the fixed output order.
METHOD_LABELS = {
    "did": "Difference-in-Differences",
    "synthetic": "Synthetic Control",
    "ttest": "T-test (Baseline Adjusted)",
    "bayesian": "Bayesian",
}
METHOD_ORDER = ["did", "synthetic", "ttest", "bayesian"]
# Methods whose interval is net of the pre-period gap; the others report test minus control.
ADJUSTED_METHODS = ("did", "ttest")


def cohen_d(estimate: Column, var_a: Column, var_b: Column) -> Column:
    """``estimate / sqrt((var_a + var_b) / 2)``; 0 when that is 0 or undefined, null for a null estimate."""
    sd = F.sqrt((var_a + var_b) / 2)
    return F.when(estimate.isNull(), F.lit(None).cast("double")).when(sd > 0, estimate / sd).otherwise(
        F.lit(0.0)
    )


def equal_variance_t_p(diff: Column, var_a: Column, var_b: Column, n: Column) -> Column:
    """Two-sided p of the equal-variance two-sample t-test with equal arm sizes ``n``.

    ``t = diff / sqrt((var_a + var_b) / n)`` on ``2n - 2`` degrees of freedom.  With
    both variances 0 the statistic is infinite, so p is 0, or undefined (null) when
    ``diff`` is 0 too.  Null when ``n < 2``.
    """
    pooled = var_a + var_b
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(pooled > 0, t_two_sided_p(diff / F.sqrt(pooled / n), 2 * n - 2))
        .when(diff != 0, F.lit(0.0))
        .otherwise(F.lit(None).cast("double"))
    )


def equal_variance_t_statistic(diff: Column, var_a: Column, var_b: Column, n: Column) -> Column:
    """The statistic of :func:`equal_variance_t_p`; null when undefined or infinite."""
    pooled = var_a + var_b
    return F.when((n >= 2) & (pooled > 0), diff / F.sqrt(pooled / n))


def did_parts(m: dict) -> dict:
    """Difference-in-differences: estimate, Welch-style se, degrees of freedom and p.

    ``se = sqrt((s_t0 + s_c0) / n0 + (s_t1 + s_c1) / n1)`` ignores covariance between
    arms and periods.  A zero or undefined se makes the statistic 0, so p is 1 (null
    when ``v = 0``).
    """
    pre_diff = m["m_t0"] - m["m_c0"]
    exp_diff = m["m_t1"] - m["m_c1"]
    estimate = exp_diff - pre_diff
    se = F.sqrt((m["s_t0"] + m["s_c0"]) / m["n0"] + (m["s_t1"] + m["s_c1"]) / m["n1"])
    v = (m["n0"] + m["n1"] - 2).cast("long")
    stat = F.when(se > 0, estimate / se).otherwise(F.lit(0.0))
    p_value = F.when(v >= 1, t_two_sided_p(stat, v))
    return {
        "estimate": estimate,
        "se": se,
        "v": v,
        "p_value": p_value,
        "ci_se": se,
        "ci_df": v,
        "effect_size": cohen_d(estimate, m["s_c0"], m["s_t0"]),
        "pre_diff": pre_diff,
        "exp_diff": exp_diff,
    }


def ttest_parts(m: dict) -> dict:
    """Baseline-adjusted t-test: each arm net of its pre-period mean, tested across arms.

    A shift leaves a variance unchanged, so the test uses the experiment-period
    sample variances.  The interval uses population variances on ``2 n1 - 2``
    degrees of freedom, so it can exclude 0 while p is above alpha.
    """
    estimate = (m["m_t1"] - m["m_t0"]) - (m["m_c1"] - m["m_c0"])
    n1 = m["n1"]
    p_value = equal_variance_t_p(estimate, m["s_t1"], m["s_c1"], n1)
    ci_se = F.when(n1 >= 2, F.sqrt((m["p_t1"] + m["p_c1"]) / n1))
    return {
        "estimate": estimate,
        "p_value": p_value,
        "ci_se": ci_se,
        "ci_df": F.when(n1 >= 2, (2 * n1 - 2).cast("long")),
        "effect_size": cohen_d(estimate, m["s_c0"], m["s_t0"]),
    }


def raw_gap_parts(k: Column, m_c: Column, m_t: Column, s_c: Column, s_t: Column, s_diff: Column) -> dict:
    """Cumulative raw-gap statistics used under the synthetic and Bayesian labels.

    Estimate is the prefix gap; p is the unpaired equal-variance t-test of raw test
    against raw control; the interval uses the paired standard error
    ``sqrt(var(test - control) / k)`` on ``k - 1`` degrees of freedom; effect size
    pools the prefix's sample variances.  Everything is null unless se > 0.
    """
    estimate = m_t - m_c
    se = F.sqrt(s_diff / k)
    ok = se > 0
    return {
        "estimate": F.when(ok, estimate),
        "p_value": F.when(ok, equal_variance_t_p(estimate, s_t, s_c, k)),
        "ci_se": F.when(ok, se),
        "ci_df": F.when(ok, (k - 1).cast("long")),
        "effect_size": F.when(ok, cohen_d(estimate, s_c, s_t)),
        "power_n": F.when(ok, k),
    }


def significant(p_value: Column, alpha: Column) -> Column:
    """``p < alpha`` strictly; false when p is missing."""
    return F.coalesce(p_value < alpha, F.lit(False))


def significance_state(p_value: Column, alpha: Column) -> Column:
    """'significant', 'not significant' or 'not evaluated' (no p-value)."""
    return (
        F.when(p_value.isNull(), F.lit("not evaluated"))
        .when(p_value < alpha, F.lit("significant"))
        .otherwise(F.lit("not significant"))
    )
