"""Whole-period moments per series: counts, means and variances of each arm in each period.

Everything downstream (the estimators, lift, priors) is an expression over one
row of these moments, so the panel is aggregated once per key: a partial hash
aggregate before the shuffle on the keys and a final one after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftframe.operators.panel import join_keys

MOMENT_COLUMNS = [
    "n0", "n1",
    "m_c0", "m_t0", "m_c1", "m_t1",
    "s_c0", "s_t0", "s_c1", "s_t1",
    "p_c0", "p_t0", "p_c1", "p_t1",
    "md0", "md1", "sd0", "sd1",
]


def steady_avg(x, window=None):
    """Mean of a double column; a constant column gives its value exactly, so that tests for zero hold."""
    low, high, mean = (f(x) if window is None else f(x).over(window) for f in (F.min, F.max, F.avg))
    return F.when(low == high, low).otherwise(mean)


def _period_aggs(flag: str, suffix: str) -> list:
    inside = F.col(flag)
    c = F.when(inside, F.col("control"))
    t = F.when(inside, F.col("test"))
    d = F.when(inside, F.col("test") - F.col("control"))
    return [
        F.count_if(inside).alias(f"n{suffix}"),
        steady_avg(c).alias(f"m_c{suffix}"),
        steady_avg(t).alias(f"m_t{suffix}"),
        F.var_samp(c).alias(f"s_c{suffix}"),
        F.var_samp(t).alias(f"s_t{suffix}"),
        F.var_pop(c).alias(f"p_c{suffix}"),
        F.var_pop(t).alias(f"p_t{suffix}"),
        steady_avg(d).alias(f"md{suffix}"),
        F.var_samp(d).alias(f"sd{suffix}"),
    ]


def period_moments(flagged: DataFrame, design: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per design key, whether or not its periods hold rows.

    ``n0``/``n1`` count pre-period and experiment-period rows (a row in both counts
    in both); ``m_*`` are means, ``s_*`` sample variances (null when n < 2), ``p_*``
    population variances (0 for one row), ``md*``/``sd*`` mean and sample variance
    of the daily difference test - control.  The design's columns are kept.
    """
    agg = flagged.groupBy(*keys).agg(*_period_aggs("in_pre", "0"), *_period_aggs("in_exp", "1"))
    out = join_keys(design, agg, keys, "left")
    return out.withColumn("n0", F.coalesce(F.col("n0"), F.lit(0)).cast("long")).withColumn(
        "n1", F.coalesce(F.col("n1"), F.lit(0)).cast("long")
    )


def moment_columns(df: DataFrame | None = None) -> dict:
    """The moment columns as a name -> Column mapping for the estimator builders."""
    return {name: F.col(name) for name in MOMENT_COLUMNS}


def period_gaps(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean gap test - control in each period; null for an empty period."""
    return moments.select(
        *keys,
        (F.col("m_t0") - F.col("m_c0")).alias("pre_diff"),
        (F.col("m_t1") - F.col("m_c1")).alias("exp_diff"),
    )


def baseline_ratio_column():
    """``rho = m_t0 / m_c0``, a ratio of means; 1 when ``m_c0 <= 0``."""
    return F.when(F.col("m_c0") > 0, F.col("m_t0") / F.col("m_c0")).otherwise(F.lit(1.0))


def expected_total_column():
    """What the test arm would have summed to in the experiment period, by the pre-period ratio."""
    return F.col("n1") * F.col("m_c1") * baseline_ratio_column()


def baseline_ratio(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key with a non-empty pre-period, the ratio that scales control into a counterfactual."""
    return moments.filter(F.col("n0") > 0).select(*keys, baseline_ratio_column().alias("rho"))


def paired_differences(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and period with rows: n, mean of test - control and its standard error.

    The se is taken on the differences themselves, so a constant gap gives exactly 0;
    null when n < 2.
    """
    periods = F.explode(
        F.array(
            F.struct(F.lit("pre").alias("period"), F.col("n0").alias("n"), F.col("md0").alias("mean_diff"),
                     F.col("sd0").alias("var_diff")),
            F.struct(F.lit("exp").alias("period"), F.col("n1").alias("n"), F.col("md1").alias("mean_diff"),
                     F.col("sd1").alias("var_diff")),
        )
    ).alias("p")
    return (
        moments.select(*keys, periods)
        .select(*keys, "p.*")
        .filter(F.col("n") > 0)
        .select(
            *keys,
            "period",
            F.col("n").cast("long").alias("n"),
            "mean_diff",
            F.when(F.col("n") >= 2, F.sqrt(F.col("var_diff") / F.col("n"))).alias("se"),
        )
    )


def baseline_adjust(flagged: DataFrame, moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Experiment-period rows with each arm net of its own pre-period mean.

    Keys with an empty pre-period give no rows.
    """
    base = moments.filter(F.col("n0") > 0).select(*keys, "m_c0", "m_t0")
    return (
        flagged.filter(F.col("in_exp"))
        .transform(lambda df: join_keys(df, base, keys, "inner"))
        .select(
            *keys,
            "date",
            (F.col("control") - F.col("m_c0")).alias("control_adj"),
            (F.col("test") - F.col("m_t0")).alias("test_adj"),
        )
    )
