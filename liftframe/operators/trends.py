"""Pre-period trend of the arm gap: a check of the parallel-trends assumption behind DiD, and an estimate net of it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftframe.functions.dist import attach_critical_values, t_two_sided_p
from liftframe.functions.estimates import significant
from liftframe.operators.panel import join_keys


def pre_period_trend(flagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key with pre-period rows on at least two dates: slope and intercept of the gap on time.

    ``x`` is the number of days since ``pre_start``; the line is fitted to
    ``test - control`` by least squares.  A flat gap gives slope 0; a clear slope
    warns that the arms were already drifting apart before the change.
    """
    pre = flagged.filter(F.col("in_pre")).select(
        *keys,
        F.col("date").cast("date").alias("day"),
        F.datediff(F.col("date").cast("date"), F.col("pre_start").cast("date")).cast("double").alias("x"),
        (F.col("test") - F.col("control")).alias("gap"),
    )
    return (
        pre.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct("day").alias("_days"),
            F.regr_slope("gap", "x").alias("slope"),
            F.regr_intercept("gap", "x").alias("intercept"),
        )
        .filter(F.col("_days") >= 2)
        .select(*keys, "n", "slope", "intercept")
    )


def trend_adjusted_did(flagged: DataFrame, moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Difference-in-differences net of the line through the pre-period gaps, one row per key of ``moments``.

    The line is extended into the experiment period; the estimate is the mean gap above
    it, so a steady drift of one arm changes neither estimate nor ``se``.  ``trend_fails``
    marks keys whose slope differs from 0 at their alpha.  With fewer than three
    pre-period rows there is no line to judge; if all gaps lie on it there is no test.
    """
    x = F.datediff(F.col("date").cast("date"), F.col("pre_start").cast("date")).cast("double")
    rows = flagged.select(
        *keys, "in_pre", "in_exp", "control", "test", x.alias("x"), (F.col("test") - F.col("control")).alias("gap")
    )
    x0, gap0 = F.when(F.col("in_pre"), F.col("x")), F.when(F.col("in_pre"), F.col("gap"))
    fit = rows.groupBy(*keys).agg(
        F.avg(x0).alias("_x0"),
        F.avg(F.when(F.col("in_exp"), F.col("x"))).alias("_x1"),
        F.regr_sxx(gap0, x0).alias("_sxx"),
        F.regr_sxy(gap0, x0).alias("_sxy"),
        F.regr_syy(gap0, x0).alias("_syy"),
        F.sum(F.when(F.col("in_pre"), F.col("control") ** 2 + F.col("test") ** 2)).alias("_squares"),
    )
    df = join_keys(moments.select(*keys, "alpha", "n0", "n1", "m_c0", "m_t0", "m_c1", "m_t1", "md0", "md1"), fit, keys, "left")
    fitted = (F.col("n0") >= 3) & (F.col("_sxx") > 0)
    left = F.col("_syy") - F.try_divide(F.col("_sxy") ** 2, F.col("_sxx"))
    # Rounding leaves a trace of the gaps' spread and of the arms' own size.
    exact = left <= F.greatest(F.col("_syy") * 1e-13, F.col("_squares") * 1e-26)
    away = F.col("_x1") - F.col("_x0")
    df = (
        df.withColumn("did_estimate", (F.col("m_t1") - F.col("m_c1")) - (F.col("m_t0") - F.col("m_c0")))
        .withColumn("slope", F.when(fitted, F.col("_sxy") / F.col("_sxx")))
        .withColumn("_r2", F.when(fitted, F.when(exact, F.lit(0.0)).otherwise(left / (F.col("n0") - 2))))
        .withColumn("_v", F.when(F.col("_r2") > 0, F.col("n0") - 2))
        .withColumn("estimate", F.col("md1") - F.col("md0") - F.col("slope") * away)
        .withColumn("se", F.sqrt(F.col("_r2") * (1 / F.col("n0") + 1 / F.col("n1") + F.try_divide(away**2, F.col("_sxx")))))
        .withColumn("slope_p", t_two_sided_p(F.try_divide(F.col("slope"), F.sqrt(F.col("_r2") / F.col("_sxx"))), F.col("_v")))
        .withColumn("p_value", t_two_sided_p(F.try_divide(F.col("estimate"), F.col("se")), F.col("_v")))
        .withColumn("trend_fails", significant(F.col("slope_p"), F.col("alpha")))
    )
    half = F.col("_tq") * F.col("se")
    return attach_critical_values(df, "_v", "alpha", tq="_tq", z=None).select(
        *keys, "did_estimate", "slope", "slope_p", "trend_fails", "estimate", "se", "p_value",
        (F.col("estimate") - half).alias("ci_lower"), (F.col("estimate") + half).alias("ci_upper"),
    )
