"""Counterfactual level and percentage lift, daily and for whole-period intervals.

The counterfactual scales control by the pre-period ratio ``rho``.  Adjusted
methods (did, ttest) report intervals net of the baseline gap, so their bounds
are divided by the counterfactual directly; raw methods (synthetic, bayesian)
report test minus control, so ``control * (rho - 1)`` is taken off first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftframe.functions.estimates import ADJUSTED_METHODS
from liftframe.operators.moments import baseline_ratio_column
from liftframe.operators.panel import join_keys


def finite_or_null(x: Column) -> Column:
    """Null for NaN and infinite values."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def pct_of(numerator: Column, base: Column) -> Column:
    """``100 * numerator / base``; null when base is 0 or the result is not finite."""
    return finite_or_null(F.try_divide(F.lit(100.0) * numerator, base))


def raw_adjustment(method: Column, control: Column, rho: Column) -> Column:
    """0 for adjusted methods, ``control * (rho - 1)`` for raw ones."""
    return F.when(method.isin(*ADJUSTED_METHODS), F.lit(0.0)).otherwise(control * (rho - 1))


def interval_pct(method: Column, bound: Column, other: Column, control: Column, rho: Column, base: Column) -> Column:
    """A bound in percent of ``base``; null unless base > 0 and both bounds are present."""
    ok = (base > 0) & bound.isNotNull() & other.isNotNull()
    return F.when(ok, pct_of(bound - raw_adjustment(method, control, rho), base))


def with_daily_lift(df: DataFrame) -> DataFrame:
    """Add ``pct_dev``, ``ci_lower_pct`` and ``ci_upper_pct`` to rows with counterfactual and bounds."""
    m, cf = F.col("method"), F.col("counterfactual")
    lo, hi = F.col("ci_lower"), F.col("ci_upper")
    return (
        df.withColumn("pct_dev", pct_of(F.col("test") - cf, cf))
        .withColumn("ci_lower_pct", interval_pct(m, lo, hi, F.col("control"), F.col("rho"), cf))
        .withColumn("ci_upper_pct", interval_pct(m, hi, lo, F.col("control"), F.col("rho"), cf))
    )


def counterfactual(flagged: DataFrame, moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every panel row of a key with a non-empty pre-period: ``control * rho``; test rides along."""
    rho = moments.filter(F.col("n0") > 0).select(*keys, baseline_ratio_column().alias("rho"))
    return join_keys(flagged, rho, keys, "inner").select(
        *keys, "date", "control", "test", "rho", (F.col("control") * F.col("rho")).alias("counterfactual")
    )


def daily_lift(cf: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per panel row, the percentage by which test deviates from its counterfactual."""
    return cf.select(*keys, "date", pct_of(F.col("test") - F.col("counterfactual"), F.col("counterfactual")).alias("pct_dev"))


def lift_interval(results: DataFrame, moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Whole-period interval in percent of the expected test level ``E = m_c1 * rho``."""
    mom = moments.select(*keys, "m_c1", baseline_ratio_column().alias("rho"))
    df = join_keys(results, mom, keys, "inner")
    expected = F.col("m_c1") * F.col("rho")
    m = F.col("method")
    lo, hi = F.col("ci_lower"), F.col("ci_upper")
    return df.select(
        *keys,
        "method",
        interval_pct(m, lo, hi, F.col("m_c1"), F.col("rho"), expected).alias("lift_low"),
        interval_pct(m, hi, lo, F.col("m_c1"), F.col("rho"), expected).alias("lift_high"),
    )


def effect_band(timeline: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Experiment-period rows with both bounds: the interval in metric units around the compared level.

    The base is the counterfactual for adjusted methods and control for raw ones.
    """
    base = F.when(F.col("method").isin(*ADJUSTED_METHODS), F.col("counterfactual")).otherwise(F.col("control"))
    return timeline.filter(F.col("ci_lower").isNotNull() & F.col("ci_upper").isNotNull()).select(
        *keys,
        "method",
        "row_index",
        F.col("date").cast("date").alias("date"),
        "estimate",
        "ci_lower",
        "ci_upper",
        "counterfactual",
        (base + F.col("ci_lower")).alias("y1"),
        (base + F.col("ci_upper")).alias("y2"),
    )
