"""Student-t and standard normal distribution functions as Spark column expressions.

Spark SQL has no error function, incomplete beta or gamma function, so the
distribution functions the estimators need are written as finite series that
run inside the JVM (``aggregate`` over ``sequence``), never as Python UDFs.

* Student t with integer degrees of freedom ``v`` (Abramowitz and Stegun 26.7.3
  and 26.7.4): with ``th = atan(|x| / sqrt(v))`` the central probability
  ``A = P(|T| <= |x|)`` is a sum of ``floor(v / 2)`` terms in ``cos(th)``.  Above 200
  degrees of freedom it comes from the hypergeometric series of the incomplete beta
  function, at most 160 terms however large ``v`` is, so the statistics of a growing
  series cost time in proportion to its rows.
* Standard normal (Abramowitz and Stegun 26.2.11): ``Phi(x) = 1/2 + phi(x) *
  sum x^(2j+1) / (2j+1)!!``, a series of positive terms without cancellation.

Quantiles are found by bisection.  A t quantile costs 52 times as much as a
probability, so callers compute it once per distinct ``(v, alpha)`` with
:func:`attach_critical_values` and join it back instead of evaluating it per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BISECTIONS = 52
_FINITE_SUM_MOST = 200  # degrees of freedom


def _lit(x) -> Column:
    """A column from a Column, a column name or a Python constant."""
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def _t_central(theta: Column, v: Column) -> Column:
    """``P(|T| <= sqrt(v) * tan(theta))`` for integer ``v >= 1``.

    Both series go from one term to the next by a factor ``z * (p + 2 * j) / (q + 2 * j)``.
    """
    odd = (v % 2).cast("double")
    few = v <= _FINITE_SUM_MOST
    # What lies beyond 8.5 is below 1e-14 then, and would need more terms.
    theta = F.when(few, theta).otherwise(F.least(theta, F.atan(8.5 / F.sqrt(v.cast("double")))))
    c, s, i = F.cos(theta), F.sin(theta), 2.0 / v
    # gamma(v/2 + 1/2) / gamma(v/2) by its asymptotic series, whose error is below 1e-11 here
    gammas = F.sqrt(v / 2) * (1 - i * (0.125 - i * (1 / 128 + i * 5 / 1024)))
    series = F.struct(
        F.when(few, F.when(odd == 1.0, c).otherwise(1.0)).otherwise(F.exp(v * F.log(c)) * gammas * 2 / math.sqrt(math.pi)).alias("u"),
        F.lit(0.0).alias("s"),
        F.when(few, c * c).otherwise(s * s).alias("z"),
        F.when(few, odd + 1).otherwise(v + 1.0).alias("p"),
        F.when(few, odd + 2).otherwise(3.0).alias("q"),
    )
    many_terms = F.least(F.lit(160.0), 25 + 17 * F.sqrt(v.cast("double")) * F.tan(theta)).cast("int")
    total = F.aggregate(
        F.slice(F.sequence(F.lit(0), F.lit(160)), F.lit(1), F.when(few, F.floor(v / 2).cast("int")).otherwise(many_terms)),
        series,
        lambda acc, j: F.struct(
            (acc["u"] * acc["z"] * (acc["p"] + 2 * j) / (acc["q"] + 2 * j)).alias("u"),
            (acc["s"] + acc["u"]).alias("s"),
            acc["z"],
            acc["p"],
            acc["q"],
        ),
        lambda acc: s * acc["s"],
    )
    return F.when(few & (odd == 1.0), (2.0 / math.pi) * (theta + total)).otherwise(total)


def t_two_sided_p(x, v) -> Column:
    """Two-sided Student-t p-value ``2 * (1 - F_v(|x|))``; null when ``v < 1`` or ``x`` is null."""
    x, v = _lit(x), _lit(v).cast("long")
    theta = F.atan(F.abs(x) / F.sqrt(v.cast("double")))
    p = F.lit(1.0) - _t_central(theta, v)
    return F.when(x.isNotNull() & (v >= 1), F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))


def t_quantile(v, alpha) -> Column:
    """The ``1 - alpha / 2`` quantile of Student t with ``v`` degrees of freedom.

    Null unless ``v >= 1`` and ``0 < alpha < 1``.  Bisection on ``theta`` in
    ``(0, pi / 2)`` solves ``A(theta) = 1 - alpha``.
    """
    v, alpha = _lit(v).cast("long"), _lit(alpha).cast("double")
    target = F.lit(1.0) - alpha
    bounds = F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTIONS)),
        F.struct(F.lit(0.0).alias("lo"), F.lit(math.pi / 2).alias("hi")),
        lambda acc, _i: F.when(
            _t_central((acc["lo"] + acc["hi"]) / 2, v) < target,
            F.struct(((acc["lo"] + acc["hi"]) / 2).alias("lo"), acc["hi"].alias("hi")),
        ).otherwise(F.struct(acc["lo"].alias("lo"), ((acc["lo"] + acc["hi"]) / 2).alias("hi"))),
        lambda acc: F.sqrt(v.cast("double")) * F.tan((acc["lo"] + acc["hi"]) / 2),
    )
    return F.when((v >= 1) & (alpha > 0) & (alpha < 1), bounds)


_NORMAL_TERMS_MAX = 150


def normal_cdf(x) -> Column:
    """Standard normal distribution function, accurate to about 1e-15; null for null input.

    The number of series terms grows with ``|x|`` (about 20 + 17|x|, at most 150),
    enough for full double precision on [-8, 8].
    """
    x = _lit(x).cast("double")
    xc = F.least(F.greatest(x, F.lit(-8.0)), F.lit(8.0))
    n_terms = F.least(F.lit(_NORMAL_TERMS_MAX), (F.lit(20.0) + F.abs(xc) * 17).cast("int"))
    x2 = xc * xc
    series = F.aggregate(
        F.sequence(F.lit(1), n_terms),
        F.struct(xc.alias("w"), xc.alias("s")),
        lambda acc, j: F.struct(
            (acc["w"] * x2 / (2 * j + 1)).alias("w"),
            (acc["s"] + acc["w"] * x2 / (2 * j + 1)).alias("s"),
        ),
        lambda acc: acc["s"],
    )
    phi = F.least(
        F.greatest(F.lit(0.5) + F.exp(-x2 / 2) / math.sqrt(2 * math.pi) * series, F.lit(0.0)),
        F.lit(1.0),
    )
    return F.when(x.isNotNull(), phi)


def normal_upper_tail(x: Column) -> Column:
    """Probability of a standard normal value above ``x``, with full relative precision far out."""
    far = F.greatest(x.cast("double"), F.lit(2.0))
    fraction = F.aggregate(F.sequence(F.lit(100), F.lit(1)), far, lambda below, j: far + j / below)
    return F.when(x < 2, 1 - normal_cdf(x)).otherwise(F.exp(-far * far / 2) / math.sqrt(2 * math.pi) / fraction)


def normal_quantile(p) -> Column:
    """Standard normal quantile by bisection of :func:`normal_cdf`; null unless ``0 < p < 1``."""
    p = _lit(p).cast("double")
    bounds = F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTIONS + 4)),
        F.struct(F.lit(-8.5).alias("lo"), F.lit(8.5).alias("hi")),
        lambda acc, _i: F.when(
            normal_cdf((acc["lo"] + acc["hi"]) / 2) < p,
            F.struct(((acc["lo"] + acc["hi"]) / 2).alias("lo"), acc["hi"].alias("hi")),
        ).otherwise(F.struct(acc["lo"].alias("lo"), ((acc["lo"] + acc["hi"]) / 2).alias("hi"))),
        lambda acc: (acc["lo"] + acc["hi"]) / 2,
    )
    return F.when((p > 0) & (p < 1), bounds)


def attach_critical_values(
    df: DataFrame, v: str, alpha: str, tq: str = "tq", z: str | None = "z"
) -> DataFrame:
    """Add ``tq`` (t quantile at ``v``) and optionally ``z`` (normal quantile), both at ``1 - alpha / 2``.

    Quantiles are computed once per distinct ``(v, alpha)`` pair and joined back.
    The distinct table is bounded by the number of degrees of freedom that occur
    (at most a few times the number of periods' rows) times the distinct alphas,
    so the planner normally broadcasts it; a null-safe equi-join keeps rows whose
    ``v`` or ``alpha`` is null.
    """
    crit = (
        df.select(F.col(v).cast("long").alias("_cv_v"), F.col(alpha).cast("double").alias("_cv_a"))
        .distinct()
    )
    cols = [F.col("_cv_v"), F.col("_cv_a"), t_quantile(F.col("_cv_v"), F.col("_cv_a")).alias(tq)]
    if z is not None:
        cols.append(normal_quantile(F.lit(1.0) - F.col("_cv_a") / 2).alias(z))
    crit = crit.select(*cols)
    cond = (F.col(v).cast("long").eqNullSafe(F.col("_cv_v"))) & (
        F.col(alpha).cast("double").eqNullSafe(F.col("_cv_a"))
    )
    return df.join(crit, cond, "left").drop("_cv_v", "_cv_a")


def attach_normal_quantile(df: DataFrame, alpha: str, z: str = "z") -> DataFrame:
    """Add ``z``, the ``1 - alpha / 2`` normal quantile, computed once per distinct alpha."""
    crit = df.select(F.col(alpha).cast("double").alias("_nq_a")).distinct()
    crit = crit.select("_nq_a", normal_quantile(F.lit(1.0) - F.col("_nq_a") / 2).alias(z))
    cond = F.col(alpha).cast("double").eqNullSafe(F.col("_nq_a"))
    return df.join(crit, cond, "left").drop("_nq_a")


def with_observed_power(df: DataFrame, effect_size: str, n, z: str, out: str = "power") -> DataFrame:
    """Add post hoc power, computing its normal argument once as a column first."""
    n = _lit(n)
    arg = F.sqrt(n.cast("double")) * F.abs(F.col(effect_size)) - F.col(z)
    df = df.withColumn("_power_arg", arg)
    return df.withColumn(out, F.when(F.col("_power_arg").isNotNull(), normal_cdf(F.col("_power_arg")))).drop("_power_arg")


def observed_power(effect_size, n, z) -> Column:
    """Post hoc power ``Phi(sqrt(n) * |d| - z)`` clamped to [0, 1]; null when an input is null.

    It counts one tail only, so ``d = 0`` gives ``alpha / 2``.
    """
    effect_size, n, z = _lit(effect_size), _lit(n), _lit(z)
    arg = F.sqrt(n.cast("double")) * F.abs(effect_size) - z
    return F.when(effect_size.isNotNull() & n.isNotNull() & z.isNotNull(), normal_cdf(arg))
