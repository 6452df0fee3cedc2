"""Bayesian comparison of arm levels, integrated by quadrature instead of sampling.

Model, per arm and key, with priors from the pre-period (``m0`` its mean, ``s0``
the square root of its population variance)::

    mu ~ Normal(m0, s0)      sigma ~ HalfNormal(s0)      x1 ~ Normal(mu, sigma)

The arms are independent and the effect is ``mu_test - mu_control``, which
includes any baseline gap.  Given sigma the model is conjugate, so each arm's
posterior of ``mu`` is a one-dimensional mixture of normals over a grid in
``l = ln(sigma)`` that needs only the arm's moments (``n = n1``, ``y`` the
experiment-period mean, ``SS = n * var_pop``)::

    q     = s0^2 + sigma^2 / n
    log w = -sigma^2 / (2 s0^2) - (n - 2) l - SS / (2 sigma^2) - ln(q) / 2 - (y - m0)^2 / (2 q)
    var   = 1 / (1 / s0^2 + n / sigma^2),   mean = var * (m0 / s0^2 + n y / sigma^2)

The grid is built in the JVM from the moments row: two passes of 256 nodes shrink
the range to where ``log w`` is within 30 of its top, then 64 nodes carry the
weights.  Only the last step, quantiles of the effect mixture (64 x 64
components), runs in a vectorised pandas UDF, one row per key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftframe.functions.estimates import cohen_d
from liftframe.operators.panel import join_keys, spread_keys

_SCAN_NODES = 256
_FINAL_NODES = 64
_WINDOW = 30.0

INVALID_PRIOR = "invalid prior: zero pre-period variance"
IMPROPER_POSTERIOR = "improper posterior: zero experiment-period variance"


def _log_weight(l: Column, m0: Column, s0sq: Column, n: Column, y: Column, ss: Column) -> Column:
    sig2 = F.exp(2 * l)
    q = s0sq + sig2 / n
    return (
        -sig2 / (2 * s0sq)
        - (n - 2) * l
        - ss / (2 * sig2)
        - F.log(q) / 2
        - F.pow(y - m0, 2) / (2 * q)
    )


def _shrink(df: DataFrame, lo: str, hi: str, out_lo: str, out_hi: str) -> DataFrame:
    """One scan pass: keep the part of [lo, hi] where log w is within the window of its top."""
    n = _SCAN_NODES
    h = (F.col(hi) - F.col(lo)) / (n - 1)
    args = [F.col("prior_mean"), F.col("s0sq"), F.col("n").cast("double"), F.col("y"), F.col("ss")]
    lw = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: _log_weight(F.col(lo) + i * h, *args))
    df = df.withColumn("_lw", lw).withColumn("_mx", F.array_max("_lw"))
    keep = F.filter(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.element_at(F.col("_lw"), i + 1) >= F.col("_mx") - _WINDOW)
    df = df.withColumn("_keep", keep)
    new_lo = F.col(lo) + F.greatest(F.array_min("_keep") - 1, F.lit(0)) * h
    new_hi = F.col(lo) + F.least(F.array_max("_keep") + 1, F.lit(n - 1)) * h
    return df.withColumn(out_lo, new_lo).withColumn(out_hi, new_hi).drop("_lw", "_mx", "_keep")


def bayes_priors(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key with a non-empty pre-period and arm: prior mean, prior sd and whether it is valid."""
    arms = F.explode(
        F.array(
            F.struct(F.lit("control").alias("arm"), F.col("m_c0").alias("prior_mean"), F.col("p_c0").alias("s0sq")),
            F.struct(F.lit("test").alias("arm"), F.col("m_t0").alias("prior_mean"), F.col("p_t0").alias("s0sq")),
        )
    ).alias("a")
    return (
        moments.filter(F.col("n0") > 0)
        .select(*keys, arms)
        .select(*keys, "a.arm", "a.prior_mean", F.sqrt("a.s0sq").alias("prior_sd"))
        .withColumn("valid", F.col("prior_sd") > 0)
    )


def bayes_error_column() -> Column:
    """Error text of a Bayesian fit from a moments row, or null when the fit is proper.

    A zero pre-period variance gives a degenerate prior; a zero experiment-period
    variance with at least two rows leaves the posterior of sigma improper.
    """
    invalid = ~(F.col("p_c0") > 0) | ~(F.col("p_t0") > 0)
    improper = (F.col("n1") >= 2) & (~(F.col("p_c1") > 0) | ~(F.col("p_t1") > 0))
    return F.when(invalid, F.lit(INVALID_PRIOR)).when(improper, F.lit(IMPROPER_POSTERIOR))


def _arm_rows(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key and arm with the inputs of the posterior grid and a status."""
    arms = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(arm).alias("arm"),
                    F.col(f"m_{a}0").alias("prior_mean"),
                    F.col(f"p_{a}0").alias("s0sq"),
                    F.col(f"m_{a}1").alias("y"),
                    F.col(f"p_{a}1").alias("p1"),
                )
                for arm, a in (("control", "c"), ("test", "t"))
            ]
        )
    ).alias("a")
    rows = moments.filter((F.col("n0") > 0) & (F.col("n1") > 0)).select(*keys, "n1", arms)
    rows = rows.select(*keys, F.col("n1").alias("n"), "a.*").withColumn("ss", F.col("n") * F.col("p1"))
    status = (
        F.when(~(F.col("s0sq") > 0), F.lit(INVALID_PRIOR))
        .when((F.col("n") >= 2) & ~(F.col("p1") > 0), F.lit(IMPROPER_POSTERIOR))
    )
    return rows.withColumn("arm_error", status)


def posterior_nodes(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and arm with a proper posterior: arrays ``w``, ``mean``, ``var`` of the 64 grid nodes."""
    # The grid is long work on short rows, which would otherwise end up in a few tasks.
    rows = spread_keys(_arm_rows(moments, keys).filter(F.col("arm_error").isNull()), [*keys, "arm"])
    s0 = F.sqrt("s0sq")
    s1 = F.sqrt("p1")
    lo0 = F.when(s1 > 0, F.log(F.least(s1, s0)) - 6).otherwise(F.log(s0) - _WINDOW)
    hi0 = F.log(F.greatest(s1, s0, F.abs(F.col("y") - F.col("prior_mean")))) + 3
    rows = rows.withColumn("_lo0", lo0).withColumn("_hi0", hi0)
    rows = _shrink(rows, "_lo0", "_hi0", "_lo1", "_hi1")
    rows = _shrink(rows, "_lo1", "_hi1", "_lo2", "_hi2")
    n = _FINAL_NODES
    h = (F.col("_hi2") - F.col("_lo2")) / (n - 1)
    args = [F.col("prior_mean"), F.col("s0sq"), F.col("n").cast("double"), F.col("y"), F.col("ss")]
    ls = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.col("_lo2") + i * h)
    rows = rows.withColumn("_l", ls).withColumn("_lw", F.transform("_l", lambda l: _log_weight(l, *args)))
    rows = rows.withColumn("_mx", F.array_max("_lw")).withColumn(
        "_e", F.transform("_lw", lambda x: F.exp(x - F.col("_mx")))
    )
    total = F.aggregate("_e", F.lit(0.0), lambda acc, x: acc + x)
    nn = F.col("n").cast("double")
    var = F.transform("_l", lambda l: F.lit(1.0) / (F.lit(1.0) / F.col("s0sq") + nn / F.exp(2 * l)))
    rows = rows.withColumn("w", F.transform("_e", lambda x: x / total)).withColumn("var", var)
    mean = F.transform(
        "_l",
        lambda l: (F.lit(1.0) / (F.lit(1.0) / F.col("s0sq") + nn / F.exp(2 * l)))
        * (F.col("prior_mean") / F.col("s0sq") + nn * F.col("y") / F.exp(2 * l)),
    )
    rows = rows.withColumn("mean", mean)
    return rows.select(*keys, "arm", "w", "mean", "var")


def _mixture_moments(df: DataFrame) -> DataFrame:
    pm = F.aggregate(F.arrays_zip("w", "mean"), F.lit(0.0), lambda acc, x: acc + x["w"] * x["mean"])
    df = df.withColumn("post_mean", pm)
    pv = F.aggregate(
        F.arrays_zip("w", "mean", "var"),
        F.lit(0.0),
        lambda acc, x: acc + x["w"] * (x["var"] + F.pow(x["mean"] - F.col("post_mean"), 2)),
    )
    return df.withColumn("post_sd", F.sqrt(pv))


def bayes_posterior(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and arm with a valid prior and proper posterior: posterior mean and sd of the level."""
    return _mixture_moments(posterior_nodes(moments, keys)).select(*keys, "arm", "post_mean", "post_sd")


_EFFECT_SCHEMA = T.StructType(
    [
        T.StructField("ci_lower", T.DoubleType()),
        T.StructField("ci_upper", T.DoubleType()),
        T.StructField("p_below", T.DoubleType()),
        T.StructField("p_above", T.DoubleType()),
    ]
)

# Hart's rational approximation of the normal tail, highest power first; its error is about 1e-15.
_TAIL_TOP = (
    3.52624965998911e-2, 0.700383064443688, 6.37396220353165, 33.912866078383, 112.079291497871, 221.213596169931, 220.206867912376,
)
_TAIL_BOTTOM = (
    8.83883476483184e-2, 1.75566716318264, 16.064177579207, 86.7807322029461, 296.564248779674, 637.333633378831, 793.826512519948,
    440.413735824752,
)
_FAR = 7.07  # from here on the continued fraction is better


def _horner(x: np.ndarray, coefficients: Sequence[float]) -> np.ndarray:
    total = np.full(x.shape, coefficients[0])
    for c in coefficients[1:]:
        total *= x
        total += c
    return total


def _phi(z: np.ndarray, bell: np.ndarray | None = None) -> np.ndarray:
    """Standard normal distribution function; ``bell`` is ``exp(-z * z / 2)`` where the caller has it."""
    bell = np.exp(-0.5 * z * z) if bell is None else bell
    x = np.abs(z)
    near = np.minimum(x, _FAR)
    tail = bell * _horner(near, _TAIL_TOP) / _horner(near, _TAIL_BOTTOM)
    far = x > _FAR
    if far.any():
        y = x[far]
        fraction = y + 0.65
        for k in (4, 3, 2, 1):
            fraction = y + k / fraction
        tail[far] = bell[far] / (fraction * math.sqrt(2 * math.pi))
    return np.where(z > 0, 1 - tail, tail)


def _mixture_quantile(w, m, s, prob: float) -> float:
    """Quantile of a normal mixture by Newton steps kept inside a shrinking bracket.

    It ends when a step is below what rounding of the distribution function leaves, which grows with the mixture's width.
    """
    lo = float(np.min(m - 12 * s))
    hi = float(np.max(m + 12 * s))
    x = float(w @ m)
    least = 1e-14 * (hi - lo)
    height = w / (s * math.sqrt(2 * math.pi))
    for _ in range(200):
        z = (x - m) / s
        bell = np.exp(-0.5 * z * z)
        f = float(w @ _phi(z, bell)) - prob
        if f < 0:
            lo = x
        else:
            hi = x
        dens = float(height @ bell)
        step = f / dens if dens > 0 else math.inf
        nxt = x - step
        done = max(least, 1e-13 * max(1.0, abs(x)))
        if abs(step) <= done:
            return nxt
        if not (lo < nxt < hi):
            nxt = 0.5 * (lo + hi)
        if abs(nxt - x) <= done or hi - lo <= done:
            return nxt
        x = nxt
    return x


def effect_mixture_summary(wt, mt, vt, wc, mc, vc, alpha: float) -> tuple:
    """Equal-tailed interval and both tail probabilities of ``mu_test - mu_control``."""
    wt, mt, vt = np.asarray(wt, float), np.asarray(mt, float), np.asarray(vt, float)
    wc, mc, vc = np.asarray(wc, float), np.asarray(mc, float), np.asarray(vc, float)
    w = np.outer(wt, wc).ravel()
    m = np.subtract.outer(mt, mc).ravel()
    s = np.sqrt(np.add.outer(vt, vc).ravel())
    order = np.argsort(w)
    negligible = np.cumsum(w[order]) < 1e-14 * w.sum()
    keep = np.ones(w.size, bool)
    keep[order[negligible]] = False
    w, m, s = w[keep], m[keep], s[keep]
    w = w / w.sum()
    p_below = float(w @ _phi((0.0 - m) / s))
    p_above = float(w @ _phi(m / s))
    lower = _mixture_quantile(w, m, s, alpha / 2)
    upper = _mixture_quantile(w, m, s, 1 - alpha / 2)
    return lower, upper, p_below, p_above


@F.pandas_udf(_EFFECT_SCHEMA)
def _effect_udf(
    wt: pd.Series, mt: pd.Series, vt: pd.Series, wc: pd.Series, mc: pd.Series, vc: pd.Series, alpha: pd.Series
) -> pd.DataFrame:
    out = [
        effect_mixture_summary(*args)
        for args in zip(wt, mt, vt, wc, mc, vc, alpha)
    ]
    return pd.DataFrame(out, columns=["ci_lower", "ci_upper", "p_below", "p_above"])


def bayesian_frame(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stage-one Bayesian results per key with both periods non-empty.

    ``estimate`` is the posterior mean of the effect; p is twice the posterior
    mass on the other side of zero, capped at 1.  A key with an invalid prior or an
    improper posterior gets null numbers and an error text.
    """
    kl = list(keys)
    nodes = _mixture_moments(posterior_nodes(moments, keys))
    t = nodes.filter(F.col("arm") == "test").select(
        *keys, F.col("w").alias("wt"), F.col("mean").alias("mt"), F.col("var").alias("vt"),
        F.col("post_mean").alias("pm_t"),
    )
    c = nodes.filter(F.col("arm") == "control").select(
        *keys, F.col("w").alias("wc"), F.col("mean").alias("mc"), F.col("var").alias("vc"),
        F.col("post_mean").alias("pm_c"),
    )
    both = moments.filter((F.col("n0") > 0) & (F.col("n1") > 0))
    fitted = join_keys(join_keys(both.select(*keys, "alpha"), t, kl), c, kl)
    fitted = spread_keys(fitted, keys).withColumn(
        "_s", _effect_udf("wt", "mt", "vt", "wc", "mc", "vc", "alpha")
    ).select(*keys, (F.col("pm_t") - F.col("pm_c")).alias("estimate"), "_s.*")
    p_two = F.when(F.col("estimate") > 0, 2 * F.col("p_below")).otherwise(2 * F.col("p_above"))
    fitted = fitted.withColumn("p_value", F.least(p_two, F.lit(1.0))).drop("p_below", "p_above")
    out = join_keys(both.withColumn("error", bayes_error_column()), fitted, kl, "left")
    ok = F.col("error").isNull()
    return out.select(
        *keys,
        "alpha",
        F.lit("bayesian").alias("method"),
        F.when(ok, F.col("estimate")).alias("estimate"),
        F.when(ok, F.col("p_value")).alias("p_value"),
        F.when(ok, F.col("ci_lower")).alias("ci_lower"),
        F.when(ok, F.col("ci_upper")).alias("ci_upper"),
        F.lit(None).cast("double").alias("ci_se"),
        F.lit(None).cast("long").alias("ci_df"),
        F.when(ok, cohen_d(F.col("estimate"), F.col("p_c0"), F.col("p_t0"))).alias("effect_size"),
        F.when(ok, F.col("n1")).alias("power_n"),
        "error",
    )
