import math

import pytest
from pyspark.sql import functions as F

from liftframe.functions.dist import normal_cdf, normal_quantile, observed_power, t_quantile, t_two_sided_p


def test_t_quantiles_and_p(spark):
    df = spark.createDataFrame([(1,), (2,), (9,), (10,), (27,)], "v long")
    got = {r.v: r.q for r in df.select("v", t_quantile(F.col("v"), F.lit(0.05)).alias("q")).collect()}
    expected = {1: 12.706205, 2: 4.302653, 9: 2.262157, 10: 2.228139, 27: 2.051831}
    for v, q in expected.items():
        assert got[v] == pytest.approx(q, abs=1e-6)
    p = spark.range(1).select(t_two_sided_p(F.lit(2.0), F.lit(10)).alias("p")).first().p
    assert p == pytest.approx(0.073388, abs=1e-6)


def test_normal_and_power(spark):
    r = spark.range(1).select(
        normal_quantile(F.lit(0.975)).alias("z"),
        observed_power(F.lit(0.5), F.lit(30), normal_quantile(F.lit(0.975))).alias("pw"),
        observed_power(F.lit(0.0), F.lit(30), normal_quantile(F.lit(0.975))).alias("p0"),
        normal_cdf(F.lit(1.0)).alias("one"),
        normal_cdf(F.lit(None).cast("double")).alias("missing"),
    ).first()
    assert r.z == pytest.approx(1.959964, abs=1e-6)
    assert r.pw == pytest.approx(0.781907, abs=1e-6)
    assert r.p0 == pytest.approx(0.025, abs=1e-9)  # one tail only: d = 0 gives alpha / 2
    assert r.one == pytest.approx(0.8413447460685429, abs=1e-12)
    assert r.missing is None


def test_t_p_edge_cases(spark):
    r = spark.range(1).select(
        t_two_sided_p(F.lit(0.0), F.lit(5)).alias("zero"),
        t_two_sided_p(F.lit(1.0), F.lit(0)).alias("no_df"),
        t_quantile(F.lit(5), F.lit(0.0)).alias("bad_alpha"),
    ).first()
    assert r.zero == pytest.approx(1.0)
    assert r.no_df is None
    assert r.bad_alpha is None


def p_by_finite_sum(x, v):
    """Two-sided p-value by the finite trigonometric series, however long it is."""
    theta, odd = math.atan(x / math.sqrt(v)), v % 2
    c, s = math.cos(theta), math.sin(theta)
    term, total = (c if odd else 1.0), 0.0
    for j in range(v // 2):
        total += term
        term *= c * c * (2 * j + 1 + odd) / (2 * j + 2 + odd)
    return 1 - (2 / math.pi * (theta + s * total) if odd else s * total)


def test_p_values_for_few_and_many_degrees_of_freedom(spark):
    cases = [(x, v) for x in (0.0, 0.01, 0.5, 1.0, 1.96, 3.0, 7.5, 40.0) for v in (1, 2, 60, 199, 200, 201, 202, 500, 30_001)]
    df = spark.createDataFrame(cases, "x double, v long").select("x", "v", t_two_sided_p("x", "v").alias("p"))
    for r in df.collect():
        assert r.p == pytest.approx(p_by_finite_sum(r.x, r.v), abs=1e-11), (r.x, r.v)
    quantiles = df.filter("x = 1.96").select("v", t_quantile("v", F.lit(0.05)).alias("q")).collect()
    assert all(p_by_finite_sum(r.q, r.v) == pytest.approx(0.05, abs=1e-10) for r in quantiles)
