"""Whole-period estimators on the main series and its variants, against hand-derived values."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftframe.operators import bayes
from liftframe.operators.bayes import bayes_posterior, bayesian_frame, posterior_nodes
from liftframe.operators.estimators import did, finish_intervals, ttest_adjusted
from liftframe.operators.lift import lift_interval
from liftframe.operators.moments import period_moments
from liftframe.operators.panel import split_periods
from liftframe.operators.resampling import bootstrap_null, synthetic_control_frame
from tests.fixtures import panel_and_design

K = ["experiment"]
TOL = 1e-6


@pytest.fixture(scope="module")
def main(spark):
    panel, design = panel_and_design(spark, (("lift", None), ("null", "null"), ("conflict", "conflict")))
    flagged = split_periods(panel, design, K)
    moments = period_moments(flagged, design, K).cache()
    return flagged, moments


def by_key(df):
    return {r["experiment"]: r for r in df.collect()}


def test_moments(main):
    m = by_key(main[1])["lift"]
    assert (m.n0, m.n1) == (5, 6)
    assert m.m_c0 == pytest.approx(100) and m.m_t0 == pytest.approx(110)
    assert m.s_c0 == pytest.approx(10) and m.p_c0 == pytest.approx(8)
    assert m.s_t1 == pytest.approx(18.7) and m.p_t1 == pytest.approx(15.583333, abs=TOL)


def test_did(main):
    r = by_key(did(main[1], K))["lift"]
    assert r.estimate == pytest.approx(7.5)
    assert r.p_value == pytest.approx(0.026047, abs=TOL)
    assert r.ci_lower == pytest.approx(1.121679, abs=TOL)
    assert r.ci_upper == pytest.approx(13.878321, abs=TOL)
    assert r.effect_size == pytest.approx(2.535463, abs=TOL)
    assert r.power == pytest.approx(0.999896, abs=TOL)
    assert r.significant and r.pre_diff == pytest.approx(10) and r.exp_diff == pytest.approx(17.5)


def test_ttest_equals_did_estimate(main):
    rows = by_key(ttest_adjusted(main[1], K))
    r = rows["lift"]
    assert r.estimate == pytest.approx(7.5)
    assert r.p_value == pytest.approx(0.005222, abs=TOL)
    assert (r.ci_lower, r.ci_upper) == (pytest.approx(3.209266, abs=TOL), pytest.approx(11.790734, abs=TOL))
    assert r.power == pytest.approx(0.999989, abs=TOL)
    assert rows["null"].estimate == pytest.approx(0) and rows["null"].p_value == pytest.approx(1)


def test_synthetic(main):
    rows = by_key(finish_intervals(synthetic_control_frame(main[0], main[1], K)))
    r = rows["lift"]
    assert r.estimate == pytest.approx(17.5) and r.p_value == 0
    # The band describes the pre-period gap and excludes the estimate.
    assert (r.ci_lower, r.ci_upper) == (pytest.approx(9.5), pytest.approx(10.5))
    assert r.effect_size == pytest.approx(5.916080, abs=TOL)
    # The exact resampling value is 0.627648; 1,000 replicates land within a few standard errors.
    assert rows["null"].p_value == pytest.approx(0.627648, abs=0.05)


def test_bootstrap_replicates_reproducible(main, spark):
    first = {(r.experiment, r.replicate): r.effect for r in bootstrap_null(main[0], main[1], K).collect()}
    pre_diffs = {10.0, 9.0, 11.0}
    # Every replicate is a mean of six draws from the pre-period differences.
    assert all(9.0 <= first[("lift", i)] <= 11.0 for i in range(1, 1001))
    assert abs(sum(first[("lift", i)] for i in range(1, 1001)) / 1000 - 10.0) < 4 * (0.4 ** 0.5) / (6 * 1000) ** 0.5
    assert len({round(first[("lift", i)] * 6) for i in range(1, 1001)}) > 3 and pre_diffs
    again = {(r.experiment, r.replicate): r.effect for r in bootstrap_null(main[0].repartition(5), main[1], K).collect()}
    assert again == first


def test_bayesian(main):
    rows = by_key(finish_intervals(bayesian_frame(main[1], K)))
    expected = {
        "lift": (14.615658, 10.324416, 18.484374),
        "null": (9.970226, 6.841983, 13.104219),
        "conflict": (15.445862, 10.137755, 20.772849),
    }
    for key, (est, lo, hi) in expected.items():
        r = rows[key]
        assert r.estimate == pytest.approx(est, abs=1e-5)
        assert r.ci_lower == pytest.approx(lo, abs=1e-5)
        assert r.ci_upper == pytest.approx(hi, abs=1e-5)
        assert r.significant and r.error is None
    assert rows["lift"].effect_size == pytest.approx(5.524200, abs=1e-5)


def test_posterior_means(main):
    post = {(r.experiment, r.arm): r for r in bayes_posterior(main[1], K).collect()}
    # The posterior of the test level lies between the prior mean and the data mean.
    t = post[("lift", "test")]
    assert 110 < t.post_mean < 118.5 and t.post_sd > 0


def test_lift_intervals(main):
    flagged, moments = main
    results = did(moments, K).unionByName(ttest_adjusted(moments, K), allowMissingColumns=True)
    results = results.unionByName(finish_intervals(synthetic_control_frame(flagged, moments, K)), allowMissingColumns=True)
    results = results.unionByName(finish_intervals(bayesian_frame(moments, K)), allowMissingColumns=True)
    got = {(r.experiment, r.method): r for r in lift_interval(results, moments, K).collect()}
    expected = {
        "did": (1.009613, 12.491738),
        "synthetic": (-0.540054, 0.360036),
        "ttest": (2.888628, 10.612722),
        "bayesian": (0.201995, 7.546692),
    }
    for method, (lo, hi) in expected.items():
        r = got[("lift", method)]
        assert r.lift_low == pytest.approx(lo, abs=1e-5)
        assert r.lift_high == pytest.approx(hi, abs=1e-5)


def test_posterior_grid_is_spread_over_tasks(main):
    assert posterior_nodes(main[1], K).select(F.spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("scale", [1.0, 100.0, 10_000.0])
def test_mixture_quantile_ends_in_few_steps(monkeypatch, scale):
    steps, phi = [], bayes._phi
    monkeypatch.setattr(bayes, "_phi", lambda z, *bell: steps.append(1) or phi(z, *bell))
    w = np.exp(-np.linspace(-5, 5, 64) ** 2)
    w = np.outer(w, w).ravel() / w.sum() ** 2
    m = scale * np.add.outer(0.01 * np.linspace(-1, 1, 64), 0.01 * np.linspace(-1, 1, 64) - 0.1).ravel()
    v = (scale * 0.2 * np.exp(np.linspace(-1, 1, 64))) ** 2
    s = np.sqrt(np.add.outer(v, v).ravel())
    for p in (0.025, 0.975):
        steps.clear()
        x = bayes._mixture_quantile(w, m, s, p)
        assert len(steps) < 12
        assert sum(a * math.erfc((b - x) / c / math.sqrt(2)) / 2 for a, b, c in zip(w, m, s)) == pytest.approx(p, abs=1e-14)


def test_normal_distribution_function():
    z = np.linspace(-12, 12, 4_001)
    assert bayes._phi(z) == pytest.approx([math.erfc(-x / math.sqrt(2)) / 2 for x in z], rel=1e-7, abs=1e-15)
