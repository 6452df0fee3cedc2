"""Short, flat and odd series."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from liftframe.operators.bayes import bayesian_frame
from liftframe.operators.cumulative import cumulative_statistics
from liftframe.operators.estimators import did, finish_intervals, ttest_adjusted
from liftframe.operators.lift import counterfactual, daily_lift
from liftframe.operators.moments import baseline_ratio, period_moments
from liftframe.operators.panel import alpha_or_default, split_periods

K = ["experiment"]


def build(spark, rows, pre, exp):
    panel = spark.createDataFrame(
        [("e", dt.date(2025, 7, d), float(c), float(t)) for d, c, t in rows],
        "experiment string, date date, control double, test double",
    )
    design = spark.createDataFrame(
        [("e", dt.date(2025, 7, pre[0]), dt.date(2025, 7, pre[1]), dt.date(2025, 7, exp[0]), dt.date(2025, 7, exp[1]), None)],
        "experiment string, pre_start date, pre_end date, exp_start date, exp_end date, alpha double",
    ).withColumn("alpha", alpha_or_default(F.col("alpha")))
    flagged = split_periods(panel, design, K)
    return flagged, period_moments(flagged, design, K)


def test_one_experiment_day(spark):
    flagged, m = build(spark, [(1, 100, 110), (2, 104, 113), (3, 98, 109), (5, 101, 125)], (1, 3), (5, 5))
    d, t = did(m, K).first(), ttest_adjusted(m, K).first()
    assert d.p_value == pytest.approx(1.0) and d.ci_lower is None
    assert t.p_value is None and t.ci_lower is None
    stats = cumulative_statistics(flagged, K).filter(F.col("estimate").isNotNull()).count()
    assert stats == 0


def test_one_pre_period_day(spark):
    flagged, m = build(spark, [(1, 100, 110), (5, 101, 125), (6, 99, 121)], (1, 1), (5, 6))
    d = did(m, K).first()
    assert d.p_value == pytest.approx(1.0) and d.effect_size == 0 and d.power == pytest.approx(0.025)
    did_rows = cumulative_statistics(flagged, K).filter((F.col("method") == "did") & F.col("estimate").isNotNull())
    assert did_rows.count() == 0
    b = finish_intervals(bayesian_frame(m, K)).first()
    assert b.error is not None and b.estimate is None and b.significant is False


def test_constant_arms_with_a_step(spark):
    rows = [(1, 100, 110), (2, 100, 110), (3, 100, 110), (5, 100, 120), (6, 100, 120), (7, 100, 120)]
    flagged, m = build(spark, rows, (1, 3), (5, 7))
    d, t = did(m, K).first(), ttest_adjusted(m, K).first()
    assert d.p_value == pytest.approx(1.0)
    assert t.p_value == 0.0
    assert d.ci_lower == d.ci_upper and t.ci_lower == t.ci_upper
    filled = {r.method: r.n for r in cumulative_statistics(flagged, K).filter(F.col("estimate").isNotNull()).groupBy("method").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert filled == {"ttest": 2}


def test_ratio_and_zero_control(spark):
    flagged, m = build(spark, [(1, -5, 10), (2, -3, 12), (5, 0, 7), (6, 4, 9)], (1, 2), (5, 6))
    assert baseline_ratio(m, K).first().rho == 1.0  # m_c0 <= 0
    lift = {r.date.day: r.pct_dev for r in daily_lift(counterfactual(flagged, m, K), K).collect()}
    assert lift[5] is None and lift[6] == pytest.approx(125.0)


def test_overlapping_periods_and_duplicate_dates(spark):
    rows = [(1, 100, 110), (2, 101, 111), (2, 99, 112), (3, 102, 113), (4, 98, 115)]
    flagged, m = build(spark, rows, (1, 3), (3, 4))
    r = m.first()
    assert (r.n0, r.n1) == (4, 2)  # July 3 counts in both periods; July 2 counts twice
