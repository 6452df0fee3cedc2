"""Planning, portfolio and market checks on small made-up series with results worked out by hand or by numpy."""

import datetime as dt
import math
import os
import re
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftframe.operators.market_checks import matching_markets, overlapping_tests, placebo_test
from liftframe.operators.moments import period_moments
from liftframe.operators.panel import split_periods
from liftframe.operators.planning import power_planning
from liftframe.operators.portfolio import false_discovery_rates, portfolio_report
from liftframe.operators.trends import trend_adjusted_did
from liftframe.sources.csv_folder import load_csv_folder
from tests.fixtures import CONTROL, TEST, panel_and_design

K = ["experiment"]
DESIGN = "experiment_id long, metric_name string, pre_start date, pre_end date, exp_start date, exp_end date"
ARMS = "experiment_id long, market_id long, arm string"


def day(n):
    return dt.date(2025, 1, n)


def daily_table(spark, series):
    rows = [(m, "orders", day(i + 1), a) for m, amounts in series.items() for i, a in enumerate(amounts) if a is not None]
    df = spark.createDataFrame(rows, "market_id long, metric_name string, date date, amount double")
    return df.withColumn("amount", F.col("amount").cast("decimal(38,6)"))


def test_trend_adjusted(spark):
    panel, design = panel_and_design(spark)
    drifting = panel.withColumn("test", F.col("test") + 3 * F.datediff("date", F.lit(dt.date(2025, 7, 1))))
    exact = panel.withColumn("test", F.col("control") + 0.1)
    got = []
    for series in (panel, drifting, exact):
        flagged = split_periods(series, design, K)
        got.append(trend_adjusted_did(flagged, period_moments(flagged, design, K), K).first())
    gap = np.array(TEST, float) - np.array(CONTROL)
    slope, base = np.polyfit(range(5), gap[:5], 1)
    x1 = np.arange(6, 12)
    r2 = ((gap[:5] - base - slope * np.arange(5)) ** 2).sum() / 3
    se = math.sqrt(r2 * (1 / 5 + 1 / 6 + (x1.mean() - 2) ** 2 / 10))
    assert got[0].did_estimate == pytest.approx(7.5) and got[0].slope == pytest.approx(slope)
    assert got[0].estimate == pytest.approx((gap[6:12] - base - slope * x1).mean()) and got[0].se == pytest.approx(se)
    assert (got[1].estimate, got[1].se) == (pytest.approx(got[0].estimate), pytest.approx(se))
    assert got[1].slope == pytest.approx(slope + 3) and got[1].trend_fails and not got[0].trend_fails
    assert got[2].slope_p is None and got[2].p_value is None and got[2].ci_lower is None and got[2].trend_fails is False


def test_power_planning(spark):
    panel, design = panel_and_design(spark, (("lift", None), ("null", "null")))
    moments = period_moments(split_periods(panel, design, K), design, K)
    rows = {r.experiment: r for r in power_planning(moments, K).collect()}
    reach = statistics.NormalDist().inv_cdf(0.975) + statistics.NormalDist().inv_cdf(0.8)
    r = rows["lift"]
    assert (r.n_days, r.days_needed, r.extra_days) == (5, math.ceil((reach / 2.535463) ** 2), 0)
    assert r.detectable_effect == pytest.approx(reach / math.sqrt(5) * 7.5 / 2.535463, rel=1e-6)
    assert r.detectable_lift_pct == pytest.approx(100 * r.detectable_effect / 110)
    assert rows["null"].days_needed is None and rows["null"].extra_days is None


def test_false_discovery_rates(spark):
    ps = [0.01, 0.04, 0.04, 0.03, 0.9, 0.0, 1e-7, None, 0.0401, 1.0]
    got = false_discovery_rates(spark.createDataFrame([(i, p) for i, p in enumerate(ps)], "i int, p double"), "p").collect()
    known = [p for p in ps if p is not None]
    for r in got:
        rates = [len(known) * p / sum(q <= p for q in known) for p in known if r.p is not None and p >= r.p]
        assert r.q_value == (pytest.approx(min(rates)) if rates else None)
    assert len(got) == len(ps)


def test_portfolio(spark):
    panel, design = panel_and_design(spark)
    r = portfolio_report(period_moments(split_periods(panel, design, K), design, K), K).first()
    gain = sum(t - 1.1 * c for c, t in zip(CONTROL[6:12], TEST[6:12]))
    assert r.incremental_total == pytest.approx(gain) and r.lift_pct == pytest.approx(100 * gain / (1.1 * sum(CONTROL[6:12])))
    assert r.q_value == r.p_value and r.discovery


def test_matching_markets(spark):
    series = {1: [1, 2, 4, 3], 2: [2, 4, 8, 6], 3: [5, 5, 5, 5], 4: [None, 3, None, 1], 5: [4, 3, 1, 2], 6: [0, None, 0, 0]}
    design = spark.createDataFrame([(7, "orders", day(1), day(4), day(5), day(6))], DESIGN)
    arms = spark.createDataFrame([(7, 1, "test"), (7, 4, "control")], ARMS)
    table = daily_table(spark, {m: [None if a is None else float(a) for a in s] for m, s in series.items()})
    got = [tuple(r)[1:] for r in matching_markets(table, design, arms).orderBy("rank").collect()]
    r4 = round(float(np.corrcoef(series[1], [0, 3, 0, 1])[0, 1]), 6)
    assert got == [(1, 2, 1.0, False), (2, 4, r4, True), (3, 5, -1.0, False)]


def test_matching_keeps_an_experiment_in_one_task(spark):
    design = spark.createDataFrame([(7, "orders", day(1), day(4), day(5), day(6))], DESIGN)
    arms = spark.createDataFrame([(7, 1, "test"), (7, 4, "control")], ARMS)
    plan = matching_markets(daily_table(spark, {1: [1.0, 2.0], 4: [3.0, 1.0]}), design, arms)._jdf.queryExecution().executedPlan().toString()
    # Sums of all markets for all experiments are never dealt out by both.
    assert not re.search(r"hashpartitioning\(experiment_id#\d+L, market_id", plan)


def test_placebo(spark):
    design = spark.createDataFrame([(7, "orders", day(1), day(1), day(2), day(2))], DESIGN)
    arms = spark.createDataFrame([(7, 1, "test"), (7, 2, "control"), (7, 3, "control"), (7, 4, "control")], ARMS)
    table = daily_table(spark, {1: [10.0, 20.0], 2: [10.0, 10.0], 3: [10.0, 12.0], 9: [1.0, 5.0]})
    got = {r.market_id: (r.lift_pct, r.placebo_p) for r in placebo_test(table, design, arms).collect()}
    assert got == {1: (81.818182, pytest.approx(1 / 3)), 2: (-16.666667, None), 3: (20.0, None), 4: (None, None)}


def test_overlap(spark):
    design = spark.createDataFrame(
        [
            (1, "orders", day(1), day(5), day(5), day(9)),
            (2, "orders", day(1), day(2), day(4), day(6)),
            (3, "sessions", day(1), day(2), day(5), day(20)),
            (4, "orders", day(1), day(9), day(9), day(3)),
        ],
        DESIGN,
    )
    arms = spark.createDataFrame([(1, 8, "control"), (2, 8, "test"), (3, 8, "test"), (4, 8, "test"), (1, 9, "test")], ARMS)
    got = {(r.experiment_id, r.market_id): (r.pre_days, r.exp_days, r.n_others) for r in overlapping_tests(design, arms).collect()}
    assert got == {(1, 8): (2, 5, 2), (2, 8): (0, 2, 1), (3, 8): (0, 2, 1), (4, 8): (6, 0, 2), (1, 9): (0, 0, 0)}


def test_overlap_of_very_many_experiments(spark):
    n = 30_000
    design = spark.range(n).select(
        F.col("id").alias("experiment_id"), F.lit("orders").alias("metric_name"),
        *[F.lit(day(d)).alias(c) for c, d in (("pre_start", 1), ("pre_end", 9), ("exp_start", 8), ("exp_end", 28))],
    )
    arms = design.select("experiment_id", F.lit(8).cast("long").alias("market_id"), F.lit("test").alias("arm"))
    got = overlapping_tests(design, arms).groupBy("pre_days", "exp_days", "n_others").count().collect()
    assert [tuple(r) for r in got] == [(2, 21, n - 1, n)]


def test_overlap_leaves_out_runs_between_the_periods(spark):
    design = spark.createDataFrame(
        [
            (1, "orders", day(1), day(5), day(15), day(20)),
            (2, "orders", day(1), day(2), day(6), day(14)),
            (3, "orders", day(1), day(2), day(6), day(15)),
            (4, "orders", day(1), day(2), day(5), day(14)),
        ],
        DESIGN,
    )
    arms = spark.createDataFrame([(1, 8, "control"), (2, 8, "test"), (3, 8, "test"), (4, 8, "test")], ARMS)
    got = {r.experiment_id: (r.pre_days, r.exp_days, r.n_others) for r in overlapping_tests(design, arms).collect()}
    assert got == {1: (1, 1, 2), 2: (0, 9, 2), 3: (0, 9, 2), 4: (0, 9, 2)}


def test_csv_folder(spark, tmp_path):
    files = {
        "a.csv": "Day,Control_Sales,Test\n2025-07-01,1,2\n\n2025-07-02,3,x\n2025-07-03,5,6\n",
        "b + b.csv": ",control,test\n2025-07-01,,\n",
        "c.csv": "day,other,test\n2025-07-01,1,2\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    log = load_csv_folder(spark, str(tmp_path), os.path.join(str(tmp_path), "_series"), control="control_sales")
    first, last = dt.date(2025, 7, 1), dt.date(2025, 7, 3)
    assert sorted(tuple(r) for r in log.collect()) == [
        ("a.csv", "ok", 3, 2, first, last, 6.0, 8.0),
        ("b + b.csv", "no rows", 1, 0, None, None, None, None),
        ("c.csv", "missing column", 1, 0, None, None, None, None),
    ]
