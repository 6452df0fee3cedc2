"""Reviews of experiments on small made-up series, against plain sums and the estimators run on altered input."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from liftframe.functions.dist import normal_upper_tail
from liftframe.operators import reviews
from liftframe.operators.cumulative import cumulative_method
from liftframe.operators.estimators import did
from liftframe.operators.moments import period_moments
from liftframe.operators.panel import drop_incomplete, split_periods
from liftframe.plans.markets import arm_series
from tests.fixtures import CONTROL, EXP, TEST, panel_and_design

K = ["experiment"]


def day(n):
    return dt.date(2025, 7, 1) + dt.timedelta(n - 1)


def test_normal_upper_tail(spark):
    xs = [-3.0, 0.0, 1.9, 2.0, 2.1, 5.0, 9.0, 20.0]
    got = spark.createDataFrame([(x,) for x in xs], "x double").select("x", normal_upper_tail(F.col("x")).alias("p")).collect()
    for r in got:
        assert r.p == pytest.approx(math.erfc(r.x / math.sqrt(2)) / 2, rel=1e-11)


def test_early_stopping(spark):
    panel, design = panel_and_design(spark, (("lift", None), ("null", "null"), ("late", None), ("strong", "conflict")))
    design = design.withColumn("exp_end", F.when(F.col("experiment") == "late", F.lit(day(30))).otherwise(F.col("exp_end")))
    flagged = split_periods(panel, design, K)
    got = {r.experiment: r for r in reviews.early_stopping(flagged, period_moments(flagged, design, K), K).collect()}
    looks = cumulative_method(flagged, K, "did", True).filter("p_value is not null").collect()
    q = 2.2414027276049473  # the normal quantile of 1 - 0.05 / 4
    for name, planned in (("lift", 6), ("null", 6), ("late", 24), ("strong", 6)):
        own = sorted((r.k, r.p_value) for r in looks if r.experiment == name)
        below = [k for k, p in own if p < 0.05]
        safe = [k for k, p in own if p < math.erfc(q / math.sqrt(k / planned) / math.sqrt(2))]
        r = got[name]
        assert r.n_looks == len(own)
        assert r.first_significant == (day(6 + below[0]) if below else None)
        assert r.stop_date == (day(6 + safe[0]) if safe else None)
        assert r.days_saved == (planned - safe[0] if safe else None)
    assert got["lift"].final_significant and got["lift"].first_significant and got["lift"].stop_date is None
    assert got["strong"].stop_date is not None
    assert not got["null"].final_significant


def test_effect_persistence(spark):
    panel, design = panel_and_design(spark)
    design = design.withColumn("exp_start", F.lit(day(6))).withColumn("exp_end", F.lit(day(12)))
    later = spark.createDataFrame([("lift", day(n), 100.0, 110.0 + n) for n in (15, 19, 20)], panel.schema)
    complete = panel.unionByName(later)
    moments = period_moments(split_periods(complete, design, K), design, K)
    got = {(r.phase, r.week): r for r in reviews.effect_persistence(complete, moments, K).collect()}
    assert {k: r.n_days for k, r in got.items()} == {("during", 1): 7, ("after", 1): 3}
    during, after = got["during", 1], got["after", 1]
    assert during.actual == sum(TEST[5:12]) and during.expected == pytest.approx(1.1 * sum(CONTROL[5:12]))
    assert after.actual == TEST[12] + 125 + 129 and after.expected == pytest.approx(330)
    assert after.lift_pct == pytest.approx(100 * (after.actual - 330) / 330)


def test_readiness(spark):
    schema = "experiment string, pre_start date, pre_end date, exp_start date, exp_end date, alpha double, through date"
    cases = [
        ("complete", 1, 5, 7, 9, 13, 0),
        ("overlap", 1, 5, 4, 9, 13, 0),
        ("gaps", 1, 5, 12, 15, 20, 2),
        ("running", 1, 5, 12, 15, 14, 1),
        ("upcoming", 1, 5, 15, 16, 14, 0),
        ("no days", 5, 1, 7, 9, 13, 0),
        ("no events", 1, 5, 15, 16, 20, 2),
        ("nothing", 31, 32, 33, 34, None, 0),
    ]
    design = spark.createDataFrame(
        [(name, *map(day, bounds), 0.05, through and day(through)) for name, *bounds, through, _ in cases], schema
    )
    panel, _ = panel_and_design(spark, [(name, None) for name, *_ in cases])
    flagged = split_periods(panel, design, K)
    got = reviews.readiness(flagged, period_moments(flagged, design, K), "through", K).collect()
    status = {"overlap": "complete", "nothing": "no events"}
    assert {r.experiment: (r.status, r.missing_days) for r in got} == {c[0]: (status.get(c[0], c[0]), c[-1]) for c in cases}


def test_scorecard(spark):
    panel, design = panel_and_design(spark, (("lift", None), ("null", "null"), ("conflict", "conflict")))
    falls = panel.filter("experiment = 'lift'").select(F.lit("falls").alias("experiment"), "date", "test", "control")
    falls = falls.toDF("experiment", "date", "control", "test")
    panel = panel.unionByName(falls)
    design = design.unionByName(design.filter("experiment = 'lift'").withColumn("experiment", F.lit("falls")))
    moments = period_moments(split_periods(panel, design, K), design, K)
    got = {r.experiment: r for r in reviews.metric_scorecard(moments, K).collect()}
    assert {k: r.verdict for k, r in got.items()} == {"lift": "gain", "null": "flat", "conflict": "gain", "falls": "loss"}
    for r in did(moments, K).collect():
        assert (got[r.experiment].estimate, got[r.experiment].p_value) == (r.estimate, r.p_value)


def test_market_influence(spark):
    amounts = {1: [5, 6, 5, 7, 30, 31, 33], 2: [5, 5, 6, 5, 6, 5, 6], 3: [9, 8, 9, 8, 9, 9, 8], 4: [None, 3, None, None, 2, None, None]}
    daily = spark.createDataFrame(
        [(m, "orders", day(i + 1), float(a)) for m, row in amounts.items() for i, a in enumerate(row) if a],
        "market_id long, metric_name string, date date, amount double",
    ).withColumn("amount", F.col("amount").cast("decimal(38,6)"))
    arms = {1: "test", 2: "test", 3: "control", 4: "control", 5: "control"}
    assigned = spark.createDataFrame(
        [(7, m, arm, "orders", day(1), day(7)) for m, arm in arms.items()],
        "experiment_id long, market_id long, arm string, exp_metric string, lo date, hi date",
    )
    keys = ["experiment_id"]
    design = spark.createDataFrame(
        [(7, 0.05, day(1), day(4), day(5), day(7))],
        "experiment_id long, alpha double, pre_start date, pre_end date, exp_start date, exp_end date",
    )

    def moments(table):
        series = drop_incomplete(arm_series(table, assigned, keys), keys)
        return period_moments(split_periods(series, design, keys), design, keys)

    whole = did(moments(daily), keys).first()
    got = {r.market_id: r for r in reviews.market_influence(daily, assigned, moments(daily)).collect()}
    assert set(got) == set(arms)
    for market, r in got.items():
        left = did(moments(daily.filter(F.col("market_id") != market)), keys).first()
        assert r.arm == arms[market] and r.estimate == pytest.approx(whole.estimate)
        assert r.estimate_without == pytest.approx(left.estimate) and r.p_without == pytest.approx(left.p_value)
        assert r.decisive == (left.significant != whole.significant)
    assert got[1].decisive and not got[5].decisive
    alone = reviews.market_influence(daily, assigned.filter("market_id in (1, 3)"), moments(daily)).collect()
    assert [(r.estimate_without, r.p_without, r.decisive) for r in alone] == [(None, None, None)] * 2
