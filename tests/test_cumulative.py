"""Growing-prefix statistics, timeline, lift and significant runs on the main series."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from liftframe.operators.cumulative import cumulative_statistics
from liftframe.operators.lift import effect_band
from liftframe.operators.panel import split_periods
from liftframe.operators.timeline import significance_runs, timeline
from tests.fixtures import panel_and_design

K = ["experiment"]
TOL = 1e-6

EXPECTED = {
    "did": [
        (2, 10.5, 0.020049, 2.473361, 18.526639, 3.549648, 0.998893, True),
        (3, 5.666667, 0.247934, -5.169344, 16.502677, 1.915683, 0.912783, False),
        (4, 6.0, 0.122405, -2.076729, 14.076729, 2.028370, 0.981993, False),
        (5, 6.8, 0.057791, -0.285102, 13.885102, 2.298820, 0.999265, False),
        (6, 7.5, 0.026047, 1.121679, 13.878321, 2.535463, 0.999989, True),
    ],
    "ttest": [
        (2, 10.5, 0.052283, 2.893913, 18.106087, 3.549648, 0.998893, False),
        (3, 5.666667, 0.230865, -3.432596, 14.765929, 1.915683, 0.912783, False),
        (4, 6.0, 0.080526, -0.055798, 12.055798, 2.028370, 0.981993, False),
        (5, 6.8, 0.023556, 1.773123, 11.826877, 2.298820, 0.999265, True),
        (6, 7.5, 0.005222, 3.209266, 11.790734, 2.535463, 0.999989, True),
    ],
    "raw": [
        (2, 20.5, 0.014548, 14.146898, 26.853102, 8.2, 1.0, True),
        (3, 15.666667, 0.017495, -5.166547, 36.499880, 3.186898, 0.999815, True),
        (4, 16.0, 0.001382, 5.052508, 26.947492, 3.958973, 1.0, True),
        (5, 16.8, 0.000125, 9.075692, 24.524308, 4.359594, 1.0, True),
        (6, 17.5, 0.000009, 11.389797, 23.610203, 4.789580, 1.0, True),
    ],
}


@pytest.fixture(scope="module")
def flagged(spark):
    panel, design = panel_and_design(spark)
    return split_periods(panel, design, K).cache()


@pytest.fixture(scope="module")
def stats(flagged):
    return {(r.method, r.row_index): r for r in cumulative_statistics(flagged, K).collect()}


@pytest.mark.parametrize("method", ["did", "ttest", "synthetic", "bayesian"])
def test_prefix_statistics(stats, method):
    rows = EXPECTED["raw" if method in ("synthetic", "bayesian") else method]
    for k, est, p, lo, hi, d, pw, sig in rows:
        r = stats[(method, 6 + k - 1)]  # July 7 is row 6, so prefix k sits on row 5 + k
        assert r.k == k
        assert r.estimate == pytest.approx(est, abs=TOL)
        assert r.p_value == pytest.approx(p, abs=TOL)
        assert r.ci_lower == pytest.approx(lo, abs=TOL)
        assert r.ci_upper == pytest.approx(hi, abs=TOL)
        assert r.effect_size == pytest.approx(d, abs=TOL)
        assert r.power == pytest.approx(pw, abs=TOL)
        assert r.is_significant is sig


def test_rows_outside_the_prefixes_are_empty(stats):
    for method in ("did", "ttest", "synthetic", "bayesian"):
        for row in (0, 4, 5, 6, 12):  # pre-period, gap day, first experiment day, day after
            r = stats[(method, row)]
            assert r.estimate is None and r.p_value is None and r.is_significant is False


def test_timeline_lift_and_band(flagged):
    tl = timeline(flagged, K).cache()
    did_rows = {r.row_index: r for r in tl.filter(F.col("method") == "did").collect()}
    cf = [113.3, 108.9, 115.5, 111.1, 106.7, 111.1]
    pct = [8.561342, 10.192837, -3.896104, 6.210621, 9.653233, 9.810981]
    for i, (c, p) in enumerate(zip(cf, pct)):
        r = did_rows[6 + i]
        assert r.counterfactual == pytest.approx(c, abs=TOL)
        assert r.pct_dev == pytest.approx(p, abs=TOL)
    assert did_rows[11].ci_lower_pct == pytest.approx(1.009613, abs=TOL)
    assert did_rows[11].date_str == "2025-07-12" and did_rows[11].sig_state == "significant"
    assert did_rows[6].sig_state == "not evaluated"
    band = {(r.method, r.row_index): r for r in effect_band(tl, K).collect()}
    expected = {"did": (112.221679, 124.978321), "ttest": (114.309266, 122.890734), "synthetic": (112.389797, 124.610203)}
    for method, (y1, y2) in expected.items():
        assert band[(method, 11)].y1 == pytest.approx(y1, abs=TOL)
        assert band[(method, 11)].y2 == pytest.approx(y2, abs=TOL)
    raw = {r.row_index: r for r in tl.filter(F.col("method") == "synthetic").collect()}
    assert raw[11].ci_lower_pct == pytest.approx(1.160933, abs=TOL)
    assert raw[11].ci_upper_pct == pytest.approx(12.160399, abs=TOL)


def test_runs(flagged):
    runs = significance_runs(timeline(flagged, K), K).collect()
    got = sorted((r.method, r.run_start.day, r.run_end.day, r.n_rows) for r in runs)
    assert got == sorted([
        ("did", 8, 8, 1), ("did", 12, 12, 1), ("ttest", 11, 12, 2),
        ("synthetic", 8, 12, 5), ("bayesian", 8, 12, 5),
    ])


def test_missing_day_does_not_break_a_run(spark):
    panel, design = panel_and_design(spark)
    gap = panel.filter(F.col("date") != dt.date(2025, 7, 10))
    runs = significance_runs(timeline(split_periods(gap, design, K), K), K)
    raw = [r for r in runs.collect() if r.method == "synthetic"]
    assert len(raw) == 1 and raw[0].run_start.day == 8 and raw[0].run_end.day == 12 and raw[0].n_rows == 4


@pytest.mark.parametrize("chunk_rows", [1, 3, 1000])
def test_runs_across_chunks(spark, chunk_rows):
    marks = {"a": "1111111", "b": "0110111101100", "c": "0000", "d": "1001110001", None: "0011"}
    day = dt.date(2025, 1, 1)
    rows = [(k, "did", i, day + dt.timedelta(i), m == "1") for k, row in marks.items() for i, m in enumerate(row)]
    tl = spark.createDataFrame(rows, "k string, method string, row_index long, date date, is_significant boolean")
    got = {(r.k, (r.run_start - day).days, (r.run_end - day).days, r.n_rows) for r in significance_runs(tl, ["k"], chunk_rows).collect()}
    assert got == {(k, m.start(), m.end() - 1, len(m[0])) for k, row in marks.items() for m in re.finditer("1+", row)}
