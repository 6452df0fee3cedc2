"""Laws the estimators obey, independent of the particular numbers."""

import pytest
from pyspark.sql import functions as F

from liftframe.operators.cumulative import cumulative_statistics
from liftframe.operators.estimators import did, ttest_adjusted
from liftframe.operators.moments import period_moments
from liftframe.operators.panel import split_periods
from tests.fixtures import panel_and_design

K = ["experiment"]


def _did(panel, design):
    flagged = split_periods(panel, design, K)
    return did(period_moments(flagged, design, K), K).first()


def test_shift_and_swap(spark):
    panel, design = panel_and_design(spark)
    base = _did(panel, design)
    shifted = _did(panel.withColumn("test", F.col("test") + 1000.0), design)
    assert shifted.estimate == pytest.approx(base.estimate, abs=1e-9)
    assert shifted.p_value == pytest.approx(base.p_value, abs=1e-12)
    swapped = _did(panel.select("experiment", "date", F.col("test").alias("control"), F.col("control").alias("test")), design)
    assert swapped.estimate == pytest.approx(-base.estimate, abs=1e-9)


def test_ttest_estimate_equals_did(spark):
    panel, design = panel_and_design(spark, (("lift", None), ("null", "null"), ("conflict", "conflict")))
    m = period_moments(split_periods(panel, design, K), design, K)
    a = {r.experiment: r.estimate for r in did(m, K).collect()}
    b = {r.experiment: r.estimate for r in ttest_adjusted(m, K).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], abs=1e-9)


def test_results_do_not_depend_on_partitioning_or_other_keys(spark):
    panel, design = panel_and_design(spark, (("lift", None), ("conflict", "conflict")))
    alone_panel, alone_design = panel_and_design(spark)

    def stats(p, d):
        rows = cumulative_statistics(split_periods(p, d, K), K).filter(F.col("experiment") == "lift").collect()
        return {(r.method, r.row_index): (r.estimate, r.p_value, r.ci_lower, r.power) for r in rows}

    together = stats(panel.repartition(7), design)
    alone = stats(alone_panel.coalesce(1), alone_design)
    assert together == alone


def test_last_prefix_matches_whole_period(spark):
    panel, design = panel_and_design(spark)
    flagged = split_periods(panel, design, K)
    m = period_moments(flagged, design, K)
    whole_did, whole_tt = did(m, K).first(), ttest_adjusted(m, K).first()
    rows = {(r.method, r.row_index): r for r in cumulative_statistics(flagged, K).collect()}
    last_did, last_tt = rows[("did", 11)], rows[("ttest", 11)]
    assert last_did.estimate == pytest.approx(whole_did.estimate)
    assert last_did.p_value == pytest.approx(whole_did.p_value, abs=1e-12)
    assert last_did.power != pytest.approx(whole_did.power, abs=1e-9)  # power uses k, not min(n0, n1)
    assert (last_tt.p_value, last_tt.ci_lower, last_tt.power) == (
        pytest.approx(whole_tt.p_value, abs=1e-12), pytest.approx(whole_tt.ci_lower, abs=1e-9), pytest.approx(whole_tt.power, abs=1e-12)
    )
