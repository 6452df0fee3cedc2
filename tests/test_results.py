"""Assembled results: method order, labels, errors, display strings, extents and the periods of uploads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from liftframe.operators import results as res
from liftframe.operators.lift import lift_interval
from liftframe.operators.moments import period_moments
from liftframe.operators.panel import split_periods
from liftframe.operators.timeline import series_extent
from liftframe.plans.upload_reports import summary_strings
from liftframe.plans.uploads import UploadedReports
from tests.fixtures import panel_and_design

KEYS = ["experiment"]
METHODS = {"lift": "Bayesian ttest,DID did synthetic other", "null": "did", "early": "ttest did"}


@pytest.fixture(scope="module")
def analysed(spark):
    panel, design = panel_and_design(spark, [("lift", None), ("null", "null"), ("early", None)])
    chosen = spark.createDataFrame(list(METHODS.items()), "experiment string, methods string")
    flagged = split_periods(panel, design, KEYS)
    moments = (
        period_moments(flagged, design, KEYS)
        .join(chosen.withColumn("methods", res.selected_methods(F.col("methods"))), "experiment")
        .withColumn("status", F.when(F.col("experiment") == "early", "empty experiment period").otherwise("ok"))
        .checkpoint()
    )
    return moments, res.analyze(flagged, moments, KEYS, replicates=50).checkpoint()


def test_each_chosen_method_runs_once_in_the_fixed_order(analysed):
    rows = res.with_method_order(analysed[1]).orderBy("experiment", "method_order").collect()
    assert [(r.experiment, r.method_order, r.label) for r in rows] == [
        ("early", 1, "Difference-in-Differences"),
        ("early", 3, "T-test (Baseline Adjusted)"),
        ("lift", 1, "Difference-in-Differences"),
        ("lift", 2, "Synthetic Control"),
        ("lift", 3, "T-test (Baseline Adjusted)"),
        ("lift", 4, "Bayesian"),
        ("null", 1, "Difference-in-Differences"),
    ]
    # Pre-period means are 100 and 110, those of the experiment 101 and 118.5, or 101 and 111 without an effect.
    effects = {r.experiment: r.estimate for r in rows if r.method == "did"}
    assert effects == {"early": None, "lift": pytest.approx(7.5), "null": pytest.approx(0)}


def test_a_failed_design_is_an_error_of_every_chosen_method(analysed):
    errors = res.method_errors(analysed[1], KEYS).collect()
    assert sorted(map(tuple, errors)) == [("early", m, "empty experiment period") for m in ("did", "ttest")]
    failed = analysed[1].filter("experiment = 'early'").collect()
    assert all(r.significant is False and r.p_value is None and r.ci_lower is None for r in failed)


def test_summary_has_signs_decimals_and_words_for_missing_values(analysed):
    moments, results = analysed
    rows = summary_strings(results, lift_interval(results, moments, KEYS), KEYS).collect()
    shown = {(r.experiment, r.method): r for r in rows}
    numbers = {(r.experiment, r.method): r for r in results.collect()}
    lift, raw = shown["lift", "did"], numbers["lift", "did"]
    assert (lift.estimate, lift.significant) == ("7.5000", "Yes") and lift.ci_lower == f"{raw.ci_lower:.4f}"
    # The test arm is expected at 101 * 110 / 100.
    assert (lift.lift_low, lift.lift_high) == tuple(f"{100 * v / 111.1:+.2f}%" for v in (raw.ci_lower, raw.ci_upper))
    assert shown["null", "did"].lift_low.startswith("-") and shown["null", "did"].significant == "No"
    early = shown["early", "did"]
    assert {early.estimate, early.p_value, early.lift_low, early.lift_high, early.power} == {"N/A"} and early.significant == "No"


def test_extent_counts_an_interval_only_if_both_ends_are_there(spark):
    rows = [("a", "did", 5.0, 9.0, 2.0, -4.0, 8.0), ("a", "did", 1.0, 3.0, -1.0, None, 99.0), ("b", "did", 2.0, 2.0, None, None, None)]
    schema = "experiment string, method string, control double, test double, pct_dev double, ci_lower_pct double, ci_upper_pct double"
    found = series_extent(spark.createDataFrame(rows, schema), KEYS).orderBy("experiment").collect()
    assert list(map(tuple, found)) == [("a", "did", 1.0, 9.0, -4.0, 8.0), ("b", "did", 2.0, 2.0, None, None)]


def test_periods_of_uploads_are_counted_and_judged(spark):
    days = [dt.date(2025, 7, d) for d in (1, 2, 3, 8)]
    lines = [(f, n + 1, t) for f in ("ok", "late", "early", "odd") for n, t in enumerate(["Date,Control,Test", *(f"{d:%m/%d/%Y},1,2" for d in days)])]
    lines += [("headless", 1, "a,b"), ("headless", 2, "1,2")]
    bounds = {
        "ok": ("7/1/25", "7/3/25", "7/3/25", "7/9/25"),
        "late": ("7/1/25", "7/3/25", "8/1/25", "8/9/25"),
        "early": ("6/1/25", "6/3/25", "8/1/25", "8/9/25"),
        "odd": ("7/1/25", "soon", "7/3/25", "7/9/25"),
        "headless": ("7/1/25", "7/3/25", "7/3/25", "7/9/25"),
    }
    files = [(f, *b, 0.05, "all") for f, b in bounds.items()]
    reports = UploadedReports(
        spark.createDataFrame(lines, "file_name string, line_no long, line string"),
        spark.createDataFrame(files, "file_name string, pre_start string, pre_end string, exp_start string, exp_end string, alpha double, methods string"),
    )
    assert sorted(map(tuple, reports.validate_periods().collect())) == [
        ("early", 0, 0, "empty pre-period"),
        ("late", 3, 0, "empty experiment period"),
        ("ok", 3, 2, "ok"),
    ]
