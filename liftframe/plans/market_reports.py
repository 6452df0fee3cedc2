"""Market-experiment jobs: each takes a session and a dataset folder and returns one table.

All jobs share :class:`MarketExperiments`, so the event de-duplication, the
daily roll-up and the panel are defined once; Spark reuses identical shuffles
within a job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftframe.functions import dist
from liftframe.operators import bayes as bayes_ops
from liftframe.operators import cumulative as cum_ops
from liftframe.operators import estimators as est_ops
from liftframe.operators import lift as lift_ops
from liftframe.operators import moments as mom_ops
from liftframe.operators import resampling as res_ops
from liftframe.operators import results as res
from liftframe.operators import timeline as tl_ops
from liftframe.operators.estimators import finish_intervals
from liftframe.operators.panel import order_series as number_rows
from liftframe.plans.markets import KEYS, MarketExperiments
from liftframe.plans.sinks import output_root
from liftframe.sources.arms import resolve_arms
from liftframe.sources.events import land_events
from liftframe.sources.snapshots import write_snapshot

STATS = ["estimate", "p_value", "ci_lower", "ci_upper", "effect_size", "power"]


def _me(spark: SparkSession, folder: str) -> MarketExperiments:
    return MarketExperiments.from_folder(spark, folder)


def event_ingest_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the fact table, quarantine included, and return its clean rows: one current version per event."""
    me = _me(spark, folder)
    return land_events(me.events, me.markets, os.path.join(output_root(spark), "metric_events"))


def arm_assignment_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """One current arm per experiment and market."""
    return resolve_arms(_me(spark, folder).arms)


def build_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Daily control/test sums per experiment, incomplete days included."""
    return _me(spark, folder).panel.select("experiment_id", "date", "control", "test")


def split_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Complete panel rows flagged as pre-period, experiment period, both or neither."""
    return _me(spark, folder).flagged.select("experiment_id", "date", "control", "test", "in_pre", "in_exp")


def order_series(spark: SparkSession, folder: str) -> DataFrame:
    """Complete panel rows numbered from 0 per experiment in date order."""
    return number_rows(_me(spark, folder).complete, KEYS).select("experiment_id", "row_index", "date", "control", "test")


def design_validation(spark: SparkSession, folder: str) -> DataFrame:
    """One status per experiment design and its complete-day counts per period."""
    return _me(spark, folder).design_validation()


def period_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, means and variances of each arm in each period."""
    cols = [c for c in mom_ops.MOMENT_COLUMNS if not c.startswith(("md", "sd"))]
    return _me(spark, folder).moments.select("experiment_id", *cols)


def period_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Mean gap test - control in each period."""
    return mom_ops.period_gaps(_me(spark, folder).moments, KEYS)


def baseline_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Pre-period ratio of test mean to control mean."""
    return mom_ops.baseline_ratio(_me(spark, folder).moments, KEYS)


def paired_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and standard error of the daily differences per period."""
    return mom_ops.paired_differences(_me(spark, folder).moments, KEYS)


def baseline_adjust(spark: SparkSession, folder: str) -> DataFrame:
    """Experiment-period rows net of each arm's pre-period mean."""
    me = _me(spark, folder)
    return mom_ops.baseline_adjust(me.flagged, me.moments, KEYS)


def did(spark: SparkSession, folder: str) -> DataFrame:
    """Difference-in-differences per experiment with both periods non-empty."""
    out = est_ops.did(_me(spark, folder).moments, KEYS)
    return out.select("experiment_id", "estimate", "se", *STATS[1:], "significant")


def two_sample_ttest(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-variance t-test of test against control per experiment and period."""
    return est_ops.two_sample_ttest(_me(spark, folder).moments, KEYS)


def ttest_adjusted(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline-adjusted t-test per experiment with both periods non-empty."""
    return est_ops.ttest_adjusted(_me(spark, folder).moments, KEYS).select("experiment_id", *STATS, "significant")


def synthetic_series(spark: SparkSession, folder: str) -> DataFrame:
    """The single-donor synthetic counterfactual on experiment-period rows."""
    return res_ops.synthetic_series(_me(spark, folder).flagged, KEYS)


def bootstrap_null(spark: SparkSession, folder: str) -> DataFrame:
    """1,000 resampled means of pre-period differences per experiment."""
    me = _me(spark, folder)
    return res_ops.bootstrap_null(me.flagged, me.moments, KEYS)


def synthetic_control(spark: SparkSession, folder: str) -> DataFrame:
    """Raw experiment-period gap tested against the bootstrap of pre-period gaps."""
    me = _me(spark, folder)
    out = finish_intervals(res_ops.synthetic_control_frame(me.flagged, me.moments, KEYS))
    return out.select("experiment_id", *STATS, "significant")


def bayes_priors(spark: SparkSession, folder: str) -> DataFrame:
    """Prior parameters per experiment and arm."""
    return bayes_ops.bayes_priors(_me(spark, folder).moments, KEYS)


def bayes_posterior(spark: SparkSession, folder: str) -> DataFrame:
    """Posterior mean and sd of each arm's level."""
    return bayes_ops.bayes_posterior(_me(spark, folder).moments, KEYS)


def bayesian(spark: SparkSession, folder: str) -> DataFrame:
    """Posterior of test level minus control level per experiment."""
    out = finish_intervals(bayes_ops.bayesian_frame(_me(spark, folder).moments, KEYS))
    return out.select("experiment_id", *STATS, "significant", "error")


def _bayes_estimates(me: MarketExperiments) -> DataFrame:
    return bayes_ops.bayesian_frame(me.moments, KEYS).select("experiment_id", "estimate")


def effect_size(spark: SparkSession, folder: str) -> DataFrame:
    """Cohen's d per experiment and method."""
    me = _me(spark, folder)
    return est_ops.effect_sizes(me.moments, KEYS, _bayes_estimates(me))


def observed_power(spark: SparkSession, folder: str) -> DataFrame:
    """Post hoc power per experiment and method."""
    me = _me(spark, folder)
    d = est_ops.effect_sizes(me.moments, KEYS, _bayes_estimates(me))
    m = me.moments.select("experiment_id", "alpha", "n0", "n1")
    df = dist.attach_normal_quantile(d.join(m, KEYS, "inner"), "alpha")
    n = F.when(F.col("method") == "did", F.least("n0", "n1")).otherwise(F.col("n1"))
    return dist.with_observed_power(df, "effect_size", n, "z").select("experiment_id", "method", "power")


def cumulative_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Prefix moments of both arms on each experiment-period row with k >= 2."""
    return cum_ops.cumulative_moments(_me(spark, folder).flagged, KEYS)


def cumulative_did(spark: SparkSession, folder: str) -> DataFrame:
    """DiD on each growing prefix of the experiment period."""
    return cum_ops.cumulative_method(_me(spark, folder).flagged, KEYS, "did", need_pre=True)


def cumulative_ttest(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline-adjusted t-test on each growing prefix."""
    return cum_ops.cumulative_method(_me(spark, folder).flagged, KEYS, "ttest", need_pre=True)


def cumulative_synthetic(spark: SparkSession, folder: str) -> DataFrame:
    """Raw prefix gap with an unpaired p and a paired interval."""
    return cum_ops.cumulative_method(_me(spark, folder).flagged, KEYS, "synthetic", need_pre=False)


def cumulative_bayesian(spark: SparkSession, folder: str) -> DataFrame:
    """The cumulative statistics reported under the Bayesian label (raw-gap formulas)."""
    return cum_ops.cumulative_method(_me(spark, folder).flagged, KEYS, "bayesian", need_pre=False)


def align_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Each method's cumulative statistics on every complete panel row."""
    return cum_ops.align_timeline(_me(spark, folder).flagged, KEYS)


def counterfactual(spark: SparkSession, folder: str) -> DataFrame:
    """Control scaled by the pre-period ratio on every panel row."""
    me = _me(spark, folder)
    return lift_ops.counterfactual(me.flagged, me.moments, KEYS).select("experiment_id", "date", "counterfactual")


def daily_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage deviation of test from its counterfactual per panel row."""
    me = _me(spark, folder)
    return lift_ops.daily_lift(lift_ops.counterfactual(me.flagged, me.moments, KEYS), KEYS)


def _aligned_with_lift(me: MarketExperiments) -> DataFrame:
    stats = cum_ops.cumulative_statistics(me.flagged, KEYS).filter(F.col("rho").isNotNull())
    return lift_ops.with_daily_lift(stats)


def daily_lift_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative interval in percent of each day's counterfactual."""
    return _aligned_with_lift(_me(spark, folder)).select(
        "experiment_id", "method", "row_index", "ci_lower_pct", "ci_upper_pct"
    )


def effect_band(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative interval in metric units around the compared level."""
    return lift_ops.effect_band(_aligned_with_lift(_me(spark, folder)), KEYS)


def market_experiment_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Write the selected methods' whole-period results for every experiment, failures as error rows."""
    results = _me(spark, folder).shared().results.select("experiment_id", *res.ANALYSIS_COLUMNS)
    return write_snapshot(results, os.path.join(output_root(spark), "market_experiment_analysis"), ["method"])


def analyze(spark: SparkSession, folder: str) -> DataFrame:
    """Results of experiments with a valid design, with method order and display label."""
    me = _me(spark, folder)
    ok = me.moments.filter(F.col("status") == "ok").select("experiment_id")
    out = res.with_method_order(me.results.join(ok, KEYS, "left_semi"))
    return out.select(
        "experiment_id", "method", F.col("method_order").cast("int"), "label", *STATS, "significant", "error"
    )


def method_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Experiment and method pairs that failed, with the reason."""
    return res.method_errors(_me(spark, folder).results, KEYS)


def lift_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-period interval in percent of the expected test level."""
    me = _me(spark, folder)
    ok = me.moments.filter(F.col("status") == "ok").select("experiment_id")
    results = me.results.join(ok, KEYS, "left_semi")
    return lift_ops.lift_interval(results, me.moments, KEYS)


def market_experiment_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Write the day-by-day table per experiment and successful method."""
    days = _me(spark, folder).shared().timeline.select("experiment_id", *tl_ops.TIMELINE_COLUMNS)
    return write_snapshot(days, os.path.join(output_root(spark), "market_experiment_timeline"), ["method"])


def market_significance_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Maximal runs of significant days per experiment and method."""
    return _me(spark, folder).runs


def flag_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Significance flag and state of each timeline row."""
    return tl_ops.flag_significance(_me(spark, folder).timeline, KEYS)


def series_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Value and lift ranges per experiment and method, for chart axes."""
    return tl_ops.series_extent(_me(spark, folder).timeline, KEYS)


def interpretation_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Effect-size band, low power and interval-covers-zero flags."""
    return res.interpretation_flags(_me(spark, folder).results, KEYS)


def method_consensus(spark: SparkSession, folder: str) -> DataFrame:
    """Whether all, some or none of the methods that ran were significant."""
    return res.method_consensus(_me(spark, folder).results, KEYS)


def summary_report(spark: SparkSession, folder: str) -> DataFrame:
    """Display strings of every result with its percent-lift interval and confidence label."""
    from liftframe.functions.formatting import confidence_label
    from liftframe.plans.upload_reports import summary_strings

    me = _me(spark, folder)
    lifts = lift_ops.lift_interval(me.results, me.moments, KEYS)
    strings = summary_strings(me.results, lifts, KEYS).drop("error")
    alpha = me.moments.select("experiment_id", confidence_label(F.col("alpha")).alias("ci_label"))
    return strings.join(alpha, KEYS, "left")


def parallel_trends_check(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares trend of the pre-period daily gap test - control."""
    from liftframe.operators.trends import pre_period_trend

    return pre_period_trend(_me(spark, folder).flagged, KEYS)


def multi_donor_synthetic_control(spark: SparkSession, folder: str) -> DataFrame:
    """Counterfactual for the test arm as a fitted convex mix of the control markets."""
    from liftframe.operators.donors import multi_donor_synthetic
    from liftframe.plans.markets import experiment_assignments, market_daily

    me = _me(spark, folder)
    assign = experiment_assignments(me.experiments, me.arms).filter(F.col("arm") == "control")
    daily = market_daily(me.clean)
    cond = (
        (daily["market_id"] == assign["market_id"])
        & (daily["metric_name"] == assign["exp_metric"])
        & (daily["date"] >= assign["lo"])
        & (daily["date"] <= assign["hi"])
    )
    donors = daily.join(assign, cond, "inner").select(
        "experiment_id", daily["market_id"], "date", F.col("amount").cast("double").alias("amount")
    )
    target = me.flagged.select("experiment_id", "date", "test", "in_pre")
    return multi_donor_synthetic(donors, target)
