"""Jobs that look at finished or running experiments again.

Each first writes the small table of daily sums per market and metric to the checkpoint
folder, since several of its stages read it; the raw events are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftframe.operators import reviews
from liftframe.operators.moments import period_moments
from liftframe.operators.panel import drop_incomplete, split_periods
from liftframe.plans.markets import KEYS, MarketExperiments, arm_series, experiment_assignments, market_daily
from liftframe.session import require_checkpoint_dir
from liftframe.sources.events import METRICS


def _daily_and_stages(spark: SparkSession, folder: str, extended: bool = False) -> tuple[DataFrame, MarketExperiments]:
    """Daily sums, and the stages built on them; ``extended`` series go on for as long again as the experiment."""
    require_checkpoint_dir(spark)
    me = MarketExperiments.from_folder(spark, folder)
    daily = market_daily(me.clean).checkpoint()
    covered = me.experiments
    if extended:
        length = F.greatest(F.datediff("exp_end", "exp_start") + 1, F.lit(0))
        covered = covered.withColumn("exp_end", F.date_add("exp_end", length))
    panel = arm_series(daily, experiment_assignments(covered, me.arms), KEYS)
    return daily, MarketExperiments.from_panel(panel, me.experiments, me.arms)


def _valid(me: MarketExperiments) -> DataFrame:
    return me.moments.filter(F.col("status") == "ok")


def early_stopping_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid experiment, the first day it could safely have stopped, beside the first significant one."""
    _, me = _daily_and_stages(spark, folder)
    return reviews.early_stopping(me.flagged, _valid(me), KEYS)


def experiment_effect_persistence(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly lift of valid experiments, during and after, to see whether the effect wears off."""
    _, me = _daily_and_stages(spark, folder, extended=True)
    return reviews.effect_persistence(me.complete, _valid(me), KEYS)


def experiment_metric_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """The effect of each experiment on every metric, to catch one that lifts its own and harms another."""
    daily, me = _daily_and_stages(spark, folder)
    keys, metric = [*KEYS, "exp_metric"], F.explode(F.array(*map(F.lit, METRICS)))
    alpha = F.col("raw_alpha")
    design = me.design.filter(alpha.isNull() | ((alpha > 0) & (alpha < 1))).withColumn("exp_metric", metric)
    assigned = experiment_assignments(me.experiments, me.arms).withColumn("exp_metric", metric)
    series = drop_incomplete(arm_series(daily, assigned, keys), keys)
    scores = reviews.metric_scorecard(period_moments(split_periods(series, design, keys), design, keys), keys)
    own = me.experiments.select("experiment_id", F.col("metric_name").alias("_own"))
    return scores.join(own, KEYS).select(
        "experiment_id", F.col("exp_metric").alias("metric_name"), (F.col("exp_metric") == F.col("_own")).alias("is_target"),
        "estimate", "p_value", "lift_pct", "verdict",
    )


def experiment_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each experiment can be analysed now, and how many of its days lack data."""
    daily, me = _daily_and_stages(spark, folder)
    last = daily.groupBy("metric_name").agg(F.max("date").alias("data_through"))
    through = me.experiments.select("experiment_id", "metric_name").join(last, "metric_name", "left").drop("metric_name")
    return reviews.readiness(me.flagged, me.moments.join(through, KEYS), "data_through", KEYS)


def market_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid experiment's result with each of its markets left out, to find those that hang on one."""
    daily, me = _daily_and_stages(spark, folder)
    return reviews.market_influence(daily, experiment_assignments(me.experiments, me.arms), _valid(me))
