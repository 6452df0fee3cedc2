"""Jobs that plan experiments, check their markets and sum up what they gained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftframe.operators import market_checks
from liftframe.operators.planning import power_planning
from liftframe.operators.portfolio import portfolio_report
from liftframe.operators.trends import trend_adjusted_did
from liftframe.plans.markets import KEYS, MarketExperiments, market_daily
from liftframe.sources.arms import resolve_arms


def _valid(me: MarketExperiments) -> DataFrame:
    return me.moments.filter(F.col("status") == "ok")


def experiment_portfolio_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid experiment, its total gain or loss, and whether its effect stands among all those tested."""
    me = MarketExperiments.from_folder(spark, folder)
    names = me.experiments.select("experiment_id", "metric_name")
    return portfolio_report(_valid(me), KEYS).join(names, KEYS).select(
        "experiment_id", "metric_name", "incremental_total", "lift_pct", "p_value", "q_value", "discovery"
    )


def pre_trend_adjusted_did(spark: SparkSession, folder: str) -> DataFrame:
    """Difference-in-differences net of the pre-period trend, per valid experiment."""
    me = MarketExperiments.from_folder(spark, folder)
    return trend_adjusted_did(me.flagged, _valid(me), KEYS)


def experiment_power_planning(spark: SparkSession, folder: str) -> DataFrame:
    """Days needed for 80 % power and the smallest detectable effect, per valid experiment."""
    return power_planning(_valid(MarketExperiments.from_folder(spark, folder)), KEYS)


def control_market_matching(spark: SparkSession, folder: str) -> DataFrame:
    """The ten markets that moved most like each experiment's test arm before it began."""
    me = MarketExperiments.from_folder(spark, folder)
    return market_checks.matching_markets(market_daily(me.clean), me.experiments, resolve_arms(me.arms))


def market_placebo_test(spark: SparkSession, folder: str) -> DataFrame:
    """Each market's own lift, and for test markets how it compares with the lifts of untreated ones."""
    me = MarketExperiments.from_folder(spark, folder)
    return market_checks.placebo_test(market_daily(me.clean), me.experiments, resolve_arms(me.arms))


def experiment_market_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per experiment and market, the days on which another experiment ran its test there."""
    me = MarketExperiments.from_folder(spark, folder)
    return market_checks.overlapping_tests(me.experiments, resolve_arms(me.arms))
