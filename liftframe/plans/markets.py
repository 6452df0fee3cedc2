"""Market experiments end to end: raw metric events to results, timelines and runs.

Data flow and where the volume is:

1. ``metric_events`` is de-duplicated per ``event_id`` (one shuffle on the event
   key; the only step that touches every raw row) and checked against the
   market table (broadcast when its measured size allows).
2. Good events are pre-aggregated to one exact decimal sum per market, metric and
   day.  Markets and the day span are fixed, so this table stays small however
   many events arrive, and the busiest market becomes a few thousand rows.
3. That daily table is joined to the resolved arm assignments of every
   experiment on (market, metric) within the experiment's bounds and rolled up to
   one control/test row per experiment and day.  Adaptive execution broadcasts
   the daily table when it is small and splits skewed keys otherwise.
4. Everything after that works on the panel, partitioned by experiment.  Jobs
   that read the flagged panel and the per-experiment moments several times (the
   analysis of all methods, the timeline) write them to the checkpoint folder first;
   both hold one row per experiment and day at most, however many events arrive.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftframe.operators.moments import period_moments
from liftframe.operators.panel import alpha_or_default, drop_incomplete, split_periods
from liftframe.operators.results import analyze, method_status, selected_methods
from liftframe.operators.timeline import significance_runs, timeline
from liftframe.session import require_checkpoint_dir
from liftframe.sources.arms import resolve_arms
from liftframe.sources.events import clean_events
from liftframe.sources.tables import read_table

KEYS = ["experiment_id"]
AMOUNT_TYPE = "decimal(32,6)"
SUM_TYPE = "decimal(38,6)"


def market_daily(clean: DataFrame) -> DataFrame:
    """Exact decimal sum of amount per market, metric and day."""
    return clean.groupBy("market_id", "metric_name", F.col("event_day").alias("date")).agg(
        F.sum(F.col("amount").cast(AMOUNT_TYPE)).cast(SUM_TYPE).alias("amount")
    )


def experiment_assignments(experiments: DataFrame, arms: DataFrame) -> DataFrame:
    """Resolved arms with each experiment's metric and the span of its four bounds."""
    bounds = ["pre_start", "pre_end", "exp_start", "exp_end"]
    design = experiments.select(
        "experiment_id",
        F.col("metric_name").alias("exp_metric"),
        F.least(*bounds).alias("lo"),
        F.greatest(*bounds).alias("hi"),
    )
    return resolve_arms(arms).join(design, "experiment_id", "inner")


def arm_series(daily: DataFrame, assigned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and day inside its bounds, the summed amounts of control and test markets.

    ``assigned`` has the keys and the columns of :func:`experiment_assignments`.  Sums are
    exact decimals, then doubles; an arm without events that day is null.
    """
    cond = (
        (daily["market_id"] == assigned["market_id"])
        & (daily["metric_name"] == assigned["exp_metric"])
        & (daily["date"] >= assigned["lo"])
        & (daily["date"] <= assigned["hi"])
    )
    return daily.join(assigned, cond, "inner").groupBy(*keys, "date").agg(
        F.sum(F.when(F.col("arm") == "control", F.col("amount"))).cast("double").alias("control"),
        F.sum(F.when(F.col("arm") == "test", F.col("amount"))).cast("double").alias("test"),
    )


def build_panel(clean: DataFrame, experiments: DataFrame, arms: DataFrame) -> DataFrame:
    """One row per experiment and day inside its bounds with at least one counted event."""
    return arm_series(market_daily(clean), experiment_assignments(experiments, arms), KEYS)


def arm_counts(arms: DataFrame) -> DataFrame:
    """Per experiment, the number of resolved control and test markets."""
    return resolve_arms(arms).groupBy("experiment_id").agg(
        F.count_if(F.col("arm") == "control").alias("n_control"),
        F.count_if(F.col("arm") == "test").alias("n_test"),
    )


def market_design(experiments: DataFrame) -> DataFrame:
    """Design rows: bounds, alpha (null means 0.05), the raw alpha and the selected methods."""
    return experiments.select(
        "experiment_id",
        "pre_start",
        "pre_end",
        "exp_start",
        "exp_end",
        alpha_or_default(F.col("alpha")).alias("alpha"),
        F.col("alpha").alias("raw_alpha"),
        selected_methods(F.col("methods")).alias("methods"),
    )


def design_status_column():
    """The first failing check of a design, or 'ok'."""
    alpha = F.col("raw_alpha")
    return (
        F.when(alpha.isNotNull() & ~((alpha > 0) & (alpha < 1)), F.lit("invalid alpha"))
        .when(F.coalesce(F.col("n_control"), F.lit(0)) == 0, F.lit("no control markets"))
        .when(F.coalesce(F.col("n_test"), F.lit(0)) == 0, F.lit("no test markets"))
        .when(F.col("n0") == 0, F.lit("empty pre-period"))
        .when(F.col("n1") == 0, F.lit("empty experiment period"))
        .otherwise(F.lit("ok"))
    )


@dataclass
class MarketExperiments:
    """The shared stages of the market-experiment queries, built lazily from the input tables."""

    events: DataFrame
    markets: DataFrame
    experiments: DataFrame
    arms: DataFrame
    _memo: dict = field(default_factory=dict)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "MarketExperiments":
        return cls(
            events=read_table(spark, folder, "metric_events"),
            markets=read_table(spark, folder, "geo_markets"),
            experiments=read_table(spark, folder, "geo_experiments"),
            arms=read_table(spark, folder, "experiment_arms"),
        )

    @classmethod
    def from_panel(cls, panel: DataFrame, experiments: DataFrame, arms: DataFrame) -> "MarketExperiments":
        """Stages over a panel that is already built, such as one kept up to date incrementally."""
        me = cls(events=None, markets=None, experiments=experiments, arms=arms)
        me._memo["panel"] = panel
        return me

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def shared(self) -> "MarketExperiments":
        """Write the flagged series and the moments to the checkpoint folder, for jobs that read them several times."""
        require_checkpoint_dir(self.experiments.sparkSession)
        self._memo["flagged"] = self.flagged.checkpoint()
        self._memo["moments"] = self.moments.checkpoint()
        return self

    @property
    def clean(self) -> DataFrame:
        """The good events without ``channel``, which no experiment reads."""
        return self._get("clean", lambda: clean_events(self.events.drop("channel"), self.markets))

    @property
    def panel(self) -> DataFrame:
        """build_panel rows, complete or not."""
        return self._get("panel", lambda: build_panel(self.clean, self.experiments, self.arms))

    @property
    def complete(self) -> DataFrame:
        return self._get("complete", lambda: drop_incomplete(self.panel, KEYS))

    @property
    def design(self) -> DataFrame:
        return self._get("design", lambda: market_design(self.experiments))

    @property
    def flagged(self) -> DataFrame:
        return self._get("flagged", lambda: split_periods(self.complete, self.design, KEYS))

    @property
    def moments(self) -> DataFrame:
        """Period moments with the design, arm counts and validation status."""

        def build():
            m = period_moments(self.flagged, self.design, KEYS)
            m = m.join(arm_counts(self.arms), KEYS, "left")
            return m.withColumn("status", design_status_column())

        return self._get("moments", build)

    @property
    def results(self) -> DataFrame:
        return self._get("results", lambda: analyze(self.flagged, self.moments, KEYS))

    @property
    def methods_ok(self) -> DataFrame:
        return self._get(
            "methods_ok", lambda: method_status(self.moments, KEYS).filter(F.col("error").isNull())
        )

    @property
    def timeline(self) -> DataFrame:
        return self._get("timeline", lambda: timeline(self.flagged, KEYS, self.methods_ok))

    @property
    def runs(self) -> DataFrame:
        return self._get("runs", lambda: significance_runs(self.timeline, KEYS))

    def design_validation(self) -> DataFrame:
        return self.moments.select(
            "experiment_id", "status", F.col("n0").alias("n_pre"), F.col("n1").alias("n_exp")
        )
