"""Structured Streaming jobs over arriving metric events.

A file stream of raw events drives ``foreachBatch``: each micro-batch is merged
into the event state (:class:`EventState`), the touched panel days are rebuilt,
and only experiments that its events concern are recomputed.  The stream's own
checkpoint records which files were committed, so a restarted job resumes after
the last committed batch; replaying a batch rewrites the same partitions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from liftframe.operators.results import ANALYSIS_COLUMNS
from liftframe.plans.markets import MarketExperiments
from liftframe.streaming.state import EventState, path_exists
from liftframe.streaming.tables import read_keyed, replace_keys

LATENESS_DAYS = 3
MONITOR_SCHEMA = (
    "experiment_id bigint, method string, row_index bigint, date date, control double, test double, "
    "estimate double, p_value double, ci_lower double, ci_upper double, is_significant boolean"
)
MONITOR_COLUMNS = [
    "experiment_id", "method", "row_index", "date", "control", "test",
    "estimate", "p_value", "ci_lower", "ci_upper", "is_significant",
]


def run_stream(stream: DataFrame, checkpoint: str, handle, once: bool = True) -> StreamingQuery:
    """Start ``foreachBatch(handle)`` on a stream; with ``once`` process what is available and stop."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _subset(experiments: DataFrame, touched: DataFrame) -> DataFrame:
    return experiments.join(touched, "experiment_id", "left_semi")


class PanelRollup:
    """Daily panel kept as an upserted table; events later than the lateness bound do not count."""

    def __init__(self, spark: SparkSession, root: str, markets, experiments, arms, lateness_days: int | None = LATENESS_DAYS):
        self.spark = spark
        self.root = root
        self.state = EventState(spark, os.path.join(root, "state"), markets, experiments, arms, lateness_days)
        self.experiments = experiments
        self.arms = arms

    def handle(self, batch: DataFrame, epoch_id: int) -> None:
        self.after_batch(self.state.apply(batch, epoch_id), epoch_id)

    def after_batch(self, touched: DataFrame, epoch_id: int) -> None:
        """Hook for work on the experiments a batch touched."""

    def start(self, stream: DataFrame, once: bool = True) -> StreamingQuery:
        return run_stream(stream, os.path.join(self.root, "stream"), self.handle, once)

    def panel(self) -> DataFrame:
        return self.state.panel()


class CumulativeMonitor(PanelRollup):
    """Day-by-day cumulative did and t-test significance of every running experiment.

    After each batch only the touched experiments' timelines are recomputed from
    their full current panel and replace their earlier rows.
    """

    methods = ("did", "ttest")

    def table(self) -> str:
        return os.path.join(self.root, "timeline")

    def after_batch(self, touched: DataFrame, epoch_id: int) -> None:
        panel = self.state.panel().join(touched, "experiment_id", "left_semi")
        me = MarketExperiments.from_panel(panel, _subset(self.experiments, touched), self.arms).shared()
        rows = me.timeline.filter(F.col("method").isin(*self.methods)).select(*MONITOR_COLUMNS)
        replace_keys(self.spark, self.table(), rows, touched, "experiment_id")

    def result(self) -> DataFrame:
        if not path_exists(self.spark, self.table()):
            return self.spark.createDataFrame([], MONITOR_SCHEMA)
        return read_keyed(self.spark, self.table(), "experiment_id").select(*MONITOR_COLUMNS)


class ResultsUpsert(PanelRollup):
    """Whole-period results kept current: touched experiments are recomputed and replace their rows.

    Every event counts (no lateness bound).  The first batch computes every
    experiment so that experiments without events still get their error rows.
    ``updated_through`` is the latest ``ingested_at`` seen when the experiment was
    last recomputed.
    """

    def __init__(self, spark, root, markets, experiments, arms):
        super().__init__(spark, root, markets, experiments, arms, lateness_days=None)

    def table(self) -> str:
        return os.path.join(self.root, "results")

    def after_batch(self, touched: DataFrame, epoch_id: int) -> None:
        if not path_exists(self.spark, self.table()):
            touched = self.experiments.select("experiment_id")
        seen = self.state.last_ingested()
        panel = self.state.panel().join(touched, "experiment_id", "left_semi")
        me = MarketExperiments.from_panel(panel, _subset(self.experiments, touched), self.arms).shared()
        rows = me.results.select(
            "experiment_id", *ANALYSIS_COLUMNS, F.lit(seen).cast("timestamp_ntz").alias("updated_through")
        )
        replace_keys(self.spark, self.table(), rows, touched, "experiment_id")

    def result(self) -> DataFrame:
        return read_keyed(self.spark, self.table(), "experiment_id").select(
            "experiment_id", *ANALYSIS_COLUMNS, "updated_through"
        )
