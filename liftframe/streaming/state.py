"""Incremental state for arriving metric events: current event versions and the daily panel.

Both tables live in a folder the caller gives (normally below the session's
``spark.checkpoint.dir``) and are replaced partition by partition:

* ``events``: the current version of every counted event, partitioned by
  ``event_day``.  A batch touches the days its events fall on, and the days that hold
  earlier versions of them, since a correction may move an event to another day.  Those
  days are re-read, merged with the batch (latest ``ingested_at``, then largest
  ``amount``) and written back with dynamic partition overwrite.
* ``panel``: the build-panel rows, partitioned by ``date``.  A touched day is
  recomputed from all of that day's current events, so a partition always holds
  every experiment's row for that day.
* ``batches``: per batch (``epoch``), the experiments it concerns, the days it touches
  and its latest ``ingested_at``, each in rows of their own.  An experiment is concerned
  if it has a market, metric and day of a new event, or of the version that event
  replaces.  The list is written before the events are merged, so a replayed batch
  finds the one made when the replaced versions were still there.

Each touched day also gets one marker row in both tables (null event, null experiment),
so that a day whose rows all disappear is still replaced.
Merged data is checkpointed before it overwrites the partitions it was read
from.  Every write replaces whole partitions with values that depend only on the
events seen, so replaying a batch after a failure gives the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftframe.plans.markets import build_panel, experiment_assignments
from liftframe.sources.events import checked_versions, latest_versions, normalized_metric

RAW_COLUMNS = ["event_id", "event_ts", "ingested_at", "market_id", "metric_name", "amount", "channel"]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_partitions(rows: DataFrame, path: str, partition: str) -> None:
    """Replace the partitions that these rows lie in.

    Rows should come dealt by the partition column (``hint("rebalance", partition)``), or every
    task writes a file of its own to every partition.
    """
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)


def counted_by_lateness(events: DataFrame, lateness_days: int | None) -> DataFrame:
    """Events that arrive no later than ``lateness_days`` after the end of their event day."""
    if lateness_days is None:
        return events
    limit = F.date_add(F.to_date("event_ts"), lateness_days + 1).cast("timestamp_ntz")
    return events.filter(F.col("ingested_at") < limit)


class EventState:
    """Current event versions and panel rows kept up to date batch by batch."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        markets: DataFrame,
        experiments: DataFrame,
        arms: DataFrame,
        lateness_days: int | None = None,
    ):
        self.spark = spark
        self.events_path = os.path.join(root, "events")
        self.panel_path = os.path.join(root, "panel")
        self.batches_path = os.path.join(root, "batches")
        self.markets = markets
        self.experiments = experiments
        self.arms = arms
        self.lateness_days = lateness_days

    def current_events(self) -> DataFrame:
        """The current version of every counted event (markers removed)."""
        return self.spark.read.parquet(self.events_path).filter(F.col("event_id").isNotNull())

    def panel(self) -> DataFrame:
        """The current panel rows (markers removed)."""
        return self.spark.read.parquet(self.panel_path).filter(F.col("experiment_id").isNotNull()).select(
            "experiment_id", "date", "control", "test"
        )

    def last_ingested(self):
        """The latest ``ingested_at`` of all counted events so far."""
        marks = self.spark.read.parquet(self.batches_path).filter(F.col("experiment_id").isNull())
        return marks.agg(F.max("last_ingested")).first()[0]

    def _replaced(self, counted: DataFrame, lowest: int, highest: int) -> DataFrame:
        """Stored versions of these events, whatever day they are on.

        Files are sorted by ``event_id``, so the bounds spare most of them where ids grow with time.
        """
        stored = self.current_events().filter(F.col("event_id").between(lowest, highest))
        return stored.join(counted.select("event_id").distinct(), "event_id", "left_semi")

    def _concerned(self, cells: DataFrame) -> DataFrame:
        """Ids of the experiments that count one of these markets, metrics and days."""
        assigned = experiment_assignments(self.experiments, self.arms)
        met = cells.join(assigned, ["market_id", "exp_metric"]).filter(F.col("event_day").between(F.col("lo"), F.col("hi")))
        return met.select("experiment_id").distinct()

    def _list_batch(self, counted: DataFrame, path: str) -> None:
        """Write what a batch touches; nothing if none of its events counts."""
        lowest, highest, last = counted.agg(F.min("event_id"), F.max("event_id"), F.max("ingested_at")).first()
        if last is None:
            return
        cell = ["market_id", normalized_metric(F.col("metric_name")).alias("exp_metric"), "event_day"]
        cells = counted.select(*cell)
        if path_exists(self.spark, self.events_path):
            cells = cells.unionByName(self._replaced(counted, lowest, highest).select(*cell))
        cells = cells.distinct().checkpoint()
        mark = self.spark.createDataFrame([(last,)], "last_ingested timestamp_ntz")
        rows = self._concerned(cells).unionByName(cells.select("event_day").distinct(), allowMissingColumns=True)
        rows = rows.unionByName(mark, allowMissingColumns=True)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)

    def apply(self, batch: DataFrame, epoch_id: int) -> DataFrame:
        """Merge one batch of raw events; return the ids of the experiments that it concerns."""
        counted = counted_by_lateness(batch.select(*RAW_COLUMNS), self.lateness_days).withColumn(
            "event_day", F.to_date("event_ts")
        )
        path = os.path.join(self.batches_path, f"epoch={epoch_id}")
        listed = os.path.join(path, "_SUCCESS")
        if not path_exists(self.spark, listed):
            self._list_batch(counted, path)
            if not path_exists(self.spark, listed):
                return self.spark.createDataFrame([], "experiment_id bigint")
        touched = self.spark.read.parquet(path)
        days = touched.select("event_day").filter(F.col("event_day").isNotNull())

        merged = counted
        if path_exists(self.spark, self.events_path):
            prior = self.current_events().join(F.broadcast(days), "event_day", "left_semi")
            merged = prior.select(*RAW_COLUMNS, "event_day").unionByName(counted)
        merged = latest_versions(merged).unionByName(days, allowMissingColumns=True)
        stored = merged.hint("rebalance", "event_day").checkpoint()
        write_partitions(stored.sortWithinPartitions("event_day", "event_id"), self.events_path, "event_day")

        current = stored.filter(F.col("event_id").isNotNull())
        good = checked_versions(current, self.markets).filter(F.col("reason").isNull())
        clean = good.select(
            "event_id", "event_day", "market_id",
            normalized_metric(F.col("metric_name")).alias("metric_name"), "amount",
        )
        fresh = build_panel(clean, self.experiments, self.arms).select("experiment_id", "date", "control", "test")
        markers = days.select(F.col("event_day").alias("date"))
        panel = fresh.unionByName(markers, allowMissingColumns=True).hint("rebalance", "date")
        write_partitions(panel, self.panel_path, "date")
        return touched.filter(F.col("experiment_id").isNotNull()).select("experiment_id")
