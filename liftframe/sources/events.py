"""Landing raw metric events as a clean fact table.

Events may arrive twice as exact copies or be re-sent later as a correction.  One
version per ``event_id`` is kept: the latest ``ingested_at``, and among versions
sharing it the largest ``amount``.  The kept version is then checked; a bad one
goes to quarantine with the first failing reason and gives no clean row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftframe.sources.snapshots import write_snapshot

# The metric names that events may carry once trimmed and lower-cased.
METRICS = ("revenue", "orders", "sessions", "signups")
CLEAN_COLUMNS = ["event_id", "event_ts", "event_day", "ingested_at", "market_id", "metric_name", "amount", "channel"]


def normalized_metric(name: Column) -> Column:
    """Metric name trimmed and lower-cased."""
    return F.lower(F.trim(name))


def latest_versions(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: latest ``ingested_at``, then largest ``amount``.

    The remaining columns break any tie left, so the choice never depends on the
    input order.  Columns that a caller has dropped are not needed for that, as they come
    last: jobs that only sum amounts keep ``channel`` out of the shuffle.  The filter on ``row_number() == 1`` lets Spark keep only the best
    row per key within each input partition before the shuffle.
    """
    order = [
        F.col("ingested_at").desc(),
        F.col("amount").desc_nulls_last(),
        F.col("event_ts").desc(),
        F.col("market_id").desc_nulls_last(),
        F.col("metric_name").desc_nulls_last(),
    ]
    if "channel" in events.columns:
        order.append(F.col("channel").desc_nulls_last())
    w = Window.partitionBy("event_id").orderBy(*order)
    return events.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def bad_reason(known_market: Column) -> Column:
    """First failing check of a kept version: 'market', 'metric' or 'amount', else null."""
    amount = F.col("amount")
    finite = amount.isNotNull() & ~F.isnan(amount) & (F.abs(amount) != F.lit(float("inf")))
    return (
        F.when(F.col("market_id").isNull() | ~known_market, F.lit("market"))
        .when(~F.coalesce(normalized_metric(F.col("metric_name")).isin(*METRICS), F.lit(False)), F.lit("metric"))
        .when(~finite, F.lit("amount"))
    )


def checked_events(events: DataFrame, markets: DataFrame) -> DataFrame:
    """Latest versions with a ``reason`` column (null for good rows)."""
    return checked_versions(latest_versions(events), markets)


def checked_versions(kept: DataFrame, markets: DataFrame) -> DataFrame:
    """Events of which only the latest versions are left, with a ``reason`` column (null for good rows).

    The market reference is a dimension of one row per market.  It is not
    hinted: the planner broadcasts it when its measured size is below the
    broadcast threshold (then the event side is not shuffled for this check) and
    falls back to a shuffled join if a market table ever outgrows that.
    """
    known = markets.select(F.col("market_id").alias("_known_id")).distinct()
    joined = kept.join(known, kept["market_id"] == known["_known_id"], "left")
    return joined.withColumn("reason", bad_reason(F.col("_known_id").isNotNull())).drop("_known_id")


def clean_events(events: DataFrame, markets: DataFrame) -> DataFrame:
    """One row per good event: metric name normalised and ``event_day`` the date of ``event_ts``."""
    clean = checked_events(events, markets).filter(F.col("reason").isNull()).withColumns(
        {"event_day": F.to_date("event_ts"), "metric_name": normalized_metric(F.col("metric_name"))}
    )
    return clean.select(*[c for c in CLEAN_COLUMNS if c in clean.columns])


def land_events(events: DataFrame, markets: DataFrame, path: str) -> DataFrame:
    """Replace the fact table at ``path`` and return its clean rows: one current version per event.

    The events are de-duplicated once.  Bad versions go to the same table, in partitions of
    their own by ``reason``, so neither kind is ever without the other.  Files of good ones follow
    the days; a day that is too large for one task is split.
    """
    checked = checked_events(events, markets)
    good = F.col("reason").isNull()
    table = checked.select(
        *[c for c in checked.columns if c not in ("metric_name", "reason")],
        F.when(good, normalized_metric(F.col("metric_name"))).otherwise(F.col("metric_name")).alias("metric_name"),
        F.when(good, F.to_date("event_ts")).alias("event_day"),
        "reason",
    )
    return clean_rows(write_snapshot(table.hint("rebalance", "event_day"), path, ["reason", "event_day"]))


def clean_rows(table: DataFrame) -> DataFrame:
    """The good events of a landed fact table."""
    return table.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def quarantined_rows(table: DataFrame) -> DataFrame:
    """The versions of a landed fact table that failed a check, with the reason."""
    return table.filter(F.col("reason").isNotNull())
