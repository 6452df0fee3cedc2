"""Resolving raw arm assignments into one current arm per experiment and market."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Recognised arm labels after trimming and lower-casing.
CONTROL_LABELS = ("control", "control group")
TEST_LABELS = ("test", "test group")


def arm_of_label(label: Column) -> Column:
    """'control', 'test' or null for an unknown or missing label."""
    norm = F.lower(F.trim(label))
    return F.when(norm.isin(*CONTROL_LABELS), F.lit("control")).when(norm.isin(*TEST_LABELS), F.lit("test"))


def resolve_arms(arms: DataFrame) -> DataFrame:
    """One row per experiment and market that keeps an arm.

    Unknown or null labels are ignored entirely.  Among recognised rows the latest
    ``assigned_at`` wins; if rows at that latest time disagree, the market is
    excluded.  One grouped aggregation does it: the maximum of ``(assigned_at,
    is test)`` says whether a test row sits at the latest time and the maximum of
    ``(assigned_at, is control)`` whether a control row does.  Both maxima combine
    map-side, so many copies of one assignment never reach a single task.
    """
    recognised = arms.select(
        "experiment_id", "market_id", "assigned_at", arm_of_label(F.col("arm")).alias("arm")
    ).filter(F.col("arm").isNotNull())
    latest = recognised.groupBy("experiment_id", "market_id").agg(
        F.max(F.struct("assigned_at", (F.col("arm") == "test").alias("flag"))).alias("_t"),
        F.max(F.struct("assigned_at", (F.col("arm") == "control").alias("flag"))).alias("_c"),
    )
    has_test, has_control = F.col("_t.flag"), F.col("_c.flag")
    return latest.filter(F.col("_t.assigned_at").isNotNull() & (has_test != has_control)).select(
        "experiment_id", "market_id", F.when(has_test, F.lit("test")).otherwise(F.lit("control")).alias("arm")
    )
