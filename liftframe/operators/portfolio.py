"""Total gain of every experiment, and which effects stand once the number of tests is accounted for."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftframe.functions.estimates import did_parts, significant
from liftframe.operators.moments import expected_total_column, moment_columns
from liftframe.session import require_checkpoint_dir

STEPS_PER_DECADE = 200


def false_discovery_rates(tests: DataFrame, p: str, out: str = "q_value") -> DataFrame:
    """Add the Benjamini-Hochberg correction of the p-values in ``p`` over all rows; null stays null.

    Equal p-values are counted first, then numbered within narrow logarithmic steps.  Only
    the steps' totals, a few tens of thousands at most, are put in order as a whole.  The
    rows are read several times, so they are written to the checkpoint folder first.
    """
    require_checkpoint_dir(tests.sparkSession)
    tests = tests.checkpoint()
    counts = tests.filter(F.col(p).isNotNull()).groupBy(F.col(p).cast("double").alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_step", F.floor(F.log10(F.greatest("_p", F.lit(1e-300))) * STEPS_PER_DECADE))
    everything = Window.orderBy("_step")
    totals = counts.groupBy("_step").agg(F.sum("_n").alias("_in_step"))
    totals = totals.select(
        "_step",
        (F.sum("_in_step").over(everything) - F.col("_in_step")).alias("_below"),
        F.sum("_in_step").over(Window.partitionBy(F.lit(1))).alias("_m"),
    )
    upward = Window.partitionBy("_step").orderBy("_p")
    ranked = counts.join(totals, "_step").withColumn(
        "_ratio", F.col("_m") * F.col("_p") / (F.col("_below") + F.sum("_n").over(upward))
    )
    later = Window.orderBy(F.desc("_step")).rowsBetween(Window.unboundedPreceding, -1)
    above = ranked.groupBy("_step").agg(F.min("_ratio").alias("_least")).select("_step", F.min("_least").over(later).alias("_above"))
    downward = Window.partitionBy("_step").orderBy(F.desc("_p"))
    rates = ranked.join(above, "_step").select("_p", F.least(F.min("_ratio").over(downward), "_above").alias(out))
    return tests.join(rates, tests[p] == rates["_p"], "left").drop("_p")


def portfolio_report(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key with both periods non-empty: summed gain over the counterfactual, and whether the effect is a discovery."""
    expected = expected_total_column()
    gains = moments.filter((F.col("n0") > 0) & (F.col("n1") > 0)).select(
        *keys,
        "alpha",
        (F.col("n1") * F.col("m_t1") - expected).alias("incremental_total"),
        expected.alias("_expected"),
        did_parts(moment_columns())["p_value"].alias("p_value"),
    )
    return (
        false_discovery_rates(gains, "p_value")
        .withColumn("lift_pct", F.when(F.col("_expected") > 0, 100 * F.col("incremental_total") / F.col("_expected")))
        .withColumn("discovery", significant(F.col("q_value"), F.col("alpha")))
        .select(*keys, "incremental_total", "lift_pct", "p_value", "q_value", "discovery")
    )
