"""Second looks at experiments: when one could have stopped, whether its effect lasts, what else it moved, what it hangs on.

``flagged`` holds the complete daily rows with their period flags, ``moments`` one row per
key with its design.  ``daily`` holds one summed amount per market, metric and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftframe.functions.dist import attach_normal_quantile, normal_upper_tail
from liftframe.functions.estimates import did_parts, significant
from liftframe.operators.cumulative import cumulative_statistics
from liftframe.operators.moments import baseline_ratio_column, expected_total_column, moment_columns, period_moments
from liftframe.operators.panel import drop_incomplete, join_keys, split_periods


def _days(first: Column, last: Column) -> Column:
    """Calendar days from first to last, both included; 0 if last comes earlier."""
    return F.greatest(F.datediff(last, first) + 1, F.lit(0))


def early_stopping(flagged: DataFrame, moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """First day on which each experiment could have stopped, although it was looked at daily.

    Every look must beat a boundary that is very strict at first and relaxes as the planned
    days pass, so that all looks together raise a false alarm no more often than ``alpha``.
    ``first_significant`` is the first day below ``alpha`` itself, as a daily chart shows it.
    """
    planned = moments.select(
        *keys, "exp_end", _days(F.col("exp_start"), F.col("exp_end")).alias("_planned"),
        significant(did_parts(moment_columns())["p_value"], F.col("alpha")).alias("final_significant"),
    )
    looks = cumulative_statistics(flagged, keys, ["did"]).filter(F.col("in_exp") & F.col("p_value").isNotNull())
    looks = join_keys(looks.select(*keys, "date", "k", "p_value", "alpha"), planned, keys)
    looks = attach_normal_quantile(looks.withColumn("_half", F.col("alpha") / 2), "_half", "_q")
    boundary = 2 * normal_upper_tail(F.col("_q") / F.sqrt(F.col("k") / F.col("_planned")))
    found = looks.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_looks"),
        F.min(F.when(F.col("p_value") < F.col("alpha"), F.col("date"))).alias("first_significant"),
        F.min(F.when(F.col("p_value") < boundary, F.col("date"))).alias("stop_date"),
    )
    return join_keys(planned, found, keys, "left").select(
        *keys, F.coalesce("n_looks", F.lit(0)).alias("n_looks"), "first_significant", "stop_date",
        F.datediff("exp_end", "stop_date").cast("long").alias("days_saved"), "final_significant",
    )


def effect_persistence(complete: DataFrame, moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Lift per week of the experiment period ('during') and of as many days that follow it ('after').

    Weeks count from the first day of their phase, and the last may be shorter.  The expected
    values are the control arm's times the pre-period ratio.  Weeks without rows are left out.
    """
    length = _days(F.col("exp_start"), F.col("exp_end"))
    design = moments.select(*keys, "exp_start", "exp_end", length.alias("_length"), baseline_ratio_column().alias("_rho"))
    rows = join_keys(complete, design, keys)
    rows = rows.filter((F.col("date") >= F.col("exp_start")) & (F.datediff("date", "exp_end") <= F.col("_length")))
    during = F.col("date") <= F.col("exp_end")
    since = F.when(during, F.datediff("date", "exp_start")).otherwise(F.datediff("date", "exp_end") - 1)
    weeks = rows.groupBy(
        *keys, F.when(during, "during").otherwise("after").alias("phase"), (F.floor(since / 7) + 1).cast("int").alias("week")
    ).agg(
        F.count(F.lit(1)).alias("n_days"), F.sum("test").alias("actual"), F.sum(F.col("control") * F.col("_rho")).alias("expected")
    )
    lift = 100 * (F.col("actual") - F.col("expected")) / F.col("expected")
    return weeks.withColumn("lift_pct", F.when(F.col("expected") > 0, lift))


def metric_scorecard(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, difference-in-differences, lift and whether it is a gain, a loss or neither ('flat').

    Keys without rows in both periods are left out.  The number of metrics is not corrected for.
    """
    did, expected = did_parts(moment_columns()), expected_total_column()
    scores = moments.filter((F.col("n0") > 0) & (F.col("n1") > 0)).select(
        *keys, "alpha", did["estimate"].alias("estimate"), did["p_value"].alias("p_value"),
        F.when(expected > 0, 100 * (F.col("n1") * F.col("m_t1") - expected) / expected).alias("lift_pct"),
    )
    counts = significant(F.col("p_value"), F.col("alpha"))
    verdict = F.when(counts & (F.col("estimate") > 0), "gain").when(counts & (F.col("estimate") < 0), "loss").otherwise("flat")
    return scores.withColumn("verdict", verdict).drop("alpha")


def readiness(flagged: DataFrame, moments: DataFrame, data_through: str, keys: Sequence[str]) -> DataFrame:
    """Whether each experiment's data is complete, still arriving, not yet due or missing.

    ``moments`` names in ``data_through`` the last day with data of the experiment's metric.
    ``missing_days`` are the days of both periods up to then without a complete row.
    """
    through = F.col(data_through)
    covered = flagged.filter(F.col("in_pre") | F.col("in_exp")).groupBy(*keys).agg(F.count(F.lit(1)).alias("_covered"))
    pre_end, exp_end = F.least("pre_end", through), F.least("exp_end", through)
    both = _days(F.greatest("pre_start", "exp_start"), F.least(pre_end, exp_end))
    due = _days(F.col("pre_start"), pre_end) + _days(F.col("exp_start"), exp_end) - both
    missing = F.when(through.isNull(), 0).otherwise(due - F.coalesce("_covered", F.lit(0))).cast("long")
    status = (
        F.when((F.col("pre_end") < F.col("pre_start")) | (F.col("exp_end") < F.col("exp_start")), "no days")
        .when(F.col("exp_start") > through, "upcoming")
        .when(F.greatest("pre_end", "exp_end") > through, "running")
        .when((F.col("n0") == 0) | (F.col("n1") == 0), "no events")
        .when(F.col("missing_days") > 0, "gaps")
        .otherwise("complete")
    )
    rows = join_keys(moments, covered, keys, "left").withColumn("missing_days", missing)
    return rows.select(*keys, status.alias("status"), through.alias("data_through"), "missing_days")


def series_without_each_market(daily: DataFrame, assigned: DataFrame) -> DataFrame:
    """Per experiment, market of it and day, both arms' sums without that market.

    The market's own amount is taken from the day's exact totals, so the other markets are
    summed once.  There is a row per market and day of an experiment, however many events arrive.
    """
    own = daily.withColumnRenamed("market_id", "_market").join(
        assigned,
        (F.col("_market") == F.col("market_id")) & (F.col("metric_name") == F.col("exp_metric"))
        & F.col("date").between(F.col("lo"), F.col("hi")),
    ).select("experiment_id", "market_id", "date", "arm", "amount")

    def total(arm: str) -> list[Column]:
        amount = F.when(F.col("arm") == arm, F.col("amount"))
        return [F.sum(amount).alias(arm), F.count_if(F.col("arm") == arm).alias(f"_{arm}_markets")]

    totals = own.groupBy("experiment_id", "date").agg(*total("control"), *total("test"))
    rows = assigned.select("experiment_id", "market_id", "arm").join(totals, "experiment_id")
    rows = rows.join(own.drop("arm"), ["experiment_id", "market_id", "date"], "left")

    def rest(arm: str) -> Column:
        left_out = (F.col("arm") == arm) & F.col("amount").isNotNull()
        others = F.col(f"_{arm}_markets") - left_out.cast("int")
        return F.when(others > 0, F.col(arm) - F.when(left_out, F.col("amount")).otherwise(0)).cast("double").alias(arm)

    return rows.select("experiment_id", "market_id", "date", rest("control"), rest("test"))


def market_influence(daily: DataFrame, assigned: DataFrame, moments: DataFrame) -> DataFrame:
    """Difference-in-differences of each experiment without each of its markets, and whether that market decides it."""
    keys, did = ["experiment_id", "market_id"], did_parts(moment_columns())
    whole = moments.select(
        "experiment_id", did["estimate"].alias("estimate"), significant(did["p_value"], F.col("alpha")).alias("_significant")
    )
    bounds = moments.select("experiment_id", "alpha", "pre_start", "pre_end", "exp_start", "exp_end")
    design = assigned.select(*keys, "arm").join(bounds, "experiment_id")
    series = drop_incomplete(series_without_each_market(daily, assigned), keys)
    without = period_moments(split_periods(series, design, keys), design, keys)
    both = (F.col("n0") > 0) & (F.col("n1") > 0)
    rows = without.select(
        *keys, "arm", "alpha", F.when(both, did["estimate"]).alias("estimate_without"), F.when(both, did["p_value"]).alias("p_without")
    ).join(whole, "experiment_id")
    changed = significant(F.col("p_without"), F.col("alpha")) != F.col("_significant")
    return rows.select(
        *keys, "arm", "estimate", "estimate_without", "p_without",
        F.when(F.col("estimate_without").isNotNull(), changed).alias("decisive"),
    )
