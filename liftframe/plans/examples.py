"""Experiment panels built from the shared sales tables.

Customers in even nations form the control arm and customers in odd nations the
test arm; values are exact decimal sums per arm and period step.

The fact side is summed per customer, series key and step before it meets the
customer table, so the join shuffles at most one row per customer, key and step:
a customer holding a large share of all facts becomes a few hundred rows.
Decimal sums are exact, so the two-stage sum equals the one-stage sum.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftframe.operators.estimators import did as did_results
from liftframe.operators.moments import period_moments
from liftframe.operators.panel import drop_incomplete, split_periods
from liftframe.sources.tables import read_table

SUM_TYPE = "decimal(38,2)"


def nation_arm(nation_key) -> F.Column:
    """'control' for an even nation key, 'test' for an odd one."""
    return F.when(nation_key % 2 == 0, F.lit("control")).otherwise(F.lit("test"))


def customer_arms(customers: DataFrame, *extra: str) -> DataFrame:
    """One row per customer with its arm and any extra customer columns."""
    return customers.select("c_custkey", *extra, nation_arm(F.col("c_nationkey")).alias("arm"))


def per_customer_sums(facts: DataFrame, customer: str, key: str | None, step: F.Column, value: str) -> DataFrame:
    """Exact decimal sum of ``value`` per customer, optional series key and step."""
    groups = [F.col(customer).alias("_cust"), *([F.col(key)] if key else []), step.alias("date")]
    return facts.groupBy(*groups).agg(F.sum(F.col(value).cast("decimal(18,2)")).alias("_amount"))


def arm_panel(sums: DataFrame, key: str) -> DataFrame:
    """Paired series: per key and step, the exact decimal sum in each arm of the customers' sums."""
    amount = F.col("_amount")
    return sums.groupBy(key, "date").agg(
        F.sum(F.when(F.col("arm") == "control", amount)).cast(SUM_TYPE).cast("double").alias("control"),
        F.sum(F.when(F.col("arm") == "test", amount)).cast(SUM_TYPE).cast("double").alias("test"),
    )


def literal_design(spark: SparkSession, panel: DataFrame, key: str, pre, exp, alpha: float = 0.05) -> DataFrame:
    """One design row per key of the panel, all with the same periods."""
    return panel.select(key).distinct().select(
        key,
        F.lit(pre[0]).alias("pre_start"),
        F.lit(pre[1]).alias("pre_end"),
        F.lit(exp[0]).alias("exp_start"),
        F.lit(exp[1]).alias("exp_end"),
        F.lit(alpha).alias("alpha"),
    )


def event_type_panel(events: DataFrame, customers: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Daily event value per event type and arm; events without a customer are dropped."""
    ev = events.filter((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end + dt.timedelta(days=1))))
    sums = per_customer_sums(ev, "user_id", "event_type", F.to_date("ts"), "value")
    joined = sums.join(customer_arms(customers), sums["_cust"] == F.col("c_custkey"), "inner")
    return arm_panel(joined, "event_type")


def flagship_event_type_did(spark: SparkSession, folder: str) -> DataFrame:
    """Did daily event value move in odd (test) nations relative to even (control) nations in January 2024?"""
    start, end = dt.date(2024, 1, 1), dt.date(2024, 1, 30)
    panel = event_type_panel(read_table(spark, folder, "events"), read_table(spark, folder, "customer"), start, end)
    complete = drop_incomplete(panel, ["event_type"])
    design = literal_design(
        spark, complete, "event_type", (dt.date(2024, 1, 1), dt.date(2024, 1, 14)), (dt.date(2024, 1, 16), dt.date(2024, 1, 30))
    )
    keys = ["event_type"]
    moments = period_moments(split_periods(complete, design, keys), design, keys)
    return did_results(moments, keys).select("event_type", "estimate", "se", F.col("v").cast("long"), "p_value")


def segment_monthly_panel(orders: DataFrame, customers: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Monthly order value per market segment and arm, months from ``start`` to ``end``."""
    month = F.trunc(F.to_date("o_orderdate"), "month")
    od = orders.filter((F.col("o_orderdate") >= F.lit(start)) & (F.col("o_orderdate") < F.lit(F.add_months(F.lit(end), 1))))
    sums = per_customer_sums(od, "o_custkey", None, month, "o_totalprice")
    joined = sums.join(customer_arms(customers, "c_mktsegment"), sums["_cust"] == F.col("c_custkey"), "inner")
    return arm_panel(joined, "c_mktsegment")
