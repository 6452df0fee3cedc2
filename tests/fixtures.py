"""Small series with hand-derived expected values, used across the tests."""

import datetime as dt

CONTROL = [100, 104, 98, 102, 96, 101, 103, 99, 105, 101, 97, 101, 100]
TEST = [110, 113, 109, 112, 106, 112, 123, 120, 111, 118, 117, 122, 115]
PRE = (dt.date(2025, 7, 1), dt.date(2025, 7, 5))
EXP = (dt.date(2025, 7, 7), dt.date(2025, 7, 12))


def lift_rows(key="lift", variant=None):
    """The main series (July 1-13); variants change only the experiment-period test values."""
    rows = []
    for i, (c, t) in enumerate(zip(CONTROL, TEST)):
        d = dt.date(2025, 7, 1 + i)
        if EXP[0] <= d <= EXP[1]:
            if variant == "null":
                t = c + 10
            elif variant == "conflict":
                t = t + 60
        rows.append((key, d, float(c), float(t)))
    return rows


def panel_and_design(spark, keys=(("lift", None),), alpha=None):
    from pyspark.sql import functions as F

    from liftframe.operators.panel import alpha_or_default

    rows = [r for k, v in keys for r in lift_rows(k, v)]
    panel = spark.createDataFrame(rows, "experiment string, date date, control double, test double")
    design = spark.createDataFrame(
        [(k, PRE[0], PRE[1], EXP[0], EXP[1], alpha) for k, _ in keys],
        "experiment string, pre_start date, pre_end date, exp_start date, exp_end date, alpha double",
    ).withColumn("alpha", alpha_or_default(F.col("alpha")))
    return panel, design
