"""Checks of the markets behind an experiment: which controls fit, which test markets stand out, which are disturbed.

``daily`` holds one summed amount per market, metric and day; ``assigned`` one arm per
experiment and market; ``experiments`` the metric and the four inclusive period bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MATCHES = 10


def _timeline(own: DataFrame) -> DataFrame:
    """Per market and day on which some period starts or has just ended, what its test runs have come to.

    ``stopped`` and ``begun`` count the runs that ended or started before the day, ``busy`` and
    ``crowded`` the days before it with at least one and at least two runs.
    """
    runs, none = F.col("runs").cast("long"), F.lit(0).cast("long")
    marks = F.array(*[
        F.struct(F.col(day).alias("day"), starts.alias("starts"), stops.alias("stops"))
        for day, starts, stops in (
            ("exp_start", runs, none), ("exp_stop", none, runs), ("pre_start", none, none), ("pre_stop", none, none)
        )
    ])
    days = own.select("market_id", F.inline(marks)).groupBy("market_id", "day").agg(F.sum("starts").alias("starts"), F.sum("stops").alias("stops"))
    order = Window.partitionBy("market_id").orderBy("day")
    so_far, before = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(Window.unboundedPreceding, -1)
    until_next = F.lead("day").over(order) - F.col("day")
    levels = days.select(
        "market_id", "day", "starts", until_next.alias("length"),
        F.sum("starts").over(so_far).alias("started"), F.sum("stops").over(so_far).alias("stopped"),
    )

    def days_with(least: int):
        length = F.when(F.col("started") - F.col("stopped") >= least, F.col("length")).otherwise(0)
        return F.coalesce(F.sum(length).over(before), F.lit(0))

    return levels.select(
        "market_id", "day", "stopped", (F.col("started") - F.col("starts")).alias("begun"),
        days_with(1).alias("busy"), days_with(2).alias("crowded"),
    )


def _runs_between(own: DataFrame) -> DataFrame:
    """Per market and stretch of days between two periods, the test runs that lie within it.

    Runs with the same days are counted first, so the work depends on the days and not on how many experiments share them.
    """
    gaps = own.select("market_id", "gap_start", "gap_stop").filter(F.col("gap_start") < F.col("gap_stop")).distinct()
    runs = own.filter("runs").groupBy("market_id", F.col("exp_start").alias("day"), "exp_stop").agg(F.count(F.lit(1)).alias("n"))
    days = gaps.withColumn("day", F.explode(F.sequence("gap_start", F.col("gap_stop") - 1)))
    within = days.join(runs, ["market_id", "day"]).filter(F.col("exp_stop") <= F.col("gap_stop"))
    return within.groupBy("market_id", "gap_start", "gap_stop").agg(F.sum("n").alias("n_between"))


def overlapping_tests(experiments: DataFrame, assigned: DataFrame) -> DataFrame:
    """Per experiment and market, its days on which other experiments ran their test there, and how many did.

    Experiments are not compared in pairs: each reads its counts off its market's timeline at the
    bounds of its periods, and leaves its own run out.  A ``stop`` is the day after a period's last.
    """
    bounds = experiments.select(
        "experiment_id",
        *[F.unix_date(f"{period}_start").alias(f"{period}_start") for period in ("pre", "exp")],
        *[(F.unix_date(f"{period}_end") + 1).alias(f"{period}_stop") for period in ("pre", "exp")],
    )
    pre, exp = (F.col(f"{period}_start") < F.col(f"{period}_stop") for period in ("pre", "exp"))
    own = assigned.join(bounds, "experiment_id").withColumns({
        "runs": (F.col("arm") == "test") & exp,
        "gap_start": F.when(pre & exp, F.least("pre_stop", "exp_stop")),
        "gap_stop": F.when(pre & exp, F.greatest("pre_start", "exp_start")),
    })
    timeline, read = _timeline(own), own.join(_runs_between(own), ["market_id", "gap_start", "gap_stop"], "left")
    for bound in ("pre_start", "pre_stop", "exp_start", "exp_stop"):
        then = timeline.select("market_id", F.col("day").alias(bound), F.struct("day", "stopped", "begun", "busy", "crowded").alias(f"at_{bound}"))
        read = read.join(then, ["market_id", bound])

    def days(kind: str, first, stop):
        return F.when(first["day"] < stop["day"], stop[kind] - first[kind]).otherwise(0)

    pre_at, exp_at = ([F.col(f"at_{period}_start"), F.col(f"at_{period}_stop")] for period in ("pre", "exp"))
    both = F.greatest(pre_at[0], exp_at[0]), F.least(pre_at[1], exp_at[1])
    runs = F.col("runs")
    first = F.least(F.when(pre, pre_at[0]), F.when(exp, exp_at[0]))
    stop = F.greatest(F.when(pre, pre_at[1]), F.when(exp, exp_at[1]))
    shared = F.when(runs & pre, days("busy", *both) - days("crowded", *both)).otherwise(0)
    found = read.select(
        "experiment_id", "market_id",
        (days("busy", *pre_at) - shared).alias("pre_days"),
        F.when(runs, days("crowded", *exp_at)).otherwise(days("busy", *exp_at)).alias("exp_days"),
        (stop["begun"] - first["stopped"] - runs.cast("long") - F.coalesce("n_between", F.lit(0))).alias("n_others"),
    )
    return assigned.join(found, ["experiment_id", "market_id"], "left").select(
        "experiment_id", "market_id", "arm", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("pre_days", "exp_days", "n_others")]
    )


def matching_markets(daily: DataFrame, experiments: DataFrame, assigned: DataFrame, matches: int = MATCHES) -> DataFrame:
    """Per experiment, the markets outside its test arm whose pre-period days correlate best with the test arm's.

    Every calendar day counts, days without events as 0.  The test arm's days are taken
    net of their mean, so a market's missing days add nothing to the covariance and only
    days with events are joined.  An experiment's days stay together in one partition, to which
    each day's amounts of all markets are sent, so a task holds sums for its own experiments only.
    """
    parts = int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    design = experiments.filter(F.col("pre_start") < F.col("pre_end")).select(
        "experiment_id", F.col("metric_name").alias("metric"), "pre_start", "pre_end",
        (F.datediff("pre_end", "pre_start") + 1).alias("n"),
    )
    tested = assigned.filter(F.col("arm") == "test").join(design, "experiment_id")
    sums = (
        daily.join(
            tested.withColumnRenamed("market_id", "own"),
            (F.col("market_id") == F.col("own")) & (F.col("metric_name") == F.col("metric"))
            & F.col("date").between(F.col("pre_start"), F.col("pre_end")),
        )
        .groupBy("experiment_id", "date")
        .agg(F.sum("amount").alias("total"))
    )
    every_day = design.withColumn("date", F.explode(F.sequence("pre_start", "pre_end")))
    series = every_day.join(sums, ["experiment_id", "date"], "left").withColumn("total", F.coalesce("total", F.lit(0)))
    whole = Window.partitionBy("experiment_id")
    arm = (
        series.repartition(parts, "experiment_id")
        .withColumn("_varies", F.min("total").over(whole) < F.max("total").over(whole))
        .filter("_varies")
        .withColumn("net", F.col("total").cast("double") - F.avg(F.col("total").cast("double")).over(whole))
        .withColumn("spread", F.sum(F.col("net") ** 2).over(whole))
        .select("experiment_id", F.col("metric").alias("metric_name"), "date", "n", "net", "spread")
    )
    amount, days = F.col("amount").cast("double"), F.col("days")
    by_day = daily.groupBy("metric_name", "date").agg(F.collect_list(F.struct("market_id", "amount")).alias("amounts"))
    stats = (
        arm.join(F.broadcast(by_day), ["metric_name", "date"])
        .select("experiment_id", "n", "spread", "net", F.inline("amounts"))
        .groupBy("experiment_id", "market_id", "n", "spread")
        .agg(
            F.count(F.lit(1)).alias("days"), F.min("amount").alias("low"), F.max("amount").alias("high"),
            F.avg(amount).alias("mean"), F.var_pop(amount).alias("var"), F.sum(amount * F.col("net")).alias("shared"),
        )
        .filter((F.col("low") < F.col("high")) | ((days < F.col("n")) & (F.col("low") != 0)))
    )
    own_spread = days * F.col("var") + F.col("mean") ** 2 * days * (F.col("n") - days) / F.col("n")
    tests, controls = (F.collect_set(F.when(F.col("arm") == arm, F.col("market_id"))).alias(f"{arm}s") for arm in ("test", "control"))
    ranked = (
        stats.join(assigned.groupBy("experiment_id").agg(tests, controls), "experiment_id")
        .filter(~F.array_contains("tests", F.col("market_id")))
        .withColumn("correlation", F.round(F.col("shared") / (F.sqrt(own_spread) * F.sqrt("spread")), 6))
        .withColumn("rank", F.row_number().over(whole.orderBy(F.desc("correlation"), "market_id")))
    )
    return ranked.filter(F.col("rank") <= matches).select(
        "experiment_id", "rank", "market_id", "correlation", F.array_contains("controls", F.col("market_id")).alias("is_control")
    )


def placebo_test(daily: DataFrame, experiments: DataFrame, assigned: DataFrame) -> DataFrame:
    """Per experiment and market, its lift over the other control markets, and how many untreated markets moved as much.

    ``placebo_p`` counts the market itself, so it is never 0; only test markets with a lift have one.
    """
    design = experiments.select(
        "experiment_id", F.col("metric_name").alias("metric"), "pre_start", "pre_end", "exp_start", "exp_end"
    )
    own = assigned.join(design, "experiment_id").withColumnRenamed("market_id", "own")

    def total(start: str, end: str):
        return F.sum(F.when(F.col("date").between(F.col(start), F.col(end)), F.col("amount")))

    sums = (
        daily.join(own, (F.col("market_id") == F.col("own")) & (F.col("metric_name") == F.col("metric")))
        .groupBy("experiment_id", "market_id")
        .agg(total("pre_start", "pre_end").alias("before"), total("exp_start", "exp_end").alias("after"))
    )
    markets = assigned.join(design.select("experiment_id"), "experiment_id").join(sums, ["experiment_id", "market_id"], "left")
    markets = markets.fillna(0, ["before", "after"])
    whole, control = Window.partitionBy("experiment_id"), F.col("arm") == "control"

    def donors(name: str):
        others = F.sum(F.when(control, F.col(name)).otherwise(0)).over(whole) - F.when(control, F.col(name)).otherwise(0)
        return others.cast("double")

    lifts = markets.select(
        "experiment_id", "market_id", "arm",
        F.col("before").cast("double").alias("before"), F.col("after").cast("double").alias("after"),
        donors("before").alias("donors_before"), donors("after").alias("donors_after"),
    )
    expected = F.col("donors_after") * F.col("before") / F.col("donors_before")
    usable = (F.col("before") > 0) & (F.col("donors_before") > 0) & (F.col("donors_after") > 0)
    lifts = lifts.withColumn("lift_pct", F.when(usable, F.round(100 * (F.col("after") - expected) / expected, 6)))
    placebo = control & F.col("lift_pct").isNotNull()
    as_large = F.count_if(placebo).over(whole.orderBy(F.abs("lift_pct").desc_nulls_last()))
    p = (1 + as_large) / (1 + F.count_if(placebo).over(whole))
    return lifts.select(
        "experiment_id", "market_id", "arm", "lift_pct",
        F.when((F.col("arm") == "test") & F.col("lift_pct").isNotNull(), p).alias("placebo_p"),
    )
