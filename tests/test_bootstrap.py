"""The bootstrap null distribution against a brute-force resampling of the same draws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from liftframe.operators.moments import period_moments
from liftframe.operators.panel import split_periods
from liftframe.operators.resampling import SEED, bootstrap_null

K = ["experiment"]
PRE = (dt.date(2025, 3, 1), dt.date(2025, 3, 6))
EXP = (dt.date(2025, 3, 7), dt.date(2025, 3, 10))


@pytest.fixture(scope="module")
def odd(spark):
    # Made-up series: a repeated date, a null key, fractional values and one key with a single pre-period day.
    rows = []
    for i, (c, t) in enumerate([(10.0, 12.5), (11.0, 11.0), (9.5, 13.25), (10.0, 10.125), (12.0, 15.0), (8.0, 7.5)]):
        rows.append(("a", PRE[0] + dt.timedelta(days=i), c, t))
    rows.append(("a", PRE[0], 10.0, 9.0))
    rows += [("a", EXP[0] + dt.timedelta(days=i), 10.0 + i, 12.0 + i) for i in range(4)]
    rows += [(None, PRE[0] + dt.timedelta(days=i), 5.0, 5.0 + i) for i in range(3)]
    rows += [(None, EXP[0] + dt.timedelta(days=i), 5.0, 6.0) for i in range(2)]
    rows += [("one", PRE[0], 1.0, 3.0), ("one", EXP[0], 1.0, 1.0)]
    rows += [("no-exp", PRE[0], 1.0, 3.0)]
    panel = spark.createDataFrame(rows, "experiment string, date date, control double, test double")
    keys = ["a", None, "one", "no-exp"]
    design = spark.createDataFrame(
        [(k, PRE[0], PRE[1], EXP[0], EXP[1], 0.05) for k in keys],
        "experiment string, pre_start date, pre_end date, exp_start date, exp_end date, alpha double",
    )
    flagged = split_periods(panel, design, K)
    return rows, flagged, period_moments(flagged, design, K)


def _brute_force(spark, rows, replicates):
    """Pre-period differences sorted by (date, control, test); each draw picks the hashed index."""
    out = {}
    for key in {r[0] for r in rows}:
        pre = sorted((d, c, t) for k, d, c, t in rows if k == key and PRE[0] <= d <= PRE[1])
        n1 = sum(1 for k, d, _, _ in rows if k == key and EXP[0] <= d <= EXP[1])
        if not pre or not n1:
            continue
        diffs = [t - c for _, c, t in pre]
        grid = spark.range(1, replicates + 1).select(
            F.lit(key).cast("string").alias("experiment"),
            F.col("id").cast("int").alias("replicate"),
            F.explode(F.sequence(F.lit(1), F.lit(n1))).alias("draw"),
        )
        idx = grid.select(
            "replicate",
            F.pmod(F.xxhash64(F.lit(SEED), "experiment", "replicate", "draw"), F.lit(len(diffs))).alias("i"),
        )
        sums = {}
        for r in idx.collect():
            sums[r.replicate] = sums.get(r.replicate, 0.0) + diffs[r.i]
        for rep, s in sums.items():
            out[(key, rep)] = (s / n1, diffs)
    return out


@pytest.mark.parametrize("block", [4096, 2])
def test_matches_brute_force(spark, odd, block):
    # Blocks of 2 cut both the series and the draws of a replicate into several rows.
    rows, flagged, moments = odd
    out = bootstrap_null(flagged, moments, K, replicates=50, block=block)
    got = {(r.experiment, r.replicate): r.effect for r in out.collect()}
    want = _brute_force(spark, rows, 50)
    assert set(got) == set(want)
    for k, (effect, _) in want.items():
        assert got[k] == pytest.approx(effect, abs=1e-12)


def test_mean_is_near_the_pre_period_mean(spark, odd):
    rows, flagged, moments = odd
    effects = [r.effect for r in bootstrap_null(flagged, moments, K).filter(F.col("experiment") == "a").collect()]
    diffs = [t - c for k, d, c, t in rows if k == "a" and PRE[0] <= d <= PRE[1]]
    mean = sum(diffs) / len(diffs)
    var = sum((x - mean) ** 2 for x in diffs) / len(diffs)
    se = (var / 4 / len(effects)) ** 0.5
    assert len(effects) == 1000
    assert abs(sum(effects) / len(effects) - mean) < 4 * se
