import numpy as np
from pyspark.sql import functions as F

from liftframe.operators.donors import fit_weights, multi_donor_synthetic
from liftframe.operators.moments import steady_avg


def test_an_exact_mix_of_donors_is_found():
    x = np.random.default_rng(3).uniform(1, 9, (40, 5))
    want = np.array([0.0, 2.5, 0.7, 0.0, 1.3])  # more than one test market: the sum is above one
    weights, converged = fit_weights(x, x @ want)
    assert converged and np.allclose(weights, want, atol=1e-8)


def test_no_days_and_zero_donors():
    assert fit_weights(np.zeros((0, 2)), np.zeros(0))[1]
    weights, converged = fit_weights(np.zeros((4, 2)), np.ones(4))
    assert converged and (weights == 0).all()


def test_counterfactual_follows_the_test_arm_before_the_change(spark):
    days = [f"2024-01-{d:02d}" for d in range(1, 11)]
    donors = [(1, m, day, float((i * m) % 7 + m)) for i, day in enumerate(days) for m in (1, 2, 3)]
    test = {day: sum(a * w for (_, m, d, a) in donors if d == day for w in [(0, 2.0, 1.0, 0.5)[m]]) for day in days}
    target = [(1, day, test[day] + (5.0 if i >= 7 else 0.0), i < 7) for i, day in enumerate(days)]
    got = multi_donor_synthetic(
        spark.createDataFrame(donors, "experiment_id long, market_id long, date string, amount double").withColumn("date", F.to_date("date")),
        spark.createDataFrame(target, "experiment_id long, date string, test double, in_pre boolean").withColumn("date", F.to_date("date")),
    ).collect()
    assert len(got) == 10 and all(r.converged and abs(r.synthetic - test[str(r.date)]) < 1e-6 for r in got)


def test_means_of_very_large_and_very_small_values(spark):
    df = spark.createDataFrame([("a", 1e30), ("a", 3e30), ("b", 1e-10), ("b", 3e-10), ("c", 0.1), ("c", 0.1), ("c", 0.1)], "k string, x double")
    got = {r.k: r.m for r in df.groupBy("k").agg(steady_avg(F.col("x")).alias("m")).collect()}
    assert got["a"] == 2e30 and abs(got["b"] - 2e-10) < 1e-24 and got["c"] == 0.1
