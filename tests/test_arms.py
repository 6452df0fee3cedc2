"""Arm resolution against a brute-force reading of the rule on made-up assignment rows."""

import datetime as dt

from liftframe.sources.arms import resolve_arms

T0 = dt.datetime(2025, 1, 1, 9, 0)


def _brute_force(rows):
    norm = {"control": "control", "control group": "control", "test": "test", "test group": "test"}
    groups = {}
    for exp, market, label, at in rows:
        arm = norm.get((label or "").strip().lower())
        if arm is not None:
            groups.setdefault((exp, market), []).append((at, arm))
    out = {}
    for key, items in groups.items():
        timed = [i for i in items if i[0] is not None]
        if not timed:
            continue
        latest = max(at for at, _ in timed)
        arms = {arm for at, arm in timed if at == latest}
        if len(arms) == 1:
            out[key] = arms.pop()
    return out


def test_matches_brute_force(spark):
    h = dt.timedelta(hours=1)
    # Made-up assignments: relabels, a tie that disagrees, a tie that agrees, unknown and null labels, copies.
    rows = [
        (1, 10, "Control", T0), (1, 10, "test", T0 + h),
        (1, 11, " TEST GROUP ", T0), (1, 11, "control", T0 - h),
        (1, 12, "test", T0), (1, 12, "control", T0),
        (1, 13, "test", T0), (1, 13, "test group", T0), (1, 13, "holdout", T0 + h),
        (1, 14, None, T0), (1, 14, "other", T0),
        (2, 10, "control", T0), (2, 10, "control", T0), (2, 10, "control", T0 - h),
        (2, 15, "control group", T0 + 2 * h), (2, 15, "test", T0 + h), (2, 15, "test", T0 + 2 * h),
    ]
    df = spark.createDataFrame(rows, "experiment_id bigint, market_id bigint, arm string, assigned_at timestamp_ntz")
    got = {(r.experiment_id, r.market_id): r.arm for r in resolve_arms(df).collect()}
    assert got == _brute_force(rows)
    assert got == {(1, 10): "test", (1, 11): "test", (1, 13): "test", (2, 10): "control"}
