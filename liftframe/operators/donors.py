"""Synthetic control with several donors: the test arm as a fitted mix of control markets.

The single-donor method uses the summed control arm with weight one.  Here every
control market is a donor: non-negative weights are fitted so that the weighted
donor series tracks the test arm over the pre-period, and the same weights give the
counterfactual in every later day.  The weights need not add up to one, since the
test arm may be the sum of several markets.

The donor series come from the daily (market, metric, day) roll-up joined to
the control assignments.  Each experiment's fit is a small constrained least
squares problem, solved in a grouped pandas function; a
group holds at most (control markets x days in the bounds) values, both bounded
by the fixed market table and the experiment's own bounds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTPUT_SCHEMA = "experiment_id bigint, date date, test double, synthetic double, n_donors int, converged boolean"


def fit_weights(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, bool]:
    """Non-negative weights minimising ``||x w - y||^2`` (rows are days, columns donors), and whether the fit ended.

    Active-set least squares: donors join one at a time, the one that helps most
    first, and leave when their weight would turn negative.
    """
    n = x.shape[1]
    weights, used = np.zeros(n), np.zeros(n, bool)
    tolerance = 1e-10 * max(1.0, float(np.abs(x).sum()), float(np.abs(y).sum()))
    for _ in range(10 * n + 10):
        slope = x.T @ (y - x @ weights)
        if used.all() or slope[~used].max(initial=-np.inf) <= tolerance:
            return weights, True
        used[np.flatnonzero(~used)[slope[~used].argmax()]] = True
        while True:
            trial = np.zeros(n)
            trial[used] = np.linalg.lstsq(x[:, used], y, rcond=None)[0]
            below = used & (trial <= 0)
            if not below.any():
                weights = trial
                break
            share = (weights[below] / np.maximum(weights[below] - trial[below], 1e-300)).min()
            weights = weights + share * (trial - weights)
            used &= weights > 1e-14 * max(1.0, weights.max())
            weights[~used] = 0
            if not used.any():
                break
    return weights, False


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    wide = pdf.pivot_table(index="date", columns="market_id", values="amount", aggfunc="sum", fill_value=0.0)
    days = pdf.drop_duplicates("date").set_index("date").reindex(wide.index)
    pre = days["in_pre"].fillna(False).to_numpy(bool)
    x = wide.to_numpy(float)
    y = days["test"].to_numpy(float)
    ok = pre & ~np.isnan(y)
    weights, converged = fit_weights(x[ok], y[ok])
    return pd.DataFrame(
        {
            "experiment_id": pdf["experiment_id"].iloc[0],
            "date": wide.index,
            "test": y,
            "synthetic": x @ weights,
            "n_donors": x.shape[1],
            "converged": converged,
        }
    )


def multi_donor_synthetic(donor_daily: DataFrame, target: DataFrame) -> DataFrame:
    """Per experiment and day: test, the fitted donor mix and the number of donors.

    ``donor_daily``: ``experiment_id, market_id, date, amount`` of control markets.
    ``target``: ``experiment_id, date, test, in_pre`` of complete panel days.
    """
    joined = donor_daily.join(target, ["experiment_id", "date"], "inner")
    return joined.groupBy("experiment_id").applyInPandas(_fit_group, OUTPUT_SCHEMA)
