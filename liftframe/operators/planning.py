"""How long an experiment must run, and the smallest effect its days can show."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftframe.functions.dist import attach_normal_quantile, normal_quantile, with_observed_power
from liftframe.functions.estimates import did_parts
from liftframe.operators.moments import moment_columns

WANTED_POWER = 0.8
# A difference below this share of the arms' levels is rounding, not an effect.
ROUNDING = 1e-12


def power_planning(moments: DataFrame, keys: Sequence[str], wanted: float = WANTED_POWER) -> DataFrame:
    """Per key with both periods non-empty: days per period that reach the wanted power, and the detectable effect.

    Power is that of :func:`with_observed_power` on the difference-in-differences effect
    size.  ``days_needed`` is null without an effect; ``detectable_effect`` is null where
    the pre-period does not vary.
    """
    m = moment_columns()
    did = did_parts(m)
    size = sum((F.abs(m[name]) for name in ("m_c0", "m_t0", "m_c1", "m_t1")), F.lit(0.0))
    df = moments.filter((F.col("n0") > 0) & (F.col("n1") > 0)).select(
        *keys,
        "alpha",
        F.least("n0", "n1").alias("n_days"),
        did["effect_size"].alias("effect_size"),
        (F.abs(did["estimate"]) > size * ROUNDING).alias("_moved"),
        F.sqrt((m["s_c0"] + m["s_t0"]) / 2).alias("_sd"),
        F.col("m_t0").alias("_level"),
    )
    df = with_observed_power(attach_normal_quantile(df, "alpha", "_z"), "effect_size", F.col("n_days"), "_z")
    reach = F.col("_z") + normal_quantile(F.lit(wanted))
    days = F.pow(reach / F.abs(F.nullif(F.col("effect_size"), F.lit(0.0))), 2)
    countable = F.col("_moved") & (days < float(2**63))
    effect = F.when(F.col("_sd") > 0, reach / F.sqrt("n_days") * F.col("_sd"))
    return (
        df.withColumn("days_needed", F.when(countable, F.greatest(F.ceil(days), F.lit(1))))
        .withColumn(
            "extra_days",
            F.when(F.col("days_needed").isNotNull(), F.greatest(F.col("days_needed") - F.col("n_days"), F.lit(0).cast("long"))),
        )
        .withColumn("detectable_effect", effect)
        .withColumn("detectable_lift_pct", F.when(F.col("_level") > 0, 100 * effect / F.col("_level")))
        .select(
            *keys, "n_days", "effect_size", "power", "days_needed", "extra_days", "detectable_effect", "detectable_lift_pct"
        )
    )
