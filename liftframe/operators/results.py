"""Method selection, result assembly, errors and the report views over results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftframe.functions.estimates import METHOD_LABELS, METHOD_ORDER
from liftframe.operators.bayes import bayes_error_column, bayesian_frame
from liftframe.operators.estimators import did_frame, finish_intervals, ttest_frame
from liftframe.operators.resampling import REPLICATES, SEED, synthetic_control_frame

ANALYSIS_COLUMNS = [
    "method", "estimate", "p_value", "ci_lower", "ci_upper", "effect_size", "power",
    "significant", "pre_diff", "exp_diff", "error",
]


def selected_methods(methods: Column) -> Column:
    """Array of selected methods in output order.

    Selectors are lower-cased and split on spaces or commas; ``all`` means the four
    methods; unknown selectors are ignored and a method named twice runs once.
    """
    tokens = F.split(F.lower(F.coalesce(methods, F.lit(""))), "[\\s,]+")
    every = F.array_contains(tokens, "all")
    return F.filter(
        F.array(*[F.lit(m) for m in METHOD_ORDER]), lambda m: every | F.array_contains(tokens, m)
    )


def method_order_column(method: Column) -> Column:
    """1 to 4 in the fixed order did, synthetic, ttest, bayesian."""
    expr = F.lit(None).cast("int")
    for i, m in reversed(list(enumerate(METHOD_ORDER, start=1))):
        expr = F.when(method == m, F.lit(i)).otherwise(expr)
    return expr


def method_label_column(method: Column) -> Column:
    """The display name of a method."""
    return F.create_map(*[F.lit(x) for kv in METHOD_LABELS.items() for x in kv])[method]


def method_status(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and selected method: the error that keeps it from running, or null.

    Design failures (``status`` other than 'ok') apply to every selected method;
    an improper Bayesian fit applies to that method alone.  Needs ``methods`` (an
    array of selected methods) and ``status`` on the moments rows.
    """
    exploded = moments.select(*keys, "status", "n1", "p_c0", "p_t0", "p_c1", "p_t1", F.explode("methods").alias("method"))
    error = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col("method") == "bayesian", bayes_error_column())
    )
    return exploded.select(*keys, "method", error.alias("error"))


def analyze(
    flagged: DataFrame,
    moments: DataFrame,
    keys: Sequence[str],
    replicates: int = REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Run each selected method once per key and stack the results in the fixed order.

    ``moments`` carries ``status``, ``alpha`` and ``methods``.  Keys whose design
    fails get one row per selected method with null numbers, significant false and
    the status as error.  Each method's branch only sees keys that selected it.
    """
    ok = moments.filter(F.col("status") == "ok")

    def chosen(m: str) -> DataFrame:
        return ok.filter(F.array_contains("methods", m))

    frames = [
        did_frame(chosen("did"), keys),
        synthetic_control_frame(flagged, chosen("synthetic"), keys, replicates, seed),
        ttest_frame(chosen("ttest"), keys),
        bayesian_frame(chosen("bayesian"), keys),
    ]
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    done = finish_intervals(stacked)
    failed = moments.filter(F.col("status") != "ok").select(
        *keys, F.explode("methods").alias("method"), F.col("status").alias("error")
    )
    failed = failed.select(
        *keys,
        "method",
        *[F.lit(None).cast("double").alias(c) for c in ("estimate", "p_value", "ci_lower", "ci_upper", "effect_size", "power")],
        F.lit(False).alias("significant"),
        F.lit(None).cast("double").alias("pre_diff"),
        F.lit(None).cast("double").alias("exp_diff"),
        "error",
    )
    done = done.select(
        *keys,
        "method",
        "estimate", "p_value", "ci_lower", "ci_upper", "effect_size", "power", "significant",
        "pre_diff", "exp_diff",
        F.col("error").cast("string").alias("error"),
    )
    return done.unionByName(failed)


def with_method_order(results: DataFrame) -> DataFrame:
    """Add ``method_order`` and the display ``label``."""
    return results.withColumn("method_order", method_order_column(F.col("method"))).withColumn(
        "label", method_label_column(F.col("method"))
    )


def method_errors(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key and method pairs whose result carries an error, with the error text."""
    return results.filter(F.col("error").isNotNull()).select(*keys, "method", "error")


def interpretation_flags(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Plain-language flags for results without error: effect-size band, low power, interval covers zero."""
    d = F.abs(F.col("effect_size"))
    band = (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(d < 0.2, "negligible")
        .when(d < 0.5, "small")
        .when(d < 0.8, "medium")
        .otherwise("large")
    )
    covers = F.when(
        F.col("ci_lower").isNotNull() & F.col("ci_upper").isNotNull(),
        (F.col("ci_lower") <= 0) & (F.col("ci_upper") >= 0),
    )
    return results.filter(F.col("error").isNull()).select(
        *keys, "method", band.alias("size_band"), (F.col("power") < 0.8).alias("low_power"), covers.alias("covers_zero")
    )


def method_consensus(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key with error-free results: whether all, some or none of the methods were significant."""
    agg = results.filter(F.col("error").isNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_methods"),
        F.count_if(F.col("significant")).alias("n_significant"),
    )
    consensus = (
        F.when(F.col("n_significant") == F.col("n_methods"), "all")
        .when(F.col("n_significant") == 0, "none")
        .otherwise("some")
    )
    return agg.select(*keys, "n_methods", "n_significant", consensus.alias("consensus"))
