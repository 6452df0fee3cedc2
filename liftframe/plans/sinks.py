"""Persisting results, timelines and runs as tables in place of console text and chart pages."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftframe.plans.markets import MarketExperiments
from liftframe.operators.timeline import significance_runs
from liftframe.session import require_checkpoint_dir
from liftframe.sources.snapshots import write_snapshot

OUTPUT_CONF = "spark.liftframe.output.dir"


def output_root(spark: SparkSession) -> str:
    """Where job tables go: ``spark.liftframe.output.dir``, else a folder below the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    return configured or os.path.join(require_checkpoint_dir(spark), "liftframe-tables")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table and method."""
    counts = [t.groupBy("method").agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "method", "n_rows") for name, t in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def write_market_tables(me: MarketExperiments, root: str, keys=("experiment_id",)) -> DataFrame:
    """Write results, timeline and runs; the runs are derived from the written timeline."""
    me.shared()
    tables = {"market_experiment_analysis": me.results, "market_experiment_timeline": me.timeline}
    written = {name: write_snapshot(table, os.path.join(root, name), ["method"]) for name, table in tables.items()}
    runs = significance_runs(written["market_experiment_timeline"], list(keys))
    name = "market_significance_runs"
    return row_counts(written | {name: write_snapshot(runs, os.path.join(root, name), ["method"])})


def write_results(spark: SparkSession, folder: str) -> DataFrame:
    """Persist the three market tables and report rows written per table and method."""
    return write_market_tables(MarketExperiments.from_folder(spark, folder), output_root(spark))
