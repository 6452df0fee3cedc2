"""Upload jobs: each takes a session and a dataset folder and returns one table.

Every uploaded CSV export is one experiment keyed by its file name; the jobs
share :class:`UploadedReports`.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftframe.functions.formatting import fixed4, signed_pct, yes_no
from liftframe.operators import lift as lift_ops
from liftframe.operators import results as res
from liftframe.operators import timeline as tl_ops
from liftframe.plans.sinks import output_root
from liftframe.plans.uploads import KEYS, UploadedReports
from liftframe.session import state_path
from liftframe.sources import uploads as up
from liftframe.sources.snapshots import write_snapshot

STATS = ["estimate", "p_value", "ci_lower", "ci_upper", "effect_size", "power"]


def _ur(spark: SparkSession, folder: str) -> UploadedReports:
    return UploadedReports.from_folder(spark, folder)


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of every data line under its file's own header."""
    return up.csv_scan(_ur(spark, folder).lines)


def resolve_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Date, control and test positions per file, or the missing-column status."""
    return _ur(spark, folder).columns.select("file_name", "date_pos", "control_pos", "test_pos", "status")


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Date cells parsed by the slash rule with its two-digit-year rule."""
    return up.normalize_dates(_ur(spark, folder).cells)


def normalize_mixed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Date cells parsed by the slash rule or the list of other formats."""
    return up.normalize_mixed_dates(_ur(spark, folder).cells)


def coerce_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Control and test cells as numbers, junk as null."""
    return up.coerce_metrics(_ur(spark, folder).cells)


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Upload rows with a date, a control and a test value."""
    return up.complete_rows(_ur(spark, folder).cells)


def validate_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Complete-row counts per period and whether analysis may proceed."""
    return _ur(spark, folder).validate_periods()


def report_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line the cleaning drops, with the reason."""
    return up.line_quarantine(_ur(spark, folder).cells)


def report_file_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Write the results, or the failure, of every uploaded file and selected method.

    The data lines that cleaning drops are written beside them, with the reason.
    """
    reports, root = _ur(spark, folder).shared(), output_root(spark)
    write_snapshot(up.line_quarantine(reports.cells), os.path.join(root, "report_line_quarantine"))
    results = reports.results.select("file_name", *res.ANALYSIS_COLUMNS)
    return write_snapshot(results, os.path.join(root, "report_file_analysis"), ["method"])


def report_file_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Day-by-day table per file and successful method."""
    return _ur(spark, folder).timeline.select("file_name", *tl_ops.TIMELINE_COLUMNS)


def timeline(spark: SparkSession, folder: str) -> DataFrame:
    """The complete per-method, per-row table behind each chart of an upload."""
    return report_file_timeline(spark, folder)


def significance_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Maximal runs of significant rows per file and method."""
    return _ur(spark, folder).runs


def summary_strings(results: DataFrame, lifts: DataFrame, keys) -> DataFrame:
    """Display strings of results joined with their percent-lift interval."""
    df = results.join(lifts, [*keys, "method"], "left")
    return df.select(
        *keys,
        "method",
        fixed4(F.col("estimate")).alias("estimate"),
        fixed4(F.col("p_value")).alias("p_value"),
        fixed4(F.col("ci_lower")).alias("ci_lower"),
        fixed4(F.col("ci_upper")).alias("ci_upper"),
        signed_pct(F.col("lift_low")).alias("lift_low"),
        signed_pct(F.col("lift_high")).alias("lift_high"),
        fixed4(F.col("effect_size")).alias("effect_size"),
        fixed4(F.col("power")).alias("power"),
        yes_no(F.col("significant")).alias("significant"),
        F.coalesce(F.col("error"), F.lit("")).alias("error"),
    )


def report_summary_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write printable summary strings per file and method as CSV files, and return the rows read back."""
    ur = _ur(spark, folder)
    lifts = lift_ops.lift_interval(ur.results, ur.moments, KEYS)
    return write_summary_csv(summary_strings(ur.results, lifts, KEYS), state_path(spark, f"summary-{uuid.uuid4().hex}"))


def write_summary_csv(summary: DataFrame, path: str) -> DataFrame:
    """Write the summary strings as CSV files with a header in a new folder, and read them back."""
    options = {"header": "true", "quoteAll": "true", "escape": '"', "nullValue": "\\N", "emptyValue": "", "multiLine": "true"}
    summary.write.options(**options).csv(path)
    return summary.sparkSession.read.schema(summary.schema).options(**options).csv(path)
