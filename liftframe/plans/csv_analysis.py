"""Analyse a folder of CSV exports in one call, for dates, methods and alpha that hold for all files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftframe.operators.results import ANALYSIS_COLUMNS
from liftframe.plans.uploads import KEYS, UploadedReports
from liftframe.sources.csv_folder import kept_csv_lines
from liftframe.sources.snapshots import write_snapshot
from liftframe.sources.uploads import parsed_lines


def analyze_csv_folder(
    spark: SparkSession,
    folder: str,
    results_path: str,
    pre_period: tuple[str, str],
    experiment_period: tuple[str, str],
    methods: str = "all",
    alpha: float = 0.05,
    control: str | None = None,
    test: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the results of every file below ``folder`` as the table ``results_path``, and return it.

    Periods are inclusive bounds as an analyst types them, such as ``7/1/25``.  ``control``
    and ``test`` name the arms in files that have none of the usual names.  There is one row
    per file and method.  ``status`` is 'invalid date' if a bound or alpha can't be used,
    'missing column', 'empty pre-period', 'empty experiment period' or 'ok'; numbers are null
    unless it is 'ok'.  ``n_bad_dates`` counts the lines that are dropped because their date
    can't be read; in ``strict`` mode such a line fails the job.
    """
    lines = kept_csv_lines(spark, folder)
    bounds = dict(zip(("pre_start", "pre_end", "exp_start", "exp_end"), (*pre_period, *experiment_period)))
    files = lines.filter(F.col("line_no") == 1).select(
        "file_name",
        *[F.lit(value).alias(name) for name, value in bounds.items()],
        F.lit(float(alpha)).alias("alpha"),
        F.lit(methods).alias("methods"),
    )
    reports = UploadedReports(lines, files, strict=strict, control=control, test=test).shared()
    status = reports.moments.select("file_name", "status")
    unread = (
        parsed_lines(reports.cells)
        .groupBy("file_name")
        .agg(F.count_if(F.col("date").isNull() & (F.trim("line") != "")).alias("n_bad_dates"))
    )
    found = reports.columns.filter(F.col("status") == "ok").select("file_name").join(unread, KEYS, "left")
    found = found.withColumn("n_bad_dates", F.coalesce("n_bad_dates", F.lit(0)))
    told = reports.results.join(status, KEYS).join(found, KEYS, "left")
    columns = [c for c in ANALYSIS_COLUMNS if c not in ("method", "error")]
    error = F.when(F.col("status") == "ok", F.col("error")).alias("error")
    return write_snapshot(told.select("file_name", "method", "status", "n_bad_dates", *columns, error), results_path)
