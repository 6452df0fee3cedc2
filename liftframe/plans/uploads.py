"""Uploaded CSV exports end to end: every file is one experiment keyed by its file name.

Per file: parse lines as CSV, resolve the arms from the header, parse dates and
values, drop incomplete rows, parse the period bounds typed on the upload, then
run the chosen methods exactly as for market experiments.  A failure of one file
never affects another: it becomes that file's error rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftframe.functions.parsing import parse_date_text
from liftframe.operators.moments import period_moments
from liftframe.operators.panel import alpha_or_default, split_periods
from liftframe.operators.results import analyze, method_status, selected_methods
from liftframe.operators.timeline import significance_runs, timeline
from liftframe.session import require_checkpoint_dir
from liftframe.sources.tables import read_table
from liftframe.sources.uploads import complete_rows, data_cells, resolve_columns

KEYS = ["file_name"]


def file_design(files: DataFrame, columns: DataFrame) -> DataFrame:
    """Design rows per uploaded file: parsed bounds, alpha, methods and the pre-data status."""
    bounds = {b: parse_date_text(F.col(b)).cast("timestamp_ntz").alias(b) for b in ("pre_start", "pre_end", "exp_start", "exp_end")}
    d = files.select(
        "file_name",
        *bounds.values(),
        alpha_or_default(F.col("alpha")).alias("alpha"),
        F.col("alpha").alias("raw_alpha"),
        selected_methods(F.col("methods")).alias("methods"),
    )
    d = d.join(columns.select("file_name", F.col("status").alias("column_status")), "file_name", "left")
    bad_bound = F.col("pre_start").isNull() | F.col("pre_end").isNull() | F.col("exp_start").isNull() | F.col("exp_end").isNull()
    bad_alpha = ~((F.col("alpha") > 0) & (F.col("alpha") < 1))
    pre_status = (
        F.when(bad_bound | bad_alpha, F.lit("invalid date"))
        .when(F.coalesce(F.col("column_status"), F.lit("missing column")) != "ok", F.lit("missing column"))
    )
    return d.withColumn("pre_status", pre_status).drop("column_status")


@dataclass
class UploadedReports:
    """The shared stages of the upload queries, built lazily from ``report_lines`` and ``report_files``.

    ``control`` and ``test`` name the arms in files that have none of the usual names.  In
    ``strict`` mode a data line without a readable date fails the job; otherwise it is dropped.

    Nothing is written unless a job asks for it with ``shared``.
    """

    lines: DataFrame
    files: DataFrame
    strict: bool = False
    control: str | None = None
    test: str | None = None
    _memo: dict = field(default_factory=dict)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, strict: bool = False) -> "UploadedReports":
        return cls(read_table(spark, folder, "report_lines"), read_table(spark, folder, "report_files"), strict)

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def shared(self) -> "UploadedReports":
        """Write the flagged series and the moments to the checkpoint folder, for jobs that read them several times."""
        require_checkpoint_dir(self.lines.sparkSession)
        self._memo["flagged"] = self.flagged.checkpoint()
        self._memo["moments"] = self.moments.checkpoint()
        return self

    @property
    def columns(self) -> DataFrame:
        return self._get("columns", lambda: resolve_columns(self.lines, self.control, self.test))

    @property
    def cells(self) -> DataFrame:
        return self._get("cells", lambda: data_cells(self.lines, self.columns))

    @property
    def complete(self) -> DataFrame:
        return self._get("complete", lambda: complete_rows(self.cells, self.strict).select("file_name", "date", "control", "test"))

    @property
    def design(self) -> DataFrame:
        return self._get("design", lambda: file_design(self.files, self.columns))

    @property
    def flagged(self) -> DataFrame:
        usable = self.design.filter(F.col("pre_status").isNull())
        return self._get("flagged", lambda: split_periods(self.complete, usable, KEYS))

    @property
    def moments(self) -> DataFrame:
        def build():
            m = period_moments(self.flagged, self.design, KEYS)
            status = (
                F.when(F.col("pre_status").isNotNull(), F.col("pre_status"))
                .when(F.col("n0") == 0, F.lit("empty pre-period"))
                .when(F.col("n1") == 0, F.lit("empty experiment period"))
                .otherwise(F.lit("ok"))
            )
            return m.withColumn("status", status)

        return self._get("moments", build)

    def validate_periods(self) -> DataFrame:
        """Per file whose header resolves and whose bounds parse: row counts and status."""
        bounds_ok = F.col("pre_start").isNotNull() & F.col("pre_end").isNotNull() & F.col("exp_start").isNotNull() & F.col("exp_end").isNotNull()
        cols_ok = self.columns.filter(F.col("status") == "ok").select("file_name")
        d = self.design.filter(bounds_ok).join(cols_ok, "file_name", "left_semi")
        flagged = split_periods(self.complete, d, KEYS)
        m = period_moments(flagged, d, KEYS)
        status = F.when(F.col("n0") == 0, "empty pre-period").when(F.col("n1") == 0, "empty experiment period").otherwise("ok")
        return m.select("file_name", F.col("n0").alias("n_pre"), F.col("n1").alias("n_exp"), status.alias("status"))

    @property
    def results(self) -> DataFrame:
        return self._get("results", lambda: analyze(self.flagged, self.moments, KEYS))

    @property
    def methods_ok(self) -> DataFrame:
        return self._get("methods_ok", lambda: method_status(self.moments, KEYS).filter(F.col("error").isNull()))

    @property
    def timeline(self) -> DataFrame:
        return self._get("timeline", lambda: timeline(self.flagged, KEYS, self.methods_ok))

    @property
    def runs(self) -> DataFrame:
        return self._get("runs", lambda: significance_runs(self.timeline, KEYS))
