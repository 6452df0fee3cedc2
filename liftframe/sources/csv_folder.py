"""Reading a folder of CSV exports as lines, and loading it as one table of daily series."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftframe.session import state_path
from liftframe.sources.uploads import complete_rows, data_cells, resolve_columns


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all files below ``folder``: ``file_name``, ``line_no`` and ``line``.

    Long files are read in parts, so only line 1, the header, has its true number; the
    others ascend from 2 with gaps.  A file is named by its ``file_name=`` folder if it
    lies in one, else by its own name.  Unix and Windows line ends are read alike, and a
    byte order mark, which spreadsheets write, is no part of the header.
    """
    reader = spark.read.option("lineSep", "\n")
    # Spark gives the name percent-encoded; a plus sign stands for itself there.
    text, name = reader.text(folder), F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    if "file_name" in text.columns:
        name = F.col("file_name")
        if dict(text.dtypes)["file_name"] != "string":  # a stated type keeps names that look like numbers or dates
            text = reader.schema("value string, file_name string").text(folder)
    lines = text.select(
        name.alias("file_name"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
        (F.col("_metadata.file_block_start") == 0).alias("opens"),
        (F.monotonically_increasing_id() + 2).alias("number"),
    )
    # The part that opens a file lies in one task, where numbers ascend.
    headers = lines.filter("opens").groupBy("file_name").agg(F.min("number").alias("first"))
    is_header = F.col("number") == F.col("first")
    return lines.join(headers, "file_name").select(
        "file_name",
        F.when(is_header, 1).otherwise(F.col("number")).alias("line_no"),
        F.when(is_header, F.regexp_replace("line", "^\ufeff", "")).otherwise(F.col("line")).alias("line"),
    )


def kept_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of :func:`read_csv_lines`, kept as one table in the checkpoint folder, for jobs that use them several times.

    A folder may hold very many short files, which take far longer to open than to read.
    """
    path, lines = state_path(spark, f"csv-lines-{uuid.uuid4().hex}"), read_csv_lines(spark, folder)
    lines.write.parquet(path)
    return spark.read.schema(lines.schema).parquet(path)


def load_csv_folder(
    spark: SparkSession, folder: str, series_path: str, control: str | None = None, test: str | None = None
) -> DataFrame:
    """Write the complete lines of all files as one table to the new folder ``series_path``; return a log row per file.

    ``control`` and ``test`` name the arms in files that have none of the usual names.  A
    file without an arm or without a complete line is logged and gives no series.
    """
    lines = kept_csv_lines(spark, folder)
    columns = resolve_columns(lines, control, test)
    complete_rows(data_cells(lines, columns)).select("file_name", "date", "control", "test").write.parquet(series_path)
    series = spark.read.parquet(series_path).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("date").cast("date").alias("first_date"),
        F.max("date").cast("date").alias("last_date"),
        F.sum("control").alias("control_total"),
        F.sum("test").alias("test_total"),
    )
    filled = lines.groupBy("file_name").agg(F.count_if((F.col("line_no") > 1) & (F.trim("line") != "")).alias("n_lines"))
    log = filled.join(columns.select("file_name", "status"), "file_name").join(series, "file_name", "left")
    return log.select(
        "file_name",
        F.when(F.col("status") != "ok", F.col("status")).when(F.col("n_rows").isNull(), "no rows").otherwise("ok").alias("status"),
        "n_lines",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        "first_date", "last_date", "control_total", "test_total",
    )
