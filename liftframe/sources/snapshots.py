"""Tables that are replaced as a whole, and stay readable whenever a job stops.

Each write goes to a folder of its own below ``<path>/versions``.  Once all of it is
there, one row naming it is added to ``<path>/log``, and readers take the newest version
named there.  A job that stops earlier leaves the old table in place.  Old versions stay
until their owner deletes them.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_LOG = "written_at long, version string, columns string"


def write_snapshot(table: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table at ``path`` by these rows, and return it as written."""
    spark, version = table.sparkSession, uuid.uuid4().hex
    table.write.partitionBy(*partition_by).parquet(f"{path}/versions/{version}")
    entry = spark.createDataFrame([(time.time_ns(), version, table.schema.json())], _LOG)
    entry.coalesce(1).write.mode("append").parquet(f"{path}/log")
    return _read_version(spark, path, version, table.schema)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the table at ``path``."""
    newest = spark.read.schema(_LOG).parquet(f"{path}/log").orderBy(F.desc("written_at"), "version").first()
    return _read_version(spark, path, newest.version, StructType.fromJson(json.loads(newest.columns)))


def _read_version(spark: SparkSession, path: str, version: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{path}/versions/{version}").select(*schema.names)
