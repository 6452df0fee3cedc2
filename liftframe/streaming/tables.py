"""Tables whose rows are replaced per key, for results kept current as data arrives.

Without a table format that supports MERGE, a keyed upsert rewrites the
partitions that hold the keys.  Keys are spread over a fixed number of hash
buckets; a write reads the touched buckets, drops the rows of the replaced keys,
adds the new rows, checkpoints the result (cutting its lineage to the files it
is about to overwrite) and replaces just those bucket partitions.  Each touched
bucket also receives one marker row with a null key, so a bucket whose rows all
disappear is still replaced; :func:`read_keyed` drops the markers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftframe.streaming.state import path_exists, write_partitions

BUCKETS = 64


def bucket_of(key: str, buckets: int = BUCKETS):
    """Hash bucket of a key column."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def read_keyed(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The table's rows without markers and without the bucket column."""
    return spark.read.parquet(path).filter(F.col(key).isNotNull()).drop("_bucket")


def replace_keys(spark: SparkSession, path: str, new_rows: DataFrame, keys: DataFrame, key: str) -> None:
    """Replace every row of the given keys by ``new_rows`` (which may hold fewer or no rows per key)."""
    keys = keys.select(key).distinct().withColumn("_bucket", bucket_of(key)).checkpoint()
    if keys.isEmpty():
        return
    new = new_rows.withColumn("_bucket", bucket_of(key))
    touched = keys.select("_bucket").distinct()
    markers = touched.select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in new_rows.schema.fields], "_bucket"
    )
    combined = new.unionByName(markers)
    if path_exists(spark, path):
        stored = spark.read.schema(combined.schema).parquet(path)
        old = stored.join(F.broadcast(touched), "_bucket", "left_semi")
        old = old.filter(F.col(key).isNotNull()).join(keys.select(key), key, "left_anti")
        combined = combined.unionByName(old.select(*combined.columns))
    write_partitions(combined.hint("rebalance", "_bucket").checkpoint(), path, "_bucket")
