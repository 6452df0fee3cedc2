import os

from pyspark.sql import functions as F

from liftframe.plans import market_reports, upload_reports

TABLES = ("metric_events", "geo_markets", "geo_experiments", "experiment_arms")


def test_a_job_reads_its_input_again(spark, data_root, tmp_path):
    spark.catalog.clearCache()  # what other tests keep
    source = os.path.join(data_root, "sf0.01")
    for factor in (1, 10):
        folder = str(tmp_path / "tables")
        for name in TABLES:
            table = spark.read.parquet(f"{source}/{name}.parquet")
            if name == "metric_events":
                table = table.withColumn("amount", F.col("amount") * factor)
            table.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
        gaps = {r.experiment_id: r.estimate for r in market_reports.synthetic_control(spark, folder).collect()}
        if factor == 1:
            first = gaps
    assert gaps.keys() == first.keys() and any(first.values())
    assert all(abs(gaps[k] - 10 * v) <= 1e-6 * max(1, abs(v)) for k, v in first.items())
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_summary_is_written_as_csv_and_read_back(spark, data_root):
    rows = upload_reports.report_summary_export(spark, os.path.join(data_root, "sf0.001")).collect()
    assert rows and all(r.significant in ("Yes", "No") and r.error is not None for r in rows)
    assert all(r.p_value == "N/A" or len(r.p_value.split(".")[1]) == 4 for r in rows)
