import pytest
from pyspark.sql import functions as F

from liftframe.sources.events import clean_rows, land_events, quarantined_rows
from liftframe.sources.snapshots import read_snapshot, write_snapshot


def test_a_stopped_write_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "table")
    first = spark.createDataFrame([(1, "a"), (2, None)], "n long, method string")
    assert sorted(write_snapshot(first, path, ["method"]).collect()) == sorted(first.collect())
    broken = first.withColumn("n", F.when(F.col("n") == 2, F.raise_error("stopped").cast("long")).otherwise(7))
    with pytest.raises(Exception, match="stopped"):
        write_snapshot(broken, path, ["method"])
    assert sorted(read_snapshot(spark, path).collect()) == sorted(first.collect())
    write_snapshot(first.limit(0), path, ["method"])
    assert read_snapshot(spark, path).columns == first.columns and read_snapshot(spark, path).count() == 0


def test_landed_events_replace_the_table(spark, tmp_path):
    made = [
        (1, "2024-01-01 10:00:00", "2024-01-01 11:00:00", 5, " Revenue", 2.0, "web"),
        (1, "2024-01-02 10:00:00", "2024-01-03 11:00:00", 5, "REVENUE", 3.0, "app"),
        (2, "2024-01-01 10:00:00", "2024-01-01 11:00:00", None, "orders", 1.0, None),
        (3, "2024-01-01 10:00:00", "2024-01-01 11:00:00", 5, "clicks", 1.0, None),
        (4, "2024-01-01 10:00:00", "2024-01-01 11:00:00", 5, "orders", float("nan"), None),
    ]
    names = ["event_id", "event_ts", "ingested_at", "market_id", "metric_name", "amount", "channel"]
    events = spark.createDataFrame(made, "event_id long, event_ts string, ingested_at string, market_id long, metric_name string, amount double, channel string")
    events = events.select(*[F.col(c).cast("timestamp_ntz") if c in ("event_ts", "ingested_at") else F.col(c) for c in names])
    markets = spark.createDataFrame([(5,)], "market_id long")
    for _ in range(2):
        clean = land_events(events, markets, str(tmp_path / "events"))
        assert [(r.event_id, str(r.event_day), r.metric_name, r.amount, r.channel) for r in clean.collect()] == [(1, "2024-01-02", "revenue", 3.0, "app")]
    table = read_snapshot(spark, str(tmp_path / "events"))
    assert clean_rows(table).count() == 1
    assert {r.event_id: r.reason for r in quarantined_rows(table).collect()} == {2: "market", 3: "metric", 4: "amount"}
