"""Which experiments a batch of events concerns."""

import datetime as dt
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from liftframe.plans.markets import build_panel
from liftframe.sources.events import clean_events
from liftframe.streaming.state import EventState
from liftframe.streaming.tables import read_keyed, replace_keys

DAY = dt.date(2025, 3, 1)
EVENTS = (
    "event_id bigint, event_ts timestamp_ntz, ingested_at timestamp_ntz, market_id bigint, "
    "metric_name string, amount double, channel string"
)


def _event(event_id, market, amount, hour, metric="revenue", day=1):
    return event_id, dt.datetime(2025, 3, day, 8), dt.datetime(2025, 3, 1, hour), market, metric, amount, "web"


def test_only_experiments_of_the_new_events(spark):
    markets = spark.createDataFrame([(m,) for m in (1, 2, 3)], "market_id bigint")
    experiments = spark.createDataFrame(
        [(e, metric, DAY, DAY, DAY, DAY) for e, metric in ((10, "revenue"), (20, "revenue"), (30, "orders"))],
        "experiment_id bigint, metric_name string, pre_start date, pre_end date, exp_start date, exp_end date",
    )
    arms = spark.createDataFrame(
        [(e, m, arm, dt.datetime(2025, 1, 1)) for e, m, arm in ((10, 1, "test"), (20, 2, "test"), (30, 1, "test"))],
        "experiment_id bigint, market_id bigint, arm string, assigned_at timestamp_ntz",
    )
    state = EventState(spark, tempfile.mkdtemp(prefix="state-", dir="/tmp"), markets, experiments, arms)

    def concerned(epoch, *events):
        return sorted(r.experiment_id for r in state.apply(spark.createDataFrame(events, EVENTS), epoch).collect())

    assert concerned(0, _event(1, 1, 5.0, 9), _event(2, 2, 7.0, 10), _event(3, 1, 1.0, 9, "orders")) == [10, 20, 30]
    assert concerned(1, _event(4, 1, 1.0, 11, " Revenue")) == [10]
    # A correction that moves an event to another market concerns both, also when its batch is replayed.
    correction = _event(1, 2, 5.0, 12)
    assert concerned(2, correction) == [10, 20]
    assert concerned(2, correction) == [10, 20]
    assert state.last_ingested() == dt.datetime(2025, 3, 1, 12)
    assert {r.experiment_id: r.test for r in state.panel().collect()} == {10: 1.0, 20: 12.0, 30: 1.0}
    # A day has one file in each table, not one for each task that merged some of its events.
    assert [len(list(Path(path).glob("*/*.parquet"))) for path in (state.events_path, state.panel_path)] == [1, 1]


def test_a_correction_moves_an_event_to_another_day(spark):
    markets = spark.createDataFrame([(1,), (2,)], "market_id bigint")
    last = dt.date(2025, 3, 9)
    experiments = spark.createDataFrame(
        [(10, "revenue", DAY, DAY, DAY, last), (20, "revenue", DAY, DAY, DAY, DAY)],
        "experiment_id bigint, metric_name string, pre_start date, pre_end date, exp_start date, exp_end date",
    )
    arms = spark.createDataFrame(
        [(e, m, arm, dt.datetime(2025, 1, 1)) for e in (10, 20) for m, arm in ((1, "test"), (2, "control"))],
        "experiment_id bigint, market_id bigint, arm string, assigned_at timestamp_ntz",
    )
    state = EventState(spark, tempfile.mkdtemp(prefix="state-", dir="/tmp"), markets, experiments, arms)
    seen = []

    def apply(epoch, *events):
        seen.extend(events)
        return sorted(r.experiment_id for r in state.apply(spark.createDataFrame(events, EVENTS), epoch).collect())

    def check():
        """The panel equals one built from all events at once."""
        whole = build_panel(clean_events(spark.createDataFrame(seen, EVENTS), markets), experiments, arms)
        columns = ["experiment_id", "date", "control", "test"]
        rows = sorted(state.panel().select(columns).collect(), key=str)
        assert rows == sorted(whole.select(columns).collect(), key=str)
        return {(r.experiment_id, r.date.day): r.test for r in rows}

    apply(0, _event(1, 1, 5.0, 9), _event(2, 2, 3.0, 9), _event(3, 2, 4.0, 9, day=3))
    assert check()[10, 1] == 5.0
    # The old day concerns an experiment that does not reach the new one.
    assert apply(1, _event(1, 1, 5.0, 10, day=3)) == [10, 20]
    assert apply(1, _event(1, 1, 5.0, 10, day=3)) == [10, 20]
    found = check()
    assert found[10, 3] == 5.0 and found.get((10, 1)) is None
    # An older version that arrives late changes nothing; a day may lose its last event.
    apply(2, _event(1, 1, 9.0, 8, day=2))
    apply(3, _event(2, 2, 3.0, 11, day=4))
    assert all(day != 1 for _, day in check())
    assert state.current_events().count() == 3


def test_a_replaced_bucket_has_one_file(spark, tmp_path):
    table = str(tmp_path / "table")
    for value in (1, 2):
        rows = spark.range(0, 2000, value, 8).select("id", F.lit(value).alias("value"))
        replace_keys(spark, table, rows, rows, "id")
        assert {len(list(bucket.glob("*.parquet"))) for bucket in Path(table).glob("_bucket=*")} == {1}
    assert read_keyed(spark, table, "id").filter("id % 2 = 1").agg(F.max("value")).first()[0] == 1
