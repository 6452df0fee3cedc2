"""Helpers to compare a Spark job with reference SQL run by DuckDB over the same Parquet tables."""

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "geo_markets", "metric_events", "geo_experiments", "experiment_arms", "report_files", "report_lines",
    "events", "customer", "orders", "nation",
)


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, v if not isinstance(v, float) else round(v, 6)) for v in row)


def assert_same_rows(spark_rows, ref_rows, rel=1e-7, abs_=1e-6):
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_sort_key)
    b = sorted([tuple(_norm(v) for v in r) for r in ref_rows], key=_sort_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, w in zip(x, y):
            if isinstance(u, float) or isinstance(w, float):
                assert u is not None and w is not None, (x, y)
                assert math.isclose(u, w, rel_tol=rel, abs_tol=abs_), (x, y)
            elif isinstance(u, dt.datetime) and isinstance(w, dt.datetime):
                assert u.replace(tzinfo=None) == w.replace(tzinfo=None), (x, y)
            else:
                assert u == w, (x, y)
