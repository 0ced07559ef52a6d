"""Helpers shared by the tests: DuckDB views and multiset comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "meter_readings", "unit_metadata", "daily_reports", "renew_forecasts", "voltage_readings",
    "nodal_prices", "zonal_demand", "zonal_prices", "exclusion_periods", "report_publications",
    "station_snapshots",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):.4f}"))
        else:
            out.append((1, repr(v)))
    return out


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.collect()]


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in res.fetchall()]


def assert_same_rows(actual, expected, label=""):
    """Multiset equality of row tuples, floats within a relative 1e-6."""
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)), f"{label}: row {i}: {x} != {y}"
