"""Compare a Spark result with a DuckDB result as (optionally ordered) row multisets."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

RAW = [
    "municipalities", "municipal_stats", "name_aliases", "population_census", "etl_runs", "school_enrolment",
    "property_sales", "building_permits", "parcel_dwellings", "buildings", "housing_projects",
]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in RAW:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, tol=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, spark_cols, duck_cols, duck_rows, ordered=False):
    assert list(spark_cols) == list(duck_cols), (spark_cols, duck_cols)
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), (len(left), len(right))
    if not ordered:
        left, right = sorted(left, key=_key), sorted(right, key=_key)
    for a, b in zip(left, right):
        assert all(_close(x, y) for x, y in zip(a, b)), (a, b)
