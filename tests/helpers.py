"""Comparison helpers: Spark results against DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["export_file", "revenue_line", "unit_sale_line", "damage_line", "traffic_line"]


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def sql_rows(con, sql):
    res = con.execute(sql)
    return [d[0] for d in res.description], sorted((tuple(norm(x) for x in r) for r in res.fetchall()), key=_key)


def assert_same(df, con, sql):
    cols, expected = sql_rows(con, sql)
    assert df.columns == cols
    got = rows_of(df)
    if got != expected:
        have, want = set(got), set(expected)
        missing = [r for r in expected if r not in have][:3]
        extra = [r for r in got if r not in want][:3]
        raise AssertionError(f"{len(got)} rows, expected {len(expected)}; missing {missing} extra {extra}")
