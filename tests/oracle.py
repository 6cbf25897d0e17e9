"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "headcount_daily",
    "attrition_monthly",
    "attrition_tenure",
    "recruiting_funnel",
    "saved_views",
    "cache_puts",
    "page_requests",
    "column_policies",
    "view_refreshes",
    "employment_events",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize() if v == v else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def _close(x_rows, y_rows) -> bool:
    """Equal as multisets when doubles may differ in their last bits: rows are matched on their
    other values and their doubles compared with a relative tolerance."""

    def split(row):
        key = tuple("<double>" if isinstance(v, float) else _norm(v) for v in row)
        return key, tuple(v for v in row if isinstance(v, float))

    def grouped(rows):
        out = collections.defaultdict(list)
        for r in rows:
            k, f = split(r)
            out[k].append(f)
        return out

    gx, gy = grouped(x_rows), grouped(y_rows)
    if gx.keys() != gy.keys():
        return False
    for k in gx:
        xs, ys = sorted(gx[k]), sorted(gy[k])
        if len(xs) != len(ys):
            return False
        for fx, fy in zip(xs, ys):
            if not all(math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-9) for p, q in zip(fx, fy)):
                return False
    return True


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, tables_dir: str, sql: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    a, b = normalized(s_rows), normalized(d_rows)
    if collections.Counter(a) != collections.Counter(b) and not _close(s_rows, d_rows):
        only_spark = [r for r in a if r not in b][:5]
        only_sql = [r for r in b if r not in a][:5]
        raise AssertionError(
            f"{len(a)} Spark rows vs {len(b)} SQL rows\nonly in Spark: {only_spark}\nonly in SQL: {only_sql}"
        )
