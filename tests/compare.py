"""Comparison of a Spark result with DuckDB's result for the same SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["sales_feed", "object_arrivals", "job_runs", "app_logs", "till_receipts"]


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(v):
    """A comparable text form: floats to 9 significant digits, decimals normalised."""
    if v is None:
        return "<null>"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return f"{v:.9g}"
    if isinstance(v, decimal.Decimal):
        return f"{float(v):.9g}" if v == v else "nan"
    if isinstance(v, int):
        return f"{float(v):.9g}" if abs(v) >= 10**15 else str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return repr(v)


def assert_same(df, root: str, sql: str) -> None:
    cols, expected = duck_rows(root, sql)
    actual = df.collect()
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    got = sorted(tuple(canon(x) for x in r) for r in actual)
    want = sorted(tuple(canon(x) for x in r) for r in expected)
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}"
        )
