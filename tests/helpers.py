"""Comparison helpers: Spark results against DuckDB SQL over the same tables."""

from __future__ import annotations

import collections
import datetime
import decimal
import math

import duckdb

TABLES = ("escalations", "request_notes", "accounts", "ticket_messages", "job_log_lines", "spark_event_lines")


def duck_rows(sql: str, tables_dir: str) -> tuple[list[tuple], list[str]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    return rows, [d[0] for d in con.description]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(df, sql: str, tables_dir: str) -> None:
    """Same column names and the same multiset of rows."""
    expected, columns = duck_rows(sql, tables_dir)
    assert df.columns == columns
    got = multiset(df.collect())
    want = multiset(expected)
    missing = list((want - got).elements())[:5]
    extra = list((got - want).elements())[:5]
    assert got == want, f"missing {missing} extra {extra}"
