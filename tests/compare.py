"""Compare Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

INPUT_TABLES = ("chat_messages", "export_lines", "landing_calendar", "public_holidays", "topic_keywords")


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(df, sql: str, tables_dir: str, show: int = 5) -> str:
    """Empty string when equal, else a short description of the difference."""
    cols, expected = duckdb_rows(sql, tables_dir)
    got = spark_rows(df)
    if list(df.columns) != cols:
        return f"columns differ: spark {df.columns} reference {cols}"
    if got == expected:
        return ""
    extra = list((got - expected).items())[:show]
    missing = list((expected - got).items())[:show]
    return (
        f"rows differ: spark {sum(got.values())} reference {sum(expected.values())}\n"
        f"only in spark: {extra}\nonly in reference: {missing}"
    )
