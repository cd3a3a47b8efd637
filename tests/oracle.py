"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

RAW_TABLES = ("touch_logs", "crm_records", "spend_summary")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if v != v else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else None
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def sql_rows(con, sql: str):
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def compare(spark_df, con, sql: str, ordered: bool = False) -> list[str]:
    """Problems found: column names, then rows missing on either side."""
    problems = []
    cols, expected = sql_rows(con, sql)
    got = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != list(cols):
        problems.append(f"columns {spark_df.columns} != {cols}")
    if ordered:
        if [tuple(_norm(v) for v in r) for r in got] != [tuple(_norm(v) for v in r) for r in expected]:
            problems.append("ordered rows differ")
        return problems
    a, b = normalize(got), normalize(expected)
    if a != b:
        extra, missing = a - b, b - a
        problems.append(f"{sum(extra.values())} rows only in Spark, {sum(missing.values())} only in SQL; "
                        f"e.g. spark {list(extra)[:2]} sql {list(missing)[:2]}")
    return problems
