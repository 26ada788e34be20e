"""Row comparison between a Spark DataFrame and a DuckDB statement."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb

TABLES = ["reviews", "checkins", "review_lines", "users", "businesses", "lineitem", "part"]


def norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    return v


def duck(tables_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(norm(x) for x in r) for r in cur.fetchall())


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def assert_same(df, tables_dir: str, sql: str) -> None:
    cols, expected = duck(tables_dir, sql)
    assert df.columns == cols
    got = spark_rows(df)
    assert got == expected, (list((got - expected).elements())[:3], list((expected - got).elements())[:3])
