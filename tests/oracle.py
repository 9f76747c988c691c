"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "listen_log",
    "song_catalog",
    "log_lines",
    "bike_trips",
    "bike_stations",
    "border_arrivals",
    "arrival_codes",
    "city_demographics",
    "airports",
    "airlines",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, data_dir: str, sql: str, ordered: bool = False) -> int:
    """Assert the Spark DataFrame equals the SQL result (as a multiset unless ordered)."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    actual = [tuple(r) for r in spark_df.collect()]
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in actual]
        e = [tuple(_norm(v) for v in r) for r in expected]
    else:
        a, e = normalized(actual), normalized(expected)
    assert len(a) == len(e), (len(a), len(e))
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, (i, x, y)
    return len(a)
