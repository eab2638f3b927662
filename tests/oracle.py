"""Running a DuckDB oracle over a folder of tables and comparing row sets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["booking_feed", "properties_dim", "booking_channels_dim", "feed_arrivals", "property_rooms"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if math.isfinite(v) else v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, folder: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(folder, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == \
               [tuple(_norm(v) for v in r) for r in expected]
    else:
        g, e = normalized(got), normalized(expected)
        if g != e:
            missing = [r for r in e if r not in g][:5]
            extra = [r for r in g if r not in e][:5]
            raise AssertionError(f"{len(g)} vs {len(e)} rows; missing {missing}; extra {extra}")
