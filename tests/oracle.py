"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from colophon.schemas import TABLES


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def norm(v):
    """A comparable form: floats to 9 places, NaN as NULL, instants as UTC ISO text."""
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        v = v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(sdf, columns=None) -> list[tuple]:
    columns = columns or sdf.columns
    return [tuple(norm(r[c]) for c in columns) for r in sdf.collect()]


def sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(sdf, sql: str, tables_dir: str, ordered: bool = False) -> None:
    expected_columns, expected_raw = duckdb_rows(sql, tables_dir)
    columns = list(sdf.columns)
    assert [c.lower() for c in columns] == [c.lower() for c in expected_columns], (columns, expected_columns)
    got = spark_rows(sdf, columns)
    expected = [tuple(norm(v) for v in row) for row in expected_raw]
    if not ordered:
        got, expected = sorted(got, key=sort_key), sorted(expected, key=sort_key)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for g, e in zip(got, expected):
        assert g == e, f"\n got      {g}\n expected {e}"
