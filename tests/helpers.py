"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

from ledgerline.sources.tables import SCHEMAS, table_path


def norm(value):
    if isinstance(value, decimal.Decimal):
        return ("n", str(value.normalize()) if value != 0 else "0")
    if isinstance(value, float):
        return ("n", repr(round(value, 9)))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("n", str(value))
    if isinstance(value, (dt.datetime, dt.date)):
        return ("d", value.isoformat())
    if value is None:
        return ("null",)
    return ("s", value)


def norm_rows(rows):
    return [tuple(norm(v) for v in row) for row in rows]


def as_multiset(rows):
    return sorted(norm_rows(rows), key=repr)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()
