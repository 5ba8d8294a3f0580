"""Running a DuckDB statement and a Spark job over the same tables and comparing results."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb

from docmill.plans import corpus, datasets, layout, replies, streams


def job(name: str):
    for module in (corpus, layout, replies, datasets, streams):
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def key(row):
    return tuple((v is None, repr(v)) for v in row)


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    return cols, sorted((norm(tuple(r)) for r in result.fetchall()), key=key)


def spark_rows(df):
    return df.columns, sorted((norm(tuple(r)) for r in df.collect()), key=key)
