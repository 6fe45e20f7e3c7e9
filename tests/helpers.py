"""Builders of small inputs and a multiset comparison of results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from tickertape.sources.tables import COMPANIES_SCHEMA, QUOTE_LINES_SCHEMA, QUOTES_SCHEMA

BASE_TIME = dt.datetime(2020, 1, 1, 12, 0, 0)


def quotes(spark, rows):
    """Quote rows from tuples (ticker, open, close, adj_close, low, high, volume, date, received_at).

    A missing received_at is filled with an increasing instant, in row order.
    """
    full = []
    for i, r in enumerate(rows):
        r = list(r) + [None] * (9 - len(r))
        for j in (1, 2, 3, 4, 5):
            r[j] = None if r[j] is None else float(r[j])
        if isinstance(r[7], str):
            r[7] = dt.date.fromisoformat(r[7])
        if r[8] is None:
            r[8] = BASE_TIME + dt.timedelta(seconds=i)
        full.append(tuple(r))
    return spark.createDataFrame(full, QUOTES_SCHEMA)


def bar(ticker, close, date, received_at=None, low=None, high=None, volume=100, open_=None):
    """A daily bar with sensible defaults around ``close``."""
    low = close if low is None else low
    high = close if high is None else high
    open_ = close if open_ is None else open_
    return (ticker, open_, close, close, low, high, volume, date, received_at)


def companies(spark, rows):
    return spark.createDataFrame([tuple(list(r) + [None] * (5 - len(r))) for r in rows],
                                 COMPANIES_SCHEMA)


def lines(spark, rows):
    return spark.createDataFrame(rows, QUOTE_LINES_SCHEMA)


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def same_rows(a, b):
    return sorted((tuple(norm(x) for x in r) for r in a), key=_key) == \
        sorted((tuple(norm(x) for x in r) for r in b), key=_key)


def duck(base_dir):
    """A DuckDB connection with the tables of ``base_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("quotes", "companies", "company_updates", "quote_lines", "vendor_history"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base_dir}/{t}.parquet'")
    return con
