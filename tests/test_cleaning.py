"""Cleaning rules on hand-made rows, step by step."""

from __future__ import annotations

import datetime as dt

from helpers import bar, companies, quotes
from tickertape.operators.cleaning import (
    clean_companies, clean_companies_audit, clean_quotes, clean_quotes_audit,
)


def price_rows():
    good = [bar("AAA", 10.0, f"2001-01-{d:02d}") for d in range(1, 21)]
    copy = [good[0]]
    bad = [("AAA", None, 10.0, 10.0, 10.0, 10.0, 100, "2001-02-01"),
           bar("AAA", 0.0, "2001-02-02"), bar("AAA", -1.0, "2001-02-03"),
           bar("AAA", 10.0, "2001-02-04", volume=0), bar("AAA", 1000.0, "2001-02-05")]
    dates = [bar("AAA", 10.0, d) for d in ("1969-12-31", "1970-01-01", "2018-12-31", "2019-01-01")]
    t = dt.datetime(2021, 1, 1)
    rows = []
    for i, r in enumerate(good + bad + dates):
        rows.append(tuple(r[:8]) + (t + dt.timedelta(seconds=i),))
    rows.append(rows[0])
    assert len(rows) == 30 and copy
    return rows


def test_price_cleaning_steps(spark):
    raw = quotes(spark, price_rows())
    steps = [(r.step, r.rows_in, r.rows_out) for r in clean_quotes_audit(raw).orderBy("step_no").collect()]
    assert steps == [("nulls", 30, 29), ("close", 29, 27), ("volume", 27, 26),
                     ("zscore", 26, 25), ("copies", 25, 24), ("dates", 24, 22)]
    assert clean_quotes(raw).count() == 22


def test_nan_counts_as_missing(spark):
    rows = [bar("AAA", 10.0 + d % 3, f"2001-01-{d:02d}") for d in range(1, 15)]
    rows.append(("AAA", float("nan"), 10.0, 10.0, 10.0, 10.0, 100, "2001-03-01"))
    rows.append(("AAA", 10.0, float("nan"), 10.0, 10.0, 10.0, 100, "2001-03-02"))
    rows.append(bar("AAA", 11.0, "2001-03-03"))
    assert clean_quotes(quotes(spark, rows)).count() == 15


def test_constant_close_drops_every_row(spark):
    rows = [bar("AAA", 10.0, f"2001-01-{d:02d}") for d in range(1, 15)]
    assert clean_quotes(quotes(spark, rows)).count() == 0


def test_company_cleaning(spark):
    raw = companies(spark, [
        ("AAA", "NYSE", "Alpha Inc"), ("AAA", "NYSE", "Alpha Inc"), ("AAA", "NYSE", "ALPHA INC"),
        ("BBB", None, "Beta"), ("ccc", "NYSE", "Gamma"), ("DD.A", "NYSE", "Delta"),
        ("EEE", "NYSE", ""), ("NA", "NYSE", "Nano"), ("FFF", "NYSE", "  "),
        (None, "NYSE", "Nothing"), ("GGG", "NYSE", "n/a"), ("HHH", "AMEQ", "crème brûlée"),
    ])
    got = sorted((r.ticker, r.exchange, r.name) for r in clean_companies(raw).collect())
    assert got == [("AAA", "NYSE", "ALPHA INC"), ("AAA", "NYSE", "ALPHA INC"),
                   ("BBB", None, "BETA"), ("FFF", "NYSE", "  "), ("HHH", "AMEQ", "CRÈME BRÛLÉE")]
    steps = [(r.step, r.rows_in, r.rows_out) for r in clean_companies_audit(raw).orderBy("step_no").collect()]
    assert steps == [("missing", 12, 8), ("copies", 8, 7), ("ticker", 7, 5), ("name", 5, 5)]
