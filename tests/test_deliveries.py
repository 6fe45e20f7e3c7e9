"""Delivery-line parsing against a plain-Python reading of the same lines."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

from conftest import data_root
from helpers import lines, same_rows
from tickertape.functions.text import MISSING_TOKENS
from tickertape.operators.deliveries import (
    HEADER, classify_lines, file_summary, lenient_bars, parse_lines, reject_lines,
)
from tickertape.sources.tables import read_quote_lines

DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INT = re.compile(r"[+-]?[0-9]+")
DATE = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")


def real_date(text):
    m = DATE.fullmatch(text or "")
    if not m:
        return None
    try:
        return dt.date(*map(int, m.groups()))
    except ValueError:
        return None


def expected_reading(file_name, line_no, line):
    """Status, reason and typed fields of one line, by the written rules."""
    text = line[:-1] if line.endswith("\r") else line
    if text in (HEADER, ""):
        return ("skipped", None, None)
    f = next(csv.reader([text]))

    def missing(v):
        return v in MISSING_TOKENS

    if len(f) < 8:
        return ("rejected", "fields", None)
    if missing(f[0]):
        return ("rejected", "ticker", None)
    if any(not missing(f[i]) and not DEC.fullmatch(f[i]) for i in range(1, 6)):
        return ("rejected", "number", None)
    if not missing(f[6]) and not (INT.fullmatch(f[6]) and -2**63 <= int(f[6]) < 2**63):
        return ("rejected", "volume", None)
    if real_date(f[7]) is None:
        return ("rejected", "date", None)
    nums = [None if missing(f[i]) else float(f[i]) for i in range(1, 6)]
    vol = None if missing(f[6]) else int(f[6])
    return ("accepted", None, (file_name, line_no, f[0], *nums, vol, real_date(f[7])))


def odd_lines(spark):
    return read_quote_lines(spark, os.path.join(data_root(), "odd"))


def made_up_lines(spark):
    # Invented delivery lines covering each rule.
    rows = [HEADER, "AAA,1,2,3,4,5,6,2001-01-05", '"A,B",1,2,3,4,5,6,2001-1-5',
            'AAA,"1.5",2,3,4,5,6,2001-01-05,extra "text", more', "AAA,1,2,3,4,5,6.0,2001-01-05",
            "AAA,abc,2,3,4,5,6,2001-01-05", "AAA,1,2,3,4,5,6,2001-02-30", "AAA,1,2,3",
            "NA,1,2,3,4,5,6,2001-01-05", "AAA,NA,,null,4,5,-,2001-01-05", "", "AAA,1,2,3,4,5,6,2001-01-05\r",
            HEADER + "\r", " aaa,1e3,-2.,+.5,4,5,7,2001-12-31", "AAA,NaN,inf,3,4,5,6,2001-01-05"]
    return lines(spark, [("made-up.csv", i + 1, r) for i, r in enumerate(rows)])


def check(spark, df):
    ref = [(r.file_name, r.line_no, *expected_reading(r.file_name, r.line_no, r.line)) for r in df.collect()]
    parsed = [x[4] for x in ref if x[2] == "accepted"]
    rejected = [(x[0], x[1], x[3]) for x in ref if x[2] == "rejected"]
    assert same_rows(parse_lines(df).collect(), parsed)
    assert same_rows([(r.file_name, r.line_no, r.reason) for r in reject_lines(df).collect()], rejected)
    statuses = classify_lines(df).groupBy("status").count().collect()
    assert sum(r["count"] for r in statuses) == df.count()


def test_made_up_lines(spark):
    check(spark, made_up_lines(spark))


def test_odd_delivery_lines(spark):
    check(spark, odd_lines(spark))


def test_file_summary_adds_up(spark):
    df = made_up_lines(spark).unionByName(odd_lines(spark))
    for r in file_summary(df).collect():
        assert r.n_accepted + r.n_rejected + r.n_skipped == r.n_lines
    (made_up,) = [r for r in file_summary(df).collect() if r.file_name == "made-up.csv"]
    assert (made_up.n_skipped, made_up.first_date) == (3, dt.date(2001, 1, 5))


def test_lenient_reading_checks_only_used_fields(spark):
    df = lines(spark, [("f", 1, "AAA,junk,2,x,4,5,6,2001-01-05"), ("f", 2, "AAA,1,2,3,,5,6,2001-01-05"),
                       ("f", 3, "AAA,1,2,3,4,5,6.0,2001-01-05"), ("f", 4, HEADER),
                       ("f", 5, "AAA,1,2,3,4,5,6,2001-1-5,ninth")])
    assert sorted(r.line_no for r in lenient_bars(df).collect()) == [1, 5]


def expected_lenient_reading(line):
    text = line[:-1] if line.endswith("\r") else line
    f = next(csv.reader([text])) if text else []
    if len(f) < 8 or not all(DEC.fullmatch(f[i]) for i in (2, 4, 5)):
        return None
    if not INT.fullmatch(f[6]) or real_date(f[7]) is None:
        return None
    return f[0], float(f[2]), float(f[4]), float(f[5]), int(f[6]), real_date(f[7])


def test_yearly_stats_from_lines_match_a_direct_computation(spark):
    from tickertape.plans.deliveries import yearly_stats_from_lines
    from tickertape.plans.common import cleaned_companies
    base = os.path.join(data_root(), "odd")
    names = {}
    for r in cleaned_companies(spark, base).collect():
        names[r.ticker] = min(names.get(r.ticker, r.name), r.name)
    groups = {}
    for r in read_quote_lines(spark, base).collect():
        bar = expected_lenient_reading(r.line)
        if bar:
            groups.setdefault((bar[0], bar[5].year), []).append(((r.file_name, r.line_no), bar))
    expected = []
    for (ticker, year), items in groups.items():
        first_day = min(b[5] for _, b in items)
        last_day = max(b[5] for _, b in items)
        first = max((k, b) for k, b in items if b[5] == first_day)[1][1]
        last = max((k, b) for k, b in items if b[5] == last_day)[1][1]
        pct = None if first == 0 else round((last - first) / first * 100, 2) + 0.0
        vols = [b[4] for _, b in items]
        expected.append((ticker, names.get(ticker, "Unknown"), year, pct,
                         min(b[2] for _, b in items), max(b[3] for _, b in items),
                         round(sum(vols) / len(vols), 2) + 0.0))
    assert same_rows(yearly_stats_from_lines(spark, base).collect(), expected)


def test_reconcile_lists_only_differing_closes(spark):
    from tickertape.plans.deliveries import reconcile_deliveries
    from tickertape.plans.quality import latest_quotes
    base = os.path.join(data_root(), "odd")
    feed = {(r.ticker, r.date): (r.close, r.received_at) for r in latest_quotes(spark, base).collect()}
    expected = []
    for r in parse_lines(read_quote_lines(spark, base)).collect():
        match = feed.get((r.ticker, r.date))
        if match and (r.close is None or r.close != match[0]):
            expected.append((r.file_name, r.line_no, r.ticker, r.date, r.close, *match))
    got = reconcile_deliveries(spark, base).collect()
    assert expected and same_rows(got, expected)
