"""Searches in a price history against plain versions that try everything."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from conftest import data_root
from tickertape.operators import comovement, names, patterns
from tickertape.plans import history, market
from tickertape.sources.tables import VENDOR_HISTORY_SCHEMA, read_table

DAY = dt.date(2001, 1, 1)


def adjusted_closes(spark, folder):
    """{symbol: {date: adj_close}} of the usable bars of a test table."""
    found = defaultdict(dict)
    for row in read_table(spark, os.path.join(data_root(), folder), "vendor_history").collect():
        if row.adj_close is not None and 0 < row.adj_close < math.inf:
            found[row.symbol][row.date] = row.adj_close
    return {symbol: dict(sorted(bars.items())) for symbol, bars in found.items()}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_misspelt_names_find_their_nearest(spark):
    """Made-up names, short and long, with up to three edits each."""
    draw = random.Random(1)
    pool = ["".join(draw.choices("ABCÉ ", k=k)).strip() or "A" for k in (1, 2, 3, 4, 5, 9, 17) for _ in range(12)]
    issuers = ["a", " ab  b ", None, "n/a"]
    for name in pool:
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(name) + 1)
            name = name[:at] + draw.choice(["", "A", "Z"]) + name[at + draw.randrange(2) :]
        issuers.append(name.lower())
    master = {" ".join(name.split()) for name in pool}
    found = names.match_names(
        spark.createDataFrame([(i,) for i in issuers], "issuer string"),
        spark.createDataFrame([(f"T{i}", name, [name + "X"]) for i, name in enumerate(sorted(master))],
                              "ticker string, name string, other_names array<string>"))
    tickers = {name: f"T{i}" for i, name in enumerate(sorted(master))}
    tickers = [(n, t) for name, t in tickers.items() for n in {name, name + "X"}]
    want = set()
    for issuer in {" ".join(i.split()).upper() for i in issuers if i and i.strip() and i != "n/a"}:
        distance = {n: edits(issuer, n) for n, _ in tickers}
        least = min(distance.values())
        want |= {(issuer, t, n, least) for n, t in tickers if distance[n] == least <= 2}
    rows = [tuple(row) for row in found.collect()]
    assert set(rows) == want and len(rows) == len(want)


def test_all_correlated_pairs_of_a_market(spark):
    series = defaultdict(dict)
    for symbol, bars in adjusted_closes(spark, "sf0.01").items():
        for (_, before), (day, close) in itertools.pairwise(bars.items()):
            series[day.year, symbol][day] = math.log(close / before)
    want = {}
    for year in {year for year, _ in series}:
        for a, b in itertools.combinations(sorted(symbol for y, symbol in series if y == year), 2):
            days = sorted(series[year, a].keys() & series[year, b].keys())
            if len(days) >= 200:
                r = np.corrcoef([[series[year, s][day] for day in days] for s in (a, b)])[0, 1]
                if r >= 0.8:
                    want[year, a, b] = (len(days), pytest.approx(r, abs=1e-9))
    found = {(r.year, r.symbol_a, r.symbol_b): (r.n_dates, r.correlation)
             for r in history.co_moving_tickers(spark, os.path.join(data_root(), "sf0.01")).collect()}
    assert want and all(found[pair] == want[pair] for pair in found)
    assert len(found) >= 0.95 * len(want)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_division_has_the_smallest_cost(seed):
    draw = np.random.default_rng(seed)
    changes = np.concatenate([draw.normal(scale=s, size=12) for s in (0.01, 0.05, 0.0, 0.02)])

    def cost(bounds):
        return sum((b - a) * math.log(max(np.mean(changes[a:b] ** 2), 1e-8)) + 3 * math.log(len(changes))
                   for a, b in itertools.pairwise(bounds))

    tried = [[0, *inner, len(changes)] for k in range(5) for inner in itertools.combinations(range(1, len(changes)), k)]
    tried = [bounds for bounds in tried if min(b - a for a, b in itertools.pairwise(bounds)) >= 9]
    assert cost(patterns.best_division(changes, 9)) == pytest.approx(min(map(cost, tried)))


def test_a_planted_storm_is_found(spark):
    draw = np.random.default_rng(0)
    scale = [0.01] * 200 + [0.08] * 60 + [0.01] * 140
    rows = [("S", DAY + dt.timedelta(i), float(draw.normal(scale=s))) for i, s in enumerate(scale)]
    rows += [("SHORT", DAY + dt.timedelta(i), 0.1) for i in range(19)]
    found = patterns.price_regimes(spark.createDataFrame(rows, "symbol string, date date, change double")).orderBy("start_date").collect()
    assert [(r.symbol, r.state) for r in found] == [("S", "calm"), ("S", "stormy"), ("S", "calm")]
    assert sum(r.n_changes for r in found) == 400
    assert abs((found[1].start_date - DAY).days - 200) <= 3 and abs((found[1].end_date - DAY).days - 259) <= 3


def test_similar_stretches(spark):
    """Made-up prices with a flat part; pieces of 30 stretches give what one search gives."""
    draw = np.random.default_rng(5)
    prices = np.exp(np.cumsum(draw.normal(scale=0.02, size=150)))
    prices[40:60] = 1.0
    rows = [("S", DAY + dt.timedelta(i), float(p)) for i, p in enumerate(prices)] + [("T", DAY, 1.0)]
    found = patterns.recurring_shapes(spark.createDataFrame(rows, "symbol string, date date, adj_close double"), length=10, piece=30)
    found = {(r.start_date - DAY).days: ((r.match_date - DAY).days, r.similarity) for r in found.collect()}
    parts = {i: prices[i : i + 10] for i in range(141) if np.ptp(prices[i : i + 10])}
    want = {i: max(np.corrcoef(parts[i], parts[j])[0, 1] for j in parts if j <= i - 10) for i in parts if i >= 10}
    assert found.keys() == want.keys()
    for start, (match, similarity) in found.items():
        assert match <= start - 10 and similarity == pytest.approx(want[start], abs=1e-9)
        assert np.corrcoef(parts[start], parts[match])[0, 1] == pytest.approx(similarity, abs=1e-9)


@pytest.mark.parametrize("seed", range(4))
def test_sets_that_rise_together(spark, seed):
    """Made-up jump days of two groups, a loner and days on which all jump."""
    draw = random.Random(seed)
    days = {s: set(range(0, 60, 15)) for s in "ABCDEFGH"}
    for group, first in (("ABCD", 100), ("CDEFG", 200)):
        for day in range(first, first + 24):
            for s in group:
                if draw.random() < 0.85:
                    days[s].add(day)
    days["H"] |= set(range(300, 330))
    rows = [(s, DAY + dt.timedelta(d), 1.2, 1.0) for s in days for d in days[s]] + [("A", DAY + dt.timedelta(999), 1.04, 1.0)]
    found = comovement.rising_together(spark.createDataFrame(rows, "symbol string, date date, adj_close double, previous double"))
    fits = {}
    for size in range(2, 9):
        for members in itertools.combinations("ABCDEFGH", size):
            common = len(set.intersection(*(days[s] for s in members)))
            if common >= max(10, *(0.5 * len(days[s]) for s in members)):
                fits[members] = common
    largest = {m: n for m, n in fits.items() if not any(set(m) < set(other) for other in fits)}
    rows = [(tuple(r.symbols), r.n_dates) for r in found.collect()]
    assert dict(rows) == largest and len(rows) == len(largest)


def test_a_large_group_of_rivals_is_one_set():
    days = {f"S{i:02}": frozenset(range(40)) - {i} for i in range(35)}
    assert list(comovement.largest_sets("S00", days, 5, 0.1)) == [(sorted(days), 5)]


def test_planted_splits(spark):
    """A made-up history with a split, a dividend, a wrong price and a missing day."""
    ratios = [0.25, 0.25, 0.5, 0.5, 5.0, 0.5, 0.5, 0.98, 0.98]
    rows = [("S", None, DAY + dt.timedelta(2 * i), 10.0, 10 * r) for i, r in enumerate(ratios)]
    rows += [rows[2], ("S", None, DAY + dt.timedelta(3), 0.0, 1.0), ("T", "x", DAY, 1.0, 1.0)]
    found = history.adjustments.split_adjustments(spark.createDataFrame(rows, VENDOR_HISTORY_SCHEMA)).orderBy("date").collect()
    assert [((r.date - DAY).days, round(r.factor, 6), round(r.cumulative_factor, 6)) for r in found] == [
        (4, 0.5, 0.255102), (14, 0.510204, 0.510204)]


@pytest.mark.parametrize("job", [history.quotes_as_of, history.price_history_run, history.company_name_matches, history.price_regimes,
                                 history.rising_together, history.recurring_shapes, history.split_adjustments,
                                 market.momentum_backtest, market.max_drawdown, market.exchange_year_report])
def test_jobs_find_something(spark, job):
    assert job(spark, os.path.join(data_root(), "sf0.01")).count() > 0
