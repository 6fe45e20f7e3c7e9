"""Properties over generated inputs: brute-force agreement and order independence."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import bar, companies, quotes, rows_of
from tickertape.operators.trends import flat_runs, longest_flat_streak
from tickertape.operators.yearly import yearly_stats

SLOW = settings(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])

changes = st.lists(st.sampled_from([-2, 0, 3]), min_size=1, max_size=9)
series = st.dictionaries(st.sampled_from(["A", "B", "C"]),
                         st.tuples(st.integers(1995, 2000), changes), min_size=1)


def prices_for(spark, spec):
    rows = []
    for ticker, (start, chs) in spec.items():
        for i, ch in enumerate(chs):
            if ch is None:
                continue
            year = start + i
            rows.append(bar(ticker, 100.0, f"{year}-01-03"))
            rows.append(bar(ticker, 100.0 + ch, f"{year}-12-28"))
    return quotes(spark, rows)


@SLOW
@given(series)
def test_flat_runs_and_streaks_match_brute_force(spark, spec):
    p = prices_for(spark, spec)
    c = companies(spark, [(t, "X", t) for t in spec])
    want_runs, want_streaks = set(), set()
    for ticker, (start, chs) in spec.items():
        for i in range(len(chs) - 2):
            if chs[i] == chs[i + 1] == chs[i + 2]:
                want_runs.add((ticker, start + i, chs[i]))
        best = None
        i = 0
        while i < len(chs):
            j = i
            while j + 1 < len(chs) and chs[j + 1] == chs[i]:
                j += 1
            if best is None or j - i + 1 > best[1]:
                best = (start + i, j - i + 1, chs[i])
            i = j + 1
        if best[1] >= 2:
            want_streaks.add((ticker, best[0], best[0] + best[1] - 1, best[1], best[2]))
    got_runs = {(r.ticker, r.year1, r.pct_change) for r in flat_runs(p, c).collect()}
    got_streaks = {(r.ticker, r.start_year, r.end_year, r.n_years, r.pct_change)
                   for r in longest_flat_streak(p, c).collect()}
    assert got_runs == want_runs
    assert got_streaks == want_streaks


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(1, 60), st.integers(0, 3),
                          st.floats(1, 50).map(lambda x: round(x, 2))), min_size=1, max_size=30),
       st.integers(1, 5), st.randoms())
def test_yearly_stats_ignore_row_order_and_partitions(spark, raw, parts, rnd):
    t = dt.datetime(2020, 1, 1)
    rows = [bar(tk, close, dt.date(2001, 1, 1) + dt.timedelta(days=day), t + dt.timedelta(hours=h))
            for tk, day, h, close in raw]
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    c = companies(spark, [("A", "X", "ALPHA")])
    first = rows_of(yearly_stats(quotes(spark, rows), c))
    second = rows_of(yearly_stats(quotes(spark, shuffled).repartition(parts), c))
    assert first == second
