"""Trend search on hand-made yearly changes, in all three forms."""

from __future__ import annotations

import datetime as dt

from helpers import bar, companies, quotes
from tickertape.operators.trends import (
    component_edges, connected_components, flat_runs, longest_flat_streak,
    observed_year_groups, run_end_groups, trend_groups,
)

# Per ticker, year:change pairs. Each pair becomes two bars: 2 January at 200
# and 30 December at 200 + 2 * change.
SERIES = {
    "A": "2001:5 2002:5 2003:5",
    "B": "2001:5 2002:5 2003:5",
    "C": "2001:7 2003:7 2004:7",
    "D": "2001:7 2003:7 2004:7",
    "E": "1999:-3 2000:-3 2001:-3 2002:-3",
    "F": "1999:-3 2000:-3 2001:-3 2002:-3",
    "G": "2001:10 2002:10 2003:10 2004:10 2005:10",
    "H": "2001:2 2002:2 2003:2 2004:2 2005:2",
    "I": "2001:1 2002:2 2003:3",
    "J": "2001:1 2002:2 2003:3",
    "K": "2001:2.5 2002:2.5 2003:2.5",
}


def series_prices(spark, series=SERIES):
    rows = []
    for ticker, spec in series.items():
        for item in spec.split():
            year, change = item.split(":")
            rows.append(bar(ticker, 200.0, f"{year}-01-02"))
            rows.append(bar(ticker, 200.0 + 2 * float(change), f"{year}-12-30"))
    return quotes(spark, rows)


def names(spark, series=SERIES):
    return companies(spark, [(t, "X", t) for t in series])


def test_calendar_groups(spark):
    got = sorted((r.year1, r.year2, r.year3, r.pct_change, r.companies)
                 for r in trend_groups(series_prices(spark), names(spark)).collect())
    assert got == [(2000, 2001, 2002, -3, ["E", "F"]), (2001, 2002, 2003, 2, ["H", "K"]),
                   (2001, 2002, 2003, 5, ["A", "B"])]


def test_observed_year_groups(spark):
    got = sorted((r.year1, r.year2, r.year3, r.pct_change, tuple(r.companies), r.n_companies)
                 for r in observed_year_groups(series_prices(spark), names(spark)).collect())
    assert got == [(1999, 2000, 2001, -3, ("E", "F"), 2), (2000, 2001, 2002, -3, ("E", "F"), 2),
                   (2001, 2002, 2003, 2, ("H", "K"), 2), (2001, 2002, 2003, 5, ("A", "B"), 2),
                   (2001, 2003, 2004, 7, ("C", "D"), 2)]


def test_run_end_groups_in_text_order(spark):
    got = [tuple(r) for r in run_end_groups(series_prices(spark), names(spark))
           .orderBy("year1", "pct_change").collect()]
    assert got == [(2003, 2004, 2005, "10%", "G"), (2003, 2004, 2005, "2%", "H")]


def test_two_names_give_no_calendar_run_and_unknown_is_named(spark):
    series = {"P": "2001:4 2002:4 2003:4", "Q": "2001:4 2002:4 2003:4", "R": "2001:4 2002:4 2003:4"}
    c = companies(spark, [("P", "X", "P1"), ("P", "X", "P2"), ("Q", "X", "Q")])
    got = [(r.pct_change, r.companies) for r in trend_groups(series_prices(spark, series), c).collect()]
    assert got == [(4, ["Q", "Unknown"])]


def test_runs_overlap_and_streaks_are_maximal(spark):
    series = {"S": "2001:3 2002:3 2003:3 2004:3 2006:3 2007:3"}
    p, c = series_prices(spark, series), names(spark, series)
    runs = sorted(r.year1 for r in flat_runs(p, c).collect())
    assert runs == [2001, 2002]
    pairs = sorted(r.year1 for r in flat_runs(p, c, length=2).collect())
    assert pairs == [2001, 2002, 2003, 2006]
    (streak,) = longest_flat_streak(p, c).collect()
    assert (streak.start_year, streak.end_year, streak.n_years, streak.pct_change) == (2001, 2004, 4, 3)


def test_connected_components_match_union_find(spark):
    groups = [["a", "b"], ["b", "c", "d"], ["x", "y"], ["y", "z"], ["m", "m"], ["c", "q"]]
    df = spark.createDataFrame([(g,) for g in groups], "companies array<string>")
    nodes, edges = component_edges(df)
    got = {r.name: (r.component, r.component_size) for r in connected_components(nodes, edges).collect()}
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            a = parent[a]
        return a

    for g in groups:
        for other in g[1:]:
            ra, rb = find(g[0]), find(other)
            parent[max(ra, rb)] = min(ra, rb)
    for g in groups:
        for n in g:
            find(n)
    members = {}
    for n in parent:
        members.setdefault(find(n), []).append(n)
    expected = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    assert got == expected


def test_late_row_of_an_old_year_moves_its_change(spark):
    rows = [bar("L", 100.0, "2001-01-02"), bar("L", 110.0, "2001-12-30"),
            bar("L", 100.0, "2002-01-02"), bar("L", 110.0, "2002-12-30"),
            bar("L", 100.0, "2003-01-02"), bar("L", 110.0, "2003-12-30"),
            bar("M", 100.0, "2001-01-02"), bar("M", 110.0, "2001-12-30"),
            bar("M", 100.0, "2002-01-02"), bar("M", 110.0, "2002-12-30"),
            bar("M", 100.0, "2003-01-02"), bar("M", 110.0, "2003-12-30")]
    restated = rows + [bar("M", 120.0, "2002-12-30", dt.datetime(2030, 1, 1))]
    c = companies(spark, [("L", "X", "L"), ("M", "X", "M")])
    assert len(trend_groups(quotes(spark, rows), c).collect()) == 1
    assert trend_groups(quotes(spark, restated), c).collect() == []


def test_trend_forms_dispatch(spark):
    from tickertape.operators.trends import find_trend_groups
    p, c = series_prices(spark), names(spark)
    assert find_trend_groups(p, c, "calendar").count() == 3
    assert find_trend_groups(p, c, "observed").count() == 5
    assert find_trend_groups(p, c, "run_ends").count() == 2
    try:
        find_trend_groups(p, c, "weekly")
    except ValueError:
        return
    raise AssertionError("expected an unknown form to be refused")
