"""Yearly statistics on hand-made rows: endpoints, rounding, joins and repeats."""

from __future__ import annotations

from helpers import bar, companies, quotes, rows_of
from tickertape.operators.yearly import yearly_stats, yearly_stats_profile_diff

PRICES = [
    ("AAA", 11, 12, 12, 11, 13, 200, "2001-12-31"),
    ("AAA", 10, 10, 10, 9, 11, 100, "2001-01-02"),
    ("AAA", 14, 15, 15, 8, 16, 101, "2001-06-15"),
    ("AAA", 12, 12, 12, 11.5, 12.5, 50, "2002-01-02"),
    ("BBB", 800, 800, 800, 790, 805, 10, "2001-01-02"),
    ("BBB", 800, 801, 801, 795, 810, 15, "2001-12-31"),
    ("ZZZ", 4, 4, 4, 3, 5, 7, "2001-03-01"),
    ("ZZZ", 4, 3, 3, 2, 4, 8, "2001-09-03"),
]
COMPANIES = [("AAA", "NYSE", "ALPHA INC"), ("BBB", "NASDAQ", 'BETA "B", CORP'),
             ("CCC", "NYSE", "GAMMA LTD")]


def test_ties_to_even_on_the_binary_value(spark):
    got = rows_of(yearly_stats(quotes(spark, PRICES), companies(spark, COMPANIES)))
    assert got == rows_of(spark.createDataFrame([
        ("AAA", "ALPHA INC", 2001, 20.0, 8.0, 16.0, 133.67),
        ("AAA", "ALPHA INC", 2002, 0.0, 11.5, 12.5, 50.0),
        ("BBB", 'BETA "B", CORP', 2001, 0.12, 790.0, 810.0, 12.5),
        ("ZZZ", None, 2001, -25.0, 2.0, 5.0, 7.5),
    ], "ticker string, company_name string, year int, pct_change double, min_price double, "
       "max_price double, avg_volume double"))


def test_half_up_differs_only_on_the_tie(spark):
    p, c = quotes(spark, PRICES), companies(spark, COMPANIES)
    up = {(r.ticker, r.year): r.pct_change for r in yearly_stats(p, c, rounding="half_up").collect()}
    assert up[("BBB", 2001)] == 0.13
    assert up[("AAA", 2001)] == 20.0
    diff = yearly_stats_profile_diff(p, c).collect()
    assert [(r.ticker, r.pct_even, r.pct_half_up) for r in diff] == [("BBB", 0.12, 0.13)]


def test_two_names_give_two_rows_and_copies_do_not_count(spark):
    p = quotes(spark, [bar("AAA", 10, "2001-01-02"), bar("AAA", 11, "2001-12-31")])
    c = companies(spark, [("AAA", "X", "OLD"), ("AAA", "X", "NEW"), ("AAA", "X", "NEW")])
    got = sorted((r.company_name, r.pct_change) for r in yearly_stats(p, c).collect())
    assert got == [("NEW", 10.0), ("OLD", 10.0)]


def test_repeated_days_use_arrival_then_close(spark):
    # Two rows on the first day and two on the last, arriving in list order.
    p = quotes(spark, [bar("AAA", 10, "2001-01-02"), bar("AAA", 11, "2001-01-02"),
                       bar("AAA", 20, "2001-12-31"), bar("AAA", 22, "2001-12-31")])
    (row,) = yearly_stats(p, companies(spark, [("AAA", "X", "A")])).collect()
    assert row.pct_change == 120.0


def test_equal_arrival_breaks_ties_by_close(spark):
    import datetime as dt
    t = dt.datetime(2020, 1, 1)
    p = quotes(spark, [bar("AAA", 12, "2001-01-02", t), bar("AAA", 10, "2001-01-02", t),
                       bar("AAA", 30, "2001-12-31", t), bar("AAA", 20, "2001-12-31", t)])
    (row,) = yearly_stats(p, companies(spark, [])).collect()
    assert row.pct_change == 200.0


def test_one_day_year_has_no_change(spark):
    p = quotes(spark, [bar("AAA", 10, "2001-05-02")])
    (row,) = yearly_stats(p, companies(spark, [])).collect()
    assert row.pct_change == 0.0 and row.company_name is None
