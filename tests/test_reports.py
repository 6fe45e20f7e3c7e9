"""Every report over one small market, with the rows that its rules give by hand."""

from __future__ import annotations

import datetime as dt
import math
import os
import statistics

import pytest

from helpers import bar, companies, lines, norm, quotes, same_rows
from tickertape.operators.trends import sector_groups
from tickertape.plans import deliveries, market, quality, resize, trends, yearly
from tickertape.plans.cleaning import close_moments


def at(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day}T22:00:00")


D1, D2, D3 = "2001-01-02", "2001-12-28", "2003-06-02"
# AAA's second day is restated two months later, its first row came twice, and CCC closes above its high.
QUOTES = [
    bar("AAA", 10, D1, at(D1)), bar("AAA", 10, D1, at(D1)), bar("AAA", 12, D2, at(D2)),
    bar("AAA", 13, D2, at("2002-03-01")), bar("AAA", 26, D3, at(D3)),
    bar("BBB", 20, D1, at(D1), volume=300), bar("BBB", 10, D2, at(D2), volume=500),
    bar("CCC", 7, "2001-05-01", at("2001-05-01"), low=5, high=6, open_=5),
]
COMPANIES = [("AAA", "X", "Alpha", "Tech"), ("AAA", "X", "Alpha Two", "Tech"), ("BBB", "X", "Beta", "Tech"),
             ("BBB", "X", "BETA", "Tech"), ("DDD", "X", "Delta", "n/a")]
UPDATES = [(" bbb", "Y", "beta  corp ", "NA"), ("a1", "Y", "Odd", "Tech"), ("CCC", None, None, "Metal")]
LINES = ["ticker,open,close,adj_close,low,high,volume,date", "AAA,9,9,9,9,9,5,2001-01-02", "AAA,8,8,8,8,8,5,2001-02-01",
         "AAA,8,9,8,8,9,7,2001-02-01", "AAA,8,9,8,8,9,7,2001-02-01", "BBB,1,x,1,1,1,1,2001-02-01", "BBB,NA,3,1,1,1,1,2001-2-1", "BBB,1"]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("market"))
    tables = {"quotes": quotes(spark, QUOTES), "companies": companies(spark, COMPANIES),
              "company_updates": companies(spark, UPDATES),
              "quote_lines": lines(spark, [("f.csv", i + 1, text) for i, text in enumerate(LINES)])}
    for name, table in tables.items():
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


C1 = "2001-05-01"
LAG = 22 / 24
CLOSES = [10, 10, 12, 13, 26, 20, 10, 7]
EXPECTED = [
    (close_moments, [(8, 13.5, statistics.pstdev(CLOSES))]),
    (quality.duplicate_quote_rows, [("AAA", 10, 10, 10, 10, 10, 100, day(D1), at(D1), 2)]),
    (quality.restated_quotes, [("AAA", day(D2), 2, 2, at(D2), at("2002-03-01"), 13)]),
    (quality.price_range_violations, [("CCC", 5, 7, 7, 5, 6, 100, day(C1), at(C1), "close_outside")]),
    (quality.ticker_name_conflicts, [("AAA", ["ALPHA", "ALPHA TWO"], 2)]),
    (quality.companies_case_collisions, [("BBB", "X", "BETA", "Tech", None, 2)]),
    (quality.quotes_without_company, [("CCC", 1, day(C1), day(C1))]),
    (quality.companies_without_quotes, [("DDD", "DELTA")]),
    (quality.ticker_row_counts, [("AAA", 5, 3, 0.625), ("BBB", 2, 2, 0.25), ("CCC", 1, 1, 0.125)]),
    (quality.ticker_coverage, [("AAA", day(D1), day(D3), 4, 3, 2, 3), ("BBB", day(D1), day(D2), 2, 2, 1, 1),
                               ("CCC", day(C1), day(C1), 1, 1, 1, 1)]),
    (quality.quote_lateness_by_year, [(2001, 6, LAG + 63 / 6, LAG + 63, 1), (2003, 1, LAG, LAG, 0)]),
    (quality.per_ticker_close_outliers, []),
    (yearly.yearly_endpoints, [("AAA", 2001, day(D1), 10, day(D2), 13, 3), ("AAA", 2003, day(D3), 26, day(D3), 26, 1),
                               ("BBB", 2001, day(D1), 20, day(D2), 10, 2), ("CCC", 2001, day(C1), 7, day(C1), 7, 1)]),
    (yearly.year_to_date_change, [
        ("AAA", day(D1), at(D1), 10, 10, 0), ("AAA", day(D2), at(D2), 12, 10, 20), ("AAA", day(D2), at("2002-03-01"), 13, 10, 30),
        ("AAA", day(D3), at(D3), 26, 26, 0), ("BBB", day(D1), at(D1), 20, 20, 0), ("BBB", day(D2), at(D2), 10, 20, -50),
        ("CCC", day(C1), at(C1), 7, 7, 0)]),
    (yearly.yearly_change_lags, [
        ("BBB", "BETA", 2001, -50, None, None), ("CCC", None, 2001, 0, None, None),
        *[row for name in ("ALPHA", "ALPHA TWO") for row in (("AAA", name, 2001, 30, None, None), ("AAA", name, 2003, 0, 30, None))]]),
    (yearly.top_gainers_per_year, [
        (2001, 1, "AAA", "ALPHA", 30), (2001, 1, "AAA", "ALPHA TWO", 30), (2001, 3, "CCC", None, 0), (2001, 4, "BBB", "BETA", -50),
        (2003, 1, "AAA", "ALPHA", 0), (2003, 1, "AAA", "ALPHA TWO", 0)]),
    (trends.ticker_gap_years, [("AAA", 2002)]),
    # The first three of seven cleaned rows by arrival are those of 2001-01-02 and of CCC.
    (resize.yearly_stats_on_half, [("AAA", "ALPHA", 2001, 0, 10, 10, 100), ("AAA", "ALPHA TWO", 2001, 0, 10, 10, 100),
                                   ("BBB", "BETA", 2001, 0, 20, 20, 300), ("CCC", None, 2001, 0, 5, 6, 100)]),
    (resize.trend_groups_on_half, []),
    (yearly.yearly_stats_one_name, [("AAA", "ALPHA", 2001, 30, 10, 13, 100), ("AAA", "ALPHA", 2003, 0, 26, 26, 100),
                                    ("BBB", "BETA", 2001, -50, 10, 20, 400), ("CCC", "Unknown", 2001, 0, 5, 6, 100)]),
    (yearly.monthly_stats, [
        *[row for name in ("ALPHA", "ALPHA TWO") for row in (
            ("AAA", name, day("2001-01-01"), 0, 10, 10, 100), ("AAA", name, day("2001-12-01"), 8.33, 12, 13, 100),
            ("AAA", name, day("2003-06-01"), 0, 26, 26, 100))],
        ("BBB", "BETA", day("2001-01-01"), 0, 20, 20, 300), ("BBB", "BETA", day("2001-12-01"), 0, 10, 10, 500),
        ("CCC", None, day("2001-05-01"), 0, 5, 6, 100)]),
    (yearly.yearly_change_as_known, [("AAA", 2001, 20, 30, 1), ("AAA", 2003, 0, 0, 0), ("BBB", 2001, -50, -50, 0), ("CCC", 2001, 0, 0, 0)]),
    (market.merge_companies, [
        ("AAA", "ALPHA", ["ALPHA TWO"], "X", "Tech", None, 2), ("BBB", "BETA", ["BETA CORP"], "X", "Tech", None, 3),
        ("CCC", None, [], None, "Metal", None, 1), ("DDD", "DELTA", [], "X", None, None, 1)]),
    (market.market_daily_index, [
        (day(D1), 0, 0, 0, 100), (day(C1), 0, 0, 0, 100), (day(D2), 2, 1, 1, 100 * math.sqrt(1.3 * 0.5)),
        (day(D3), 1, 1, 0, 200 * math.sqrt(1.3 * 0.5))]),
    (market.sector_year_report, [("Tech", 2001, 2, -23.33, "AAA", 30, "BBB", 800), ("Tech", 2003, 1, 0, "AAA", 0, "AAA", 100)]),
    (deliveries.csv_analysis_run, [("AAA", name, 2001, 0, 8, 9, 5.67) for name in ("ALPHA", "ALPHA TWO")]),
    (deliveries.backfill_quotes, [("AAA", day("2001-02-01"), 8, 9, 8, 8, 9, 7, "f.csv", 5)]),
]


@pytest.mark.parametrize("job, expected", EXPECTED, ids=[job.__name__ for job, _ in EXPECTED])
def test_report(spark, base, job, expected):
    as_floats = lambda rows: [tuple(float(v) if isinstance(v, int) or type(v).__name__ == "Decimal" else norm(v) for v in row)
                              for row in rows]
    assert same_rows(as_floats(job(spark, base).collect()), as_floats(expected))


def test_types_of_delivered_columns(spark, base):
    rows = {r.column_name: tuple(r)[3:] for r in deliveries.profile_delivery_types(spark, base).collect()}
    # Seven lines count, of which the last has two fields.
    assert rows["ticker"] == (0, 0, 0, 0, 7, "string") and rows["open"] == (1, 6, 0, 0, 0, "bigint")
    assert rows["close"] == (1, 5, 0, 0, 1, "string") and rows["date"] == (1, 0, 0, 6, 0, "date")


def test_doubled_prices_shrink_but_keep_the_keys(spark, base):
    stats = {(r.ticker, r.company_name, r.year): r for r in yearly.yearly_stats(spark, base).collect()}
    doubled = {(r.ticker, r.company_name, r.year): r for r in resize.yearly_stats_on_doubled(spark, base).collect()}
    assert doubled.keys() == stats.keys()
    for key, row in doubled.items():
        assert 0 <= row.max_price < stats[key].max_price and 0 <= row.avg_volume < max(500, stats[key].avg_volume)


def test_groups_within_sectors(spark):
    runs = spark.createDataFrame([("A", "ONE", 2001, 5), ("B", "TWO", 2001, 5), ("C", "SIX", 2001, 5), ("C", "SIX", 2002, 5)],
                                 "ticker string, company_name string, year1 int, pct_change bigint")
    sectors = spark.createDataFrame([("A", "Tech"), ("B", "Tech"), ("B", "Metal"), ("C", "Metal")], "ticker string, sector string")
    assert same_rows(sector_groups(runs, sectors).collect(),
                     [("Tech", 2001, 2002, 2003, 5, ["ONE", "TWO"]), ("Metal", 2001, 2002, 2003, 5, ["SIX", "TWO"])])
