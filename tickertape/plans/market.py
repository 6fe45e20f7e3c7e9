"""Jobs on the company master and on the market as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertape.operators import market as ops
from tickertape.operators.cleaning import clean_companies
from tickertape.operators.latest import latest_per_day
from tickertape.operators.master import merge_companies as merge_companies_of
from tickertape.operators.master import ticker_sectors
from tickertape.plans.cleaning import CLEAN_FULL_MASTER_SQL, CLEAN_QUOTES_SQL, MISSING_SQL
from tickertape.plans.common import cleaned_quotes, full_master
from tickertape.plans.quality import LATEST_QUOTES_SQL
from tickertape.session import job_dir
from tickertape.sources.sinks import materialize


_COLUMNS = ("ticker", "exchange", "name", "sector", "industry")
_SPACED = ", ".join(f"trim(regexp_replace({c}, '[ \\t\\r\\n]+', ' ', 'g')) AS {c}" for c in _COLUMNS)
_PRESENT = ", ".join(f"CASE WHEN {c} NOT IN ({MISSING_SQL}) THEN {c} END AS {c}" for c in _COLUMNS)
_MOST_FREQUENT = ", ".join(
    f"(SELECT {c} FROM u x WHERE x.ticker = t.ticker AND {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS {c}"
    for c in _COLUMNS if c != "ticker")

MERGE_COMPANIES_SQL = f"""
WITH d AS (SELECT * FROM companies UNION SELECT * FROM company_updates),
n AS (SELECT {_PRESENT} FROM (SELECT {_SPACED} FROM d)),
u AS (SELECT upper(ticker) AS ticker, exchange, upper(name) AS name, sector, industry FROM n
      WHERE regexp_full_match(upper(ticker), '[A-Z]+')),
t AS (SELECT ticker, list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names, count(*) AS n_rows
      FROM u GROUP BY ticker),
m AS (SELECT ticker, {_MOST_FREQUENT},
             names, n_rows FROM t)
SELECT ticker, name, coalesce(list_filter(names, lambda x: x <> name), []) AS other_names, exchange, sector, industry, n_rows
FROM m
"""

_LATEST_CTES = f"cq AS ({CLEAN_QUOTES_SQL}), lq AS ({LATEST_QUOTES_SQL})"

MARKET_DAILY_INDEX_SQL = f"""
WITH {_LATEST_CTES},
c AS (SELECT date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS p FROM lq),
d AS (SELECT date, count(p) AS n_tickers, count(*) FILTER (WHERE close > p) AS n_up,
             count(*) FILTER (WHERE close < p) AS n_down, coalesce(avg(ln(close / p)), 0) AS s FROM c GROUP BY date)
SELECT date, n_tickers, n_up, n_down, 100 * exp(sum(s) OVER (ORDER BY date)) AS index_level FROM d
"""

_GROUP_YEARS_SQL = """
WITH {ctes},
s AS ({groups}),
y AS (SELECT ticker, year(date)::INTEGER AS year, first(close ORDER BY date) AS f, last(close ORDER BY date) AS l,
             sum(volume)::DECIMAL(38, 0) AS v FROM lq GROUP BY ticker, year(date)),
c AS (SELECT *, printf('%.2f', (l - f) / f * 100)::DOUBLE + 0.0 AS p FROM y JOIN s USING (ticker))
SELECT {by}, year, count(*) AS n_tickers, printf('%.2f', (sum(l) - sum(f)) / sum(f) * 100)::DOUBLE + 0.0 AS pct_change,
       first(ticker ORDER BY p DESC, ticker) AS top_gainer, max(p) AS top_gainer_pct,
       first(ticker ORDER BY v DESC, ticker) AS top_volume_ticker, max(v) AS top_volume
FROM c GROUP BY {by}, year
"""

SECTOR_YEAR_REPORT_SQL = _GROUP_YEARS_SQL.format(
    ctes=f"{_LATEST_CTES}, cc AS ({CLEAN_FULL_MASTER_SQL})", by="sector",
    groups=f"SELECT DISTINCT ticker, sector FROM cc WHERE sector NOT IN ({MISSING_SQL})")

EXCHANGE_YEAR_REPORT_SQL = _GROUP_YEARS_SQL.format(
    ctes=f"{_LATEST_CTES}, mc AS ({MERGE_COMPANIES_SQL})", by="exchange",
    groups="SELECT ticker, exchange FROM mc WHERE exchange IS NOT NULL")

MAX_DRAWDOWN_SQL = f"""
WITH {_LATEST_CTES},
p AS (SELECT ticker, date, close, max(struct_pack(c := close, d := date)) OVER (
        PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak FROM lq),
f AS (SELECT *, CASE WHEN close < peak.c THEN (peak.c - close) / peak.c END AS fall FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fall DESC NULLS LAST, date) AS n FROM f)
SELECT ticker, coalesce(fall, 0) * 100 AS drawdown_pct, CASE WHEN fall > 0 THEN peak.d END AS peak_date,
       CASE WHEN fall > 0 THEN peak.c END AS peak_close, CASE WHEN fall > 0 THEN date END AS trough_date,
       CASE WHEN fall > 0 THEN close END AS trough_close
FROM r WHERE n = 1
"""

MOMENTUM_BACKTEST_SQL = f"""
WITH {_LATEST_CTES},
y AS (SELECT ticker, year(date)::INTEGER AS year, first(close ORDER BY date) AS f, last(close ORDER BY date) AS l
      FROM lq GROUP BY ticker, year(date)),
c AS (SELECT ticker, year, (l - f) / f * 100 AS change FROM y),
b AS (SELECT c.*, rank() OVER (PARTITION BY c.year ORDER BY printf('%.2f', p.change)::DOUBLE + 0.0 DESC) AS r,
             count(*) OVER (PARTITION BY c.year) AS n FROM c JOIN c p ON p.ticker = c.ticker AND p.year = c.year - 1),
t AS (SELECT year, count(*) AS n_candidates, list_sort(list(ticker) FILTER (WHERE r <= ceil(n / 10))) AS tickers,
             avg(change) FILTER (WHERE r <= ceil(n / 10)) AS return_pct, avg(change) AS market_pct FROM b GROUP BY year)
SELECT *, 100 * product(1 + return_pct / 100) OVER (ORDER BY year) AS value FROM t
"""


def merge_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per ticker from the master and its additions, stored as a table."""
    return materialize(spark, merge_companies_of(full_master(spark, base_dir)),
                       job_dir(spark, base_dir, "merge_companies"))


def market_daily_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """A market index from the daily changes of all tickers, with rising and falling ones."""
    return ops.daily_index(latest_per_day(cleaned_quotes(spark, base_dir)))


def sector_year_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each sector moved in each year, with its top gainer and most traded ticker."""
    return ops.group_years(latest_per_day(cleaned_quotes(spark, base_dir)),
                           ticker_sectors(clean_companies(full_master(spark, base_dir))))


def exchange_year_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each exchange moved in each year, with its top gainer and most traded ticker."""
    exchanges = merge_companies_of(full_master(spark, base_dir)).where("exchange is not null").select("ticker", "exchange")
    return ops.group_years(latest_per_day(cleaned_quotes(spark, base_dir)), exchanges, by="exchange")


def max_drawdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ticker's worst loss from an earlier peak."""
    return ops.max_drawdown(latest_per_day(cleaned_quotes(spark, base_dir)))


def momentum_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """What holding last year's winners would have returned, year by year."""
    return ops.momentum_backtest(latest_per_day(cleaned_quotes(spark, base_dir)))
