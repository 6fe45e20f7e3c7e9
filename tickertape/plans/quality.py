"""Profiling and validation jobs over the feed and the company master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertape.operators import quality as ops
from tickertape.operators.latest import merge_latest
from tickertape.plans.common import cleaned_companies, cleaned_quotes
from tickertape.plans.yearly import CLEANED_CTES
from tickertape.session import job_dir
from tickertape.sources.sinks import staged
from tickertape.sources.tables import read_quotes

_Q = "ticker, open, close, adj_close, low, high, volume, date, received_at"

DUPLICATE_QUOTE_ROWS_SQL = f"""
SELECT {_Q}, count(*)::BIGINT AS occurrences FROM quotes
GROUP BY ALL HAVING count(*) >= 2
"""

RESTATED_QUOTES_SQL = f"""
WITH {CLEANED_CTES}
SELECT ticker, date, count(*)::BIGINT AS n_rows, count(DISTINCT close)::BIGINT AS n_closes,
       min(received_at) AS first_received, max(received_at) AS last_received,
       first(close ORDER BY received_at DESC, close DESC) AS latest_close
FROM cq GROUP BY ticker, date HAVING count(*) >= 2
"""

PRICE_RANGE_VIOLATIONS_SQL = f"""
WITH t AS (
  SELECT *, CASE
    WHEN low IS NULL OR isnan(low) OR high IS NULL OR isnan(high) THEN NULL
    WHEN low > high THEN 'low_above_high'
    WHEN close IS NOT NULL AND NOT isnan(close) AND (close < low OR close > high) THEN 'close_outside'
    WHEN open IS NOT NULL AND NOT isnan(open) AND (open < low OR open > high) THEN 'open_outside'
  END AS violation FROM quotes)
SELECT {_Q}, violation FROM t WHERE violation IS NOT NULL
"""

TICKER_NAME_CONFLICTS_SQL = f"""
WITH {CLEANED_CTES}
SELECT ticker, list_sort(list(DISTINCT name)) AS names, count(DISTINCT name)::BIGINT AS n_names
FROM cc GROUP BY ticker HAVING count(DISTINCT name) >= 2
"""

COMPANIES_CASE_COLLISIONS_SQL = f"""
WITH {CLEANED_CTES}
SELECT ticker, exchange, name, sector, industry, count(*)::BIGINT AS occurrences
FROM cc GROUP BY ALL HAVING count(*) >= 2
"""

QUOTES_WITHOUT_COMPANY_SQL = f"""
WITH {CLEANED_CTES}
SELECT ticker, count(*)::BIGINT AS n_rows, min(date) AS first_date, max(date) AS last_date
FROM cq WHERE ticker NOT IN (SELECT ticker FROM cc) GROUP BY ticker
"""

COMPANIES_WITHOUT_QUOTES_SQL = f"""
WITH {CLEANED_CTES}
SELECT DISTINCT ticker, name FROM cc WHERE ticker NOT IN (SELECT ticker FROM cq)
"""

TICKER_ROW_COUNTS_SQL = """
SELECT ticker, count(*)::BIGINT AS n_rows, count(DISTINCT date)::BIGINT AS n_dates,
       count(*) / (SELECT count(*) FROM quotes)::DOUBLE AS share
FROM quotes GROUP BY ticker
"""

TICKER_COVERAGE_SQL = f"""
WITH {CLEANED_CTES}
SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*)::BIGINT AS n_rows,
       count(DISTINCT date)::BIGINT AS n_dates, count(DISTINCT year(date))::INTEGER AS n_years,
       (year(max(date)) - year(min(date)) + 1)::INTEGER AS span_years
FROM cq GROUP BY ticker
"""

QUOTE_LATENESS_BY_YEAR_SQL = f"""
WITH {CLEANED_CTES},
l AS (SELECT year(date)::INTEGER AS year,
             (epoch_us(received_at) - epoch_us(date::TIMESTAMP)) / 86400000000.0 AS lag_days,
             epoch_us(received_at) >= epoch_us(make_date(year(date)::BIGINT + 1, 1, 1)::TIMESTAMP) AS after
      FROM cq)
SELECT year, count(*)::BIGINT AS n_rows, avg(lag_days) AS mean_lag_days,
       max(lag_days) AS max_lag_days, count(*) FILTER (WHERE after)::BIGINT AS n_after_year
FROM l GROUP BY year
"""

PER_TICKER_CLOSE_OUTLIERS_SQL = f"""
WITH {CLEANED_CTES},
m AS (SELECT ticker, avg(close) AS m, stddev_pop(close) AS sd FROM cq GROUP BY ticker)
SELECT * FROM (
  SELECT q.ticker, q.date, q.received_at, q.close, (q.close - m.m) / m.sd AS z
  FROM cq q JOIN m ON q.ticker = m.ticker WHERE m.sd > 0) t
WHERE abs(z) >= 3
"""

LATEST_QUOTES_SQL = f"""
WITH {CLEANED_CTES}
SELECT {_Q} FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY received_at DESC, close DESC,
         volume DESC, open DESC, adj_close DESC, low DESC, high DESC) AS rn FROM cq) t
WHERE rn = 1
"""

def duplicate_quote_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the raw feed that arrive more than once, and how often."""
    return ops.duplicate_rows(read_quotes(spark, base_dir))


def restated_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticker-days held more than once by the cleaned feed."""
    return ops.restated_days(cleaned_quotes(spark, base_dir))


def price_range_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows whose low, close or open break the day's range."""
    return ops.range_violations(read_quotes(spark, base_dir))


def ticker_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickers with more than one cleaned company name."""
    return ops.name_conflicts(cleaned_companies(spark, base_dir))


def companies_case_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned company rows equal only after upper-casing."""
    return ops.company_case_collisions(cleaned_companies(spark, base_dir))


def quotes_without_company(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned-feed tickers with no cleaned company."""
    return ops.quotes_without_company(cleaned_quotes(spark, base_dir),
                                      cleaned_companies(spark, base_dir))


def companies_without_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned companies whose ticker has no cleaned price row."""
    return ops.companies_without_quotes(cleaned_quotes(spark, base_dir),
                                        cleaned_companies(spark, base_dir))


def ticker_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per raw ticker value, to spot skewed keys."""
    return ops.ticker_row_counts(read_quotes(spark, base_dir))


def ticker_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cleaned ticker's span, rows, dates and years."""
    return ops.ticker_coverage(cleaned_quotes(spark, base_dir))


def quote_lateness_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery lateness of the cleaned feed per trading year."""
    return ops.lateness_by_year(cleaned_quotes(spark, base_dir))


def per_ticker_close_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned rows far from their own ticker's mean close."""
    return ops.per_ticker_outliers(staged(cleaned_quotes(spark, base_dir), "cleaned"))


def approx_heavy_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickers holding at least 1% of the raw feed."""
    return ops.heavy_tickers(read_quotes(spark, base_dir))


def approx_close_quantiles_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of the cleaned close per year."""
    return ops.close_quantiles_by_year(cleaned_quotes(spark, base_dir))


def approx_distinct_tickers_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct tickers per year of the cleaned feed."""
    return ops.distinct_tickers_by_year(cleaned_quotes(spark, base_dir))


def latest_quotes(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Upsert the cleaned feed into the current-bar table and return it."""
    return merge_latest(spark, cleaned_quotes(spark, base_dir),
                        table or job_dir(spark, base_dir, "latest_quotes"))
