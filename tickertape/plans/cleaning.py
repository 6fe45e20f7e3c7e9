"""Jobs that clean the two input tables and audit what each rule removes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertape.operators import cleaning as ops
from tickertape.session import job_dir
from tickertape.sources.sinks import materialize
from tickertape.sources.tables import read_companies, read_quotes

# Rows of the feed that pass the completeness and positivity rules.
VALID_QUOTES_SQL = """
SELECT * FROM quotes
WHERE ticker IS NOT NULL AND date IS NOT NULL AND received_at IS NOT NULL
  AND volume IS NOT NULL
  AND open IS NOT NULL AND NOT isnan(open) AND close IS NOT NULL AND NOT isnan(close)
  AND adj_close IS NOT NULL AND NOT isnan(adj_close)
  AND low IS NOT NULL AND NOT isnan(low) AND high IS NOT NULL AND NOT isnan(high)
  AND close > 0 AND volume > 0
"""

CLEAN_QUOTES_SQL = f"""
WITH v AS ({VALID_QUOTES_SQL}),
s AS (SELECT avg(close) AS m, stddev_pop(close) AS sd FROM v)
SELECT DISTINCT v.* FROM v, s
WHERE s.sd > 0 AND abs((v.close - s.m) / s.sd) < 3
  AND v.date BETWEEN DATE '1970-01-01' AND DATE '2018-12-31'
"""

CLOSE_MOMENTS_SQL = f"""
SELECT count(*)::BIGINT AS n, avg(close) AS mean_close, stddev_pop(close) AS sd_close
FROM ({VALID_QUOTES_SQL}) v
"""

CLOSE_OUTLIERS_SQL = f"""
WITH v AS ({VALID_QUOTES_SQL}),
s AS (SELECT avg(close) AS m, stddev_pop(close) AS sd FROM v),
z AS (SELECT v.*, CASE WHEN s.sd > 0 THEN (v.close - s.m) / s.sd END AS z FROM v, s)
SELECT * FROM z WHERE z IS NULL OR abs(z) >= 3
"""

MISSING_SQL = ("'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', "
            "'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', "
            "'1.#QNAN', '-1.#QNAN'")

CLEAN_COMPANIES_SQL = f"""
WITH p AS (
  SELECT DISTINCT ticker, exchange, name, sector, industry FROM companies
  WHERE ticker IS NOT NULL AND ticker NOT IN ({MISSING_SQL})
    AND name IS NOT NULL AND name NOT IN ({MISSING_SQL}))
SELECT upper(ticker) AS ticker, exchange, upper(name) AS name, sector, industry
FROM p WHERE regexp_full_match(ticker, '[A-Z]+') AND length(name) > 0
"""

# The same for the master and its additions together.
CLEAN_FULL_MASTER_SQL = CLEAN_COMPANIES_SQL.replace(
    "FROM companies", "FROM (SELECT * FROM companies UNION ALL SELECT * FROM company_updates)")


# Rows in and out of every price cleaning step.
CLEAN_QUOTES_AUDIT_SQL = """
WITH s1 AS (SELECT * FROM quotes
            WHERE ticker IS NOT NULL AND date IS NOT NULL AND received_at IS NOT NULL
              AND volume IS NOT NULL
              AND open IS NOT NULL AND NOT isnan(open) AND close IS NOT NULL AND NOT isnan(close)
              AND adj_close IS NOT NULL AND NOT isnan(adj_close)
              AND low IS NOT NULL AND NOT isnan(low) AND high IS NOT NULL AND NOT isnan(high)),
s2 AS (SELECT * FROM s1 WHERE close > 0),
s3 AS (SELECT * FROM s2 WHERE volume > 0),
st AS (SELECT avg(close) AS m, stddev_pop(close) AS sd FROM s3),
s4 AS (SELECT s3.* FROM s3, st WHERE st.sd > 0 AND abs((s3.close - st.m) / st.sd) < 3),
s5 AS (SELECT DISTINCT * FROM s4),
s6 AS (SELECT * FROM s5 WHERE date BETWEEN DATE '1970-01-01' AND DATE '2018-12-31'),
n AS (SELECT (SELECT count(*) FROM quotes) AS n0, (SELECT count(*) FROM s1) AS n1,
             (SELECT count(*) FROM s2) AS n2, (SELECT count(*) FROM s3) AS n3,
             (SELECT count(*) FROM s4) AS n4, (SELECT count(*) FROM s5) AS n5,
             (SELECT count(*) FROM s6) AS n6)
SELECT 1::INTEGER AS step_no, 'nulls' AS step, n0::BIGINT AS rows_in, n1::BIGINT AS rows_out FROM n
UNION ALL SELECT 2, 'close', n1, n2 FROM n
UNION ALL SELECT 3, 'volume', n2, n3 FROM n
UNION ALL SELECT 4, 'zscore', n3, n4 FROM n
UNION ALL SELECT 5, 'copies', n4, n5 FROM n
UNION ALL SELECT 6, 'dates', n5, n6 FROM n
"""

# Rows in and out of every company cleaning step.
CLEAN_COMPANIES_AUDIT_SQL = f"""
WITH s1 AS (SELECT * FROM companies
            WHERE ticker IS NOT NULL AND ticker NOT IN ({MISSING_SQL})
              AND name IS NOT NULL AND name NOT IN ({MISSING_SQL})),
s2 AS (SELECT DISTINCT * FROM s1),
s3 AS (SELECT * FROM s2 WHERE regexp_full_match(ticker, '[A-Z]+')),
s4 AS (SELECT * FROM s3 WHERE length(name) > 0),
n AS (SELECT (SELECT count(*) FROM companies) AS n0, (SELECT count(*) FROM s1) AS n1,
             (SELECT count(*) FROM s2) AS n2, (SELECT count(*) FROM s3) AS n3,
             (SELECT count(*) FROM s4) AS n4)
SELECT 1::INTEGER AS step_no, 'missing' AS step, n0::BIGINT AS rows_in, n1::BIGINT AS rows_out FROM n
UNION ALL SELECT 2, 'copies', n1, n2 FROM n
UNION ALL SELECT 3, 'ticker', n2, n3 FROM n
UNION ALL SELECT 4, 'name', n3, n4 FROM n
"""


def clean_quotes(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Clean the raw price feed and store it as a table, replacing earlier output."""
    cleaned = ops.clean_quotes(read_quotes(spark, base_dir))
    return materialize(spark, cleaned, output or job_dir(spark, base_dir, "clean_quotes"))


def clean_companies(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Clean the company master and store it as a table, replacing earlier output."""
    cleaned = ops.clean_companies(read_companies(spark, base_dir))
    return materialize(spark, cleaned, output or job_dir(spark, base_dir, "clean_companies"))


def clean_quotes_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows in and out of each of the six price cleaning steps."""
    return ops.clean_quotes_audit(read_quotes(spark, base_dir))


def clean_companies_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows in and out of each of the four company cleaning steps."""
    return ops.clean_companies_audit(read_companies(spark, base_dir))


def close_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global mean and population deviation of close used by the outlier rule."""
    return ops.close_moments(read_quotes(spark, base_dir))


def close_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows the global z-score rule removes, with their score."""
    return ops.close_outliers(read_quotes(spark, base_dir))
