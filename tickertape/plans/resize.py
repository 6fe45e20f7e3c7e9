"""Resized tables for scaling runs, and Task 1 and Task 3 run on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertape.operators import resize as ops
from tickertape.operators.trends import trend_groups as trend_groups_of
from tickertape.operators.yearly import yearly_stats as yearly_stats_of
from tickertape.plans.common import cleaned_companies, cleaned_quotes
from tickertape.plans.trends import CALENDAR_RUNS_CTES, GROUPS_OF_RUNS_SELECT
from tickertape.plans.yearly import CLEANED_CTES, ROLLUP_CTES, YEARLY_STATS_BODY
from tickertape.session import job_dir
from tickertape.sources.sinks import materialize, refuse_overwrite_of_input
from tickertape.sources.tables import table_path

NOISE_SEED = 42

_Q = "ticker, open, close, adj_close, low, high, volume, date, received_at"

HALVE_CLEAN_QUOTES_SQL = f"""
WITH {CLEANED_CTES}
SELECT {_Q} FROM (
  SELECT *, row_number() OVER (ORDER BY received_at, ticker, date, open, close, adj_close,
                                        low, high, volume) AS rn FROM cq) t
WHERE rn <= (SELECT count(*) // 2 FROM cq)
"""

# The first half of the cleaned feed in arrival order, as a named expression ``hq``.
_HALF_CTE = """
hq AS (SELECT ticker, open, close, adj_close, low, high, volume, date, received_at FROM (
  SELECT *, row_number() OVER (ORDER BY received_at, ticker, date, open, close, adj_close,
                                        low, high, volume) AS rn FROM cq) t
  WHERE rn <= (SELECT count(*) // 2 FROM cq))
"""

YEARLY_STATS_ON_HALF_SQL = (
    f"WITH {CLEANED_CTES}, {_HALF_CTE}, {ROLLUP_CTES.replace('FROM cq', 'FROM hq')} "
    f"{YEARLY_STATS_BODY}")

TREND_GROUPS_ON_HALF_SQL = (
    f"WITH {CLEANED_CTES}, {_HALF_CTE}, "
    f"{CALENDAR_RUNS_CTES.replace('FROM cq WHERE', 'FROM hq WHERE')} {GROUPS_OF_RUNS_SELECT}")

HALVE_QUOTE_LINES_SQL = """
WITH d AS (SELECT file_name, line_no, line FROM quote_lines WHERE line_no <> 1)
SELECT file_name, line_no, line FROM (
  SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS rn FROM d) t
WHERE rn <= (SELECT count(*) // 2 FROM d)
"""

DOUBLE_COMPANIES_SQL = f"""
WITH {CLEANED_CTES}
SELECT ticker, exchange, name, sector, industry FROM cc
UNION ALL
SELECT ticker, exchange, name, sector, industry FROM cc
"""


def _output(spark: SparkSession, base_dir: str, name: str) -> str:
    out = job_dir(spark, base_dir, name)
    refuse_overwrite_of_input(out, table_path(base_dir, "quotes"), table_path(base_dir, "companies"))
    return out


def half_quotes(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The first half of the cleaned feed, cut from a stored copy of the cleaned feed.

    Halving reads its input three times (count, block sizes, rows); reading
    a stored table three times is cheaper than repeating the cleaning (two
    scans and a shuffle) three times.
    """
    cleaned = materialize(spark, cleaned_quotes(spark, base_dir),
                          job_dir(spark, base_dir, name, "cleaned"))
    return ops.halve_quotes(cleaned)


def halve_clean_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """First half of the cleaned feed in arrival order, stored as its own table."""
    return materialize(spark, half_quotes(spark, base_dir, "halve_clean_quotes"),
                       _output(spark, base_dir, "halve_clean_quotes") + "/half")


def double_quotes_with_noise(spark: SparkSession, base_dir: str, seed: int = NOISE_SEED) -> DataFrame:
    """Every cleaned row twice with seeded multiplicative noise, stored as its own table."""
    doubled = ops.double_with_noise(cleaned_quotes(spark, base_dir), seed)
    return materialize(spark, doubled, _output(spark, base_dir, "double_quotes_with_noise"))


def double_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cleaned company row twice, stored as its own table."""
    doubled = ops.double_rows(cleaned_companies(spark, base_dir))
    return materialize(spark, doubled, _output(spark, base_dir, "double_companies"))


def yearly_stats_on_half(spark: SparkSession, base_dir: str) -> DataFrame:
    """Task 1 on the half-size price table."""
    return yearly_stats_of(half_quotes(spark, base_dir, "yearly_stats_on_half"),
                           cleaned_companies(spark, base_dir))


def trend_groups_on_half(spark: SparkSession, base_dir: str) -> DataFrame:
    """Task 3 on the half-size price table."""
    return trend_groups_of(half_quotes(spark, base_dir, "trend_groups_on_half"),
                           cleaned_companies(spark, base_dir))


def yearly_stats_on_doubled(spark: SparkSession, base_dir: str, seed: int = NOISE_SEED) -> DataFrame:
    """Task 1 on the noisy double-size prices and the doubled companies."""
    prices = ops.double_with_noise(cleaned_quotes(spark, base_dir), seed)
    companies = ops.double_rows(cleaned_companies(spark, base_dir))
    return yearly_stats_of(prices, companies)
