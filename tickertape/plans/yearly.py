"""Yearly statistics jobs (Task 1) and the reports derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertape.operators import yearly as ops
from tickertape.plans.cleaning import CLEAN_COMPANIES_SQL, CLEAN_QUOTES_SQL
from tickertape.plans.common import cleaned_companies, cleaned_quotes
from tickertape.session import job_dir
from tickertape.sources.sinks import materialize, staged, write_csv_report, write_tsv_report

# The cleaned tables as common table expressions for the SQL below.
CLEANED_CTES = f"cq AS ({CLEAN_QUOTES_SQL}), cc AS ({CLEAN_COMPANIES_SQL})"

# Unrounded yearly rollup of the cleaned feed, endpoints by date, received_at, close.
ROLLUP_CTES = """
r AS (SELECT ticker, year(date)::INTEGER AS year,
             min(date) AS first_date, max(date) AS last_date,
             first(close ORDER BY date, received_at, close) AS fc,
             last(close ORDER BY date, received_at, close) AS lc,
             min(low) AS lo, max(high) AS hi, avg(volume) AS av, count(*)::BIGINT AS n
      FROM cq GROUP BY ticker, year(date)),
nm AS (SELECT DISTINCT ticker, name FROM cc)
"""

YEARLY_STATS_BODY = """
SELECT r.ticker, nm.name AS company_name, r.year,
       printf('%.2f', (lc - fc) / fc * 100)::DOUBLE + 0.0 AS pct_change,
       lo AS min_price, hi AS max_price,
       printf('%.2f', av)::DOUBLE + 0.0 AS avg_volume
FROM r LEFT JOIN nm ON r.ticker = nm.ticker
"""

YEARLY_STATS_SQL = f"WITH {CLEANED_CTES}, {ROLLUP_CTES} {YEARLY_STATS_BODY}"

# The yearly statistics as a named expression ``ys`` for queries built on them.
YEARLY_CTES = f"{CLEANED_CTES}, {ROLLUP_CTES}, ys AS ({YEARLY_STATS_BODY})"

YEARLY_STATS_HALF_UP_SQL = f"""
WITH {CLEANED_CTES}, {ROLLUP_CTES}
SELECT r.ticker, nm.name AS company_name, r.year,
       round(((lc - fc) / fc * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE + 0.0 AS pct_change,
       lo AS min_price, hi AS max_price,
       round(av::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE + 0.0 AS avg_volume
FROM r LEFT JOIN nm ON r.ticker = nm.ticker
"""

YEARLY_STATS_ONE_NAME_SQL = f"""
WITH {CLEANED_CTES},
r AS (SELECT ticker, year(date)::INTEGER AS year,
             first(close ORDER BY date, received_at DESC, close DESC) AS fc,
             last(close ORDER BY date, received_at, close) AS lc,
             min(low) AS lo, max(high) AS hi, avg(volume) AS av FROM cq GROUP BY ticker, year(date)),
nm AS (SELECT ticker, min(name) AS name FROM cc GROUP BY ticker)
SELECT ticker, coalesce(name, 'Unknown') AS company_name, year,
       printf('%.2f', (lc - fc) / fc * 100)::DOUBLE + 0.0 AS pct_change, lo AS min_price, hi AS max_price,
       printf('%.2f', av)::DOUBLE + 0.0 AS avg_volume
FROM r LEFT JOIN nm USING (ticker)
"""

MONTHLY_STATS_SQL = f"""
WITH {CLEANED_CTES},
r AS (SELECT ticker, date_trunc('month', date)::DATE AS month,
             first(close ORDER BY date, received_at, close) AS fc,
             last(close ORDER BY date, received_at, close) AS lc,
             min(low) AS lo, max(high) AS hi, avg(volume) AS av FROM cq GROUP BY ticker, month),
nm AS (SELECT DISTINCT ticker, name FROM cc)
SELECT ticker, name AS company_name, month,
       printf('%.2f', (lc - fc) / fc * 100)::DOUBLE + 0.0 AS pct_change, lo AS min_price, hi AS max_price,
       printf('%.2f', av)::DOUBLE + 0.0 AS avg_volume
FROM r LEFT JOIN nm USING (ticker)
"""

# Rows received from February of the next year on are late.
YEARLY_CHANGE_AS_KNOWN_SQL = f"""
WITH {CLEANED_CTES},
l AS (SELECT *, year(date)::INTEGER AS year,
             epoch_us(received_at) >= epoch_us(make_date(year(date)::BIGINT + 1, 2, 1)::TIMESTAMP) AS late FROM cq),
d AS (SELECT ticker, year, date, last(close ORDER BY received_at, close) AS now,
             last(close ORDER BY received_at, close) FILTER (WHERE NOT late) AS then_,
             count(*) FILTER (WHERE late) AS n FROM l GROUP BY ticker, year, date),
y AS (SELECT ticker, year, first(now ORDER BY date) AS n0, last(now ORDER BY date) AS n1,
             first(then_ ORDER BY date) FILTER (WHERE then_ IS NOT NULL) AS t0,
             last(then_ ORDER BY date) FILTER (WHERE then_ IS NOT NULL) AS t1, sum(n)::BIGINT AS n_late
      FROM d GROUP BY ticker, year)
SELECT ticker, year, CASE WHEN t0 IS NOT NULL THEN printf('%.2f', (t1 - t0) / t0 * 100)::DOUBLE + 0.0 END AS pct_then,
       printf('%.2f', (n1 - n0) / n0 * 100)::DOUBLE + 0.0 AS pct_now, n_late
FROM y
"""

YEARLY_ENDPOINTS_SQL = f"""
WITH {CLEANED_CTES}, {ROLLUP_CTES}
SELECT ticker, year, first_date, fc AS first_close, last_date, lc AS last_close, n AS n_rows
FROM r
"""

YEAR_TO_DATE_CHANGE_SQL = f"""
WITH {CLEANED_CTES}, {ROLLUP_CTES}
SELECT q.ticker, q.date, q.received_at, q.close, r.fc AS year_first_close,
       (q.close - r.fc) / r.fc * 100 AS ytd_pct
FROM cq q JOIN r ON q.ticker = r.ticker AND year(q.date) = r.year
"""

YEARLY_CHANGE_LAGS_SQL = f"""
WITH {YEARLY_CTES}
SELECT ticker, company_name, year, pct_change,
       lag(pct_change, 1) OVER w AS prev1_pct, lag(pct_change, 2) OVER w AS prev2_pct
FROM ys WINDOW w AS (PARTITION BY ticker, company_name ORDER BY year)
"""

TOP_GAINERS_PER_YEAR_SQL = f"""
WITH {YEARLY_CTES}
SELECT year, rk::INTEGER AS rank, ticker, company_name, pct_change FROM (
  SELECT *, rank() OVER (PARTITION BY year ORDER BY pct_change DESC) AS rk FROM ys
  WHERE pct_change IS NOT NULL) t
WHERE rk <= 10
"""

YEARLY_STATS_PROFILE_DIFF_SQL = f"""
WITH {CLEANED_CTES}, {ROLLUP_CTES},
b AS (SELECT r.ticker, nm.name AS company_name, r.year,
             printf('%.2f', (lc - fc) / fc * 100)::DOUBLE + 0.0 AS pct_even,
             round(((lc - fc) / fc * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE + 0.0 AS pct_half_up,
             printf('%.2f', av)::DOUBLE + 0.0 AS avg_even,
             round(av::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE + 0.0 AS avg_half_up
      FROM r LEFT JOIN nm ON r.ticker = nm.ticker)
SELECT * FROM b
WHERE pct_even IS DISTINCT FROM pct_half_up OR avg_even IS DISTINCT FROM avg_half_up
"""


def _stats(spark: SparkSession, base_dir: str, rounding: str) -> DataFrame:
    return ops.yearly_stats(cleaned_quotes(spark, base_dir),
                            cleaned_companies(spark, base_dir), rounding=rounding)


def store_with_report(spark: SparkSession, base_dir: str, df: DataFrame, name: str,
                      order_by: list[str] | None = None) -> DataFrame:
    """Store a result table, write its one-file CSV report, return the table."""
    table = materialize(spark, df, job_dir(spark, base_dir, name, "table"))
    write_csv_report(table, job_dir(spark, base_dir, name, "report"), order_by=order_by)
    return table


def yearly_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Task 1 with ties-to-even rounding; writes the CSV report."""
    return store_with_report(spark, base_dir, _stats(spark, base_dir, "half_even"), "yearly_stats")


def yearly_stats_half_up(spark: SparkSession, base_dir: str) -> DataFrame:
    """Task 1 with decimal half-up rounding; writes the CSV report."""
    return store_with_report(spark, base_dir, _stats(spark, base_dir, "half_up"), "yearly_stats_half_up")


def yearly_stats_one_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Task 1 with one company name per ticker; writes tab-separated rows."""
    stats = ops.yearly_stats(cleaned_quotes(spark, base_dir), cleaned_companies(spark, base_dir),
                             join="lookup", latest_opens=True)
    table = materialize(spark, stats, job_dir(spark, base_dir, "yearly_stats_one_name", "table"))
    write_tsv_report(table, job_dir(spark, base_dir, "yearly_stats_one_name", "report"))
    return table


def monthly_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The yearly statistics per calendar month."""
    return ops.monthly_stats(cleaned_quotes(spark, base_dir), cleaned_companies(spark, base_dir))


def yearly_change_as_known(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each yearly change as known a month after year end, beside today's value."""
    return ops.change_as_known(cleaned_quotes(spark, base_dir))


def yearly_stats_profile_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys where the two rounding rules disagree."""
    return ops.yearly_stats_profile_diff(cleaned_quotes(spark, base_dir),
                                         cleaned_companies(spark, base_dir))


def yearly_endpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last trading day per ticker and year, with closes."""
    return ops.yearly_endpoints(cleaned_quotes(spark, base_dir))


def year_to_date_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cleaned row's close against its ticker's first close of the year."""
    return ops.year_to_date_change(staged(cleaned_quotes(spark, base_dir), "cleaned"))


def yearly_change_lags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each yearly change beside the two previous observed years' changes."""
    return ops.yearly_change_lags(_stats(spark, base_dir, "half_even"))


def top_gainers_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten largest yearly changes of each year, ties at the cut kept."""
    return ops.top_gainers_per_year(_stats(spark, base_dir, "half_even"))
