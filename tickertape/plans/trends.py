"""Trend jobs (Task 3): flat runs, trend groups and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.operators import trends as ops
from tickertape.operators.cleaning import clean_companies
from tickertape.operators.master import ticker_sectors
from tickertape.plans.cleaning import CLEAN_FULL_MASTER_SQL, CLEAN_QUOTES_SQL, MISSING_SQL
from tickertape.plans.common import cleaned_companies, cleaned_quotes, full_master
from tickertape.plans.yearly import CLEANED_CTES
from tickertape.session import job_dir
from tickertape.sources.sinks import materialize, write_csv_report, write_text_report

_ENDS = "ORDER BY date, received_at, close"

# Whole-number changes (ties to even) per ticker, cleaned name and year.
_NAMED_CHANGES = f"""
r AS (SELECT ticker, year(date)::INTEGER AS year,
             (last(close {_ENDS}) - first(close {_ENDS})) / first(close {_ENDS}) * 100 AS ch
      FROM cq GROUP BY ticker, year(date)),
nm AS (SELECT DISTINCT ticker, name FROM cc),
c AS (SELECT r.ticker, nm.name AS company_name, r.year, round_even(r.ch, 0)::BIGINT AS p
      FROM r LEFT JOIN nm ON r.ticker = nm.ticker)
"""

FLAT_RUNS_SQL = f"""
WITH {CLEANED_CTES}, {_NAMED_CHANGES}
SELECT a.ticker, a.company_name, a.year AS year1, a.p AS pct_change
FROM c a
JOIN c b ON b.ticker = a.ticker AND b.company_name IS NOT DISTINCT FROM a.company_name
        AND b.year = a.year + 1 AND b.p = a.p
JOIN c d ON d.ticker = a.ticker AND d.company_name IS NOT DISTINCT FROM a.company_name
        AND d.year = a.year + 2 AND d.p = a.p
"""

FLAT_PAIRS_SQL = f"""
WITH {CLEANED_CTES}, {_NAMED_CHANGES}
SELECT a.ticker, a.company_name, a.year AS year1, a.p AS pct_change
FROM c a
JOIN c b ON b.ticker = a.ticker AND b.company_name IS NOT DISTINCT FROM a.company_name
        AND b.year = a.year + 1 AND b.p = a.p
"""

LONGEST_FLAT_STREAK_SQL = f"""
WITH {CLEANED_CTES}, {_NAMED_CHANGES},
f AS (SELECT *, CASE WHEN lag(year) OVER w = year - 1 AND lag(p) OVER w = p THEN 0 ELSE 1 END AS nw
      FROM c WINDOW w AS (PARTITION BY ticker, company_name ORDER BY year)),
g AS (SELECT *, sum(nw) OVER (PARTITION BY ticker, company_name ORDER BY year
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f),
s AS (SELECT ticker, company_name, min(year) AS start_year, max(year) AS end_year,
             (max(year) - min(year) + 1)::INTEGER AS n_years, min(p) AS pct_change
      FROM g GROUP BY ticker, company_name, sid),
b AS (SELECT *, row_number() OVER (PARTITION BY ticker, company_name
                                   ORDER BY n_years DESC, start_year) AS rn FROM s)
SELECT ticker, company_name, start_year, end_year, n_years, pct_change
FROM b WHERE rn = 1 AND n_years >= 2
"""

# Calendar runs since 2000 (tickers with one cleaned name, or none as 'Unknown').
CALENDAR_RUNS_CTES = f"""
tr AS (SELECT ticker, year(date)::INTEGER AS year,
              (last(close {_ENDS}) - first(close {_ENDS})) / first(close {_ENDS}) * 100 AS ch
       FROM cq WHERE date >= DATE '2000-01-01' GROUP BY ticker, year(date)),
k AS (SELECT ticker, count(DISTINCT name) AS k, min(name) AS name FROM cc GROUP BY ticker),
c AS (SELECT tr.ticker, coalesce(k.name, 'Unknown') AS name, tr.year,
             round_even(tr.ch, 0)::BIGINT AS p
      FROM tr LEFT JOIN k ON tr.ticker = k.ticker WHERE coalesce(k.k, 1) = 1),
runs AS (SELECT a.ticker, a.name, a.year AS y, a.p FROM c a
         JOIN c b ON b.ticker = a.ticker AND b.year = a.year + 1 AND b.p = a.p
         JOIN c d ON d.ticker = a.ticker AND d.year = a.year + 2 AND d.p = a.p)
"""

# Trend groups of at least two runs, from the calendar runs above.
GROUPS_OF_RUNS_SELECT = """
SELECT y::INTEGER AS year1, (y + 1)::INTEGER AS year2, (y + 2)::INTEGER AS year3,
       p AS pct_change, list_sort(list(name)) AS companies
FROM runs GROUP BY y, p HAVING count(*) >= 2
"""

TREND_GROUPS_SQL = f"WITH {CLEANED_CTES}, {CALENDAR_RUNS_CTES} {GROUPS_OF_RUNS_SELECT}"

TREND_GROUPS_BY_SECTOR_SQL = f"""
WITH cq AS ({CLEAN_QUOTES_SQL}), cc AS ({CLEAN_FULL_MASTER_SQL}), {CALENDAR_RUNS_CTES},
s AS (SELECT DISTINCT ticker, sector FROM cc WHERE sector NOT IN ({MISSING_SQL}))
SELECT sector, y::INTEGER AS year1, (y + 1)::INTEGER AS year2, (y + 2)::INTEGER AS year3,
       p AS pct_change, list_sort(list(name)) AS companies
FROM runs JOIN s USING (ticker) GROUP BY sector, y, p HAVING count(*) >= 2
"""

# Names linked through shared trend groups: reachability over star edges.
TREND_GROUP_COMPONENTS_SQL = f"""
WITH RECURSIVE {CLEANED_CTES}, {CALENDAR_RUNS_CTES},
g AS (SELECT list(name) AS members FROM runs GROUP BY y, p HAVING count(*) >= 2),
m AS (SELECT list_min(members) AS hub, unnest(members) AS name FROM g),
e AS (SELECT hub AS a, name AS b FROM m UNION SELECT name AS a, hub AS b FROM m),
reach(a, b) AS (SELECT DISTINCT name, name FROM m
                UNION SELECT r.a, e.b FROM reach r JOIN e ON r.b = e.a),
comp AS (SELECT a AS name, min(b) AS component FROM reach GROUP BY a)
SELECT name, component, (count(*) OVER (PARTITION BY component))::BIGINT AS component_size
FROM comp
"""

TREND_GROUPS_OBSERVED_YEARS_SQL = f"""
WITH {CLEANED_CTES},
r AS (SELECT ticker, year(date)::INTEGER AS year,
             first(close ORDER BY date, received_at DESC, close DESC) AS fc,
             last(close {_ENDS}) AS lc
      FROM cq GROUP BY ticker, year(date)),
nm AS (SELECT ticker, min(name) AS name FROM cc GROUP BY ticker),
c AS (SELECT r.ticker, coalesce(nm.name, 'Unknown') AS name, r.year,
             round_even((lc - fc) / fc * 100, 0)::BIGINT AS p
      FROM r LEFT JOIN nm ON r.ticker = nm.ticker),
s AS (SELECT *, lag(year, 2) OVER w AS y1, lag(year, 1) OVER w AS y2,
             lag(p, 2) OVER w AS p1, lag(p, 1) OVER w AS p2
      FROM c WINDOW w AS (PARTITION BY ticker ORDER BY year))
SELECT y1::INTEGER AS year1, y2::INTEGER AS year2, year::INTEGER AS year3, p AS pct_change,
       list_sort(list(name)) AS companies, count(*)::BIGINT AS n_companies
FROM s WHERE p1 = p AND p2 = p GROUP BY y1, y2, year, p HAVING count(*) >= 2
"""

TREND_GROUPS_RUN_ENDS_SQL = f"""
WITH {CLEANED_CTES},
r AS (SELECT ticker, year(date)::INTEGER AS year,
             (last(close {_ENDS}) - first(close {_ENDS})) / first(close {_ENDS}) * 100 AS ch
      FROM cq WHERE date >= DATE '2001-01-01' GROUP BY ticker, year(date)),
nm AS (SELECT DISTINCT ticker, name FROM cc),
c AS (SELECT r.ticker, nm.name, r.year, round(r.ch, 0)::BIGINT::VARCHAR || '%' AS label
      FROM r JOIN nm ON r.ticker = nm.ticker),
e AS (SELECT * FROM (SELECT *, lag(label, 1) OVER w AS l1, lag(label, 2) OVER w AS l2
                     FROM c WINDOW w AS (PARTITION BY ticker ORDER BY year, name)) t
      WHERE l1 = label AND l2 = label),
f AS (SELECT *, lead(year, 1) OVER w AS y2, lead(year, 2) OVER w AS y3
      FROM e WINDOW w AS (PARTITION BY ticker ORDER BY year, name))
SELECT year AS year1, y2::INTEGER AS year2, y3::INTEGER AS year3, label AS pct_change,
       array_to_string(list_sort(list(name)), ', ') AS company_names
FROM f WHERE y3 IS NOT NULL GROUP BY year, y2, y3, label
ORDER BY year1, pct_change
"""

TICKER_GAP_YEARS_SQL = f"""
WITH {CLEANED_CTES},
p AS (SELECT DISTINCT ticker, year(date)::INTEGER AS y FROM cq),
s AS (SELECT ticker, min(y) AS y0, max(y) AS y1 FROM p GROUP BY ticker),
g AS (SELECT ticker, unnest(range(y0 + 1, y1)) AS year FROM s WHERE y1 - y0 >= 2)
SELECT ticker, year::INTEGER AS year FROM g
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.ticker = g.ticker AND p.y = g.year)
"""


def flat_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every three-year run of equal whole-number change per ticker and company."""
    return ops.flat_runs(cleaned_quotes(spark, base_dir), cleaned_companies(spark, base_dir))


def flat_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every two-year run of equal whole-number change per ticker and company."""
    return ops.flat_runs(cleaned_quotes(spark, base_dir), cleaned_companies(spark, base_dir),
                         length=2)


def longest_flat_streak(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest stretch of consecutive years with one change, per ticker and company."""
    return ops.longest_flat_streak(cleaned_quotes(spark, base_dir),
                                   cleaned_companies(spark, base_dir))


def trend_groups_report(spark: SparkSession, base_dir: str, groups: DataFrame,
                        name: str) -> DataFrame:
    """Store trend groups and write the 'trend, companies' CSV report."""
    table = materialize(spark, groups, job_dir(spark, base_dir, name, "table"))
    report = table.select(ops.trend_label(table).alias("trend"),
                          F.array_join("companies", ", ").alias("companies"),
                          "year1", "pct_change")
    write_csv_report(report.select("trend", "companies"), job_dir(spark, base_dir, name, "report"))
    return table


def trend_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Task 3 over calendar years since 2000; writes the CSV report."""
    groups = ops.trend_groups(cleaned_quotes(spark, base_dir), cleaned_companies(spark, base_dir))
    return trend_groups_report(spark, base_dir, groups, "trend_groups")


def trend_groups_by_sector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trend groups whose companies share a sector, over the master and its additions."""
    master = clean_companies(full_master(spark, base_dir))
    return ops.sector_groups(ops.calendar_runs(cleaned_quotes(spark, base_dir), master), ticker_sectors(master))


def trend_groups_observed_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Task 3 over observed years, gaps allowed; writes one text line per group."""
    groups = ops.observed_year_groups(cleaned_quotes(spark, base_dir),
                                      cleaned_companies(spark, base_dir))
    name = "trend_groups_observed_years"
    table = materialize(spark, groups, job_dir(spark, base_dir, name, "table"))
    lines = table.select(ops.observed_report_line().alias("line"), "year1", "year2", "year3",
                         "pct_change")
    write_text_report(lines, "line", job_dir(spark, base_dir, name, "report"),
                      order_by=["year1", "year2", "year3", "pct_change"])
    return table


def trend_groups_run_ends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Task 3 as run-end years; writes the CSV report in text order."""
    groups = ops.run_end_groups(cleaned_quotes(spark, base_dir), cleaned_companies(spark, base_dir))
    name = "trend_groups_run_ends"
    table = materialize(spark, groups, job_dir(spark, base_dir, name, "table"))
    write_csv_report(table, job_dir(spark, base_dir, name, "report"), order_by=["year1", "pct_change"])
    return table.orderBy("year1", "pct_change")


def trend_group_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names linked through shared trend groups, with their component."""
    groups = materialize(spark, ops.trend_groups(cleaned_quotes(spark, base_dir),
                                                 cleaned_companies(spark, base_dir)),
                         job_dir(spark, base_dir, "trend_group_components", "groups"))
    nodes, edges = ops.component_edges(groups)
    return ops.connected_components(nodes, edges)


def ticker_gap_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar years missing inside each ticker's listing."""
    return ops.gap_years(cleaned_quotes(spark, base_dir))
