"""The whole analysis from one entry point.

Clean both tables, compute the yearly statistics and the trend groups, write
every output (each replacing earlier output), and report row counts. Each
stage reads the stored table of the stage before it, so a rerun after a stop
recomputes nothing it does not need and always produces the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.operators.cleaning import clean_companies, clean_quotes
from tickertape.operators.trends import calendar_runs, group_calendar_runs, trend_label
from tickertape.operators.yearly import yearly_stats
from tickertape.plans.trends import CALENDAR_RUNS_CTES
from tickertape.plans.yearly import YEARLY_CTES
from tickertape.session import job_dir
from tickertape.sources.sinks import materialize, refuse_overwrite_of_input, write_csv_report
from tickertape.sources.tables import read_companies, read_quotes, table_path

# Row counts of every stage of the run.
STOCK_ANALYSIS_RUN_SQL = f"""
WITH {YEARLY_CTES}, {CALENDAR_RUNS_CTES}
SELECT 'quotes_raw' AS stage, (SELECT count(*) FROM quotes)::BIGINT AS rows
UNION ALL SELECT 'quotes_clean', (SELECT count(*) FROM cq)
UNION ALL SELECT 'companies_raw', (SELECT count(*) FROM companies)
UNION ALL SELECT 'companies_clean', (SELECT count(*) FROM cc)
UNION ALL SELECT 'yearly_stats', (SELECT count(*) FROM ys)
UNION ALL SELECT 'trend_runs', (SELECT count(*) FROM runs)
UNION ALL SELECT 'trend_groups',
    (SELECT count(*) FROM (SELECT y, p FROM runs GROUP BY y, p HAVING count(*) >= 2) g)
"""

STAGES = ["quotes_raw", "quotes_clean", "companies_raw", "companies_clean", "yearly_stats",
          "trend_runs", "trend_groups"]


def _count(df: DataFrame, stage: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.lit(stage).alias("stage"), "rows")


def run_analysis(spark: SparkSession, base_dir: str, output: str) -> DataFrame:
    """Run every stage, writing under ``output``; return the stage row counts."""
    refuse_overwrite_of_input(output, base_dir, table_path(base_dir, "quotes"),
                              table_path(base_dir, "companies"))
    quotes = read_quotes(spark, base_dir)
    companies = read_companies(spark, base_dir)
    cq = materialize(spark, clean_quotes(quotes), f"{output}/clean_quotes")
    cc = materialize(spark, clean_companies(companies), f"{output}/clean_companies")
    ys = materialize(spark, yearly_stats(cq, cc), f"{output}/yearly_stats/table")
    write_csv_report(ys, f"{output}/yearly_stats/report")
    runs = materialize(spark, calendar_runs(cq, cc), f"{output}/trend_runs")
    groups = materialize(spark, group_calendar_runs(runs), f"{output}/trend_groups/table")
    report = groups.select(trend_label(groups).alias("trend"),
                           F.array_join("companies", ", ").alias("companies"))
    write_csv_report(report, f"{output}/trend_groups/report")
    counted = [quotes, cq, companies, cc, ys, runs, groups]
    result = _count(counted[0], STAGES[0])
    for df, stage in zip(counted[1:], STAGES[1:]):
        result = result.unionByName(_count(df, stage))
    return result


def stock_analysis_run(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The whole run with outputs under the session's shared working folder."""
    return run_analysis(spark, base_dir, output or job_dir(spark, base_dir, "stock_analysis_run"))
