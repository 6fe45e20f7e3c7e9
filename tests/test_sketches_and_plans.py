"""Approximate aggregates within their stated error, and plan shapes."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from conftest import data_root
from tickertape.operators.cleaning import clean_quotes
from tickertape.operators.quality import (
    close_quantiles_by_year, distinct_tickers_by_year, heavy_tickers, heavy_tickers_exact,
)
from tickertape.operators.trends import trend_groups
from tickertape.operators.yearly import yearly_stats
from tickertape.plans.common import cleaned_companies, cleaned_quotes
from tickertape.sources.tables import read_quotes


def base(name="sf0.01"):
    return os.path.join(data_root(), name)


def test_quartiles_are_within_one_percent_in_rank(spark):
    cleaned = clean_quotes(read_quotes(spark, base()))
    closes = {}
    for r in cleaned.select(F.year("date").alias("y"), "close").collect():
        closes.setdefault(r.y, []).append(r.close)
    for r in close_quantiles_by_year(cleaned).collect():
        values = sorted(closes[r.year])
        n = len(values)
        assert r.n_rows == n and r.p25_close <= r.p50_close <= r.p75_close
        for q, v in ((0.25, r.p25_close), (0.5, r.p50_close), (0.75, r.p75_close)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_distinct_tickers_within_five_percent(spark):
    cleaned = clean_quotes(read_quotes(spark, base("sf0.1")))
    exact = {r.y: r.n for r in cleaned.groupBy(F.year("date").alias("y"))
             .agg(F.count_distinct("ticker").alias("n")).collect()}
    for r in distinct_tickers_by_year(cleaned).collect():
        if exact[r.year] < 100:
            assert r.approx_tickers == exact[r.year]
        else:
            assert abs(r.approx_tickers - exact[r.year]) <= 0.05 * exact[r.year]


def test_heavy_tickers_meet_the_share_bounds(spark):
    raw = read_quotes(spark, base("sf0.1"))
    n = raw.count()
    exact = {r.ticker: r["count"] for r in raw.groupBy("ticker").count().collect()}
    for job in (heavy_tickers, heavy_tickers_exact):
        got = {r.ticker: r.est_rows for r in job(raw).collect()}
        assert {t for t, c in exact.items() if c >= 0.01 * n} <= set(got)
        assert all(exact[t] >= 0.009 * n and abs(got[t] - exact[t]) <= 0.001 * n for t in got)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_the_main_jobs(spark):
    q, c = cleaned_quotes(spark, base()), cleaned_companies(spark, base())
    for df in (yearly_stats(q, c), trend_groups(q, c)):
        text = plan_text(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in text


def test_year_filter_reaches_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    df = trend_groups(cleaned_quotes(spark, base()), cleaned_companies(spark, base()))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "2000-01-01" in text
    physical = plan_text(df)
    assert "PushedFilters" in physical and "GreaterThanOrEqual(date,2000-01-01)" in physical


def test_windows_only_over_partitioned_yearly_rows(spark):
    q, c = cleaned_quotes(spark, base()), cleaned_companies(spark, base())
    assert "Window " not in plan_text(yearly_stats(q, c))
    text = plan_text(trend_groups(q, c))
    windows = [line for line in text.splitlines() if "Window [" in line]
    assert windows and all("windowspecdefinition(ticker" in line for line in windows)
    text = plan_text(yearly_stats(q, c))
    assert "partial_min_by" in text and "partial_max_by" in text
