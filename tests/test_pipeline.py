"""The whole run: stage counts agree with the single jobs, and every output is written."""

from __future__ import annotations

import glob
import os

from conftest import data_root
from tickertape.operators.cleaning import clean_companies, clean_quotes
from tickertape.operators.trends import calendar_runs, trend_groups
from tickertape.operators.yearly import yearly_stats
from tickertape.plans.pipeline import STAGES, run_analysis
from tickertape.sources.tables import read_companies, read_quotes


def test_stage_counts_and_outputs(spark, scratch):
    base = os.path.join(data_root(), "sf0.01")
    out = os.path.join(scratch, "run")
    counts = {r.stage: r.rows for r in run_analysis(spark, base, out).collect()}
    assert list(counts) == STAGES
    q, c = read_quotes(spark, base), read_companies(spark, base)
    cq, cc = clean_quotes(q), clean_companies(c)
    assert counts == {
        "quotes_raw": q.count(), "quotes_clean": cq.count(), "companies_raw": c.count(),
        "companies_clean": cc.count(), "yearly_stats": yearly_stats(cq, cc).count(),
        "trend_runs": calendar_runs(cq, cc).count(), "trend_groups": trend_groups(cq, cc).count()}
    (report,) = glob.glob(f"{out}/trend_groups/report/part-*.csv")
    lines = open(report).read().splitlines()
    assert lines[0] == "trend,companies" and len(lines) == counts["trend_groups"] + 1
    (yearly,) = glob.glob(f"{out}/yearly_stats/report/part-*.csv")
    assert open(yearly).readline().strip() == \
        "ticker,company_name,year,pct_change,min_price,max_price,avg_volume"
    again = {r.stage: r.rows for r in run_analysis(spark, base, out).collect()}
    assert again == counts


def test_refuses_to_write_into_the_input_folder(spark):
    base = os.path.join(data_root(), "sf0.001")
    try:
        run_analysis(spark, base, base)
    except ValueError:
        return
    raise AssertionError("expected a refusal")
