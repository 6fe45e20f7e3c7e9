"""Every job that is also written as SQL gives the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import os

import pytest

from conftest import data_root
from helpers import duck, same_rows
from tickertape.plans import (
    cleaning, deliveries, history, market, pipeline, quality, resize, streams, trends, yearly,
)

CASES = [
    (cleaning.clean_quotes, cleaning.CLEAN_QUOTES_SQL),
    (cleaning.clean_companies, cleaning.CLEAN_COMPANIES_SQL),
    (cleaning.clean_quotes_audit, cleaning.CLEAN_QUOTES_AUDIT_SQL),
    (cleaning.clean_companies_audit, cleaning.CLEAN_COMPANIES_AUDIT_SQL),
    (cleaning.close_moments, cleaning.CLOSE_MOMENTS_SQL),
    (cleaning.close_outliers, cleaning.CLOSE_OUTLIERS_SQL),
    (yearly.yearly_stats, yearly.YEARLY_STATS_SQL),
    (yearly.yearly_stats_half_up, yearly.YEARLY_STATS_HALF_UP_SQL),
    (yearly.yearly_stats_profile_diff, yearly.YEARLY_STATS_PROFILE_DIFF_SQL),
    (yearly.yearly_endpoints, yearly.YEARLY_ENDPOINTS_SQL),
    (yearly.year_to_date_change, yearly.YEAR_TO_DATE_CHANGE_SQL),
    (yearly.yearly_change_lags, yearly.YEARLY_CHANGE_LAGS_SQL),
    (yearly.top_gainers_per_year, yearly.TOP_GAINERS_PER_YEAR_SQL),
    (trends.flat_runs, trends.FLAT_RUNS_SQL),
    (trends.flat_pairs, trends.FLAT_PAIRS_SQL),
    (trends.longest_flat_streak, trends.LONGEST_FLAT_STREAK_SQL),
    (trends.trend_groups, trends.TREND_GROUPS_SQL),
    (trends.trend_groups_observed_years, trends.TREND_GROUPS_OBSERVED_YEARS_SQL),
    (trends.trend_groups_run_ends, trends.TREND_GROUPS_RUN_ENDS_SQL),
    (trends.ticker_gap_years, trends.TICKER_GAP_YEARS_SQL),
    (trends.trend_group_components, trends.TREND_GROUP_COMPONENTS_SQL),
    (quality.duplicate_quote_rows, quality.DUPLICATE_QUOTE_ROWS_SQL),
    (quality.restated_quotes, quality.RESTATED_QUOTES_SQL),
    (quality.price_range_violations, quality.PRICE_RANGE_VIOLATIONS_SQL),
    (quality.ticker_name_conflicts, quality.TICKER_NAME_CONFLICTS_SQL),
    (quality.companies_case_collisions, quality.COMPANIES_CASE_COLLISIONS_SQL),
    (quality.quotes_without_company, quality.QUOTES_WITHOUT_COMPANY_SQL),
    (quality.companies_without_quotes, quality.COMPANIES_WITHOUT_QUOTES_SQL),
    (quality.ticker_row_counts, quality.TICKER_ROW_COUNTS_SQL),
    (quality.ticker_coverage, quality.TICKER_COVERAGE_SQL),
    (quality.quote_lateness_by_year, quality.QUOTE_LATENESS_BY_YEAR_SQL),
    (quality.per_ticker_close_outliers, quality.PER_TICKER_CLOSE_OUTLIERS_SQL),
    (quality.latest_quotes, quality.LATEST_QUOTES_SQL),
    (resize.halve_clean_quotes, resize.HALVE_CLEAN_QUOTES_SQL),
    (deliveries.halve_quote_lines, resize.HALVE_QUOTE_LINES_SQL),
    (streams.stream_clean_quotes, streams.STREAM_CLEAN_QUOTES_SQL),
    (streams.stream_latest_quotes, streams.STREAM_LATEST_QUOTES_SQL),
    (streams.stream_yearly_stats, streams.STREAM_YEARLY_STATS_SQL),
    (streams.stream_trend_groups, streams.STREAM_TREND_GROUPS_SQL),
    (deliveries.ingest_delivery_files, deliveries.PARSE_QUOTE_LINES_SQL),
    (streams.stream_late_rows, streams.STREAM_LATE_ROWS_SQL),
    (deliveries.parse_quote_lines, deliveries.PARSE_QUOTE_LINES_SQL),
    (deliveries.reject_quote_lines, deliveries.REJECT_QUOTE_LINES_SQL),
    (deliveries.delivery_file_summary, deliveries.DELIVERY_FILE_SUMMARY_SQL),
    (deliveries.reconcile_deliveries, deliveries.RECONCILE_DELIVERIES_SQL),
    (deliveries.yearly_stats_from_lines, deliveries.YEARLY_STATS_FROM_LINES_SQL),
    (resize.double_companies, resize.DOUBLE_COMPANIES_SQL),
    (resize.yearly_stats_on_half, resize.YEARLY_STATS_ON_HALF_SQL),
    (resize.trend_groups_on_half, resize.TREND_GROUPS_ON_HALF_SQL),
    (yearly.yearly_stats_one_name, yearly.YEARLY_STATS_ONE_NAME_SQL),
    (yearly.monthly_stats, yearly.MONTHLY_STATS_SQL),
    (yearly.yearly_change_as_known, yearly.YEARLY_CHANGE_AS_KNOWN_SQL),
    (trends.trend_groups_by_sector, trends.TREND_GROUPS_BY_SECTOR_SQL),
    (market.merge_companies, market.MERGE_COMPANIES_SQL),
    (market.sector_year_report, market.SECTOR_YEAR_REPORT_SQL),
    (deliveries.csv_analysis_run, deliveries.CSV_ANALYSIS_RUN_SQL),
    (deliveries.backfill_quotes, deliveries.BACKFILL_QUOTES_SQL),
    (history.split_adjustments, history.SPLIT_ADJUSTMENTS_SQL),
    (history.quotes_as_of, history.QUOTES_AS_OF_SQL),
    (history.price_history_run, history.PRICE_HISTORY_RUN_SQL),
    (market.exchange_year_report, market.EXCHANGE_YEAR_REPORT_SQL),
    (market.max_drawdown, market.MAX_DRAWDOWN_SQL),
    (market.momentum_backtest, market.MOMENTUM_BACKTEST_SQL),
    (streams.stream_silent_tickers, streams.STREAM_SILENT_TICKERS_SQL),
    (pipeline.stock_analysis_run, pipeline.STOCK_ANALYSIS_RUN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    base = os.path.join(data_root(), folder)
    got = job(spark, base)
    result = duck(base).sql(sql)
    assert got.columns == list(result.columns)
    assert same_rows(got.collect(), result.fetchall())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_index_matches_sql(spark, folder):
    """The level multiplies thousands of daily means, so it is compared in proportion to its size."""
    base = os.path.join(data_root(), folder)
    got = {r.date: tuple(r)[1:] for r in market.market_daily_index(spark, base).collect()}
    want = {r[0]: r[1:] for r in duck(base).sql(market.MARKET_DAILY_INDEX_SQL).fetchall()}
    assert got.keys() == want.keys()
    for day, (*counts, level) in got.items():
        assert tuple(counts) == want[day][:3] and level == pytest.approx(want[day][3], rel=1e-10)


def test_every_filter_of_the_cleaning_removes_rows(spark):
    base = os.path.join(data_root(), "sf0.01")
    steps = cleaning.clean_quotes_audit(spark, base).orderBy("step_no").collect()
    assert [s.step for s in steps] == ["nulls", "close", "volume", "zscore", "copies", "dates"]
    for before, after in zip(steps, steps[1:]):
        assert before.rows_out == after.rows_in
    assert all(s.rows_out < s.rows_in for s in steps)
    assert steps[-1].rows_out == cleaning.clean_quotes(spark, base).count()
    outliers = cleaning.close_outliers(spark, base).count()
    assert outliers == steps[3].rows_in - steps[3].rows_out
