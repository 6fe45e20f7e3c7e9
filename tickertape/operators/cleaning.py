"""Cleaning of the price feed and the company master, with step audits.

The price cleaning keeps, in this order: rows with no null or NaN in any
column, close > 0, volume > 0, rows within three global standard deviations
of the mean close, one row of each set of exact copies, and dates from
1970-01-01 to 2018-12-31. The mean and deviation are taken over the rows left
after the first three rules, so copies and out-of-range dates weigh in.

The global statistics are one scalar subquery (a one-row aggregate that Spark
runs as its own small job), so the filter stays a plain row predicate and no
join with the statistics is needed. Dropping copies is one hash aggregate
over all nine columns, combined map-side before its shuffle, whose keys
spread evenly even when one ticker or one set of copies is hot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertape.functions.numeric import is_valid_number
from tickertape.functions.text import is_missing, only_letters
from tickertape.sources.tables import COMPANY_COLUMNS, PRICE_COLUMNS, QUOTE_COLUMNS

FIRST_DATE = "1970-01-01"
LAST_DATE = "2018-12-31"
Z_LIMIT = 3.0

QUOTE_STEPS = ["nulls", "close", "volume", "zscore", "copies", "dates"]
COMPANY_STEPS = ["missing", "copies", "ticker", "name"]


def complete_row(columns: list[str] = QUOTE_COLUMNS) -> Column:
    """No column null, and no double column NaN."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & (is_valid_number(c) if c in PRICE_COLUMNS else F.col(c).isNotNull())
    return cond


def positive(c: str) -> Column:
    return F.coalesce(F.col(c) > 0, F.lit(False))


def in_date_range(c: str = "date", start: str = FIRST_DATE, end: str = LAST_DATE) -> Column:
    return F.col(c).between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def basic_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Steps 1 and 2 of the price cleaning: complete rows, positive close and volume."""
    return quotes.where(complete_row() & positive("close") & positive("volume"))


@dataclass(frozen=True)
class CloseStats:
    """Global mean and population deviation of close, as scalar subqueries."""
    n: Column
    mean: Column
    sd: Column


def close_stats(valid: DataFrame, value: str = "close") -> CloseStats:
    stats = valid.agg(F.count(F.lit(1)).alias("n"),
                      F.avg(value).alias("mean"),
                      F.stddev_pop(value).alias("sd"))
    return CloseStats(stats.select("n").scalar(),
                      stats.select("mean").scalar(),
                      stats.select("sd").scalar())


def zscore(value: Column, stats: CloseStats) -> Column:
    """(value - mean) / sd; null when the deviation is 0."""
    return F.try_divide(value - stats.mean, stats.sd)


def within_z(value: Column, stats: CloseStats, limit: float = Z_LIMIT) -> Column:
    return F.coalesce(F.abs(zscore(value, stats)) < F.lit(limit), F.lit(False))


def clean_quotes(quotes: DataFrame, z_limit: float = Z_LIMIT,
                 start: str = FIRST_DATE, end: str = LAST_DATE) -> DataFrame:
    """The cleaned price feed: the surviving rows with the input's columns."""
    valid = basic_valid_quotes(quotes.select(*QUOTE_COLUMNS))
    stats = close_stats(valid)
    kept = valid.where(within_z(F.col("close"), stats, z_limit))
    # The copy check folds copies inside each map task before the shuffle,
    # so even a set of copies holding a large share of the feed never lands
    # whole in one task.
    return kept.where(in_date_range("date", start, end)).distinct()


def clean_quotes_audit(quotes: DataFrame, z_limit: float = Z_LIMIT,
                       start: str = FIRST_DATE, end: str = LAST_DATE) -> DataFrame:
    """Rows entering and leaving each of the six cleaning steps.

    Two aggregates do all the counting: one pass over the feed for the four
    row rules, and one over the rows that pass them, grouped by whole row,
    for the copy and date rules.
    """
    quotes = quotes.select(*QUOTE_COLUMNS)
    s1 = complete_row()
    s2 = s1 & positive("close")
    s3 = s2 & positive("volume")
    valid = quotes.where(s3)
    stats = close_stats(valid)
    s4 = s3 & within_z(F.col("close"), stats, z_limit)

    def count_if(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    row_rules = quotes.agg(F.count(F.lit(1)).alias("n0"), count_if(s1).alias("n1"),
                           count_if(s2).alias("n2"), count_if(s3).alias("n3"),
                           count_if(s4).alias("n4"))
    distinct_rows = quotes.where(s4).groupBy(*QUOTE_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    copy_rules = distinct_rows.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n4"),
        F.count(F.lit(1)).alias("n5"),
        count_if(in_date_range("date", start, end)).alias("n6"))
    first = row_rules.selectExpr(
        "stack(4, 1, 'nulls', n0, n1, 2, 'close', n1, n2, "
        "3, 'volume', n2, n3, 4, 'zscore', n3, n4) AS (step_no, step, rows_in, rows_out)")
    second = copy_rules.selectExpr(
        "stack(2, 5, 'copies', n4, n5, 6, 'dates', n5, n6) AS (step_no, step, rows_in, rows_out)")
    return _typed_audit(first.unionByName(second))


def _typed_audit(df: DataFrame) -> DataFrame:
    return df.select(F.col("step_no").cast("int"), F.col("step").cast("string"),
                     F.coalesce(F.col("rows_in"), F.lit(0)).cast("bigint").alias("rows_in"),
                     F.coalesce(F.col("rows_out"), F.lit(0)).cast("bigint").alias("rows_out"))


def close_moments(quotes: DataFrame) -> DataFrame:
    """n, mean and population deviation of close over rows passing steps 1 and 2."""
    valid = basic_valid_quotes(quotes)
    return valid.agg(F.count(F.lit(1)).alias("n"),
                     F.avg("close").alias("mean_close"),
                     F.stddev_pop("close").alias("sd_close"))


def close_outliers(quotes: DataFrame, z_limit: float = Z_LIMIT) -> DataFrame:
    """Rows the global z-score rule removes, copies included, with their score."""
    valid = basic_valid_quotes(quotes.select(*QUOTE_COLUMNS))
    stats = close_stats(valid)
    z = zscore(F.col("close"), stats)
    scored = valid.withColumn("z", z)
    return scored.where(F.col("z").isNull() | (F.abs(F.col("z")) >= F.lit(z_limit)))


# ---------------------------------------------------------------- companies

def company_key_present() -> Column:
    return ~is_missing("ticker") & ~is_missing("name")


def clean_companies(companies: DataFrame) -> DataFrame:
    """The cleaned company master, upper-cased after the row rules.

    Copies are dropped before upper-casing, so rows that differ only in case
    survive as equal rows.
    """
    present = companies.select(*COMPANY_COLUMNS).where(company_key_present())
    kept = present.distinct().where(only_letters("ticker") & (F.length("name") > 0))
    return kept.select(F.upper("ticker").alias("ticker"), "exchange",
                       F.upper("name").alias("name"), "sector", "industry")


def clean_companies_audit(companies: DataFrame) -> DataFrame:
    """Rows entering and leaving each of the four company cleaning steps."""
    companies = companies.select(*COMPANY_COLUMNS)
    s1 = company_key_present()
    row_rules = companies.agg(
        F.count(F.lit(1)).alias("n0"),
        F.sum(F.when(s1, 1).otherwise(0)).cast("bigint").alias("n1"))
    distinct_rows = companies.where(s1).groupBy(*COMPANY_COLUMNS).agg(
        F.count(F.lit(1)).alias("c"))
    ticker_ok = only_letters("ticker")
    name_ok = ticker_ok & (F.length("name") > 0)
    copy_rules = distinct_rows.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n1"),
        F.count(F.lit(1)).alias("n2"),
        F.sum(F.when(ticker_ok, 1).otherwise(0)).cast("bigint").alias("n3"),
        F.sum(F.when(name_ok, 1).otherwise(0)).cast("bigint").alias("n4"))
    first = row_rules.selectExpr(
        "stack(1, 1, 'missing', n0, n1) AS (step_no, step, rows_in, rows_out)")
    second = copy_rules.selectExpr(
        "stack(3, 2, 'copies', n1, n2, 3, 'ticker', n2, n3, 4, 'name', n3, n4) "
        "AS (step_no, step, rows_in, rows_out)")
    return _typed_audit(first.unionByName(second))
