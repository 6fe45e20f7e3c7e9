"""Data-quality profiles of the feed and the company master.

Every profile is a grouped aggregate. Where a profile needs both a count of
rows and a count of distinct values per key, it aggregates twice, first by
(key, value) and then by key, so both levels are hash aggregates with
map-side combining and the hot ticker never lands in one task unreduced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertape.functions.numeric import is_valid_number
from tickertape.operators.skew import join_lookup
from tickertape.sources.tables import COMPANY_COLUMNS, QUOTE_COLUMNS

MICROS_PER_DAY = 86_400_000_000


def duplicate_rows(df: DataFrame, columns: list[str] = QUOTE_COLUMNS) -> DataFrame:
    """Distinct rows occurring at least twice, with their number of occurrences.

    Grouping treats null as equal to null and NaN as equal to NaN.
    """
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.where(F.col("occurrences") >= 2)


def company_case_collisions(clean_companies: DataFrame) -> DataFrame:
    """Cleaned company rows that occur more than once."""
    return duplicate_rows(clean_companies, COMPANY_COLUMNS)


def restated_days(clean_quotes: DataFrame) -> DataFrame:
    """Ticker-days held by two or more rows, with the close that arrived last."""
    by_close = clean_quotes.groupBy("ticker", "date", "close").agg(
        F.count(F.lit(1)).alias("c"), F.min("received_at").alias("r0"),
        F.max("received_at").alias("r1"))
    per_day = by_close.groupBy("ticker", "date").agg(
        F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("n_closes"),
        F.min("r0").alias("first_received"), F.max("r1").alias("last_received"),
        F.max_by("close", F.struct("r1", "close")).alias("latest_close"))
    return per_day.where(F.col("n_rows") >= 2).select(
        "ticker", "date", F.col("n_rows").cast("bigint"), F.col("n_closes").cast("bigint"),
        "first_received", "last_received", "latest_close")


def range_violation() -> Column:
    """What is wrong with a bar whose low exceeds high, or whose close or open lies outside [low, high]; else null."""
    low, high = F.col("low"), F.col("high")
    bounds = is_valid_number("low") & is_valid_number("high")

    def outside(c: str) -> Column:
        return is_valid_number(c) & ((F.col(c) < low) | (F.col(c) > high))

    return (F.when(~bounds, None)
            .when(low > high, "low_above_high")
            .when(outside("close"), "close_outside")
            .when(outside("open"), "open_outside"))


def range_violations(quotes: DataFrame) -> DataFrame:
    """Rows whose values contradict their own range, with the violation."""
    tagged = quotes.select(*QUOTE_COLUMNS, range_violation().alias("violation"))
    return tagged.where(F.col("violation").isNotNull())


def name_conflicts(clean_companies: DataFrame) -> DataFrame:
    """Tickers with two or more distinct names, names in code-point order."""
    names = clean_companies.where(F.col("name").isNotNull()).select("ticker", "name").distinct()
    grouped = names.groupBy("ticker").agg(F.array_sort(F.collect_list("name")).alias("names"))
    return (grouped.select("ticker", "names", F.size("names").cast("bigint").alias("n_names"))
            .where(F.col("n_names") >= 2))


def quotes_without_company(clean_quotes: DataFrame, clean_companies: DataFrame) -> DataFrame:
    """Tickers of the cleaned feed that no cleaned company names exactly."""
    per_ticker = clean_quotes.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))
    known = clean_companies.select("ticker").distinct()
    return per_ticker.join(known, "ticker", "left_anti").select(
        "ticker", F.col("n_rows").cast("bigint"), "first_date", "last_date")


def companies_without_quotes(clean_quotes: DataFrame, clean_companies: DataFrame) -> DataFrame:
    """Cleaned (ticker, name) pairs whose ticker has no cleaned price row."""
    traded = clean_quotes.select("ticker").distinct()
    pairs = clean_companies.select("ticker", "name").distinct()
    return pairs.join(traded, "ticker", "left_anti")


def ticker_row_counts(quotes: DataFrame) -> DataFrame:
    """Rows, distinct dates and share of all rows per exact ticker value."""
    per_day = quotes.groupBy("ticker", "date").agg(F.count(F.lit(1)).alias("c"))
    total = quotes.agg(F.count(F.lit(1)).alias("n")).scalar()
    per_ticker = per_day.groupBy("ticker").agg(
        F.sum("c").cast("bigint").alias("n_rows"), F.count("date").cast("bigint").alias("n_dates"))
    return per_ticker.select("ticker", "n_rows", "n_dates",
                             (F.col("n_rows") / total.cast("double")).alias("share"))


def ticker_coverage(clean_quotes: DataFrame) -> DataFrame:
    """Span, rows, dates and years present per ticker of the cleaned feed."""
    per_day = clean_quotes.groupBy("ticker", "date").agg(F.count(F.lit(1)).alias("c"))
    per_ticker = per_day.groupBy("ticker").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.sum("c").cast("bigint").alias("n_rows"), F.count("date").cast("bigint").alias("n_dates"),
        F.count_distinct(F.year("date")).cast("int").alias("n_years"))
    return per_ticker.select(
        "ticker", "first_date", "last_date", "n_rows", "n_dates", "n_years",
        (F.year("last_date") - F.year("first_date") + 1).cast("int").alias("span_years"))


def lateness_by_year(clean_quotes: DataFrame) -> DataFrame:
    """How late rows arrive, in days after their trading day, per year."""
    day_start = F.unix_date("date").cast("bigint") * F.lit(MICROS_PER_DAY)
    lag_days = (F.unix_micros("received_at") - day_start) / F.lit(float(MICROS_PER_DAY))
    next_year = (F.unix_date(F.make_date(F.year("date") + 1, F.lit(1), F.lit(1))).cast("bigint")
                 * F.lit(MICROS_PER_DAY))
    rows = clean_quotes.select(F.year("date").alias("year"), lag_days.alias("lag_days"),
                               (F.unix_micros("received_at") >= next_year).alias("after"))
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("lag_days").alias("mean_lag_days"),
        F.max("lag_days").alias("max_lag_days"),
        F.sum(F.when(F.col("after"), 1).otherwise(0)).cast("bigint").alias("n_after_year"),
    ).select(F.col("year").cast("int"), "n_rows", "mean_lag_days", "max_lag_days", "n_after_year")


def per_ticker_outliers(clean_quotes: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """Rows at least ``z_limit`` population deviations from their ticker's mean close.

    The per-ticker moments are a small aggregate joined back on ticker in a
    way that no ticker's rows have to meet in one task.
    """
    moments = clean_quotes.groupBy("ticker").agg(F.avg("close").alias("m"),
                                                 F.stddev_pop("close").alias("sd"))
    moments = moments.where(F.col("sd") > 0)
    joined = clean_quotes.select("ticker", "date", "received_at", "close")
    joined = join_lookup(joined, moments, ["ticker"])
    z = (F.col("close") - F.col("m")) / F.col("sd")
    return (joined.select("ticker", "date", "received_at", "close", z.alias("z"))
            .where(F.abs(F.col("z")) >= F.lit(z_limit)))


def heavy_tickers(quotes: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Tickers holding about ``share`` of all rows or more, in one bounded-memory pass.

    Spark's frequent-items sketch tracks ``tracked`` values per task, however
    many tickers there are. At most 1 / ``share`` tickers can be reported, so
    asking for twice as many loses none.
    """
    found = quotes.agg(F.count(F.lit(1)).alias("n"),
                       F.call_function("approx_top_k", F.col("ticker"), F.lit(int(2 / share)), F.lit(tracked)).alias("top"))
    return (found.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= F.col("n") * F.lit(share))
            .select(F.col("t.item").alias("ticker"), F.col("t.count").alias("est_rows")))


def heavy_tickers_exact(quotes: DataFrame, share: float = 0.01) -> DataFrame:
    """Tickers holding at least ``share`` of all rows, with exact counts."""
    counts = quotes.groupBy("ticker").agg(F.count(F.lit(1)).alias("est_rows"))
    total = quotes.agg(F.count(F.lit(1)).alias("n")).scalar()
    return counts.where(F.col("est_rows") >= total * F.lit(share)).select(
        "ticker", F.col("est_rows").cast("bigint"))


def close_quantiles_by_year(clean_quotes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of close per year (rank error at most n / accuracy)."""
    q = F.percentile_approx("close", [0.25, 0.5, 0.75], accuracy)
    per_year = clean_quotes.groupBy(F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
    return per_year.select(F.col("year").cast("int"), "n_rows",
                           F.col("q")[0].alias("p25_close"), F.col("q")[1].alias("p50_close"),
                           F.col("q")[2].alias("p75_close"))


def distinct_tickers_by_year(clean_quotes: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct tickers per year from mergeable HyperLogLog sketches.

    Sketches hold a list of hashed values until they fill, so small counts
    are exact; with 2^14 buckets the relative error is about 0.8%.
    """
    per_year = clean_quotes.groupBy(F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_agg("ticker", lg_config_k).alias("sketch"))
    return per_year.select(F.col("year").cast("int"), "n_rows",
                           F.hll_sketch_estimate("sketch").cast("bigint").alias("approx_tickers"))
