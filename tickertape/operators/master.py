"""The company master: one record per ticker, and the sectors that tickers belong to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertape.functions.text import is_missing, missing_to_null, only_letters
from tickertape.sources.tables import COMPANY_COLUMNS


def tidy(c: str) -> Column:
    """The text with single spaces and none at its ends; null if it means a missing value."""
    return missing_to_null(F.trim(F.regexp_replace(c, r"[ \t\r\n]+", " ")))


def merge_companies(companies: DataFrame) -> DataFrame:
    """One record per ticker from all rows that name it, whatever their case and spacing.

    Each attribute takes its most frequent value, the least of equally frequent ones. The other
    names are listed. Exact copies of rows count once.
    """
    rows = companies.select(*COMPANY_COLUMNS).distinct().select(*[tidy(c).alias(c) for c in COMPANY_COLUMNS])
    rows = rows.withColumns({"ticker": F.upper("ticker"), "name": F.upper("name")}).where(only_letters("ticker"))
    values = rows.select("ticker", F.explode(F.array(*[
        F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in COMPANY_COLUMNS])).alias("v"))
    counted = values.groupBy("ticker", "v.attribute", "v.value").agg(F.count(F.lit(1)).alias("n"))
    of = lambda attribute: (F.col("attribute") == attribute) & F.col("value").isNotNull()
    best = lambda attribute: F.min_by("value", F.when(of(attribute), F.struct(-F.col("n"), F.col("value"))))
    merged = counted.groupBy("ticker").agg(
        *[best(c).alias(c) for c in COMPANY_COLUMNS if c != "ticker"],
        F.array_sort(F.collect_list(F.when(of("name"), F.col("value")))).alias("names"),
        F.sum(F.when(F.col("attribute") == "ticker", F.col("n"))).alias("n_rows"))
    return merged.select("ticker", "name", F.filter("names", lambda x: x != F.col("name")).alias("other_names"),
                         "exchange", "sector", "industry", "n_rows")


def ticker_sectors(clean_companies: DataFrame) -> DataFrame:
    """Distinct (ticker, sector) pairs of the cleaned master; missing-value tokens are no sector."""
    return clean_companies.where(~is_missing("sector")).select("ticker", "sector").distinct()
