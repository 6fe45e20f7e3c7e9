"""Yearly statistics per ticker: change, lowest low, highest high, mean volume.

The plan aggregates first and joins second. Prices are rolled up per
(ticker, year) in one hash-partitioned aggregate with map-side partial
aggregation, so the one hot ticker is combined where it is read and only one
small row per ticker-year crosses the shuffle. The company names are joined
to those rows afterwards: a ticker with k distinct cleaned names gives k
rows, and equal company rows do not change results.

Endpoints follow an explicit order, so repeats of a trading day (intraday
snapshots, restatements) give the same answer on every run: rows are ordered
by date, then received_at, then close; the first row's close opens the year
and the last row's close ends it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertape.functions.numeric import exact_sum, pct_change, round_to
from tickertape.operators.skew import join_lookup


def with_year(prices: DataFrame) -> DataFrame:
    return prices.withColumn("year", F.year("date"))


def yearly_rollup(prices: DataFrame, keys: tuple[str, ...] = ("ticker",),
                  latest_opens: bool = False) -> DataFrame:
    """One row per key and calendar year with the unrounded statistics.

    Rows are ordered by date, then received_at, then close: the first row's
    close opens the year and the last row's close ends it, picked with
    ``min_by``/``max_by`` over that order. The aggregate is computed
    partially in every map task (rows of a hot ticker, or of any hot day,
    are folded where they are read) and only one partial row per key, year
    and task crosses the shuffle. Ordering by a struct makes Spark use its
    sort-based aggregate for this step; it is exact on ties and spills.

    With ``latest_opens``, the row of the first date that was received last
    opens the year, as on the last date.

    Columns: keys, year, first_date, last_date, first_close, last_close,
    min_price, max_price, mean_volume, n_rows.
    """
    order = F.struct("date", "received_at", "close")
    opening = F.struct(F.col("date"), -F.unix_micros("received_at"), -F.col("close")) if latest_opens else order
    return (with_year(prices)
            .groupBy(*keys, "year")
            .agg(F.min("date").alias("first_date"),
                 F.max("date").alias("last_date"),
                 F.min_by("close", opening).alias("first_close"),
                 F.max_by("close", order).alias("last_close"),
                 F.min("low").alias("min_price"),
                 F.max("high").alias("max_price"),
                 (exact_sum("volume").cast("double") / F.count(F.lit(1))).alias("mean_volume"),
                 F.count(F.lit(1)).alias("n_rows")))


def company_names(companies: DataFrame) -> DataFrame:
    """Distinct (ticker, company_name) pairs of a cleaned company table."""
    return companies.select("ticker", F.col("name").alias("company_name")).distinct()


def attach_names(rows: DataFrame, companies: DataFrame, how: str = "left") -> DataFrame:
    """Join rows to every distinct cleaned name of their exact ticker."""
    return rows.join(company_names(companies), on="ticker", how=how)


def one_name_per_ticker(companies: DataFrame) -> DataFrame:
    """(ticker, company_name) with one name per ticker: the least, for determinism."""
    return companies.groupBy("ticker").agg(F.min("name").alias("company_name"))


UNKNOWN = "Unknown"
YEARLY_COLUMNS = ["ticker", "company_name", "year", "pct_change", "min_price",
                  "max_price", "avg_volume"]


def finish_yearly(rolled: DataFrame, rounding: str = "half_even") -> DataFrame:
    """Round and select the report columns of a named yearly rollup."""
    return rolled.select(
        "ticker", "company_name", F.col("year").cast("int").alias("year"),
        round_to(pct_change("first_close", "last_close"), rounding).alias("pct_change"),
        F.col("min_price").cast("double").alias("min_price"),
        F.col("max_price").cast("double").alias("max_price"),
        round_to("mean_volume", rounding).alias("avg_volume"))


def yearly_stats(prices: DataFrame, companies: DataFrame, rounding: str = "half_even",
                 join: str = "left", latest_opens: bool = False) -> DataFrame:
    """Task 1: per ticker, company name and year, the yearly statistics.

    ``prices`` and ``companies`` are cleaned tables. ``rounding`` is
    ``half_even`` (Python's rule on the binary value) or ``half_up``
    (decimal rounding of the shortest text). ``join`` is ``left`` (no company
    gives a null name), ``inner``, or ``lookup`` (one name per ticker, the
    least, and 'Unknown' for a ticker without one). ``latest_opens`` is that
    of ``yearly_rollup``.
    """
    rolled = yearly_rollup(prices, latest_opens=latest_opens)
    if join == "lookup":
        named = rolled.join(one_name_per_ticker(companies), "ticker", "left").fillna(
            UNKNOWN, subset=["company_name"])
    else:
        named = attach_names(rolled, companies, how=join)
    return finish_yearly(named, rounding)


def monthly_stats(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """The yearly statistics per calendar month, named by the month's first day."""
    rolled = yearly_rollup(prices.withColumn("month", F.trunc("date", "month")), keys=("ticker", "month"))
    named = attach_names(rolled, companies)
    return named.select("ticker", "company_name", "month",
                        round_to(pct_change("first_close", "last_close"), "half_even").alias("pct_change"),
                        "min_price", "max_price", round_to("mean_volume", "half_even").alias("avg_volume"))


def change_as_known(prices: DataFrame) -> DataFrame:
    """Each yearly change now, and as the rows received before February of the next year gave it."""
    deadline = F.unix_date(F.make_date(F.year("date") + 1, F.lit(2), F.lit(1))).cast("bigint") * 86_400_000_000
    late = F.unix_micros("received_at") >= deadline
    opening = F.struct(F.col("date"), -F.unix_micros("received_at"), -F.col("close"))
    closing = F.struct("date", "received_at", "close")

    def change(kept: Column) -> Column:
        return round_to(pct_change(F.min_by("close", F.when(kept, opening)),
                                   F.max_by("close", F.when(kept, closing))), "half_even")

    return prices.groupBy("ticker", F.year("date").alias("year")).agg(
        change(~late).alias("pct_then"), change(F.lit(True)).alias("pct_now"), F.count_if(late).alias("n_late"))


def yearly_stats_both_roundings(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Yearly statistics carrying both rounding rules from one rollup."""
    named = attach_names(yearly_rollup(prices), companies)
    change = pct_change("first_close", "last_close")
    return named.select(
        "ticker", "company_name", F.col("year").cast("int").alias("year"),
        round_to(change, "half_even").alias("pct_even"),
        round_to(change, "half_up").alias("pct_half_up"),
        round_to("mean_volume", "half_even").alias("avg_even"),
        round_to("mean_volume", "half_up").alias("avg_half_up"))


def yearly_stats_profile_diff(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Keys where the two rounding rules give different change or mean volume."""
    both = yearly_stats_both_roundings(prices, companies)
    differs = (~F.col("pct_even").eqNullSafe(F.col("pct_half_up"))
               | ~F.col("avg_even").eqNullSafe(F.col("avg_half_up")))
    return both.where(differs).select("ticker", "company_name", "year", "pct_even",
                                      "pct_half_up", "avg_even", "avg_half_up")


def yearly_endpoints(prices: DataFrame) -> DataFrame:
    """First and last trading day per ticker and year, with their closes."""
    rolled = yearly_rollup(prices)
    return rolled.select("ticker", F.col("year").cast("int").alias("year"), "first_date",
                         "first_close", "last_date", "last_close", "n_rows")


def year_to_date_change(prices: DataFrame) -> DataFrame:
    """Every row's close against the first close of its ticker's year.

    The year openers are a small aggregate joined back on (ticker, year) in
    a way that no ticker's rows have to meet in one task.
    """
    openers = yearly_rollup(prices).select("ticker", "year",
                                           F.col("first_close").alias("year_first_close"))
    rows = with_year(prices).select("ticker", "year", "date", "received_at", "close")
    joined = join_lookup(rows, openers, ["ticker", "year"])
    return joined.select(
        "ticker", "date", "received_at", "close", "year_first_close",
        (F.try_divide(F.col("close") - F.col("year_first_close"), F.col("year_first_close"))
         * F.lit(100.0)).alias("ytd_pct"))


def yearly_change_lags(yearly: DataFrame) -> DataFrame:
    """Each yearly change beside those of the two previous observed years."""
    from pyspark.sql import Window
    w = Window.partitionBy("ticker", "company_name").orderBy("year")
    return yearly.select("ticker", "company_name", "year", "pct_change",
                         F.lag("pct_change", 1).over(w).alias("prev1_pct"),
                         F.lag("pct_change", 2).over(w).alias("prev2_pct"))


def top_gainers_per_year(yearly: DataFrame, k: int = 10) -> DataFrame:
    """The k largest yearly changes of each year, rows tied at the cut kept."""
    from pyspark.sql import Window
    w = Window.partitionBy("year").orderBy(F.col("pct_change").desc())
    ranked = yearly.where(F.col("pct_change").isNotNull()).withColumn("rank", F.rank().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "year", F.col("rank").cast("int").alias("rank"), "ticker", "company_name", "pct_change")
