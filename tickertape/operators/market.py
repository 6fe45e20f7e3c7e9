"""Market-wide views of the current bars: a daily index and reports per sector or exchange and year, and a backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertape.functions.numeric import exact_sum, pct_change, round_half_even


def daily_index(latest: DataFrame) -> DataFrame:
    """Chain the mean log change of all tickers, day by day, into an index that starts at 100.

    The last step runs over one row per trading day.
    """
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("date"))
    changes = latest.select("date", "close", before.alias("before"))
    days = changes.groupBy("date").agg(
        F.count("before").alias("n_tickers"),
        F.count_if(F.col("close") > F.col("before")).alias("n_up"),
        F.count_if(F.col("close") < F.col("before")).alias("n_down"),
        F.coalesce(F.avg(F.ln(F.col("close") / F.col("before"))), F.lit(0.0)).alias("step"))
    total = F.sum("step").over(Window.orderBy("date"))
    return days.select("date", "n_tickers", "n_up", "n_down", (F.exp(total) * 100).alias("index_level"))


def ticker_years(latest: DataFrame) -> DataFrame:
    """ticker, year, the first and last close, the change between them in percent, and the volume."""
    years = latest.groupBy("ticker", F.year("date").alias("year")).agg(
        F.min_by("close", "date").alias("first"), F.max_by("close", "date").alias("last"),
        exact_sum("volume").alias("volume"))
    return years.withColumn("change", pct_change("first", "last"))


def group_years(latest: DataFrame, groups: DataFrame, by: str = "sector") -> DataFrame:
    """Per sector (or what `by` names) and year: the change of its summed closes, its top gainer and its most traded ticker.

    `groups` holds the distinct pairs of ticker and group.
    """
    years = ticker_years(latest).withColumn("change", round_half_even("change"))
    top = lambda value: F.min_by(F.struct("ticker", value), F.struct(-F.col(value), F.col("ticker")))
    report = years.join(groups, "ticker").groupBy(by, "year").agg(
        F.count(F.lit(1)).alias("n_tickers"),
        round_half_even(pct_change(F.sum("first"), F.sum("last"))).alias("pct_change"),
        top("change").alias("gainer"), top("volume").alias("traded"))
    return report.select(by, "year", "n_tickers", "pct_change", F.col("gainer.ticker").alias("top_gainer"),
                         F.col("gainer.change").alias("top_gainer_pct"),
                         F.col("traded.ticker").alias("top_volume_ticker"),
                         F.col("traded.volume").cast("decimal(38,0)").alias("top_volume"))


def momentum_backtest(latest: DataFrame, parts: int = 10) -> DataFrame:
    """Hold one in `parts` tickers, those that gained most in the year before, and compare with all tickers.

    Only tickers with bars in both years take part. Ties at the cut are all held. The last step runs over
    one row per year.
    """
    years = ticker_years(latest).select("ticker", "year", "change")
    before = years.select("ticker", (F.col("year") + 1).alias("year"), round_half_even("change").alias("gained"))
    of_year = Window.partitionBy("year")
    ranked = years.join(before, ["ticker", "year"]).select(
        "*", F.rank().over(of_year.orderBy(F.desc("gained"))).alias("rank"), F.count(F.lit(1)).over(of_year).alias("n"))
    held = F.col("rank") <= F.ceil(F.col("n") / parts)
    report = ranked.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_candidates"),
        F.array_sort(F.collect_list(F.when(held, F.col("ticker")))).alias("tickers"),
        F.avg(F.when(held, F.col("change"))).alias("return_pct"), F.avg("change").alias("market_pct"))
    growth = F.product(1 + F.col("return_pct") / 100).over(Window.orderBy("year"))
    return report.select("*", (growth * 100).alias("value"))


def max_drawdown(latest: DataFrame) -> DataFrame:
    """Each ticker's deepest fall from an earlier peak: the earliest trough and the latest peak that give it.

    A ticker has one bar per trading day, so its history is small, however many rows the feed sends.
    """
    before = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    bars = latest.select("ticker", "date", "close", F.max(F.struct("close", "date")).over(before).alias("peak"))
    fall = F.when(F.col("close") < F.col("peak.close"), (F.col("peak.close") - F.col("close")) / F.col("peak.close"))
    falls = bars.select("ticker", F.struct(
        (-fall).alias("depth"), F.col("date").alias("trough_date"), F.col("close").alias("trough_close"),
        F.col("peak.date").alias("peak_date"), F.col("peak.close").alias("peak_close")).alias("f"))
    deepest = falls.groupBy("ticker").agg(F.min(F.when(F.col("f.depth").isNotNull(), F.col("f"))).alias("f"))
    return deepest.select("ticker", (-F.coalesce("f.depth", F.lit(-0.0)) * 100).alias("drawdown_pct"),
                          "f.peak_date", "f.peak_close", "f.trough_date", "f.trough_close")
