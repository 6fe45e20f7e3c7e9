"""A price history with adjusted closes: daily changes, and the splits and dividends it reveals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _by_date() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("date")


def usable_prices(history: DataFrame, *columns: str) -> DataFrame:
    """Distinct symbol, date and prices, where all of the prices are finite and above 0."""
    rows = history.select("symbol", "date", *columns).distinct()
    for c in columns:
        rows = rows.where((F.col(c) > 0) & (F.col(c) < float("inf")))
    return rows


def with_previous(history: DataFrame) -> DataFrame:
    """symbol, date, adj_close and the adj_close of the symbol's bar before; a first bar is left out."""
    rows = usable_prices(history, "adj_close").withColumn("previous", F.lag("adj_close").over(_by_date()))
    return rows.where("previous is not null")


def daily_changes(history: DataFrame) -> DataFrame:
    """symbol, date and the logarithm of the adjusted close over that of the bar before."""
    return with_previous(history).select("symbol", "date", F.ln(F.col("adj_close") / F.col("previous")).alias("change"))


def split_adjustments(history: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Days on which adj_close / close moves to another level, with the factor for earlier prices.

    A bar that alone leaves the level of both its neighbours is a wrong price and doesn't count. The
    cumulative factor takes in all later splits of the symbol.
    """

    def differ(later: Column | str, earlier: Column | str) -> Column:
        later, earlier = (F.col(c) if isinstance(c, str) else c for c in (later, earlier))
        return F.abs(later / earlier - 1) > tolerance

    ratios = usable_prices(history, "close", "adj_close").select(
        "symbol", "date", (F.col("adj_close") / F.col("close")).alias("ratio"))
    placed = ratios.select("*", F.lag("ratio").over(_by_date()).alias("before"), F.lead("ratio").over(_by_date()).alias("after"))
    wrong = differ("ratio", "before") & differ("after", "ratio") & ~differ("after", "before")
    kept = placed.where(~F.coalesce(wrong, F.lit(False))).withColumn("before", F.lag("ratio").over(_by_date()))
    splits = kept.where(differ("ratio", "before")).withColumn("factor", F.col("before") / F.col("ratio"))
    later = _by_date().rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return splits.select("symbol", "date", "factor", F.product("factor").over(later).alias("cumulative_factor"))
