"""The price history that analysts use, and what was known of it at an earlier instant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertape.operators.latest import LATEST_ORDER
from tickertape.operators.quality import range_violation

BAR_COLUMNS = ["open", "close", "adj_close", "low", "high", "volume"]


def gather_bars(feed: DataFrame, delivered: DataFrame) -> DataFrame:
    """Cleaned feed rows and usable delivered bars together, tickers repaired, with any range violation.

    `rank` orders the bars of a ticker and day: feed bars before delivered ones, the later received or
    delivered before earlier ones.
    """
    none = {c: F.lit(None).cast(kind) for c, kind in feed.dtypes if c in LATEST_ORDER}
    from_feed = F.struct(F.lit(1).alias("source"), *LATEST_ORDER, F.lit("").alias("file_name"), F.lit(0).cast("bigint").alias("line_no"))
    from_file = F.struct(F.lit(0).alias("source"), *[none[c].alias(c) for c in LATEST_ORDER], "file_name", "line_no")
    ticker = F.upper(F.regexp_replace("ticker", r"^[ \t\r\n]+|[ \t\r\n]+$", "")).alias("ticker")
    parts = [rows.select(ticker, "date", *BAR_COLUMNS, F.lit(source).alias("source"), rank.alias("rank"))
             for rows, source, rank in ((feed, "feed", from_feed), (delivered, "file", from_file))]
    return parts[0].unionByName(parts[1]).withColumn("violation", range_violation())


def price_history(bars: DataFrame, master: DataFrame) -> DataFrame:
    """The best bar per ticker and day of `bars` (see `gather_bars`), with its company in the merged master."""
    kept = bars.where("violation is null").groupBy("ticker", "date").agg(
        F.max_by(F.struct(*BAR_COLUMNS, "source"), "rank").alias("b")).select("ticker", "date", "b.*")
    companies = master.select("ticker", F.col("name").alias("company_name"), "exchange", "sector")
    return kept.join(companies, "ticker", "left")


def bars_as_of(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """`requests` (with ticker and as_of), each with the bar that was valid for its ticker at that instant.

    Valid is the bar of the latest day among those received by then; among several of one day, the
    current-bar order decides. Bars and requests are lined up by month and ticker, so that no ticker's
    whole feed meets in one task; what earlier months leave behind is one bar per month.
    """
    order = [c for c in LATEST_ORDER if c != "received_at"]
    bar = F.struct(F.col("date").alias("bar_date"), "received_at", *order)
    request = F.struct(*requests.columns)
    known = bars.select("ticker", F.col("received_at").alias("at"), bar.alias("bar"), F.lit(None).cast(
        requests.select(request.alias("r")).schema["r"].dataType).alias("request"))
    asked = requests.select("ticker", F.col("as_of").alias("at"), F.lit(None).cast(
        known.schema["bar"].dataType).alias("bar"), request.alias("request"))
    events = known.unionByName(asked).withColumn("month", F.trunc(F.to_date("at"), "month"))
    # A bar received at the very instant is known, so equal instants count as one.
    so_far = Window.partitionBy("ticker", "month").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    months = events.groupBy("ticker", "month").agg(F.max("bar").alias("last"))
    earlier = Window.partitionBy("ticker").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = months.select(F.col("ticker").alias("t"), F.col("month").alias("m"), F.max("last").over(earlier).alias("carried"))
    found = events.withColumn("in_month", F.max("bar").over(so_far)).where("request is not null").join(
        carried, F.col("ticker").eqNullSafe(F.col("t")) & F.col("month").eqNullSafe(F.col("m")), "left")
    valid = F.greatest("in_month", "carried").alias("valid")
    return found.select("request.*", valid).select(
        *requests.columns, "valid.bar_date", "valid.close", "valid.volume", "valid.received_at")
