"""Tickers that stop sending rows while the feed goes on."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertape.sources.sinks import read_stored

SILENCE_SCHEMA = "ticker string, last_received_at timestamp, silent_at timestamp, batch_id bigint"
_LAST_SCHEMA = "ticker string, last timestamp, feed_end timestamp, batch_id bigint"


def report_silences(spark: SparkSession, batch: DataFrame, batch_id: int, out: str, days: int = 30) -> None:
    """Append the silences that a batch of raw rows (ticker, received_at) reveals.

    A ticker is silent once a row of the feed comes more than ``days`` days after its last. The state is
    one row per ticker, with the end of the feed, in a partition of its own for each batch. A batch that
    is repeated after a stop starts from the state of the one before it and replaces its own results, so
    no silence is lost or told twice.
    """
    # Gaps of many days lie between the days on which a ticker sends, however many rows it sends.
    spans = batch.groupBy("ticker", F.to_date("received_at").alias("day")).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last")).drop("day")
    state = read_stored(spark, f"{out}/last", _LAST_SCHEMA).where(F.col("batch_id") == batch_id - 1)
    seen = spans.withColumn("told_until", F.lit(None).cast("timestamp")).unionByName(
        state.select("ticker", F.col("last").alias("first"), "last", F.col("feed_end").alias("told_until")))
    seen = seen.persist(StorageLevel.DISK_ONLY)
    feed_end = seen.agg(F.max(F.greatest("last", "told_until"))).scalar()
    following = F.lead("first").over(Window.partitionBy("ticker").orderBy("first", "last"))
    silent_at = F.col("last") + F.expr(f"INTERVAL {24 * days} HOURS")
    found = seen.select("*", F.coalesce(following, feed_end).alias("next"), silent_at.alias("silent_at")).where(
        (F.col("next") > F.col("silent_at")) & ~F.coalesce(F.col("told_until") > F.col("silent_at"), F.lit(False)))
    last = seen.groupBy("ticker").agg(F.max("last").alias("last")).withColumn("feed_end", feed_end)
    for rows, name in ((found.select("ticker", F.col("last").alias("last_received_at"), "silent_at"), "silences"), (last, "last")):
        (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{out}/{name}"))
    seen.unpersist()
