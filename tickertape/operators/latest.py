"""The current bar per ticker and day, and its upsert into a stored table.

The current bar is the row with the greatest received_at; rows received at
the same instant are ordered by close, volume, open, adj_close, low and high,
greatest first. Because "greatest under a total order" is associative and
commutative, merging batches one at a time in any order gives the same
table as one pass, and merging the same rows again changes nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertape.session import path_exists
from tickertape.sources.sinks import finish_replacement, read_stored, replace_partitions
from tickertape.sources.tables import QUOTE_COLUMNS, QUOTES_SCHEMA

LATEST_ORDER = ["received_at", "close", "volume", "open", "adj_close", "low", "high"]

_SCHEMA = T.StructType([*QUOTES_SCHEMA.fields, T.StructField("period", T.DateType())])


def latest_per_day(rows: DataFrame) -> DataFrame:
    """One row per (ticker, date): the latest received, by the order above."""
    best = rows.groupBy("ticker", "date").agg(F.max(F.struct(*LATEST_ORDER)).alias("r"))
    return best.select(*[F.col(f"r.{c}").alias(c) if c in LATEST_ORDER else c for c in QUOTE_COLUMNS])


def latest_by_date(rows: DataFrame) -> DataFrame:
    """`latest_per_day`, dealt out by ranges of date.

    Each task holds few periods, so the result can be written by period as it is.
    """
    return latest_per_day(rows.repartitionByRange("date", "ticker"))


def merge_latest(spark: SparkSession, updates: DataFrame, table_path: str,
                 granularity: str = "year") -> DataFrame:
    """Upsert ``updates`` into the keyed table at ``table_path``; return the table.

    The table is partitioned by ``period``, the ``granularity`` ('year' or
    'month') of ``date``. The periods that the updates touch are found first
    (a few values), so the stored table is read, merged and rewritten in
    those partitions only. Month folders suit a stream of small batches (a
    batch of recent bars and a few late ones rewrites a few months); year
    folders suit large batch loads. A merge that a stop has cut short is
    finished first, so no stored row is lost.
    """
    fresh = latest_by_date(updates.select(*QUOTE_COLUMNS)).withColumn("period", _period(granularity))
    if not path_exists(spark, table_path):
        (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("period").parquet(table_path))
        return read_latest(spark, table_path)
    finish_replacement(spark, table_path, _SCHEMA, "period")
    fresh.persist(StorageLevel.DISK_ONLY)
    touched = [row.period for row in fresh.select("period").distinct().collect()]
    current = read_stored(spark, table_path, _SCHEMA).where(F.col("period").isin(touched))
    merged = latest_per_day(current.select(*QUOTE_COLUMNS).unionByName(fresh.select(*QUOTE_COLUMNS)))
    replace_partitions(spark, merged.withColumn("period", _period(granularity)), table_path, "period")
    fresh.unpersist()
    return read_latest(spark, table_path)


def _period(granularity: str) -> Column:
    if granularity not in ("year", "month"):
        raise ValueError(f"unknown granularity: {granularity!r}")
    return F.trunc("date", granularity)


def read_latest(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored current-bar table, columns in their usual order and types."""
    return read_stored(spark, table_path, _SCHEMA).select(*QUOTE_COLUMNS)
