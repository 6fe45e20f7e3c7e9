"""Streaming sources, the streaming cleaner and keyed upserts for micro-batches."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickertape.functions.numeric import exact_sum
from tickertape.operators.cleaning import complete_row, in_date_range, positive
from tickertape.session import path_exists
from tickertape.sources.sinks import finish_replacement, read_stored, replace_partitions
from tickertape.sources.tables import QUOTE_COLUMNS, QUOTES_SCHEMA

# The cleaned table has one folder per year of arrival.
CLEAN_SCHEMA = T.StructType([*QUOTES_SCHEMA.fields, T.StructField("received_year", T.IntegerType())])


# Files land with any timestamp, such as restored or copied ones. By default, Spark would skip
# those that are a week older than the newest it has seen.
_ANY_AGE = "36500d"


def quote_stream(spark: SparkSession, base_dir: str, pattern: str = "quotes*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The price feed as a stream of the Parquet files that match ``pattern`` in ``base_dir``.

    A match may be a file or a folder of part files. A backlog is one batch,
    or micro-batches of at most ``max_files_per_trigger`` files.
    """
    reader = spark.readStream.schema(QUOTES_SCHEMA).option("maxFileAge", _ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{base_dir.rstrip('/')}/{pattern}")


def table_stream(spark: SparkSession, path: str) -> DataFrame:
    """The cleaned table as a stream of its new files.

    A backlog is one batch. Late rows touch most periods of a keyed table, so
    every further batch would rewrite much of it again.
    """
    return (spark.readStream.schema(CLEAN_SCHEMA).option("maxFileAge", _ANY_AGE)
            .parquet(path).select(*QUOTE_COLUMNS))


def clean_stream(stream: DataFrame) -> DataFrame:
    """Every cleaning rule that needs neither global statistics nor other rows.

    Rows with a null or NaN, a non-positive close or volume, or a date
    outside 1970-2018 are dropped.
    """
    return stream.select(*QUOTE_COLUMNS).where(
        complete_row() & positive("close") & positive("volume") & in_date_range("date"))


def rows_not_stored(rows: DataFrame, known: DataFrame) -> DataFrame:
    """The rows that ``known`` doesn't hold, each once.

    Copies share all their values, so dealing out both inputs by ranges of received_at brings copies
    together. The same ranges keep a year of arrival in few tasks, so the result can be written by year
    as it is; rows received at one instant are spread by ticker and date.
    """
    both = rows.select(*QUOTE_COLUMNS, F.lit(False).alias("stored")).unionByName(
        known.select(*QUOTE_COLUMNS, F.lit(True).alias("stored")))
    return (both.repartitionByRange("received_at", "ticker", "date").groupBy(*QUOTE_COLUMNS)
            .agg(F.max("stored").alias("stored")).where(~F.col("stored")).drop("stored"))


def append_new_rows(spark: SparkSession, rows: DataFrame, table_path: str) -> None:
    """Append the rows that the cleaned table doesn't hold yet, each once.

    Copies share their received_at, so only the stored rows of the batch's
    span of arrival are compared: the folders of its years, and in them the
    row groups that overlap it. A row is kept however late it comes, and a
    batch that is replayed after a stop adds nothing twice.
    """
    known = read_stored(spark, table_path, CLEAN_SCHEMA)
    if path_exists(spark, table_path):
        first, last, first_year, last_year = rows.agg(
            F.min(F.unix_micros("received_at")), F.max(F.unix_micros("received_at")),
            F.min(F.year("received_at")), F.max(F.year("received_at"))).first()
        if first is None:
            return
        known = known.where(
            F.col("received_year").between(first_year, last_year)
            & F.col("received_at").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last))))
    (rows_not_stored(rows, known).withColumn("received_year", F.year("received_at"))
     .write.mode("append").partitionBy("received_year").parquet(table_path))


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def upsert_by_key(spark: SparkSession, rows: DataFrame, table_path: str, keys: list[str],
                  partition_col: str = "year") -> None:
    """Replace the stored rows of every key in ``rows`` by the rows given.

    The table is partitioned by ``partition_col`` (a function of the key).
    The partitions that the rows touch are found first (a few values), so
    only those are read and rewritten; what a stop has cut short is finished
    first. Re-applying the same rows leaves the table unchanged.
    """
    if not path_exists(spark, table_path):
        rows.write.mode("overwrite").partitionBy(partition_col).parquet(table_path)
        return
    finish_replacement(spark, table_path, rows.schema, partition_col)
    rows = rows.persist(StorageLevel.DISK_ONLY)
    touched = [row[0] for row in rows.select(partition_col).distinct().collect()]
    stored = read_stored(spark, table_path, rows.schema).where(F.col(partition_col).isin(touched))
    merged = stored.join(rows.select(*keys).distinct(), keys, "left_anti").unionByName(rows)
    replace_partitions(spark, merged, table_path, partition_col)
    rows.unpersist()


def yearly_state(stream: DataFrame) -> DataFrame:
    """Streaming aggregate per (ticker, year) that the yearly statistics finish from.

    The endpoints are kept as the least and greatest (date, received_at,
    close) triples, so a late row of any year moves them correctly.
    """
    order = F.struct("date", "received_at", "close")
    return stream.groupBy("ticker", F.year("date").alias("year")).agg(
        F.min(order).alias("first_row"), F.max(order).alias("last_row"),
        F.min("low").alias("min_price"), F.max("high").alias("max_price"),
        exact_sum("volume").alias("sum_volume"), F.count(F.lit(1)).alias("n_rows"))


def finish_state(state: DataFrame) -> DataFrame:
    """Unrounded yearly rollup rows (as the batch rollup names them) from the state."""
    return state.select(
        "ticker", F.col("year").cast("int").alias("year"),
        F.col("first_row.close").alias("first_close"), F.col("last_row.close").alias("last_close"),
        "min_price", "max_price",
        (F.col("sum_volume").cast("double") / F.col("n_rows")).alias("mean_volume"))
