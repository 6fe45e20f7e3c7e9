"""Incremental, exactly-once loading of delivery files.

Each distinct ``file_name`` is one delivery. A run loads the deliveries not
yet recorded in the load log: their accepted lines go to the loaded table,
their rejected lines to the quarantine, both partitioned by file name and
written with dynamic partition overwrite, and only then are the file names
appended to the log. If a run stops before the log is written, the next run
loads the same files again and overwrites exactly their partitions, so no
file is lost or repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.operators.deliveries import CLASSIFIED_SCHEMA, PARSED_COLUMNS, PARSED_SCHEMA, classify_lines
from tickertape.session import work_dir
from tickertape.sources.sinks import delete_folder, read_stored


def loaded_table(target: str) -> str:
    return f"{target}/loaded"


def quarantine_table(target: str) -> str:
    return f"{target}/quarantine"


def load_log(target: str) -> str:
    return f"{target}/load_log"


def pending_files(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """File names of ``lines`` that the load log does not hold yet."""
    files = lines.select("file_name").distinct()
    done = read_stored(spark, load_log(target), "file_name string, loaded_at timestamp")
    return files.join(done, "file_name", "left_anti")


def ingest_deliveries(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Load the pending deliveries of ``lines`` into ``target``; return the loaded table."""
    pending = pending_files(spark, lines, target)
    batch = lines.join(pending, "file_name", "left_semi")
    staging = work_dir(spark, "staging", f"ingest-{uuid.uuid4().hex[:12]}")
    classify_lines(batch).write.parquet(staging)
    staged = spark.read.schema(CLASSIFIED_SCHEMA).parquet(staging)
    if not staged.isEmpty():
        accepted = staged.where(F.col("status") == "accepted").select(*PARSED_COLUMNS)
        rejected = (staged.where(F.col("status") == "rejected")
                    .select("file_name", "line_no", "line", "reason"))
        for rows, path in ((accepted, loaded_table(target)), (rejected, quarantine_table(target))):
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("file_name").parquet(path))
        files = staged.select("file_name").distinct().withColumn("loaded_at", F.current_timestamp())
        files.write.mode("append").parquet(load_log(target))
    delete_folder(spark, staging)
    return read_loaded(spark, target)


def read_loaded(spark: SparkSession, target: str) -> DataFrame:
    return read_stored(spark, loaded_table(target), PARSED_SCHEMA).select(*PARSED_COLUMNS)


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    columns = ["file_name", "line_no", "line", "reason"]
    return read_stored(spark, quarantine_table(target),
                       "file_name string, line_no bigint, line string, reason string").select(*columns)
