"""Sinks: tables and reports, each replacing earlier output.

Tables are Parquet. Reports are small, so they are written as one CSV, TSV
or text file by funnelling the finished rows through one task; this is only
used on aggregated results, never on the raw feed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertape.session import path_exists, work_dir


def _norm(path: str) -> str:
    return path.rstrip("/").replace("file://", "").replace("file:", "")


def refuse_overwrite_of_input(output: str, *inputs: str) -> None:
    """Raise if an output path is one of the input paths."""
    out = _norm(output)
    for src in inputs:
        if src and out == _norm(src):
            raise ValueError(f"refusing to write over the input {src}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write a Parquet table, replacing earlier output by default."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a table and return the table read back.

    The read-back DataFrame has no lineage to the computation, so later
    stages start from the stored rows and a lost executor costs only a
    re-read.
    """
    write_table(df, path, partition_by)
    return spark.read.parquet(path)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new staging folder and read back, for results that a job uses several times."""
    spark = df.sparkSession
    path = work_dir(spark, "staging", f"{name}-{uuid.uuid4().hex[:12]}")
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A stored table with its declared schema; no rows if nothing was written yet.

    A job that stopped during its first write may leave a folder without a
    single file, from which no schema could be inferred.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has made, such as its staging folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def _pending(table_path: str) -> str:
    return f"{table_path}-pending"


def _apply(spark: SparkSession, staging: str, table_path: str, schema: T.StructType, partition_col: str) -> None:
    rows = spark.read.schema(schema).parquet(staging)
    (rows.hint("rebalance", partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(table_path))
    spark.createDataFrame([("",)], "value string").write.mode("overwrite").text(_pending(table_path))


def finish_replacement(spark: SparkSession, table_path: str, schema: T.StructType, partition_col: str) -> None:
    """Repeat a replacement of partitions that an earlier run began but may not have ended."""
    if path_exists(spark, _pending(table_path)):
        for row in spark.read.schema("value string").text(_pending(table_path)).where("value != ''").collect():
            _apply(spark, row.value, table_path, schema, partition_col)


def replace_partitions(spark: SparkSession, rows: DataFrame, table_path: str, partition_col: str) -> None:
    """Replace the partitions of a table that ``rows`` fall into; ``rows`` may be read from that table.

    Spark deletes a partition before it moves the new one in. So the rows are first stored in a staging
    folder, whose name is noted beside the table. After a stop, `finish_replacement` goes on from there.
    """
    staging = work_dir(spark, "staging", f"replace-{uuid.uuid4().hex[:12]}")
    rows.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(staging)
    spark.createDataFrame([(staging,)], "value string").write.mode("overwrite").text(_pending(table_path))
    _apply(spark, staging, table_path, rows.schema, partition_col)
    delete_folder(spark, staging)


def write_csv_report(df: DataFrame, path: str, header: bool = True, sep: str = ",",
                     order_by: list[str] | None = None) -> None:
    """One CSV file with a header; quotes doubled inside quoted fields."""
    out = df.coalesce(1)
    if order_by:
        out = df.repartition(1).sortWithinPartitions(*order_by)
    (out.write.mode("overwrite")
        .option("header", header).option("sep", sep)
        .option("quote", '"').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path))


def write_tsv_report(df: DataFrame, path: str) -> None:
    """Tab-separated rows without a header, no quoting."""
    (df.coalesce(1).write.mode("overwrite")
        .option("header", False).option("sep", "\t").option("quote", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path))


def write_text_report(df: DataFrame, line: str, path: str,
                      order_by: list[str] | None = None) -> None:
    """One text line per row, from the string column ``line``."""
    out = df.select(F.col(line).alias("value"), *(order_by or []))
    out = out.repartition(1).sortWithinPartitions(*order_by) if order_by else out.coalesce(1)
    out.select("value").write.mode("overwrite").text(path)
