"""CSV and text sources: delivery files on disk, raw CSV tables, named views.

Raw CSV is read as text first and typed afterwards, so a value that does not
parse becomes null (or is rejected by the line parser) instead of failing
the scan or silently shifting columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertape.functions.text import MISSING_TOKENS


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             header: bool = True, infer_types: bool = False) -> DataFrame:
    """Read CSV with a header; a doubled quote inside a quoted field is one quote.

    With a schema the types are declared. Without one every column is text,
    unless ``infer_types`` lets Spark read the data once more to find them.
    """
    reader = (spark.read.option("header", header).option("quote", '"').option("escape", '"')
              .option("mode", "PERMISSIVE"))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", infer_types)
    return reader.csv(path)


def read_raw_csv(spark: SparkSession, path: str, schema: T.StructType,
                 na_values: list[str] = MISSING_TOKENS) -> DataFrame:
    """Read CSV as text, turn missing-value tokens into nulls, then type by ``schema``.

    Spark's own ``nullValue`` option takes a single token; here any of the
    tokens counts, and a value that cannot be converted becomes null.
    """
    text = read_csv(spark, path, T.StructType([T.StructField(f.name, T.StringType())
                                               for f in schema.fields]))
    cols = []
    for f in schema.fields:
        value = F.when(~F.col(f.name).isin(na_values), F.col(f.name))
        cols.append(value.try_cast(f.dataType).alias(f.name) if f.dataType != T.StringType()
                    else value.alias(f.name))
    return text.select(*cols)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as (file_name, line_no, line), line_no 1-based per file.

    A file may be read in several splits by different tasks. Within a task
    rows keep their order and ``monotonically_increasing_id`` grows by one
    per row, so a line's place in its split is its id minus the split's
    least id. Split sizes are counted, their running offsets within the file
    computed over the small table of splits, and each line numbered from
    them; no line is sorted.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_pos"), F.col("value").alias("line"))
    splits = raw.groupBy("file_name", "_split").agg(F.count(F.lit(1)).alias("_n"),
                                                   F.min("_pos").alias("_first"))
    before = (Window.partitionBy("file_name").orderBy("_split")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = splits.select("file_name", "_split", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = raw.join(offsets, ["file_name", "_split"])
    line_no = F.col("_offset") + F.col("_pos") - F.col("_first") + 1
    return numbered.select("file_name", line_no.cast("bigint").alias("line_no"), "line")


def register_views(spark: SparkSession, **tables: DataFrame) -> None:
    """Name DataFrames so SQL text can query them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
