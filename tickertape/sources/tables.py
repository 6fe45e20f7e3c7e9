"""Typed readers for the input tables.

Schemas are declared rather than inferred, so a scan never runs an extra
inference pass and every job sees the same types whatever the files hold.
Filters and projections applied later reach the Parquet scan through
Catalyst (``PushedFilters`` / ``ReadSchema`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickertape.session import path_exists
from tickertape.sources.csv import read_raw_csv

QUOTES_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("received_at", T.TimestampType()),
])

QUOTE_COLUMNS = [f.name for f in QUOTES_SCHEMA.fields]
PRICE_COLUMNS = ["open", "close", "adj_close", "low", "high"]

COMPANIES_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
])

COMPANY_COLUMNS = [f.name for f in COMPANIES_SCHEMA.fields]

QUOTE_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

VENDOR_HISTORY_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("issuer", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
])

_SCHEMAS = {
    "quotes": QUOTES_SCHEMA,
    "companies": COMPANIES_SCHEMA,
    "company_updates": COMPANIES_SCHEMA,
    "quote_lines": QUOTE_LINES_SCHEMA,
    "vendor_history": VENDOR_HISTORY_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a folder, typed when known.

    The table is ``name.parquet``. Where the folder has none but a
    ``name.csv`` with a header, that is read with the same types.
    """
    reader = spark.read
    csv_path = f"{base_dir.rstrip('/')}/{name}.csv"
    if name in _SCHEMAS and not path_exists(spark, table_path(base_dir, name)) and path_exists(spark, csv_path):
        return read_raw_csv(spark, csv_path, _SCHEMAS[name])
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw price feed: one row per delivered daily bar."""
    return read_table(spark, base_dir, "quotes")


def read_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw company master."""
    return read_table(spark, base_dir, "companies")


def read_quote_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw text lines of the CSV delivery files."""
    return read_table(spark, base_dir, "quote_lines")
