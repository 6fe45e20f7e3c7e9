"""Inputs shared by the jobs: the cleaned tables, built lazily from raw ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertape.operators.cleaning import clean_companies, clean_quotes
from tickertape.sources.tables import read_companies, read_quotes, read_table


def cleaned_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_quotes(read_quotes(spark, base_dir))


def cleaned_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_companies(read_companies(spark, base_dir))


def full_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw company master with its later additions."""
    return read_companies(spark, base_dir).unionByName(read_table(spark, base_dir, "company_updates"))
