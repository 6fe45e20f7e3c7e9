"""Tables in the shared folder that operators write to cut lineage or hand over files."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tickertape.session import work_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder under the shared root that no other call uses; Spark creates it on writing."""
    return work_dir(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows once and return them as read back: a lost executor costs only a reread."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
