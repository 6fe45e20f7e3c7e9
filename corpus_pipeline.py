"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, base_dir), where `docs` holds what the stage before it has kept, and
returns the documents that it keeps, with their columns as they were; the last returns packed pieces.
`run` stores every stage's result as a table that the next stage reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.llm.language_id import UNKNOWN, fit_language_model, held_out, identify_languages
from tickertape.llm.ngram_join import document_number, ngram_jaccard_join
from tickertape.llm.packing import pack_documents
from tickertape.llm.storage import stored, tokenizer_path
from tickertape.llm.toxicity import fit_toxicity_model, score_toxicity
from tickertape.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without letters and those in which no language stands out from the others.

    Documents that mix languages stay.
    """
    model = fit_language_model(docs.where(~held_out()))
    found = identify_languages(docs.select(F.struct("*").alias("document"), "text"), model)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.3)).select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are predicted to be toxic. Null and empty texts stay."""
    model = fit_toxicity_model(docs, read_table(spark, base_dir, "labels").where(~held_out()))
    found = score_toxicity(docs.select(F.struct("*").alias("document"), "text"), model)
    return found.where("predicted = 0").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates, once.

    Documents without a doc_id go before those with one. Null and empty texts stay.
    """
    numbered = docs.select(F.struct("*").alias("document"), document_number().alias("doc_id"), "text")
    kept = ngram_jaccard_join(numbered).where("kept").select("doc_id")
    return numbered.join(kept, "doc_id", "left_semi").select("document.*").dropDuplicates(["doc_id", "text"])


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 token ids. A null or empty text is its end id alone."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language ID", keep_known_languages),
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in `base_dir` and return the packed pieces."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
