"""Language identification with sparse multinomial logistic regression on character n-grams.

A text is lower-cased and reduced to its letters and single spaces. Its hashed 2- and 3-grams, weighted
by TF-IDF, feed a model that follow-the-regularised-leader trains with elastic-net penalties, so that
useless n-grams keep a weight of zero. A temperature fitted on held-back texts calibrates the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.sources.tables import read_table

BUCKETS = 1 << 16
UNKNOWN = "und"
# Relative frequencies are small numbers; this brings a typical weighted n-gram near one.
_SCALE = 50.0


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def gram_hashes(text: str | None) -> np.ndarray:
    """The bucket of every 2-gram and 3-gram of the text's letters; empty without letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    codes = np.where(_letters()[codes], codes, 32).astype(np.uint32)
    codes = np.concatenate(([32], codes, [32])).astype(np.uint32)
    codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
    if len(codes) < 2:
        return np.empty(0, np.uint32)
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA6B)
    triples = (pairs[:-1] ^ (pairs[:-1] >> np.uint32(15))) * np.uint32(0xC2B2AE35) + codes[2:] * np.uint32(0x27D4EB2F)
    grams = np.concatenate((pairs, triples))
    return (grams ^ (grams >> np.uint32(13))) * np.uint32(0x9E3779B1) >> np.uint32(16)


def _softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return shifted / shifted.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """Languages, the weight of each n-gram bucket for each language (IDF included), and biases."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; `und` and 0 for a text without letters."""
        grams = gram_hashes(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        total = np.array([weights[grams].sum(dtype=np.float64) for weights in self.weights])
        chances = _softmax(self.bias + _SCALE * total / len(grams))
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def train_ftrl(features: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, count: int, epochs: int = 3,
               alpha: float = 0.3, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights (buckets and a last row for the bias, classes) after FTRL-proximal over the examples."""
    z, n = np.zeros((BUCKETS + 1, count)), np.zeros((BUCKETS + 1, count))

    def weights(zs: np.ndarray, ns: np.ndarray) -> np.ndarray:
        shrunk = np.sign(zs) * np.maximum(np.abs(zs) - l1, 0)
        return -shrunk / ((beta + np.sqrt(ns)) / alpha + l2)

    for _ in range(epochs):
        for (buckets, values), label in zip(features, classes, strict=True):
            zs, ns = z[buckets], n[buckets]
            current = weights(zs, ns)
            error = _softmax(values @ current)
            error[label] -= 1
            gradient = values[:, None] * error
            grown = ns + gradient**2
            z[buckets] = zs + gradient - (np.sqrt(grown) - np.sqrt(ns)) / alpha * current
            n[buckets] = grown
    return weights(z, n)


def _fit(sample: pd.DataFrame, idf: np.ndarray) -> LanguageModel:
    """Train on four fifths of the sample and calibrate the temperature on the rest."""
    languages = sorted(sample["lang"].unique())
    features, classes = [], []
    for text, lang in zip(sample["text"], sample["lang"], strict=True):
        grams = gram_hashes(text)
        if len(grams):
            buckets, counts = np.unique(grams, return_counts=True)
            values = _SCALE * counts / len(grams) * idf[buckets]
            features.append((np.append(buckets, BUCKETS), np.append(values, 1.0)))
            classes.append(languages.index(lang))
    held = np.arange(len(features)) % 5 == 4
    weights = train_ftrl([f for f, h in zip(features, held, strict=True) if not h],
                         np.array(classes)[~held] if classes else [], len(languages))
    logits = np.array([values @ weights[buckets] for (buckets, values), h in zip(features, held, strict=True) if h])
    temperature = 1.0
    if len(logits):
        actual = np.array(classes)[held]
        loss = lambda t: -np.log(np.maximum(_softmax(logits / t)[np.arange(len(actual)), actual], 1e-12)).mean()
        temperature = min(np.geomspace(0.1, 10, 41), key=loss)
    return LanguageModel(languages, np.ascontiguousarray((weights[:-1] * idf[:, None] / temperature).T, np.float32),
                         weights[-1] / temperature)


def fit_language_model(docs: DataFrame, texts_per_language: int = 1_500) -> LanguageModel:
    """Learn from the rows of `docs` (text, lang) in which neither is null.

    Document frequencies cover all those rows. The weights are fitted on about `texts_per_language`
    texts of each language, drawn by a hash of the text, in a single task.
    """
    docs = docs.select("text", "lang").where("text is not null and lang is not null")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(BUCKETS, dtype=np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                seen[np.unique(gram_hashes(text.as_py()))] += 1
            total += batch.num_rows
        buckets = np.flatnonzero(seen)
        yield pa.record_batch({"bucket": pa.array(np.append(buckets, BUCKETS), pa.int64()),
                               "texts": pa.array(np.append(seen[buckets], total), pa.int64())})

    found = (docs.select("text").mapInArrow(frequencies, "bucket long, texts long")
             .groupBy("bucket").agg(F.sum("texts").alias("texts")).toPandas())  # one row per bucket
    texts = np.zeros(BUCKETS + 1)
    texts[found["bucket"]] = found["texts"]
    idf = np.log((1 + texts[-1]) / (1 + texts[:-1])) + 0.1

    sizes = dict(docs.groupBy("lang").count().collect())
    if not sizes:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    drawn = (docs.where(draw < share[F.col("lang")]).withColumn("place", F.xxhash64("text", F.lit("place")))
             .dropDuplicates(["place", "lang"]))  # a text with many copies counts once

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = [batch for batch in batches if len(batch)]
        if sample:
            model = _fit(pd.concat(sample).sort_values(["place", "lang"], kind="stable"), idf)
            yield pd.DataFrame({"languages": [model.languages], "weights": [model.weights.tobytes()],
                                "bias": [model.bias]})

    row = drawn.repartition(1).mapInPandas(
        train, "languages array<string>, weights binary, bias array<double>").first()
    weights = np.frombuffer(row["weights"], np.float32).reshape(len(row["languages"]), BUCKETS)
    return LanguageModel(row["languages"], weights, np.array(row["bias"]))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`docs` with lang_pred and score (the probability of that language) for each whole text.

    A text that is null or has no letter is `und` with score 0. Every row and column stays; columns
    of `docs` that are named lang_pred or score are replaced.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(text) for text in texts], columns=["lang_pred", "score"])

    found = docs.select(F.struct("*").alias("row"), predict("text").alias("found"))
    return found.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in ("lang_pred", "score")], "found.*")


def held_out() -> Column:
    """Whether a document is kept from training: a third of them, by the checksum of doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the language of every document with a model of those that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    model = fit_language_model(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
