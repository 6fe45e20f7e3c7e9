"""Similarity join of texts by the Jaccard similarity of their word n-grams.

MinHash bands bring candidates together; pairs are then verified on the full n-gram sets. Texts with
equal sets form a class, and only one text of a class takes part, so copies cost nothing. The texts that
share a band gather under the smallest class among them, so that bands shared by the same texts make them
travel once. A pair is verified where its first common band gathers. A large gathering is split into blocks,
and each pair of blocks is verified in its own task: no task holds more than two blocks, no row is made per
pair, and no pair is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.llm.components import connected_components
from tickertape.llm.shingles import band_hashes, bands_for, fingerprint, shingle_set
from tickertape.llm.storage import stored
from tickertape.sources.tables import read_table

# Texts and characters that one block holds at most, but for a single longer text.
BLOCK_TEXTS = 2_000
BLOCK_CHARS = 16_000_000


def document_number() -> Column:
    """doc_id, or for rows without one a number drawn from the text, beyond all usual ids."""
    drawn = F.xxhash64("text").bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    return F.coalesce(F.col("doc_id").cast("long"), drawn)


def text_signatures(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """doc_id, number, the fingerprint of the n-gram set (null without words), length and MinHash bands."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, hashes = [], []
            for text in batch.column(2):
                shingles = shingle_set(text.as_py(), words)
                keys.append(fingerprint(shingles) if len(shingles) else None)
                hashes.append(band_hashes(shingles, bands, rows) if len(shingles) else None)
            yield pa.record_batch({
                "doc_id": batch.column(0), "number": batch.column(1), "class_key": pa.array(keys, pa.binary()),
                "chars": batch.column(3), "bands": pa.array(hashes, pa.list_(pa.int64()))})

    return docs.select(F.col("doc_id").cast("long"), document_number().alias("number"), "text",
                       F.coalesce(F.length("text"), F.lit(0)).alias("chars")).mapInArrow(
        sign, "doc_id long, number long, class_key binary, chars int, bands array<bigint>")


def _linked(texts: pd.DataFrame, words: int, similarity: float, bands: int) -> pd.DataFrame:
    """For each text of one or two blocks: the copies of texts linked to it, and a root of its links."""
    by_text = {text: shingle_set(text, words) for text in texts["text"].unique()}
    keys = {text: fingerprint(shingles) for text, shingles in by_text.items()}
    texts = texts[texts["text"].map(keys) == texts["class_key"]]  # a doc_id may have several texts
    texts = texts.drop_duplicates(["gathering", "class"]).sort_values(["gathering", "class"])
    gathering, block, copies = (texts[name].to_numpy() for name in ("gathering", "block", "copies"))
    values = np.unique(np.concatenate([np.empty(0, np.uint64), *by_text.values()]))
    places = {text: np.searchsorted(values, shingles) for text, shingles in by_text.items()}
    sets = [places[text] for text in texts["text"]]
    sizes, held = np.array([len(s) for s in sets], dtype=np.int64), np.zeros(len(values), dtype=bool)
    # By band, the class under which the text gathers; a negative number of its own where it is alone.
    under = np.repeat(-1 - np.arange(len(sets))[:, None], bands, axis=1)
    for row, shared in enumerate(texts["shared"]):
        for band in shared:
            under[row, band["band"]] = band["first"]
    ends = np.searchsorted(gathering, gathering, side="right")
    across = len(np.unique(block)) > 1  # pairs within a block are verified where it stands alone
    split = texts["split"].to_numpy()
    links, root = np.zeros(len(sets), dtype=np.int64), np.arange(len(sets))
    for one in range(len(sets) - 1):
        rest = slice(one + 1, ends[one])
        same = under[rest] == under[one]
        near = same.any(axis=1) & (under[one][same.argmax(axis=1)] == gathering[one])
        near &= np.minimum(sizes[rest], sizes[one]) >= similarity * np.maximum(sizes[rest], sizes[one]) - 1e-9
        if across and split[one]:
            near &= block[rest] != block[one]
        others = np.flatnonzero(near) + one + 1
        if not len(others):
            continue
        held[sets[one]] = True
        common = np.array([np.count_nonzero(held[sets[other]]) for other in others])
        held[sets[one]] = False
        others = others[common >= similarity * (sizes[one] + sizes[others] - common) - 1e-9]
        if len(others):
            links[one] += copies[others].sum()
            links[others] += copies[one]
            joined = np.unique(root[np.append(others, one)])
            if len(joined) > 1:
                within = slice(joined[0], ends[one])
                root[within][np.isin(root[within], joined)] = joined[0]
    found = links > 0
    classes, ids = texts["class"].to_numpy(), texts["class_id"].to_numpy()
    return pd.DataFrame({"class": classes[found], "class_id": ids[found], "links": links[found],
                         "root": classes[root[found]], "root_id": ids[root[found]]})


def ngram_jaccard_join(docs: DataFrame, words: int = 5, similarity: float = 0.8,
                       recall: float = 0.999) -> DataFrame:
    """Link texts whose sets of word n-grams have at least this Jaccard similarity.

    Takes `docs` (doc_id, text; other columns are ignored) and returns one row per document:

    - class_id: the smallest doc_id with the same n-gram set;
    - n_links: the other documents that are linked to it, copies included;
    - group_id: the smallest doc_id that links lead to, and kept: whether the document is that one.

    Words are separated by white space and compared in lower case. A text of fewer than `words`
    words counts as one n-gram. Texts that are null or have no words link with nothing. Rows that
    repeat a doc_id stay, and different texts of one doc_id have links of their own. Rows without a doc_id
    take part under their `document_number`. `recall` is the probability that a pair at exactly the threshold
    is found; pairs more alike are found more surely, and no pair below the threshold is linked.
    """
    bands, rows = bands_for(similarity, recall)
    signed = stored(text_signatures(docs, words, bands, rows), "signatures")
    # Numbered when stored: each class then has one number, whichever task reads it.
    classes = stored(signed.where("class_key is not null").groupBy("class_key").agg(
        F.min("number").alias("class_id"), F.count("*").alias("copies"), F.first("chars").alias("chars"),
        F.first("bands").alias("bands")).withColumn("class", F.monotonically_increasing_id()), "classes")

    banded = classes.select("class", F.posexplode("bands").alias("band", "hash"))
    firsts = (banded.groupBy("band", "hash").agg(F.min("class").alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    shared = banded.join(firsts, ["band", "hash"]).groupBy("class").agg(
        F.collect_list(F.struct("band", "first")).alias("shared"))
    gathered = stored(classes.drop("bands").join(shared, "class").withColumn(
        "gathering", F.explode(F.array_distinct("shared.first"))), "gatherings")

    sizes = gathered.groupBy("gathering").agg(F.count("*").alias("texts"), F.sum("chars").alias("all_chars"))
    total = sizes.agg(F.sum("texts"), F.sum("all_chars")).first()
    blocks = lambda texts, chars: F.greatest(F.ceil(texts / BLOCK_TEXTS), F.ceil(chars / BLOCK_CHARS))
    bundles = max(1, -(-(total[0] or 0) * 2 // BLOCK_TEXTS), -(-(total[1] or 0) * 2 // BLOCK_CHARS))
    sizes = sizes.select("gathering", blocks(F.col("texts"), F.col("all_chars")).alias("blocks"))
    # Small gatherings share a task with others.
    dealt = (gathered.join(sizes, "gathering")
             .withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")))
             .withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("class", "class_id", "class_key", "copies", "shared", "gathering", "block",
                     (F.col("blocks") > 1).alias("split"),
                     F.when(F.col("blocks") > 1, F.col("gathering"))
                     .otherwise(-1 - F.pmod(F.xxhash64("gathering"), F.lit(bundles))).alias("task"),
                     F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high")))
    texts = docs.select(document_number().alias("class_id"), "text").join(dealt, "class_id")
    linked = stored(texts.groupBy("task", "low", "high").applyInPandas(
        lambda group: _linked(group, words, similarity, bands),
        "class long, class_id long, links long, root long, root_id long"), "links")

    # Ordered by doc_id first, so that the smallest class of a group has its smallest doc_id.
    groups = connected_components(linked.select(
        F.struct("class_id", "class"), F.struct(F.col("root_id").alias("class_id"), F.col("root").alias("class"))))
    groups = groups.select(F.col("node.class").alias("class"), F.col("component.class_id").alias("group_id"))
    links = linked.groupBy("class").agg(F.sum("links").alias("links"))
    found = (classes.select("class_key", "class", "class_id", "copies").join(links, "class", "left")
             .join(groups, "class", "left")
             .select("class_key", "class_id", "group_id",
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return (signed.select("doc_id", "number", "class_key").join(found, "class_key", "left")
            .select("doc_id", F.coalesce("class_id", "number").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("group_id", "class_id", "number").alias("group_id"),
                    (F.col("number") == F.coalesce("group_id", "class_id", "number")).alias("kept")))


def linked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate links among all documents."""
    return ngram_jaccard_join(read_table(spark, base_dir, "documents"))
