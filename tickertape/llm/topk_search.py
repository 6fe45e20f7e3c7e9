"""Exact top-k search by integer inner product over an impact-ordered index.

Vectors are quantised and indexed in blocks. A block lists its postings (row, component, impact) in
descending order of absolute impact, cut into segments. A query adds up segment after segment for all rows
of the block at once. What is still to come is bounded by the norm of each row's unread impacts, so the search
stops when it is proven that only a few rows can be among the best; their scores are then computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertape.llm.storage import stored
from tickertape.sources.tables import read_table

BLOCK_ROWS = 8_192
QUERY_ROWS = 1_024
SEGMENTS = 4

_INDEX = "width int, block long, ids binary, rows binary, components binary, impacts binary"


def impacts(vectors: pd.Series) -> np.ndarray:
    """floor(256 * x) of every component, one row per vector."""
    return np.floor(256 * np.stack(vectors.to_list()).astype(np.float64)).astype(np.int64)


def index_block(block: pd.DataFrame) -> pd.DataFrame:
    """One index row from the vectors of a block: postings in descending order of absolute impact."""
    block = block.sort_values("vec_id", kind="stable")
    values = impacts(block["vector"])
    order = np.argsort(-np.abs(values), axis=None, kind="stable")
    rows, components = np.unravel_index(order, values.shape)
    return pd.DataFrame({
        "width": [values.shape[1]], "block": [block["block"].iloc[0]], "ids": [block["vec_id"].to_numpy().tobytes()],
        "rows": [rows.astype(np.int32).tobytes()], "components": [components.astype(np.int32).tobytes()],
        "impacts": [values.ravel()[order].tobytes()]})


def search_block(block: pd.Series, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The k best rows of an index block for each query, ties to the smaller id, the query's own id apart."""
    ids = np.frombuffer(block["ids"], np.int64)
    postings = [np.frombuffer(block[c], t) for c, t in
                (("rows", np.int32), ("components", np.int32), ("impacts", np.int64))]
    read = np.zeros((len(ids), queries.shape[1]))
    partial = np.zeros((len(queries), len(ids)))
    weights = queries.astype(np.float64)
    norms = np.linalg.norm(weights, axis=1)
    own = query_ids[:, None] == ids
    partial[own] = -np.inf
    k_here = min(k, len(ids))
    for segment in np.array_split(np.arange(len(postings[0])), SEGMENTS):
        rows, components, values = (part[segment] for part in postings)
        tier = np.zeros_like(read)
        tier[rows, components] = values
        partial += weights @ tier.T
        read += tier
        unread = np.zeros(len(ids))
        rest = slice(segment[-1] + 1 if len(segment) else 0, None)
        np.add.at(unread, postings[0][rest], postings[2][rest].astype(np.float64) ** 2)
        slack = norms[:, None] * np.sqrt(unread) * (1 + 1e-9)
        kth = np.partition(partial - slack, len(ids) - k_here, axis=1)[:, len(ids) - k_here]
        possible = (partial + slack >= kth[:, None]) & ~own
        if np.count_nonzero(possible) <= 4 * k * len(queries):
            break
    query, row = np.nonzero(possible)
    exact = np.zeros((len(ids), queries.shape[1]), dtype=np.int64)
    exact[postings[0], postings[1]] = postings[2]
    scores = np.concatenate([np.einsum("ij,ij->i", queries[query[at : at + 65_536]], exact[row[at : at + 65_536]])
                             for at in range(0, len(query), 65_536)] or [np.empty(0, np.int64)])
    found = pd.DataFrame({"query_id": query_ids[query], "vec_id": ids[row], "score": scores})
    found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True], kind="stable")
    return found[found.groupby("query_id").cumcount() < k]


def is_finite(vector: Column) -> Column:
    """Whether a vector has components and none is null, NaN or infinite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, vector and width of the rows whose embedding has only finite components."""
    return vectors.where(is_finite(F.col("embedding"))).select(
        "vec_id", F.col("embedding").alias("vector"), F.size("embedding").alias("width"))


def build_index(vectors: DataFrame) -> DataFrame:
    """Index every row of `vectors` (vec_id, vector, width) in blocks of about BLOCK_ROWS rows."""
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    return (vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
            .groupBy("width", "block").applyInPandas(index_block, _INDEX))


def search_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k best `vectors` for each of the `queries`, both (vec_id, embedding), by inner product.

    The components count as floor(256 * x). Returns query_id, rank from 1, vec_id and score; equal scores
    go to the smaller vec_id, and a query doesn't find its own vec_id. Rows without a vector, or with null
    or non-finite components, take no part. Vectors of different lengths never meet. A query with fewer
    than k partners gets them all. Other columns are ignored.
    """
    index = stored(build_index(usable_vectors(vectors)), "impact-index")
    asked = usable_vectors(queries)
    parts = max(1, -(-asked.count() // QUERY_ROWS))

    def gather(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"width": [part["width"].iloc[0]], "query_ids": [part["vec_id"].to_numpy().tobytes()],
                             "queries": [impacts(part["vector"]).tobytes()]})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                ids = np.frombuffer(row["query_ids"], np.int64)
                matrix = np.frombuffer(row["queries"], np.int64).reshape(len(ids), row["width"])
                yield search_block(row, ids, matrix, k)

    batched = (asked.dropDuplicates(["vec_id"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
               .groupBy("width", "part").applyInPandas(gather, "width int, query_ids binary, queries binary"))
    blocks = index.select("width", "block")
    pairs = batched.join(blocks, "width").join(index, ["width", "block"])
    found = pairs.mapInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best partners of every fiftieth vector among all vectors."""
    vectors = read_table(spark, base_dir, "embeddings")
    return search_top_k(vectors, vectors.where("vec_id % 50 = 0"))
