"""k-means over whole-number vectors that reads one-byte cells instead of vectors.

Each component of a vector is also kept as the number of the cell that it falls into. For a centroid, a
lookup table gives the least and greatest share of each cell in the squared distance; summed up over the
dimensions, they enclose the distance. Where one centroid's interval lies below all others, the vector's
cluster is known without the vector. A round reads the cells of all vectors, but the vectors themselves
only in blocks that hold open cases, and corrects the sums of the clusters by the vectors that moved. All
arithmetic is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.llm.storage import new_folder, stored
from tickertape.sources.tables import read_table

# Components beyond this size would let a squared distance outgrow 64 bits.
LARGEST = 2**27


def usable(vector: str, dimensions: int, scale: int) -> Column:
    """Whether the vector has all its components, each finite and small enough."""
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))
    return F.coalesce((F.size(vector) == dimensions) & fits, F.lit(False))


class Cells:
    """Up to 256 equal cells between the least and the greatest component of all vectors."""

    def __init__(self, low: int, high: int):
        self._low, self._width = low, (high - low) // 256 + 1

    def encode(self, vectors: np.ndarray) -> list[bytes]:
        return [row.tobytes() for row in ((vectors - self._low) // self._width).astype(np.uint8)]

    def intervals(self, cells: pd.Series, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest distance of each row to each centroid.

        The square of the vector itself, which is the same for all centroids, is left out: the share of
        a component x is c * (c - 2 * x).
        """
        codes = np.frombuffer(b"".join(cells), np.uint8).reshape(len(cells), centroids.shape[1])
        first = self._low + self._width * np.arange(256)[:, None]
        total = np.zeros((len(cells), 2 * len(centroids)), np.int64)
        for dimension, c in enumerate(centroids.T):
            ends = c * (c - 2 * first), c * (c - 2 * (first + self._width - 1))
            table = np.hstack([np.minimum(*ends), np.maximum(*ends)])
            total += table.take(codes[:, dimension], axis=0)
        return total[:, : len(centroids)], total[:, len(centroids) :]

    def nearest(self, cells: pd.Series, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each row of cells, and by how many interval widths it is the nearest.

        Where that is not above 0, the intervals overlap, and another centroid may be nearer.
        """
        least, most = self.intervals(cells, centroids)
        best, row = most.argmin(axis=1), np.arange(len(cells))
        bound, width = most[row, best], most[row, best] - least[row, best]
        least[row, best] = np.iinfo(np.int64).max
        return best, (least.min(axis=1) - bound) / np.maximum(width, 1)


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, one row per vector."""
    return np.stack([((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1)


def as_rows(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors).astype(np.int64)


def summed(parts: DataFrame, clusters: int) -> np.ndarray:
    """The sum of `total` for each cluster over all tasks, as Python integers."""
    rows = parts.select("cluster", F.posexplode("total")).groupBy("cluster", "pos").agg(
        F.sum(F.col("col").cast("decimal(38,0)")).alias("n")).collect()
    total = np.zeros((clusters, 1 + max((row.pos for row in rows), default=0)), object)
    for row in rows:
        total[row.cluster, row.pos] = int(row.n)
    return total


def means(total: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Floored means from sums that end with a count; a cluster without vectors keeps its centroid."""
    return np.array([row[:-1] // row[-1] if row[-1] else old for row, old in zip(total, before, strict=True)], np.int64)


def first_sums(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Sums and counts of the clusters around the first centroids, from all vectors (`vector`)."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            if len(batch):
                rows = as_rows(batch["vector"])
                np.add.at(total, distances(rows, centroids).argmin(axis=1), np.pad(rows, ((0, 0), (0, 1)), constant_values=1))
        yield pd.DataFrame({"cluster": range(len(total)), "total": list(total)})

    return summed(vectors.select("vector").mapInPandas(add, "cluster int, total array<long>"), len(centroids))


def store_cells(vectors: DataFrame, cells: Cells, centroids: np.ndarray, bands: int = 6) -> DataFrame:
    """Write `vectors` (key, vector) with their cells, in blocks of vectors that are equally easy to decide.

    Vectors far inside a cluster stay decided by their cells while centroids move, so their blocks need
    no second look.
    """

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                codes = cells.encode(as_rows(batch["vector"]))
                _, lead = cells.nearest(codes, centroids)
                yield batch.assign(cells=codes, block=np.clip(np.ceil(2 * lead), 0, bands - 1).astype(int))

    spark = vectors.sparkSession
    path, schema = new_folder(spark, "cells"), "key long, vector array<int>, cells binary, block int"
    vectors.mapInPandas(blocks, schema).hint("rebalance", "block").write.partitionBy("block").parquet(path)
    return spark.read.schema(schema).parquet(path)


def moved_sums(table: DataFrame, cells: Cells, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """What the vectors that change their cluster add to the sums and counts of the clusters."""

    def to_fetch(codes: pd.Series) -> np.ndarray:
        (old, old_lead), (new, new_lead) = (cells.nearest(codes, centroids) for centroids in (before, after))
        return (old != new) | (old_lead <= 0) | (new_lead <= 0)

    def open_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"block": batch["block"][to_fetch(batch["cells"])].unique()})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(after), after.shape[1] + 1), np.int64)
        for batch in batches:
            fetched = batch["vector"][to_fetch(batch["cells"])] if len(batch) else batch["vector"]
            if len(fetched):
                rows = as_rows(fetched)
                old, new = (distances(rows, centroids).argmin(axis=1) for centroids in (before, after))
                rows = np.pad(rows, ((0, 0), (0, 1)), constant_values=1)[old != new]
                np.add.at(total, new[old != new], rows)
                np.subtract.at(total, old[old != new], rows)
        yield pd.DataFrame({"cluster": range(len(total)), "total": list(total)})

    found = table.select("cells", "block").mapInPandas(open_blocks, "block int").distinct().collect()
    fetched = table.where(F.col("block").isin([row.block for row in found])).select("cells", "vector")
    return summed(fetched.mapInPandas(add, "cluster int, total array<long>"), len(after))


def assign(table: DataFrame, cells: Cells, centroids: np.ndarray) -> DataFrame:
    """key, cluster and exact squared distance of every vector."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = as_rows(batch["vector"])
                cluster, lead = cells.nearest(batch["cells"], centroids)
                cluster[lead <= 0] = distances(rows[lead <= 0], centroids).argmin(axis=1)
                distance = ((rows - centroids[cluster]) ** 2).sum(axis=1)
                yield pd.DataFrame({"key": batch["key"], "cluster": cluster, "distance": distance})

    return table.select("key", "vector", "cells").mapInPandas(find, "key long, cluster int, distance long")


def starting_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose key has the smallest SHA-256 together with the seed, in that order."""
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    rows = vectors.select(rank.alias("rank"), "vector").orderBy("rank", "vector").limit(clusters).collect()
    return np.array([row.vector for row in rows], np.int64)


def cluster_vectors(vectors: DataFrame, dimensions: int, clusters: int = 8, rounds: int = 10, scale: int = 1024,
                    seed: int = 3) -> DataFrame:
    """Exact k-means of `vectors` (vec_id, embedding), each component taken as floor(scale * x).

    Returns vec_id, cluster, the squared distance to its centroid, that distance summed over the
    cluster (cluster_inertia) and over all vectors (inertia), and the SHA-256 of the centroid. An empty
    cluster keeps its centroid; with fewer vectors than clusters, each vector starts one. Left out are
    vectors that are null, have another length, or hold a component that is null, not finite or beyond
    2**27 after scaling. Repeated rows and null vec_ids count as often as they come; other columns are
    ignored.
    """
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    kept = vectors.where(usable("embedding", dimensions, scale)).select(
        F.col("vec_id").cast("long").alias("key"), numbers.alias("vector"))
    now = starting_centroids(kept, clusters, seed)
    if not len(now):
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    cells = Cells(*kept.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first())
    total = first_sums(kept, now)
    before, now = now, means(total, now)
    table = store_cells(kept, cells, now)
    for _ in range(rounds - 1):
        if (before == now).all():
            break
        total += moved_sums(table, cells, before, now)
        before, now = now, means(total, now)
    assigned = stored(assign(table, cells, now).withColumnRenamed("key", "vec_id"), "assigned")
    digests = [(number, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
               for number, centroid in enumerate(now.tolist())]
    names = vectors.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string")
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    all_distances = assigned.agg(F.sum("distance")).scalar()
    few = F.broadcast(sums.join(names, "cluster").withColumn("inertia", all_distances))  # one row per cluster
    return assigned.join(few, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Divide all embeddings of 64 components into 8 clusters."""
    return cluster_vectors(read_table(spark, base_dir, "embeddings"), dimensions=64)
