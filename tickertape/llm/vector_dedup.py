"""Near-duplicate vectors by cosine, found with a graph that is built in overlapping shards.

Each label's vectors are split around sampled centres until a shard fits one task; a vector also joins the
shards of its next-nearest centres. Every shard builds a robust-pruned neighbour graph, and the adjacency lists
of all shards are united. Each vector then searches its home shard: greedily from the medoids to its
surroundings, and from there over all neighbours in range. Pairs are verified in double precision. A group that
is too large to lie in one shard is counted again, block by block, so that none of its links is lost. An audit
compares a sample with a full scan; if too many links were missed, the search is repeated with more overlap.
If even the widest search misses too many, all vectors of a label are compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.llm.components import connected_components
from tickertape.llm.storage import stored
from tickertape.llm.topk_search import is_finite
from tickertape.sources.tables import read_table

SHARD_ROWS = 1_500
CENTRES = 64
AUDIT_ROWS = 500


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length one, in double precision."""
    rows = np.stack(vectors.to_list()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def far_apart(rows: np.ndarray, count: int) -> np.ndarray:
    """Rows picked one by one, each the least similar to those before it."""
    picked, nearest = [0], rows @ rows[0]
    while len(picked) < min(count, len(rows)):
        picked.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, rows @ rows[picked[-1]])
    return rows[picked]


def robust_prune(rows: np.ndarray, degree: int = 20, pool: int = 64, alpha: float = 1.2) -> np.ndarray:
    """Neighbours of each row (-1 where fewer): near ones, of which none is much nearer to another.

    Going outwards, a neighbour is taken and every candidate that is `alpha` times closer to it than to the
    row is dropped, which keeps edges in all directions.
    """
    count = len(rows)
    similar = (rows @ rows.T).astype(np.float32)
    np.fill_diagonal(similar, -2)
    pool = min(pool, count - 1)
    out = np.full((count, degree), -1, dtype=np.int32)
    if pool < 1:
        return out
    near = np.argpartition(-similar, pool - 1, axis=1)[:, :pool]
    order = np.argsort(-np.take_along_axis(similar, near, axis=1), axis=1, kind="stable")
    near = np.take_along_axis(near, order, axis=1)
    distance = 2 - 2 * np.take_along_axis(similar, near, axis=1)
    alive, each = np.ones_like(near, dtype=bool), np.arange(count)
    for place in range(degree):
        first = alive.argmax(axis=1)
        chosen = near[each, first]
        some = alive[each, first]
        if not some.any():
            break
        out[some, place] = chosen[some]
        alive &= alpha**2 * (2 - 2 * similar[chosen[:, None], near]) > distance
        alive[each, first] = False
    return out


def medoids(rows: np.ndarray, count: int = 24) -> np.ndarray:
    """The most central rows of up to `count` clusters, as row numbers."""
    seeds = np.unique(np.linspace(0, len(rows) - 1, min(count, len(rows))).astype(int))
    cluster = (rows @ rows[seeds].T).argmax(axis=1)
    middle = np.zeros((len(seeds), rows.shape[1]))
    np.add.at(middle, cluster, rows)
    order = np.lexsort((-np.einsum("ij,ij->i", rows, middle[cluster]), cluster))
    return order[np.unique(cluster[order], return_index=True)[1]]


def range_search(rows: np.ndarray, edges: np.ndarray, queries: np.ndarray, least: float, beam: int,
                 slack: float = 0.05) -> np.ndarray:
    """For each query (a row number), which rows the graph search finds with at least this similarity.

    Greedy search starts at the nearest of the shard's medoids and at the query's own place in the graph, and
    keeps the `beam` best rows. The latter reaches tight groups that no edge from outside leads to. Then every
    row in range, or just outside it by `slack`, is expanded until nothing new is in range.
    """
    count, asked = len(rows), rows[queries]
    seen = np.zeros((len(queries), count), dtype=bool)
    near = np.zeros_like(seen)
    wide = np.zeros_like(seen)
    each = np.arange(len(queries))

    def visit(query: np.ndarray, row: np.ndarray) -> np.ndarray:
        similar = np.einsum("ij,ij->i", asked[query], rows[row])
        seen[query, row] = True
        near[query, row] = similar >= least
        wide[query, row] = similar >= least - slack
        return similar

    central = medoids(rows)
    start = central[(asked @ rows[central].T).argmax(axis=1)]
    best = np.full((len(queries), beam), -1)
    score = np.full((len(queries), beam), -np.inf)
    open_ = np.zeros((len(queries), beam), dtype=bool)
    for place, first in enumerate((start, queries)):
        best[:, place], score[:, place], open_[:, place] = first, visit(each, first), True
    while len(active := np.flatnonzero(open_.any(axis=1))):
        place = np.where(open_[active], score[active], -np.inf).argmax(axis=1)
        open_[active, place] = False
        around = edges[best[active, place]]
        fresh = (around >= 0) & ~seen[active[:, None], around]
        found = np.full(around.shape, -np.inf)
        at = np.nonzero(fresh)
        found[at] = visit(active[at[0]], around[at])
        merged = [np.concatenate(pair, axis=1) for pair in
                  ((best[active], around), (score[active], found), (open_[active], fresh))]
        keep = np.argpartition(-merged[1], beam - 1, axis=1)[:, :beam]
        best[active], score[active], open_[active] = (np.take_along_axis(m, keep, axis=1) for m in merged)
    done = np.zeros_like(seen)
    while len(pending := np.argwhere(wide & ~done)):
        for at in range(0, len(pending), 20_000):
            query, row = pending[at : at + 20_000].T
            done[query, row] = True
            around = edges[row]
            owner, place = np.nonzero((around >= 0) & ~seen[query[:, None], around])
            fresh = np.unique(query[owner] * count + around[owner, place])
            visit(fresh // count, fresh % count)
    near[each, queries] = False
    return near


def _build(shard: pd.DataFrame) -> pd.DataFrame:
    """The neighbours of each vector of a shard: its pruned ones, and those that it is a nearest one of."""
    shard = shard.sort_values("id", kind="stable")
    ids = shard["id"].to_numpy()
    edges = robust_prune(unit_rows(shard["vector"]))
    around = [set(row[row >= 0].tolist()) for row in edges]
    for row, nearest in enumerate(edges[:, :4]):  # else no edge might lead to the outer rows of a group
        for other in nearest[nearest >= 0].tolist():
            around[other].add(row)
    return pd.DataFrame({"id": ids, "neighbours": [ids[sorted(rows)] for rows in around]})


def _search(shard: pd.DataFrame, least: float, beam: int) -> pd.DataFrame:
    """For the shard's own vectors, the copies of linked vectors; for all linked ones, a root."""
    shard = shard.sort_values("id", kind="stable")
    ids, copies = shard["id"].to_numpy(), shard["copies"].to_numpy()
    width = max(1, max(map(len, shard["neighbours"])))
    edges = np.full((len(ids), width), -1)
    for row, around in enumerate(shard["neighbours"]):
        place = np.minimum(np.searchsorted(ids, around), len(ids) - 1)
        place = place[ids[place] == around]  # the union also names vectors of other shards
        edges[row, : len(place)] = place
    home = np.flatnonzero(shard["home"])
    near = range_search(unit_rows(shard["vector"]), edges, home, least, beam)
    root, links = np.arange(len(ids)), np.zeros(len(ids), dtype=np.int64)
    links[home] = near @ copies
    for row in np.flatnonzero(near.any(axis=1)):
        joined = np.unique(root[np.append(np.flatnonzero(near[row]), home[row])])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    linked = (root != np.arange(len(ids))) | (links > 0)
    return pd.DataFrame({"id": ids[linked], "root": ids[root[linked]], "links": links[linked]})


def overlapping_shards(classes: DataFrame, overlap: int, least: float) -> DataFrame:
    """`classes` (id, space, copies, vector) with shard and home, one row per shard that a vector joins.

    Shards start as whole spaces. One of more than SHARD_ROWS rows is split among up to CENTRES vectors of
    a sample. A vector's home is with the nearest centre, and it joins the next `overlap`. Its copies from earlier
    splits only follow their nearest centre, so each split adds a fixed number of copies. A shard that this
    hardly made smaller is divided in one of two other ways:

    - If many of its vectors share one direction, which no centre divides, these are dealt in a ring. All of
      them link with each other, so the ring holds them together. The others go on without them, but for a few
      through which they find their links to that direction.
    - Else it is cut in two across a random direction, and the middle joins both halves.
    """
    shards = stored(classes.select("id", "copies", "vector", F.xxhash64("space").alias("shard"),
                                   F.lit(True).alias("home"), F.lit(None).cast("long").alias("parent")), "shards")
    # Vectors so near to one are all linked with each other.
    tight = min(np.cos(np.arccos(min(least, 1.0)) / 10), 1 - 1e-9)
    margin = min(0.1 * overlap, 0.3)

    def divide(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values(["draw", "id"])
        rows, size, shard = unit_rows(sample["vector"]), int(sample["rows"].iloc[0]), sample["shard"].iloc[0]
        way, bounds = "centres", [0.0]
        if not sample["stuck"].iloc[0]:
            count = min(CENTRES, 2 * (overlap + 1) * size // SHARD_ROWS)
            # Half of them lie far apart; the others lie where the vectors do, and so divide dense places.
            middle = np.unique(np.concatenate((far_apart(rows, -(-count // 2)), rows[: count // 2])), axis=0)
        else:
            around = (rows[:100] @ rows.T >= tight).sum(axis=1)
            if around.max() >= 0.3 * len(rows):
                way, middle = "ring", rows[[around.argmax()]]
            else:
                way, middle = "halves", np.random.default_rng(abs(int(shard))).normal(size=(1, rows.shape[1]))
                bounds = np.quantile(rows @ middle[0], [0.5 - margin, 0.5, 0.5 + margin]).tolist()
        return pd.DataFrame({"shard": [shard], "way": [way], "centres": [middle.tobytes()], "bounds": [bounds]})

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby("shard"):
                rows, way, size = unit_rows(part["vector"]), part["way"].iloc[0], int(part["parent"].iloc[0])
                middle = np.frombuffer(part["centres"].iloc[0]).reshape(-1, rows.shape[1])
                bounds, draw = part["bounds"].iloc[0], part["draw"].to_numpy()
                part = part.drop(columns=["way", "centres", "bounds", "draw"])
                if way == "centres":
                    order = np.argsort(-(rows @ middle.T), axis=1, kind="stable")[:, : overlap + 1]
                    for place in range(order.shape[1]):
                        joins = part["home"] | (place == 0)
                        yield part.assign(centre=order[:, place], home=part["home"] & (place == 0))[joins]
                elif way == "halves":
                    at = rows @ middle[0]
                    for half, joins, home in ((0, at <= bounds[2], at <= bounds[1]), (1, at >= bounds[0], at > bounds[1])):
                        yield part.assign(centre=half, home=part["home"] & home)[home | joins & part["home"]]
                else:
                    near, parts = rows @ middle[0] >= tight, -(-3 * size // SHARD_ROWS)
                    place = (draw * parts).astype(int)
                    for step in (0, 1):
                        yield part.assign(centre=1 + (place + step) % parts, home=part["home"] & (step == 0),
                                          parent=None)[near & (part["home"] | (step == 0))]
                    some = draw * parts % 1 < SHARD_ROWS / 10 / size
                    yield part.assign(centre=0, home=part["home"] & ~near)[~near | some]

    draw = F.pmod(F.xxhash64("id", "shard"), F.lit(1_000_000_007)) / 1_000_000_007
    columns = "id long, copies long, vector array<float>, shard long, home boolean, parent long"
    while True:
        sizes = stored(shards.groupBy("shard").agg(F.count("*").alias("rows"), F.max("parent").alias("parent"))
                       .where(F.col("rows") > SHARD_ROWS)
                       .select("shard", "rows", F.expr("coalesce(rows > 0.9 * parent, false)").alias("stuck")),
                       "shard-sizes")
        if sizes.isEmpty():
            return shards.drop("parent")
        large = shards.drop("parent").join(sizes, "shard").withColumn("draw", draw)
        ways = large.where(F.col("draw") < 2_000 / F.col("rows")).groupBy("shard").applyInPandas(
            divide, "shard long, way string, centres binary, bounds array<double>")
        split = (large.join(ways, "shard")
                 .select("id", "copies", "vector", "shard", "home", F.col("rows").alias("parent"), "draw", "way",
                         "centres", "bounds")
                 .mapInPandas(assign, columns + ", centre long")
                 .withColumn("shard", F.xxhash64("shard", "centre")).drop("centre"))
        small = shards.join(sizes, "shard", "left_anti").select(split.columns)
        shards = stored(small.unionByName(split), "shards")


def graph_links(shards: DataFrame, least: float, beam: int) -> DataFrame:
    """id, root and links of every vector that the united graph links to another."""
    graph = (shards.groupBy("shard").applyInPandas(_build, "id long, neighbours array<bigint>")
             .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")))
    found = shards.join(graph, "id").groupBy("shard").applyInPandas(
        lambda shard: _search(shard, least, beam), "id long, root long, links long")
    return stored(found, "vector-links")


def _count_pair(blocks: pd.DataFrame, least: float, rooted: bool = False) -> pd.DataFrame:
    """For each vector of two blocks, or of one with itself, the copies of those linked to it in the other.

    If `rooted`, also the first of the vectors that links within these blocks lead to.
    """
    ids, copies, first = blocks["id"].to_numpy(), blocks["copies"].to_numpy(), blocks["first"].to_numpy()
    rows, links = unit_rows(blocks["vector"]), np.zeros(len(blocks), dtype=np.int64)
    one = np.flatnonzero(first)
    other = one if first.all() and blocks["low"].iloc[0] == blocks["high"].iloc[0] else np.flatnonzero(~first)
    near = (rows[one] @ rows[other].T >= least) & (ids[one][:, None] != ids[other])
    links[one] = near @ copies[other]
    if other is not one:
        links[other] = copies[one] @ near
    if not rooted:
        return pd.DataFrame({"id": ids, "links": links})
    root = np.arange(len(ids))
    for row in np.flatnonzero(near.any(axis=1)):
        joined = np.unique(root[np.append(other[near[row]], one[row])])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    return pd.DataFrame({"id": ids, "links": links, "root": ids[root]})


def _block_pairs(members: DataFrame) -> DataFrame:
    """`members` (id, copies, vector, team, blocks), each once for every pair of its team's blocks that it is in."""
    return (members.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
            .withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select("id", "copies", "vector", "team", F.least("block", "partner").alias("low"),
                    F.greatest("block", "partner").alias("high"), (F.col("block") <= F.col("partner")).alias("first")))


def exact_links(classes: DataFrame, least: float) -> DataFrame:
    """id, root and links of every linked vector, from comparing all vectors of a space block by block."""
    sizes = classes.groupBy("space").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("blocks"))
    members = classes.join(sizes, "space").withColumnRenamed("space", "team")
    found = _block_pairs(members).groupBy("team", "low", "high").applyInPandas(
        lambda blocks: _count_pair(blocks, least, rooted=True), "id long, links long, root long")
    return stored(found.where("links > 0"), "exact-links")


def link_counts(classes: DataFrame, links: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """id, links (the copies of all vectors linked to it) and exact, for every linked vector.

    What the search found holds for small groups (id, component_id). A group of more than a quarter of a
    shard may have been divided among shards: each pair of its blocks is compared in a task of its own, and
    the count is exact.
    """
    large = (groups.groupBy("component_id").agg(F.count("*").alias("rows"))
             .where(F.col("rows") > SHARD_ROWS // 4)
             .select("component_id", F.ceil(F.col("rows") / SHARD_ROWS).alias("blocks")))
    members = stored(groups.join(large, "component_id"), "large-groups")
    dealt = _block_pairs(classes.select("id", "copies", "vector").join(members, "id")
                         .withColumnRenamed("component_id", "team"))
    exact = dealt.groupBy("team", "low", "high").applyInPandas(
        lambda blocks: _count_pair(blocks, least), "id long, links long")
    found = links.select("id", "links").join(members, "id", "left_anti").withColumn("exact", F.lit(False))
    return stored(found.union(exact.withColumn("exact", F.lit(True))).groupBy("id").agg(
        F.sum("links").alias("links"), F.max("exact").alias("exact")), "link-counts")


def audited_recall(classes: DataFrame, counts: DataFrame, least: float) -> float:
    """The share of its links that `counts` (id, links, exact) holds for a vector, on average over a sample.

    The links are counted against all rows. Vectors that were counted exactly and others are sampled and
    averaged apart, so that a large group can't hide what small ones lose; the lower average counts.
    """
    known = classes.join(counts, "id", "left").select(
        "id", "space", "vector", F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce("exact", F.lit(False)).alias("exact"))
    sizes = {row["exact"]: row["count"] for row in counts.groupBy("exact").count().collect()}
    sizes[False] = classes.count() - sizes.get(True, 0)
    draw = F.pmod(F.xxhash64("id", F.lit("audit")), F.lit(1_000_003)) / 1_000_003
    share = F.when(F.col("exact"), AUDIT_ROWS / max(sizes.get(True, 0), 1)).otherwise(AUDIT_ROWS / max(sizes[False], 1))
    sample = known.where(draw < share).toPandas()
    spaces = {space: (part["id"].to_numpy(), unit_rows(part["vector"])) for space, part in sample.groupby("space")}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for space, part in batch.groupby("space"):
                if space in spaces:
                    ids, asked = spaces[space]
                    near = (asked @ unit_rows(part["vector"]).T >= least) & (ids[:, None] != part["id"].to_numpy())
                    yield pd.DataFrame({"id": ids, "actual": near @ part["copies"].to_numpy()})

    actual = classes.mapInPandas(count, "id long, actual long").groupBy("id").agg(F.sum("actual").alias("actual"))
    found = actual.where("actual > 0").toPandas().merge(sample[["id", "links", "exact"]], on="id")
    shares = np.minimum(found["links"] / found["actual"], 1.0).groupby(found["exact"]).mean()
    return float(shares.min()) if len(shares) else 1.0


def link_vectors(vectors: DataFrame, least: float = 0.93, recall: float = 0.98) -> DataFrame:
    """Link the `vectors` (vec_id, embedding, label) of one label whose cosine is at least `least`.

    Returns one row per vector: vec_id, n_links (linked vectors, copies included), component_id (the
    smallest vec_id that links lead to) and kept (whether it is that one). A vector links with nothing if it
    or its label is null, if all its components are zero, or if one is null or not finite. Vectors of different lengths
    never link. Repeated rows and rows that repeat a vec_id stay and count as copies; other columns are ignored. The
    search is widened until the audit finds at least `recall` of the sample's links, and is exact if that fails.
    """
    links_at_all = (is_finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
                    & F.col("label").isNotNull())
    space = F.concat_ws("/", "label", F.size("embedding"))
    # Two independent hashes of the vector stand for it where copies are gathered.
    same = F.struct(F.xxhash64("embedding", space), F.xxhash64(space, F.reverse("embedding")))
    keyed = vectors.select("vec_id", F.col("embedding").alias("vector"), space.alias("space"),
                           F.when(links_at_all, same).alias("same"))
    classes = stored(keyed.where("same is not null").groupBy("same").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("space").alias("space"),
        F.first("vector").alias("vector")), "vector-classes")
    overlap, beam = 2, 16
    while True:
        links = graph_links(overlapping_shards(classes, overlap, least), least, beam)
        groups = stored(connected_components(links.select("id", "root")).toDF("id", "component_id"), "vector-groups")
        counts = link_counts(classes, links, groups, least)
        if audited_recall(classes, counts, least) >= recall:
            break
        if overlap >= CENTRES // 4:
            links = exact_links(classes, least)
            groups = stored(connected_components(links.select("id", "root")).toDF("id", "component_id"), "vector-groups")
            counts = links.groupBy("id").agg(F.sum("links").alias("links"))
            break
        overlap, beam = 2 * overlap, 2 * beam

    found = (classes.select("same", "id", "copies").join(counts, "id", "left").join(groups, "id", "left")
             .select("same", F.coalesce("component_id", "id").alias("component_id"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return keyed.select("vec_id", "same").join(found, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def linked_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate links among all vectors."""
    return link_vectors(read_table(spark, base_dir, "embeddings"))
