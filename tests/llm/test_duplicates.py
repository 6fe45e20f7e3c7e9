"""Similarity joins of texts and vectors, and top-k search, against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickertape.llm import ngram_join, topk_search, vector_dedup
from tickertape.llm.components import connected_components
from tickertape.llm.shingles import band_hashes, bands_for, shingle_set
from tickertape.llm.storage import stored


def groups_of(ids, pairs) -> dict:
    """The smallest id that links lead to, for every id."""
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(group[a], group[b])
            changed |= (group[a], group[b]) != (low, low)
            group[a] = group[b] = low
    return group


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 230)]
    star = [(7, i) for i in range(1_000, 1_050)]
    edges = spark.createDataFrame([*chain, *star, (5, 5), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == groups_of({i for pair in chain + star for i in pair}, chain + star)
    assert connected_components(edges.limit(0)).count() == 0


@pytest.mark.parametrize("size", [10, 20, 50, 200, 2_000])
def test_bands_find_pairs_at_the_threshold(size):
    bands, rows = bands_for(0.8, 0.999)
    draws = np.random.default_rng(1)
    hits = 0
    for _ in range(1_000):
        values = draws.integers(0, 2**64, size, dtype=np.uint64)
        one, other = np.sort(values[: size * 9 // 10]), np.sort(values[size // 10 :])  # four fifths in common
        hits += (band_hashes(one, bands, rows) == band_hashes(other, bands, rows)).any()
    assert hits >= 994


@pytest.fixture(scope="module")
def texts():
    """Made-up word sequences: copies, near copies of several degrees, short texts and odd ones."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(500)]
    rows = []
    for _ in range(12):
        base = draw.choices(words, k=draw.choice([4, 30, 200]))
        for edits in (0, 0, 1, 2, 8):
            text = list(base)
            for _ in range(edits):
                text[draw.randrange(len(text))] = draw.choice(words)
            rows.append(" ".join(text))
    return [*rows, None, "", " \n ", "one", "One ", "long " * 30_000]


@pytest.mark.parametrize("block_texts", [2_000, 5])
def test_ngram_join_links_what_brute_force_links(spark, texts, monkeypatch, block_texts):
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", block_texts)
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, class_id string, links int")
    sets = [set(shingle_set(t).tolist()) for t in texts]
    pairs = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b]
             and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    group = groups_of(range(len(sets)), pairs)
    rows = ngram_join.ngram_jaccard_join(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.n_links == sum(row.doc_id in pair for pair in pairs)
        assert row.group_id == group[row.doc_id] and row.kept == (row.doc_id == row.group_id)
        assert row.class_id == (sets.index(sets[row.doc_id]) if sets[row.doc_id] else row.doc_id)


def test_ngram_join_keeps_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (2, "other words")], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_links) for r in ngram_join.ngram_jaccard_join(docs).collect()) == [(1, 1), (1, 1), (2, 0)]
    assert ngram_join.ngram_jaccard_join(docs.limit(0)).count() == 0


def test_texts_that_share_a_doc_id_or_have_none_keep_their_links(spark):
    one, other = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "ab")
    rows = [(1, one), (1, other), (2, one + " x"), (3, other + " x"), (4, other + " y"), (None, one + " y"), (None, "z")]
    found = ngram_join.ngram_jaccard_join(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.group_id if r.n_links else 0) for r in found) == [
        (0, 0, 0), (0, 2, 1), (1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 2, 1), (4, 2, 1)]


def test_gatherings_stay_small_where_texts_share_common_passages(spark, monkeypatch):
    """Texts that share a third of their n-grams hardly meet, though chains of bands lead to nearly all."""
    draw = random.Random(8)
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(i, passage + " " + " ".join(f"w{draw.randrange(10**9)}" for _ in range(60))) for i in range(600)]
    tables = {}
    monkeypatch.setattr(ngram_join, "stored", lambda df, name: tables.setdefault(name, stored(df, name)))
    assert ngram_join.ngram_jaccard_join(spark.createDataFrame(rows, "doc_id long, text string")).where("n_links > 0").count() == 0
    assert max(r["count"] for r in tables["gatherings"].groupBy("gathering").count().collect()) < 150


@pytest.fixture(scope="module")
def vectors():
    """Rows of (vec_id, embedding, label): tight groups, copies, and vectors that take no part."""
    draws = np.random.default_rng(5)
    rows = []
    for group in range(40):
        centre = draws.normal(size=16)
        for member in range(6):
            rows.append((centre + draws.normal(size=16) * 0.25 * (member > 1)).astype(np.float32).tolist())
    rows = [(i, v, i % 240 // 120) for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    return [*rows, *[(1_000 + i, v, 0) for i, v in enumerate(odd)], (2_000, rows[0][1], None), (2_001, [2.0, 4.0], 0)]


SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("shard_rows", [1_500, 30])
def test_vector_links_equal_brute_force(spark, vectors, monkeypatch, shard_rows):
    monkeypatch.setattr(vector_dedup, "SHARD_ROWS", shard_rows)
    usable = [(i, np.array(v, dtype=float), label) for i, v, label in vectors
              if v and label is not None and None not in v and np.isfinite(v).all() and any(v)]
    cosine = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b)
    pairs = [(a[0], b[0]) for k, a in enumerate(usable) for b in usable[:k]
             if a[2] == b[2] and len(a[1]) == len(b[1]) and cosine(a[1], b[1]) >= 0.93]
    group = groups_of([v[0] for v in vectors], pairs)
    rows = vector_dedup.link_vectors(spark.createDataFrame(vectors, SCHEMA)).collect()
    assert len(rows) == len(vectors)
    found = sum(r.n_links for r in rows)
    assert 0.97 * 2 * len(pairs) <= found <= 2 * len(pairs)
    for row in rows:
        assert row.n_links <= sum(row.vec_id in pair for pair in pairs)
        assert row.component_id == group[row.vec_id] and row.kept == (row.vec_id == row.component_id)


def test_links_are_exact_if_the_audit_stays_low(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "SHARD_ROWS", 40)
    monkeypatch.setattr(vector_dedup, "CENTRES", 8)
    monkeypatch.setattr(vector_dedup, "audited_recall", lambda *_: 0.5)
    monkeypatch.setattr(vector_dedup, "graph_links", lambda shards, *_: shards.select("id", F.col("id").alias("root"), F.lit(0).alias("links")).limit(0))
    draws = np.random.default_rng(3)
    centres = draws.normal(size=(20, 16))
    rows = [(i, (centres[i % 20] + draws.normal(size=16) * 0.2).tolist(), i % 2) for i in range(160)]
    unit = np.array([np.float32(v) for _, v, _ in rows], dtype=float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(160)[:, None] % 2 == np.arange(160) % 2)
    group = groups_of(range(160), [(a, b) for a, b in np.argwhere(near).tolist() if a != b])
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: (near[i].sum() - 1, group[i]) for i in range(160)}


def test_copies_grow_by_a_fixed_number_with_each_split(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "SHARD_ROWS", 50)
    monkeypatch.setattr(vector_dedup, "CENTRES", 8)
    vectors = np.random.default_rng(6).normal(size=(3_000, 16))
    classes = spark.createDataFrame([(i, "1", 1, v.tolist()) for i, v in enumerate(vectors)],
                                    "id long, space string, copies long, vector array<float>")
    shards = vector_dedup.overlapping_shards(classes, 2, 0.93)
    assert shards.where("home").count() == 3_000 and shards.count() <= 3_000 * (1 + 2 * 6)


def test_a_group_larger_than_a_shard_keeps_all_links(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "SHARD_ROWS", 40)
    draws = np.random.default_rng(7)
    centre = draws.normal(size=16)
    rows = [(i, (centre + draws.normal(size=16) * 0.08).tolist(), 1) for i in range(150)]
    rows += [(i, draws.normal(size=16).tolist(), 1) for i in range(150, 200)]
    unit = np.array([np.float32(v) for _, v, _ in rows], dtype=float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    actual = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    found = {r.vec_id: r for r in vector_dedup.link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[i].n_links for i in range(200)] == actual.tolist()
    assert {found[i].component_id for i in range(150)} == {0}


def test_many_vectors_of_one_direction_link(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "SHARD_ROWS", 40)
    direction = np.random.default_rng(9).normal(size=16)
    rows = [(i, (direction * (1 + i / 7)).tolist(), 1) for i in range(130)]
    found = vector_dedup.link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(129, 0)}


def test_small_groups_keep_their_links_beside_many_vectors_of_one_direction(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "SHARD_ROWS", 60)
    monkeypatch.setattr(vector_dedup, "CENTRES", 8)  # so that shards are split more than once
    draws = np.random.default_rng(11)
    direction = draws.normal(size=16)
    rows = [(direction * (1 + i / 7), 0) for i in range(600)]
    for pair in range(200):  # a quarter of them share the label of the one direction
        centre = draws.normal(size=16)
        rows += [(centre + draws.normal(size=16) * 0.02, int(pair % 4 > 0)) for _ in range(2)]
    table = spark.createDataFrame([(i, v.tolist(), label) for i, (v, label) in enumerate(rows)], SCHEMA)
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.link_vectors(table).collect()}
    assert {found[i] for i in range(600)} == {(599, 0)}
    whole = sum(found[i] == found[i + 1] == (1, i) for i in range(600, 1_000, 2))
    assert whole >= 190


@pytest.mark.parametrize("block_rows", [8_192, 40])
def test_top_k_equals_brute_force(spark, vectors, monkeypatch, block_rows):
    monkeypatch.setattr(topk_search, "BLOCK_ROWS", block_rows)
    table = spark.createDataFrame(vectors, SCHEMA)
    usable = {i: np.floor(256 * np.array(v, dtype=float)).astype(int) for i, v, _ in vectors
              if v and None not in v and np.isfinite(v).all()}
    expected = []
    for query in (i for i in usable if i % 50 == 0 or i == 2_001):
        partners = sorted((-int(usable[query] @ v), i) for i, v in usable.items()
                          if i != query and len(v) == len(usable[query]))
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(partners[:5], 1)]
    found = topk_search.search_top_k(table, table.where("vec_id % 50 = 0 or vec_id = 2001"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_empty_vector_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert topk_search.search_top_k(none, none).count() == 0
    assert vector_dedup.link_vectors(none).count() == 0
