"""Collocations and exact k-means against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tickertape.llm import cell_clusters, phrase_mining


def plain_collocations(rows, least, top):
    """Counts every phrase of every length."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, totals, result = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for length in range(1, 5):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(length))))
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        inside = {p[i:j] for p, b in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * b >= 80 * count[p[i:j]]}
        ranked = []
        for p in phrases.keys() - inside:
            score, _, l, r = min((2_000_000 * phrases[p] // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]])
                                 for k in range(1, len(p)))
            ranked.append((-score, -phrases[p], " ".join(p).encode(), l, r))
        result += [(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
                   for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with recurring phrases, odd white space, letters beyond ASCII, nulls and copies."""
    draw = random.Random(4)
    words = ["ab", "Ba", "c", "é", "d-d", "É", "x\x1cy", "zz", "ab"]
    rows = [(" ".join(draw.choices(words, k=draw.randrange(40))) + draw.choice([".", "\r\n", " \t ", ""])
             + "New  york\tstock exchange", draw.choice(["en", "de", None])) for _ in range(200)]
    return [*rows, *rows[:20], (None, "en"), ("", None), ("ab,ab;ab ab", "fr"), (("ab c " * 30 + ". ") * 300, "en")]


@pytest.mark.parametrize("shards, field_bits", [(2, 20), (3, 8), (4, 5), (1, 20)])
def test_collocations_equal_plain_counts(spark, texts, shards, field_bits):
    docs = spark.createDataFrame([(*row, 1, "x") for row in texts], "text string, lang string, n long, phrase string")
    found = phrase_mining.collocations(docs.repartition(3), least=12, top=40, shards=shards, field_bits=field_bits)
    assert sorted(tuple(row) for row in found.collect()) == plain_collocations(texts, 12, 40)


def test_long_texts_are_cut_at_pieces(texts):
    import pyarrow as pa
    batch = pa.record_batch({"text": pa.array([row[0] for row in texts]), "lang": [row[1] or "und" for row in texts]})
    whole, parts = list(phrase_mining.words_of([batch])), list(phrase_mining.words_of([batch], size=300))
    assert len(whole) == 1 and len(parts) > 50
    assert np.concatenate([words.hash for words in parts]).tolist() == whole[0].hash.tolist()


def test_no_texts_have_no_collocations(spark):
    assert phrase_mining.collocations(spark.createDataFrame([], "text string, lang string"), field_bits=10).count() == 0


def plain_clusters(rows, dimensions, clusters, rounds):
    kept = [(i, v) for i, v in rows if v is not None and len(v) == dimensions
            and all(x is not None and np.isfinite(x) for x in v)]
    vectors = np.floor(1024 * np.array([v for _, v in kept], float)).astype(np.int64)
    order = sorted(range(len(kept)), key=lambda i: (hashlib.sha256(f"3:{kept[i][0]}".encode()).hexdigest(), vectors[i].tolist()))
    centroids = vectors[order[:clusters]]
    squares = lambda: np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)
    for _ in range(rounds):
        near = squares().argmin(axis=1)
        centroids = np.array([vectors[near == c].sum(axis=0) // (near == c).sum() if (near == c).any() else old
                              for c, old in enumerate(centroids)])
    near, least = squares().argmin(axis=1), squares().min(axis=1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return sorted((kept[i][0], int(c), int(least[i]), int(least[near == c].sum()), int(least.sum()), digest[c])
                  for i, c in enumerate(near))


@pytest.mark.parametrize("scale", [0.0, 0.05, 1.0])
def test_clusters_equal_plain_rounds(spark, scale):
    """Made-up vectors around a few centres, with copies, repeated ids and rows that cannot be used."""
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(5, 6))
    rows = [(i % 290, (centres[i % 5] + scale * draw.normal(size=6)).tolist()) for i in range(300)]
    rows += [(400 + i, rows[0][1]) for i in range(60)] + [(1, None), (2, [1.0]), (3, [None] * 6), (4, [float("nan")] * 6)]
    vectors = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, cluster int")
    found = cell_clusters.cluster_vectors(vectors, 6, clusters=4, rounds=5)
    assert sorted(tuple(row) for row in found.collect()) == plain_clusters(rows, 6, 4, 5)


def test_fewer_vectors_than_clusters(spark):
    vectors = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.25, 1.0])], "vec_id long, embedding array<double>")
    assert sorted(row.distance for row in cell_clusters.cluster_vectors(vectors, 2).collect()) == [0, 0]
    assert cell_clusters.cluster_vectors(vectors.limit(0), 2).count() == 0


def test_cells_decide_vectors_far_inside_a_cluster():
    vectors = np.random.default_rng(0).integers(-1_000, 1_000, (500, 16))
    centroids = np.stack([vectors[0] // 4, -vectors[0] // 4])
    cells = cell_clusters.Cells(-1_000, 999)
    nearest, lead = cells.nearest(cells.encode(vectors), centroids)
    sure = lead > 0
    assert sure.mean() > 0.5
    assert (nearest[sure] == cell_clusters.distances(vectors, centroids).argmin(axis=1)[sure]).all()
