"""Exact vector operators against plain numpy versions, on vectors made up for the tests."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import centroids, top_scores

EMBEDDINGS = "vec_id long, embedding array<float>, id string, vector string, cluster string"


@pytest.fixture(scope="module")
def vectors():
    """Random rows, many equal ones, an outlier and rows that take no part."""
    random = np.random.default_rng(4)
    sound = random.normal(size=(300, 64)).astype(np.float32) * 0.2
    sound[100:200] = sound[100]
    sound[7] *= 1000
    odd = [(300, None), (301, [0.5] * 63), (302, [0.5] * 63 + [None]), (303, [float("nan")] * 64), (304, [float("inf")] * 64), (305, [])]
    return sound, odd


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x", "y", "z") for i, v in rows], EMBEDDINGS)


def plain_clusters(values, start, rounds):
    middle = values[start]
    for step in range(rounds + 1):
        distances = ((values[:, None] - middle) ** 2).sum(axis=2)
        own = distances.argmin(axis=1)
        if step < rounds:
            middle = np.array([values[own == c].sum(axis=0) // max(1, (own == c).sum()) if (own == c).any() else m for c, m in enumerate(middle)])
    return own, distances[np.arange(len(own)), own], middle


def test_clusters_equal_plain_ones(spark, vectors, tmp_path):
    sound, odd = vectors
    table(spark, [*enumerate(sound.tolist()), *odd]).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = {r.vec_id: r[1:] for r in centroids.centroid_clusters(spark, str(tmp_path)).collect()}
    values = np.floor(64 * sound.astype(float)).astype(int)
    start = sorted(range(300), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]
    own, distance, middle = plain_clusters(values, start, 3)
    digest = [hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in middle]
    assert got == {i: (own[i], distance[i], distance[own == own[i]].sum(), distance.sum(), digest[own[i]]) for i in range(300)}


def test_few_or_no_vectors_make_few_clusters(spark, vectors):
    sound, odd = vectors
    rows = [(None, sound[0].tolist()), (1, sound[1].tolist()), (1, sound[1].tolist())]
    labels, found = centroids.cluster_vectors(table(spark, rows + odd), F.col("vec_id"))
    assert sorted(r[:] for r in labels.fillna(-1).collect()) == [(-1, 2, 0), (1, 0, 0), (1, 0, 0)]
    assert [(r.cluster, r.members, r.inertia) for r in found.orderBy("cluster").collect()] == [(0, 2, 0), (1, 0, 0), (2, 1, 0)]
    labels, found = centroids.cluster_vectors(table(spark, odd), F.col("vec_id"))
    assert labels.count() == found.count() == 0


def test_planes_give_exact_products():
    values = np.random.default_rng(5).integers(-2**20, 2**20, (40, 64))
    values[0], values[1] = 0, -1
    planes = centroids.to_planes(values)
    assert (centroids.dots(planes, centroids.to_planes(values[:7])) == values @ values[:7].T).all()
    assert (centroids.component_sums(planes) == values.sum(axis=0)).all()


def plain_top(values, asks, k):
    found = []
    for q in asks:
        scores = {i: int(values[i] @ values[q]) for i in range(len(values)) if i != q}
        found += [(q, rank, i, scores[i]) for rank, i in enumerate(sorted(scores, key=lambda i: (-scores[i], i))[:k], 1)]
    return found


@pytest.mark.parametrize("queries", [50_000, 3])
def test_top_scores_equal_plain_ones(spark, vectors, tmp_path, monkeypatch, queries):
    monkeypatch.setattr(top_scores, "QUERIES", queries)
    sound, odd = vectors
    table(spark, [*enumerate(sound.tolist()), *odd[:1], *odd[2:5]]).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = top_scores.top_scores(spark, str(tmp_path)).collect()
    values = np.floor(256 * sound.astype(float)).astype(int)
    assert sorted(map(tuple, got)) == plain_top(values, range(0, 300, 50), 5)


def test_few_vectors_are_all_found(spark, vectors):
    sound, odd = vectors
    rows = table(spark, [(7, sound[1].tolist()), (7, sound[1].tolist()), (8, [1.0]), (9, []), *odd[:1]])
    got = top_scores.largest_products(rows, F.col("vec_id") == 7, scale=1).collect()
    one = np.floor(sound[1].astype(float)).astype(int)
    best = sorted([(7, int(one @ one)), (8, int(one[0])), (9, 0)], key=lambda x: (-x[1], x[0]))
    assert sorted(map(tuple, got)) == sorted((7, rank, *x) for rank, x in enumerate(best, 1) for _ in range(2))
    assert top_scores.largest_products(rows.limit(0), F.col("vec_id") == 7).count() == 0


def test_products_are_exact():
    for size in (2**3, 2**20, 2**28):
        left, right = np.random.default_rng(size).integers(-size, size, (2, 5, 64))
        assert (products := top_scores.products(left, right)).tolist() == (left.astype(object) @ right.T.astype(object)).tolist(), products.dtype
