"""Filtered k-means equals one that compares every vector with every centroid."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from sensorcast.llm.centroids import Rotation, cluster_vectors, embedding_clusters, nearest


def _plain(rows, clusters=8, rounds=10, dimensions=64):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:clusters]
    centroids = [v for _, v in first]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        own = [k for _, k in assign()]
        for k in range(len(centroids)):
            members = [v for (_, v), o in zip(kept, own) if o == k]
            if members:
                centroids[k] = [sum(x) // len(members) for x in zip(*members)]
    found = assign()
    inertia = [sum(d for d, k in found if k == c) for c in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, k, d, inertia[k], sum(inertia), digest[k]) for (i, _), (d, k) in zip(kept, found))


def _write(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster string").write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def _vectors(n, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 64))
    return (centres[rng.integers(0, 12, n)] + 0.4 * rng.normal(size=(n, 64))).astype(np.float32).tolist()


def test_equals_plain_k_means(spark, tmp_path):
    rows = [(i, v) for i, v in enumerate(_vectors(500))]
    odd = [None, [], [1.0] * 63, [*[1.0] * 63, None], [*[1.0] * 63, math.nan], [*[1.0] * 63, math.inf], [0.0] * 64, [0.0] * 64]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    random.Random(2).shuffle(rows)
    out = embedding_clusters(spark, _write(spark, tmp_path, [(*r, "x") for r in rows]))
    assert out.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, out.collect())) == _plain(rows)


@pytest.mark.parametrize("rows", [[], [(1, [0.5] * 64)], [(i, [0.25] * 64) for i in range(20)], [(7, v) for v in _vectors(3)]])
def test_few_equal_or_no_vectors(spark, tmp_path, rows):
    out = sorted(map(tuple, embedding_clusters(spark, _write(spark, tmp_path, [(*r, None) for r in rows])).collect()))
    if len({i for i, _ in rows}) == len(rows):
        assert out == _plain(rows)
    else:
        assert [r[2] for r in out] == [0] * len(rows)


def test_few_distances_are_computed():
    vectors = np.floor(1024 * np.array(_vectors(2000))).astype(np.int64)
    mean = vectors.mean(0)
    rotation = Rotation(mean, np.linalg.eigh(np.cov(vectors.T))[1][:, :-17:-1])
    centroids = vectors[:12]
    cluster, distance, compared = nearest(vectors, rotation.turned(vectors), centroids, rotation)
    every = ((vectors[:, None] - centroids) ** 2).sum(2)
    assert (cluster == every.argmin(1)).all() and (distance == every.min(1)).all()
    assert compared < every.size / 3


def test_small_table(spark, data_root):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet").collect()]
    assert sorted(map(tuple, embedding_clusters(spark, f"{data_root}/sf0.001").collect())) == _plain(rows)
    assert cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), clusters=3, rounds=2).centroids.shape == (3, 64)
