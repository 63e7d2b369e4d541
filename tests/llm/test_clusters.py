from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from quarry.llm import clusters


def plain_clusters(rows, k, rounds, scale, seed="3"):
    """Lloyd's rounds with Python's own whole numbers."""
    points = [(i, [math.floor(float(x) * scale) for x in v]) for i, v in rows]
    first = sorted(points, key=lambda p: (hashlib.sha256(f"{seed}:{p[0]}".encode()).hexdigest(), p[1]))[:k]
    centroids = [list(p) for _, p in first]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, p in points:
            groups.setdefault(nearest(p)[1], []).append(p)
        for j, members in groups.items():
            centroids[j] = [sum(column) // len(members) for column in zip(*members)]
    return sorted((i, nearest(p)[1], nearest(p)[0]) for i, p in points), centroids


@pytest.mark.parametrize("rounds", [0, 1, 10])
def test_equals_plain_rounds(spark, rounds):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=3) + 2 * (i % 3)]) for i in range(200)]
    rows += [(1000 + i, [0.5, 0.5, 0.5]) for i in range(60)]  # repeated vectors
    odd = [(2000, None), (2001, [1.0, None, 2.0]), (2002, [1.0, float("nan"), 2.0]), (2003, [1.0]), (2004, [float("inf")] * 3)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, cluster string").repartition(5)
    found, centroids = clusters.cluster_vectors(df, clusters=5, rounds=rounds, width=3, scale=100)
    want, want_centroids = plain_clusters(rows, 5, rounds, 100)
    assert sorted(map(tuple, found.collect())) == want and centroids == want_centroids
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("cluster_state")]


def test_few_equal_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (None, [3.0, 3.0])], schema)
    found, centroids = clusters.cluster_vectors(few, width=2, scale=1)
    assert sorted(map(tuple, found.collect()), key=repr) == [(1, 0, 0), (2, 0, 0), (None, 2, 0)] and len(centroids) == 3
    found, centroids = clusters.cluster_vectors(few.limit(0), width=2)
    assert found.count() == 0 and centroids == []


def test_job_columns(spark, sf_tiny):
    rows = clusters.cluster_job(spark, sf_tiny).collect()
    table = spark.read.parquet(f"{sf_tiny}/embeddings.parquet").select("vec_id", "embedding").collect()
    want, centroids = plain_clusters([tuple(r) for r in table], 8, 10, 1024)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in rows) == want
    for r in rows:
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster) and r.inertia == sum(d for *_, d in want)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_job_on_an_empty_table(spark, scratch):
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    assert clusters.cluster_job(spark, scratch).collect() == []
