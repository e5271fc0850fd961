import hashlib
import math
import random

import numpy as np
import pytest

from eventide.llm.clusters import Simplex, cluster_vectors, squared

SCHEMA = "vec_id long, embedding array<float>, cluster string, parts int"


def brute_clusters(rows, clusters, rounds, scale=256):
    kept = [(i, v) for i, v in rows if v is not None and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    points = [tuple(math.floor(float(np.float32(x)) * scale) for x in v) for _, v in kept]
    order = sorted(range(len(kept)), key=lambda k: (hashlib.sha256(f"2:{kept[k][0]}".encode()).hexdigest(), points[k]))
    centroids = [points[k] for k in order[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centroids)) for p in points]
    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            own = [p for p, f in zip(points, found) if f[1] == n]
            if own:
                centroids[n] = tuple(sum(c) // len(own) for c in zip(*own))
    return sorted((kept[k][0], n, d) for k, (d, n) in enumerate(assign())), centroids


@pytest.mark.parametrize("seed", [1, 2])
def test_clusters_equal_plain_comparison(spark, seed):
    rng = random.Random(seed)
    rows = [(i, [rng.choice([-0.5, 0, 0.25, 1]) + rng.random() * rng.choice([0, 0.1]) for _ in range(4)]) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(50)]
    rows += [(2000, None), (2001, [1.0, None, 0.0, 0.0]), (2002, [float("nan")] * 4), (2003, [1.0]), (2004, [float("inf")] * 4)]
    df = spark.createDataFrame([(i, v, "x", 0) for i, v in rows], SCHEMA)
    got = cluster_vectors(df, clusters=9, rounds=3, dimensions=4, pivots=4).collect()
    expected, centroids = brute_clusters(rows, 9, 3)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == expected
    for r in got:
        assert r.cluster_inertia == sum(d for _, n, d in expected if n == r.cluster)
        assert r.inertia == sum(d for *_, d in expected)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_few_equal_or_no_vectors(spark):
    same = spark.createDataFrame([(i, [1.0, 0.0, 0.0, 0.0], "x", 0) for i in range(5)], SCHEMA)
    assert {(r.cluster, r.distance) for r in cluster_vectors(same, clusters=9, dimensions=4).collect()} == {(0, 0)}
    assert cluster_vectors(same.limit(0), dimensions=4).collect() == []


def test_apex_distances_bound_the_true_ones():
    rng = np.random.default_rng(3)
    points = rng.integers(-500, 500, (200, 10))
    simplex = Simplex.over(np.vstack([points[:1], points[:1], points[:8]]), 6)
    assert len(simplex.pivots) == 6
    tops = simplex.project(points)
    for i in range(20):
        true = np.sqrt(squared(points, points[i]))
        mirrored = tops[i] * np.array([1] * 5 + [-1])
        assert (np.linalg.norm(tops - tops[i], axis=1) <= true + 1e-3).all()
        assert (np.linalg.norm(tops - mirrored, axis=1) >= true - 1e-3).all()
