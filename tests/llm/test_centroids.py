"""Clusters equal those of plain integer k-means."""

import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from cardwise.llm.centroids import cluster_vectors, nearest, walsh_hadamard

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, clusters, rounds, width, scale=64):
    """(vec_id, cluster, distance, inertia of the cluster, inertia, digest) by the plain algorithm."""
    kept = [
        (i, [math.floor(float(np.float32(x)) * scale) for x in v])
        for i, v, _ in rows
        if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)
    ]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(kept, found, strict=True) if c == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    found = assign()
    return sorted(
        (i, c, d, sum(e for e, o in found if o == c), sum(e for e, _ in found), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
        for (i, _), (d, c) in zip(kept, found, strict=True)
    )


def test_transform_keeps_distances_and_orders_by_sign_changes():
    h = walsh_hadamard(64)
    assert (h @ h.T == 64 * np.eye(64)).all()
    assert [(np.diff(row) != 0).sum() for row in h] == list(range(64))


def test_nearest_is_exact_for_small_and_huge_numbers():
    rng = np.random.default_rng(1)
    for size in (3, 2**12, 2**60):
        vectors, centroids = rng.integers(-size, size, (40, 64)), rng.integers(-size, size, (7, 64))
        centroids[5] = centroids[2]  # a tie
        cluster, distance = nearest(vectors, centroids)
        want = [min((sum((int(a) - int(b)) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids)) for v in vectors]
        assert [(int(d), int(c)) for c, d in zip(cluster, distance, strict=True)] == want


def test_clusters_equal_plain_ones(spark):
    rng = random.Random(3)
    rows = [(k, [rng.gauss(k % 5, 1.5) for _ in range(64)], "x") for k in range(120)]
    rows += [(7, rows[7][1], None), (200, rows[8][1], None), (201, None, None), (202, [0.5] * 63, None), (203, [], None)]
    rows += [(204, [None] + [0.5] * 63, None), (205, [float("nan")] * 64, None), (206, [float("-inf")] * 64, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in cluster_vectors(df, clusters=6).collect())
    assert got == plain_clusters(rows, 6, 3, 64)


def test_few_and_extreme_vectors(spark):
    df = spark.createDataFrame([(1, [3e38] * 64, None), (2, [-3e38] * 64, None), (None, [1.0] * 64, None)], SCHEMA)
    assert sorted(r.cluster for r in cluster_vectors(df).collect()) == [0, 1, 2]
    one = cluster_vectors(df, clusters=1).where("vec_id = 1").first()
    assert one.distance == one.inertia == 2**63 - 1
    assert cluster_vectors(df.where(F.lit(False))).count() == 0
