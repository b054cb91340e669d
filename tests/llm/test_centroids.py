"""Clusters of whole-number vectors, against plain k-means that measures every distance."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from foldwise.llm.centroids import cluster_vectors


def _plain(rows, clusters, rounds, size, seed):
    kept = [(i, [math.floor(256 * c) for c in v]) for i, v in rows if v is not None and len(v) == size and all(c is not None and math.isfinite(c) for c in v)]
    started = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest() if r[0] is not None else "", r[1]))
    centroids = [v for _, v in started[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(c) // len(own) for c in zip(*own)] if own else centroids[k] for k, own in enumerate(members)]
    found = [(i, *nearest(v)) for i, v in kept]
    total = sum(d for _, d, _ in found)
    own = [sum(d for _, d, c in found if c == k) for k in range(len(centroids))]
    return [(i, c, d, own[c], total, hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, d, c in found]


@pytest.mark.parametrize("spread, clusters, rounds", [(0.05, 7, 8), (1.0, 12, 6), (0.0, 5, 3), (0.3, 500, 2)])
def test_clusters_equal_plain_k_means(spark, spread, clusters, rounds):
    random.seed(clusters)
    middles = [[random.uniform(-1, 1) for _ in range(6)] for _ in range(9)]
    rows = [(i, [m + random.gauss(0, spread) for m in random.choice(middles)]) for i in range(400)]
    rows += [(400, None), (401, []), (402, [1.0] * 5), (403, [1.0] * 5 + [None]), (404, [1.0] * 5 + [float("nan")]), (405, [float("-inf")] * 6)]
    rows += [(None, [0.5] * 6), rows[3], rows[3], (406, rows[4][1])]
    vectors = spark.createDataFrame([(i, v, "x", None) for i, v in rows], "vec_id long, embedding array<double>, cluster string, point int")
    got = cluster_vectors(vectors, clusters, rounds, 6, seed=5).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(_plain(rows, clusters, rounds, 6, 5), key=repr)


def test_no_vectors_give_no_clusters(spark):
    assert cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
