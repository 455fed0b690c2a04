"""Clusters against plain k-means that measures every distance with Python's integers."""

from __future__ import annotations

import math
import random
from hashlib import sha256

import numpy as np

from fleetlog.llm import vector_clusters as V


def plain(rows, k, size, rounds):
    kept = [
        (i, [math.floor(256 * x) for x in v]) for i, v in rows
        if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)
    ]
    order = sorted((i is None, sha256(f"2:{i}".encode()).hexdigest() if i is not None else "", v) for i, v in kept)
    centroids = [v for _, _, v in order[:k]]
    measure = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for step in range(rounds + 1):
        nearest = [min((measure(v, c), j) for j, c in enumerate(centroids)) for _, v in kept]
        if step < rounds:
            for j in range(len(centroids)):
                mine = [v for (_, v), (_, c) in zip(kept, nearest) if c == j]
                if mine:
                    centroids[j] = [sum(x) // len(mine) for x in zip(*mine)]
    found = [(i, c, d) for (i, _), (d, c) in zip(kept, nearest)]
    inertia = {c: sum(d for _, x, d in found if x == c) for _, c, _ in found}
    return found, {c: (n, centroids[c]) for c, n in inertia.items()}


def clusters(spark, rows, **how):
    table = spark.createDataFrame([(i, v, 3) for i, v in rows], "vec_id long, embedding array<double>, cluster int")
    vectors, places = V.cluster_vectors(table.repartition(3), **how)
    return [tuple(r) for r in vectors.collect()], {r["cluster"]: (r["inertia"], r["centroid"]) for r in places.collect()}


def compare(spark, rows, k, size, rounds):
    got, want = clusters(spark, rows, k=k, size=size, rounds=rounds), plain(rows, k, size, rounds)
    assert sorted(got[0], key=repr) == sorted(want[0], key=repr)
    assert got[1] == want[1]


def test_equals_plain_k_means(spark):
    rng = random.Random(3)
    middles = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(9)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(middles)]) for i in range(700)]
    rows += [(700 + i, rows[5][1]) for i in range(200)] + [(5, rows[5][1]), (5, rows[6][1]), (None, rows[7][1])]
    nan, inf = float("nan"), float("inf")
    rows += [(950, None), (951, []), (952, [1.0] * 5), (953, [1.0] * 7), (954, [nan] * 6), (955, [1.0] * 5 + [-inf]), (956, [1.0, None] * 3)]
    compare(spark, rows, k=12, size=6, rounds=5)


def test_ties_go_to_the_first_centroid(spark):
    grid = [(i, [i % 5 / 256, i // 5 % 5 / 256]) for i in range(75)]
    compare(spark, grid, k=8, size=2, rounds=4)


def test_few_or_no_vectors(spark):
    compare(spark, [(1, [0.5, 0.25]), (2, [0.5, 0.5]), (3, [0.5, 0.5])], k=5, size=2, rounds=2)
    assert clusters(spark, [(1, None)], k=5, size=2) == ([], {})


def test_bounds_save_searches_and_miss_nothing():
    rng = np.random.default_rng(1)
    middles = rng.integers(-900, 900, (10, 8))
    vectors = (middles[rng.integers(0, 10, 4000)] + rng.integers(-60, 60, (4000, 8))).astype(float)
    history = middles[None].astype(float)
    n = len(vectors)
    state = [np.zeros(n, np.int32), np.full(n, np.inf), np.zeros(n, np.int32), np.zeros(n), np.zeros(n, np.int32)]
    searched = []
    for _ in range(6):
        searched.append(V.move(vectors, history, *state))
        exact = ((vectors[:, None] - history[-1]) ** 2).sum(2)
        assert (state[0] == exact.argmin(1)).all()
        # centroids shake to and fro: their steps add up, their displacement doesn't
        shaken = middles + rng.integers(-15, 15, middles.shape)
        history = np.concatenate([history, shaken[None].astype(float)])
    assert searched[0] == n and max(searched[1:]) < n / 10
