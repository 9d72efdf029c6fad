"""Clustering against full searches in plain Python, on small made-up vectors with odd rows."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from panelcast.llm.clustering import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, point string"


def plain_clusters(rows, k, rounds, size):
    own = {i: [math.floor(1024 * x) for x in v] for i, v in rows
           if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(own, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]
    at = [own[i] for i in first]
    apart = lambda p, c: sum((a - b) ** 2 for a, b in zip(p, c))
    nearest = lambda p: min(range(len(at)), key=lambda j: (apart(p, at[j]), j))
    for _ in range(rounds):
        found = {i: nearest(p) for i, p in own.items()}
        at = [[sum(own[i][x] for i in mine) // len(mine) for x in range(size)] if (mine := [i for i in found if found[i] == j]) else at[j]
              for j in range(len(at))]
    return {i: (nearest(p), apart(p, at[nearest(p)])) for i, p in own.items()}, at


@pytest.mark.parametrize("k, rounds, n", [(8, 10, 400), (30, 4, 300), (1, 2, 20), (8, 3, 5), (2, 0, 40)])
def test_clusters_equal_full_searches(spark, k, rounds, n):
    rng, size = random.Random(k), 4
    # Coarse values make many ties and repeated vectors; half are exact in single precision.
    rows = [(i, [rng.randrange(-3, 4) / 512 + (i % 3) * 0.5 for _ in range(size)]) for i in range(n)]
    rows += [(n, None), (n + 1, [0.5]), (n + 2, [None, 0.0, 0.0, 0.0]), (n + 3, [float("nan"), 0.0, 0.0, 0.0]),
             (n + 4, [float("inf"), 0.0, 0.0, 0.0]), (n + 5, [])]
    table = spark.createDataFrame([(i, v, 0, "clash") for i, v in rows], SCHEMA).repartition(3)
    found, centroids = cluster_vectors(table, k=k, rounds=rounds, size=size)
    wanted, at = plain_clusters(rows, k, rounds, size)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == wanted
    assert centroids == at


def test_no_vectors_give_no_clusters(spark):
    found, centroids = cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert found.collect() == [] and centroids == []
