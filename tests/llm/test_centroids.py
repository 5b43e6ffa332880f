"""Clusters against a plain-Python version on made-up vectors."""

import hashlib
import math
import random

from martforge.llm import centroids
from martforge.llm.centroids import cluster_vectors


def plain_version(rows, clusters, rounds, dimensions):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and len(v) == dimensions
            and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    middle = [list(v) for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(middle))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        for k, own in members.items():
            middle[k] = [sum(c) // len(own) for c in zip(*own)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    total = sum(d for *_, d in found)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in middle]
    return [(i, k, d, sum(e for _, j, e in found if j == k), total, digest[k]) for i, k, d in found]


def ordered(rows):
    return sorted(map(tuple, rows), key=str)


def test_equals_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(centroids, "CHUNK", 50)
    rng = random.Random(12)
    spots = [[rng.gauss(0, 1) for _ in range(5)] for _ in range(4)]
    rows = [(k, [x + rng.gauss(0, 0.2) for x in rng.choice(spots)]) for k in range(300)]
    rows = [(k, [math.floor(x * 64) / 64 for x in v]) for k, v in rows]
    rows += rows[:7] + [(900 + k, rows[0][1]) for k in range(40)] + [(None, rows[3][1])]
    rows += [(1000, None), (1001, []), (1002, [1.0] * 4), (1003, [1.0, None, 0.0, 0.0, 0.0]), (1004, [float("nan")] * 5),
             (1005, [float("inf")] * 5), (1006, [-1000.0, 1000.0, 0.0, -0.0, 1e-9])]
    table = spark.createDataFrame([(*r, "own") for r in rows], "vec_id long, embedding array<float>, cluster string")
    exact = [(i, v) for i, v in table.select("vec_id", "embedding").collect()]
    for clusters, rounds in ((6, 3), (1, 1), (400, 2)):
        got = cluster_vectors(table, clusters, rounds, dimensions=5).collect()
        assert ordered(got) == ordered(plain_version(exact, clusters, rounds, 5))
    assert cluster_vectors(table.limit(0)).count() == 0
    assert cluster_vectors(table).count() == 0
