"""Centroid clustering against a plain computation with Python integers, on vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

from pyspark.sql import functions as F

from marginline.llm import centroids

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain_clusters(rows: list[tuple], count: int, rounds: int) -> dict[int, tuple]:
    kept = [
        (i, [math.floor(64 * x) for x in v])
        for i, v, _ in rows
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    ]
    by_digest = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    current = [list(v) for _, v in by_digest[:count]]

    def assign() -> list[tuple[int, int]]:
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(current)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for k in range(len(current)):
            own = [v for (_, v), (_, cluster) in zip(kept, found) if cluster == k]
            if own:
                current[k] = [sum(column) // len(own) for column in zip(*own)]
    found = assign()
    inertia = [sum(d for d, cluster in found if cluster == k) for k in range(len(current))]
    return {i: (k, d, inertia[k], sum(inertia), current[k]) for (i, _), (d, k) in zip(kept, found)}


def clusters(table, **settings) -> dict[int, tuple]:
    found = centroids.cluster_vectors(table, **settings)
    rows = found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid").collect()
    return {r[0]: tuple(r[1:]) for r in rows}


def vectors(seed: int, rows: int, size: float = 1.0) -> list[tuple]:
    pick = random.Random(seed)
    return [(i, [pick.gauss(i % 5, 1) * size for _ in range(64)], "old") for i in range(rows)]


def test_clusters_equal_a_plain_computation(spark):
    rows = vectors(1, 200)
    rows += [(1000 + i, rows[i][1], None) for i in range(30)]  # copies, which tie
    rows += [(2000, None, "x"), (2001, [1.0] * 63, "x"), (2002, [1.0] * 63 + [None], "x"), (2003, [], "x")]
    rows += [(2004, [math.inf] + [0.0] * 63, "x"), (2005, [math.nan] * 64, "x"), (2006, [0.0] * 64, "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert clusters(table) == plain_clusters(rows, 16, 3)
    assert clusters(table, count=3, rounds=0) == plain_clusters(rows, 3, 0)


def test_large_components_stay_exact_and_sums_beyond_64_bits_are_null(spark):
    for size in (3e5, 3e6):
        rows = vectors(2, 40, size)
        want = plain_clusters(rows, 16, 3)
        fitting = {i: (*(v if v < 1 << 63 else None for v in r[:4]), r[4]) for i, r in want.items()}
        assert clusters(spark.createDataFrame(rows, SCHEMA)) == fitting
        assert (fitting == want) == (size == 3e5)


def test_fewer_vectors_than_centroids_and_none(spark):
    rows = vectors(3, 4)
    table = spark.createDataFrame(rows, SCHEMA)
    assert clusters(table) == plain_clusters(rows, 16, 3)
    assert clusters(table.where("vec_id < 0")) == {}


def test_repeated_and_missing_ids_each_count(spark):
    rows = vectors(4, 20)
    table = spark.createDataFrame(rows + rows[:5] + [(None, rows[0][1], "x")], SCHEMA)
    found = centroids.cluster_vectors(table, count=2)
    assert found.count() == 26
    assert found.agg(F.sum("distance")).first()[0] == found.first()["inertia"]
