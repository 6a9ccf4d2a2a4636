"""Clustering in whole numbers against brute force. All vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from pointstream.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, components string, distance string"


@pytest.mark.parametrize("count, dimensions, spread", [(1, 3, 9), (2, 1, 3), (8, 64, 900), (60, 2, 4), (300, 5, 50)])
def test_nearest_matches_brute_force(count, dimensions, spread):
    """Small spreads make equal centroids and equal distances."""
    rng = np.random.default_rng(count)
    points, vectors = (rng.integers(-spread, spread + 1, (n, dimensions)) for n in (count, 500))
    distances = ((vectors[:, None] - points)**2).sum(axis=2)
    number, distance = centroids.VantagePointTree(points).nearest(vectors)
    assert (distance == distances.min(axis=1)).all() and (number == distances.argmin(axis=1)).all()


def test_nearest_at_the_largest_components():
    limit = centroids.largest_component(64)
    points = np.array([[limit] * 64, [-limit] * 64, [limit - 1] * 64])
    number, distance = centroids.VantagePointTree(points).nearest(points[[0, 1, 2, 1]])
    assert number.tolist() == [0, 1, 2, 1] and not distance.any()


def _expected(rows, clusters=8, rounds=10, seed=3):
    """Plain Python integers: id, cluster and distance of each row, and the final centroids."""
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in vector]) for i, vector in rows
            if vector is not None and len(vector) == 64 and all(x is not None and abs(x) < 1000 for x in vector)]
    points = [v for _, v in sorted(kept, key=lambda row: (hashlib.sha256(f"{seed}:{'' if row[0] is None else row[0]}".encode()).hexdigest(), row[1]))]
    points = points[:clusters]

    def nearest(vector):
        return min((sum((x - y)**2 for x, y in zip(vector, point)), n) for n, point in enumerate(points))

    for _ in range(rounds):
        groups = {}
        for _, vector in kept:
            groups.setdefault(nearest(vector)[1], []).append(vector)
        points = [[sum(column) // len(groups[n]) for column in zip(*groups[n])] if n in groups else point for n, point in enumerate(points)]
    return Counter((i, nearest(vector)[1], nearest(vector)[0]) for i, vector in kept), points


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    rows = [(n, rng.normal(n % 5, 0.3, 64).astype("float32").tolist()) for n in range(150)]
    good = rows[0][1]
    rows += [(3, good), (3, good), (None, rows[4][1]), (2**60 + 1, good), (500, None), (501, []), (502, good[:63]), (503, [*good, 1.0]),
             (504, [None, *good[1:]]), (505, [float("nan"), *good[1:]]), (506, [float("-inf"), *good[1:]]), (507, [3e38, *good[1:]]),
             (508, [0.0] * 64), (509, [-0.0001] * 64)]
    return rows


def test_clusters_match_brute_force(spark, rows):
    table = spark.createDataFrame([(*row, *"abc") for row in rows], SCHEMA).repartition(5)
    assigned, final = centroids.cluster(centroids.whole_vectors(table))
    expected, points = _expected(rows)
    assert Counter(map(tuple, assigned.collect())) == expected and final.tolist() == points


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_vectors_than_clusters(spark, rows, count):
    assigned, final = centroids.cluster(centroids.whole_vectors(spark.createDataFrame([(*row, *"abc") for row in rows[:count]], SCHEMA)))
    assert Counter(map(tuple, assigned.collect())) == _expected(rows[:count])[0] and len(final) == count


def test_report(spark, rows, tmp_path):
    spark.createDataFrame([(*row, *"abc") for row in rows], SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    expected, points = _expected(rows)
    spreads = Counter()
    for (_, number, distance), times in expected.items():
        spreads[number] += distance * times
    digests = [hashlib.sha256(",".join(map(str, point)).encode()).hexdigest() for point in points]
    assert Counter(map(tuple, centroids.cluster_report(spark, str(tmp_path)).collect())) == Counter(
        {(i, n, distance, spreads[n], sum(spreads.values()), digests[n]): times for (i, n, distance), times in expected.items()})
