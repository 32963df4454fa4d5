"""Clusters against a plain k-means in whole numbers, and the bound behind the skipped comparisons."""

import hashlib
import math

import numpy as np
import pytest

from clickpath.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string"


def plain_clusters(rows, clusters, rounds, seed=1):
    """{vec_id: (cluster, squared distance)} and the final centroids, all in Python integers."""
    points = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in rows}
    order = sorted(points, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centres = [points[i] for i in order[:clusters]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centres)) for i, p in points.items()}

    for _ in range(rounds):
        nearest = assign()
        for n in range(len(centres)):
            members = [points[i] for i, (_, c) in nearest.items() if c == n]
            if members:
                centres[n] = [sum(column) // len(members) for column in zip(*members)]
    return {i: (c, d) for i, (d, c) in assign().items()}, centres


def made_up_vectors(n, dimensions, seed):
    random = np.random.default_rng(seed)
    centres = random.normal(size=(6, dimensions))
    return [(i, (centres[i % 6] + random.normal(size=dimensions) * 0.3).astype(np.float32).tolist()) for i in range(n)]


def test_equals_plain_kmeans_and_spares_comparisons(spark):
    rows = made_up_vectors(600, 64, 3)
    rows += [(1000 + i, rows[0][1]) for i in range(40)]  # many copies of one vector
    table = spark.createDataFrame([(i, v, None, "x") for i, v in rows], SCHEMA).repartition(5)
    expected, centres = plain_clusters(rows, 5, 3)
    found = centroids.cluster_vectors(table, clusters=5).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == expected and len(found) == len(rows)
    assert {r.inertia for r in found} == {sum(d for _, d in expected.values())}
    for r in found:
        assert r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()
    assert sum(r.scanned for r in found) < len(rows) / 2


def test_ties_go_to_the_smaller_number(spark):
    rows = [(i, [float(i % 3)] + [0.0] * 63) for i in range(30)]
    table = spark.createDataFrame([(i, v, None, "x") for i, v in rows], SCHEMA)
    expected, _ = plain_clusters(rows, 4, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in centroids.cluster_vectors(table, clusters=4).collect()} == expected


def test_unusable_vectors_give_no_row(spark):
    good = [0.5] * 64
    odd = [None, [], [0.1] * 63, [0.1] * 65, [None] + [0.1] * 63, [float("nan")] + [0.1] * 63, [float("inf")] + [0.1] * 63]
    table = spark.createDataFrame([(i, v, None, "x") for i, v in enumerate([good, *odd, good])], SCHEMA)
    found = centroids.cluster_vectors(table).collect()
    assert sorted((r.vec_id, r.distance) for r in found) == [(0, 0), (8, 0)]
    assert centroids.cluster_vectors(table.where("vec_id between 1 and 7")).count() == 0
    with pytest.raises(Exception, match="exceeds"):
        centroids.cluster_vectors(spark.createDataFrame([(1, [1e30] * 64, None, "x")], SCHEMA))


def test_large_components_stay_exact():
    points = np.array([[centroids.LARGEST - 1] * 64, [-centroids.LARGEST] * 64])
    assert centroids.squared_distances(points, points).tolist() == [[0, 64 * (2 * centroids.LARGEST - 1) ** 2]] * 1 + [
        [64 * (2 * centroids.LARGEST - 1) ** 2, 0]
    ]


def test_approach_bounds_every_point_of_the_sphere():
    random = np.random.default_rng(7)
    tighter = 0
    for _ in range(300):
        centre, old, new = random.normal(size=(3, 5)) * [[0], [4], [4]]
        new = old + (new - old) * random.uniform(0.01, 1)
        radius = random.uniform(0, 6)
        points = random.normal(size=(400, 5))
        points = centre + points / np.linalg.norm(points, axis=1)[:, None] * radius * random.uniform(0, 1, (400, 1)) ** 0.1
        nearer = np.linalg.norm(points - old, axis=1) - np.linalg.norm(points - new, axis=1)
        bound = centroids.approach(centre, radius, old, new)
        assert nearer.max() <= bound + 1e-9
        tighter += bound < 0.9 * np.linalg.norm(new - old)
    assert tighter > 50
