import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from nextbuy.llm.clustering import felt_drifts, k_means, whole_vectors


def full_scan(points, clusters, rounds):
    points = [tuple(p) for p in points]
    centroids = [list(p) for p in sorted(points)[:clusters]]
    nearest = lambda p: min(range(len(centroids)), key=lambda k: (sum((x - y) ** 2 for x, y in zip(p, centroids[k])), k))
    for _ in range(rounds):
        label = [nearest(p) for p in points]
        for k in range(len(centroids)):
            if own := [p for p, c in zip(points, label) if c == k]:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    return sorted((p, nearest(p)) for p in points), centroids


@pytest.mark.parametrize("spread", [3, 400])
def test_clusters_equal_a_full_scan(spark, spread):
    draw = random.Random(spread)
    points = [[draw.choice((-900, 0, 900)) + draw.randint(-spread, spread) for _ in range(4)] for _ in range(600)]
    points += [points[0]] * 200
    df = spark.createDataFrame([(p, "kept") for p in points], "point array<long>, cluster string")
    got, centroids = k_means(df, F.size("point"), clusters=6, rounds=7)
    labels, expected = full_scan(points, 6, 7)
    assert centroids.tolist() == expected
    rows = got.collect()
    assert sorted((tuple(r["point"]), r["cluster"]) for r in rows) == labels
    assert all(r["distance"] == sum((x - y) ** 2 for x, y in zip(r["point"], expected[r["cluster"]])) for r in rows)


def test_felt_drift_bounds_every_member_and_is_often_smaller():
    draw = np.random.default_rng(5)
    tighter = 0
    for _ in range(300):
        old, new = draw.normal(size=(2, 3, 3)) * [[[5]], [[5]]]
        radius = np.abs(draw.normal(size=3)) * 2
        felt = felt_drifts(old, new, radius)
        for a in range(3):
            x = draw.normal(size=(200, 3))
            x = old[a] + x / np.linalg.norm(x, axis=1)[:, None] * radius[a] * draw.uniform(0, 1, (200, 1))
            for j in range(3):
                nearer = np.linalg.norm(x - old[j], axis=1) - np.linalg.norm(x - new[j], axis=1)
                assert nearer.max() <= felt[a, j] + 1e-9
                tighter += felt[a, j] < 0.9 * np.linalg.norm(old[j] - new[j])
    assert tighter > 900


def test_odd_vectors(spark):
    rows = [(1, [0.5, -0.5]), (2, None), (3, [1.0]), (4, [1.0, None]), (5, [float("nan"), 0.0]), (6, [float("inf"), 0.0]), (7, [])]
    kept = whole_vectors(spark.createDataFrame(rows, "vec_id long, v array<float>"), "v", 2, 3)
    assert [tuple(r) for r in kept.collect()] == [(1, [1, -2])]
    one, centroids = k_means(kept, F.col("vec_id"))
    assert [(r["cluster"], r["distance"]) for r in one.collect()] == [(0, 0)] and centroids.tolist() == [[1, -2]]
    none, _ = k_means(kept.filter("vec_id > 1"), F.col("vec_id"))
    assert none.collect() == [] and {"cluster", "distance"} <= set(none.columns)
