"""Silhouettes, agreement of fits and flows between clusters against definitions over all pairs."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from tessera.operators import lloyd
from tessera.operators.agreement import adjusted_rand, silhouette
from tessera.plans import evaluation, flows

from .brute_force import R, lloyd_dense, md5_centres


def made_up_points(n: int) -> np.ndarray:
    rng = random.Random(n)
    spots = [(-73.9, 40.7), (-73.7, 40.8), (-74.1, 40.6), (-73.95, 40.75)]
    points = [[x + rng.gauss(0, 0.02), y + rng.gauss(0, 0.02)] for x, y in (rng.choice(spots) for _ in range(n))]
    return np.array(points + points[:10] + [[-70.0, 42.0]])


def silhouette_of_pairs(points: np.ndarray, labels: np.ndarray) -> float:
    squared = ((points[:, None] - points) ** 2).sum(-1)
    scores = []
    for i, own in enumerate(labels):
        same = (labels == own) & (np.arange(len(points)) != i)
        a = squared[i, same].mean() if same.any() else None
        b = min(squared[i, labels == c].mean() for c in set(labels) - {own})
        scores.append(0.0 if a is None or max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(scores))


def euclidean(points: np.ndarray, c) -> np.ndarray:
    return np.sqrt((c[0] - points[:, 0]) ** 2 + (c[1] - points[:, 1]) ** 2)


def table(spark, points: np.ndarray):
    return spark.createDataFrame([(i, [float(v) for v in p]) for i, p in enumerate(points)], "ordinal long, features array<double>")


def test_cluster_counts(spark):
    points = made_up_points(300)
    found = evaluation.score_cluster_counts(table(spark, points), range(1, 7)).collect()
    scores = {}
    for row in found:
        centers, _, rounds, converged, labels = lloyd_dense(points, md5_centres(points, row.k, 42), euclidean)
        assert (row.n_clusters, row.iterations, row.converged) == (len(centers), rounds, converged)
        if len(centers) == 1:
            assert row.silhouette is None and not row.best
            continue
        scores[row.k] = silhouette_of_pairs(points, labels)
        assert row.silhouette == pytest.approx(scores[row.k], abs=1e-9)
    assert [r.k for r in found if r.best] == [min(k for k, s in scores.items() if s >= max(scores.values()) - 1e-9)]


def test_silhouette_of_equal_points(spark):
    points = table(spark, np.array([[0.0, 0.0]] * 3 + [[1.0, 0.0]]))
    prepared = lloyd.prepare(points, lloyd.DenseSpace(2))
    fit = lloyd.fit_prepared(prepared, lloyd.DenseSpace(2), [[0.0, 0.0], [1.0, 0.0]])
    assert silhouette(prepared, fit) == 0.75
    lloyd.release(prepared)


def test_adjusted_rand():
    rng = random.Random(1)
    for n in (2, 3, 7, 40):
        left, right = ([rng.randrange(3) for _ in range(n)] for _ in range(2))
        shared: dict = {}
        for key in zip(left, right):
            shared[key] = shared.get(key, 0) + 1
        both = one = other = 0
        for i, j in itertools.combinations(range(n), 2):
            a, b = left[i] == left[j], right[i] == right[j]
            both, one, other = both + (a and b), one + a, other + b
        expected, most = one * other / (n * (n - 1) / 2), (one + other) / 2
        assert adjusted_rand(shared) == pytest.approx(1.0 if most == expected else (both - expected) / (most - expected))
    assert adjusted_rand({}) == adjusted_rand({(0, 0): 1}) == adjusted_rand({(0, 0): 9}) == 1.0
    assert adjusted_rand({(0, 0): 1, (1, 1): 1}) == 1.0


def test_samples(spark):
    points = made_up_points(400)
    found = {r.stride: r for r in evaluation.compare_samples(table(spark, points), (7, 1, 1000), k=4).collect()}
    init = md5_centres(points, 4, 42)
    fits = {n: lloyd_dense(points[::n], init, euclidean)[0] for n in (1, 7, 1000)}
    label = lambda centers: np.argmin(np.stack([euclidean(points, c) for c in centers], axis=1), axis=1)
    for n, row in found.items():
        shared: dict = {}
        for key in zip(label(fits[1]), label(fits[n])):
            shared[key] = shared.get(key, 0) + 1
        assert (row.n_fitted, row.n_lines, row.n_clusters) == (len(points[::n]), len(points), len(fits[n]))
        assert row.adjusted_rand == pytest.approx(adjusted_rand(shared))
    assert found[1].adjusted_rand == 1.0


def test_a_sample_without_points(spark):
    row = evaluation.compare_samples(table(spark, made_up_points(20)).where("ordinal % 5 = 1"), (5,), k=2).first()
    assert (row.n_fitted, row.n_clusters, row.adjusted_rand) == (0, 0, None)


TRIP = (
    "trip_id long, cab_id string, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, "
    "pickup_lon double, pickup_lat double, dropoff_lon double, dropoff_lat double"
)
AREA = (0.0, 10.0, 0.0, 10.0)
CENTERS = [[1.0, 1.0], [9.0, 9.0]]


def at(minute: float) -> dt.datetime:
    return dt.datetime(2026, 3, 2) + dt.timedelta(minutes=minute)


def test_trip_flows(spark):
    places = [(1, 1, 9, 9), (1, 2, 8, 9), (2, 1, 1, 1), (5, 5, 9, 9), (9, 9, 11, 9), (9, 9, None, 9), (9, 9, float("nan"), 9)]
    rows = [(i, "c", at(0), at(1), *[None if v is None else float(v) for v in p]) for i, p in enumerate([*places, places[0]])]
    found = {tuple(r) for r in flows.trip_flows(spark.createDataFrame(rows, TRIP), AREA, CENTERS).collect()}
    assert found == {(0, 1, 4, 0.8), (0, 0, 1, 0.2)}


def test_empty_runs(spark):
    rows = [
        (1, "a", at(0), at(10), 1.0, 1.0, 1.0, 1.0),
        (2, "a", at(15), at(20), 1.0, 1.0, 9.0, 9.0),
        (2, "a", at(15), at(20), 1.0, 1.0, 9.0, 9.0),
        (3, "a", at(26), None, 1.0, 2.0, 9.0, 9.0),
        (4, "a", at(30), at(50), 9.0, 9.0, 9.0, 9.0),
        (5, "a", at(40), at(60), 9.0, 9.0, 1.0, 1.0),
        (6, "b", at(60), at(61), 1.0, 1.0, 1.0, 1.0),
        (7, "b", at(62.5), at(63), 1.0, 1.0, 1.0, 1.0),
        (8, "b", at(70), at(71), 50.0, 1.0, 1.0, 1.0),
    ]
    found = {(r.from_cluster, r.to_cluster): r for r in flows.empty_runs(spark.createDataFrame(rows, TRIP), AREA, CENTERS).collect()}
    assert set(found) == {(0, 0), (1, 0)}
    assert (found[0, 0].n_runs, found[0, 0].mean_metres, found[0, 0].median_minutes) == (2, 0.0, 3.25)
    lon, lat = np.radians([9.0, 1.0]), np.radians([9.0, 2.0])
    metres = R * np.arccos(np.sin(lat[0]) * np.sin(lat[1]) + np.cos(lat[0]) * np.cos(lat[1]) * np.cos(lon[0] - lon[1]))
    assert found[1, 0].mean_metres == pytest.approx(metres) and found[1, 0].median_minutes == 6.0
