"""Operators on a few rows made up here, with results worked out by hand or by brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions import metrics
from tessera.functions.vectors import Unrolled
from tessera.operators import assign, clusters
from tessera.plans import reports, trips


def test_shift_and_moved(spark):
    rows = spark.createDataFrame(
        [(1, [0.0, 0.0], [3.0, -1.0]), (2, [1.0, 1.0], [1.0, 1.0]), (3, [float("nan"), 0.0], [0.0, 0.0])],
        "id int, old array<double>, new array<double>",
    )
    shift = clusters.shift(F.col("new"), F.col("old"))
    got = {r.id: (r.s, r.m) for r in rows.select("id", shift.alias("s"), clusters.moved(shift).alias("m")).collect()}
    assert got[1] == (2.0, True) and got[2] == (0.0, False)
    assert math.isnan(got[3][0]) and got[3][1]


def test_members_and_compact(spark):
    assigned = spark.createDataFrame([(7, 4), (3, 4), (3, 4), (5, 1)], "point_id long, cluster_id int")
    assert {r.cluster_id: r.members for r in clusters.members(assigned).collect()} == {4: [3, 3, 7], 1: [5]}
    numbered = clusters.compact(clusters.sizes(assigned)).collect()
    assert {(r.cluster_id, r.old_cluster_id, r.n_points) for r in numbered} == {(0, 1, 1), (1, 4, 3)}


def test_anchors_are_scored_in_blocks(spark, monkeypatch):
    points = spark.createDataFrame([(1, [0.0, 0.0]), (2, [3.0, 4.0])], "id int, v array<double>")
    anchors = [(k, [3.0 * k, 4.0 * k]) for k in range(8)]

    def scores():
        scored = assign.score_pairs(points, Unrolled.of_array(F.col("v"), 2), anchors, metrics.euclidean, keep=["id"])
        return sorted(tuple(r) for r in scored.collect())

    expected = sorted((i, k, 5.0 * abs(k - at)) for i, at in ((1, 0), (2, 1)) for k in range(8))
    assert scores() == expected
    monkeypatch.setattr(assign, "ANCHORS_PER_PASS", 3)
    assert scores() == expected


@pytest.mark.parametrize("metric", ["euclidean", "cosine", "manhattan"])
@pytest.mark.parametrize("norms", [True, False])
def test_nearest_of_a_large_model(spark, metric, norms):
    rng = np.random.default_rng(5)
    points, centers = rng.normal(size=(40, 30)), rng.normal(size=(12, 30))
    assert centers.size > assign.UNROLL_LIMIT
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id int, v array<double>")
    columns = table.select("id", *[F.col("v")[i].alias(f"x{i}") for i in range(30)], F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x).alias("n"))
    point = Unrolled.sql_columns([f"x{i}" for i in range(30)], norm_sq="n" if norms else None)
    hit = assign.nearest(point, centers.tolist(), metrics.resolve(metric))
    got = {r.id: (r.hit.cluster_id, r.hit.distance) for r in columns.select("id", hit.alias("hit")).collect()}
    apart = points[:, None] - centers[None]
    expected = {
        "euclidean": np.sqrt((apart**2).sum(axis=2)),
        "manhattan": np.abs(apart).sum(axis=2),
        "cosine": 1 - points @ centers.T / np.outer(np.linalg.norm(points, axis=1), np.linalg.norm(centers, axis=1)),
    }[metric]
    for i, row in enumerate(expected):
        assert got[i][0] == row.argmin() and got[i][1] == pytest.approx(row.min())


def test_landmarks_in_blocks_or_absent(spark, small_dir, monkeypatch):
    total = lambda: trips.great_circle_distances(spark, small_dir).agg(F.count(F.lit(1)), F.sum(F.xxhash64("trip_id", "place_id", "metres") % 1000003)).first()
    whole = total()
    monkeypatch.setattr(trips, "LANDMARKS_PER_PASS", 20)
    assert total() == whole
    monkeypatch.setattr(trips, "landmarks", lambda *_: [])
    nearest = trips.nearest_landmark(spark, small_dir)
    assert nearest.where("place_id IS NOT NULL OR metres IS NOT NULL").count() == 0 < nearest.count()


def test_approximate_reports(spark, small_dir):
    members: dict[int, list] = {}
    for r in reports.labelled_members(spark, small_dir, ["cab_id"]).select("cluster_id", "dist", "cab_id").collect():
        members.setdefault(r.cluster_id, []).append((r.dist, r.cab_id))
    quantiles = {r.cluster_id: r for r in reports.approx_distance_quantiles(spark, small_dir).collect()}
    cabs = {r.cluster_id: r for r in reports.approx_distinct_cabs_per_cluster(spark, small_dir).collect()}
    assert quantiles.keys() == cabs.keys() == members.keys()
    for cluster, rows in members.items():
        distances = np.sort([d for d, _ in rows])
        assert quantiles[cluster].n_points == cabs[cluster].n_points == len(rows)
        for value, share in ((quantiles[cluster].p50, 0.5), (quantiles[cluster].p95, 0.95)):
            low, high = np.searchsorted(distances, [value - 1e-9, value + 1e-9])
            assert low - 1 <= share * len(rows) <= high + 1
        exact = len({c for _, c in rows})
        assert abs(cabs[cluster].n_cabs - exact) <= max(1, 0.05 * exact)
