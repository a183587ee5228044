"""Small hand-checked cases: ties, empty clusters, sampling, bad lines, distances."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tessera.functions import metrics as M
from tessera.functions.vectors import ArrayVec, MapVec, Unrolled, literal_map
from tessera.operators import clusters, lloyd
from tessera.operators.prepare import feature_bounds, random_centers

F1_POINTS = [(0, 0), (0, 2), (2, 0), (2, 2), (10, 10), (10, 12), (12, 10), (12, 12)]
F1_INIT = [[0.0, 0.0], [100.0, 100.0], [2.0, 2.0]]


def _points(spark, pts):
    rows = [(i, [float(x), float(y)]) for i, (x, y) in enumerate(pts)]
    return spark.createDataFrame(rows, "point_id long, features array<double>")


def test_ties_empty_cluster_and_convergence(spark):
    fit = lloyd.fit(_points(spark, F1_POINTS), lloyd.DenseSpace(2), F1_INIT)
    sizes = [r.sizes for r in fit.history]
    assert sizes == [[3, 5], [4, 4], [4, 4]]
    assert [r.n_moved for r in fit.history] == [2, 2, 0]
    assert fit.history[0].old_ids == [0, 2]
    assert fit.history[0].shifts == pytest.approx([1.154701, 3.794733], abs=1e-6)
    assert fit.history[1].shifts == pytest.approx([0.816497, 1.897367], abs=1e-6)
    assert fit.centers == [[1.0, 1.0], [11.0, 11.0]]
    assert fit.iterations == 3 and fit.converged


def test_zero_metric_sends_everything_to_cluster_zero(spark):
    fit = lloyd.fit(_points(spark, F1_POINTS), lloyd.DenseSpace(2), F1_INIT, metric="zero")
    assert fit.centers == [[6.0, 6.0]] and fit.sizes == [8]
    assert fit.iterations == 2 and fit.converged


def test_max_iter_stops_and_labels_with_latest_means(spark):
    pts = _points(spark, F1_POINTS)
    fit = lloyd.fit(pts, lloyd.DenseSpace(2), F1_INIT, max_iter=1)
    assert fit.iterations == 1 and not fit.converged
    labelled = lloyd.label(pts, fit, ["point_id"]).orderBy("point_id").collect()
    # The first round put points 0..2 in cluster 0 with mean (2/3, 2/3).
    assert [r.cluster_id for r in labelled] == [0, 0, 0, 1, 1, 1, 1, 1]
    assert labelled[0]["_c0"] == pytest.approx(2 / 3)


def test_fit_does_not_depend_on_partitioning(spark):
    pts = _points(spark, F1_POINTS + [(5, 7), (1, 9), (9, 1)])
    a = lloyd.fit(pts.repartition(1), lloyd.DenseSpace(2), F1_INIT)
    b = lloyd.fit(pts.repartition(7), lloyd.DenseSpace(2), F1_INIT)
    assert a.sizes == b.sizes and a.iterations == b.iterations
    assert [v for c in a.centers for v in c] == pytest.approx([v for c in b.centers for v in c])


def test_no_points_is_an_error(spark):
    empty = _points(spark, []).where("false")
    with pytest.raises(ValueError):
        lloyd.fit(empty, lloyd.DenseSpace(2), F1_INIT)


def test_bounds_and_floored_bounds(spark):
    pts = _points(spark, [(-74.0, 40.7), (-73.9, 40.8)])
    plain = {r.dim: (r.lo, r.hi) for r in feature_bounds(pts, 2).collect()}
    floored = {r.dim: (r.lo, r.hi) for r in feature_bounds(pts, 2, floor_max_at_zero=True).collect()}
    assert plain[0] == (-74.0, -73.9) and floored[0] == (-74.0, 0.0)
    assert floored[1] == (40.7, 40.8)


def test_random_centres_are_reproducible_and_inside_the_box():
    a = random_centers([(0.0, 10.0), (-5.0, 5.0)], 10, 42)
    assert a == random_centers([(0.0, 10.0), (-5.0, 5.0)], 10, 42)
    assert all(0 <= c[0] < 10 and -5 <= c[1] < 5 for c in a)
    assert a != random_centers([(0.0, 10.0), (-5.0, 5.0)], 10, 43)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


DISTANCE_CASES = [
    ((1, 2, 3), (4, 6, 3), 5, 7, 0.144518, 0.5),
    ((1, 0), (0, 1), 1.414214, 2, 1, 1),
    ((1, 2), (2, 4), 2.236068, 3, 0, 0.333333),
    ((1, 0), (-1, 0), 2, 2, 2, 1.333333),
    ((0, 0), (3, 4), 5, 7, 1, 1),
    ((0, 0), (0, 0), 0, 0, 1, None),
]


@pytest.mark.parametrize("a,b,euc,man,cos,tan", DISTANCE_CASES)
def test_distances_in_every_layout(spark, a, b, euc, man, cos, tan):
    df = spark.createDataFrame([([float(x) for x in a], [float(x) for x in b])], "a array<double>, b array<double>")
    n = len(a)
    layouts = {
        "unrolled": (Unrolled.of_array(F.col("a"), n), Unrolled.of_array(F.col("b"), n)),
        "array": (ArrayVec(F.col("a")), ArrayVec(F.col("b"))),
    }
    for va, vb in layouts.values():
        row = df.select(
            M.euclidean(va, vb).alias("e"), M.manhattan(va, vb).alias("m"),
            M.cosine(va, vb).alias("c"), M.tanimoto(va, vb).alias("t"),
            M.similarity(M.euclidean)(va, vb).alias("s"),
        ).first()
        assert row.e == pytest.approx(euc, abs=1e-6)
        assert row.m == pytest.approx(man, abs=1e-6)
        assert row.c == pytest.approx(cos, abs=1e-6)
        assert row.s == pytest.approx(1 - euc, abs=1e-6)
        if tan is None:
            assert row.t is None
        else:
            assert row.t == pytest.approx(tan, abs=1e-6)


def test_sparse_euclidean(spark):
    df = spark.createDataFrame([({0: 3.0, 5: 1.0},)], "m map<int,double>")
    v = df.select(M.euclidean(MapVec(F.col("m")), MapVec(literal_map({2: 4.0, 5: 1.0}))).alias("d")).first().d
    assert v == pytest.approx(5.0)


def test_lengths_must_match():
    with pytest.raises(ValueError):
        M.euclidean(Unrolled.literal([1.0, 2.0]), Unrolled.literal([1.0, 2.0, 3.0]))


@pytest.mark.parametrize(
    "p,q,metres",
    [((0, 0), (1, 0), 111226.30), ((0, 0), (0, 90), 10010367.00), ((0, 0), (0, 180), 20020734.00),
     ((40.75, -73.99), (40.64, -73.78), 21524.81)],
)
def test_great_circle(spark, p, q, metres):
    df = spark.createDataFrame([(float(p[0]), float(p[1]))], "lat double, lon double")
    got = df.select(M.great_circle_metres(F.col("lat"), F.col("lon"), F.lit(float(q[0])), F.lit(float(q[1])))).first()[0]
    assert got == pytest.approx(metres, abs=0.01)


def test_great_circle_self_distance_is_small_and_never_nan(spark):
    rows = [(40.0 + i / 997.0, -74.0 + i / 991.0) for i in range(2000)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    d = df.select(M.great_circle_metres(F.col("lat"), F.col("lon"), F.col("lat"), F.col("lon")).alias("d"))
    worst = d.agg(F.max("d"), F.count_if(F.isnan("d"))).first()
    assert worst[0] < 0.2 and worst[1] == 0


def test_merged_partials_equal_the_direct_mean(spark):
    parts = spark.createDataFrame([(0, 2.0, 2.0, 3), (0, 2.0, 2.0, 1)], "cluster_id int, sum_0 double, sum_1 double, n long")
    row = clusters.merge_partials(parts, 2).first()
    assert (row.sum_0, row.n, row.mean_0, row.mean_1) == (4.0, 4, 1.0, 1.0)


def test_csv_job_counts_and_snapshots(spark):
    from tessera.plans.csv_job import cluster_lines
    from tessera.workspace import job_dir

    # Lines made up for the test: eight valid points and two bad lines.
    rows = [("f", 0, "a,b,c,d,e,x,y")] + [
        ("f", i + 1, f"{i},b,c,d,e,{x},{y}") for i, (x, y) in enumerate(F1_POINTS)
    ] + [("f", 9, "8,b,c,d,e,,1"), ("f", 10, "9,b")]
    out = job_dir(spark, "csv_job_test")
    labelled = cluster_lines(spark, _lines(spark, rows), out, k=3, snapshots=True)
    assert labelled.count() == 8
    counts = spark.read.parquet(out + "/counts").first()
    assert (counts.lines_read, counts.lines_valid, counts.points_sampled) == (10, 8, 8)
    snaps = spark.read.parquet(out + "/snapshots")
    last = snaps.agg(F.max("iteration")).first()[0]
    assert snaps.where(F.col("iteration") == last).count() == 8
    with pytest.raises(ValueError):
        cluster_lines(spark, _lines(spark, rows), out, k=0)


def test_strict_pickups_fail_on_bad_rows(spark):
    from tessera.operators.prepare import pickup_points, pickup_validity_counts

    # Trip rows made up for the test: one good pickup, one missing, one NaN.
    trips = spark.createDataFrame(
        [(1, -73.9, 40.7), (2, None, 40.7), (3, float("nan"), 1.0)], "trip_id long, pickup_lon double, pickup_lat double"
    )
    assert pickup_points(trips).count() == 1
    c = pickup_validity_counts(trips).first()
    assert (c.rows_read, c.rows_valid, c.rows_dropped) == (3, 1, 2)
    with pytest.raises(Exception):
        pickup_points(trips, strict=True).collect()


def test_great_circle_needs_two_dimensions():
    with pytest.raises(ValueError):
        M.great_circle_lonlat(Unrolled.literal([1.0, 2.0, 3.0]), Unrolled.literal([1.0, 2.0, 3.0]))


def test_array_vectors_of_different_lengths_fail(spark):
    df = spark.createDataFrame([([1.0, 2.0], [1.0, 2.0, 3.0])], "a array<double>, b array<double>")
    with pytest.raises(Exception):
        df.select(M.euclidean(ArrayVec(F.col("a")), ArrayVec(F.col("b")))).collect()
