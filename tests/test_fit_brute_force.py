"""Pickup fits compared with a brute-force NumPy k-means on the same rules."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.plans import pickups

from . import brute_force as bf


def _check(rows, expected):
    centres, sizes, iterations, converged = expected
    rows = sorted(rows, key=lambda r: r.cluster_id)
    assert [r.n_points for r in rows] == sizes
    assert rows[0].iterations == iterations and rows[0].converged == converged
    got = np.array([[r.center_lon, r.center_lat] for r in rows])
    assert np.allclose(got, np.array(centres), rtol=1e-9, atol=1e-9)


@pytest.fixture(scope="module")
def points(medium_dir):
    return bf.valid_pickups(medium_dir)


def test_pickup_clustering(spark, medium_dir, points):
    expected = bf.lloyd(points, bf.md5_centres(points, 10, 42))
    _check(pickups.pickup_clustering(spark, medium_dir).collect(), expected)


def test_reference_bounds_clustering(spark, medium_dir, points):
    expected = bf.lloyd(points, bf.md5_centres(points, 10, 42, floor=True))
    _check(pickups.reference_bounds_clustering(spark, medium_dir).collect(), expected)


def test_seeded_pickup_clustering(spark, medium_dir, points):
    init = pickups.dense_seed_centers(spark, medium_dir, "pickup10")
    _check(pickups.seeded_pickup_clustering(spark, medium_dir).collect(), bf.lloyd(points, init))


def test_manhattan_kmeans_pickups(spark, medium_dir, points):
    expected = bf.lloyd(points, bf.md5_centres(points, 10, 7), metric="manhattan", max_iter=50)
    _check(pickups.manhattan_kmeans_pickups(spark, medium_dir).collect(), expected)


def test_geo_kmeans_pickups(spark, medium_dir, points):
    geo = points[(np.abs(points[:, 1]) <= 90) & (np.abs(points[:, 0]) <= 180)]
    expected = bf.lloyd(geo, bf.md5_centres(geo, 10, 42), metric="great_circle", tol=1e-4, max_iter=50)
    _check(pickups.geo_kmeans_pickups(spark, medium_dir).collect(), expected)


def test_zero_metric_clustering(spark, medium_dir, points):
    expected = bf.lloyd(points, bf.md5_centres(points, 10, 42), metric="zero", max_iter=5)
    _check(pickups.zero_metric_clustering(spark, medium_dir).collect(), expected)


def test_capped_fit_labels(spark, medium_dir, points):
    centres, sizes, iterations, _ = bf.lloyd(points, bf.md5_centres(points, 10, 42), max_iter=5)
    rows = pickups.capped_pickup_clustering(spark, medium_dir).collect()
    assert len(rows) == len(points)
    counts = np.bincount([r.cluster_id for r in rows], minlength=len(sizes))
    assert list(counts) == sizes


def test_resumed_runs_match_numpy(spark, medium_dir, points):
    import pyarrow.parquet as pq

    from tessera.plans import history

    saved = pq.read_table(f"{medium_dir}/saved_rounds.parquet").to_pylist()
    configs = {r["run_id"]: r for r in pq.read_table(f"{medium_dir}/run_configs.parquet").to_pylist()}
    rounds = {}
    for r in saved:
        rounds.setdefault((r["run_id"], r["iteration"]), {})[r["cluster_id"]] = r
    got = {}
    for r in history.resume_clustering_after_stop(spark, medium_dir).collect():
        got.setdefault(r.run_id, []).append(r)
    for run in sorted({k[0] for k in rounds}):
        complete = [it for (rid, it), rows in rounds.items()
                    if rid == run and len(rows) == max(x["n_clusters"] for x in rows.values())]
        start = max(complete)
        centres = [rounds[(run, start)][c]["center"] for c in sorted(rounds[(run, start)])]
        cfg = configs[run]
        metric = (cfg["metric"] or "euclidean").strip().lower()
        max_iter = cfg["max_iter"] or 300
        c, sizes, it, conv = bf.lloyd(points, centres, metric=metric, tol=cfg["tol"] or 0.0, max_iter=max_iter - start)
        rows = sorted(got[run], key=lambda r: r.cluster_id)
        assert rows[0].resumed_from == start
        assert [r.n_points for r in rows] == sizes
        assert rows[0].iterations == start + it and rows[0].converged == conv
        assert np.allclose([[r.center_lon, r.center_lat] for r in rows], c, rtol=1e-9, atol=1e-9)


def test_requested_pickup_runs_match_numpy(spark, medium_dir):
    import pyarrow.parquet as pq

    from tessera.plans import runs

    got = {r.run_id: r for r in runs.run_requested_clusterings(spark, medium_dir).collect()}
    table = pq.read_table(f"{medium_dir}/taxi_trips.parquet", columns=["pickup_lon", "pickup_lat"]).to_pandas()
    every = table.to_numpy(dtype=float, na_value=np.nan)
    for run_id, k, stride in ((104, 5, 1), (105, 20, 1), (119, 10, 10), (120, 10, 100)):
        rows = every[::stride]
        pts = rows[np.isfinite(rows).all(axis=1)]
        _, sizes, it, conv = bf.lloyd(pts, bf.md5_centres(bf.valid_pickups(medium_dir), k, 42))
        r = got[run_id]
        assert (r.status, r.n_points, r.n_clusters, r.iterations, r.converged) == ("ok", len(pts), len(sizes), it, conv)


def test_pickup_clustering_on_odd_tables(spark):
    import os

    from .conftest import data_root

    odd = os.path.join(data_root(), "odd")
    pts = bf.valid_pickups(odd)
    expected = bf.lloyd(pts, bf.md5_centres(pts, 10, 42))
    _check(pickups.pickup_clustering(spark, odd).collect(), expected)
    seeded = bf.lloyd(pts, pickups.dense_seed_centers(spark, odd, "pickup10"))
    _check(pickups.seeded_pickup_clustering(spark, odd).collect(), seeded)


def test_start_centres_come_from_the_box_of_all_points(spark, tmp_path):
    from tessera.plans import runs

    # Made-up pickups whose extremes lie outside the sample of every second row.
    table = [(i, float(i % 7) if i % 2 == 0 else 100.0 * (-1) ** (i // 2), float(i % 5)) for i in range(40)]
    frame = spark.createDataFrame(table, "trip_id long, pickup_lon double, pickup_lat double")
    frame.coalesce(1).write.parquet(str(tmp_path / "taxi_trips.parquet"))
    sets = runs.PointSets(spark, str(tmp_path), str(tmp_path / "out"))
    try:
        _, cached, bounds = sets.get("taxi_trips", 2, "euclidean")
        assert cached.count() == 20 and bounds == [(-100.0, 100.0), (0.0, 4.0)]
    finally:
        sets.release()
