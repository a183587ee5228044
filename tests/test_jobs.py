"""Whole jobs on the shared test tables: fixed results, laws and restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans import events, history, pickups, reports, runs, vectors
from tessera.plans.events import event_points
from tessera.streaming import trips as streaming
from tessera.workspace import job_dir


def test_events_clustering_smallest_set(spark, small_dir):
    rows = events.flagship_events_clustering(spark, small_dir).orderBy("cluster_id").collect()
    assert [r.n_points for r in rows] == [41, 119, 139, 40, 128, 120, 122, 139, 135, 17]
    assert rows[0].iterations == 22
    assert (rows[0].center_x, rows[0].center_y) == (11116.121951219513, 14756.463414634147)


def test_events_clustering_sizes_sum_to_points(spark, medium_dir):
    rows = events.flagship_events_clustering(spark, medium_dir).collect()
    n = event_points(spark.read.parquet(f"{medium_dir}/events.parquet")).count()
    assert sum(r.n_points for r in rows) == n
    assert [r.n_points for r in sorted(rows, key=lambda r: r.cluster_id)] == [1482, 1276, 1310, 1373, 1264, 303, 1241, 1425, 326]


def test_pickup_fit_history_laws(spark, small_dir):
    hist = pickups.fit_history(spark, small_dir).orderBy("iteration").collect()
    counts = [r.n_clusters for r in hist]
    assert counts == sorted(counts, reverse=True)
    assert hist[-1].n_moved == 0


def test_sse_shares_sum_to_one(spark, small_dir):
    rows = reports.cluster_quality_sse(spark, small_dir).collect()
    assert sum(r.share for r in rows) == pytest.approx(1.0)


def test_outliers_are_ranked_and_capped(spark, small_dir):
    rows = reports.cluster_outliers_top10(spark, small_dir).collect()
    by = {}
    for r in rows:
        by.setdefault(r.cluster_id, []).append(r)
    for members in by.values():
        members.sort(key=lambda r: r.rank)
        assert [r.rank for r in members] == list(range(1, len(members) + 1)) and len(members) <= 10
        assert [r.distance for r in members] == sorted((r.distance for r in members), reverse=True)


def test_zero_metric_clustering(spark, small_dir):
    rows = pickups.zero_metric_clustering(spark, small_dir).collect()
    assert len(rows) == 1 and rows[0].iterations == 2 and rows[0].converged
    assert rows[0].n_points == pickups.valid_pickup_points(spark, small_dir).count()


def test_unseeded_fit_laws(spark, small_dir):
    rows = pickups.unseeded_pickup_clustering(spark, small_dir).collect()
    assert 1 <= len(rows) <= 10
    assert sorted(r.cluster_id for r in rows) == list(range(len(rows)))
    assert all(r.n_points > 0 for r in rows)
    assert sum(r.n_points for r in rows) == pickups.valid_pickup_points(spark, small_dir).count()


def test_requested_runs_validation(spark, small_dir):
    rows = {r.run_id: r for r in runs.run_requested_clusterings(spark, small_dir).collect()}
    assert rows[111].reason == "bad_k" and rows[112].reason == "bad_stride"
    assert rows[114].reason == "bad_metric" and rows[122].reason == "bad_max_iter"
    assert rows[121].status == "ok" and rows[115].status == "ok"


def test_resume_twice_continues(spark, small_dir):
    saved = history.saved_rounds(spark, small_dir)
    configs = spark.read.parquet(f"{small_dir}/run_configs.parquet")
    points = pickups.points_of(spark, small_dir)
    path = job_dir(spark, "resume_test") + "/history"
    first = history.resume_runs(spark, saved, configs, points, path).collect()
    rounds = lambda: sorted((r.run_id, r.iteration, r.cluster_id) for r in spark.read.parquet(path).collect())
    stored = rounds()
    assert stored and len(stored) == len(set(stored))
    second = history.resume_runs(spark, saved, configs, points, path).collect()
    # Every run had ended, so the second restart runs no round and reports the same models.
    assert rounds() == stored
    model = lambda rows: sorted((r.run_id, r.cluster_id, r.center_lon, r.center_lat, r.n_points, r.iterations) for r in rows)
    assert model(second) == model(first)
    assert all(r.resumed_from == r.iterations for r in second)


def test_seed_set_check(spark, small_dir):
    rows = {r.seed_set: r for r in vectors.seed_set_check(spark, small_dir).collect()}
    assert rows["pickup10"].n_repeated == 1 and rows["pickup10"].dims == 2
    assert rows["tags6"].n_bad == 0 and rows["tags6"].dims is None


def test_streaming_assignment_restart_has_no_duplicates(spark, small_dir):
    out = job_dir(spark, "stream_restart_test")
    centers = pickups.dense_seed_centers(spark, small_dir, "pickup10")
    streaming.assign_stream(streaming.trip_stream(spark, small_dir), centers, out)
    streaming.assign_stream(streaming.trip_stream(spark, small_dir), centers, out)
    got = spark.read.parquet(out + "/assignments")
    assert got.count() == pickups.valid_pickup_points(spark, small_dir).count()


def test_streaming_ingest_keeps_latest_row_per_trip(spark, small_dir):
    got = streaming.streaming_trip_ingest(spark, small_dir)
    trips = spark.read.parquet(f"{small_dir}/taxi_trips.parquet")
    valid = trips.where(F.col("pickup_lon").isNotNull() & ~F.isnan("pickup_lon") & F.col("pickup_lat").isNotNull() & ~F.isnan("pickup_lat"))
    assert got.count() == got.select("point_id").distinct().count()
    assert got.count() <= valid.select("trip_id").distinct().count()


def test_ingest_compaction_and_restart(spark, small_dir):
    out = job_dir(spark, "ingest_compaction_test")
    streaming.ingest(streaming.trip_stream(spark, small_dir), out)
    first = {r.point_id: r for r in streaming.compact(spark, out).collect()}
    streaming.ingest(streaming.trip_stream(spark, small_dir), out)
    again = {r.point_id: r for r in streaming.points_view(spark, out).collect()}
    assert first.keys() == again.keys()
    assert all(first[k].ingested_at == again[k].ingested_at for k in first)


def test_seed_set_check_matches_python(spark, medium_dir):
    import math

    import pyarrow.parquet as pq

    rows = pq.read_table(f"{medium_dir}/centroid_seeds.parquet").to_pylist()
    uniq = {(r["seed_set"], r["cluster_id"]): r for r in rows}
    expected = {}
    for name in {s for s, _ in uniq}:
        members = sorted((r for (s, _), r in uniq.items() if s == name), key=lambda r: r["cluster_id"])

        def ok_vec(v):
            return v is not None and all(x is not None and math.isfinite(x) for x in v)

        def ok_tags(m):
            return m is not None and len(m) > 0 and all(v is not None and math.isfinite(v) for _, v in m)

        lengths = {len(r["center"]) for r in members if r["center"] is not None}
        repeated = sum(
            1 for r in members if r["center"] is not None
            and any(o["center"] == r["center"] and o["cluster_id"] < r["cluster_id"] for o in members)
        )
        expected[name] = (
            len(members), len(lengths), next(iter(lengths)) if len(lengths) == 1 else None,
            sum(1 for r in members if not ok_vec(r["center"]) and not ok_tags(r["center_tags"])),
            repeated, sorted(r["cluster_id"] for r in members) == list(range(len(members))),
        )
    got = {
        r.seed_set: (r.n_centres, r.n_lengths, r.dims, r.n_bad, r.n_repeated, r.ids_dense)
        for r in vectors.seed_set_check(spark, medium_dir).collect()
    }
    assert got == expected


def test_spark_start_centres_equal_driver_centres(spark, small_dir):
    from tessera.operators.prepare import bounds_row, random_centers

    points = pickups.points_of(spark, small_dir)
    expected = random_centers(bounds_row(points, 2), 10, 42)
    got = [r.center for r in pickups.random_init(spark, small_dir).orderBy("cluster_id").collect()]
    assert got == expected
